"""Orchestration of the monthly pipeline, from the order load to the serial features."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toolcast.functions.devices import KNOWN_RELEASES
from toolcast.operators.joins import union_by_name
from toolcast.periods import DEFAULT_RUN_DATE, FIRST_SNAPSHOT, Calendar
from toolcast.plans.devices.opportunities import OPPORTUNITY_LIST, opportunity_refresh
from toolcast.plans.devices.releases import (
    DEVICE_HISTORY,
    device_release_refresh,
    get_update_events,
)
from toolcast.plans.features.loyalty import SHOP_LOYALTY, shop_loyalty_refresh
from toolcast.plans.features.monthly import MONTHLY_TRAINING, MonthlyTables
from toolcast.plans.features.serials import refresh_serial_features
from toolcast.plans.features.spend import MONTHLY_SPEND
from toolcast.plans.features.technicians import MONTHLY_TECHNICIANS
from toolcast.plans.features.training import serial_table_name
from toolcast.plans.ledger import LEDGER
from toolcast.plans.orders.load import order_ledger_reload, serial_guess_update
from toolcast.sources.files import list_names, write_json_atomic
from toolcast.sources.tables import Warehouse

logger = logging.getLogger(__name__)


class MonthlyRun:
    """The monthly pipeline for one run date. Each step reads the tables written by upstream steps."""

    def __init__(
        self,
        warehouse: Warehouse,
        data_dir: str,
        run_date: date,
        releases: Sequence[str] = KNOWN_RELEASES,
    ) -> None:
        self.warehouse = warehouse
        self.run_date = run_date
        self.releases = releases
        self._job_arguments = (warehouse.spark, data_dir, warehouse.root)

    def steps(self) -> list[tuple[Callable[[], None], list[str]]]:
        """Return the steps in execution order, each with its output tables."""
        return [
            (self.load_orders, [LEDGER]),
            (self.update_serials, [LEDGER]),
            (self.refresh_opportunities, [OPPORTUNITY_LIST]),
            (self.refresh_device_history, [DEVICE_HISTORY]),
            (self.refresh_loyalty, [SHOP_LOYALTY]),
            (
                self.append_features,
                [MONTHLY_TRAINING, MONTHLY_SPEND, MONTHLY_TECHNICIANS],
            ),
            (
                self.refresh_serial_features,
                [serial_table_name(MONTHLY_TRAINING), MONTHLY_TRAINING],
            ),
        ]

    def run(self) -> list[str]:
        """Run the pending steps for this run date and return their names.

        A step's completion marker is written only after its tables are published. Steps are
        idempotent, so it is safe to retry after a failure between the two.
        """
        spark = self.warehouse.spark
        marker_dir = f"{self.warehouse.root}/runs/{self.run_date}"
        markers = list_names(spark, marker_dir)
        pending_steps = [
            (step, tables)
            for step, tables in self.steps()
            if f"{step.__name__}.json" not in markers
        ]
        for step, tables in pending_steps:
            logger.info("Monthly run of %s: %s", self.run_date, step.__name__)
            step()
            write_json_atomic(
                spark, f"{marker_dir}/{step.__name__}.json", {"tables": tables}
            )
        return [step.__name__ for step, _ in pending_steps]

    def load_orders(self) -> None:
        """Reload the ledger from the start of last month."""
        order_ledger_reload(*self._job_arguments, self.run_date)

    def update_serials(self) -> None:
        """Apply the serial guesses to the ledger."""
        serial_guess_update(*self._job_arguments)

    def refresh_opportunities(self) -> None:
        """Rebuild the opportunity list."""
        opportunity_refresh(*self._job_arguments)

    def refresh_device_history(self) -> None:
        """Rebuild the device history."""
        device_release_refresh(*self._job_arguments)

    def refresh_loyalty(self) -> None:
        """Recompute the shop loyalty rankings."""
        shop_loyalty_refresh(*self._job_arguments, self.run_date.year)

    def append_features(self) -> None:
        """Append features for the two reloaded months, or backfill the full history if no run has covered its start."""
        tables = MonthlyTables(self.warehouse)
        has_history = (tables.first_month() or date.max) <= FIRST_SNAPSHOT
        calendar = (
            Calendar.reload(self.run_date)
            if has_history
            else Calendar.history(self.run_date)
        )
        tables.append(self._read(LEDGER), self._read(SHOP_LOYALTY), calendar)
        tables.validate(since=calendar.first)

    def refresh_serial_features(self) -> None:
        """Populate the training table's serial features."""
        updates = get_update_events(self._read(DEVICE_HISTORY), self.releases)
        refresh_serial_features(self.warehouse, self._read(LEDGER), updates)

    def _read(self, name: str) -> DataFrame:
        return self.warehouse.table(name).read()


def monthly_run_all_jobs(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    releases: Sequence[str] = KNOWN_RELEASES,
) -> DataFrame:
    """Run all monthly jobs in order. A rerun for the same date skips the completed steps.

    Returns one row per step and output table, with whether the step ran in this call and the table's final row count.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    pipeline = MonthlyRun(warehouse, data_dir, run_date, releases)
    executed_steps = pipeline.run()
    return union_by_name(
        warehouse.table(table_name)
        .read()
        .select(
            F.lit(step_number).alias("step_number"),
            F.lit(step.__name__).alias("step"),
            F.lit(
                "ran" if step.__name__ in executed_steps else "finished earlier"
            ).alias("status"),
            F.lit(table_name).alias("table_name"),
            F.count("*").alias("row_count"),
        )
        for step_number, (step, tables) in enumerate(pipeline.steps(), start=1)
        for table_name in tables
    )
