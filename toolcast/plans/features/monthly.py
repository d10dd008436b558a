"""The three monthly feature tables (training, product-line spend and technicians), which share the join key `idx`."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toolcast.operators.calendars import repartition_for_explode
from toolcast.operators.joins import hint_shuffle_join, require_unique_id, union_by_name
from toolcast.operators.tiles import TILE, copartition_by_id
from toolcast.periods import DEFAULT_RUN_DATE, FIRST_SNAPSHOT, Calendar, month_start
from toolcast.plans.features.loyalty import read_loyalty, with_loyalty
from toolcast.plans.features.snapshots import (
    DEVICE_STATE,
    HORIZON_MONTHS,
    SNAPSHOT_COLUMNS,
    SNAPSHOT_KEY,
    build_device_months,
    expand_to_indexed_snapshots,
    expand_to_snapshots,
)
from toolcast.plans.features.spend import (
    MONTHLY_SPEND,
    MONTHLY_SPEND_KEYS,
    SPEND_TABLE_SETTINGS,
    SpendTable,
    with_spend_cells,
)
from toolcast.plans.features.technicians import (
    MONTHLY_TECHNICIANS,
    build_monthly_technician_rows,
)
from toolcast.plans.features.training import (
    TrainingReport,
    report_label_counts,
    serial_table_name,
    build_training_rows,
)
from toolcast.plans.ledger import read_ledger, shop_rows
from toolcast.session import run_concurrently, session_defaults
from toolcast.sources.scratch import cached
from toolcast.sources.tables import RetainedMonths, StagedWrite, Table, Warehouse

MONTHLY_TRAINING = "monthly_training"

_SNAPSHOT_IDS = (*SNAPSHOT_KEY, "idx", "shoppartyid")
_FIRST = "first_month"
_MISSING = "first_missing_month"


class InconsistentTablesError(ValueError):
    """Raised when the monthly feature tables fail a consistency check."""


class MonthlyTables:
    """Builds, updates and validates the monthly feature tables in a warehouse."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.training = warehouse.table(MONTHLY_TRAINING)
        self.spend = SpendTable(warehouse.table(MONTHLY_SPEND), MONTHLY_SPEND_KEYS)
        self.technicians = warehouse.table(MONTHLY_TECHNICIANS)
        self.serials = warehouse.table(serial_table_name(MONTHLY_TRAINING))

    def create(
        self, ledger: DataFrame, loyalty: DataFrame, calendar: Calendar
    ) -> TrainingReport:
        """Overwrite all three tables with snapshots for the calendar's dates.

        All three are staged before any is published, so the old versions stay readable during staging or if it fails.
        If the run fails between the three version file writes, `validate` raises and the next append rebuilds all months.
        """
        spark = ledger.sparkSession
        staged_training, report = self._stage_training(
            ledger, loyalty, calendar, after=0
        )
        snapshots = self.training.read_staged(staged_training).select(*_SNAPSHOT_IDS)
        with session_defaults(spark, SPEND_TABLE_SETTINGS):
            staged_spend, staged_technicians = run_concurrently(
                spark,
                lambda: self.spend.stage(
                    with_spend_cells(snapshots, shop_rows(ledger), calendar)
                ),
                lambda: self.technicians.stage(
                    build_monthly_technician_rows(snapshots, ledger, calendar), True
                ),
            )
        self.serials.trim(RetainedMonths(before=date.min))
        self.training.publish(
            staged_training,
            notes={_FIRST: str(calendar.first), _MISSING: str(calendar.first)},
        )
        self.spend.publish(staged_spend)
        self.technicians.publish(staged_technicians)
        self.training.note({_MISSING: str(month_start(calendar.last, 1))})
        return report

    def append(
        self, ledger: DataFrame, loyalty: DataFrame, calendar: Calendar
    ) -> TrainingReport:
        """Overwrite snapshots from `calendar.first` onward, leaving earlier ones unchanged.

        All progress state is read from the stored tables, so an interrupted run can safely be
        retried. Months that an earlier run left incomplete, or that no run covered, are also
        backfilled.
        """
        calendar = Calendar(
            min(calendar.first, self.first_missing_month() or calendar.first),
            calendar.last,
        )
        report = self.write_training(ledger, loyalty, calendar)
        with session_defaults(ledger.sparkSession, SPEND_TABLE_SETTINGS):
            run_concurrently(
                ledger.sparkSession,
                lambda: self.write_spend(ledger, calendar),
                lambda: self.write_technicians(ledger, calendar),
            )
        self.training.note({_MISSING: str(month_start(calendar.last, 1))})
        return report

    def create_training(
        self, ledger: DataFrame, loyalty: DataFrame, calendar: Calendar
    ) -> None:
        """Write only the initial training table. The other tables are unchanged until the next append."""
        staged_training, _ = self._stage_training(ledger, loyalty, calendar, after=0)
        self.training.publish(
            staged_training,
            notes={_FIRST: str(calendar.first), _MISSING: str(calendar.first)},
        )

    def first_month(self) -> date | None:
        """Return the earliest month covered by any run, or None before the first run."""
        return self._noted_month(_FIRST)

    def first_missing_month(self) -> date | None:
        """Return the first month not fully written to all three tables, or None before the first run."""
        return self._noted_month(_MISSING)

    def highest_idx_before(self, cutoff_date: date) -> int:
        """Return the maximum `idx` of the stored snapshots before `cutoff_date`, or 0 if there are none."""
        return _get_max_idx(self.training, cutoff_date)

    def write_training(
        self, ledger: DataFrame, loyalty: DataFrame, calendar: Calendar
    ) -> TrainingReport:
        """Overwrite the training snapshots from `calendar.first` onward, as the first step of an append.

        Their ids will be reused, so they are first deleted from the dependent tables. This prevents references
        to the wrong snapshot, even if the run fails here. Since `idx` is assigned in date order, those ids cover
        whole month partitions, unless a table was built separately from different snapshots.
        """
        max_retained_idx = self.highest_idx_before(calendar.first)
        staged_training, report = self._stage_training(
            ledger, loyalty, calendar, max_retained_idx
        )
        first_month = min(calendar.first, self.first_month() or calendar.first)
        self.training.note({_FIRST: str(first_month), _MISSING: str(calendar.first)})
        for table in (self.spend.table, self.technicians, self.serials):
            table.trim(RetainedMonths(before=calendar.first))
            if _get_max_idx(table, calendar.first) > max_retained_idx:
                table.trim(f"idx <= {max_retained_idx}")
        self.training.publish(staged_training, RetainedMonths(before=calendar.first))
        return report

    def write_spend(self, ledger: DataFrame, calendar: Calendar) -> None:
        """Overwrite the product-line spend rows for the stored snapshots from `calendar.first` onward."""
        features = with_spend_cells(
            self._snapshots(calendar), shop_rows(ledger), calendar
        )
        self.spend.write(features, RetainedMonths(before=calendar.first))

    def write_technicians(self, ledger: DataFrame, calendar: Calendar) -> None:
        """Overwrite the technician rows for the stored snapshots from `calendar.first` onward."""
        features = build_monthly_technician_rows(
            self._snapshots(calendar), ledger, calendar
        )
        self.technicians.publish(
            self.technicians.stage(features, clustered=True),
            RetainedMonths(before=calendar.first),
        )

    @contextmanager
    def indexed_snapshots(
        self, ledger: DataFrame, calendar: Calendar
    ) -> Iterator[DataFrame]:
        """Yield snapshots for rebuilding a single table, reusing stored ones if available to keep `idx` consistent."""
        if self.training.exists():
            yield self._snapshots(calendar)
        else:
            with cached(build_device_months(ledger, ["shoppartyid"])) as cached_months:
                yield expand_to_indexed_snapshots(cached_months, calendar)

    def validate(self, since: date = FIRST_SNAPSHOT) -> None:
        """Raise if, from `since` onward, `idx` has gaps or duplicates or a dependent table has orphan rows."""
        keys = ["idx", *SNAPSHOT_KEY]
        in_date_range = F.col("date_predict") >= since
        training = self.training.read().filter(in_date_range).select(*keys)
        require_unique_id(training, "idx")
        idx_offset = self.highest_idx_before(since)
        row_count, min_idx, max_idx = training.agg(
            F.count("*"), F.min("idx"), F.max("idx")
        ).first()
        if row_count and (min_idx, max_idx) != (idx_offset + 1, idx_offset + row_count):
            raise InconsistentTablesError(
                f"{row_count} training rows are numbered from {min_idx} to {max_idx}"
            )
        dependents = [
            self.spend.table,
            self.technicians,
            *([self.serials] if self.serials.exists() else []),
        ]
        foreign_keys = union_by_name(
            table.read()
            .filter(in_date_range)
            .select(F.lit(table_index).alias("table"), *keys)
            for table_index, table in enumerate(dependents)
        )
        training, foreign_keys = copartition_by_id([training, foreign_keys], "idx")
        orphans = foreign_keys.join(
            hint_shuffle_join(training), [*keys, TILE], "left_anti"
        )
        if orphan := orphans.agg(F.min(F.struct("table", F.struct(*keys)))).first()[0]:
            table_index, row = orphan
            raise InconsistentTablesError(
                f"{dependents[table_index].path} has a row without a training row: {row.asDict()}"
            )

    def summary(self) -> DataFrame:
        """Return each table's row count and the `idx` range per snapshot date."""
        aggregates = (
            F.count("*").alias("train_rows"),
            F.min("idx").alias("min_idx"),
            F.max("idx").alias("max_idx"),
        )
        summary = self.training.read().groupBy("date_predict").agg(*aggregates)
        for column, table in {
            "spend_rows": self.spend.table,
            "tech_rows": self.technicians,
        }.items():
            counts = (
                table.read().groupBy("date_predict").agg(F.count("*").alias(column))
            )
            summary = summary.join(counts, "date_predict", "left").fillna({column: 0})
        return summary

    def _snapshots(self, calendar: Calendar) -> DataFrame:
        return (
            self.training.read()
            .filter(F.col("date_predict") >= calendar.first)
            .select(*_SNAPSHOT_IDS)
        )

    def _noted_month(self, metadata_key: str) -> date | None:
        month = self.training.notes().get(metadata_key)
        return date.fromisoformat(month) if month else None

    def _stage_training(
        self, ledger: DataFrame, loyalty: DataFrame, calendar: Calendar, after: int
    ) -> tuple[StagedWrite, TrainingReport]:
        """Stage the training rows. Loyalty is joined before the explode, so snapshots shuffle only once, for `idx`."""
        device_months = with_loyalty(build_device_months(ledger, DEVICE_STATE), loyalty)
        with cached(
            repartition_for_explode(device_months, ["partyid"])
        ) as cached_months:
            snapshots = expand_to_indexed_snapshots(
                cached_months, calendar, after
            ).select(*SNAPSHOT_COLUMNS, "loyalty")
            staged = self.training.stage(build_training_rows(snapshots), clustered=True)
            return staged, report_label_counts(
                expand_to_snapshots(cached_months, calendar), "label3"
            )


def monthly_features_create(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Build the monthly feature tables from scratch, with each owner's state and labels at the start of each month."""
    loyalty = read_loyalty(spark, data_dir, warehouse_dir, run_date.year)
    tables = MonthlyTables(Warehouse(spark, warehouse_dir))
    tables.create(
        read_ledger(spark, data_dir, warehouse_dir), loyalty, Calendar.history(run_date)
    )
    return tables.training.read().select(*SNAPSHOT_COLUMNS)


def monthly_features_append(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Incrementally load the feature tables: overwrite last month's snapshots and append this month's."""
    loyalty = read_loyalty(spark, data_dir, warehouse_dir, run_date.year)
    tables = MonthlyTables(Warehouse(spark, warehouse_dir))
    tables.append(
        read_ledger(spark, data_dir, warehouse_dir), loyalty, Calendar.reload(run_date)
    )
    return tables.training.read().select(
        *SNAPSHOT_KEY,
        "idx",
        "shoppartyid",
        "base_model",
        "gap_day",
        "di_purchased",
        *HORIZON_MONTHS,
    )


def product_line_matrix(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Rebuild the wide table of each snapshot's tool spend per product line and trailing quarter.

    Returns its non-zero cells, with the table's number of product-line columns as `width`.
    """
    ledger = shop_rows(read_ledger(spark, data_dir, warehouse_dir))
    calendar = Calendar.history(run_date)
    tables = MonthlyTables(Warehouse(spark, warehouse_dir))
    with tables.indexed_snapshots(ledger, calendar) as snapshots:
        tables.spend.write(with_spend_cells(snapshots, ledger, calendar))
    return tables.spend.read_cells().withColumn(
        "width", F.lit(len(tables.spend.product_lines()))
    )


def shop_technician_matrix(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Rebuild the table of purchasing technician counts for each snapshot's shop over four trailing quarters."""
    ledger = read_ledger(spark, data_dir, warehouse_dir)
    calendar = Calendar.history(run_date)
    tables = MonthlyTables(Warehouse(spark, warehouse_dir))
    with tables.indexed_snapshots(ledger, calendar) as snapshots:
        features = build_monthly_technician_rows(snapshots, ledger, calendar)
        tables.technicians.publish(tables.technicians.stage(features, clustered=True))
    return tables.technicians.read()


def _get_max_idx(table: Table, cutoff_date: date) -> int:
    """Return the maximum `idx` before `cutoff_date` from the latest non-empty month partition, or 0 if there is none."""
    for month in reversed([month for month in table.months() if month < cutoff_date]):
        if max_idx := table.read_month(month).agg(F.max("idx")).first()[0]:
            return max_idx
    return 0
