"""Individual stages of the feature pipeline, computed from the ledger without writing any tables.

Use them for analysis and for debugging unexpected values in the feature tables.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toolcast.periods import DEFAULT_RUN_DATE, FIRST_SNAPSHOT, Calendar, month_start
from toolcast.plans.features.candidates import build_yearly_examples
from toolcast.plans.features.snapshots import (
    DEVICE_STATE,
    SNAPSHOT_COLUMNS,
    build_monthly_snapshots,
)
from toolcast.plans.features.spend import (
    aggregate_daily_spend,
    aggregate_quarterly_spend,
)
from toolcast.plans.features.technicians import count_technicians
from toolcast.plans.ledger import read_ledger, shop_rows


def monthly_snapshot(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    first_month: date = FIRST_SNAPSHOT,
) -> DataFrame:
    """Return every device owner's state, labels and next purchase date at each month start."""
    calendar = Calendar(month_start(first_month), month_start(run_date))
    snapshots = build_monthly_snapshots(
        read_ledger(spark, data_dir, warehouse_dir), calendar, DEVICE_STATE
    )
    return snapshots.select(
        *(name for name in SNAPSHOT_COLUMNS if name != "idx"), "next_purchase"
    )


def spend_by_line_quarter(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Return spend per product line and trailing quarter at each month start, including customers with no device."""
    ledger = shop_rows(read_ledger(spark, data_dir, warehouse_dir))
    calendar = Calendar.history(run_date)
    return aggregate_quarterly_spend(
        aggregate_daily_spend(ledger, calendar), calendar, F.col("day")
    )


def active_techs_per_shop(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Count the distinct technicians with a purchase per shop, month start and trailing quarter."""
    return count_technicians(
        shop_rows(read_ledger(spark, data_dir, warehouse_dir)),
        Calendar.history(run_date),
    )


def yearly_training_set(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_year: int = DEFAULT_RUN_DATE.year,
) -> DataFrame:
    """Return one training example per customer and year, with its label and previous device."""
    return build_yearly_examples(read_ledger(spark, data_dir, warehouse_dir), run_year)
