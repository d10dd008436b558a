"""Denormalised model input table with one row per monthly snapshot."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toolcast.periods import DEFAULT_RUN_DATE, Calendar
from toolcast.plans.features.labels import is_horizon_closed
from toolcast.plans.features.snapshots import SNAPSHOT_KEY, build_monthly_snapshots
from toolcast.plans.features.spend import FAMILY_SPEND, with_family_spend
from toolcast.plans.features.technicians import TECHNICIAN_COUNTS, with_technicians
from toolcast.plans.ledger import read_ledger, shop_rows


def model_input_table(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Combine device, trailing spend and shop activity features with the 12-month label for each snapshot.

    Missing spend and activity default to 0. The label is null while its horizon is still open.
    """
    ledger = shop_rows(read_ledger(spark, data_dir, warehouse_dir))
    calendar = Calendar.history(run_date)
    snapshots = build_monthly_snapshots(ledger, calendar, ["shoppartyid", "tier"])
    features = with_technicians(
        with_family_spend(snapshots, ledger), ledger, calendar, keep_idle=True
    )
    label = F.when(is_horizon_closed("label3", run_date), F.col("label3")).alias(
        "label3"
    )
    return features.select(
        *SNAPSHOT_KEY,
        "shoppartyid",
        "tier",
        "gap_day",
        *FAMILY_SPEND,
        *TECHNICIAN_COUNTS,
        label,
    )
