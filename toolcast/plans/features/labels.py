"""Label maturation: backfill labels once their prediction horizons have closed.

The monthly append last rewrites a snapshot when it is under two months old, well before its 3, 6
and 12 month horizons close. Without a backfill, stored labels would miss most later purchases.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from toolcast.functions.common import to_flag, null_as_false
from toolcast.operators.joins import hint_shuffle_join
from toolcast.operators.tiles import TILE, TileLayout
from toolcast.periods import DEFAULT_RUN_DATE, Calendar
from toolcast.plans.features.monthly import MONTHLY_TRAINING
from toolcast.plans.features.snapshots import (
    HORIZON_MONTHS,
    SNAPSHOT_KEY,
    build_device_months,
    horizon_end,
    expand_to_snapshot_years,
    expand_to_snapshots,
)
from toolcast.plans.features.training import merge_features
from toolcast.plans.ledger import read_ledger
from toolcast.sources.scratch import materialise
from toolcast.sources.tables import Table, Warehouse


def is_horizon_closed(label: str, run_date: date) -> Column:
    """Return whether the label's horizon ended before the run date."""
    return horizon_end(label) < F.lit(run_date)


def find_label_corrections(
    snapshots: DataFrame, ledger: DataFrame, run_date: date
) -> DataFrame:
    """Return corrected labels for the stored snapshots that have a stale label for a closed horizon."""
    calendar = Calendar.history(run_date)
    year = F.year("date_predict")
    join_keys = [*SNAPSHOT_KEY, TILE]
    layout = TileLayout.of(snapshots, year)
    months = layout.deal(
        expand_to_snapshot_years(build_device_months(ledger), calendar),
        F.col("year"),
        "partyid",
    )
    recomputed = expand_to_snapshots(months, calendar, F.col("year")).select(
        *join_keys, F.struct(*HORIZON_MONTHS).alias("final")
    )
    matured_labels = [
        F.when(is_horizon_closed(label, run_date), F.col("final")[label])
        .otherwise(F.col(label))
        .alias(label)
        for label in HORIZON_MONTHS
    ]
    joined = layout.deal(snapshots, year, "partyid").join(
        hint_shuffle_join(recomputed), join_keys
    )
    return joined.filter(F.struct(*matured_labels) != F.struct(*HORIZON_MONTHS)).select(
        *SNAPSHOT_KEY, *matured_labels
    )


def update_matured_labels(
    training: Table, ledger: DataFrame, run_date: date
) -> DataFrame:
    """Merge label corrections into the training table and return them."""
    corrections = materialise(
        find_label_corrections(training.read(), ledger, run_date), "labels"
    )
    merge_features(training, corrections)
    return corrections


def label_maturation_merge(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Update the labels of closed horizons in the stored monthly training table.

    Returns each snapshot's labels, its number of closed horizons and whether this run changed it.
    """
    training = Warehouse(spark, warehouse_dir).table(MONTHLY_TRAINING)
    corrections = update_matured_labels(
        training, read_ledger(spark, data_dir, warehouse_dir), run_date
    )
    changed_keys = corrections.select(*SNAPSHOT_KEY, F.lit(True).alias("changed"))
    return (
        training.read()
        .join(hint_shuffle_join(changed_keys), list(SNAPSHOT_KEY), "left")
        .select(
            *SNAPSHOT_KEY,
            *HORIZON_MONTHS,
            sum(
                to_flag(is_horizon_closed(label, run_date)) for label in HORIZON_MONTHS
            ).alias("closed_horizons"),
            null_as_false(F.col("changed")).alias("changed"),
        )
    )
