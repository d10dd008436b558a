"""Shared helpers for the monthly and yearly training tables."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolcast.operators.joins import update_from
from toolcast.operators.tiles import TILE, TileLayout
from toolcast.plans.features.snapshots import SNAPSHOT_KEY
from toolcast.sources.tables import RetainedMonths, Table

logger = logging.getLogger(__name__)

# Columns that are null in new training rows until the serial features are refreshed.
SERIAL_FEATURES = {
    "serialnumber_fuzzy": "string",
    "update_count": "bigint",
    "last_update_distance": "int",
    "update_frequency": "int",
    "has_serial": "int",
}


@dataclass(frozen=True)
class TrainingReport:
    """Summary counts of the training rows written by one run."""

    rows: int
    positives: int
    negatives: int
    without_loyalty: int


def serial_table_name(training_name: str) -> str:
    """Return the name of the separate table that stores a training table's serial features."""
    return f"{training_name}_serials"


def build_training_rows(examples: DataFrame) -> DataFrame:
    """Convert `with_loyalty` examples to the stored schema: drop `ranked` and add null serial features."""
    return examples.drop("ranked").withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in SERIAL_FEATURES.items()}
    )


def report_label_counts(examples: DataFrame, label_column: str) -> TrainingReport:
    """Log and return the label counts of `with_loyalty` examples."""
    counts = examples.agg(
        F.count("*").alias("rows"),
        F.count_if(F.col(label_column) == 1).alias("positives"),
        F.count_if(F.col(label_column) == 0).alias("negatives"),
        F.count_if(~F.col("ranked")).alias("without_loyalty"),
    )
    report = TrainingReport(**counts.first().asDict())
    logger.info("New training rows, balance by %s: %s", label_column, report)
    return report


def merge_features(training: Table, features: DataFrame) -> None:
    """Update matching stored snapshots with the non-key columns of `features`, including null values.

    Only the affected months are rewritten. Duplicate snapshot keys in `features` raise an error.
    """
    months = features.agg(F.collect_set("date_predict")).first()[0]
    if months:
        existing = training.read().filter(F.col("date_predict").isin(months))
        year = F.year("date_predict")
        layout = TileLayout.of(
            existing.select("date_predict").union(features.select("date_predict")), year
        )
        existing, features = (
            layout.deal(df, year, "partyid") for df in (existing, features)
        )
        merged = update_from(existing, features, [*SNAPSHOT_KEY, TILE]).drop(TILE)
        training.publish(
            training.stage(merged, clustered=True), RetainedMonths(but=months)
        )
