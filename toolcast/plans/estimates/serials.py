"""Exploratory serial number queries: detect placeholders and match logged devices to sales."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toolcast.functions.serials import normalise_serial_text
from toolcast.plans.devices.releases import read_status_log
from toolcast.plans.ledger import read_ledger
from toolcast.session import get_shuffle_partitions
from toolcast.sources.inputs import read_input

# With 4,000 counters the estimation error is below 0.05% of the row count, so values with a frequency
# of at least 0.5% are always reported and values below 0.4% never are.
MIN_REPORTED_SHARE = 0.0045
MAX_TRACKED_VALUES = 4_000


def find_frequent_values(df: DataFrame, column: str) -> DataFrame:
    """Return the column's values that reach `MIN_REPORTED_SHARE`, with `estimated_rows` and the exact `total_rows`.

    Each task shuffles one fixed-size frequent-items sketch. The sketches are merged in a two-level tree
    aggregation, whose first level has sqrt(shuffle partitions) groups.
    """
    max_tracked = F.lit(MAX_TRACKED_VALUES)
    k = F.lit(math.ceil(1 / MIN_REPORTED_SHARE))
    group = (
        F.spark_partition_id()
        % math.ceil(math.sqrt(get_shuffle_partitions(df.sparkSession)))
    ).alias("_group")
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col(column), max_tracked
    ).alias("sketch")
    partials = (
        df.dropna(subset=[column])
        .select(column, group)
        .groupBy("_group")
        .agg(F.count("*").alias("rows"), sketch)
    )
    top_k = F.call_function(
        "approx_top_k_estimate",
        F.call_function("approx_top_k_combine", "sketch", max_tracked),
        k,
    )
    combined = partials.groupBy(F.lit(True)).agg(
        F.sum("rows").alias("total_rows"), top_k.alias("top")
    )
    estimates = combined.select(
        F.inline("top").alias(column, "estimated_rows"), "total_rows"
    )
    return estimates.filter(
        F.col("estimated_rows") >= F.col("total_rows") * MIN_REPORTED_SHARE
    )


def approx_placeholder_serials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect placeholder serials by their high frequency. These values distort joins on serial number."""
    serials = read_input(spark, data_dir, "order_lines").select(
        normalise_serial_text("serialnumber").alias("serial_text")
    )
    return find_frequent_values(serials, "serial_text")


def approx_sold_device_filter(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Filter the devices in the status log to those with a sale in the ledger.

    Both sides are reduced to one row per serial before the join, so an exact semi join is cheaper than a sketch.
    """
    log_counts = (
        read_status_log(spark, data_dir)
        .groupBy("serialnumber")
        .agg(F.count("*").alias("record_count"))
    )
    sold_serials = read_ledger(spark, data_dir, warehouse_dir).select(
        F.col("serialnumber_adj").alias("serialnumber")
    )
    return log_counts.join(sold_serials.distinct(), "serialnumber", "left_semi")
