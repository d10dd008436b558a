"""Approximate distinct counts and quantiles using sketches."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from toolcast.functions.common import decode
from toolcast.functions.dates import truncate_to_month
from toolcast.operators.calendars import repartition_for_explode, explode_dates
from toolcast.periods import DEFAULT_RUN_DATE, Calendar
from toolcast.plans.devices.releases import read_status_log
from toolcast.plans.insights.upgrades import build_device_holdings
from toolcast.plans.ledger import read_ledger, shop_rows

# Theta sketches with 2^13 entries are exact up to that many distinct values, with about 1.1% error beyond.
# The estimate depends only on the set of values, not on duplicates or merge order.
SKETCH_SIZE_LOG2 = 13

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def approx_shop_technicians(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Estimate each shop's distinct technicians over the twelve months before every month start.

    The ledger is pre-aggregated to one sketch per shop and month, so each twelve-month window only merges sketches.
    """
    monthly_sketches = (
        shop_rows(read_ledger(spark, data_dir, warehouse_dir))
        .groupBy("shoppartyid", truncate_to_month("completedate").alias("month"))
        .agg(F.count("*").alias("rows"), _sketch(F.col("partyid")))
    )
    monthly_sketches = repartition_for_explode(monthly_sketches, ["shoppartyid"])
    exploded = explode_dates(
        monthly_sketches,
        Calendar.history(run_date),
        F.col("month"),
        F.add_months("month", 12),
    )
    return exploded.groupBy("shoppartyid", "date_predict").agg(
        F.sum("rows").alias("row_count"), _merged_estimate().alias("technicians")
    )


def approx_release_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct devices per release and market, with subtotals and a grand total that avoid double counting."""
    sketches = (
        read_status_log(spark, data_dir)
        .dropna(subset=["deviceid", "release_code"])
        .groupBy("release_code", "market")
        .agg(F.count("*").alias("rows"), _sketch(F.upper("deviceid")))
    )
    reach = sketches.cube("release_code", "market").agg(
        F.grouping_id().alias("left_out"),
        F.sum("rows").alias("record_count"),
        _merged_estimate().alias("devices"),
    )
    grouped_by = decode(
        "left_out", {0b00: "both", 0b01: "release", 0b10: "market", 0b11: "all"}
    )
    return reach.select(
        grouped_by.alias("grouped_by"),
        "release_code",
        "market",
        "record_count",
        "devices",
    )


def approx_upgrade_gap_quantiles(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate percentiles of the days until the buyer's next device purchase, for each model."""
    gaps = build_device_holdings(read_ledger(spark, data_dir, warehouse_dir)).filter(
        F.col("days").isNotNull()
    )
    quantiles = F.percentile_approx(
        "days", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    model_quantiles = gaps.groupBy("base_model").agg(
        F.count("*").alias("gap_count"),
        F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("quantiles"),
    )
    exploded = model_quantiles.select(
        "base_model", "gap_count", F.explode("quantiles").alias("pct", "gap_days")
    )
    return exploded.select("base_model", "pct", "gap_count", "gap_days")


def _sketch(value: Column) -> Column:
    # Hash the value first because sketches ignore empty strings.
    return F.theta_sketch_agg(F.xxhash64(value), SKETCH_SIZE_LOG2).alias("sketch")


def _merged_estimate() -> Column:
    return F.theta_sketch_estimate(F.theta_union_agg("sketch", SKETCH_SIZE_LOG2))
