"""Streaming jobs that incrementally update customer and shop features from the ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from toolcast.functions.common import sum_money
from toolcast.functions.dates import truncate_to_month
from toolcast.operators.trailing import explode_following_dates
from toolcast.periods import EVERY_MONTH, QUARTER_DAYS
from toolcast.plans.features.spend import spend_rows
from toolcast.plans.ledger import (
    LEDGER,
    LEDGER_ORDER,
    device_rows,
    is_device,
    is_sale,
    shop_rows,
)
from toolcast.sources.tables import MergeSpec, Warehouse
from toolcast.streaming.arrivals import count_occurrences
from toolcast.streaming.feeds import read_input_stream
from toolcast.streaming.sinks import merge_stream, upsert_stream

_CURRENT_DEVICE_COLUMNS = ("bpn", "shoppartyid", "base_model", "tier", "item_price")

# `collect_list` is bounded: a party has at most two `last_two` entries in each of the table's few data directories.
_DEVICE_STATE_MERGE = MergeSpec(
    ["partyid"],
    {
        "first_di_purchase": "min(first_di_purchase)",
        "di_purchased": "sum(di_purchased)",
        "last_two": "slice(sort_array(flatten(collect_list(last_two)), false), 1, 2)",
    },
)

# Party counts are per-batch increments, whereas `row_count` is a running total.
_SHOP_ACTIVITY_MERGE = MergeSpec(
    ["shoppartyid", "order_month"],
    {
        "technicians": "sum(technicians)",
        "device_buyers": "sum(device_buyers)",
        "row_count": "max(row_count)",
    },
)


def stream_party_device_state(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain each customer's first device purchase, device count, current device and previous model."""
    warehouse = Warehouse(spark, warehouse_dir)
    devices_df = device_rows(shop_rows(read_input_stream(warehouse, data_dir, LEDGER)))
    devices_df = devices_df.select("partyid", *LEDGER_ORDER, *_CURRENT_DEVICE_COLUMNS)
    state_df = merge_stream(
        devices_df,
        warehouse.table("party_device_state"),
        _DEVICE_STATE_MERGE,
        _aggregate_device_state,
    )
    current_device = F.get("last_two", 0)
    previous_device = F.get("last_two", 1)
    return state_df.select(
        *("partyid", "first_di_purchase", "di_purchased"),
        *(
            current_device[name].alias(name)
            for name in ("completedate", *_CURRENT_DEVICE_COLUMNS)
        ),
        previous_device["base_model"].alias("previous_model"),
    )


def stream_trailing_spend(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain trailing-quarter spend per customer and family as of each month start, including late-arriving rows."""
    warehouse = Warehouse(spark, warehouse_dir)
    purchases_df = spend_rows(shop_rows(read_input_stream(warehouse, data_dir, LEDGER)))
    keys = ("partyid", "date_predict", "family")
    grouped = explode_following_dates(
        purchases_df, EVERY_MONTH, QUARTER_DAYS - 1
    ).groupBy(*keys)
    spend_df = grouped.agg(
        F.count("*").alias("row_count"), sum_money("item_price").alias("spend")
    )
    return upsert_stream(spend_df, warehouse.table("trailing_spend"), keys)


def stream_shop_monthly_activity(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain exact counts of distinct technicians, distinct device buyers and rows per shop and month.

    State holds one row per party and role rather than one set per shop, which avoids skew from very
    large shops. Each micro-batch adds only the parties not yet seen in that role for the shop and month.
    """
    warehouse = Warehouse(spark, warehouse_dir)

    def build_role_struct(role: str, party_id: Column) -> Column:
        return F.struct(F.lit(role).alias("role"), party_id.alias("partyid"))

    roles = F.array(
        build_role_struct("row", F.lit(None).cast("bigint")),
        build_role_struct("technician", F.col("partyid")),
        F.when(
            is_device() & is_sale(), build_role_struct("device_buyer", F.col("partyid"))
        ),
    )
    ledger_df = shop_rows(read_input_stream(warehouse, data_dir, LEDGER))
    events_df = ledger_df.select(
        "shoppartyid",
        truncate_to_month("completedate").alias("order_month"),
        F.inline(roles),
    )

    def aggregate_activity(batch: DataFrame) -> DataFrame:
        return batch.groupBy(*_SHOP_ACTIVITY_MERGE.keys).agg(
            F.count_if(F.col("is_new") & (F.col("role") == "technician")).alias(
                "technicians"
            ),
            F.count_if(F.col("is_new") & (F.col("role") == "device_buyer")).alias(
                "device_buyers"
            ),
            F.max(F.when(F.col("role") == "row", F.col("times_seen"))).alias(
                "row_count"
            ),
        )

    occurrences_df = count_occurrences(events_df.dropna(subset=["role"]))
    return merge_stream(
        occurrences_df,
        warehouse.table("shop_monthly_activity"),
        _SHOP_ACTIVITY_MERGE,
        aggregate_activity,
    )


def _aggregate_device_state(batch: DataFrame) -> DataFrame:
    """Compute a micro-batch's partial device state. Rows are limited to the latest two per party before the shuffle."""
    totals_df = batch.groupBy("partyid").agg(
        F.min("completedate").alias("first_di_purchase"),
        F.count("*").alias("di_purchased"),
    )
    recency_rank = F.row_number().over(
        Window.partitionBy("partyid").orderBy(*map(F.desc, LEDGER_ORDER))
    )
    latest_df = batch.withColumn("recency", recency_rank).filter(F.col("recency") <= 2)
    latest_df = latest_df.select(
        "partyid",
        F.array(F.struct(*LEDGER_ORDER, *_CURRENT_DEVICE_COLUMNS)).alias("last_two"),
    )
    return totals_df.unionByName(latest_df, allowMissingColumns=True)
