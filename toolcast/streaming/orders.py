"""Streaming jobs for the order system and the purchase export."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toolcast.functions.common import MONEY_TOTAL_TYPE
from toolcast.functions.orders import is_completed_order
from toolcast.operators.joins import lookup
from toolcast.plans.orders.buyers import compute_purchase_spans
from toolcast.plans.orders.lines import (
    LINE_KEY,
    ORDER_KEY,
    filter_billable_lines,
    get_completed_orders,
    get_item_listings,
    get_sale_line_types,
)
from toolcast.sources.inputs import read_input
from toolcast.sources.scratch import materialise
from toolcast.sources.tables import MergeSpec, Warehouse
from toolcast.streaming.arrivals import deduplicate_stream
from toolcast.streaming.feeds import read_input_stream
from toolcast.streaming.sinks import append_stream, merge_stream, upsert_stream

_ORDER_TOTALS_MERGE = MergeSpec(
    ORDER_KEY,
    {
        "completedate": "max(completedate)",
        "line_count": "sum(line_count)",
        "units": "sum(units)",
        "list_total": f"CAST(coalesce(sum(list_total), 0) AS {MONEY_TOTAL_TYPE})",
        "discount_total": f"CAST(coalesce(sum(discount_total), 0) AS {MONEY_TOTAL_TYPE})",
    },
)


def stream_order_line_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate incoming order lines, enrich them with order, line type and item data, and append them."""
    warehouse = Warehouse(spark, warehouse_dir)
    item_columns = ("item_sku", "item_price", "base_model")

    @cache
    def load_lookup_tables() -> list[tuple[DataFrame, list[str]]]:
        """Return the static lookup tables and their join keys, materialised once per run on first use."""
        orders_df = get_completed_orders(read_input(spark, data_dir, "order_headers"))
        line_types_df = get_sale_line_types(
            read_input(spark, data_dir, "order_line_types")
        )
        items_df = (
            get_item_listings(read_input(spark, data_dir, "item_catalog"))
            .select(*item_columns)
            .distinct()
        )
        lookups = [
            (orders_df, ORDER_KEY),
            (line_types_df, LINE_KEY),
            (items_df, ["item_sku"]),
        ]
        return [
            (materialise(lookup_df, "static-side"), list(join_keys))
            for lookup_df, join_keys in lookups
        ]

    def enrich_batch(batch_df: DataFrame) -> DataFrame:
        # Stateful streaming queries disable adaptive query execution, so run the joins in the main session.
        enriched_df = new_lines_df = materialise(batch_df, "new-lines", spark)
        for lookup_df, join_keys in load_lookup_tables():
            enriched_df = lookup(
                enriched_df,
                lookup_df.join(
                    new_lines_df.select(*join_keys).distinct(), join_keys, "left_semi"
                ),
                join_keys,
                "inner",
            )
        return enriched_df.select(
            *LINE_KEY, "buyer_guid", "completedate", "linetype", *item_columns
        )

    lines_df = filter_billable_lines(
        read_input_stream(warehouse, data_dir, "order_lines")
    ).select(*LINE_KEY, "order_guid", "item_sku")
    return append_stream(
        deduplicate_stream(lines_df),
        warehouse.table("loaded_order_lines"),
        enrich_batch,
    )


def stream_order_totals(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain totals for each completed order, whether its header or its lines arrive first.

    Both streams are merged into one row per order, which is returned once it has a header and at
    least one line. A stream-stream join would hold all lines of a very large order in a single task.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    headers_df = read_input_stream(warehouse, data_dir, "order_headers").filter(
        is_completed_order()
    )
    headers_df = headers_df.select(
        "client_key", F.col("clientguid").alias("order_guid"), "completedate"
    )
    lines_df = filter_billable_lines(
        read_input_stream(warehouse, data_dir, "order_lines")
    ).select(
        *ORDER_KEY,
        "line_guid",
        F.lit(1).alias("line_count"),
        F.col("quantity").alias("units"),
        (F.col("quantity") * F.col("listprice")).alias("list_total"),
        F.col("miscallowance").alias("discount_total"),
    )
    events_df = deduplicate_stream(
        headers_df.unionByName(lines_df, allowMissingColumns=True)
    )
    totals_df = merge_stream(
        events_df, warehouse.table("order_totals"), _ORDER_TOTALS_MERGE
    )
    return totals_df.dropna(subset=["completedate", "line_count"])


def stream_first_purchase_year(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain each user's first and last purchase, regardless of how late events arrive."""
    warehouse = Warehouse(spark, warehouse_dir)
    spans_df = compute_purchase_spans(
        read_input_stream(warehouse, data_dir, "purchase_export")
    )
    return upsert_stream(spans_df, warehouse.table("first_purchases"), ["user_id"])
