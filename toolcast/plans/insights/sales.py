"""Sales figures and call lists for franchises."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from toolcast.functions.common import sum_money
from toolcast.functions.dates import days_between
from toolcast.functions.orders import TRADE_IN
from toolcast.operators.extremes import get_latest_per_key
from toolcast.periods import DEFAULT_RUN_DATE, TRAILING_DAYS
from toolcast.plans.features.loyalty import ROUTE_DAYS
from toolcast.plans.ledger import (
    LEDGER_ORDER,
    filter_device_sales,
    is_device,
    is_sale,
    read_ledger,
)


def franchise_sales_rollup(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Roll up sales, trade-ins, devices and buyers by year, country and franchise, with all subtotals.

    `group_level` is the number of those three columns that a row is grouped by.
    """
    dimensions = ("order_year", "country", "bpn")
    ledger = read_ledger(spark, data_dir, warehouse_dir).withColumn(
        "order_year", F.year("completedate")
    )
    # Pre-aggregate order lines per buyer, because the rollup duplicates its input once per level.
    buyer_totals = ledger.groupBy(*dimensions, "partyid").agg(
        F.sum(F.when(is_sale(), F.col("item_price"))).alias("sold"),
        F.sum(F.when(F.col("linetype") == TRADE_IN, F.col("item_price"))).alias(
            "traded_in"
        ),
        F.count_if(is_sale() & is_device()).alias("devices"),
    )
    totals = buyer_totals.rollup(*dimensions).agg(
        (len(dimensions) - F.bit_count(F.grouping_id())).alias("group_level"),
        sum_money("sold").alias("sale_value"),
        sum_money("traded_in").alias("trade_in_value"),
        F.sum("devices").alias("devices_sold"),
        F.count_distinct("partyid").alias("buyers"),
    )
    return totals.select(
        "group_level",
        *dimensions,
        "sale_value",
        "trade_in_value",
        "devices_sold",
        "buyers",
    )


def upgrade_call_list(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    list_length: int = 5,
) -> DataFrame:
    """Return the active customers who have owned their device longest, per franchise and route day."""
    ledger = read_ledger(spark, data_dir, warehouse_dir).filter(
        F.col("completedate") < run_date
    )
    age_days = days_between("completedate", F.lit(run_date))
    recent_orders = ledger.filter(
        F.col("partyid").isNotNull() & (age_days <= TRAILING_DAYS)
    )
    on_route = get_latest_per_key(
        recent_orders, ["partyid"], LEDGER_ORDER, ["bpn", "callday"]
    )
    on_route = on_route.filter(F.col("callday").between(*ROUTE_DAYS)).select(
        "partyid", "bpn", "callday"
    )
    latest_devices = get_latest_per_key(
        filter_device_sales(ledger), ["partyid"], LEDGER_ORDER, ["base_model"]
    )
    owners = on_route.join(
        latest_devices.select("partyid", "base_model", age_days.alias("gap_day")),
        "partyid",
    )

    # Spark also applies this rank limit before the shuffle, so large franchises do not cause skew.
    rank = F.row_number().over(
        Window.partitionBy("bpn", "callday").orderBy(F.desc("gap_day"), "partyid")
    )
    ranked = owners.select(
        "bpn", "callday", rank.alias("list_rank"), "partyid", "base_model", "gap_day"
    )
    return ranked.filter(F.col("list_rank") <= list_length)
