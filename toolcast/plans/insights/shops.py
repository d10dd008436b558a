"""Technician shop history and peer purchase metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from toolcast.functions.common import to_flag
from toolcast.operators.joins import lookup
from toolcast.operators.ordered import (
    last_before,
    min_before,
    next_row,
    rows_before,
    scan,
    sum_before,
)
from toolcast.periods import QUARTER_DAYS
from toolcast.plans.ledger import (
    LEDGER_ORDER,
    filter_device_sales,
    is_device,
    order_day,
    read_ledger,
    shop_rows,
)
from toolcast.sources.scratch import materialise

PEER_DAYS = QUARTER_DAYS - 1


def technician_shop_spells(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build each customer's shop history, with one row per spell (consecutive purchases at the same shop)."""
    rows = shop_rows(read_ledger(spark, data_dir, warehouse_dir))
    rows = rows.select(
        "partyid", "shoppartyid", *LEDGER_ORDER, to_flag(is_device()).alias("device")
    )
    running_totals = scan(
        materialise(rows, "shop-rows"),
        ["partyid"],
        LEDGER_ORDER,
        rows_before=rows_before(),
        devices_before=sum_before(F.col("device")),
        started=min_before(F.col("completedate")),
        next=next_row("shoppartyid", "completedate"),
    )
    # A spell's totals are the running totals at its last row minus those at the end of the previous spell.
    spell_ends = running_totals.filter(
        ~F.col("next.shoppartyid").eqNullSafe(F.col("shoppartyid"))
    ).select(
        *("partyid", "shoppartyid", "completedate", "next"),
        F.coalesce("started", "completedate").alias("started"),
        (F.col("rows_before") + 1).alias("rows"),
        (F.col("devices_before") + F.col("device")).alias("devices"),
    )
    spells = scan(
        materialise(spell_ends, "spell-ends"),
        ["partyid"],
        ["rows"],
        spells_before=rows_before(),
        before=last_before(F.struct("rows", "devices", "next")),
    )
    return spells.select(
        "partyid",
        (F.col("spells_before") + 1).cast("int").alias("spell_number"),
        "shoppartyid",
        F.coalesce("before.next.completedate", "started").alias("first_order"),
        F.col("completedate").alias("last_order"),
        (F.col("rows") - F.coalesce("before.rows", F.lit(0))).alias("row_count"),
        (F.col("devices") - F.coalesce("before.devices", F.lit(0))).alias(
            "device_rows"
        ),
        F.col("next.shoppartyid").alias("next_shoppartyid"),
    )


def shop_peer_purchases(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """For each device sale, count the peers at the same shop who bought a device in the trailing quarter.

    Peer metrics are the shop's totals minus the buyer's own, which avoids a self-join on sales. Both
    come from daily aggregates, so every window is bounded by the number of calendar days.
    """
    sales = filter_device_sales(shop_rows(read_ledger(spark, data_dir, warehouse_dir)))
    sales = materialise(
        sales.select("idx", "partyid", "shoppartyid", "base_model", order_day()),
        "shop-sales",
    )
    keys_by_metric = {
        "shop_sales": ["shoppartyid"],
        "shop_model_sales": ["shoppartyid", "base_model"],
        "own_sales": ["shoppartyid", "partyid"],
        "own_model_sales": ["shoppartyid", "partyid", "base_model"],
    }
    buyer_days = sales.select("shoppartyid", "partyid", "day").distinct()
    enriched_sales = lookup(
        sales, _summarize_shop_days(buyer_days), ["shoppartyid", "day"]
    )
    for metric, keys in keys_by_metric.items():
        enriched_sales = lookup(
            enriched_sales, _count_recent_sales(sales, keys, metric), [*keys, "day"]
        )

    peer_sales = F.col("shop_sales") - F.col("own_sales")
    was_sole_buyer = F.col("last.sole_buyer") == F.col("partyid")
    last_peer_day = F.when(was_sole_buyer, F.col("last.day_before_streak")).otherwise(
        F.col("last.day")
    )
    return enriched_sales.select(
        *("idx", "partyid", "shoppartyid"),
        peer_sales.alias("peer_sales"),
        (F.col("shop_buyers") - to_flag(F.col("own_sales") > 0)).alias("peer_buyers"),
        (F.col("shop_model_sales") - F.col("own_model_sales")).alias(
            "same_model_sales"
        ),
        F.when(peer_sales > 0, F.datediff("day", last_peer_day)).alias(
            "days_since_peer"
        ),
    )


def _count_recent_sales(
    sales: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Count sales in the trailing quarter for each key and sale day, excluding the day itself."""
    trailing_window = (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date("day"))
        .rangeBetween(-PEER_DAYS, -1)
    )
    daily_counts = sales.groupBy(*keys, "day").count()
    return daily_counts.select(
        *keys,
        "day",
        F.coalesce(F.sum("count").over(trailing_window), F.lit(0)).alias(output_col),
    )


def _summarize_shop_days(buyer_days: DataFrame) -> DataFrame:
    """Return the trailing-quarter distinct buyer count and previous sale day (`last`) per shop and sale day.

    If the previous sale day had a single buyer, `last` also holds the shop's latest earlier day with a different buyer.
    """
    # A purchase counts its buyer until it leaves the trailing quarter or is superseded by their next purchase.
    next_purchase_day = F.lead("day").over(
        Window.partitionBy("shoppartyid", "partyid").orderBy("day")
    )
    intervals = buyer_days.withColumn(
        "last_counted", F.least(F.date_add("day", PEER_DAYS), next_purchase_day)
    )
    events = intervals.selectExpr(
        "shoppartyid",
        "stack(3, day, 0, partyid, day + 1, 1, NULL, last_counted + 1, -1, NULL) AS (day, change, buyer)",
    )
    daily_totals = events.groupBy("shoppartyid", "day").agg(
        F.sum("change").alias("change"),
        F.count("buyer").alias("buyers"),
        F.when(F.count("buyer") == 1, F.min("buyer")).alias("sole_buyer"),
    )
    shop_window = Window.partitionBy("shoppartyid").orderBy("day")
    sale_days = daily_totals.withColumn(
        "shop_buyers", F.sum("change").over(shop_window)
    ).filter(F.col("buyers") > 0)

    is_streak_start = ~F.col("sole_buyer").eqNullSafe(
        F.lag("sole_buyer").over(shop_window)
    )
    streaks = sale_days.withColumn(
        "day_before_streak", F.when(is_streak_start, F.lag("day").over(shop_window))
    )
    streaks = streaks.withColumn(
        "day_before_streak", F.max("day_before_streak").over(shop_window)
    )
    previous_sale_day = F.lag(F.struct("day", "sole_buyer", "day_before_streak")).over(
        shop_window
    )
    return streaks.select(
        "shoppartyid", "day", "shop_buyers", previous_sale_day.alias("last")
    )
