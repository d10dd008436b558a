"""Order enrichment with buyer profiles and customer tenure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toolcast.functions.accounts import (
    age_at,
    parse_birthdate_key,
    credited_account,
    shop_account,
    shop_owner_flag,
)
from toolcast.functions.dates import is_valid_epoch_ms, year_from_epoch_ms
from toolcast.functions.orders import user_id
from toolcast.operators.joins import lookup
from toolcast.sources.inputs import read_input

NO_SHOP_TYPE = "none"
BUYER_KEY = ("client_key", "buyer_guid")


def get_dated_orders(headers: DataFrame) -> DataFrame:
    """Return one row per order that has a completion time, with its `order_guid` and `buyer_guid`."""
    orders = headers.filter(F.col("completedate").isNotNull()).select(
        "client_key",
        F.col("clientguid").alias("order_guid"),
        F.col("custidclientguid").alias("buyer_guid"),
        "completedate",
    )
    return orders.distinct()


def build_buyer_profiles(
    accounts: DataFrame, shops: DataFrame, require_shop: bool
) -> DataFrame:
    """Build one row per account with the attributes used to enrich its orders. `shops` also holds account rows."""
    buyers = accounts.select(
        "client_key",
        F.col("clientguid").alias("buyer_guid"),
        credited_account().alias("guid"),
        shop_account().alias("shopguid"),
        shop_owner_flag().alias("shopowner"),
        parse_birthdate_key("birthdate").alias("born"),
        "custtypeid",
        "callday",
        "shopref",
    )
    shop_types = shops.select(
        "client_key",
        F.col("clientguid").alias("shopref"),
        F.col("shoptype").alias("shop_type"),
    )
    join_type = "inner" if require_shop else "left"
    profiles = lookup(
        buyers.distinct(), shop_types.distinct(), ["client_key", "shopref"], join_type
    )
    return profiles.fillna({"shop_type": NO_SHOP_TYPE}).drop("shopref")


def with_buyer(orders: DataFrame, profiles: DataFrame) -> DataFrame:
    """Inner join orders to buyer profiles, adding the order's year, month, quarter and buyer age at order time."""
    return lookup(orders, profiles, BUYER_KEY, "inner").withColumns(
        {
            "order_year": F.year("completedate"),
            "order_month": F.month("completedate"),
            "order_quarter": F.quarter("completedate"),
            "age": age_at("completedate", F.col("born")),
        }
    )


def compute_purchase_spans(purchase_export: DataFrame) -> DataFrame:
    """Compute each user's first and last purchase times from the full-history export (batch or streaming)."""
    valid_purchases = purchase_export.filter(
        F.col("user_id").isNotNull() & is_valid_epoch_ms("timestamp_ms")
    )
    spans = valid_purchases.groupBy("user_id").agg(
        F.min("timestamp_ms").alias("first_purchase_ms"),
        F.max("timestamp_ms").alias("last_purchase_ms"),
    )
    return spans.withColumn(
        "first_purchase_year", year_from_epoch_ms("first_purchase_ms")
    )


def with_first_purchase(df: DataFrame, purchase_export: DataFrame) -> DataFrame:
    """Add each user's `first_purchase_year` and `time_gap`, the years between that purchase and the order."""
    joined = lookup(
        df,
        compute_purchase_spans(purchase_export).select(
            "user_id", "first_purchase_year"
        ),
        ["user_id"],
    )
    return joined.withColumn(
        "time_gap", F.year("completedate") - F.col("first_purchase_year")
    )


def order_buyer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buyer profile for each dated order: age, shop, owner flag and credited account."""
    accounts = read_input(spark, data_dir, "accounts")
    orders = get_dated_orders(read_input(spark, data_dir, "order_headers"))
    return with_buyer(
        orders, build_buyer_profiles(accounts, accounts, require_shop=False)
    ).select(
        *("client_key", "order_guid", "order_year", "order_month", "order_quarter"),
        *("guid", "shopguid", "shopowner", "callday", "shop_type", "age"),
    )


def order_first_purchase_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer's first purchase year and tenure in years for each dated order."""
    credited_accounts = read_input(spark, data_dir, "accounts").select(
        "client_key",
        F.col("clientguid").alias("buyer_guid"),
        credited_account().alias("guid"),
    )
    orders = lookup(
        get_dated_orders(read_input(spark, data_dir, "order_headers")),
        credited_accounts.distinct(),
        BUYER_KEY,
    )
    orders = orders.withColumn(
        "user_id", user_id("client_key", F.coalesce("guid", "buyer_guid"))
    )
    enriched_orders = with_first_purchase(
        orders, read_input(spark, data_dir, "purchase_export")
    )
    return enriched_orders.select(
        "client_key", "order_guid", "user_id", "first_purchase_year", "time_gap"
    )


def first_purchase_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first purchase year from the full-history export."""
    return compute_purchase_spans(
        read_input(spark, data_dir, "purchase_export")
    ).select("user_id", "first_purchase_year")
