"""Audits that explain which records the order load rejects, duplicates or misses."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toolcast.functions.accounts import is_real_customer
from toolcast.functions.common import null_as_false
from toolcast.functions.dates import days_between, to_month_index, truncate_to_month
from toolcast.functions.orders import (
    is_completed_order,
    is_not_deleted,
    is_valid_listing,
)
from toolcast.operators.joins import lookup, flag_matching_keys
from toolcast.plans.orders.buyers import BUYER_KEY
from toolcast.plans.orders.lines import (
    LINE_KEY,
    ORDER_KEY,
    filter_active_accounts,
    get_sale_line_types,
    with_line_keys,
)
from toolcast.sources.inputs import validate_input_schemas, read_input
from toolcast.sources.scratch import materialise
from toolcast.sources.tables import Warehouse

logger = logging.getLogger(__name__)

QUARANTINE = "order_line_quarantine"
ACCOUNT_KEY = ("client_key", "clientguid")
OK = "ok"


def validate_order_lines(
    lines: DataFrame,
    headers: DataFrame,
    line_types: DataFrame,
    accounts: DataFrame,
    catalog: DataFrame,
) -> DataFrame:
    """Return each distinct order line with its row count (`copies`) and first failed rule or "ok" (`verdict`)."""
    active_shops = accounts.filter(is_not_deleted()).select(
        "client_key", F.col("clientguid").alias("shopref")
    )
    buyers = filter_active_accounts(accounts).select(
        "client_key",
        F.col("clientguid").alias("buyer_guid"),
        "shopref",
        is_real_customer().alias("is_real"),
    )
    buyers = flag_matching_keys(
        buyers.distinct(), active_shops, ["client_key", "shopref"], "has_shop"
    )
    is_complete = is_completed_order() & F.col("completedate").isNotNull()
    orders = headers.select("client_key", "clientguid", "custidclientguid", is_complete)
    orders = lookup(
        orders.toDF(*ORDER_KEY, "buyer_guid", "is_complete").distinct(),
        buyers,
        BUYER_KEY,
    )
    valid_items = catalog.filter(is_valid_listing()).select(
        F.col("item").alias("item_sku")
    )

    distinct_lines = with_line_keys(
        lines.groupBy(*lines.columns).agg(F.count("*").alias("copies"))
    )
    enriched_lines = lookup(
        distinct_lines, orders.withColumn("has_header", F.lit(True)), ORDER_KEY
    )
    enriched_lines = flag_matching_keys(
        enriched_lines, get_sale_line_types(line_types), LINE_KEY, "has_type"
    )
    enriched_lines = flag_matching_keys(
        enriched_lines, valid_items, ["item_sku"], "has_item"
    )
    validation_rules = {
        "deleted_line": is_not_deleted(),
        "bad_quantity": F.col("quantity") > 0,
        "no_header": F.col("has_header"),
        "not_completed": F.col("is_complete"),
        "no_line_type": F.col("has_type"),
        "unknown_item": F.col("has_item"),
        "no_buyer": F.col("is_real").isNotNull(),
        "no_shop": F.col("has_shop"),
        "pseudo_customer": F.col("is_real"),
    }
    failures = (
        F.when(~null_as_false(is_valid), reason)
        for reason, is_valid in validation_rules.items()
    )
    return enriched_lines.select(
        *distinct_lines.columns, F.coalesce(*failures, F.lit(OK)).alias("verdict")
    )


def with_order_count(accounts: DataFrame, headers: DataFrame) -> DataFrame:
    """Add `order_count`, the number of distinct completed customer orders per account."""
    by_account = headers.filter(is_completed_order()).groupBy(
        "client_key", "custidclientguid"
    )
    counts = by_account.agg(F.count_distinct("clientguid").alias("order_count")).toDF(
        *ACCOUNT_KEY, "order_count"
    )
    return accounts.join(counts, list(ACCOUNT_KEY), "left").fillna({"order_count": 0})


def order_line_quarantine(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each order line's validation result and write rejected lines to the quarantine table for repair."""
    table_names = (
        "order_lines",
        "order_headers",
        "order_line_types",
        "accounts",
        "item_catalog",
    )
    validate_input_schemas(spark, data_dir, table_names)
    sources = [read_input(spark, data_dir, name) for name in table_names]
    validated_lines = materialise(validate_order_lines(*sources), "verdicts")
    Warehouse(spark, warehouse_dir).table(QUARANTINE).replace(
        validated_lines.filter(F.col("verdict") != OK)
    )
    logger.info(
        "Order lines per verdict: %s",
        dict(sorted(validated_lines.groupBy("verdict").count().collect())),
    )
    return validated_lines.select(
        "client_key", F.col("line_guid").alias("clientguid"), "verdict", "copies"
    )


def pseudo_customer_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the lenient and strict filters for cash and walk-in accounts, with each account's order count."""
    flagged_accounts = read_input(spark, data_dir, "accounts").select(
        *ACCOUNT_KEY,
        is_real_customer().alias("kept"),
        is_real_customer(strict=True).alias("kept_strict"),
    )
    return with_order_count(
        flagged_accounts.distinct(), read_input(spark, data_dir, "order_headers")
    )


def party_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag accounts with no party link (orders are left out of the features) or several (orders are duplicated)."""
    accounts = read_input(spark, data_dir, "accounts").select(
        *ACCOUNT_KEY, F.lit(True).alias("is_account")
    )
    links = read_input(spark, data_dir, "party_links").select(
        F.col("clientkey").alias("client_key"),
        "clientguid",
        "partyid",
        F.lit(False).alias("is_account"),
    )
    link_counts = (
        accounts.unionByName(links, allowMissingColumns=True)
        .groupBy(*ACCOUNT_KEY)
        .agg(
            F.bool_or("is_account").alias("in_accounts"),
            F.count_if(~F.col("is_account")).alias("link_rows"),
            F.count_distinct("partyid").alias("parties"),
        )
    )
    status = (
        F.when(F.col("parties") == 0, "unlinked")
        .when(F.col("parties") > 1, "conflict")
        .when(F.col("link_rows") > 1, "repeated")
        .otherwise(OK)
    )
    return with_order_count(
        link_counts.withColumn("status", status),
        read_input(spark, data_dir, "order_headers"),
    )


def late_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders that arrived on time, within the reload window or too late, per franchise and month."""
    orders = (
        read_input(spark, data_dir, "order_headers")
        .filter(is_completed_order() & F.col("completedate").isNotNull())
        .select("client_key", "clientguid", "completedate", "syncdate")
        .distinct()
    )
    months_late = to_month_index("syncdate") - to_month_index("completedate")
    return orders.groupBy(
        "client_key", truncate_to_month("completedate").alias("order_month")
    ).agg(
        F.count("*").alias("order_count"),
        F.count_if(months_late <= 0).alias("on_time"),
        F.count_if(months_late == 1).alias("caught_by_reload"),
        F.count_if(months_late > 1).alias("missed"),
        F.max(days_between("completedate", "syncdate")).alias("max_delay_days"),
    )
