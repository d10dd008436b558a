"""Denormalisation of order lines.

The source data contains many exact duplicates. Each table is deduplicated before it is joined,
because duplicates would skew partitions and cause join fan-out.
"""

from __future__ import annotations

from dataclasses import dataclass, fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toolcast.functions.accounts import is_real_customer
from toolcast.functions.common import decode
from toolcast.functions.orders import (
    COMPANY_COUNTRIES,
    LINE_TYPES,
    is_billable_line,
    is_completed_order,
    is_not_deleted,
    is_valid_listing,
    product_codes,
)
from toolcast.functions.serials import finalise_serial, extract_serial, clean_raw_serial
from toolcast.operators.joins import lookup
from toolcast.plans.orders.buyers import (
    build_buyer_profiles,
    get_dated_orders,
    with_buyer,
)
from toolcast.sources.inputs import read_input

ORDER_KEY = ("client_key", "order_guid")
LINE_KEY = ("client_key", "line_guid")


@dataclass(frozen=True)
class OrderSources:
    """The order system's source tables. Field names match the input table names."""

    order_headers: DataFrame
    order_lines: DataFrame
    order_line_types: DataFrame
    accounts: DataFrame
    item_catalog: DataFrame
    franchises: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> OrderSources:
        """Read all source tables from `data_dir`."""
        return cls(*(read_input(spark, data_dir, table.name) for table in fields(cls)))


def get_completed_orders(headers: DataFrame) -> DataFrame:
    """Return one row per completed, non-deleted customer order."""
    return get_dated_orders(headers.filter(is_completed_order()))


def with_line_keys(lines: DataFrame) -> DataFrame:
    """Rename the source key columns to the join keys `line_guid`, `order_guid` and `item_sku`."""
    return lines.withColumnsRenamed(
        {
            "clientguid": "line_guid",
            "orderidclientguid": "order_guid",
            "partnumber": "item_sku",
        }
    )


def filter_billable_lines(lines: DataFrame) -> DataFrame:
    """Filter to non-deleted lines with a positive quantity. Does not deduplicate."""
    return with_line_keys(lines.filter(is_billable_line()))


def get_sale_line_types(line_types: DataFrame) -> DataFrame:
    """Return each line's non-deleted sale and trade-in types as `linetype`."""
    valid_types = line_types.filter(
        is_not_deleted() & F.col("linetypeid").isin(*LINE_TYPES)
    )
    return valid_types.select(
        "client_key",
        F.col("orderdetailid").alias("line_guid"),
        decode("linetypeid", LINE_TYPES).alias("linetype"),
    ).distinct()


def get_item_listings(catalog: DataFrame) -> DataFrame:
    """Return distinct catalog listings using the ledger's column names."""
    return catalog.select(
        F.col("item").alias("item_sku"),
        *product_codes("line"),
        F.col("curr_item_price").alias("item_price"),
        "base_model",
        "tier",
    ).distinct()


def filter_active_accounts(accounts: DataFrame) -> DataFrame:
    """Filter to non-deleted accounts with a non-deleted address."""
    return accounts.filter(is_not_deleted() & (F.col("addr_isdeleted") == 0))


def with_clean_serial(lines: DataFrame, prefix: str = "serialnumber") -> DataFrame:
    """Add a column for each `serialnumber` cleaning stage: `{prefix}_raw`, `{prefix}_cut` and `{prefix}_adj`."""
    return (
        lines.withColumn(f"{prefix}_raw", clean_raw_serial("serialnumber"))
        .withColumn(f"{prefix}_cut", extract_serial(f"{prefix}_raw"))
        .withColumn(f"{prefix}_adj", finalise_serial(f"{prefix}_cut"))
    )


def flatten_order_lines(
    sources: OrderSources, since: date | None = None, strict_names: bool = False
) -> DataFrame:
    """Denormalise the sale and trade-in lines of real customers' orders completed on or after `since`.

    A line entered twice still appears twice; callers deduplicate after selecting their columns.
    `strict_names` enables the strict rule for filtering out pseudo-customers.
    """
    headers = sources.order_headers
    if since:
        headers = headers.filter(F.col("completedate") >= since)
    customers = filter_active_accounts(sources.accounts).filter(
        is_real_customer(strict_names)
    )
    profiles = build_buyer_profiles(
        customers, sources.accounts.filter(is_not_deleted()), require_shop=True
    )
    countries = sources.franchises.select(
        "client_key", decode("company", COMPANY_COUNTRIES).alias("country")
    )
    orders = with_buyer(
        get_completed_orders(headers),
        lookup(profiles, countries.distinct(), ["client_key"]),
    )

    lines = filter_billable_lines(sources.order_lines).select(
        *(*LINE_KEY, "order_guid", "item_sku", "serialnumber"),
        F.col("listprice").alias("sale_list_price"),
        F.col("miscallowance").alias("discount_amount"),
    )
    lines = lookup(lines.distinct(), orders, ORDER_KEY, "inner")
    lines = lookup(
        lines,
        get_item_listings(sources.item_catalog.filter(is_valid_listing())),
        ["item_sku"],
        "inner",
    )
    lines = lookup(
        lines, get_sale_line_types(sources.order_line_types), LINE_KEY, "inner"
    )
    return lines.withColumnRenamed("client_key", "bpn")


def order_lines_denormalise(
    spark: SparkSession, data_dir: str, strict_names: bool = False
) -> DataFrame:
    """Flatten all completed orders into distinct sale and trade-in rows with item attributes and country."""
    lines = flatten_order_lines(
        OrderSources.read(spark, data_dir), strict_names=strict_names
    ).select(
        *(
            "bpn",
            "buyer_guid",
            "completedate",
            "item_sku",
            "linetype",
            "sale_list_price",
            "discount_amount",
        ),
        *("family", "major", "minor", "item_price", "base_model", "tier", "country"),
    )
    return lines.distinct()


def order_serial_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the serial number on each order line and return the result of every cleaning stage."""
    lines_with_serial = read_input(spark, data_dir, "order_lines").filter(
        F.col("serialnumber").isNotNull()
    )
    lines = lines_with_serial.select(
        "client_key", "clientguid", "serialnumber"
    ).distinct()
    return with_clean_serial(lines, "serial").drop("serialnumber")
