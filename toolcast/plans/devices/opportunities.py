"""Jobs for the opportunity list: devices in the field that are tracked as sales leads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toolcast.functions.common import null_as_false
from toolcast.functions.devices import model_tier, parse_base_model
from toolcast.functions.orders import TRADE_IN
from toolcast.functions.serials import decode_hex, validate_serial, without
from toolcast.operators.extremes import last_row_by
from toolcast.operators.joins import lookup
from toolcast.plans.ledger import (
    LEDGER_ORDER,
    device_rows,
    is_sale,
    read_corrected_ledger,
)
from toolcast.sources.inputs import read_input
from toolcast.sources.tables import Warehouse, get_warehouse_table

OPPORTUNITY_LIST = "opportunity_list"


def classify_opportunities(opportunities: DataFrame) -> DataFrame:
    """Add the device model and tier, the decoded and validated serials, and the phone number without hyphens."""
    return (
        opportunities.withColumn("base_model", parse_base_model("platform"))
        .withColumn("tier", model_tier("base_model"))
        .withColumn(
            "serialnumber_tmp", F.upper(decode_hex("cartridgeelectronicserialnumber"))
        )
        .withColumn("serialnumber", validate_serial("serialnumber_tmp"))
        .withColumn("phonenumber_adj", without("customerphone", "-"))
    )


def read_opportunities(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Read the opportunity list table if it exists, otherwise classify the input opportunities."""
    table = get_warehouse_table(spark, data_dir, warehouse_dir, OPPORTUNITY_LIST)
    return (
        table.read()
        if table.exists()
        else classify_opportunities(read_input(spark, data_dir, "opportunities"))
    )


def opportunity_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the opportunity list table, enriching each lead with model, tier, serial and phone number."""
    table = Warehouse(spark, warehouse_dir).table(OPPORTUNITY_LIST)
    table.replace(classify_opportunities(read_input(spark, data_dir, "opportunities")))
    return table.read().select(
        "opportunityid",
        "upgradedate",
        "base_model",
        "tier",
        "serialnumber_tmp",
        "serialnumber",
        "phonenumber_adj",
    )


def get_last_buyers(ledger: DataFrame) -> DataFrame:
    """Return the distinct buyer count, latest `sale` and latest trade-in time for each corrected serial."""
    by_party = device_rows(ledger).groupBy(
        F.col("serialnumber_fuzzy").alias("serialnumber"), "partyid"
    )
    latest_per_party = by_party.agg(
        last_row_by(LEDGER_ORDER, ["partyid", "shoppartyid"], where=is_sale()).alias(
            "sale"
        ),
        F.max(F.when(F.col("linetype") == TRADE_IN, F.col("completedate"))).alias(
            "traded_in_at"
        ),
    )
    return latest_per_party.groupBy("serialnumber").agg(
        F.count("sale").alias("buyers"),
        F.max("sale").alias("sale"),
        F.max("traded_in_at").alias("traded_in_at"),
    )


def opportunity_owner_match(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Match each lead to the customer and shop that last bought its device, and flag subsequent trade-ins."""
    owners = get_last_buyers(read_corrected_ledger(spark, data_dir, warehouse_dir))
    return lookup(
        read_opportunities(spark, data_dir, warehouse_dir), owners, ["serialnumber"]
    ).select(
        "opportunityid",
        "serialnumber",
        F.coalesce("buyers", F.lit(0)).alias("buyers"),
        "sale.partyid",
        "sale.shoppartyid",
        F.col("sale.completedate").alias("sold_at"),
        null_as_false(F.col("traded_in_at") > F.col("sale.completedate")).alias(
            "traded_in"
        ),
    )
