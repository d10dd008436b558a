"""Ledger completeness checks: null rates and reconciliation with other systems."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from toolcast.functions.common import safe_divide, sum_where
from toolcast.functions.orders import user_id
from toolcast.operators.joins import flag_matching_keys
from toolcast.plans.devices.opportunities import read_opportunities
from toolcast.plans.devices.releases import read_status_log
from toolcast.plans.ledger import is_device, read_corrected_ledger, read_ledger
from toolcast.plans.orders.buyers import compute_purchase_spans
from toolcast.sources.inputs import read_input

# Columns that the feature jobs require on all rows and on device rows, respectively.
REQUIRED_COLUMNS = (
    "partyid",
    "shoppartyid",
    "shopguid",
    "callday",
    "country",
    "family",
    "major",
    "item_price",
)
REQUIRED_DEVICE_COLUMNS = ("tier", "serialnumber_adj")


def ledger_null_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report the null count and null rate of each required column per franchise and year."""

    def count_nulls(column_name: str) -> Column:
        is_checked = (
            is_device() if column_name in REQUIRED_DEVICE_COLUMNS else F.lit(True)
        )
        return F.struct(
            F.lit(column_name).alias("column_name"),
            F.count_if(is_checked).alias("checked_rows"),
            F.count_if(is_checked & F.col(column_name).isNull()).alias("null_rows"),
        )

    grouped = read_ledger(spark, data_dir, warehouse_dir).groupBy(
        "bpn", F.year("completedate").alias("order_year")
    )
    null_counts = grouped.agg(
        F.array(*map(count_nulls, REQUIRED_COLUMNS + REQUIRED_DEVICE_COLUMNS)).alias(
            "tallies"
        )
    )
    report = null_counts.select("bpn", "order_year", F.inline("tallies"))
    return report.withColumn("null_share", safe_divide("null_rows", "checked_rows"))


def serial_match_coverage(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count device rows with a serial, and their status log and opportunity matches, per model and year."""
    serial = F.col("serialnumber_fuzzy")
    serials = (
        read_corrected_ledger(spark, data_dir, warehouse_dir)
        .filter(is_device())
        .groupBy(
            "base_model",
            F.year("completedate").alias("order_year"),
            serial.alias("serialnumber"),
        )
        .agg(
            F.count("*").alias("rows"),
            F.count_if(~serial.eqNullSafe(F.col("serialnumber_adj"))).alias(
                "corrected"
            ),
        )
    )
    serials = flag_matching_keys(
        serials, read_status_log(spark, data_dir), ["serialnumber"], "is_logged"
    )
    serials = flag_matching_keys(
        serials,
        read_opportunities(spark, data_dir, warehouse_dir),
        ["serialnumber"],
        "is_listed",
    )
    return serials.groupBy("base_model", "order_year").agg(
        F.sum("rows").alias("device_rows"),
        sum_where("rows", F.col("serialnumber").isNotNull()).alias("with_serial"),
        F.sum("corrected").alias("corrected"),
        sum_where("rows", F.col("is_logged")).alias("in_log"),
        sum_where("rows", F.col("is_listed")).alias("in_opportunities"),
    )


def export_ledger_reconciliation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconcile first purchase years between the export and the ledger, flagging customers missing from either."""
    export_years = compute_purchase_spans(
        read_input(spark, data_dir, "purchase_export")
    )
    export_years = export_years.select(
        "user_id", F.col("first_purchase_year").alias("export_first_year")
    )
    by_user = read_ledger(spark, data_dir, warehouse_dir).groupBy(
        user_id("bpn", "guid").alias("user_id")
    )
    ledger_years = by_user.agg(F.year(F.min("completedate")).alias("ledger_first_year"))

    export_year = F.col("export_first_year")
    ledger_year = F.col("ledger_first_year")
    status = (
        F.when(ledger_year.isNull(), "export_only")
        .when(export_year.isNull(), "ledger_only")
        .when(export_year < ledger_year, "export_earlier")
        .when(export_year == ledger_year, "same_year")
        .otherwise("ledger_earlier")
    )
    return export_years.join(ledger_years, "user_id", "full").withColumn(
        "status", status
    )
