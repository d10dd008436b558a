"""Device ownership history.

Placeholder serials such as 000000000000 account for a large share of sales. These jobs
treat them like any other serial and rely on the ordered operators to handle the skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toolcast.functions.common import MONEY_TOTAL_TYPE, to_flag
from toolcast.functions.dates import days_between
from toolcast.functions.orders import SALE, TRADE_IN
from toolcast.operators.asof import asof_join
from toolcast.operators.graph import walk_to_roots
from toolcast.operators.joins import lookup
from toolcast.operators.ordered import next_row, scan, sum_before
from toolcast.plans.devices.releases import read_status_log
from toolcast.plans.ledger import (
    LEDGER_ORDER,
    device_rows,
    is_device,
    is_sale,
    read_corrected_ledger,
    read_ledger,
)
from toolcast.sources.scratch import materialise


def device_ownership_periods(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each device's ownership periods, from purchase until trade-in or the next sale."""
    transactions = device_rows(
        read_corrected_ledger(spark, data_dir, warehouse_dir)
    ).select(
        *LEDGER_ORDER,
        "partyid",
        "linetype",
        F.col("serialnumber_fuzzy").alias("serialnumber"),
    )
    history = scan(
        materialise(transactions.dropna(subset=["serialnumber"]), "dealings"),
        ["serialnumber"],
        LEDGER_ORDER,
        earlier_sales=sum_before(to_flag(is_sale())),
        end=next_row("completedate", "linetype"),
    )
    return history.filter(is_sale()).select(
        "idx",
        "serialnumber",
        "partyid",
        (F.col("earlier_sales") + 1).cast("int").alias("owner_number"),
        F.col("completedate").alias("owned_from"),
        F.col("end.completedate").alias("owned_to"),
        F.col("end.linetype").alias("ended_by"),
    )


def update_owner_attribution(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Attribute each status record to the customer who owned the device at the end of the update date."""
    records = read_status_log(spark, data_dir).select(
        "recordid",
        "serialnumber",
        "update_date",
        F.date_add("update_date", 1).cast("timestamp_ntz").alias("day_end"),
    )
    records = materialise(records, "decoded-records")
    transactions = (
        read_ledger(spark, data_dir, warehouse_dir)
        .filter(is_device())
        .select(
            *LEDGER_ORDER,
            "partyid",
            "linetype",
            F.col("serialnumber_adj").alias("serialnumber"),
        )
    )
    joined = asof_join(
        records,
        transactions,
        ["serialnumber"],
        ("day_end", "recordid"),
        LEDGER_ORDER,
        "last",
    )
    is_owned = F.col("last.linetype") == SALE
    status = (
        F.when(
            F.col("serialnumber").isNull() | F.col("update_date").isNull(), "unreadable"
        )
        .when(F.col("last").isNull(), "unsold")
        .when(is_owned, "owned")
        .otherwise("traded_in")
    )
    return joined.select(
        "recordid",
        "serialnumber",
        "update_date",
        status.alias("status"),
        F.when(is_owned, F.col("last.partyid")).alias("partyid"),
        F.when(is_owned, days_between("last.completedate", "update_date")).alias(
            "days_owned"
        ),
    )


def link_previous_sales(ledger: DataFrame) -> DataFrame:
    """Return each device sale with `previous_idx`, the prior sale of the device that was traded in for it."""
    devices = device_rows(ledger).select(
        *LEDGER_ORDER, "partyid", "linetype", "item_price", "serialnumber_adj"
    )
    trade_ins = (
        devices.filter(
            (F.col("linetype") == TRADE_IN) & F.col("serialnumber_adj").isNotNull()
        )
        .groupBy("partyid", "completedate")
        .agg(F.max_by("serialnumber_adj", "idx").alias("traded_serial"))
    )
    sales = materialise(
        lookup(devices.filter(is_sale()), trade_ins, ["partyid", "completedate"]),
        "sales",
    )
    candidate_sales = sales.select(
        *LEDGER_ORDER, F.col("serialnumber_adj").alias("traded_serial")
    )
    trade_in_sales = sales.filter(F.col("traded_serial").isNotNull())
    linked_sales = asof_join(
        trade_in_sales,
        candidate_sales,
        ["traded_serial"],
        LEDGER_ORDER,
        LEDGER_ORDER,
        "previous",
    )
    all_sales = linked_sales.unionByName(
        sales.filter(F.col("traded_serial").isNull()), allowMissingColumns=True
    )
    return all_sales.select(
        "idx", "item_price", F.col("previous.idx").alias("previous_idx")
    )


def trade_in_chains(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Trace each device sale through its trade-ins to the root sale, and sum the prices along the chain."""
    sales = materialise(
        link_previous_sales(read_ledger(spark, data_dir, warehouse_dir)), "predecessors"
    )
    nodes = sales.select(
        F.col("idx").alias("node"),
        F.col("previous_idx").alias("parent"),
        to_flag(F.col("previous_idx").isNotNull()).alias("depth"),
        F.coalesce("item_price", F.lit(0)).cast(MONEY_TOTAL_TYPE).alias("chain_value"),
    )
    chains = walk_to_roots(nodes, ["depth", "chain_value"]).withColumnsRenamed(
        {"node": "idx", "root": "root_idx"}
    )
    return sales.join(chains, "idx").select(
        "idx", "previous_idx", "root_idx", "depth", "chain_value"
    )
