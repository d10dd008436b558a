"""Skew detection for the ledger's join keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from toolcast.functions.common import safe_divide
from toolcast.plans.ledger import read_ledger

JOIN_KEYS = ("bpn", "item_sku", "partyid", "serialnumber_adj", "shoppartyid")


def ledger_hot_keys(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    list_length: int = 5,
) -> DataFrame:
    """List the most frequent values of each ledger join key to expose placeholder shops, parties and serials."""
    ledger = read_ledger(spark, data_dir, warehouse_dir)
    key_values = ledger.select(
        *(F.col(key).cast("string") for key in JOIN_KEYS)
    ).unpivot([], None, "key", "value")
    counts = (
        key_values.dropna().groupBy("key", "value").agg(F.count("*").alias("row_count"))
    )
    # Spark also applies the rank limit before the shuffle, so no single task processes all values of a key.
    rank = F.row_number().over(
        Window.partitionBy("key").orderBy(F.desc("row_count"), "value")
    )
    top_n = counts.select("key", rank.alias("list_rank"), "value", "row_count").filter(
        F.col("list_rank") <= list_length
    )
    return top_n.withColumn(
        "share", safe_divide("row_count", ledger.agg(F.count("*")).scalar())
    )
