"""Streaming jobs for device status records and serial number guesses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toolcast.functions.serials import decode_device_serial
from toolcast.operators.extremes import last_row_by
from toolcast.plans.devices.releases import RELEASE_KEY, decode_status_log
from toolcast.plans.ledger import get_ledger_table, store_best_serials
from toolcast.sources.tables import MergeSpec, Warehouse
from toolcast.streaming.arrivals import deduplicate_stream
from toolcast.streaming.feeds import read_input_stream
from toolcast.streaming.sinks import merge_stream, upsert_stream

SERIAL_ORPHANS = "serial_guess_orphans"

_SERIAL_GUESS_MERGE = MergeSpec(
    ["idx"],
    {"serialnumber_fuzzy": "max(serialnumber_fuzzy)", "guesses": "sum(guesses)"},
)


def stream_device_release_state(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain the latest status record per device and release. Out-of-order records never overwrite newer ones."""
    warehouse = Warehouse(spark, warehouse_dir)
    status_df = decode_status_log(
        read_input_stream(warehouse, data_dir, "device_status_log")
    )
    releases_df = (
        status_df.dropna(subset=[*RELEASE_KEY, "bundleupdatedate"])
        .groupBy(*RELEASE_KEY)
        .agg(
            last_row_by(["bundleupdatedate", "recordid"], ["subscribedstatus"]).alias(
                "newest"
            ),
            F.count("*").alias("record_count"),
        )
    )
    state_df = releases_df.select(
        *(
            *RELEASE_KEY,
            "newest.recordid",
            "newest.bundleupdatedate",
            "newest.subscribedstatus",
            "record_count",
        ),
        decode_device_serial("deviceid").alias("serialnumber"),
    )
    return upsert_stream(state_df, warehouse.table("device_release_state"), RELEASE_KEY)


def stream_serial_corrections(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply incoming serial guesses to the ledger and return each row's best guess with its outcome.

    After the last available micro-batch, the best guesses are compared with the stored serials and
    changed month partitions are rewritten. Unmatched guesses are stored in a separate table until
    their ledger rows are loaded.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    guesses_df = (
        read_input_stream(warehouse, data_dir, "serial_guesses")
        .dropna()
        .toDF("idx", "serialnumber_fuzzy")
    )
    corrections_table = warehouse.table("serial_corrections")
    new_guesses_df = deduplicate_stream(guesses_df).withColumn("guesses", F.lit(1))
    best_guesses_df = merge_stream(
        new_guesses_df, corrections_table, _SERIAL_GUESS_MERGE
    )

    ledger_table = get_ledger_table(warehouse, data_dir)
    store_best_serials(
        ledger_table,
        best_guesses_df.withColumnRenamed("serialnumber_fuzzy", "serialnumber_guess"),
    )
    outcomes_df = _with_outcome(best_guesses_df, ledger_table.read())
    warehouse.table(SERIAL_ORPHANS).replace(
        outcomes_df.filter(F.col("outcome") == "orphan").drop("outcome")
    )
    return outcomes_df


def _with_outcome(best_guesses_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    outcome = (
        F.when(F.col("row").isNull(), "orphan")
        .when(F.col("row.serialnumber_adj").isNull(), "filled")
        .when(F.col("row.serialnumber_adj") == F.col("serialnumber_fuzzy"), "confirmed")
        .otherwise("corrected")
    )
    joined_df = best_guesses_df.join(
        ledger_df.select("idx", F.struct("serialnumber_adj").alias("row")),
        "idx",
        "left",
    )
    return joined_df.select(*best_guesses_df.columns, outcome.alias("outcome"))
