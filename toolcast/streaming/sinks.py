"""Exactly-once streaming sinks that append or upsert to a warehouse table.

Each micro-batch's rows are committed atomically with its batch ID, so a batch that is replayed
after a restart is detected and skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolcast.session import (
    SHUFFLE_PARTITIONS,
    session_defaults,
    get_shuffle_partitions,
)
from toolcast.sources.tables import MergeSpec, Table

Transform = Callable[[DataFrame], DataFrame]

# Without a watermark, state outgrows the executor heap, so store it on disk with RocksDB.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def append_stream(
    stream_df: DataFrame, table: Table, transform: Transform
) -> DataFrame:
    """Apply `transform` to each available micro-batch, append the results, and return the table."""
    return _write_available_batches(
        stream_df, table, lambda batch_df, batch_id: transform(batch_df), merge=None
    )


def merge_stream(
    stream_df: DataFrame,
    table: Table,
    merge: MergeSpec,
    transform: Transform | None = None,
) -> DataFrame:
    """Upsert each micro-batch's partial aggregates from `transform` (default: `merge.apply`) and return the table."""
    return _write_available_batches(
        stream_df,
        table,
        lambda batch_df, batch_id: (transform or merge.apply)(batch_df),
        merge,
    )


def upsert_stream(
    updates_df: DataFrame, table: Table, keys: Sequence[str]
) -> DataFrame:
    """Upsert the output of a streaming aggregation, keeping the latest row per key, and return the table."""
    value_columns = [
        name for name in (*updates_df.columns, "batch") if name not in keys
    ]
    merge_latest = MergeSpec(
        keys, {name: f"max_by({name}, batch)" for name in value_columns}
    )

    def add_batch_id(batch_df: DataFrame, batch_id: int) -> DataFrame:
        return batch_df.withColumn("batch", F.lit(batch_id).cast("bigint"))

    return _write_available_batches(
        updates_df, table, add_batch_id, merge_latest
    ).select(*updates_df.columns)


def _write_available_batches(
    stream_df: DataFrame,
    table: Table,
    transform: Callable[[DataFrame, int], DataFrame],
    merge: MergeSpec | None,
) -> DataFrame:
    def commit_batch(df: DataFrame, batch_id: int) -> None:
        if merge:
            table.upsert(df, merge, notes={"batch": batch_id})
        else:
            table.append(df, notes={"batch": batch_id})

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.notes().get("batch", -1):
            commit_batch(transform(batch_df, batch_id), batch_id)
        else:
            # The batch is already committed, but it must still be consumed to update the state store.
            batch_df.write.format("noop").mode("append").save()

    spark = table.spark
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{table.path}/progress"
    )
    with session_defaults(
        spark,
        {
            **STATE_STORE_DEFAULTS,
            SHUFFLE_PARTITIONS: str(get_shuffle_partitions(spark)),
        },
    ):
        query = writer.foreachBatch(process_batch).trigger(availableNow=True).start()
    query.awaitTermination()
    if not table.exists():
        commit_batch(transform(spark.createDataFrame([], stream_df.schema), -1), -1)
    return table.read()
