"""Stateful deduplication across micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_occurrences(stream_df: DataFrame) -> DataFrame:
    """Return each micro-batch's distinct rows with a running `times_seen` count and an `is_new` flag.

    Intended for update output mode. Streaming `dropDuplicates` shuffles every duplicate of a row to
    one task, whereas partial aggregation combines them before the shuffle. In a streaming query,
    `current_timestamp` is the batch timestamp, even on replay, so a row is new if and only if all
    its occurrences have the same timestamp.
    """
    timestamped_df = stream_df.withColumn("_batch_time", F.current_timestamp())
    return timestamped_df.groupBy(*stream_df.columns).agg(
        F.count("*").alias("times_seen"),
        (F.min("_batch_time") == F.max("_batch_time")).alias("is_new"),
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears."""
    return count_occurrences(stream_df).filter("is_new").select(*stream_df.columns)
