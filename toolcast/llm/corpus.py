"""Shared helpers for corpus operators: word counts, document keys and materialised intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toolcast.session import session_defaults
from toolcast.sources.scratch import materialise

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOCUMENT_KEY = ["id_key", "text_key"]

_MAX_ID = 2**63 - 1
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def with_document_key(docs: DataFrame) -> DataFrame:
    """Return the `DOCUMENT_KEY` columns, with the original row nested in a `doc` struct to avoid name collisions.

    The key is never null and sorts documents by id, with null ids last. Rows with the same id and text
    share a key; rows with the same id but different text do not.
    """
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID)).alias("id_key"),
        F.xxhash64("text").alias("text_key"),
        F.struct("*").alias("doc"),
    )


def select_if(rows: DataFrame, condition: Column, struct_col: Column) -> DataFrame:
    """Select the fields of `struct_col` where `condition` holds. Unlike a filter, this evaluates its inputs once."""
    return rows.select(
        F.explode(F.when(condition, F.array(struct_col))).alias("row")
    ).select("row.*")


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialise one step of a job to shared storage, clean up its shuffle files and read it back.

    The job then only needs enough disk for its largest step, and losing an executor requires
    recomputing at most the current step.
    """
    with session_defaults(rows.sparkSession, _STEP_SETTINGS):
        return materialise(rows, label)
