"""Cached token counting, so that the same content is not encoded twice for a tokenizer version.

The cache is a Parquet table of `content_digest` and `n_tokens`, partitioned by `tokenizer_digest`.
Each run appends its own directory. The two digests determine the count, so duplicate rows from
interrupted or concurrent runs never conflict.
"""

from __future__ import annotations

from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from toolcast.llm.batches import SLICE_BYTES, map_texts
from toolcast.llm.corpus import stored
from toolcast.llm.tokenization import Encoder
from toolcast.operators.joins import lookup
from toolcast.sources.files import list_names


def count_tokens(docs: DataFrame, tokenizer_file: str, cache_dir: str) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_tokens` and a `cache_hit` flag for each row of `docs`.

    Cache misses are deduplicated, encoded and appended to the cache before this function returns.
    Texts are not truncated, and null text is treated as empty. Duplicate rows get identical results,
    null IDs are preserved, other columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    encoder = Encoder(tokenizer_file)
    partition_path = f"{cache_dir.rstrip('/')}/tokenizer_digest={encoder.digest()}"
    text = F.coalesce(F.col("text"), F.lit(""))
    hashed_docs = docs.select(
        "doc_id",
        text.alias("text"),
        content_digest(text, encoder).alias("content_digest"),
    )
    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
    doc_digests = stored(
        hashed_docs.select("doc_id", n_bytes, "content_digest"), "digests"
    )

    unique_digests = doc_digests.select("content_digest").distinct()
    misses = stored(
        unique_digests.join(
            _read_cached_counts(spark, partition_path), "content_digest", "left_anti"
        ),
        "misses",
    )
    if not misses.isEmpty():
        # With few cache misses, Spark pushes the join below the shuffle, so only their texts are shuffled.
        texts = hashed_docs.select("content_digest", "text").dropDuplicates(
            ["content_digest"]
        )
        n_tokens = map_texts(
            F.col("text"),
            partial(_count_batch_tokens, encoder=encoder),
            "long",
            4 * SLICE_BYTES,
        )
        new_counts = texts.join(misses, "content_digest", "left_semi").select(
            "content_digest", n_tokens.alias("n_tokens")
        )
        new_counts.write.parquet(f"{partition_path}/run={uuid4().hex}")

    counts = _read_cached_counts(spark, partition_path).distinct()
    flagged_counts = counts.join(
        misses.withColumn("missed", F.lit(True)), "content_digest", "left"
    )
    return lookup(doc_digests, flagged_counts, ["content_digest"]).select(
        "doc_id", "n_bytes", "n_tokens", F.col("missed").isNull().alias("cache_hit")
    )


def content_digest(text: Column, encoder: Encoder) -> Column:
    """Return the SHA-256 of a text, applying only normalisation that preserves its token count.

    Runs of ASCII whitespace are collapsed to one space if the tokenizer does the same. Case is preserved
    even if the tokenizer lowercases, because special tokens are matched before lowercasing.
    """
    normalised = (
        F.regexp_replace(text, r"\s(?:\s+|(?<! ))", " ")
        if encoder.folds_white_space
        else text
    )
    return F.unhex(F.sha2(normalised, 256))


def _read_cached_counts(spark: SparkSession, partition_path: str) -> DataFrame:
    paths = [partition_path] if list_names(spark, partition_path) else []
    return spark.read.schema("content_digest binary, n_tokens long").parquet(
        *paths, recursiveFileLookup=True
    )


def _count_batch_tokens(texts: pa.Array, encoder: Encoder) -> pa.Array:
    return pa.array(np.diff(encoder.encode(texts)[1]))
