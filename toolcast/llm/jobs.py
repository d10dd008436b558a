"""Jobs that run each corpus operator with production settings on the full tables in a data directory.

The tables are `documents` (doc_id, text, source, ...), `labels` (doc_id, quality), `embeddings`
(vec_id, embedding) and `pages` (page_id, url, html). See each operator's docstring for how it handles
nulls, ties and duplicate rows.
"""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toolcast.llm.classifier import fit_knn_model, score_documents
from toolcast.llm.corpus import stored
from toolcast.llm.licenses import scan_licenses
from toolcast.llm.lines import dedup_lines
from toolcast.llm.mixing import sample_copy_counts
from toolcast.llm.near_duplicates import near_duplicate_groups
from toolcast.llm.neighbours import nearest_neighbours
from toolcast.llm.packing import pack_documents
from toolcast.llm.repetition import assess_repetition
from toolcast.llm.token_counts import count_tokens
from toolcast.llm.tokenization import resolve_tokenizer_path
from toolcast.llm.warc import assemble_captures, read_records, write_archives
from toolcast.operators.joins import lookup
from toolcast.periods import DEFAULT_RUN_DATE
from toolcast.sources.inputs import get_input_path
from toolcast.sources.scratch import create_scratch_dir

PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet without enforcing a schema."""
    return spark.read.parquet(get_input_path(data_dir, name))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that are exact or near duplicates of an earlier line in the corpus."""
    return dedup_lines(read_table(spark, data_dir)).select(
        "doc.doc_id",
        "text",
        "n_lines",
        F.size("removed_lines").alias("n_removed"),
        "removed_lines",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the `k` nearest other embeddings by inner product for each id that is a multiple of `query_every`."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % query_every == 0), k
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with source weights cycling through 1, 2 and 3."""
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    copy_counts = sample_copy_counts(read_table(spark, data_dir))
    return copy_counts.select(
        "doc.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "doc.source",
        "rate",
        "copies",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed sequences, with a checksum instead of its token ids."""
    pieces = pack_documents(
        read_table(spark, data_dir),
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
    )
    return with_checksum(pieces).drop("ids")


def with_checksum(pieces: DataFrame) -> DataFrame:
    """Add an `ids_crc32` checksum so that readers can verify each packed piece's token ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    position_cols = ["sequence_id", "offset", "copy", "curve_key"]
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *position_cols, "ids"
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str | None = None,
    tokenizer_dir: str | None = None,
    token_limit: int = 2048,
) -> DataFrame:
    """Count the bytes and tokens in each document and flag documents that exceed `token_limit`.

    Pass `cache_dir` to reuse the counts across runs. Otherwise, the cache starts empty.
    """
    counts = count_tokens(
        read_table(spark, data_dir),
        resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
        cache_dir or create_scratch_dir(spark, "token-counts"),
    )
    over_limit = (F.col("n_tokens") > token_limit).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "cache_hit")


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document's quality with a k-nearest-neighbours classifier.

    A fifth of the ids are `held_out`: their labels are excluded from training so they can be used for evaluation.
    """
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
    docs = read_table(spark, data_dir)
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", F.col("quality").alias("label"))
    )
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    scores = score_documents(docs, fit_knn_model(docs, labels))
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size and repetition metrics, and whether it passes the quality filters."""
    base_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    metrics = assess_repetition(read_table(spark, data_dir))
    return metrics.select(
        "doc_id", *base_cols, "kept", "covered_words", "longest_repeat", "repeat_spans"
    )


def archived_pages(
    spark: SparkSession,
    data_dir: str,
    archive_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Write the pages to WARC archives, read them back and return each page's capture metadata.

    Archives are written to `archive_dir`, which must be a new directory, or to a scratch directory by default.
    """
    output_dir = archive_dir or f"{create_scratch_dir(spark, 'archives')}/crawl"
    write_archives(
        read_table(spark, data_dir, "pages"),
        output_dir,
        datetime.combine(run_date, time()),
    )
    captures = assemble_captures(read_records(spark, output_dir, payloads=False))
    page_id = F.regexp_extract(
        F.array_join("metadata.fields", "\n"), r"(?m)^page-id: (\S+)", 1
    ).try_cast("long")
    page_captures = captures.select(
        page_id.alias("page_id"),
        "response.record_type",
        "response.payload_bytes",
        F.substring_index("response.payload_digest", ":", -1).alias("payload_digest"),
        F.col("request.target_uri").alias("url"),
        F.coalesce("response.refers_to", "capture_id").alias("holder"),
    )
    page_captures = stored(page_captures, "captures")
    is_revisit = F.col("record_type") == "revisit"
    originals = page_captures.filter(~is_revisit).select(
        "holder", "payload_bytes", F.col("page_id").alias("holder_id")
    )
    refers_to = F.when(is_revisit, F.col("holder_id")).alias("refers_to")
    resolved = lookup(page_captures.drop("payload_bytes"), originals, ["holder"])
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to, "url"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect license texts and notices in each document and return their offsets and template coverage."""
    return scan_licenses(read_table(spark, data_dir))
