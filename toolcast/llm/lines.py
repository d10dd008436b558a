"""Fuzzy line deduplication across a corpus, using only Spark expressions.

Lines are normalised and exact duplicates are collapsed. Distinct lines match if their edit similarity
meets the threshold; SimHash fingerprints and rare words generate the candidate pairs. Only the first
occurrence in the corpus is kept from each connected component.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toolcast.llm.corpus import DOCUMENT_KEY, with_document_key, select_if, stored
from toolcast.llm.edit_similarity import word_sketch
from toolcast.llm.line_groups import (
    DEFAULT_MATCH_CONFIG,
    LineMatchConfig,
    cluster_similar_lines,
    shared_buckets,
)
from toolcast.session import session_defaults
from toolcast.sources.scratch import release

_LINE_KEY = [*DOCUMENT_KEY, "line_number"]
_WORD_CHARS = r"\p{L}\p{M}\p{N}"
# Lowercase Latin-1 letters. Listed individually, they compile to a lookup table that is much faster than Unicode classes.
_LATIN = "[abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ]"
# Starting at the end of the previous match, capture words that are already single-spaced, then match the next separator.
_NORMALISATION_PATTERN = (
    rf"\G((?:{_LATIN}+ (?={_LATIN})|{_LATIN}+|[{_WORD_CHARS}])*+)[^{_WORD_CHARS}]++"
)
# Selects the lowest bit of each of the two SimHash vote counters packed into a 64-bit sum.
_PACKED_VOTE_MASK = 2**32 + 1
# Lines are under 2 ** 31 bytes, so vote sums cannot overflow, and ANSI overflow checks would triple their cost.
_ANSI_DISABLED_CONF = {"spark.sql.ansi.enabled": "false"}


def dedup_lines(
    docs: DataFrame, match: LineMatchConfig = DEFAULT_MATCH_CONFIG
) -> DataFrame:
    """Deduplicate lines, returning each row as a `doc` struct with its new `text`, `n_lines` and zero-based `removed_lines`.

    Lines are split on line feeds and compared in full, regardless of length. The first occurrence is determined
    by document id (nulls last), then by text hash for rows that share an id, then by line number.
    Lines without a letter or digit are always kept, so null and empty texts are unchanged; a null text has
    no lines. Rows with the same id and text are treated as one document and get identical results. Other columns
    do not affect deduplication, and empty input returns no rows.
    """
    corpus = with_document_key(docs)
    distinct_lines = stored(_get_distinct_lines(corpus), "line-forms")
    roots = _find_cluster_roots(distinct_lines.select("node", "line"), match)
    deduplicated = distinct_lines.join(
        _find_duplicate_nodes(distinct_lines, roots), "node", "left_anti"
    )
    retained_by_doc = stored(
        deduplicated.groupBy(*DOCUMENT_KEY).agg(
            F.collect_list("line_number").alias("kept")
        ),
        "kept-lines",
    )
    release(distinct_lines)

    lines = F.coalesce(_split_lines(F.col("doc.text")), F.array())
    doc_lines = corpus.join(retained_by_doc, DOCUMENT_KEY, "left").select(
        "doc", "kept", lines.alias("lines")
    )
    non_word_indices = F.array_compact(
        F.transform("lines", lambda line, index: F.when(~has_words(line), index))
    )
    retained_indices = F.sort_array(
        F.concat(F.coalesce("kept", F.array()), non_word_indices)
    )
    text = F.array_join(
        F.transform("staying", lambda index: F.get("lines", index)), "\n"
    )
    return doc_lines.withColumn("staying", retained_indices).select(
        "doc",
        F.when(F.col("doc.text").isNotNull(), text).alias("text"),
        F.size("lines").alias("n_lines"),
        F.array_except(
            F.transform("lines", lambda line, index: index), "staying"
        ).alias("removed_lines"),
    )


def drop_repeated_lines(
    docs: DataFrame, match: LineMatchConfig = DEFAULT_MATCH_CONFIG
) -> DataFrame:
    """Replace each text with its `dedup_lines` output, dropping documents that lost every line containing words.

    All other columns are preserved, regardless of their names.
    """
    should_keep = has_words(F.col("text")) | (F.size("removed_lines") == 0)
    updated_doc = F.col("doc").withField("text", F.col("text"))
    return select_if(dedup_lines(docs, match), should_keep, updated_doc)


def has_words(text: Column) -> Column:
    """Return whether the text contains a letter or digit."""
    return text.rlike(r"[\p{L}\p{N}]")


def normalise_line(line: Column) -> Column:
    """Lowercase a line and join its words (runs of letters, marks and digits) with single spaces."""
    return F.trim(F.regexp_replace(F.lower(line), _NORMALISATION_PATTERN, "$1 "))


def _get_distinct_lines(corpus: DataFrame) -> DataFrame:
    """Return one row per distinct normalised `line`, with a `node` id and the position of its first occurrence."""
    lines = corpus.select(
        *DOCUMENT_KEY,
        F.posexplode(_split_lines(F.col("doc.text"))).alias("line_number", "line"),
    )
    normalised = lines.filter(has_words(F.col("line"))).select(
        *_LINE_KEY, normalise_line(F.col("line")).alias("line")
    )
    hash_cols = {"low": F.xxhash64("line"), "high": F.xxhash64(F.lit(1), "line")}
    first_occurrences = (
        normalised.withColumns(hash_cols)
        .groupBy(*hash_cols)
        .agg(F.min(F.struct(*_LINE_KEY, "line")).alias("first"))
    )
    return first_occurrences.select(
        F.monotonically_increasing_id().alias("node"), "first.*"
    )


def _find_cluster_roots(lines: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Run `cluster_similar_lines` on lines that share a word bucket. Most do not, so they skip sketching and further shuffles."""
    members = shared_buckets(lines, match)
    candidate_lines = stored(
        lines.join(members.select("node").distinct(), "node", "left_semi"),
        "related-lines",
    )
    with session_defaults(lines.sparkSession, _ANSI_DISABLED_CONF):
        sketches = _build_sketches(candidate_lines, match)
    return cluster_similar_lines(
        candidate_lines,
        stored(sketches, "line-sketches"),
        members,
        lines.count(),
        match,
    )


def _build_sketches(lines: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Compute the SimHash `fingerprint` and `word_sketch` of each `node`.

    Each word's bit votes are weighted by its byte length. Each 64-bit sum packs the vote counters for two bits.
    """
    words = lines.select("node", F.explode(F.split("line", " ")).alias("word"))
    hashed_words = words.withColumns(
        {"hash": F.xxhash64("word"), "weight": F.octet_length("word")}
    )
    vote_sums = (
        F.expr(
            f"sum((shiftright(hash, {bit}) & {_PACKED_VOTE_MASK}) * weight) AS votes_{bit}"
        )
        for bit in range(32)
    )
    # Adding this bias sets bit 30 of each packed counter that exceeds half the total weight.
    majority_bias = (
        (2**30 - 1 - F.shiftright(F.sum("weight"), 1)) * _PACKED_VOTE_MASK
    ).alias("lift")
    sketch = F.struct(*word_sketch(F.col("hash"), match.min_similarity)).alias("sketch")
    votes = hashed_words.groupBy("node").agg(sketch, majority_bias, *vote_sums)
    fingerprint_sql = " | ".join(
        f"shiftleft(shiftright(votes_{bit} + lift, 30) & {_PACKED_VOTE_MASK}, {bit})"
        for bit in range(32)
    )
    return votes.select(
        "node", F.expr(fingerprint_sql).alias("fingerprint"), "sketch.*"
    )


def _find_duplicate_nodes(distinct_lines: DataFrame, roots: DataFrame) -> DataFrame:
    """Return all nodes in each cluster except the one that occurs first in the corpus."""
    members = distinct_lines.join(
        roots.union(roots.select(F.col("root").alias("node"), "root").distinct()),
        "node",
    )
    earliest_nodes = members.groupBy("root").agg(
        F.min_by("node", F.struct(*_LINE_KEY)).alias("node")
    )
    return members.join(earliest_nodes, "node", "left_anti").select("node")


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")
