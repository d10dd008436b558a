"""Detect near-duplicate documents by clustering SimHash fingerprints within a small Hamming distance.

Clustering shuffles only the fingerprints, which are deduplicated first.
"""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toolcast.llm.batches import map_texts
from toolcast.llm.corpus import DOCUMENT_KEY, with_document_key, stored
from toolcast.llm.pivots import build_hamming_edges
from toolcast.operators.graph import connected_components
from toolcast.operators.joins import lookup

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# Maximum number of hashes per batch that cannot overflow the 16-bit counters.
_VOTES_PER_BATCH = 65_535


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash: a bit is set if it is set in over half of the word shingles' XXH64 hashes.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text with fewer than
    `shingle_words` words forms a single shingle. Returns 0 for a null text or one with no words.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    return map_texts(
        text, partial(_compute_simhashes, shingle_words=shingle_words), "long"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each row of `docs`.

    Fingerprints are connected if their Hamming distance is at most `max_distance`, and `component_id`
    is the smallest id in the connected component. Texts are not truncated. Null and empty texts have
    fingerprint 0 and are clustered normally. Duplicate rows get identical results. Rows with a null id
    are included, and a component with only null ids has a null `component_id`. Other columns are
    ignored. Empty input returns no rows.
    """
    fingerprints = _fingerprint_documents(docs, shingle_words)
    members = _cluster_fingerprints(fingerprints, max_distance)
    components = lookup(
        members.drop("first"), _select_representatives(members), ["group"]
    )
    return lookup(fingerprints, components, ["fingerprint"]).select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from `near_duplicate_groups`, preserving all columns regardless of name.

    The row with the smallest id is kept, nulls last. Row hashes break ties, and identical rows are deduplicated.
    """
    representatives = _select_representatives(
        _cluster_fingerprints(_fingerprint_documents(docs, shingle_words), max_distance)
    )
    min_hash_row = F.min_by("doc", F.xxhash64(F.col("doc").cast("string"))).alias("doc")
    distinct = with_document_key(docs).groupBy(*DOCUMENT_KEY).agg(min_hash_row)
    return distinct.join(
        representatives.select("first.*"), DOCUMENT_KEY, "left_semi"
    ).select("doc.*")


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint = simhash(F.col("doc.text"), shingle_words).alias("fingerprint")
    return stored(
        with_document_key(docs).select(*DOCUMENT_KEY, "doc.doc_id", fingerprint),
        "fingerprints",
    )


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct `fingerprint` with its `first` document and its connected component (`group`)."""
    first_doc = F.min(F.struct(*DOCUMENT_KEY, "doc_id")).alias("first")
    distinct = stored(
        fingerprints.groupBy("fingerprint").agg(first_doc), "distinct-fingerprints"
    )
    roots = connected_components(
        build_hamming_edges(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    return distinct.join(roots, "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("group")
    )


def _select_representatives(members: DataFrame) -> DataFrame:
    return members.groupBy("group").agg(F.min("first").alias("first"))


def _compute_simhashes(texts: pa.Array, shingle_words: int) -> pa.Array:
    bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        # On bytes, `lower` and `split` handle only ASCII letters and ASCII whitespace.
        words = text.lower().split()
        width = min(shingle_words, len(words))
        shingles = map(
            b" ".join,
            zip(
                *(islice(words, offset, None) for offset in range(width)), strict=False
            ),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _VOTES_PER_BATCH):
            hash_bits = np.unpackbits(
                hashes[start : start + _VOTES_PER_BATCH].view(np.uint8)
            ).reshape(-1, 64)
            bit_counts += hash_bits.sum(axis=0, dtype=np.uint16)
        bits[row] = 2 * bit_counts > len(hashes)
    return pa.array(np.packbits(bits).view(np.int64))
