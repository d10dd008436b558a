"""Pack documents into training sequences in Hilbert curve order, so that adjacent documents are similar.

Each document is tokenized once. Its hashed token counts are projected to a low-dimensional space, and
its Hilbert index in that space is its sort key. The documents are range-partitioned and sorted by that
key, concatenated, and split at every multiple of the sequence length. Prefix sums of the partition
totals give global token offsets, so the result is independent of the partitioning and only the final
sequence is padded.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolcast.llm.batches import (
    SLICE_BYTES,
    to_binary_array,
    map_texts,
    lengths_to_offsets,
    splitmix64,
    slice_by_weight,
    to_struct_array,
    l2_normalise_rows,
)
from toolcast.llm.corpus import DOCUMENT_KEY, with_document_key, stored
from toolcast.llm.tokenization import Encoder
from toolcast.operators.ordered import rows_before, scan, sum_before

SEQUENCE_TOKENS = 1024
HASH_BUCKETS = 512
CURVE_DIMENSIONS = 6
CURVE_BITS = 10

# Each row holds a whole document, so a range partition needs far fewer rows than usual to justify a task.
_MIN_RANGE_ROWS = 200
_PIECE_SCHEMA = """doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,
    copy long, curve_key long, ids binary"""


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    separator_id: int = 0,
    seed: int = 0,
) -> DataFrame:
    """Pack documents into sequences, returning one row per document piece. Each document ends with `separator_id`.

    A piece holds `length` of its document's `doc_tokens` token ids, beginning at `start` and stored in
    `ids` as little-endian 32-bit integers. It is located at `offset` in `sequence_id`; both are 0-based
    and have no gaps.

    Documents are ordered by `curve_key`, then id (nulls last), then text hash. A null or empty text
    produces only the separator, and a long text can span multiple sequences. Duplicate rows get a
    0-based `copy` index, which is the leading sort key, so that copies of a document fall in separate
    passes along the curve instead of back to back. Other columns are ignored. Empty input returns no rows.
    """
    if sequence_tokens < 1:
        raise ValueError("A sequence needs room for at least one token")
    projection = np.random.default_rng(seed).standard_normal(
        (HASH_BUCKETS, CURVE_DIMENSIONS)
    )
    encode = partial(
        _encode_documents,
        encoder=Encoder(tokenizer_file),
        separator_id=separator_id,
        projection=projection,
    )
    tokens = map_texts(
        F.col("doc.text"),
        encode,
        "curve_key long, doc_tokens long, ids binary",
        4 * SLICE_BYTES,
    )
    encoded = with_document_key(docs).select(
        *DOCUMENT_KEY, "doc.doc_id", tokens.alias("tokens")
    )
    row_id = F.monotonically_increasing_id().alias("row")
    encoded = _with_copy_index(
        stored(
            encoded.select(
                *DOCUMENT_KEY, F.col("doc_id").cast("long"), "tokens.*", row_id
            ),
            "tokens",
        )
    )
    sort_keys = ["copy", "curve_key", *DOCUMENT_KEY]
    with_positions = scan(
        encoded,
        [],
        sort_keys,
        _MIN_RANGE_ROWS,
        position=sum_before(F.col("doc_tokens")),
    )
    return with_positions.drop(*DOCUMENT_KEY).mapInArrow(
        partial(_cut, sequence_tokens=sequence_tokens), _PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, padding_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its `ids` padded to full length, unpadded length (`n_tokens`) and `pieces`."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "copy", "start", "length", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    concatenated_ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, piece: F.concat(acc, piece["ids"])
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.rpad(
            concatenated_ids,
            4 * sequence_tokens,
            F.lit(padding_id.to_bytes(4, "little")),
        ).alias("ids"),
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of `bits`-bit coordinates.

    Based on Skilling, "Programming the Hilbert curve" (2004): undo the reflections and exchanges
    level by level, interleave the bits, and decode them as a Gray code.
    """
    axes = coords.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(coords), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = (keys << 1) | ((keys ^ (axis >> level)) & 1)
    return keys


def _with_copy_index(encoded: DataFrame) -> DataFrame:
    """Replace the unique `row` id with a `copy` index. Token ids are shuffled only if there are duplicate rows."""
    if encoded.groupBy(*DOCUMENT_KEY).count().filter(F.col("count") > 1).isEmpty():
        return encoded.withColumn("copy", F.lit(0).cast("long")).drop("row")
    return stored(
        scan(encoded, DOCUMENT_KEY, ["row"], _MIN_RANGE_ROWS, copy=rows_before()).drop(
            "row"
        ),
        "tokens",
    )


def _encode_documents(
    texts: pa.Array, encoder: Encoder, separator_id: int, projection: np.ndarray
) -> pa.Array:
    ids, offsets = encoder.encode(texts)
    keys = _compute_curve_keys(ids, np.diff(offsets), projection)
    ids = np.insert(ids, offsets[1:], separator_id)
    offsets = offsets + np.arange(len(offsets))
    # Use two bytes per id where possible to reduce shuffle size; the width is inferred from each row's `doc_tokens`.
    compact_ids = ids.astype("<u2" if ids.max() < 1 << 16 else "<u4")
    return to_struct_array(
        curve_key=keys,
        doc_tokens=np.diff(offsets),
        ids=to_binary_array(compact_ids, offsets),
    )


def _compute_curve_keys(
    ids: np.ndarray, lengths: np.ndarray, projection: np.ndarray
) -> np.ndarray:
    id_to_bucket = (
        splitmix64(np.arange(ids.max(initial=0) + 1)) % HASH_BUCKETS
    ).astype(np.int16)
    flat_indices = (
        np.repeat(np.arange(len(lengths)) * HASH_BUCKETS, lengths) + id_to_bucket[ids]
    )
    counts = np.bincount(flat_indices, minlength=len(lengths) * HASH_BUCKETS).reshape(
        -1, HASH_BUCKETS
    )
    # Unlike a matrix product, `einsum` gives the same result for a row regardless of its position in the batch.
    points = np.einsum("db,bk->dk", l2_normalise_rows(np.sqrt(counts)), projection)
    # Projected unit vectors are approximately standard normal, so this sigmoid makes them roughly uniform.
    uniform_points = 1 / (1 + np.exp(-1.7 * points))
    return hilbert_keys(
        np.minimum(uniform_points * 2**CURVE_BITS, 2**CURVE_BITS - 1), CURVE_BITS
    )


def _cut(
    batches: Iterator[pa.RecordBatch], sequence_tokens: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_weight(batch["doc_tokens"].to_numpy(), SLICE_BYTES):
            yield _split_into_pieces(batch[row_slice], sequence_tokens)


def _split_into_pieces(docs: pa.RecordBatch, sequence_tokens: int) -> pa.RecordBatch:
    doc_starts = docs["position"].to_numpy()
    doc_lengths = docs["doc_tokens"].to_numpy()
    first_sequence = doc_starts // sequence_tokens
    piece_counts = (
        (doc_starts + doc_lengths - 1) // sequence_tokens - first_sequence + 1
    )
    doc_idx = np.repeat(np.arange(len(docs)), piece_counts)
    sequence_ids = (
        first_sequence[doc_idx]
        + np.arange(len(doc_idx))
        - lengths_to_offsets(piece_counts)[doc_idx]
    )
    piece_starts = np.maximum(doc_starts[doc_idx], sequence_ids * sequence_tokens)
    piece_lengths = (
        np.minimum(
            (doc_starts + doc_lengths)[doc_idx], (sequence_ids + 1) * sequence_tokens
        )
        - piece_starts
    )
    rows = zip(docs["ids"].to_pylist(), doc_lengths.tolist(), strict=True)
    ids = np.concatenate(
        [np.frombuffer(raw, f"<u{len(raw) // size}") for raw, size in rows], dtype="<u4"
    )
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "start": piece_starts - doc_starts[doc_idx],
            "length": piece_lengths,
            "doc_tokens": doc_lengths[doc_idx],
            "sequence_id": sequence_ids,
            "offset": piece_starts % sequence_tokens,
            "copy": docs["copy"].take(doc_idx),
            "curve_key": docs["curve_key"].take(doc_idx),
            "ids": to_binary_array(ids, lengths_to_offsets(piece_lengths)),
        }
    )
