"""Working on Arrow batches inside tasks, a bounded number of bytes at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20
# Every text counts as this many bytes more, which also bounds the rows of a slice.
_ROW_OVERHEAD_BYTES = 512


def map_texts(
    text: Column,
    compute: Callable[[pa.Array], pa.Array],
    returns: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `compute`, which gives one value per text, to slices of about `slice_bytes` of whole texts.

    A null arrives as the empty text, and bytes that are not UTF-8 as replacement characters.
    """

    def per_slice(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for part in slice_by_weight(
                pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES, slice_bytes
            ):
                yield compute(texts[part].cast(pa.string()))

    return F.arrow_udf(per_slice, returns)(
        F.coalesce(F.make_valid_utf8(text), F.lit(""))
    )


def slice_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Consecutive slices that each weigh less than `limit` plus their last item."""
    return find_key_runs(lengths_to_offsets(weights)[:-1] // limit)


def find_key_runs(keys: np.ndarray) -> list[slice]:
    """The slices over which `keys` stays the same."""
    return [
        slice(*ends)
        for ends in pairwise([*np.flatnonzero(is_run_start(keys)).tolist(), len(keys)])
    ]


def is_run_start(keys: np.ndarray) -> np.ndarray:
    """Whether each key differs from the one before it."""
    opens = np.ones(len(keys), bool)
    opens[1:] = keys[1:] != keys[:-1]
    return opens


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where each of some consecutive items starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Cut batches that are sorted by `key` anew, so that no group, each of bounded size, spans two."""
    held = None
    for batch in batches:
        held = batch if held is None else pa.concat_batches([held, batch])
        keys = held[key].to_numpy()
        if len(keys) and keys[0] != keys[-1]:
            last_group = int(np.searchsorted(keys, keys[-1]))
            yield held[:last_group]
            held = held[last_group:]
    if held is not None and len(held):
        yield held


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of `texts` in order, split at ASCII white space, and the number of each one's text."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    is_word = pc.not_equal(words, "")
    return (
        words.filter(is_word),
        pc.list_parent_indices(parts).filter(is_word).to_numpy(),
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of some strings or binaries end to end, and the offsets between the values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    ends = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data or b"", np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The raw bytes of `items` as one binary value between each two `offsets`, which count items."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * items.itemsize),
        pa.py_buffer(np.ascontiguousarray(items)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def matrix_to_binary_array(matrix: np.ndarray) -> pa.Array:
    """One binary value for each row of a matrix."""
    return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def binary_array_to_matrix(values: pa.Array, dtype: type) -> np.ndarray:
    """The matrix that `rows_as_binaries` took apart; there must be at least one row."""
    return flatten_bytes(values)[0].view(dtype).reshape(len(values), -1)


def to_list_array(
    items: pa.Array | np.ndarray, lengths: np.ndarray | list[int]
) -> pa.Array:
    """Consecutive `items` as lists of the given lengths."""
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths).astype(np.int32), items)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Columns of equal length as one column of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def l2_normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """Each row scaled to length 1; zero rows stay zero."""
    lengths = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(lengths > 0, lengths, 1)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of 64-bit integers, with the shifts and multipliers of SplitMix64."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)
