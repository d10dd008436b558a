"""Quality filters for repetition within a document, measured with a word-level suffix array.

The rules apply to each document independently, so no shuffle is needed. A task builds one suffix array
per slice of documents, giving each document a disjoint set of symbols.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toolcast.llm.batches import (
    flatten_bytes,
    to_list_array,
    map_texts,
    lengths_to_offsets,
    is_run_start,
    split_words,
    to_struct_array,
)

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 3

_PROFILE_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "covered_words long, longest_repeat long, repeat_spans array<struct<start: long, end: long>>"
)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for rejecting a document.

    The base rules require at least `min_words` words, with at most `max_window_percent` of them in
    repeated trigrams. The remaining rules apply to *repeats*: maximal repeated spans of at least
    `min_repeat_words` words. All occurrences of all repeats combined may cover at most
    `max_covered_percent` of the words, and no repeat may be longer than `max_repeat_words`.
    """

    min_words: int = 50
    max_window_percent: int = 50
    min_repeat_words: int = 10
    max_covered_percent: int = 30
    max_repeat_words: int = 200

    def fail_base(self, profile: Column) -> Column:
        """Return whether a `repetition_profile` violates a base rule."""
        too_short = profile["n_words"] < self.min_words
        return too_short | (
            100 * profile["n_repeat_words"]
            > self.max_window_percent * profile["n_words"]
        )

    def keep(self, profile: Column) -> Column:
        """Return whether a `repetition_profile` passes all rules."""
        return (
            ~self.fail_base(profile)
            & (
                100 * profile["covered_words"]
                <= self.max_covered_percent * profile["n_words"]
            )
            & (profile["longest_repeat"] <= self.max_repeat_words)
        )


DEFAULT_RULES = RepetitionRules()


def assess_repetition(
    docs: DataFrame, rules: RepetitionRules = DEFAULT_RULES
) -> DataFrame:
    """Return `doc_id`, the `repetition_profile` fields, `base_failed` and `kept` for each row of `docs`.

    Results depend only on the text, so duplicate rows get identical results, null ids pass through and
    other columns are ignored. A null or empty text has no words and fails. Empty input returns no rows.
    """
    profile = F.col("profile")
    profiled = docs.select(
        "doc_id",
        repetition_profile(F.col("text"), rules.min_repeat_words).alias("profile"),
    )
    return profiled.select(
        "doc_id",
        "profile.*",
        rules.fail_base(profile).alias("base_failed"),
        rules.keep(profile).alias("kept"),
    )


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = DEFAULT_RULES
) -> DataFrame:
    """Return the rows that pass `assess_repetition`, preserving all columns regardless of name."""
    return docs.filter(
        rules.keep(repetition_profile(F.col("text"), rules.min_repeat_words))
    )


def repetition_profile(text: Column, min_repeat_words: int) -> Column:
    """Compute a struct of repetition metrics over the full, untruncated text. Uses O(n log n) memory for n words.

    - `n_words`, `word_chars`: number of words and total code points in those words;
    - `n_symbols`: number of characters that appear in `SYMBOLS`;
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: number of words in trigrams that occur at least twice;
    - `covered_words`: number of words in any occurrence of a repeat of at least `min_repeat_words` words;
    - `longest_repeat`: length in words of the longest repeated span, allowing overlaps;
    - `repeat_spans`: the covered words as half-open ranges of word positions.
    """
    return map_texts(
        text,
        partial(_compute_profiles, min_repeat_words=min_repeat_words),
        _PROFILE_SCHEMA,
    )


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the longest common prefix (LCP) length between each suffix and the next.

    The last symbol must be a unique sentinel. Uses prefix doubling, re-sorting only the suffixes that
    are still tied. The LCP lengths are then computed by binary lifting over the ranks from each pass.
    """
    size = len(symbols)
    order = np.arange(size)
    pending = np.arange(size)
    rank = np.zeros(size, np.int64)
    keys, ranks_by_level = symbols, []
    while len(pending):
        by_key = np.argsort(keys)
        suffixes = order[pending] = order[pending][by_key]
        is_group_start = is_run_start(keys[by_key])
        rank[suffixes] = np.maximum.accumulate(np.where(is_group_start, pending, 0))
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        pending = pending[is_tied]
        suffixes = suffixes[is_tied]
        keys = rank[suffixes] * size + rank[suffixes + (1 << len(ranks_by_level))]
        ranks_by_level.append(rank.astype(np.int32))

    left, right = order[:-1].copy(), order[1:].copy()
    for level in reversed(range(len(ranks_by_level) - 1)):
        matches = np.flatnonzero(
            ranks_by_level[level][left] == ranks_by_level[level][right]
        )
        left[matches] += 1 << level
        right[matches] += 1 << level
    return order, left - order[:-1]


def maximal_repeats(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each maximal repeat occurrence that is not contained in another.

    The deepest LCP interval containing a suffix gives the longest repeat starting there, so that repeat is
    right-maximal. It is also left-maximal unless the repeat at the previous position is longer.
    """
    order, lcp = suffix_array(symbols)
    repeat_lengths = np.zeros(len(symbols), np.int64)
    repeat_lengths[order] = np.maximum(np.append(0, lcp), np.append(lcp, 0))
    starts = np.flatnonzero(
        (repeat_lengths > 0) & (repeat_lengths >= np.append(0, repeat_lengths[:-1]))
    )
    return starts, repeat_lengths[starts]


def _compute_profiles(texts: pa.Array, min_repeat_words: int) -> pa.Array:
    words, word_to_text = split_words(texts)
    n_words = np.bincount(word_to_text, minlength=len(texts))

    # Give each text a disjoint alphabet, with its symbol 0 reserved as the end-of-text sentinel.
    offsets = lengths_to_offsets(n_words + 1)
    symbol_to_text = np.repeat(np.arange(len(texts)), n_words + 1)
    symbols = symbol_to_text * (len(words) + 1)
    symbols[np.arange(len(words)) + word_to_text] += (
        words.dictionary_encode().indices.to_numpy() + 1
    )
    starts, lengths = maximal_repeats(symbols)

    def build_coverage_mask(min_length: int) -> np.ndarray:
        ends = np.zeros(len(symbols), np.int64)
        ends[starts] = np.where(lengths >= min_length, starts + lengths, 0)
        return np.maximum.accumulate(ends) > np.arange(len(symbols))

    is_covered = build_coverage_mask(min_repeat_words)
    transitions = np.flatnonzero(np.diff(is_covered, prepend=False))
    span_bounds = transitions - offsets[symbol_to_text[transitions]]
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, symbol_to_text[starts], lengths)
    data, byte_offsets = flatten_bytes(texts)
    return to_struct_array(
        n_words=n_words,
        word_chars=np.diff(
            lengths_to_offsets(pc.utf8_length(words).to_numpy())[
                lengths_to_offsets(n_words)
            ]
        ),
        n_symbols=_count_between(
            np.isin(np.arange(256), list(SYMBOLS))[data], byte_offsets
        ),
        n_dup_lines=np.array(
            [
                _count_duplicate_lines(text)
                for text in texts.cast(pa.binary()).to_pylist()
            ],
            np.int64,
        ),
        n_repeat_words=_count_between(build_coverage_mask(WINDOW_WORDS), offsets),
        covered_words=_count_between(is_covered, offsets),
        longest_repeat=longest_repeat,
        repeat_spans=to_list_array(
            to_struct_array(start=span_bounds[::2], end=span_bounds[1::2]),
            np.diff(np.searchsorted(transitions[::2], offsets)),
        ),
    )


def _count_between(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
