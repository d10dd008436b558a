"""Detect license texts and notices in documents using patience alignment against templates.

Each document is scanned in full and independently, so no shuffle is needed. A passage can only match a
template if it contains enough template words within a short window. A vectorised prefilter checks this
at every position in a batch of documents, and only the resulting candidate passages are aligned.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from toolcast.llm.batches import (
    to_binary_array,
    flatten_bytes,
    map_texts,
    lengths_to_offsets,
    split_words,
)
from toolcast.llm.license_templates import TEMPLATES, LicenseTemplate
from toolcast.llm.patience import Pair, align

_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "form": pa.string(),
            "coverage": pa.float64(),
            "matched_words": pa.int32(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
    )
)
# Lowercase ASCII letters and replace non-alphanumeric ASCII characters with spaces.
_NORMALISATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
).lower()


@dataclass(frozen=True)
class _CompiledTemplate:
    """A template encoded as word ids. A match requires `needed` words and all `phrases` in a window of `reach` words."""

    template: LicenseTemplate
    words: list[int]
    phrases: list[range]
    needed: int
    reach: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
    max_stretch: float = 1.25,
) -> DataFrame:
    """Return each row's `doc_id`, its `matches` in text order, and the longest match's `license` and `coverage`.

    A passage matches if it aligns with at least `min_coverage` of a template's words, including all bracketed
    phrases, and is at most `max_stretch` times the template's length. Case and punctuation are ignored. When
    matches overlap, the highest score (matched minus missing words) is kept, with ties broken by template order.
    `start` and `end` are zero-based character offsets.

    Rows with no match, including null and empty texts, get an empty list, a null license and a coverage
    of 0. Duplicate rows get identical results, null ids are preserved, other columns are ignored, and
    empty input returns no rows.
    """
    if not (0 < min_coverage <= 1 <= max_stretch):
        raise ValueError(
            "Expected a coverage above 0 and up to 1, and a stretch of 1 or more"
        )
    vocabulary: dict[str, int] = {}
    patterns = [
        _compile_template(template, vocabulary, min_coverage, max_stretch)
        for template in templates
    ]
    scan_batch = partial(
        _scan, patterns=patterns, vocabulary=pa.array(vocabulary, pa.string())
    )
    matches = map_texts(
        F.col("text"), scan_batch, from_arrow_type(_MATCHES_TYPE).simpleString()
    )
    match_lengths = F.col("matches.matched_words")
    longest_match = F.get(
        "matches",
        F.array_position(match_lengths, F.array_max(match_lengths)).cast("int") - 1,
    )
    return docs.select("doc_id", matches.alias("matches")).select(
        "doc_id",
        longest_match["license"].alias("license"),
        F.coalesce(longest_match["coverage"], F.lit(0.0)).alias("coverage"),
        "matches",
    )


def _normalise_texts(texts: pa.Array) -> pa.Array:
    """Lowercase ASCII letters and replace punctuation with spaces, preserving byte offsets."""
    data, offsets = flatten_bytes(texts)
    normalised = np.frombuffer(
        bytearray(data.tobytes().translate(_NORMALISATION_TABLE)), np.uint8
    )
    # In UTF-8, Latin-1 symbols start with C2, and typographic quotes, dashes and spaces start with E2 80.
    symbol_starts = np.flatnonzero(data == 0xC2)
    punct_starts = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] == 0x80))
    normalised[symbol_starts[:, None] + np.arange(2)] = normalised[
        punct_starts[:, None] + np.arange(3)
    ] = ord(" ")
    return to_binary_array(normalised, offsets).view(pa.string())


def _compile_template(
    template: LicenseTemplate,
    vocabulary: dict[str, int],
    min_coverage: float,
    max_stretch: float,
) -> _CompiledTemplate:
    parts = re.split(r"[\[\]]", template.wording)
    words, part_indices = split_words(_normalise_texts(pa.array(parts)))
    if not len(words):
        raise ValueError(f"A template of {template.license} has no words")
    part_offsets = lengths_to_offsets(
        np.bincount(part_indices, minlength=len(parts))
    ).tolist()
    return _CompiledTemplate(
        template,
        [vocabulary.setdefault(word, len(vocabulary)) for word in words.to_pylist()],
        [range(*span) for span in list(pairwise(part_offsets))[1::2]],
        math.ceil(round(min_coverage * len(words), 9)),
        math.ceil(round(max_stretch * len(words), 9)),
    )


def _scan(
    texts: pa.Array, patterns: list[_CompiledTemplate], vocabulary: pa.Array
) -> pa.Array:
    normalised = _normalise_texts(texts)
    words, text_indices = split_words(normalised)
    word_ids = pc.index_in(words, vocabulary).fill_null(len(vocabulary)).to_numpy()
    text_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    in_vocab_positions = np.flatnonzero(word_ids < len(vocabulary))
    occurs_in_batch = np.bincount(word_ids, minlength=len(vocabulary)) > 0

    matches_by_row = defaultdict(list)
    for pattern in patterns:
        is_present = occurs_in_batch[pattern.words]
        if is_present.sum() < pattern.needed or not all(
            is_present[phrase].all() for phrase in pattern.phrases
        ):
            continue
        hit_positions = in_vocab_positions[
            np.isin(np.arange(len(vocabulary)), pattern.words)[
                word_ids[in_vocab_positions]
            ]
        ]
        for start, stop in _find_candidate_passages(
            hit_positions, text_indices, text_offsets, pattern
        ):
            row = text_indices[start]
            if pairs := _find_best_alignment(word_ids[start:stop].tolist(), pattern):
                first, last = (
                    int(start - text_offsets[row]) + pairs[index][0]
                    for index in (0, -1)
                )
                matches_by_row[row].append((pattern, len(pairs), first, last))
    resolved = {
        row: _resolve_matches(matches, texts[row], normalised[row])
        for row, matches in matches_by_row.items()
    }
    return pa.array([resolved.get(row, []) for row in range(len(texts))], _MATCHES_TYPE)


def _find_candidate_passages(
    hit_positions: np.ndarray,
    text_indices: np.ndarray,
    text_offsets: np.ndarray,
    pattern: _CompiledTemplate,
) -> Iterator[tuple[int, int]]:
    """Yield word ranges slightly longer than `pattern.reach`, such that every possible match is contained in one."""
    window_ends = hit_positions[pattern.needed - 1 :]
    window_starts = hit_positions[: len(window_ends)]
    is_dense = (window_ends - window_starts < pattern.reach) & (
        text_indices[window_starts] == text_indices[window_ends]
    )
    stride = len(pattern.words) // 8
    covered_until = -1
    for start in window_starts[is_dense].tolist():
        if start > covered_until:
            stop = min(
                start + stride + pattern.reach,
                int(text_offsets[text_indices[start] + 1]),
            )
            covered_until = min(start + stride, stop - 1)
            yield start, stop


def _find_best_alignment(passage: list[int], pattern: _CompiledTemplate) -> list[Pair]:
    """Return the longest run of aligned pairs within `pattern.reach` words, or an empty list if it is not a match."""
    pairs = align(passage, pattern.words)
    windows = (
        pairs[index : bisect_left(pairs, (pos + pattern.reach, 0))]
        for index, (pos, _) in enumerate(pairs)
    )
    pairs = max(windows, key=len, default=[])
    offsets = {
        template_pos: passage_pos - template_pos for passage_pos, template_pos in pairs
    }
    phrase_offsets = (
        {offsets.get(template_pos) for template_pos in phrase}
        for phrase in pattern.phrases
    )
    is_match = len(pairs) >= pattern.needed and all(
        len(values) <= 1 and None not in values for values in phrase_offsets
    )
    return pairs if is_match else []


def _resolve_matches(
    matches: list[tuple[_CompiledTemplate, int, int, int]],
    text: pa.StringScalar,
    normalised: pa.StringScalar,
) -> list[dict[str, Any]]:
    """Resolve overlapping matches in a text and convert their word positions to character offsets."""
    in_word = np.frombuffer(normalised.as_buffer(), np.uint8) != ord(" ")
    character_starts = np.flatnonzero(
        np.frombuffer(text.as_buffer(), np.uint8) & 0xC0 != 0x80
    )
    word_bounds = np.searchsorted(
        character_starts, np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    )
    is_covered = np.zeros(len(word_bounds) // 2, bool)
    resolved = []
    for pattern, n_matched, first, last in sorted(
        matches, key=lambda match: len(match[0].words) - 2 * match[1]
    ):
        if not is_covered[first : last + 1].any():
            is_covered[first : last + 1] = True
            metadata = {
                "license": pattern.template.license,
                "form": pattern.template.form,
            }
            metrics = {
                "coverage": n_matched / len(pattern.words),
                "matched_words": n_matched,
            }
            resolved.append(
                {
                    **metadata,
                    **metrics,
                    "start": word_bounds[2 * first],
                    "end": word_bounds[2 * last + 1],
                }
            )
    return sorted(resolved, key=lambda match: match["start"])
