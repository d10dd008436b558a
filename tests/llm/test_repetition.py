from __future__ import annotations

import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.building import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
    read_sample_rows,
    split_on_whitespace,
)
from toolcast.llm.jobs import repetition_verdicts
from toolcast.llm.repetition import (
    RepetitionRules,
    assess_repetition,
    drop_repetitive,
    maximal_repeats,
    suffix_array,
)

SEQUENCES = st.lists(st.integers(1, 3), max_size=40).map(lambda symbols: [*symbols, 0])
METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "covered_words",
]


def find_repeated_ngram_positions(words, width):
    ngrams = [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(width)
    }


def expected_metrics(text, min_repeat=10):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    repeated_word_counts = [
        len(find_repeated_ngram_positions(words, width)) for width in (3, min_repeat)
    ]
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        *repeated_word_counts,
    )


@settings(database=None, deadline=None)
@given(SEQUENCES)
def test_suffix_array_returns_sorted_suffixes_and_lcp_lengths(symbols):
    order, lcp = suffix_array(np.array(symbols))
    assert order.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    for prev, curr, length in zip(order, order[1:], lcp, strict=False):
        assert symbols[prev : prev + length] == symbols[curr : curr + length]
        assert symbols[prev + length] != symbols[curr + length]


def test_maximal_repeats_cannot_be_extended():
    starts, lengths = maximal_repeats(np.array(list(b"xabcyabczbc$")))
    assert list(zip(starts, lengths, strict=True)) == [(1, 3), (5, 3), (9, 2)]


def test_sample_metrics_match_brute_force_ngram_counts(spark, sample_dir):
    results = repetition_verdicts(spark, sample_dir)
    assert "Exchange" not in get_executed_plan(results)
    rows_by_id = {row.doc_id: row for row in results.collect()}
    for doc_id, text, _ in read_sample_rows(sample_dir):
        row = rows_by_id[doc_id]
        assert tuple(row[name] for name in METRIC_COLUMNS) == expected_metrics(text)
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
    high_quality_rows = [
        rows_by_id[doc_id]
        for doc_id, quality in read_sample_rows(
            sample_dir, "labels", ["doc_id", "quality"]
        )
        if quality
    ]
    assert (
        np.mean([row.kept for row in high_quality_rows if not row.base_failed]) > 0.97
    )


def test_spans_and_longest_repeat_match_brute_force(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 50))) for _ in range(150)]
    for row in assess_repetition(
        documents(spark, enumerate(texts)), RepetitionRules(min_repeat_words=4)
    ).collect():
        words = split_on_whitespace(texts[row.doc_id])
        covered_positions = [
            position
            for start, end in row.repeat_spans
            for position in range(start, end)
        ]
        assert covered_positions == sorted(find_repeated_ngram_positions(words, 4))
        assert row.longest_repeat == sum(
            bool(find_repeated_ngram_positions(words, width)) for width in range(1, 50)
        )


def test_each_threshold_rejects_independently(spark):
    def make_text_with_repeat(repeat_length, filler_length):
        return f"{generate_text(1, repeat_length)} {generate_text(2, filler_length)} {generate_text(1, repeat_length)}"

    texts = [
        generate_text(1, 50),
        generate_text(1, 49),
        make_text_with_repeat(15, 70),
        make_text_with_repeat(15, 69),
    ]
    texts += [
        make_text_with_repeat(200, 5000),
        make_text_with_repeat(201, 5000),
        "spam " * 100_000,
    ]
    results = (
        assess_repetition(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in results] == [
        True,
        False,
        True,
        False,
        True,
        False,
        False,
    ]
    assert [row.base_failed for row in results] == [
        False,
        True,
        False,
        False,
        False,
        False,
        True,
    ]
    assert results[-1].longest_repeat == 99_999


def test_edge_case_rows(spark):
    docs = documents(spark, make_edge_case_rows(), clashing=True)
    expected = Counter(
        (row[0], *expected_metrics(row[1])) for row in make_edge_case_rows()
    )
    assert (
        collect_multiset(assess_repetition(docs), "doc_id", *METRIC_COLUMNS) == expected
    )
    filtered_df = drop_repetitive(docs)
    assert filtered_df.schema == docs.schema
    assert collect_multiset(filtered_df, "doc_id") == Counter(
        [(1,), (1,), (2,), (2,), (None,), (7,)]
    )


def test_empty_table(spark):
    assert assess_repetition(documents(spark, [])).collect() == []
