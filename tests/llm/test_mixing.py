from __future__ import annotations

import math
from collections import Counter

import pytest

from tests.llm.building import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
    read_sample_rows,
    split_on_whitespace,
)
from toolcast.llm.jobs import source_mix
from toolcast.llm.mixing import (
    MixConfig,
    sample_copy_counts,
    mix_sources,
    compute_source_rates,
)


def expected_targets(rows):
    """Return (size, target) per source, redistributing the excess until no source exceeds its cap."""
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_on_whitespace(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: index % 3 + 1 for index, source in enumerate(sorted_sources)
    }, {}
    while True:
        uncapped = sizes.keys() - capped
        scale = (sizes.total() - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if scale * weights[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return {
                source: (sizes[source], capped.get(source, scale * weights[source]))
                for source in sizes
            }
        capped |= newly_capped


def test_sample_mix_matches_source_targets(spark, sample_dir):
    rows = read_sample_rows(sample_dir)
    mix_df = source_mix(spark, sample_dir)
    assert "hashpartitioning" not in get_executed_plan(mix_df)
    targets = expected_targets(rows)
    rows_by_id = {row.doc_id: row for row in mix_df.collect()}
    sampled_words, variance = Counter(), Counter()
    for doc_id, text, source in rows:
        row, (size, target) = rows_by_id[doc_id], targets[source]
        assert (row.size, row.source_size, row.target) == (
            len(split_on_whitespace(text)),
            size,
            pytest.approx(target),
        )
        assert row.taken in (
            math.floor(target / size) * row.size,
            math.ceil(target / size) * row.size,
        )
        sampled_words[source] += row.taken
        variance[source] += row.size**2 * (row.rate % 1) * (1 - row.rate % 1)
    assert all(
        abs(sampled_words[source] - targets[source][1])
        <= 4 * math.sqrt(variance[source])
        for source in targets
    )


def test_excess_is_repeatedly_redistributed_across_skewed_sources(spark, tiny_slices):
    rows = [(doc_id, "w " * (doc_id**3 // 50), f"s{doc_id}") for doc_id in range(60)]
    rates = compute_source_rates(documents(spark, rows)).collect()
    assert {
        row.source: (row.source_size, pytest.approx(row.target)) for row in rates
    } == expected_targets(rows)
    assert (
        sum(row.rate == 3 for row in rates) > 10 and max(row.rate for row in rates) == 3
    )


def test_explicit_weights_are_met_regardless_of_partitioning(spark):
    docs = documents(
        spark,
        [
            (doc_id, generate_text(doc_id, 5), "aaaabc"[doc_id % 6])
            for doc_id in range(6000)
        ],
    )
    config = MixConfig({"a": 3, "b": 2})
    copy_counts = collect_multiset(mix_sources(docs, config), "source", "doc_id")
    source_counts = Counter(source for source, _ in copy_counts.elements())
    assert source_counts == {
        "a": pytest.approx(3600, rel=0.03),
        "b": pytest.approx(2400, rel=0.03),
    }
    assert {(source, count) for (source, _), count in copy_counts.items()} == {
        ("a", 1),
        ("b", 2),
        ("b", 3),
    }
    assert (
        collect_multiset(mix_sources(docs.repartition(5), config), "source", "doc_id")
        == copy_counts
    )
    assert (
        collect_multiset(
            mix_sources(docs, MixConfig(config.weights, seed=1)), "source", "doc_id"
        )
        != copy_counts
    )


def test_edge_case_rows(spark):
    docs = documents(spark, make_edge_case_rows(), clashing=True)
    sampled = sample_copy_counts(docs).collect()
    assert Counter(tuple(row.doc) for row in sampled) == collect_multiset(docs)
    targets = {
        row.doc.source: (row.source_size, pytest.approx(row.target)) for row in sampled
    }
    assert targets == expected_targets(make_edge_case_rows())
    assert collect_multiset(mix_sources(docs)) == Counter(
        tuple(row.doc) for row in sampled for _ in range(row.copies)
    )


def test_empty_table_and_null_text(spark):
    assert sample_copy_counts(documents(spark, [])).collect() == []
    assert collect_multiset(
        sample_copy_counts(documents(spark, [(1, None)])), "size", "target", "copies"
    ) == Counter([(0, 0.0, 0)])


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        MixConfig({"a": -1})
