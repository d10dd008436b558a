from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from tests.llm.building import (
    collect_multiset,
    documents,
    brute_force_components,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    split_on_whitespace,
)
from toolcast.llm.jobs import simhash_groups
from toolcast.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from toolcast.llm.pivots import PIVOTS, build_hamming_edges, find_pairs_within_radius


def fingerprint(text):
    words = [
        "".join(c.lower() if "A" <= c <= "Z" else c for c in word)
        for word in split_on_whitespace(text)
    ]
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def expected_groups(rows):
    sorted_rows = sorted(
        ((row[0], fingerprint(row[1])) for row in rows),
        key=lambda row: (row[0] is None, row[0]),
    )
    representatives = brute_force_components(
        sorted_rows, lambda a, b: (a[1] ^ b[1]).bit_count() <= 2
    )
    return [(*row, representatives[row][0]) for row in sorted_rows]


def generate_clustered_fingerprints(count):
    """Generate fingerprints that form long random-walk chains and a dense cluster around one value."""
    rng, values = random.Random(2), {0, 2**64 - 1}
    centre = current = rng.getrandbits(64)
    while len(values) < count:
        current ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        values |= {
            current,
            centre
            ^ sum(1 << bit for bit in rng.sample(range(0, 64, 2), rng.randint(1, 4))),
        }
    return sorted(values)


def test_sample_groups_match_brute_force(spark, sample_dir):
    expected = [
        (doc_id, f"{value:016x}", group_id)
        for doc_id, value, group_id in expected_groups(read_sample_rows(sample_dir))
    ]
    assert collect_multiset(simhash_groups(spark, sample_dir)) == Counter(expected)


def test_pivots_have_full_rank():
    assert (
        np.linalg.matrix_rank(np.unpackbits(PIVOTS.view(np.uint8)).reshape(-1, 64))
        == 64
    )


def test_pivot_filter_keeps_all_pairs_within_radius():
    values = generate_clustered_fingerprints(400)
    batches = find_pairs_within_radius(
        np.zeros(len(values)), np.array(values, np.uint64), 3
    )
    pairs = sorted(
        (max(pair), min(pair)) for batch in batches for pair in zip(*batch, strict=True)
    )
    assert pairs == [
        (a, b)
        for a in range(len(values))
        for b in range(a)
        if (values[a] ^ values[b]).bit_count() <= 3
    ]


@pytest.mark.parametrize(("radius", "max_cell_rows"), [(0, 1), (2, 8), (3, 50)])
def test_splitting_oversized_cells_preserves_connected_components(
    spark, radius, max_cell_rows
):
    values = generate_clustered_fingerprints(400)
    signed_df = spark.createDataFrame(
        [((value + 2**63) % 2**64 - 2**63,) for value in values], "fingerprint long"
    )
    edges = {
        frozenset((a % 2**64, b % 2**64))
        for a, b in build_hamming_edges(signed_df, radius, max_cell_rows).collect()
    }
    expected = brute_force_components(
        values, lambda a, b: (a ^ b).bit_count() <= radius
    )
    assert (
        brute_force_components(values, lambda a, b: frozenset((a, b)) in edges)
        == expected
    )


def test_drops_only_exact_and_near_duplicates(spark):
    original = generate_text(1, 4000)
    rows = [
        (9, original),
        (5, original.upper()),
        (7, f"{original} more"),
        (8, generate_text(2, 4000)),
    ]
    rows += [(doc_id, generate_text(3, 50)) for doc_id in range(100, 600)]
    assert collect_multiset(
        drop_near_duplicates(documents(spark, rows)), "doc_id"
    ) == Counter([(5,), (8,), (100,)])


def test_edge_case_rows(spark):
    docs = documents(spark, make_edge_case_rows(), clashing=True)
    actual = [
        (doc_id, value % 2**64, group_id)
        for doc_id, value, group_id in near_duplicate_groups(docs).collect()
    ]
    assert Counter(actual) == Counter(expected_groups(make_edge_case_rows()))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_multiset(deduplicated_df, "doc_id") == Counter(
        [(1,), (2,), (3,), (None,), (-6,), (7,), (2**62,)]
    )


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
