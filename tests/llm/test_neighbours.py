from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from tests.llm.building import read_sample_rows
from toolcast.llm import graph_search
from toolcast.llm.corpus import stored
from toolcast.llm.edge_lists import EDGE_LIST_SCHEMA
from toolcast.llm.jobs import embedding_neighbours
from toolcast.llm.neighbours import SearchConfig, nearest_neighbours
from toolcast.llm.nn_descent import build_neighbour_graph


def embeddings(spark, rows):
    """Build an embeddings DataFrame with extra columns that collide with the search's internal column names."""
    schema = "vec_id long, embedding array<double>, id string, vector string, node string, score string"
    return spark.createDataFrame(
        [(*row, "i", "v", "n", "s") for row in rows], schema
    ).coalesce(3)


def validate_and_compute_recall(results, vectors, queries, k):
    """Validate the count, ranking and scores of each query's results, then return recall@k."""
    ids = np.array(sorted(vectors))
    results_by_query = defaultdict(list)
    hits = []
    matrix = np.array([vectors[vec_id] for vec_id in ids], float)
    for row in results:
        results_by_query[row.query_id].append(row)
    assert results_by_query.keys() == queries.keys()
    for query_id, query in queries.items():
        scores = dict(
            zip(
                ids.tolist(),
                np.einsum("vd,d->v", matrix, np.array(query, float)),
                strict=True,
            )
        )
        true_neighbours = sorted(
            scores.keys() - {query_id},
            key=lambda vec_id, scores=scores: (-scores[vec_id], vec_id),
        )[:k]
        rows = sorted(
            results_by_query[query_id], key=lambda row: (-row.score, row.vec_id)
        )
        assert [row.rank for row in rows] == list(range(1, len(true_neighbours) + 1))
        assert [row.score for row in rows] == pytest.approx(
            [scores[row.vec_id] for row in rows], abs=1e-12
        )
        assert len({row.vec_id for row in rows} - {query_id}) == len(true_neighbours)
        hits += [row.vec_id in true_neighbours for row in rows]
    return np.mean(hits)


def test_sample_has_high_recall_against_brute_force(spark, sample_dir):
    vectors = dict(read_sample_rows(sample_dir, "embeddings", ["vec_id", "embedding"]))
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 20 == 0}
    assert (
        validate_and_compute_recall(
            embedding_neighbours(spark, sample_dir).collect(), vectors, queries, 20
        )
        >= 0.98
    )


def test_nn_descent_improves_graph_recall(spark):
    matrix = np.random.default_rng(0).standard_normal((4000, 6))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    true_neighbours = np.argsort(-matrix @ matrix.T, axis=1)[:, 1:11]
    nodes = stored(
        spark.createDataFrame(
            enumerate(matrix.tolist()), "node long, vector array<double>"
        ),
        "nodes",
    )

    def compute_recall(passes):
        graph = build_neighbour_graph(nodes, 10, passes).collect()
        assert sorted(row.node for row in graph) == list(range(4000))
        return np.mean(
            [np.isin(row.others, true_neighbours[row.node]) for row in graph]
        )

    assert compute_recall(0) < 0.2 and compute_recall(4) > 0.95


def test_beam_widens_to_meet_recall_with_duplicates_hubs_and_unindexed_queries(
    spark, monkeypatch
):
    monkeypatch.setattr(graph_search, "VISITS_PER_COPY", 30)
    rng = np.random.default_rng(1)
    matrix = rng.standard_normal((3000, 24)) * rng.lognormal(0, 0.2, (3000, 1))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist(), -500))
    queries = {vec_id: vectors[vec_id] for vec_id in range(-500, 2500, 50)}
    queries |= dict(enumerate(rng.standard_normal((60, 24)).tolist(), 10_000))
    config = SearchConfig(degree=12, max_passes=3, beam=24, min_recall=0.95)
    vectors_df = embeddings(spark, vectors.items())
    queries_df = embeddings(spark, queries.items())
    results = nearest_neighbours(vectors_df, queries_df, 10, config).collect()
    assert validate_and_compute_recall(results, vectors, queries, 10) == pytest.approx(
        results[0].measured_recall, abs=0.04
    )
    assert results[0].measured_recall >= 0.95


def test_falls_back_to_exact_search_when_max_beam_misses_recall_target(
    spark, monkeypatch
):
    monkeypatch.setattr(graph_search, "VISITS_PER_COPY", 8)
    rng = np.random.default_rng(2)
    vectors = dict(enumerate(rng.standard_normal((1500, 24)).tolist()))
    queries = {0: vectors[0]} | dict(
        enumerate(rng.standard_normal((15, 24)).tolist(), 10_000)
    )
    config = SearchConfig(degree=1, max_passes=0, beam=11, max_beam=11)
    vectors_df = embeddings(spark, vectors.items())
    queries_df = embeddings(spark, queries.items())
    results = nearest_neighbours(vectors_df, queries_df, 10, config).collect()
    assert (
        validate_and_compute_recall(results, vectors, queries, 10)
        == results[0].measured_recall
        == 1
    )


def test_straggler_queries_run_to_convergence(spark, monkeypatch):
    def make_arc_vectors(positions):
        rows = [
            (node, [float(np.cos(position / 10)), float(np.sin(position / 10))])
            for node, position in enumerate(positions)
        ]
        return stored(
            spark.createDataFrame(rows, "node long, vector array<double>").coalesce(1),
            "arc",
        )

    monkeypatch.setattr(graph_search, "ENTRY_NODES", 1)
    path_graph = spark.createDataFrame(
        [(node, [node + 1], [1.0], [0]) for node in range(7)], EDGE_LIST_SCHEMA
    )
    search = graph_search.GraphSearch(make_arc_vectors(range(8)), path_graph, 1)
    # Nearly all queries start at their nearest neighbour, but at least one node is several hops from both entry points.
    targets = [*range(8), *[search._entries["node"][0].as_py()] * 992]
    beams = search.walk(
        make_arc_vectors(
            target + (1 + index) / 10_000 for index, target in enumerate(targets)
        ),
        2,
        1,
    )
    assert {row.node: row.others[0] for row in beams.collect()} == dict(
        enumerate(targets)
    )


def test_edge_case_rows(spark):
    valid_vectors = {
        1: [1.0, 0.0],
        2: [1.0, 0.0],
        3: [1.0, 5.0],
        4: [1.0, -5.0],
        5: [-2.0, 0.0],
        6: [0.0, 1.0],
    }
    invalid_rows = [
        (7, None),
        (8, []),
        (9, [0.0, -0.0]),
        (10, [1.0, None]),
        (11, [float("nan"), 1.0]),
    ]
    invalid_rows += [(12, [float("-inf"), 1.0]), (None, [9.0, 9.0])]
    rows = [
        *{**valid_vectors, 5: [-2.0]}.items(),
        (1, [1.0, 0.0]),
        (6, [3.0, 3.0]),
        *invalid_rows,
    ]
    df = embeddings(spark, rows)
    assert (
        validate_and_compute_recall(
            nearest_neighbours(df, df).collect(), valid_vectors, valid_vectors, 20
        )
        == 1
    )


def test_empty_and_single_row_inputs_return_no_neighbours(spark):
    single_row_df = embeddings(spark, [(1, [1.0])])
    empty_df = embeddings(spark, [])
    self_search_result = nearest_neighbours(single_row_df, single_row_df)
    assert self_search_result.collect() == []
    for vectors_df, queries_df in [
        (empty_df, empty_df),
        (single_row_df, empty_df),
        (empty_df, single_row_df),
    ]:
        result = nearest_neighbours(vectors_df, queries_df)
        assert result.collect() == [] and result.dtypes == self_search_result.dtypes
