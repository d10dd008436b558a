from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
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
from toolcast.llm.classifier import fit_knn_model, score_documents, compute_term_weights
from toolcast.llm.jobs import quality_scores

LABEL_SCHEMA = "doc_id long, label int"


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def examples(count):
    """Generate synthetic documents: clean text for odd IDs and text corrupted with symbols for even IDs."""
    doc_ids = range(100, 100 + count)
    return [
        (doc_id, generate_text(doc_id, 60).replace(" ", " " if doc_id % 2 else "## "))
        for doc_id in doc_ids
    ]


def test_classifies_held_out_documents_accurately_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scores_df = quality_scores(spark, sample_dir)
    assert "Exchange" not in get_executed_plan(scores_df)
    scores_by_id = {row.doc_id: row for row in scores_df.collect()}
    labels = read_sample_rows(sample_dir, "labels", ["doc_id", "quality"])
    assert all(
        row.held_out == is_held_out(doc_id) for doc_id, row in scores_by_id.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scores_by_id.values()
    )
    held_out = [
        (scores_by_id[doc_id].predicted, label)
        for doc_id, label in labels
        if is_held_out(doc_id)
    ]
    assert np.mean([predicted == label for predicted, label in held_out]) >= 0.93
    assert (
        np.mean([predicted == 0 for predicted, label in held_out if label == 0]) >= 0.7
    )

    flipped_labels = [
        {"doc_id": doc_id, "quality": label ^ is_held_out(doc_id)}
        for doc_id, label in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert {
        row.doc_id: row for row in quality_scores(spark, str(tmp_path)).collect()
    } == scores_by_id


def test_scores_match_brute_force_knn(spark):
    rows = examples(300)
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id % 3 > 0)) for doc_id, _ in rows], LABEL_SCHEMA
    )
    model = fit_knn_model(
        documents(spark, rows), labels_df, dimensions=12, max_examples=200
    )
    assert model.vectors.shape == (200, 12)
    scores_by_id = dict(
        score_documents(documents(spark, rows), model, neighbours=7).collect()
    )
    for doc_id, text in rows:
        embedding = model.place(compute_term_weights(pa.array([text])))[0]
        cosines = (
            model.vectors
            @ embedding
            / np.linalg.norm(embedding)
            / np.linalg.norm(model.vectors, axis=1)
        )
        nearest = np.argsort(cosines)[-7:]
        assert scores_by_id[doc_id] == pytest.approx(
            np.average(model.labels[nearest], weights=cosines[nearest])
        )


def test_vote_includes_all_examples_tied_with_kth_neighbour(spark):
    docs_df = documents(spark, [(doc_id, "the same text") for doc_id in range(4)])
    model = fit_knn_model(
        docs_df, spark.createDataFrame([(0, 0), (1, 1), (2, 1), (3, 1)], LABEL_SCHEMA)
    )
    assert [
        row.score for row in score_documents(docs_df, model, neighbours=1).collect()
    ] == pytest.approx([0.75] * 4)


def test_edge_case_rows(spark):
    edge_case_df = documents(spark, make_edge_case_rows(), clashing=True)
    labels = [(doc_id, doc_id % 2) for doc_id, _ in examples(80)]
    labels += [(1, 1), (1, 1), (2, None), (3, 0), (None, 0), (99, 0)]
    model = fit_knn_model(
        edge_case_df.union(documents(spark, examples(80), clashing=True)),
        spark.createDataFrame(labels, LABEL_SCHEMA),
    )
    assert len(model.labels) == 82
    results = score_documents(edge_case_df, model).collect()
    assert [row.doc_id for row in results] == [row[0] for row in make_edge_case_rows()]
    for (_, score), (_, text, _) in zip(results, make_edge_case_rows(), strict=True):
        assert score == 0 if not text else 0 <= score <= 1
        assert score > 0.9 or len(split_on_whitespace(text)) < 50


def test_empty_tables(spark):
    model = fit_knn_model(documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA))
    assert score_documents(documents(spark, []), model).collect() == []
    assert collect_multiset(
        score_documents(documents(spark, [(1, "some text")]), model)
    ) == Counter([(1, 0.0)])
