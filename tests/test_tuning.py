"""Tests that boosted trees trained on binned, weighted examples match those trained on the full dataset."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from toolcast.models import tuning
from toolcast.models.features import TREE_FEATURES, get_term_columns
from toolcast.operators.evaluation import classification_report


def test_binning_reduces_row_count_and_preserves_metrics(spark, monkeypatch):
    (first_col,), (second_col,), *other_terms = get_term_columns(TREE_FEATURES).values()
    examples_df = spark.range(6_000, numPartitions=2).selectExpr(
        "int(id % 3) AS fold",
        "int(pmod(hash(id), 20) < id % 7 + 2 * (id % 5)) AS label3",
        f"double(id % 7) AS {first_col}",
        f"pow(3, id % 5) AS {second_col}",
        *(f"0D AS {name}" for (name,) in other_terms),
    )

    def evaluate(fold_df):
        margins_df = tuning.held_out_margins(fold_df, 0, 2, [1, 3])
        return classification_report(
            margins_df, ["trees"], F.round("margin", 6), "label3", 0, "weight"
        ).toArrow()

    full_df = tuning.fold_examples(examples_df, 0)
    monkeypatch.setattr(tuning, "MIN_POOLED_ROWS", 1)
    binned_df = tuning.fold_examples(examples_df, 0)
    assert full_df.count() == 6_000
    assert binned_df.count() <= 2 * 2 * 7 * 5
    assert_same_rows(evaluate(binned_df), evaluate(full_df))


def test_bins_are_fitted_on_training_rows_and_preserve_total_weight(spark):
    examples_df = spark.range(4_000).selectExpr(
        "id >= 3200 AS held_out", "double(id) AS spend"
    )
    binned_rows = tuning.bin_and_weight_examples(examples_df, ["spend"]).collect()
    assert [tuple(row) for row in binned_rows if row.held_out] == [
        (True, tuning.NUM_BINS - 1, 800)
    ]
    assert sorted(row.spend for row in binned_rows if not row.held_out) == list(
        range(tuning.NUM_BINS)
    )
    assert sum(row.weight for row in binned_rows) == 4_000
