"""Binary classification metrics: confusion matrix and exact ROC AUC."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from toolcast.functions.common import safe_divide, sum_where


def classification_report(
    df: DataFrame,
    keys: Sequence[str],
    score: Column,
    label: str,
    threshold: float,
    weight: str | None = None,
) -> DataFrame:
    """Compute per-key classification metrics for `score >= threshold` against the 0/1 `label`, plus ROC AUC.

    Rows are first aggregated by score, so the score must have bounded cardinality, such as day counts
    or rounded probabilities. The AUC is exact, with ties counted as half. Metrics with a zero
    denominator are null. Rows are weighted by the `weight` column, if given.
    """
    row_weight = F.col(weight) if weight else F.lit(1)
    score_counts_df = df.groupBy(*keys, score.alias("score")).agg(
        F.sum(F.when(F.col(label) == 1, row_weight).otherwise(0)).alias("positives"),
        F.sum(F.when(F.col(label) == 0, row_weight).otherwise(0)).alias("negatives"),
    )
    cumulative_window = Window.partitionBy(*keys).orderBy("score")
    negatives_below = (
        F.sum("negatives").over(cumulative_window) - F.col("negatives") / 2
    )
    is_predicted_positive = F.col("score") >= threshold
    confusion_df = (
        score_counts_df.withColumn("right_pairs", F.col("positives") * negatives_below)
        .groupBy(*keys)
        .agg(
            sum_where("positives", is_predicted_positive).alias("tp"),
            sum_where("negatives", is_predicted_positive).alias("fp"),
            sum_where("positives", ~is_predicted_positive).alias("fn"),
            sum_where("negatives", ~is_predicted_positive).alias("tn"),
            F.sum("right_pairs").alias("right_pairs"),
        )
    )
    tp, fp, fn, tn = (F.col(name) for name in ("tp", "fp", "fn", "tn"))
    metrics = {
        "accuracy": safe_divide(tp + tn, tp + fp + fn + tn),
        "precision_score": safe_divide(tp, tp + fp),
        "recall": safe_divide(tp, tp + fn),
        "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
        "balanced_accuracy": (safe_divide(tp, tp + fn) + safe_divide(tn, tn + fp)) / 2,
        "auc": safe_divide("right_pairs", (tp + fn).cast("double") * (tn + fp)),
    }
    return confusion_df.withColumns(metrics).drop("right_pairs")
