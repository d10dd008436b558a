"""Hyperparameter tuning for the gradient-boosted tree upgrade model."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date
from functools import partial
from itertools import chain, product

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toolcast.models.features import (
    TREE_FEATURES,
    build_feature_stages,
    build_purchase_inputs,
    get_term_columns,
)
from toolcast.operators.evaluation import classification_report
from toolcast.operators.joins import union_by_name
from toolcast.periods import DEFAULT_RUN_DATE, Calendar
from toolcast.plans.ledger import read_ledger
from toolcast.session import run_concurrently
from toolcast.sources.scratch import materialise

MARGIN_DECIMALS = 6
# Number of bins per feature, and the accuracy of the approximate quantiles used as bin edges.
NUM_BINS = 32
QUANTILE_ACCURACY = 1000
# Below this row count, training is cheap enough without aggregating examples into weighted rows.
MIN_POOLED_ROWS = 100_000
# Boosting caches a few hundred bytes per row, so concurrent fits share this per-core row budget.
FITTED_ROWS_PER_CORE = 1_000_000
FITTED_ROWS_PER_TASK = 100_000

_HYPERPARAMETERS = ("max_depth", "trees")
_TERMS = [name for group in get_term_columns(TREE_FEATURES).values() for name in group]


def bin_and_weight_examples(examples: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Replace the `terms` with bin indices and collapse duplicate rows, recording their count as `weight`.

    Trees split only on bins, so training and prediction on the weighted rows match those on the full data.
    Bin edges are quantiles of the rows that are not `held_out`; low-cardinality terms get one bin per value.
    """
    train_df = examples.filter(~F.col("held_out"))
    probabilities = [i / NUM_BINS for i in range(1, NUM_BINS)]
    stats_exprs = (
        F.struct(
            F.approx_count_distinct(x),
            F.percentile_approx(x, probabilities, QUANTILE_ACCURACY),
        )
        for x in terms
    )
    splits = []
    bin_cols = [f"{term}_bin" for term in terms]
    for term, (distinct_count, edges) in zip(
        terms, train_df.agg(*stats_exprs).first(), strict=True
    ):
        if distinct_count < NUM_BINS:
            edges = train_df.agg(F.collect_set(term)).first()[0] or [0.0]
        # Make upper edges inclusive so that a dominant value, such as zero spend, gets its own bin.
        splits.append(
            [
                -math.inf,
                *(math.nextafter(edge, math.inf) for edge in sorted(set(edges))),
                math.inf,
            ]
        )
    binned_df = Bucketizer(
        splitsArray=splits, inputCols=list(terms), outputCols=bin_cols
    ).transform(examples)
    binned_df = binned_df.withColumns(
        {
            term: F.col(name).cast("int")
            for term, name in zip(terms, bin_cols, strict=True)
        }
    )
    return binned_df.groupBy(*examples.columns).agg(F.count("*").alias("weight"))


def fold_examples(examples: DataFrame, fold: int) -> DataFrame:
    """Materialise `features`, `label3` and `weight` for all examples, flagging the given fold as `held_out`."""
    split_df = examples.select(
        (F.col("fold") == fold).alias("held_out"), "label3", *_TERMS
    )
    is_large = examples.count() >= MIN_POOLED_ROWS
    weighted_df = (
        bin_and_weight_examples(split_df, _TERMS)
        if is_large
        else split_df.withColumn("weight", F.lit(1))
    )
    _, assembler = build_feature_stages(TREE_FEATURES)
    return materialise(assembler.transform(weighted_df).drop(*_TERMS), "fold")


def held_out_margins(
    examples: DataFrame, fold: int, depth: int, tree_counts: Sequence[int]
) -> DataFrame:
    """Return `label3`, `weight` and `margin` per number of `trees` for the held-out rows from `fold_examples`.

    Boosting is additive, so only the largest ensemble is fitted and the smaller ones are evaluated
    as its prefixes. If the training set is empty, all margins are 0.
    """
    train_df = examples.filter(~F.col("held_out"))
    scored_df = examples.filter("held_out")
    weighted_predictions = []
    if row_count := train_df.count():
        if row_count > FITTED_ROWS_PER_TASK:
            train_df = train_df.repartition(math.ceil(row_count / FITTED_ROWS_PER_TASK))
        model = GBTClassifier(
            labelCol="label3",
            weightCol="weight",
            maxDepth=depth,
            maxIter=max(tree_counts),
            maxBins=NUM_BINS,
            seed=0,
        ).fit(train_df)
        for i, (tree, weight) in enumerate(
            zip(model.trees, model.treeWeights, strict=True)
        ):
            scored_df = tree.transform(scored_df).withColumnRenamed(
                "prediction", f"tree_{i}"
            )
            weighted_predictions.append(F.col(f"tree_{i}") * weight)
    margins = F.array(
        *(sum(weighted_predictions[:count], F.lit(0.0)) for count in tree_counts)
    )
    exploded_margins = F.explode(
        F.map_from_arrays(F.lit(list(tree_counts)), margins)
    ).alias("trees", "margin")
    return scored_df.select(
        F.lit(depth).alias("max_depth"),
        F.lit(fold).alias("fold"),
        "label3",
        "weight",
        exploded_margins,
    )


def upgrade_model_grid_search(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    depths: Sequence[int] = (2, 4),
    tree_counts: Sequence[int] = (5, 15),
    folds: int = 3,
) -> DataFrame:
    """Cross-validate tree depths and counts for the twelve-month label, and flag the best combination.

    A customer's monthly snapshots are nearly identical, so folds are grouped by customer to prevent leakage.
    """
    inputs_df = build_purchase_inputs(
        read_ledger(spark, data_dir, warehouse_dir), Calendar.labelled(run_date)
    )
    fold = F.pmod("partyid", F.lit(folds)).cast("int").alias("fold")
    term_transformer, _ = build_feature_stages(TREE_FEATURES)
    examples_df = materialise(
        term_transformer.transform(inputs_df).select(fold, "label3", *_TERMS), "folds"
    )
    fold_dfs = run_concurrently(
        spark,
        *(partial(fold_examples, examples_df, fold_id) for fold_id in range(folds)),
    )

    trials = [
        partial(held_out_margins, fold_dfs[fold_id], fold_id, depth, tree_counts)
        for fold_id, depth in product(range(folds), depths)
    ]
    row_budget = FITTED_ROWS_PER_CORE * spark.sparkContext.defaultParallelism
    batch_size = max(
        row_budget
        // max(1, *(fold_df.filter("NOT held_out").count() for fold_df in fold_dfs)),
        1,
    )
    batch_results = (
        run_concurrently(spark, *trials[start : start + batch_size])
        for start in range(0, len(trials), batch_size)
    )
    margins_df = union_by_name(chain.from_iterable(batch_results))
    score = F.round("margin", MARGIN_DECIMALS)
    report_df = classification_report(
        margins_df, [*_HYPERPARAMETERS, "fold"], score, "label3", 0, weight="weight"
    )
    positives = F.col("tp") + F.col("fn")
    row_count = positives + F.col("fp") + F.col("tn")
    results_df = materialise(
        report_df.select(
            *_HYPERPARAMETERS,
            "fold",
            row_count.alias("test_rows"),
            positives.alias("test_positives"),
            "auc",
        ),
        "results",
    )

    mean_auc_df = results_df.groupBy(*_HYPERPARAMETERS).agg(F.avg("auc").alias("auc"))
    best_params_df = (
        mean_auc_df.orderBy(F.desc_nulls_last("auc"), *_HYPERPARAMETERS)
        .limit(1)
        .select(F.array(*_HYPERPARAMETERS))
    )
    return results_df.withColumn(
        "is_best", F.array(*_HYPERPARAMETERS) == best_params_df.scalar()
    )
