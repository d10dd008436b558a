"""Feature attributions for customer upgrade scores."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toolcast.models.features import (
    PURCHASE_FEATURES,
    Features,
    build_purchase_inputs,
    get_term_columns,
)
from toolcast.models.fitting import get_term_coefficients, with_terms_and_score
from toolcast.models.propensity import get_horizon_model_store, publish_horizon_scores
from toolcast.periods import DEFAULT_RUN_DATE, Calendar, month_start
from toolcast.plans.features.snapshots import HORIZON_MONTHS, SNAPSHOT_KEY
from toolcast.plans.ledger import read_ledger
from toolcast.sources.scratch import materialise
from toolcast.sources.tables import Warehouse


def explain_scores(
    snapshots: DataFrame, model: PipelineModel, features: Features
) -> DataFrame:
    """Return one row per snapshot and feature, ranked by absolute contribution to the logistic model's score.

    `contribution` is the change in log-odds relative to the mean of the given snapshots. The
    contributions are the linear model's exact Shapley values: together with `base_log_odds`,
    they sum to the log-odds of `score`.
    """
    weights = get_term_coefficients(model)
    scored = with_terms_and_score(snapshots, model)
    means = scored.agg(
        *(F.coalesce(F.avg(term), F.lit(0.0)).alias(term) for term in weights)
    ).first()

    effects = []
    for feature, terms in get_term_columns(features).items():
        effect = sum((F.col(term) - means[term]) * weights[term] for term in terms)
        effects.append(
            F.struct(
                (-F.abs(effect)).alias("order"),
                F.lit(feature).alias("feature"),
                effect.alias("size"),
            )
        )
    base_log_odds = model.stages[-1].intercept + sum(
        means[term] * weight for term, weight in weights.items()
    )
    sorted_effects = F.sort_array(F.array(*effects))
    ranked = scored.select(
        *SNAPSHOT_KEY, "score", F.posexplode(sorted_effects).alias("place", "effect")
    )
    contribution = F.col("effect.size")
    return ranked.select(
        *SNAPSHOT_KEY,
        "score",
        F.lit(base_log_odds).alias("base_log_odds"),
        (F.col("place") + 1).alias("reason_rank"),
        "effect.feature",
        contribution.alias("contribution"),
        F.when(contribution > 0, "raises")
        .when(contribution < 0, "lowers")
        .otherwise("none")
        .alias("direction"),
    )


def upgrade_score_explanations(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    reasons: int = 3,
) -> DataFrame:
    """Return the top contributing features for each owner's published 12-month score, as sales talking points.

    Uses the saved model that produced the score. If the run month has not been scored yet, its scores
    are published first.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    month = month_start(run_date)
    ledger = read_ledger(spark, data_dir, warehouse_dir)
    model_store = get_horizon_model_store(warehouse, HORIZON_MONTHS["label3"])
    if not model_store.exists() or model_store.card()["metrics"].get(
        "run_month"
    ) != str(month):
        publish_horizon_scores(warehouse, ledger, run_date)
    inputs = materialise(
        build_purchase_inputs(ledger, Calendar(month, month)), "inputs"
    )
    return explain_scores(inputs, model_store.load(), PURCHASE_FEATURES).filter(
        F.col("reason_rank") <= reasons
    )
