"""Repeat-purchase propensity models for device owners."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toolcast.models.features import (
    ALL_FEATURES,
    DEVICE_INPUTS,
    PURCHASE_FEATURES,
    build_all_inputs,
    build_purchase_inputs,
)
from toolcast.models.fitting import (
    ModelStore,
    fit,
    fit_estimators,
    build_logistic_regression,
    with_score,
)
from toolcast.models.splits import split_train_test
from toolcast.operators.evaluation import classification_report
from toolcast.periods import DEFAULT_RUN_DATE, Calendar
from toolcast.plans.devices.releases import read_status_log
from toolcast.plans.features.candidates import build_yearly_examples
from toolcast.plans.features.snapshots import HORIZON_MONTHS, SNAPSHOT_KEY
from toolcast.plans.features.spend import with_family_spend
from toolcast.plans.ledger import read_ledger
from toolcast.session import run_concurrently
from toolcast.sources.scratch import materialise
from toolcast.sources.tables import Warehouse

logger = logging.getLogger(__name__)

PROPENSITY_MODEL = "upgrade_propensity"
UPGRADE_SCORES = "upgrade_scores"
SCORE_DECIMALS = 5
YEARLY_TEST_YEARS = 2


def compute_holdout_metrics(
    scored_df: DataFrame, train_df: DataFrame
) -> dict[str, float | None]:
    """Compute classification metrics for `score` against `label3`.

    Purchases are rare, so the positive rate of the training set is used as the decision threshold.
    """
    threshold = train_df.agg(F.avg("label3")).first()[0]
    report_df = classification_report(
        scored_df, [], F.round("score", SCORE_DECIMALS), "label3", threshold
    )
    return {"threshold": threshold, **report_df.first().asDict()}


def upgrade_propensity_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Train and save the twelve-month device purchase model, and score the holdout year.

    The holdout metrics are logged and saved with the model.
    """
    calendar = Calendar.labelled(run_date)
    inputs_df = build_all_inputs(
        read_ledger(spark, data_dir, warehouse_dir),
        read_status_log(spark, data_dir),
        calendar,
    )
    train_df, test_df = split_train_test(
        materialise(inputs_df, "inputs"), calendar.last, test_months=12
    )
    model = fit(train_df, ALL_FEATURES, build_logistic_regression("label3"))
    scored_df = with_score(test_df, model).select(*SNAPSHOT_KEY, "label3", "score")

    metrics = compute_holdout_metrics(scored_df, train_df)
    logger.info("Upgrade propensity on the held-out months: %s", metrics)
    ModelStore(Warehouse(spark, warehouse_dir), PROPENSITY_MODEL).save(
        model, ALL_FEATURES, metrics
    )
    return scored_df


def get_horizon_model_store(warehouse: Warehouse, months: int) -> ModelStore:
    """Return the store for the model that produces the given horizon's published scores."""
    return ModelStore(warehouse, f"upgrade_within_{months}_months")


def upgrade_horizon_scores(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Publish each owner's 3-, 6- and 12-month purchase probabilities for the run month and a backtest a year earlier.

    One model per horizon is saved and reloaded before scoring. To keep probabilities monotonic, each
    score is capped at that of the next longer horizon; the longest horizon's score is not adjusted.
    """
    ledger_df = read_ledger(spark, data_dir, warehouse_dir)
    return publish_horizon_scores(Warehouse(spark, warehouse_dir), ledger_df, run_date)


def publish_horizon_scores(
    warehouse: Warehouse, ledger_df: DataFrame, run_date: date
) -> DataFrame:
    """Fit and save one model per horizon, then write and return their scores."""
    calendar = Calendar.history(run_date)
    backtest_date = Calendar.labelled(run_date).last
    inputs_df = materialise(build_purchase_inputs(ledger_df, calendar), "inputs")
    train_df, _ = split_train_test(inputs_df, backtest_date, test_months=1)

    def save_and_reload(months: int, model: PipelineModel) -> PipelineModel:
        model_store = get_horizon_model_store(warehouse, months)
        model_store.save(model, PURCHASE_FEATURES, {"run_month": str(calendar.last)})
        return model_store.load()

    fitted_models = fit_estimators(
        train_df,
        PURCHASE_FEATURES,
        [build_logistic_regression(label) for label in HORIZON_MONTHS],
    )
    horizon_models = zip(HORIZON_MONTHS.values(), fitted_models, strict=True)
    models = run_concurrently(
        warehouse.spark, *(partial(save_and_reload, *pair) for pair in horizon_models)
    )

    scoring_filter = f"date_predict IN (DATE '{backtest_date}', DATE '{calendar.last}')"
    score_cols = [label.replace("label", "score") for label in HORIZON_MONTHS]
    scored_df = inputs_df.filter(scoring_filter)
    for name, model in zip(score_cols, models, strict=True):
        scored_df = with_score(scored_df, model, name)
    monotonic_scores = (
        F.array_min(F.array(*score_cols[i:])).alias(name)
        for i, name in enumerate(score_cols)
    )
    output_df = scored_df.select(*SNAPSHOT_KEY, *monotonic_scores)

    table = warehouse.table(UPGRADE_SCORES)
    table.replace(output_df, keep=f"NOT {scoring_filter}")
    return table.read().filter(scoring_filter)


def yearly_upgrade_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_year: int = DEFAULT_RUN_DATE.year,
) -> DataFrame:
    """Train an upgrade classifier on the yearly examples, and score the last two complete years with it."""
    ledger_df = read_ledger(spark, data_dir, warehouse_dir)
    examples_df = build_yearly_examples(ledger_df, run_year).filter(
        F.col("year_predict") < run_year
    )
    examples_df = examples_df.withColumnRenamed("di_purchased", "earlier_devices")
    inputs_df = with_family_spend(
        examples_df.select(*SNAPSHOT_KEY, "year_predict", "label", *DEVICE_INPUTS),
        ledger_df,
    )
    inputs_df = materialise(inputs_df, "inputs")
    is_test = F.col("year_predict") >= run_year - YEARLY_TEST_YEARS
    model = fit(
        inputs_df.filter(~is_test),
        PURCHASE_FEATURES,
        build_logistic_regression("label"),
    )
    return with_score(inputs_df.filter(is_test), model).select(
        "partyid", "year_predict", "label", "score"
    )
