"""Tests for the models on holdout data, with ground truth computed independently of Spark."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import make_dataframe
from tests.comparing import assert_matches_sql, assert_same_rows, run_sql
from toolcast.models import (
    explanations,
    next_purchase,
    propensity,
    segments,
    sql,
    stored_features,
    tuning,
)
from toolcast.models.features import (
    ALL_FEATURES,
    build_all_inputs,
    build_feature_stages,
)
from toolcast.models.fitting import ModelStore, NoExamplesError
from toolcast.periods import Calendar
from toolcast.plans.devices.releases import read_status_log
from toolcast.plans.features.monthly import InconsistentTablesError, MonthlyTables
from toolcast.plans.ledger import read_ledger

HOLDOUT_SQL = f"FROM ({sql.SNAPSHOT_OUTCOMES}) WHERE date_predict BETWEEN DATE '2021-07-01' AND DATE '2022-06-01'"


def auc(labels, scores):
    positives = labels.sum()
    return (
        (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def as_pandas(df):
    return df.toArrow().to_pandas()


@pytest.fixture(scope="module")
def outcomes(sample_dir):
    return run_sql(sample_dir, sql.SNAPSHOT_OUTCOMES).to_pandas()


def test_propensity_model_meets_auc_and_calibration_thresholds_and_is_saved(
    spark, sample_dir, warehouse
):
    result = propensity.upgrade_propensity_model(spark, sample_dir, warehouse.root)
    assert_matches_sql(
        result.drop("score"),
        sample_dir,
        f"SELECT partyid, date_predict, label3 {HOLDOUT_SQL}",
    )
    scored = as_pandas(result)
    assert auc(scored.label3, scored.score) >= 0.72
    assert scored.score.mean() == pytest.approx(scored.label3.mean(), abs=0.06)

    model_store = ModelStore(warehouse, propensity.PROPENSITY_MODEL)
    assert model_store.card()["features"] == ALL_FEATURES
    assert model_store.card()["metrics"]["auc"] == pytest.approx(
        auc(scored.label3, scored.score), abs=1e-4
    )
    day = date(2022, 6, 1)
    inputs = build_all_inputs(
        read_ledger(spark, sample_dir),
        read_status_log(spark, sample_dir),
        Calendar(day, day),
    )
    rescored = (
        model_store.load()
        .transform(inputs)
        .select("partyid", F.col("prediction").alias("score"))
    )
    original_scores = result.where(F.col("date_predict") == day).select(
        "partyid", "score"
    )
    assert_same_rows(rescored.toArrow(), original_scores.toArrow())


def test_model_trains_on_stored_tables_with_matured_labels(
    spark, sample_dir, warehouse
):
    tables = MonthlyTables(warehouse)
    loyalty = make_dataframe(spark, "shoppartyid bigint, loyalty int", [])
    tables.create(
        read_ledger(spark, sample_dir), loyalty, Calendar.history(date(2023, 6, 15))
    )
    unlabelled = tables.training.read().withColumn("label3", F.lit(0))
    tables.training.replace(unlabelled)
    result = stored_features.feature_tables_upgrade_model(
        spark, sample_dir, warehouse.root
    ).dropna()
    labels = result.select("partyid", "date_predict", "label3")
    assert_matches_sql(
        labels, sample_dir, f"SELECT partyid, date_predict, label3 {HOLDOUT_SQL}"
    )
    scored = as_pandas(result)
    assert auc(scored.label3, scored.score) >= 0.72
    assert scored.score.mean() == pytest.approx(scored.label3.mean(), abs=0.06)
    model_card = ModelStore(warehouse, stored_features.MATRIX_MODEL).card()
    assert len(model_card["features"]["product_lines"]) == len(
        tables.spend.product_lines()
    )
    assert model_card["metrics"]["auc"] == pytest.approx(
        auc(scored.label3, scored.score), abs=1e-4
    )

    tables.training.replace(unlabelled.withColumn("partyid", F.col("partyid") + 1))
    with pytest.raises(InconsistentTablesError):
        stored_features.feature_tables_upgrade_model(spark, sample_dir, warehouse.root)


def test_features_do_not_leak_data_from_snapshot_date_or_later(spark, data_dir):
    day = date(2021, 7, 1)

    def compute_features(ledger, status_log):
        features_df = build_feature_stages(ALL_FEATURES)[0].transform(
            build_all_inputs(ledger, status_log, Calendar(day, day))
        )
        return features_df.select(
            "partyid", features_df.colRegex("`term_.*`")
        ).toArrow()

    ledger = read_ledger(spark, data_dir)
    status_log = read_status_log(spark, data_dir)
    point_in_time_features = compute_features(
        ledger.where(F.col("completedate") < day),
        status_log.where(F.col("update_date") < day),
    )
    assert_same_rows(compute_features(ledger, status_log), point_in_time_features)


def test_horizon_scores_are_monotonic_and_overwrite_only_scored_months(
    spark, sample_dir, warehouse, outcomes
):
    scores_table = warehouse.table(propensity.UPGRADE_SCORES)
    scores_table.replace(
        make_dataframe(
            spark,
            "partyid bigint, date_predict date",
            [(-1, date(2023, 5, 1)), (-2, date(2023, 6, 1))],
        )
    )
    result = propensity.upgrade_horizon_scores(spark, sample_dir, warehouse.root)
    assert scores_table.read().where("partyid < 0").select("partyid").collect() == [
        (-1,)
    ]

    expected = outcomes[
        outcomes.date_predict.isin([date(2022, 6, 1), date(2023, 6, 1)])
    ]
    scored = as_pandas(result).merge(expected, how="outer", validate="one_to_one")
    assert len(scored) == len(expected)
    assert scored.eval("0 <= score1 <= score2 <= score3 <= 1").all()
    backtest = scored[scored.date_predict == date(2022, 6, 1)]
    assert (
        min(
            auc(backtest[f"label{horizon}"], backtest[f"score{horizon}"])
            for horizon in (1, 2, 3)
        )
        >= 0.65
    )


def test_yearly_model_meets_auc_threshold_on_last_two_years(spark, sample_dir):
    result = propensity.yearly_upgrade_model(spark, sample_dir)
    assert_matches_sql(
        result.drop("score"),
        sample_dir,
        f"{sql.YEARLY_OUTCOMES} WHERE year_predict IN (2021, 2022)",
    )
    scored = as_pandas(result)
    assert auc(scored.label, scored.score) >= 0.6


def test_grid_search_groups_folds_by_customer_and_flags_best_params(
    spark, sample_dir, outcomes
):
    results = as_pandas(tuning.upgrade_model_grid_search(spark, sample_dir))
    labelled = outcomes[outcomes.date_predict <= date(2022, 6, 1)]
    folds = labelled.groupby(labelled.partyid % 3).label3
    assert len(results) == 12
    assert (results.test_rows == results.fold.map(folds.size())).all()
    assert (results.test_positives == results.fold.map(folds.sum())).all()
    assert results.is_best.sum() == 3
    best_auc = results[results.is_best].auc.mean()
    assert best_auc == pytest.approx(
        results.groupby(["max_depth", "trees"]).auc.mean().max()
    )
    assert best_auc >= 0.7


def test_days_to_upgrade_regression_beats_training_mean_baseline(
    spark, sample_dir, outcomes
):
    result = next_purchase.days_to_upgrade_regression(spark, sample_dir)
    expected = f"SELECT partyid, date_predict, days_to_next {HOLDOUT_SQL}"
    assert_matches_sql(result.drop("predicted_days"), sample_dir, expected)
    scored = as_pandas(result)
    training_mean = outcomes[
        outcomes.date_predict <= date(2020, 6, 1)
    ].days_to_next.mean()
    assert scored.predicted_days.between(1, 365).all()
    errors = scored.predicted_days - scored.days_to_next
    baseline_errors = training_mean - scored.days_to_next
    assert (errors**2).mean() <= 0.92 * (baseline_errors**2).mean()


def test_tier_model_beats_majority_class_baseline(spark, sample_dir):
    result = next_purchase.next_device_tier_model(spark, sample_dir)
    examples_sql = f"SELECT idx, partyid, tier FROM ({sql.REPEAT_PURCHASE_TIERS})"
    assert_matches_sql(
        result.drop("predicted_tier"),
        sample_dir,
        f"{examples_sql} WHERE order_year >= 2021",
    )
    scored = as_pandas(result)
    training_tiers = (
        run_sql(sample_dir, f"{examples_sql} WHERE order_year < 2021").to_pandas().tier
    )
    assert scored.predicted_tier.isin(training_tiers).all()
    assert (scored.tier == scored.predicted_tier).mean() >= (
        scored.tier == training_tiers.mode()[0]
    ).mean() + 0.1


def test_four_segments_meet_explained_variance_threshold(spark, sample_dir):
    result = segments.customer_spend_segments(spark, sample_dir)
    assert_matches_sql(result.drop("segment"), sample_dir, sql.FAMILY_SHARES)
    customers = as_pandas(result)
    shares = customers[list(segments.FAMILY_SHARES)]
    segment_deviations = shares - shares.groupby(customers.segment).transform("mean")
    overall_deviations = shares - shares.mean()
    assert set(customers.segment) == {0, 1, 2, 3}
    assert (segment_deviations**2).to_numpy().sum() <= 0.55 * (
        overall_deviations**2
    ).to_numpy().sum()


def test_contributions_reproduce_published_score_and_are_ranked_by_magnitude(
    spark, small_dir, warehouse
):
    published = propensity.upgrade_horizon_scores(
        spark, small_dir, warehouse.root
    ).where("date_predict = '2023-06-01'")
    result = explanations.upgrade_score_explanations(
        spark, small_dir, warehouse.root, reasons=len(ALL_FEATURES)
    )
    scores = result.select("partyid", F.col("score").alias("score3")).distinct()
    assert_same_rows(scores.toArrow(), published.select("partyid", "score3").toArrow())
    assert propensity.get_horizon_model_store(warehouse, 12).card()["version"] == 1
    explained = as_pandas(result)
    owners = run_sql(
        small_dir,
        f"FROM ({sql.SNAPSHOT_OUTCOMES}) WHERE date_predict = DATE '2023-06-01'",
    )
    assert set(explained.partyid) == set(owners["partyid"].to_pylist())
    for _, reasons in explained.sort_values("reason_rank").groupby("partyid"):
        log_odds = reasons.base_log_odds.iloc[0] + reasons.contribution.sum()
        assert 1 / (1 + np.exp(-log_odds)) == pytest.approx(reasons.score.iloc[0])
        assert reasons.contribution.abs().is_monotonic_decreasing


@pytest.mark.parametrize(
    ("job", "prediction"),
    [
        (propensity.upgrade_propensity_model, "score"),
        (propensity.upgrade_horizon_scores, "score1"),
        (propensity.yearly_upgrade_model, "score"),
        (tuning.upgrade_model_grid_search, "is_best"),
        (next_purchase.days_to_upgrade_regression, "predicted_days"),
        (next_purchase.next_device_tier_model, "predicted_tier"),
        (segments.customer_spend_segments, "segment"),
        (explanations.upgrade_score_explanations, "contribution"),
    ],
)
def test_edge_case_rows_get_non_null_predictions(spark, awkward_dir, job, prediction):
    predictions = as_pandas(job(spark, awkward_dir))[prediction]
    assert len(predictions)
    assert predictions.notna().all()


def test_training_without_history_raises_no_examples_error(spark, empty_dir):
    with pytest.raises(NoExamplesError):
        propensity.yearly_upgrade_model(spark, empty_dir)
