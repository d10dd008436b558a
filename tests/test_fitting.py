"""Tests that training data is partitioned by feature vector size rather than input file size."""

from __future__ import annotations

import pytest
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import functions as F

from tests.building import device, write_tables
from toolcast.cli import find_jobs
from toolcast.models import fitting

JOBS = [
    "upgrade_horizon_scores",
    "upgrade_score_explanations",
    "upgrade_propensity_model",
]


@pytest.mark.parametrize("job", JOBS)
def test_fit_limits_feature_values_per_partition(spark, tmp_path, monkeypatch, job):
    max_value_counts = []

    def record_partition_size(estimator, vectors_df):
        row_counts = vectors_df.groupBy(F.spark_partition_id()).count()
        max_value_counts.append(
            row_counts.agg(F.max("count")).first()[0] * len(vectors_df.first().features)
        )
        raise InterruptedError

    monkeypatch.setattr(GeneralizedLinearRegression, "fit", record_partition_size)
    monkeypatch.setattr(fitting, "TERMS_PER_TASK", 10_000)
    purchases = [{**device(party, "2012-06-15"), "idx": party} for party in range(200)]
    with pytest.raises(InterruptedError):
        find_jobs()[job](spark, write_tables(tmp_path, order_ledger=purchases))
    assert max(max_value_counts) <= 11_000
