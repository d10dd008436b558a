"""Time-based train/test split of monthly snapshots."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolcast.periods import month_start
from toolcast.plans.features.snapshots import HORIZON_MONTHS


def split_train_test(
    snapshots_df: DataFrame, test_end: date, test_months: int
) -> tuple[DataFrame, DataFrame]:
    """Split snapshots into a training set and a test set of `test_months` months through `test_end`.

    A gap between the sets prevents label leakage: every training label window ends before the
    first test month, so no purchase contributes to the labels of both.
    """
    test_start = month_start(test_end, 1 - test_months)
    train_end = month_start(test_start, -max(HORIZON_MONTHS.values()))
    snapshot_date = F.col("date_predict")
    return snapshots_df.filter(snapshot_date < train_end), snapshots_df.filter(
        snapshot_date.between(test_start, test_end)
    )
