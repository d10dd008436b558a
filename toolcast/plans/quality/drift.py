"""Feature monitoring: drift since training, and yearly means and predictive power."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toolcast.functions.common import safe_divide
from toolcast.operators.distributions import compare_samples, unpivot_features
from toolcast.operators.joins import hint_shuffle_join, union_by_name
from toolcast.operators.wide import get_label_columns, to_long
from toolcast.periods import DEFAULT_RUN_DATE, Calendar, month_start
from toolcast.plans.features.monthly import MONTHLY_TRAINING
from toolcast.plans.features.snapshots import build_monthly_snapshots
from toolcast.plans.features.spend import (
    MONTHLY_SPEND,
    MONTHLY_SPEND_KEYS,
    with_spend_cells,
)
from toolcast.plans.features.technicians import (
    MONTHLY_TECHNICIANS,
    TECHNICIAN_COUNTS,
    with_technicians,
)
from toolcast.plans.ledger import read_ledger, shop_rows
from toolcast.sources.scratch import materialise
from toolcast.sources.tables import Warehouse

DEVICE_MEASURES = ("gap_day", "di_purchased")
DENSE_FEATURES = (*DEVICE_MEASURES, *TECHNICIAN_COUNTS)
LAST_TRAINING_MONTH = date(2021, 5, 1)


def feature_drift_report(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    last_training_month: date = LAST_TRAINING_MONTH,
) -> DataFrame:
    """Measure each feature's drift between the training months and the current month's snapshots.

    `distance` is the exact Kolmogorov-Smirnov statistic, treating missing spend and activity as 0. `status`
    flags product lines that have appeared or disappeared since training.
    """
    ledger = shop_rows(read_ledger(spark, data_dir, warehouse_dir))
    calendar = Calendar.history(run_date)
    samples = {
        "in_a": F.col("date_predict") <= last_training_month,
        "in_b": F.col("date_predict") == calendar.last,
    }
    snapshots = build_monthly_snapshots(ledger, calendar, ["shoppartyid"]).withColumns(
        samples
    )
    dense = with_technicians(snapshots, ledger, calendar, keep_idle=True).select(
        *samples, unpivot_features(DENSE_FEATURES)
    )
    spend_maps = materialise(
        with_spend_cells(snapshots, ledger, calendar).select(*samples, "cells"), "cells"
    )
    spend = spend_maps.select(*samples, F.explode("cells").alias("feature", "value"))

    train_count, current_count = snapshots.agg(*map(F.count_if, samples)).first()
    features = (
        spark.range(1)
        .select(F.explode(F.lit(list(DENSE_FEATURES))))
        .union(spend.select("feature").distinct())
    )
    sample_sizes = features.toDF("feature").selectExpr(
        "feature", f"{train_count}L AS rows_a", f"{current_count}L AS rows_b"
    )
    was_used = F.col("nonzero_a") > 0
    is_used = F.col("nonzero_b") > 0
    status = (
        F.when(was_used & is_used, "used")
        .when(is_used, "new")
        .when(was_used, "gone")
        .otherwise("unused")
    )
    return compare_samples(dense.unionByName(spend), sample_sizes, ["feature"]).select(
        "feature",
        F.col("rows_a").alias("train_rows"),
        F.col("rows_b").alias("current_rows"),
        F.col("nonzero_a").alias("train_nonzero"),
        F.col("nonzero_b").alias("current_nonzero"),
        "distance",
        status.alias("status"),
    )


def feature_tables_sql_report(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    sql: str | None = None,
) -> DataFrame:
    """Register the warehouse tables as views, then run `sql` if given or return a per-feature report.

    The report gives each feature's yearly mean and univariate `auc` for predicting an upgrade
    within twelve months. `auc` is null for years with incomplete labels.
    """
    Warehouse(spark, warehouse_dir or data_dir).register_views()
    if sql:
        return spark.sql(sql)

    wide_spend = spark.table(MONTHLY_SPEND)
    labelled = spark.sql(
        f"SELECT *, label3 = 1 AS in_a, label3 = 0 AS in_b FROM {MONTHLY_TRAINING}"
    )
    sample_cols = ("year_predict", "in_a", "in_b")
    labels = hint_shuffle_join(labelled.select("idx", *sample_cols))
    long_spend = to_long(wide_spend, MONTHLY_SPEND_KEYS, "feature", "value")
    # Unpivot dense features only after joining the labels; those already in the training table need no join.
    devices = labelled.select(*sample_cols, unpivot_features(DEVICE_MEASURES))
    shops = (
        spark.table(MONTHLY_TECHNICIANS)
        .join(labels, "idx")
        .select(*sample_cols, unpivot_features(TECHNICIAN_COUNTS))
    )
    feature_values = union_by_name(
        [
            devices,
            shops,
            long_spend.join(labels, "idx").select(*sample_cols, "feature", "value"),
        ]
    )
    yearly_counts = spark.sql(
        f"""SELECT year_predict, count_if(label3 = 1) AS rows_a, count_if(label3 = 0) AS rows_b
        FROM {MONTHLY_TRAINING} GROUP BY year_predict"""
    )
    sample_sizes = yearly_counts.withColumn(
        "feature",
        F.explode(
            F.lit([*DENSE_FEATURES, *get_label_columns(wide_spend, MONTHLY_SPEND_KEYS)])
        ),
    )
    snapshot_count = F.col("rows_a") + F.col("rows_b")
    first_open_year = month_start(Calendar.labelled(run_date).last, 1).year
    return compare_samples(
        feature_values, sample_sizes, ["feature", "year_predict"]
    ).select(
        "feature",
        "year_predict",
        snapshot_count.alias("snapshots"),
        (F.col("nonzero_a") + F.col("nonzero_b")).alias("nonzero_rows"),
        safe_divide("total", snapshot_count).alias("mean_value"),
        F.when(F.col("year_predict") < first_open_year, F.col("auc")).alias("auc"),
    )
