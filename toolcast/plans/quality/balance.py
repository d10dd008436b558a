"""Label balance reports for the training sets."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from toolcast.functions.common import to_flag, safe_divide, sum_where
from toolcast.operators.calendars import build_calendar_dates
from toolcast.periods import DEFAULT_RUN_DATE, FIRST_TRAINING_YEAR, Calendar
from toolcast.plans.features.candidates import summarize_candidates_by_year
from toolcast.plans.features.labels import is_horizon_closed
from toolcast.plans.features.snapshots import HORIZON_MONTHS, build_monthly_snapshots
from toolcast.plans.ledger import (
    LEDGER_ORDER,
    device_rows,
    is_sale,
    order_day,
    read_ledger,
)


def monthly_label_balance(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Count snapshots and positive labels per month to expose data gaps and open label horizons."""
    calendar = Calendar.history(run_date)
    positive_counts = (
        F.sum(label).alias(label.replace("label", "positives"))
        for label in HORIZON_MONTHS
    )
    by_month = build_monthly_snapshots(
        read_ledger(spark, data_dir, warehouse_dir), calendar
    ).groupBy("date_predict")
    counts = by_month.agg(F.count("*").alias("snapshots"), *positive_counts)
    all_months = (
        build_calendar_dates(spark, calendar)
        .join(counts, "date_predict", "left")
        .fillna(0)
    )
    return all_months.withColumns(
        {
            "rate3": safe_divide("positives3", "snapshots"),
            "horizon3_closed": is_horizon_closed("label3", run_date),
        }
    )


def yearly_label_balance(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_year: int = DEFAULT_RUN_DATE.year,
) -> DataFrame:
    """Count candidates per year and label: in total, with a prior device, and kept for training."""
    label_counts = summarize_candidates_by_year(
        read_ledger(spark, data_dir, warehouse_dir), run_year
    ).select(
        "year_predict",
        (F.col("di_purchased") > 0).alias("has_history"),
        F.col("label").alias("winner"),
        F.posexplode(F.array("negatives", "positives")).alias("label", "candidates"),
    )
    return (
        label_counts.filter(F.col("candidates") > 0)
        .groupBy("year_predict", "label")
        .agg(
            F.sum("candidates").alias("candidates"),
            sum_where("candidates", F.col("has_history")).alias("with_history"),
            F.count_if(
                F.col("has_history") & (F.col("winner") == F.col("label"))
            ).alias("kept"),
        )
    )


def upgrade_label_audit(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Break down each year's positive candidates into repeat purchases, trade-ins and extra same-day sales.

    Every device row after a customer's first is labelled positive, but only the first sale on a
    later day is a new purchase. The other counts show how much the labels overstate demand.
    """
    daily = device_rows(read_ledger(spark, data_dir, warehouse_dir)).groupBy(
        "partyid", order_day()
    )
    daily = daily.agg(
        F.count("*").alias("rows"),
        F.count_if(is_sale()).alias("sales"),
        F.min_by(to_flag(is_sale()), F.struct(*LEDGER_ORDER)).alias("opens_with_sale"),
    )
    first_day_flag = to_flag(
        F.col("day") == F.min("day").over(Window.partitionBy("partyid"))
    )
    positives = daily.select(
        F.year("day").alias("year_predict"),
        (F.col("rows") - first_day_flag).alias("rows"),
        (F.col("sales") - first_day_flag * F.col("opens_with_sale")).alias("sales"),
        to_flag((first_day_flag == 0) & (F.col("sales") > 0)).alias("purchases"),
    )
    training_positives = positives.filter(
        (F.col("year_predict") >= FIRST_TRAINING_YEAR) & (F.col("rows") > 0)
    )
    return training_positives.groupBy("year_predict").agg(
        F.sum("rows").alias("positives"),
        F.sum("purchases").alias("repeat_purchases"),
        F.sum(F.col("rows") - F.col("sales")).alias("trade_ins"),
        F.sum(F.col("sales") - F.col("purchases")).alias("same_day_extras"),
    )
