"""Reports on device upgrade timing and model transitions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from toolcast.functions.common import safe_divide
from toolcast.operators.evaluation import classification_report
from toolcast.operators.trailing import with_trailing_sums
from toolcast.periods import DEFAULT_RUN_DATE, QUARTER_DAYS, Calendar
from toolcast.plans.features.snapshots import HORIZON_MONTHS, build_monthly_snapshots
from toolcast.plans.ledger import (
    get_daily_device_sales,
    order_day,
    read_ledger,
    shop_rows,
)

YEAR_DAYS = 365
REPLACEMENT_AGE_DAYS = 2 * YEAR_DAYS


def build_device_holdings(ledger: DataFrame) -> DataFrame:
    """Return daily device purchases with the customer's `next_model` and the `days` until that purchase, if any."""
    sales = get_daily_device_sales(ledger, ["base_model"])
    party_window = Window.partitionBy("partyid").orderBy("day")
    return sales.select(
        "partyid",
        "day",
        "base_model",
        F.lead("base_model").over(party_window).alias("next_model"),
        F.datediff(F.lead("day").over(party_window), "day").alias("days"),
    )


def model_upgrade_transitions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count transitions between device models, with their share and the mean and median days to upgrade."""
    transitions = build_device_holdings(
        read_ledger(spark, data_dir, warehouse_dir)
    ).filter(F.col("next_model").isNotNull())
    # The exact median stores one counter per distinct `days` value rather than one entry per transition.
    pairs = transitions.groupBy(
        F.col("base_model").alias("from_model"), F.col("next_model").alias("to_model")
    ).agg(
        F.count("*").alias("moves"),
        F.count_distinct("partyid").alias("parties"),
        F.avg("days").alias("mean_days"),
        F.median("days").alias("median_days"),
    )
    share = safe_divide("moves", F.sum("moves").over(Window.partitionBy("from_model")))
    return pairs.select(
        "from_model",
        "to_model",
        "moves",
        "parties",
        share.alias("share"),
        "mean_days",
        "median_days",
    )


def upgrade_survival_curve(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Estimate the share of each model's buyers who have not upgraded after each quarter.

    Uses the Kaplan-Meier estimator. Customers who have not upgraded by the run date are censored.
    """
    holdings = build_device_holdings(
        read_ledger(spark, data_dir, warehouse_dir).filter(
            F.col("completedate") < run_date
        )
    )
    duration_days = F.coalesce("days", F.datediff(F.lit(run_date), "day"))
    counts = holdings.groupBy(
        "base_model",
        F.floor(duration_days / QUARTER_DAYS).cast("int").alias("quarter_no"),
    ).agg(
        F.count("days").alias("upgrades"),
        F.count_if(F.col("days").isNull()).alias("censored"),
    )
    window = Window.partitionBy("base_model")
    at_risk = F.sum(F.col("upgrades") + F.col("censored")).over(
        window.orderBy(F.desc("quarter_no"))
    )
    curve = counts.select(
        "base_model", "quarter_no", at_risk.alias("at_risk"), "upgrades", "censored"
    )
    return curve.withColumn(
        "survival",
        F.product(1 - safe_divide("upgrades", "at_risk")).over(
            window.orderBy("quarter_no")
        ),
    )


def upgrade_rate_by_device_age(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Compute the 3, 6 and 12 month purchase rates by country, tier and age of the current device."""
    ledger = read_ledger(spark, data_dir, warehouse_dir)
    snapshots = build_monthly_snapshots(
        ledger, Calendar.labelled(run_date), ["country", "tier"]
    )
    age_years = F.floor(F.col("gap_day") / YEAR_DAYS).cast("int").alias("age_years")
    return snapshots.groupBy("country", "tier", age_years).agg(
        F.count("*").alias("snapshots"),
        F.count_distinct("partyid").alias("parties"),
        *(
            F.avg(label).alias(label.replace("label", "rate"))
            for label in HORIZON_MONTHS
        ),
    )


def upgrade_rule_evaluation(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Evaluate, per year, the heuristic that active customers replace a device once it is two years old.

    This is the baseline that a trained model must outperform.
    """
    ledger = shop_rows(read_ledger(spark, data_dir, warehouse_dir))
    snapshots = build_monthly_snapshots(ledger, Calendar.labelled(run_date))
    purchases = ledger.select("partyid", order_day())
    activity = with_trailing_sums(
        snapshots, "date_predict", purchases, ["partyid"], {"recent_rows": F.lit(1)}
    )
    active_snapshots = activity.filter(F.col("recent_rows") > 0)
    return classification_report(
        active_snapshots,
        ["year_predict"],
        F.col("gap_day"),
        "label3",
        REPLACEMENT_AGE_DAYS,
    )
