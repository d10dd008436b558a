"""Predict the timing and tier of a customer's next device purchase."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from toolcast.models.features import (
    PURCHASE_FEATURES,
    TIER_FEATURES,
    build_purchase_inputs,
)
from toolcast.models.fitting import fit
from toolcast.models.splits import split_train_test
from toolcast.periods import DEFAULT_RUN_DATE, Calendar
from toolcast.plans.features.snapshots import SNAPSHOT_KEY
from toolcast.plans.features.spend import with_family_spend
from toolcast.plans.ledger import get_daily_device_sales, read_ledger
from toolcast.sources.scratch import materialise

MAX_WAIT_DAYS = 365
TIER_TEST_YEARS = 2


def days_to_upgrade_regression(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Predict days until each owner's next device purchase, capped at a year, on the held-out last labelled year."""
    calendar = Calendar.labelled(run_date)
    days_to_next = F.least(
        F.datediff("next_purchase", "date_predict"), F.lit(MAX_WAIT_DAYS)
    )
    inputs = build_purchase_inputs(
        read_ledger(spark, data_dir, warehouse_dir), calendar
    ).withColumn("days_to_next", days_to_next)
    training, test = split_train_test(
        materialise(inputs, "inputs"), calendar.last, test_months=12
    )
    model = fit(
        training,
        PURCHASE_FEATURES,
        LinearRegression(labelCol="days_to_next", solver="normal", regParam=0.01),
    )
    predicted_days = F.greatest(
        F.lit(1.0), F.least("prediction", F.lit(float(MAX_WAIT_DAYS)))
    )
    return model.transform(test).select(
        *SNAPSHOT_KEY, "days_to_next", predicted_days.alias("predicted_days")
    )


def repeat_purchases(ledger: DataFrame) -> DataFrame:
    """Return each device sale after a customer's first, with its `next_tier` and features as of the previous day."""
    sales = get_daily_device_sales(ledger.filter(F.col("tier").isNotNull()), ["tier"])
    customer_window = Window.partitionBy("partyid").orderBy("day")
    sale_features = sales.select(
        *("idx", "partyid", "day"),
        F.col("tier").alias("next_tier"),
        F.lag("tier").over(customer_window).alias("tier"),
        F.avg("tier")
        .over(customer_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("usual_tier"),
        F.datediff("day", F.lag("day").over(customer_window)).alias("gap_day"),
        (F.row_number().over(customer_window) - 1).alias("earlier_devices"),
    )
    return with_family_spend(
        sale_features.filter(F.col("earlier_devices") > 0), ledger, at="day"
    )


def next_device_tier_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_year: int = DEFAULT_RUN_DATE.year,
) -> DataFrame:
    """Predict the tier that repeat buyers choose, on held-out sales from the run year and the previous two years."""
    examples = materialise(
        repeat_purchases(read_ledger(spark, data_dir, warehouse_dir)), "inputs"
    )
    is_test = F.year("day") >= run_year - TIER_TEST_YEARS
    training = examples.filter(~is_test)
    label_indexer = StringIndexer(inputCol="next_tier", outputCol="tier_class").fit(
        training
    )
    classifier = LogisticRegression(
        labelCol="tier_class", family="multinomial", regParam=0.02, tol=1e-3
    )
    model = fit(label_indexer.transform(training), TIER_FEATURES, classifier)
    predicted_tier = F.lit([int(tier) for tier in label_indexer.labels])[
        F.col("prediction").cast("int")
    ]
    return model.transform(examples.filter(is_test)).select(
        "idx",
        "partyid",
        F.col("next_tier").alias("tier"),
        predicted_tier.alias("predicted_tier"),
    )
