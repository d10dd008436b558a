"""Customer segmentation by tool spend per product family."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toolcast.functions.common import sum_money, safe_divide
from toolcast.functions.orders import SPEND_FAMILIES
from toolcast.plans.features.spend import filter_tool_rows
from toolcast.plans.ledger import read_ledger
from toolcast.session import run_concurrently
from toolcast.sources.scratch import materialise

FAMILY_SHARES = {f"share_{family.lower()}": family for family in SPEND_FAMILIES}

# K-means can converge to a poor local optimum, so keep the best of several initialisations.
NUM_INITIALIZATIONS = 3


def compute_spend_shares(ledger_df: DataFrame) -> DataFrame:
    """Compute `FAMILY_SHARES` per customer: each product family's share of their paid tool spend."""
    share_exprs = (
        safe_divide(
            sum_money(F.when(F.col("family") == family, F.col("item_price"))),
            F.sum("item_price"),
        ).alias(name)
        for name, family in FAMILY_SHARES.items()
    )
    return (
        filter_tool_rows(ledger_df)
        .filter(F.col("item_price") > 0)
        .groupBy("partyid")
        .agg(*share_exprs)
    )


def customer_spend_segments(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    segments: int = 4,
) -> DataFrame:
    """Cluster customers with k-means on their share of tool spend per product family."""
    shares_df = materialise(
        compute_spend_shares(read_ledger(spark, data_dir, warehouse_dir)), "shares"
    )
    if shares_df.isEmpty():
        return shares_df.withColumn("segment", F.lit(0))
    features_df = VectorAssembler(
        inputCols=list(FAMILY_SHARES), outputCol="features"
    ).transform(shares_df)
    fit_tasks = (
        partial(KMeans(k=segments, predictionCol="segment", seed=seed).fit, features_df)
        for seed in range(NUM_INITIALIZATIONS)
    )
    best_model = min(
        run_concurrently(spark, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(features_df).drop("features")
