"""Exact two-sample comparisons over many sparse features.

Only non-zero values need rows. They are counted per distinct value, zero counts are derived from the
sample sizes, and cumulative counts over each feature's values give both empirical CDFs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toolcast.functions.common import MONEY_TOTAL_TYPE, safe_divide, sum_where
from toolcast.operators.joins import lookup
from toolcast.operators.ordered import scan, sum_before
from toolcast.sources.scratch import materialise


def unpivot_features(columns: Sequence[str]) -> Column:
    """Return an expression that unpivots the numeric `columns` into (`feature`, `value`) rows."""
    pairs = (
        F.struct(
            F.lit(name).alias("feature"),
            F.col(name).cast(MONEY_TOTAL_TYPE).alias("value"),
        )
        for name in columns
    )
    return F.inline(F.array(*pairs))


def compare_samples(
    values_df: DataFrame, sizes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compare samples a and b for each row of `sizes_df`, which contains the `keys`, `rows_a` and `rows_b`.

    `values_df` contains the keys, a `value` and the membership flags `in_a` and `in_b`; omitted values are 0.
    The result adds the counts `nonzero_a` and `nonzero_b`, the `total` of both samples, the
    Kolmogorov-Smirnov `distance`, and `auc`: the fraction of pairs in which a has the greater
    value, with ties counted as half. The last two are null if either sample is empty.
    """
    count_exprs = (F.count_if(f"in_{sample}").alias(sample) for sample in "ab")
    value_counts_df = materialise(
        values_df.filter(F.col("value") != 0).groupBy(*keys, "value").agg(*count_exprs),
        "levels",
    )
    sizes_df = materialise(sizes_df, "sample-sizes")
    nonzero_counts_df = value_counts_df.groupBy(*keys).agg(
        F.sum("a").alias("a"), F.sum("b").alias("b")
    )
    zero_count_exprs = (
        (F.col(f"rows_{sample}") - F.coalesce(sample, F.lit(0))).alias(sample)
        for sample in "ab"
    )
    zero_counts_df = sizes_df.join(nonzero_counts_df, list(keys), "left").select(
        *keys, F.lit(0).alias("value"), *zero_count_exprs
    )

    a = F.col("a")
    b = F.col("b")
    is_nonzero = F.col("value") != 0
    histogram_df = value_counts_df.unionByName(materialise(zero_counts_df, "zeros"))
    cumulative_df = lookup(
        scan(
            histogram_df, keys, ["value"], a_below=sum_before(a), b_below=sum_before(b)
        ),
        sizes_df,
        keys,
    )
    cdf_diff = F.abs(
        safe_divide(F.col("a_below") + a, "rows_a")
        - safe_divide(F.col("b_below") + b, "rows_b")
    )
    return cumulative_df.groupBy(*sizes_df.columns).agg(
        sum_where(a, is_nonzero).alias("nonzero_a"),
        sum_where(b, is_nonzero).alias("nonzero_b"),
        F.sum(F.col("value") * (a + b)).alias("total"),
        F.max(cdf_diff).alias("distance"),
        safe_divide(
            F.sum(a * (F.col("b_below") + b / 2)),
            F.col("rows_a").cast("double") * F.col("rows_b"),
        ).alias("auc"),
    )
