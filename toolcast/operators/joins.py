"""Skew-tolerant joins, unions and join-based updates."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolcast.functions.common import null_as_false

MAX_BROADCAST_ROWS = 200_000


class DuplicateKeyError(ValueError):
    """Raised when a table that must have one row per key contains duplicates."""


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `lookup_df`, which has few rows per key, to `df`, whose keys may be heavily skewed.

    Spark broadcasts `lookup_df` if it is small, and otherwise splits skewed partitions at run time.
    That optimisation requires both join sides to come directly from a shuffle, which is not the case
    when `lookup_df` was just aggregated by the same keys. Wrapping the join keys in no-op
    expressions forces a separate shuffle on that side.
    """
    rekeyed_df = lookup_df.withColumns(
        {key: F.when(F.col(key).isNotNull(), F.col(key)) for key in keys}
    )
    return df.join(rekeyed_df, list(keys), how)


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join. Spark's file-based size estimates are too low for generated or repetitive data."""
    return df.hint("merge")


def flag_matching_keys(
    df: DataFrame, reference_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add the boolean column `flag_col`, true if the row's key occurs at least once in `reference_df`."""
    flags_df = reference_df.select(*keys).distinct().withColumn(flag_col, F.lit(True))
    return lookup(df, flags_df, keys).withColumn(
        flag_col, null_as_false(F.col(flag_col))
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def require_unique(df: DataFrame, keys: Sequence[str]) -> int:
    """Return the row count, or raise `DuplicateKeyError` with an example key if `keys` are not unique."""
    duplicate_key_expr = F.max(F.when(F.col("count") > 1, F.to_json(F.struct(*keys))))
    key_count, duplicate_key = (
        df.groupBy(*keys).count().agg(F.count("*"), duplicate_key_expr).first()
    )
    if duplicate_key:
        raise DuplicateKeyError(f"Key occurs more than once: {duplicate_key}")
    return key_count


def require_unique_id(df: DataFrame, key: str) -> None:
    """Check uniqueness like `require_unique` for an integer id stored in consecutive runs, shuffling one bitmask per 64 ids."""
    bucket = F.shiftright(key, 6)
    bitmask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.col(key).bitwiseAND(63).cast("int")
    )
    distinct_count = F.coalesce(F.bit_count(F.bit_or(bitmask)), F.lit(1))
    buckets_df = df.groupBy(bucket.alias("run")).agg(
        (F.count("*") > distinct_count).alias("repeats")
    )
    if duplicate_bucket := buckets_df.filter("repeats").first():
        require_unique(df.filter(bucket.eqNullSafe(duplicate_bucket["run"])), [key])


def update_from(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return `target_df` with matching rows updated from the non-key columns of `updates_df`.

    Nulls in a matched update overwrite existing values, unmatched rows are unchanged, and no rows are
    inserted. Duplicate keys in `updates_df` raise `DuplicateKeyError`, because they would fan out the join.
    """
    if require_unique(updates_df, keys) > MAX_BROADCAST_ROWS:
        updates_df = hint_shuffle_join(updates_df)
    update_cols = [name for name in updates_df.columns if name not in keys]
    joined_df = target_df.join(
        updates_df.select(*keys, F.struct(*update_cols).alias("_update")),
        list(keys),
        "left",
    )
    update = F.col("_update")
    update_exprs = {
        name: F.when(update.isNull(), F.col(name)).otherwise(update[name])
        for name in update_cols
    }
    return joined_df.withColumns(update_exprs).select(*target_df.columns)
