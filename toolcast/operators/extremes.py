"""Select the latest or earliest row per group, using aggregates to benefit from map-side combining."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toolcast.operators.joins import lookup


def last_row_by(
    order_by: Sequence[str], columns: Sequence[str] = (), where: Column | None = None
) -> Column:
    """Aggregate to a struct of `order_by` and `columns` from the last row that satisfies `where`, if given."""
    row = F.struct(*order_by, *columns)
    return F.max(row if where is None else F.when(where, row))


def first_row_by(order_by: Sequence[str], columns: Sequence[str] = ()) -> Column:
    """Aggregate to a struct of `order_by` and `columns` from the first row."""
    return F.min(F.struct(*order_by, *columns))


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return `order_by` and `columns` from the latest row for each key."""
    return (
        df.groupBy(*keys)
        .agg(last_row_by(order_by, columns).alias("_row"))
        .select(*keys, "_row.*")
    )


def get_latest_with_ties(
    df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Return all rows with the maximum `order_col` for their key. Rows with a null key or `order_col` are dropped."""
    max_df = df.groupBy(*keys).agg(F.max(order_col).alias(order_col))
    return lookup(df, max_df, [*keys, order_col], "inner")
