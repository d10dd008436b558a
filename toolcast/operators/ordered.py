"""Skew-tolerant ordered window calculations.

A standard window processes each group in a single task. Here, large groups are first split into slices.
Windows run per slice, and a one-row summary of each slice propagates counts and adjacent values across
slice boundaries. If there are no large groups, a standard window is used.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from toolcast.operators.slices import SliceBoundaries


class WindowMeasure(NamedTuple):
    """A window calculation that can be computed per slice and then combined across slices."""

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: Column) -> WindowMeasure:
    """Return a measure that sums `value` over the group's preceding rows; 0 for the first row."""
    return WindowMeasure(
        value,
        lambda values, window: F.coalesce(
            F.sum(values).over(_preceding_rows(window)), F.lit(0)
        ),
        lambda values, sort_key: F.sum(values),
        lambda partial_sum, offset: partial_sum + F.coalesce(offset, F.lit(0)),
    )


def rows_before() -> WindowMeasure:
    """Return a measure that counts the group's preceding rows."""
    return sum_before(F.lit(1))


def min_before(value: Column) -> WindowMeasure:
    """Return a measure for the minimum `value` over the group's preceding rows."""
    return WindowMeasure(
        value,
        lambda values, window: F.min(values).over(_preceding_rows(window)),
        lambda values, sort_key: F.min(values),
        F.least,
    )


def last_before(value: Column) -> WindowMeasure:
    """Return a measure for the last non-null `value` in the group's preceding rows."""
    return WindowMeasure(
        value,
        lambda values, window: F.last(values, ignorenulls=True).over(
            _preceding_rows(window)
        ),
        lambda values, sort_key: F.max_by(values, F.when(values.isNotNull(), sort_key)),
        F.coalesce,
    )


def next_row(*columns: str) -> WindowMeasure:
    """Return a measure for a struct of `columns` from the group's next row; null for the last row."""
    return WindowMeasure(
        F.struct(*columns),
        lambda values, window: F.lead(values).over(window),
        F.min_by,
        F.coalesce,
    )


def scan(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    min_slice_rows: int | None = None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, partitioned by `keys` and sorted by `order_by`, which must have no ties.

    Large groups are detected eagerly, so `rows` should be cheap to evaluate or materialised.
    For very wide rows, set `min_slice_rows` below the default.
    """

    def build_window_exprs(*partition_cols: str) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        return {
            name: measure.over(measure.value, window)
            for name, measure in measures.items()
        }

    boundaries = SliceBoundaries.find(rows, keys, order_by, min_rows=min_slice_rows)
    if not boundaries.positions:
        return rows.withColumns(build_window_exprs(*keys))

    sliced_df = boundaries.with_slice(rows, "_slice")
    summary_exprs = (
        measure.summarise(measure.value, F.struct(*order_by)).alias(name)
        for name, measure in measures.items()
    )
    cross_slice_window = Window.partitionBy(*keys).orderBy("_slice")
    carryover_exprs = (
        measure.over(F.col(name), cross_slice_window).alias(name)
        for name, measure in measures.items()
    )
    slice_key = F.struct(*keys, "_slice")
    carryover_df = (
        sliced_df.filter(boundaries.is_cut())
        .groupBy(*keys, "_slice")
        .agg(*summary_exprs)
        .select(
            slice_key.alias("_carried_to"), F.struct(*carryover_exprs).alias("_carried")
        )
    )

    partial_df = sliced_df.withColumns(build_window_exprs(*keys, "_slice"))
    # Each boundary adds at most two slices, so the number of boundaries limits the broadcast size.
    joined_df = partial_df.join(
        F.broadcast(carryover_df), slice_key == F.col("_carried_to"), "left"
    )
    combined_exprs = {
        name: measure.combine(F.col(name), F.col("_carried")[name])
        for name, measure in measures.items()
    }
    return joined_df.withColumns(combined_exprs).drop(
        "_slice", "_carried_to", "_carried"
    )


def with_dense_index(
    rows: DataFrame,
    partition_cols: Sequence[str],
    order_by: Sequence[str],
    after: int = 0,
) -> DataFrame:
    """Add a consecutive row index `idx`, starting at `after` + 1 and sorted by `partition_cols`, then `order_by`.

    Each partition is numbered independently, offset by the row counts of the preceding partitions. The
    offsets are collected and broadcast, so the partition columns must be non-null and low-cardinality,
    such as a calendar period or a bucket from `with_range_bucket`.
    """
    sizes_df = rows.groupBy(*partition_cols).agg(F.count("*").alias("_offset"))
    offsets = []
    for *partition_values, row_count in sorted(sizes_df.collect()):
        offsets.append(
            dict(zip(sizes_df.columns, (*partition_values, after), strict=True))
        )
        after += row_count
    offsets_array = F.from_json(
        F.lit(json.dumps(offsets, default=str)), ArrayType(sizes_df.schema)
    )
    offsets_df = rows.sparkSession.range(1, numPartitions=1).select(
        F.inline(offsets_array)
    )
    numbered_df = rows.withColumn(
        "idx",
        F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by)),
    )
    joined_df = numbered_df.join(F.broadcast(offsets_df), list(partition_cols), "left")
    return joined_df.select(
        *rows.columns, (F.col("_offset") + F.col("idx")).alias("idx")
    )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
