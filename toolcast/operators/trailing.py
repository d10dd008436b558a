"""Trailing-window sums and exact distinct counts without a range join.

Each operator first reduces its input to one row per key and day, so window partition size is
bounded by the number of calendar days regardless of key skew.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from toolcast.operators.calendars import repartition_for_explode, explode_dates
from toolcast.periods import QUARTER_DAYS, TRAILING_DAYS, TRAILING_QUARTERS, Calendar


def in_lookback_window(
    day: Column, calendar: Calendar, days: int = TRAILING_DAYS
) -> Column:
    """Return whether `day` falls within the calendar's overall lookback window."""
    return (day >= F.date_sub(F.lit(calendar.first), days)) & (
        day < F.lit(calendar.last)
    )


def trailing_quarter(day: Column) -> Column:
    """Return the zero-based index of the 90-day quarter containing `day`, counting back from `date_predict`."""
    return F.floor(F.datediff("date_predict", day) / QUARTER_DAYS).cast("int")


def explode_following_dates(
    df: DataFrame, calendar: Calendar, days: int = TRAILING_DAYS
) -> DataFrame:
    """Explode each row into one row per `date_predict` that falls 1 to `days` days after its `day`."""
    return explode_dates(df, calendar, F.col("day"), F.date_add("day", days))


def with_trailing_sums(
    df: DataFrame,
    date_col: str,
    events: DataFrame,
    keys: Sequence[str],
    amounts: Mapping[str, Column],
    days: int = TRAILING_DAYS,
) -> DataFrame:
    """Add per-key sums of the event amounts from 1 to `days` days before each row's `date_col`.

    `df` must have at most one row per key and day, and `events` must have a `day` column. Each amount
    is added on the day it enters the window and subtracted on the day it leaves, so a single running
    sum covers all rows. Empty windows sum to 0.
    """
    window_bounds = F.array(
        F.struct(F.date_add("day", 1).alias(date_col), F.lit(True).alias("_enters")),
        F.struct(
            F.date_add("day", days + 1).alias(date_col), F.lit(False).alias("_enters")
        ),
    )
    boundary_events = events.select(
        *keys,
        *(amount.alias(name) for name, amount in amounts.items()),
        F.inline(window_bounds),
    )
    daily_deltas = boundary_events.groupBy(*keys, date_col).agg(
        *(
            F.sum(F.when(F.col("_enters"), F.col(name)).otherwise(-F.col(name))).alias(
                name
            )
            for name in amounts
        )
    )
    timeline = df.withColumn("_is_point", F.lit(True)).unionByName(
        daily_deltas, allowMissingColumns=True
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(date_col, "_is_point")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = timeline.withColumns(
        {
            name: F.coalesce(F.sum(name).over(running_window), F.lit(0))
            for name in amounts
        }
    )
    return running_totals.filter("_is_point").drop("_is_point")


def count_distinct_per_quarter(
    events: DataFrame,
    keys: Sequence[str],
    value_col: str,
    calendar: Calendar,
    prefix: str,
) -> DataFrame:
    """Count distinct `value_col` values per key in each of the four quarters before every calendar date.

    `events` must have a `day` column. The result has `date_predict` and one count per quarter, named
    `prefix` plus the quarter index, for dates with any event in their window. Null counts as one value.
    Each value is counted at its last occurrence in a quarter, which turns the distinct count into a
    plain sum and lets a large group spread over as many tasks as it has distinct values.
    """
    daily_events = (
        events.filter(in_lookback_window(F.col("day"), calendar))
        .select(*keys, value_col, "day")
        .distinct()
    )
    next_event_day = F.lead("day").over(
        Window.partitionBy(*keys, value_col).orderBy("day")
    )
    with_next_day = repartition_for_explode(daily_events, [*keys, value_col]).select(
        *keys, "day", next_event_day.alias("next_day")
    )
    exploded = explode_following_dates(with_next_day, calendar).withColumn(
        "quarter", trailing_quarter(F.col("day"))
    )
    next_day = F.col("next_day")
    is_last_in_quarter = (
        next_day.isNull()
        | (next_day >= F.col("date_predict"))
        | (trailing_quarter(next_day) < F.col("quarter"))
    )
    counts = (
        F.count_if(F.col("quarter") == quarter).alias(f"{prefix}{quarter}")
        for quarter in range(TRAILING_QUARTERS)
    )
    return (
        exploded.filter(is_last_in_quarter).groupBy(*keys, "date_predict").agg(*counts)
    )
