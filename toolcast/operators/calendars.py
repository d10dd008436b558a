"""Generate snapshot dates per row to avoid a join against a calendar table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from toolcast.functions.dates import to_month_index, from_month_index
from toolcast.periods import Calendar
from toolcast.session import get_shuffle_partitions


def build_calendar_dates(spark: SparkSession, calendar: Calendar) -> DataFrame:
    """Return one row per calendar date, in the column `date_predict`."""
    periods_df = spark.range(
        calendar.periods().start, calendar.periods().stop, numPartitions=1
    )
    return periods_df.select(
        from_month_index(F.col("id").cast("int") * calendar.months).alias(
            "date_predict"
        )
    )


def explode_dates(
    df: DataFrame,
    calendar: Calendar,
    start: Column,
    end: Column,
    year: Column | None = None,
) -> DataFrame:
    """Explode each row into one `date_predict` per calendar date in (`start`, `end`], optionally limited to `year`.

    A null `end` means the end of the calendar. Rows with no date in range are dropped.
    """
    first_period, last_period = _period_bounds(calendar, start, end)
    if year is not None:
        periods_per_year = 12 // calendar.months
        first_period = F.greatest(first_period, year * periods_per_year)
        last_period = F.least(last_period, (year + 1) * periods_per_year - 1)
    bounds_df = df.withColumns({"_first": first_period, "_last": last_period})
    periods = F.when(F.col("_first") <= F.col("_last"), F.sequence("_first", "_last"))
    exploded_df = bounds_df.select(
        *df.columns, F.explode(periods).alias("date_predict")
    )
    return exploded_df.withColumn(
        "date_predict", from_month_index(F.col("date_predict") * calendar.months)
    )


def explode_years(
    df: DataFrame, calendar: Calendar, start: Column, end: Column
) -> DataFrame:
    """Explode each row into one row per `year` in which `explode_dates` would produce a date.

    Use this before a shuffle so that each row is shuffled once per year instead of once per month.
    """
    first_period, last_period = _period_bounds(calendar, start, end)
    bounds_df = df.withColumns({"_first": first_period, "_last": last_period})
    year_bounds = (
        F.floor(F.col(bound) * calendar.months / 12).cast("int")
        for bound in ("_first", "_last")
    )
    years = F.when(F.col("_first") <= F.col("_last"), F.sequence(*year_bounds))
    return bounds_df.select(*df.columns, F.explode(years).alias("year"))


def repartition_for_explode(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys` into the full number of shuffle partitions before a step that multiplies rows.

    Adaptive query execution coalesces partitions by their size before that step and would leave too few.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def _period_bounds(
    calendar: Calendar, start: Column, end: Column
) -> tuple[Column, Column]:
    start_period, end_period = (
        F.floor(to_month_index(bound) / calendar.months).cast("int")
        for bound in (start, end)
    )
    return F.greatest(start_period + 1, F.lit(calendar.periods()[0])), F.least(
        end_period, F.lit(calendar.periods()[-1])
    )
