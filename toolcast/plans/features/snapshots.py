"""Monthly snapshots: every device owner's state at each month start, and their next purchase.

A customer's state is constant between two device purchases. Device rows are therefore aggregated
to one row per customer and purchase month, enriched with the next purchase using a lead window,
and only then exploded to the month starts in between. This generates the large snapshot panel
without joining it back to the ledger.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from toolcast.functions.common import to_flag
from toolcast.functions.dates import to_calendar_date, days_between, truncate_to_month
from toolcast.operators.calendars import (
    repartition_for_explode,
    explode_dates,
    explode_years,
)
from toolcast.operators.extremes import last_row_by
from toolcast.operators.ordered import with_dense_index
from toolcast.operators.slices import SliceBoundaries
from toolcast.operators.tiles import TILE
from toolcast.periods import Calendar
from toolcast.plans.ledger import LEDGER_ORDER, device_rows, shop_rows

SNAPSHOT_KEY = ("partyid", "date_predict")

# Maximum number of device-month rows per task when indexing one year of snapshots.
BAND_ROWS = 100_000

# Each label indicates whether the customer has a device row within this many months.
HORIZON_MONTHS = {"label1": 3, "label2": 6, "label3": 12}

# The ledger columns that a snapshot can take from the customer's latest device row.
DEVICE_STATE = (
    "bpn",
    "guid",
    "shoppartyid",
    "shopguid",
    "country",
    "item_sku",
    "item_price",
    "base_model",
    "tier",
)

SNAPSHOT_COLUMNS = (
    *(
        "partyid",
        "bpn",
        "guid",
        "shoppartyid",
        "shopguid",
        "date_predict",
        "first_di_purchase",
        "year_predict",
    ),
    *(
        "idx",
        "country",
        "item_sku",
        "item_price",
        "base_model",
        "completedate",
        "gap_day",
        "tier",
        "di_purchased",
    ),
    *HORIZON_MONTHS,
)


def build_device_months(
    ledger: DataFrame, state_columns: Sequence[str] = ()
) -> DataFrame:
    """Aggregate device rows per customer and month, with month-end `state_columns` and the next purchase."""
    day = to_calendar_date("completedate")
    is_month_start = F.dayofmonth(day) == 1
    months = (
        device_rows(shop_rows(ledger))
        .groupBy("partyid", truncate_to_month(day).alias("month"))
        .agg(
            last_row_by(LEDGER_ORDER, state_columns).alias("device"),
            F.count("*").alias("devices"),
            F.count_if(is_month_start).alias("first_day_devices"),
            F.min("completedate").alias("opened_at"),
            F.min(F.when(~is_month_start, day)).alias("later_day"),
        )
    )
    window = Window.partitionBy("partyid").orderBy("month")
    earliest_day = to_calendar_date("opened_at")
    return repartition_for_explode(months, ["partyid"]).select(
        "partyid",
        *(f"device.{name}" for name in ("completedate", *state_columns)),
        F.min("opened_at").over(window).alias("first_di_purchase"),
        F.sum("devices").over(window).alias("earlier_devices"),
        F.struct(
            F.lead(earliest_day).over(window).alias("day"),
            F.lead("first_day_devices").over(window).alias("first_day_devices"),
            F.coalesce(
                F.lead("later_day").over(window), F.lead(earliest_day, 2).over(window)
            ).alias("later_day"),
        ).alias("next"),
    )


def expand_to_snapshots(
    months: DataFrame, calendar: Calendar, year: Column | None = None
) -> DataFrame:
    """Explode `build_device_months` output to one row per customer and date, with `next_purchase` and labels.

    A device bought on the snapshot date counts in `di_purchased`, but not in `earlier_devices`.
    It is not treated as the customer's current device and does not produce a positive label.
    If `year` is given, each row yields only its snapshots for that year.
    """
    snapshots = explode_dates(
        months, calendar, F.col("completedate"), F.col("next.day"), year
    )
    bought_today = F.col("next.day") == F.col("date_predict")
    next_purchase = F.when(bought_today, F.col("next.later_day")).otherwise(
        F.col("next.day")
    )
    devices_today = F.when(bought_today, F.col("next.first_day_devices")).otherwise(0)
    return snapshots.withColumns(
        {
            "year_predict": F.year("date_predict"),
            "gap_day": days_between("completedate", "date_predict"),
            "di_purchased": F.col("earlier_devices") + devices_today,
            "next_purchase": next_purchase,
            **horizon_labels(next_purchase),
        }
    ).drop("next")


def expand_to_snapshot_years(months: DataFrame, calendar: Calendar) -> DataFrame:
    """Explode each `build_device_months` row to one row per `year` in which it has snapshots."""
    return explode_years(months, calendar, F.col("completedate"), F.col("next.day"))


def build_monthly_snapshots(
    ledger: DataFrame, calendar: Calendar, state_columns: Sequence[str] = ()
) -> DataFrame:
    """Build the snapshots for a calendar, including the given `DEVICE_STATE` columns."""
    return expand_to_snapshots(build_device_months(ledger, state_columns), calendar)


def horizon_end(label: str) -> Column:
    """Return the last day of the label's prediction horizon, measured from `date_predict`."""
    return F.add_months("date_predict", HORIZON_MONTHS[label])


def horizon_labels(next_purchase: Column) -> dict[str, Column]:
    """Derive the label columns from the first purchase date after `date_predict`, which may be null."""
    return {
        label: to_flag(next_purchase <= horizon_end(label)) for label in HORIZON_MONTHS
    }


def expand_to_indexed_snapshots(
    months: DataFrame, calendar: Calendar, after: int = 0
) -> DataFrame:
    """Build snapshots with `idx`, the feature tables' surrogate key, continuing from `after` by date, then customer.

    Device months are repartitioned by year and customer range (`band`), so each task generates and indexes
    its snapshots locally.
    """
    boundaries = SliceBoundaries.find(
        months, [], ["partyid"], repeats=len(calendar.periods()), max_rows=BAND_ROWS
    )
    snapshot_years = expand_to_snapshot_years(
        boundaries.with_slice(months, "band"), calendar
    )
    num_bands = len(boundaries.positions) + 1
    num_years = calendar.last.year - calendar.first.year + 1
    tile_id = (calendar.last.year - F.col("year")) * num_bands + F.col("band")
    partitioned = snapshot_years.withColumn(TILE, tile_id).repartitionById(
        num_years * num_bands, TILE
    )
    snapshots = expand_to_snapshots(partitioned, calendar, F.col("year")).drop(
        "year", "band"
    )
    return with_dense_index(snapshots, ["date_predict", TILE], ["partyid"], after).drop(
        TILE
    )
