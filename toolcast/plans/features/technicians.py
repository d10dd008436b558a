"""Shop activity features: the number of technicians with a purchase in each trailing quarter."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolcast.operators.joins import lookup, hint_shuffle_join
from toolcast.operators.tiles import TileLayout
from toolcast.operators.trailing import count_distinct_per_quarter
from toolcast.periods import TRAILING_QUARTERS, Calendar
from toolcast.plans.features.snapshots import SNAPSHOT_KEY
from toolcast.plans.ledger import filter_lookback_window, order_day, shop_rows

MONTHLY_TECHNICIANS = "monthly_technicians"
SHOP_PARTY = ("shoppartyid",)
TECHNICIAN_COUNTS = tuple(f"tech_{quarter}" for quarter in range(TRAILING_QUARTERS))


def count_technicians(
    ledger: DataFrame, calendar: Calendar, shop_key: Sequence[str] = SHOP_PARTY
) -> DataFrame:
    """Compute `TECHNICIAN_COUNTS` for each shop and calendar date with a purchase in the lookback window."""
    purchases = (
        filter_lookback_window(ledger, calendar)
        .dropna(subset=list(shop_key))
        .select(*shop_key, "partyid", order_day())
    )
    return count_distinct_per_quarter(
        purchases, shop_key, "partyid", calendar, prefix="tech_"
    )


def with_technicians(
    snapshots: DataFrame,
    ledger: DataFrame,
    calendar: Calendar,
    shop_key: Sequence[str] = SHOP_PARTY,
    keep_idle: bool = False,
    clustered: bool = False,
) -> DataFrame:
    """Add the `TECHNICIAN_COUNTS` of each snapshot's shop, dropping inactive shops unless `keep_idle` is set.

    Technicians are counted once per shop and date. Joining purchases to snapshots first would
    cause quadratic fan-out for large shops. With `clustered`, the result can be written by month
    without another shuffle, at the cost of counting the snapshots first.
    """
    counts = count_technicians(ledger, calendar, shop_key)
    join_type = "left" if keep_idle else "inner"
    if clustered:
        (shop_column,), layout = shop_key, TileLayout.of(
            snapshots, F.year("date_predict")
        )
        joined = layout.lookup(
            snapshots, counts, "date_predict", shop_column, "partyid", join_type
        )
    else:
        joined = lookup(
            snapshots, hint_shuffle_join(counts), [*shop_key, "date_predict"], join_type
        )
    return joined.fillna(0, list(TECHNICIAN_COUNTS))


def build_monthly_technician_rows(
    snapshots: DataFrame, ledger: DataFrame, calendar: Calendar
) -> DataFrame:
    """Build the monthly technician table's rows from indexed snapshots, clustered by month."""
    with_counts = with_technicians(
        snapshots, shop_rows(ledger), calendar, clustered=True
    )
    return with_counts.select(*SNAPSHOT_KEY, "shoppartyid", "idx", *TECHNICIAN_COUNTS)
