"""Customer spend on tools, excluding devices, in the year before each snapshot."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toolcast.functions.common import MONEY_TOTAL_TYPE, sum_money
from toolcast.functions.orders import SPEND_FAMILIES
from toolcast.operators.calendars import (
    repartition_for_explode,
    explode_dates,
    explode_years,
)
from toolcast.operators.joins import hint_shuffle_join
from toolcast.operators.tiles import TILE, TileLayout
from toolcast.operators.trailing import trailing_quarter, with_trailing_sums
from toolcast.operators.wide import (
    WIDE_ROW_SETTINGS,
    collect_labels,
    get_label_columns,
    to_long,
    to_wide,
)
from toolcast.periods import TRAILING_DAYS, Calendar
from toolcast.plans.features.snapshots import SNAPSHOT_KEY
from toolcast.plans.ledger import (
    is_device,
    filter_lookback_window,
    order_day,
    filter_known_buyers,
)
from toolcast.session import session_defaults
from toolcast.sources.scratch import ADAPTIVE_CACHE_SETTINGS, cached
from toolcast.sources.tables import WIDE_KEYS, RetainedMonths, StagedWrite, Table

MONTHLY_SPEND = "monthly_product_lines"
MONTHLY_SPEND_KEYS = (*SNAPSHOT_KEY, "idx")
FAMILY_SPEND = {f"spend_{family.lower()}": family for family in SPEND_FAMILIES}

# Session settings for writing a `SpendTable`. If other jobs run concurrently, apply these around all of them.
SPEND_TABLE_SETTINGS = {**ADAPTIVE_CACHE_SETTINGS, **WIDE_ROW_SETTINGS}


@dataclass(frozen=True)
class SpendTable:
    """A wide table with `keys` followed by one column per product line and trailing quarter.

    The schema evolves as product lines change. Columns are never dropped, and a new column reads
    as 0 in older rows, so adding a product line does not require a rewrite.
    """

    table: Table
    keys: Sequence[str]

    def product_lines(self) -> list[str]:
        """Return the sorted product-line column names."""
        return (
            get_label_columns(self.table.read(sparse=True), self.keys)
            if self.table.exists()
            else []
        )

    def read(self) -> DataFrame:
        """Read the wide table, with sorted columns and no nulls."""
        return self.table.read()

    def read_cells(self) -> DataFrame:
        """Unpivot the table to one row per non-zero cell: the keys, `product_line` and `spend`."""
        return to_long(self.table.read(sparse=True), self.keys, "product_line", "spend")

    def stage(self, sparse: DataFrame) -> StagedWrite:
        """Stage `with_spend_cells` rows without publishing them. Rows are sorted by date before pivoting."""
        projected = sparse.select(*self.keys, "cells")
        with session_defaults(sparse.sparkSession, SPEND_TABLE_SETTINGS), cached(
            projected
        ) as cached_df:
            wide = to_wide(
                cached_df.sortWithinPartitions("date_predict"),
                self.keys,
                collect_labels(cached_df),
            )
            return self.table.stage(wide, clustered=True)

    def publish(
        self, staged: StagedWrite, retained_months: RetainedMonths | None = None
    ) -> None:
        """Overwrite the table with the staged rows, preserving `retained_months` if given."""
        self.table.publish(staged, retained_months, notes={WIDE_KEYS: list(self.keys)})

    def write(
        self, sparse: DataFrame, retained_months: RetainedMonths | None = None
    ) -> None:
        """Stage and publish the rows."""
        self.publish(self.stage(sparse), retained_months)


def filter_tool_rows(ledger: DataFrame) -> DataFrame:
    """Return known buyers' non-device rows in the spend families."""
    return filter_known_buyers(ledger).filter(
        ~is_device() & F.col("family").isin(*SPEND_FAMILIES)
    )


def spend_rows(ledger: DataFrame) -> DataFrame:
    """Return the rows from `filter_tool_rows` that have a product line, with their order `day`."""
    categorised = filter_tool_rows(ledger).filter(F.col("major").isNotNull())
    return categorised.select("partyid", order_day(), "family", "major", "item_price")


def aggregate_daily_spend(ledger: DataFrame, calendar: Calendar) -> DataFrame:
    """Sum `spend` per customer, `day` and FAMILY_MAJOR `line` within the calendar's lookback window.

    The result is partitioned by customer. Aggregating before repartitioning limits skew, as each
    customer has at most one row per day and product line.
    """
    purchases = spend_rows(filter_lookback_window(ledger, calendar))
    grouped = purchases.groupBy(
        "partyid", "day", F.concat_ws("_", "family", "major").alias("line")
    )
    return repartition_for_explode(
        grouped.agg(F.sum("item_price").alias("spend")), ["partyid"]
    )


def aggregate_quarterly_spend(
    daily: DataFrame, calendar: Calendar, after: Column
) -> DataFrame:
    """Sum `spend` per customer, calendar date later than `after`, and FAMILY_MAJOR_QUARTER `product_line`.

    Each `aggregate_daily_spend` row is exploded to the dates whose lookback window contains it, at most
    twelve. The explode runs after the shuffle, and the aggregation needs no further shuffle.
    """
    return _sum_by_quarter(
        explode_dates(daily, calendar, after, F.date_add("day", TRAILING_DAYS)),
        SNAPSHOT_KEY,
    )


def with_spend_cells(
    snapshots: DataFrame, ledger: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return the snapshots that have spend, adding `cells`: a map from product line to amount.

    Customers without snapshots and dates before a customer's first snapshot are skipped. Each day's spend is
    shuffled to the one or two `TileLayout` tiles that need it, so the result is already clustered by month.
    """
    start_dates = snapshots.groupBy("partyid").agg(
        F.date_sub(F.min("date_predict"), 1).alias("eve")
    )
    daily = aggregate_daily_spend(ledger, calendar).join(start_dates, "partyid")
    range_args = (calendar, F.greatest("day", "eve"), F.date_add("day", TRAILING_DAYS))
    year = F.year("date_predict")
    layout = TileLayout.of(snapshots, year)
    keys = ["date_predict", "partyid", TILE]
    partitioned = layout.deal(
        explode_years(daily, *range_args), F.col("year"), "partyid"
    )
    totals = _sum_by_quarter(
        explode_dates(partitioned, *range_args, F.col("year")), keys
    )
    cells = F.map_from_entries(F.collect_list(F.struct("product_line", "spend"))).alias(
        "cells"
    )
    joined = layout.deal(snapshots, year, "partyid").join(
        hint_shuffle_join(totals.groupBy(*keys).agg(cells)), keys
    )
    return joined.select(*SNAPSHOT_KEY, *joined.columns[len(keys) :])


def with_family_spend(
    df: DataFrame, ledger: DataFrame, at: str = "date_predict"
) -> DataFrame:
    """Add the `FAMILY_SPEND` columns: each customer's spend 1 to 359 days before `at`."""
    amounts = {
        name: F.when(F.col("family") == family, F.col("item_price"))
        for name, family in FAMILY_SPEND.items()
    }
    summed = with_trailing_sums(df, at, spend_rows(ledger), ["partyid"], amounts)
    return summed.withColumns(
        {name: F.col(name).cast(MONEY_TOTAL_TYPE) for name in FAMILY_SPEND}
    )


def _sum_by_quarter(exploded_spend: DataFrame, keys: Sequence[str]) -> DataFrame:
    grouped = exploded_spend.groupBy(
        *keys, "line", trailing_quarter(F.col("day")).alias("quarter")
    )
    totals = grouped.agg(sum_money("spend").alias("spend"))
    return totals.select(
        *keys, F.concat_ws("_", "line", "quarter").alias("product_line"), "spend"
    )
