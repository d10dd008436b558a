"""Readers and common filters for the order ledger, which has one row per sale or trade-in order line."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from toolcast.functions.dates import to_calendar_date
from toolcast.functions.orders import SALE
from toolcast.operators.extremes import get_latest_per_key
from toolcast.operators.recompute import is_computed, recompute_columns
from toolcast.operators.tiles import TILE, TileLayout
from toolcast.periods import TRAILING_DAYS, Calendar, month_start
from toolcast.sources.files import list_names
from toolcast.sources.inputs import get_input_path, read_input
from toolcast.sources.schemas import MONTH_COLUMNS
from toolcast.sources.tables import Table, Warehouse, get_warehouse_table

LEDGER = "order_ledger"
LEDGER_MONTH = MONTH_COLUMNS[LEDGER][0]

# Chronological sort key. The row id breaks ties between equal timestamps.
LEDGER_ORDER = ("completedate", "idx")


def read_ledger(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Read the warehouse ledger table if it exists, otherwise the historical input.

    If `warehouse_dir` is omitted, the table is looked up in `data_dir`.
    """
    table = get_warehouse_table(spark, data_dir, warehouse_dir, LEDGER)
    return table.read() if table.exists() else read_input(spark, data_dir, LEDGER)


def read_corrected_ledger(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Read the ledger with `serialnumber_fuzzy`, deriving it from the input guesses unless the serial update stored it."""
    table = get_warehouse_table(spark, data_dir, warehouse_dir, LEDGER)
    if is_computed(table, ["serialnumber_fuzzy"]):
        return table.read().withColumn(
            "serialnumber_fuzzy", F.coalesce("serialnumber_fuzzy", "serialnumber_adj")
        )
    return with_best_serial(
        read_ledger(spark, data_dir, warehouse_dir),
        read_input(spark, data_dir, "serial_guesses"),
    )


def get_ledger_table(
    warehouse: Warehouse, data_dir: str, history_optional: bool = False
) -> Table:
    """Return the ledger table, initialising it from the historical input on first use without copying data."""
    table = warehouse.table(LEDGER)
    history_path = get_input_path(data_dir, LEDGER)
    if not table.exists() and (
        not history_optional or list_names(warehouse.spark, history_path)
    ):
        table.adopt(history_path, read_input(warehouse.spark, data_dir, LEDGER).schema)
    return table


def with_best_serial(
    ledger: DataFrame, guesses: DataFrame, join_keys: Sequence[str] = ("idx",)
) -> DataFrame:
    """Set `serialnumber_fuzzy` to the row's maximum serial guess, falling back to its recorded serial."""
    best_guesses = guesses.groupBy(*join_keys).agg(
        F.max("serialnumber_guess").alias("_guess")
    )
    joined = ledger.join(best_guesses, list(join_keys), "left").select(
        *ledger.columns, "_guess"
    )
    return joined.withColumn(
        "serialnumber_fuzzy", F.coalesce("_guess", "serialnumber_adj")
    ).drop("_guess")


def store_best_serials(ledger: Table, guesses: DataFrame) -> None:
    """Apply `with_best_serial` to the ledger table, rewriting only the month partitions in which a serial changes.

    Guesses are first joined to their row's year, so full rows are shuffled only once, into the `TileLayout`.
    """

    def compute_serials(rows: DataFrame) -> DataFrame:
        year = F.year(LEDGER_MONTH)
        layout = TileLayout.of(rows, year)
        tiled_guesses = layout.deal(
            guesses.join(rows.select("idx", year.alias("year")), "idx"),
            F.col("year"),
            "idx",
        )
        return with_best_serial(
            layout.deal(rows, year, "idx"), tiled_guesses, ["idx", TILE]
        ).drop(TILE)

    recompute_columns(ledger, ["serialnumber_fuzzy"], compute_serials, clustered=True)


def filter_completed_between(ledger: DataFrame, start: date, end: date) -> DataFrame:
    """Filter to rows completed in [`start`, `end`), pruning month partitions when the ledger has them."""
    if LEDGER_MONTH in ledger.columns:
        ledger = ledger.filter(
            (F.col(LEDGER_MONTH) >= month_start(start)) & (F.col(LEDGER_MONTH) < end)
        )
    return ledger.filter(
        (F.col("completedate") >= start) & (F.col("completedate") < end)
    )


def filter_lookback_window(ledger: DataFrame, calendar: Calendar) -> DataFrame:
    """Filter to rows within the trailing year of any date in the calendar."""
    return filter_completed_between(
        ledger, calendar.first - timedelta(TRAILING_DAYS), calendar.last
    )


def is_device() -> Column:
    """Return whether a ledger row is for a diagnostic device."""
    return F.col("base_model").isNotNull()


def is_sale() -> Column:
    """Return whether a ledger row is a sale rather than a trade-in."""
    return F.col("linetype") == SALE


def order_day() -> Column:
    """Return a ledger row's completion date, aliased as `day`."""
    return to_calendar_date("completedate").alias("day")


def filter_known_buyers(ledger: DataFrame) -> DataFrame:
    """Filter to rows with a non-null buyer id."""
    return ledger.filter(F.col("partyid").isNotNull())


def shop_rows(ledger: DataFrame) -> DataFrame:
    """Filter to rows with non-null buyer and shop ids. These are the input to the monthly features."""
    return filter_known_buyers(ledger).filter(F.col("shoppartyid").isNotNull())


def device_rows(ledger: DataFrame) -> DataFrame:
    """Filter to device rows with a known buyer, including trade-ins."""
    return filter_known_buyers(ledger).filter(is_device())


def filter_device_sales(ledger: DataFrame) -> DataFrame:
    """Filter to device sales with a known buyer."""
    return device_rows(ledger).filter(is_sale())


def get_daily_device_sales(ledger: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the latest device sale per `partyid` and `day`, so duplicate entries do not count as upgrades."""
    return get_latest_per_key(
        filter_device_sales(ledger).select("*", order_day()),
        ["partyid", "day"],
        LEDGER_ORDER,
        columns,
    )
