"""Shop loyalty: flag the shops with the most devices in use among shops of the same size."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toolcast.functions.common import to_flag
from toolcast.operators.joins import lookup
from toolcast.operators.ordered import rows_before, scan
from toolcast.periods import DEFAULT_RUN_DATE, Calendar
from toolcast.plans.devices.opportunities import read_opportunities
from toolcast.plans.features.snapshots import SNAPSHOT_KEY, build_monthly_snapshots
from toolcast.plans.ledger import (
    filter_completed_between,
    read_corrected_ledger,
    read_ledger,
    shop_rows,
)
from toolcast.sources.scratch import materialise
from toolcast.sources.tables import Warehouse, get_warehouse_table

SHOP_LOYALTY = "shop_loyalty"

# Item codes for devices (PF) and their software (SF), the weekday range of a seller's route, and the
# minimum percentile within its peer group for a shop to be flagged as loyal.
DEVICE_FAMILY = "DI"
DEVICE_MAJORS = ("PF", "SF")
ROUTE_DAYS = (1, 5)
LOYAL_PERCENT = 80


def filter_on_route(ledger: DataFrame) -> DataFrame:
    """Filter the ledger to buyers on a seller's weekly route."""
    return ledger.filter(F.col("callday").between(*ROUTE_DAYS))


def filter_device_purchases(ledger: DataFrame) -> DataFrame:
    """Filter the ledger to purchases of devices and their software with a known buyer and shop."""
    return shop_rows(ledger).filter(
        (F.col("family") == DEVICE_FAMILY) & F.col("major").isin(*DEVICE_MAJORS)
    )


def count_shop_devices(
    ledger: DataFrame, opportunities: DataFrame, run_year: int
) -> DataFrame:
    """Count each shop's devices in use (`di_cnt`) and the active technicians who bought them (`tech_cnt`).

    A device is in use if its software has been upgraded since the start of last year. A technician is active
    if they bought anything last year while on a route. The ledger must include `serialnumber_fuzzy`.
    """
    prior_year_start = date(run_year - 1, 1, 1)
    run_year_start = date(run_year, 1, 1)
    serials_in_use = opportunities.filter(F.col("upgradedate") >= prior_year_start)
    serials_in_use = serials_in_use.select(
        F.col("serialnumber").alias("serialnumber_fuzzy")
    ).distinct()
    active_techs = (
        filter_on_route(
            filter_completed_between(ledger, prior_year_start, run_year_start)
        )
        .select("partyid")
        .distinct()
    )

    devices = (
        filter_device_purchases(ledger)
        .select("shoppartyid", "partyid", "serialnumber_fuzzy")
        .distinct()
    )
    devices = lookup(devices, serials_in_use, ["serialnumber_fuzzy"], "inner")
    devices = lookup(devices, active_techs, ["partyid"], "inner")
    return devices.groupBy("shoppartyid").agg(
        F.count_distinct("serialnumber_fuzzy").alias("di_cnt"),
        F.count_distinct("partyid").alias("tech_cnt"),
    )


def shop_loyalty(
    ledger: DataFrame, opportunities: DataFrame, run_year: int
) -> DataFrame:
    """Rank shops by device count among those with the same technician count, and flag the top quintile."""
    return rank_shops(count_shop_devices(ledger, opportunities, run_year), ["tech_cnt"])


def rank_shops(counts: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Rank shops by ascending `di_cnt` within `group_keys`, adding `rn`, the group's `total_shops` and `loyalty`."""
    shops = materialise(counts, "shops")
    # The groups are skewed: most shops have one active technician, so that group is too large for one task.
    ranked = scan(shops, group_keys, ["di_cnt", "shoppartyid"], behind=rows_before())
    ranked = lookup(
        ranked,
        shops.groupBy(*group_keys).agg(F.count("*").alias("total_shops")),
        group_keys,
    )
    rank = F.col("behind") + 1
    is_loyal = rank * 100 >= F.col("total_shops") * LOYAL_PERCENT
    return ranked.select(
        *shops.columns,
        rank.alias("rn"),
        "total_shops",
        to_flag(is_loyal).alias("loyalty"),
    )


def read_loyalty(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, run_year: int
) -> DataFrame:
    """Read the loyalty table, rebuilding it first if it is missing or was not built for `run_year`."""
    table = get_warehouse_table(spark, data_dir, warehouse_dir, SHOP_LOYALTY)
    if table.notes().get("run_year") == run_year:
        return table.read()
    return shop_loyalty_refresh(spark, data_dir, warehouse_dir, run_year)


def with_loyalty(df: DataFrame, loyalty: DataFrame) -> DataFrame:
    """Add the shop's `loyalty` flag (0 if unmatched) and a `ranked` indicator to each row."""
    joined = lookup(df, loyalty.select("shoppartyid", "loyalty"), ["shoppartyid"])
    return joined.select(
        *df.columns, "loyalty", F.col("loyalty").isNotNull().alias("ranked")
    ).fillna({"loyalty": 0})


def shop_loyalty_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_year: int = DEFAULT_RUN_DATE.year,
) -> DataFrame:
    """Rebuild the loyalty table with each shop's in-use device count, peer group rank and loyalty flag."""
    ledger = read_corrected_ledger(spark, data_dir, warehouse_dir)
    table = Warehouse(spark, warehouse_dir).table(SHOP_LOYALTY)
    opportunities = read_opportunities(spark, data_dir, warehouse_dir)
    table.replace(
        shop_loyalty(ledger, opportunities, run_year), notes={"run_year": run_year}
    )
    return table.read()


def snapshot_loyalty_attach(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Return each monthly snapshot with its shop's loyalty flag and whether the shop was ranked."""
    loyalty = read_loyalty(spark, data_dir, warehouse_dir, run_date.year)
    ledger = read_ledger(spark, data_dir, warehouse_dir)
    snapshots = build_monthly_snapshots(
        ledger, Calendar.history(run_date), ["shoppartyid"]
    )
    return with_loyalty(snapshots, loyalty).select(
        *SNAPSHOT_KEY, "shoppartyid", "loyalty", "ranked"
    )
