"""Point-in-time shop loyalty at the start of each month, using only events strictly before that date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toolcast.operators.calendars import explode_dates
from toolcast.operators.joins import lookup
from toolcast.periods import DEFAULT_RUN_DATE, Calendar
from toolcast.plans.devices.opportunities import read_opportunities
from toolcast.plans.features.loyalty import (
    filter_device_purchases,
    filter_on_route,
    rank_shops,
)
from toolcast.plans.features.snapshots import SNAPSHOT_KEY, build_monthly_snapshots
from toolcast.plans.ledger import order_day, read_corrected_ledger, read_ledger
from toolcast.sources.inputs import read_input
from toolcast.sources.tables import Warehouse

LOYALTY_HISTORY = "shop_loyalty_history"


def get_serials_in_use(opportunities: DataFrame, upgrades: DataFrame) -> DataFrame:
    """Return each serial's earliest upgrade date in `year` or the year before, after which it counts as in use."""
    first_upgrades = (
        upgrades.dropna()
        .groupBy("opportunityid", F.year("upgradedate"))
        .agg(F.min("upgradedate").alias("day"))
    )
    serials = opportunities.select(
        "opportunityid", F.col("serialnumber").alias("serialnumber_fuzzy")
    )
    years = F.explode(F.array(F.year("day"), F.year("day") + 1))
    upgraded = lookup(
        serials.dropna().distinct(), first_upgrades, ["opportunityid"], "inner"
    ).withColumn("year", years)
    return upgraded.groupBy("serialnumber_fuzzy", "year").agg(
        F.min("day").alias("upgraded")
    )


def build_shop_device_history(
    ledger: DataFrame, serials_in_use: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compute `di_cnt` and `tech_cnt` per shop and calendar date, omitting dates with zero counts.

    The counts never decrease within a year, so each serial and technician is reduced to one effective
    date per shop and year. Plain counts of those rows then replace distinct counts.
    """
    purchases = filter_device_purchases(ledger).select(
        "shoppartyid", "partyid", "serialnumber_fuzzy", order_day()
    )
    devices = purchases.groupBy("shoppartyid", "partyid", "serialnumber_fuzzy").agg(
        F.min("day").alias("bought")
    )
    active_techs = (
        filter_on_route(ledger)
        .select("partyid", (F.year("completedate") + 1).alias("year"))
        .distinct()
    )
    serials_in_use = serials_in_use.filter(
        F.col("year").between(calendar.first.year, calendar.last.year)
    )
    devices = lookup(
        lookup(devices, serials_in_use, ["serialnumber_fuzzy"], "inner"),
        active_techs,
        ["partyid", "year"],
        "inner",
    )

    group_keys = ["shoppartyid", "year"]
    entity_keys = ["serialnumber_fuzzy", "partyid"]
    by_entity = devices.groupingSets(
        [[*group_keys, key] for key in entity_keys], *group_keys, *entity_keys
    )
    effective_dates = by_entity.agg(
        F.min(F.greatest("bought", "upgraded")).alias("after")
    )
    year_end = F.make_date("year", F.lit(12), F.lit(31))
    entity_months = explode_dates(
        effective_dates,
        calendar,
        F.greatest("after", F.add_months(year_end, -12)),
        year_end,
    )
    return entity_months.groupBy("shoppartyid", "date_predict").agg(
        F.count("serialnumber_fuzzy").alias("di_cnt"),
        F.count("partyid").alias("tech_cnt"),
    )


def shop_loyalty_as_of(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Write the monthly loyalty history of all ranked shops and join it to each snapshot as of its date.

    Unlike the current loyalty flag, this does not leak future data into training. Unranked shops default to 0.
    """
    calendar = Calendar.history(run_date)
    history = Warehouse(spark, warehouse_dir).table(LOYALTY_HISTORY)
    upgrades = read_input(spark, data_dir, "opportunity_upgrades")
    serials_in_use = get_serials_in_use(
        read_opportunities(spark, data_dir, warehouse_dir), upgrades
    )
    counts = build_shop_device_history(
        read_corrected_ledger(spark, data_dir, warehouse_dir), serials_in_use, calendar
    )
    history.replace(rank_shops(counts, ["date_predict", "tech_cnt"]))

    snapshots = build_monthly_snapshots(
        read_ledger(spark, data_dir, warehouse_dir), calendar, ["shoppartyid"]
    )
    joined = lookup(snapshots, history.read(), ["shoppartyid", "date_predict"])
    return joined.select(
        *SNAPSHOT_KEY, "shoppartyid", "di_cnt", "tech_cnt", "loyalty"
    ).fillna(0)
