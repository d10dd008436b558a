"""Forecast the device model mix using a Markov chain with year-over-year transition rates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from toolcast.functions.common import to_flag, safe_divide
from toolcast.functions.dates import to_calendar_date
from toolcast.operators.extremes import get_latest_per_key
from toolcast.operators.joins import lookup, union_by_name
from toolcast.periods import DEFAULT_RUN_DATE, FIRST_SNAPSHOT, month_start
from toolcast.plans.ledger import LEDGER_ORDER, filter_device_sales, read_ledger
from toolcast.sources.scratch import materialise


def build_yearly_holdings(ledger: DataFrame, as_of_date: date) -> DataFrame:
    """Return device ownership sampled yearly up to and including `as_of_date`, which must be a month start.

    Each row is a device first counted in the year `since` and replaced by `next_model` in the year
    `until`. Both `until` and `next_model` are null for the device still owned at `as_of_date`.
    """
    start_year = F.year(
        F.add_months(to_calendar_date("completedate"), 13 - as_of_date.month)
    )
    sales = (
        filter_device_sales(ledger)
        .filter(F.col("completedate") < as_of_date)
        .withColumn("since", start_year)
    )
    holdings = get_latest_per_key(
        sales, ["partyid", "since"], LEDGER_ORDER, ["base_model", "bpn"]
    )
    window = Window.partitionBy("partyid").orderBy("since")
    return holdings.select(
        *("bpn", "base_model", "since"),
        F.lead("since").over(window).alias("until"),
        F.lead("base_model").over(window).alias("next_model"),
    )


def compute_transition_rates(
    holdings: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Compute the one-year transition `rate` from `base_model` to `next_model` over the given years."""
    years_retained = (
        F.least(F.col("until") - 2, F.lit(last_year))
        - F.greatest("since", F.lit(first_year))
        + 1
    )
    replaced_flag = to_flag((F.col("until") - 1).between(first_year, last_year))
    outcomes = F.array(
        F.struct(
            F.col("base_model").alias("next_model"), years_retained.alias("times")
        ),
        F.struct("next_model", replaced_flag.alias("times")),
    )
    transitions = holdings.select("base_model", F.inline(outcomes)).filter(
        F.col("times") > 0
    )
    transition_counts = transitions.groupBy("base_model", "next_model").agg(
        F.sum("times").alias("times")
    )
    rate = safe_divide("times", F.sum("times").over(Window.partitionBy("base_model")))
    return transition_counts.select("base_model", "next_model", rate.alias("rate"))


def forecast_next_year(owners: DataFrame, rates: DataFrame) -> DataFrame:
    """Apply the transition rates to each franchise's `expected_owners`. A model without rates keeps its owners."""
    with_rates = lookup(owners, rates, ["base_model"])
    return with_rates.groupBy(
        "bpn", F.coalesce("next_model", "base_model").alias("base_model")
    ).agg(
        F.sum(F.col("expected_owners") * F.coalesce("rate", F.lit(1.0))).alias(
            "expected_owners"
        )
    )


def installed_base_forecast(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    years: int = 5,
) -> DataFrame:
    """Forecast how many of each franchise's customers will own each model in the coming years."""
    as_of_date = month_start(run_date)
    holdings = materialise(
        build_yearly_holdings(read_ledger(spark, data_dir, warehouse_dir), as_of_date),
        "holdings",
    )
    rates = compute_transition_rates(holdings, FIRST_SNAPSHOT.year, as_of_date.year - 1)
    current_holdings = holdings.filter(F.col("until").isNull()).groupBy(
        "bpn", "base_model"
    )
    forecasts = [
        current_holdings.agg(F.count("*").cast("double").alias("expected_owners"))
    ]
    for _ in range(years):
        forecasts.append(forecast_next_year(forecasts[-1], rates))
    return union_by_name(
        owners.select(
            "bpn",
            F.lit(years_ahead).alias("years_ahead"),
            "base_model",
            "expected_owners",
        )
        for years_ahead, owners in enumerate(forecasts)
    )
