"""Candidate generation and example selection for the yearly training set.

Every device purchase after a customer's first is a positive candidate for its year. A "quiet" year is
one in which a device owner buys only non-device items. The customer is a negative candidate in every
year from the first quiet year through the last complete year. Each candidate has a rank `rn`:
the sequence number of the purchase or of the negative year. If a customer has several candidates
in one year, the lowest rank is selected, with ties resolved in favour of the positive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from toolcast.functions.common import to_flag, null_as_false
from toolcast.functions.dates import days_between
from toolcast.operators.calendars import explode_dates
from toolcast.operators.extremes import first_row_by, last_row_by
from toolcast.operators.ordered import last_before, min_before, rows_before, scan
from toolcast.periods import DEFAULT_RUN_DATE, FIRST_TRAINING_YEAR, TRAINING_YEARS
from toolcast.plans.ledger import (
    LEDGER_ORDER,
    device_rows,
    is_device,
    filter_known_buyers,
    read_ledger,
)

BUYER_COLUMNS = ("bpn", "guid", "shopguid", "shoppartyid")
DEVICE_COLUMNS = ("item_sku", "item_price", "base_model", "tier")


def year_start(year: Column | str) -> Column:
    """Return 1 January of the given year."""
    return F.make_date(year, F.lit(1), F.lit(1))


def build_purchase_sequence(ledger: DataFrame) -> DataFrame:
    """Number each customer's device purchases chronologically and add lag features from the previous one."""
    purchases = device_rows(ledger).select(
        "idx", "partyid", "completedate", "base_model"
    )
    with_history = scan(
        purchases,
        ["partyid"],
        LEDGER_ORDER,
        earlier=rows_before(),
        first=min_before(F.col("completedate")),
        previous=last_before(F.struct("completedate", "base_model")),
    )
    return with_history.select(
        *purchases.columns,
        (F.col("earlier") + 1).cast("int").alias("rn"),
        F.coalesce("first", "completedate").alias("first_di_purchase"),
        F.col("previous.base_model").alias("previous_model"),
        days_between("previous.completedate", "completedate").alias(
            "days_since_previous"
        ),
        (
            (F.col("earlier") > 0) & (F.year("completedate") >= FIRST_TRAINING_YEAR)
        ).alias("is_upgrade"),
    )


def build_negative_candidates(ledger: DataFrame, run_year: int) -> DataFrame:
    """Return one row per customer and negative year; `carried` flags carried-forward (non-quiet) years."""
    device_time = F.when(is_device(), F.col("completedate"))
    yearly_activity = (
        filter_known_buyers(ledger)
        .groupBy("partyid", F.year("completedate").alias("year"))
        .agg(
            F.min(device_time).alias("first_device"),
            F.max(device_time).alias("last_device"),
            F.max("completedate").alias("last_row"),
        )
        .withColumn(
            "owner_since", F.min("first_device").over(Window.partitionBy("partyid"))
        )
    )
    is_quiet = (F.col("last_row") > F.col("owner_since")) & ~null_as_false(
        F.col("last_device") > F.col("owner_since")
    )
    quiet_years = yearly_activity.filter(
        is_quiet & F.col("year").between(FIRST_TRAINING_YEAR, run_year - 1)
    )
    customers = quiet_years.groupBy("partyid").agg(
        F.min("year").alias("first"), F.collect_list("year").alias("quiet")
    )

    negatives = explode_dates(
        customers,
        TRAINING_YEARS,
        year_start(F.col("first") - 1),
        year_start(F.lit(run_year - 1)),
    )
    year = F.year("date_predict")
    return negatives.select(
        "partyid",
        year.alias("year_predict"),
        "date_predict",
        (year - F.col("first") + 1).alias("rn"),
        (~F.array_contains("quiet", year)).alias("carried"),
    )


def build_all_candidates(ledger: DataFrame, run_year: int) -> DataFrame:
    """Return all positive and negative candidates before selection, keyed by `partyid`, `rn` and `label`."""
    upgrades = build_purchase_sequence(ledger).filter("is_upgrade")
    positives = upgrades.select(
        "partyid",
        "rn",
        F.lit(1).alias("label"),
        F.year("completedate").alias("year_predict"),
    )
    negatives = build_negative_candidates(ledger, run_year).select(
        "partyid", "rn", F.lit(0).alias("label"), "year_predict"
    )
    return positives.unionByName(negatives).withColumn(
        "date_predict", year_start("year_predict")
    )


def summarize_candidates_by_year(
    ledger: DataFrame, run_year: int, state_columns: Sequence[str] = ()
) -> DataFrame:
    """Aggregate candidates to one row per customer and year, with the selected candidate's `label` and `rn`.

    `positives` and `negatives` count the candidates, and `di_purchased` counts device purchases in prior
    years. `opening` is the year's first device purchase and `previous` is the last one before that year;
    both include `state_columns`. At most one purchase per year is eligible for selection, so its rank
    is derived from yearly counts without numbering individual rows.
    """
    purchases = (
        device_rows(ledger)
        .groupBy("partyid", F.year("completedate").alias("year_predict"))
        .agg(
            F.count("*").alias("devices"),
            first_row_by(LEDGER_ORDER, state_columns).alias("opening"),
            last_row_by(LEDGER_ORDER, state_columns).alias("closing"),
        )
    )
    negatives = build_negative_candidates(ledger, run_year).select(
        "partyid", "year_predict", F.col("rn").alias("quiet_rn")
    )
    prior_window = (
        Window.partitionBy("partyid")
        .orderBy("year_predict")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    customer_years = purchases.join(
        negatives, ["partyid", "year_predict"], "full"
    ).withColumns(
        {
            "di_purchased": F.coalesce(F.sum("devices").over(prior_window), F.lit(0)),
            "previous": F.last("closing", ignorenulls=True).over(prior_window),
        }
    )
    positive_count = F.coalesce(
        F.col("devices") - to_flag(F.col("di_purchased") == 0), F.lit(0)
    )
    purchase_rn = F.when(
        positive_count > 0, F.greatest(F.col("di_purchased") + 1, F.lit(2))
    )
    selected_rn = F.least(purchase_rn, "quiet_rn")
    return customer_years.filter(
        (F.col("year_predict") >= FIRST_TRAINING_YEAR) & selected_rn.isNotNull()
    ).select(
        *("partyid", "year_predict", "di_purchased", "opening", "previous"),
        positive_count.alias("positives"),
        to_flag(F.col("quiet_rn").isNotNull()).cast("bigint").alias("negatives"),
        selected_rn.cast("int").alias("rn"),
        to_flag(purchase_rn == selected_rn).alias("label"),
    )


def build_yearly_examples(ledger: DataFrame, run_year: int) -> DataFrame:
    """Return the selected candidates who owned a device at the start of the year, with that device's attributes.

    Buyer columns come from the purchase itself for positives and from the previous device purchase for negatives.
    """
    selected = summarize_candidates_by_year(
        ledger, run_year, [*BUYER_COLUMNS, *DEVICE_COLUMNS]
    ).filter(F.col("di_purchased") > 0)
    buyer = F.when(F.col("label") == 1, F.col("opening")).otherwise(F.col("previous"))
    return selected.select(
        *("partyid", "year_predict", "rn", "label"),
        *(buyer[column].alias(column) for column in BUYER_COLUMNS),
        *(f"previous.{column}" for column in (*DEVICE_COLUMNS, "completedate")),
        days_between("previous.completedate", year_start("year_predict")).alias(
            "gap_day"
        ),
        "di_purchased",
        year_start("year_predict").alias("date_predict"),
    )


def device_purchase_sequence(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Number each customer's device purchases and add the first purchase date, previous model and gap in days."""
    return build_purchase_sequence(read_ledger(spark, data_dir, warehouse_dir))


def yearly_negatives_carry_forward(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_year: int = DEFAULT_RUN_DATE.year,
) -> DataFrame:
    """Return yearly negatives, carried forward from each owner's first year with only non-device purchases."""
    return build_negative_candidates(
        read_ledger(spark, data_dir, warehouse_dir), run_year
    )
