"""The three yearly feature tables: training, product lines and technicians."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toolcast.operators.joins import lookup
from toolcast.operators.ordered import with_dense_index
from toolcast.operators.slices import with_range_bucket
from toolcast.periods import DEFAULT_RUN_DATE, TRAINING_YEARS
from toolcast.plans.features.candidates import (
    build_all_candidates,
    build_yearly_examples,
)
from toolcast.plans.features.loyalty import read_loyalty, with_loyalty
from toolcast.plans.features.spend import (
    SPEND_TABLE_SETTINGS,
    SpendTable,
    with_spend_cells,
)
from toolcast.plans.features.technicians import TECHNICIAN_COUNTS, with_technicians
from toolcast.plans.features.training import (
    report_label_counts,
    serial_table_name,
    build_training_rows,
)
from toolcast.plans.ledger import read_ledger
from toolcast.session import run_concurrently, session_defaults
from toolcast.sources.scratch import materialise
from toolcast.sources.tables import RetainedMonths, Table, Warehouse

logger = logging.getLogger(__name__)

YEARLY_TRAINING = "yearly_training"
YEARLY_SPEND = "yearly_product_lines"
YEARLY_TECHNICIANS = "yearly_technicians"
YEARLY_SPEND_KEYS = ("partyid", "rn", "label", "year_predict")

# The yearly tables identify a shop by its account at one franchise, not by its party id.
SHOP_ACCOUNT = ("bpn", "shopguid")


def write_yearly_training(
    warehouse: Warehouse, examples: DataFrame, ledger: DataFrame, loyalty: DataFrame
) -> Table:
    """Write the examples with an index and their franchise's country, and log the class balance per year."""
    # A franchise can have several countries; pick one so the join does not duplicate examples.
    countries = ledger.groupBy("bpn").agg(F.min("country").alias("country"))
    sort_keys = ("year_predict", "partyid")
    indexed = with_dense_index(
        with_range_bucket(examples, sort_keys), ["year_predict", "band"], sort_keys
    ).drop("band")
    enriched = with_loyalty(
        lookup(indexed, countries, ["bpn"]).select(*indexed.columns, "country"), loyalty
    )
    table = warehouse.table(YEARLY_TRAINING)
    staged = table.stage(build_training_rows(enriched))
    # The ids are regenerated, so delete the serial features keyed by the old ids.
    warehouse.table(serial_table_name(YEARLY_TRAINING)).trim(
        RetainedMonths(before=date.min)
    )
    table.publish(staged)
    report_label_counts(
        with_loyalty(examples.select("shoppartyid", "label"), loyalty), "label"
    )
    for year, label, row_count in sorted(
        table.read().groupBy("year_predict", "label").count().collect()
    ):
        logger.info("Year %d has %d examples with label %d", year, row_count, label)
    return table


def write_yearly_spend(
    warehouse: Warehouse, ledger: DataFrame, run_year: int
) -> SpendTable:
    """Write the product-line spend of every candidate, including those not selected as examples."""
    spend_table = SpendTable(warehouse.table(YEARLY_SPEND), YEARLY_SPEND_KEYS)
    candidates = materialise(build_all_candidates(ledger, run_year), "candidates")
    spend_table.write(with_spend_cells(candidates, ledger, TRAINING_YEARS))
    return spend_table


def write_yearly_technicians(
    warehouse: Warehouse, examples: DataFrame, ledger: DataFrame
) -> Table:
    """Write the technician counts of the examples' shop accounts. Unknown buyers count as one technician."""
    with_counts = with_technicians(examples, ledger, TRAINING_YEARS, SHOP_ACCOUNT)
    table = warehouse.table(YEARLY_TECHNICIANS)
    table.replace(
        with_counts.select(
            "partyid", "year_predict", "rn", "label", *SHOP_ACCOUNT, *TECHNICIAN_COUNTS
        )
    )
    return table


def yearly_features_create(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_year: int = DEFAULT_RUN_DATE.year,
) -> DataFrame:
    """Build the yearly feature tables: repeat buyers versus non-buying owners, each with their previous device."""
    warehouse = Warehouse(spark, warehouse_dir)
    ledger = read_ledger(spark, data_dir, warehouse_dir)
    with session_defaults(spark, SPEND_TABLE_SETTINGS):
        examples, loyalty, _ = run_concurrently(
            spark,
            lambda: materialise(build_yearly_examples(ledger, run_year), "examples"),
            lambda: read_loyalty(spark, data_dir, warehouse_dir, run_year),
            lambda: write_yearly_spend(warehouse, ledger, run_year),
        )
    training, _ = run_concurrently(
        spark,
        lambda: write_yearly_training(warehouse, examples, ledger, loyalty),
        lambda: write_yearly_technicians(warehouse, examples, ledger),
    )
    return training.read().select(*examples.columns, "idx").drop("date_predict")


def yearly_product_line_matrix(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_year: int = DEFAULT_RUN_DATE.year,
) -> DataFrame:
    """Rebuild the wide table of each candidate's tool spend in the four quarters before its prediction year."""
    ledger = read_ledger(spark, data_dir, warehouse_dir)
    return write_yearly_spend(
        Warehouse(spark, warehouse_dir), ledger, run_year
    ).read_cells()


def yearly_shop_technician_matrix(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_year: int = DEFAULT_RUN_DATE.year,
) -> DataFrame:
    """Rebuild the table of active technician counts at each example's shop before its prediction year."""
    ledger = read_ledger(spark, data_dir, warehouse_dir)
    return write_yearly_technicians(
        Warehouse(spark, warehouse_dir), build_yearly_examples(ledger, run_year), ledger
    ).read()
