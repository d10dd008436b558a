"""Jobs that maintain the order ledger table: monthly reload, full rebuild and serial update."""

from __future__ import annotations

from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toolcast.functions.orders import user_id
from toolcast.operators.extremes import first_row_by
from toolcast.operators.joins import lookup
from toolcast.operators.ordered import with_dense_index
from toolcast.periods import DEFAULT_RUN_DATE, reload_cutoff
from toolcast.plans.ledger import LEDGER_MONTH, get_ledger_table, store_best_serials
from toolcast.plans.orders.buyers import with_first_purchase
from toolcast.plans.orders.lines import (
    OrderSources,
    flatten_order_lines,
    with_clean_serial,
)
from toolcast.session import get_shuffle_partitions
from toolcast.sources.inputs import validate_input_schemas, read_input
from toolcast.sources.scratch import materialise
from toolcast.sources.tables import RetainedMonths, Table, Warehouse

LINE_COLUMNS = (
    *(
        "bpn",
        "guid",
        "item_sku",
        "serialnumber_raw",
        "serialnumber_cut",
        "serialnumber_adj",
    ),
    *("completedate", "order_year", "order_month", "order_quarter"),
    *(
        "age",
        "callday",
        "shop_type",
        "shopguid",
        "shopowner",
        "linetype",
        "sale_list_price",
        "discount_amount",
    ),
    *("family", "major", "minor", "item_price", "base_model", "tier", "country"),
)
LEDGER_COLUMNS = (
    *LINE_COLUMNS,
    *(
        "first_purchase_year",
        "time_gap",
        "idx",
        "serialnumber_fuzzy",
        "partyid",
        "shoppartyid",
    ),
)

_EXTERNAL_SOURCES = ("party_links", "purchase_export")

# Columns added when a row is stored, rather than derived from the source tables.
_METADATA_COLUMNS = {
    "idx": "bigint",
    "loaddate": "date",
    "serialnumber_fuzzy": "string",
}


def ledger_rows(
    lines: DataFrame, party_links: DataFrame, purchase_export: DataFrame
) -> DataFrame:
    """Build distinct ledger rows from `flatten_order_lines` output: one per line and linked party, without row ids."""
    rows = with_clean_serial(lines).select(*LINE_COLUMNS).distinct()
    rows = with_first_purchase(
        rows.withColumn("user_id", user_id("bpn", "guid")), purchase_export
    ).drop("user_id")
    links = party_links.select("clientkey", "clientguid", "partyid").distinct()
    rows = lookup(rows, links.toDF("bpn", "guid", "partyid"), ["bpn", "guid"])
    return lookup(
        rows, links.toDF("bpn", "shopguid", "shoppartyid"), ["bpn", "shopguid"]
    )


def store_ledger_rows(
    ledger: Table, incoming: DataFrame, run_date: date, since: date | None
) -> None:
    """Atomically overwrite the month partitions from `since` onwards (all if None) with `incoming`.

    Serial guesses reference `idx`, so unchanged rows keep their ids and new rows are assigned
    ids above the table's high-water mark.
    """
    staged = incoming.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in _METADATA_COLUMNS.items()}
    )
    if ledger.exists():
        stored = ledger.read()
        if set(incoming.columns) <= set(stored.columns):
            staged = _with_stored_metadata(
                incoming,
                stored.filter(F.col(LEDGER_MONTH) >= since) if since else stored,
            )
    staged = materialise(staged, "ledger-rows")

    new_rows = (
        staged.filter(F.col("idx").isNull())
        .drop("idx")
        .withColumn("loaddate", F.lit(run_date))
    )
    last_idx = _get_idx_high_water_mark(ledger)
    rows = staged.filter(F.col("idx").isNotNull()).unionByName(
        _with_new_ids(new_rows, last_idx)
    )
    retained = RetainedMonths(before=since) if since else None
    ledger.replace(
        rows.select(*LEDGER_COLUMNS, "loaddate"),
        retained,
        notes={"last_idx": last_idx + new_rows.count()},
    )


def load_orders(
    ledger: Table, data_dir: str, run_date: date, since: date | None, strict_names: bool
) -> None:
    """Load orders completed on or after `since`. Source schema drift fails the load before anything is written."""
    spark = ledger.spark
    validate_input_schemas(
        spark,
        data_dir,
        [*(table.name for table in fields(OrderSources)), *_EXTERNAL_SOURCES],
    )
    lines = flatten_order_lines(OrderSources.read(spark, data_dir), since, strict_names)
    party_links, purchase_export = (
        read_input(spark, data_dir, name) for name in _EXTERNAL_SOURCES
    )
    store_ledger_rows(
        ledger, ledger_rows(lines, party_links, purchase_export), run_date, since
    )


def order_ledger_reload(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    strict_names: bool = False,
) -> DataFrame:
    """Reload the ledger table from the start of last month, which also picks up late-arriving orders.

    Returns the distinct purchases (buyer, shop, item, line type and completion time) across the whole ledger.
    """
    ledger = get_ledger_table(Warehouse(spark, warehouse_dir), data_dir)
    load_orders(ledger, data_dir, run_date, reload_cutoff(run_date), strict_names)
    purchase_columns = (
        "bpn",
        "guid",
        "partyid",
        "shopguid",
        "shoppartyid",
        "item_sku",
        "linetype",
        "completedate",
    )
    return ledger.read().select(*purchase_columns).distinct()


def order_ledger_rebuild(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    strict_names: bool = False,
) -> DataFrame:
    """Rebuild the ledger table from all source orders, for example after a business rule change.

    History that is no longer in the order system is dropped. Its ids are never reused, so stale
    serial guesses cannot match new rows.
    """
    ledger = get_ledger_table(
        Warehouse(spark, warehouse_dir), data_dir, history_optional=True
    )
    load_orders(ledger, data_dir, run_date, None, strict_names)
    return ledger.read().select(*LEDGER_COLUMNS)


def serial_guess_update(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update each ledger row's `serialnumber_fuzzy` with its serial guess, falling back to the recorded serial."""
    ledger = get_ledger_table(Warehouse(spark, warehouse_dir), data_dir)
    store_best_serials(ledger, read_input(spark, data_dir, "serial_guesses"))
    return ledger.read().select("idx", "serialnumber_adj", "serialnumber_fuzzy")


def _get_idx_high_water_mark(ledger: Table) -> int:
    """Return the highest id ever assigned, scanning the table only if no load has recorded it in the metadata."""
    last_idx = ledger.notes().get("last_idx")
    if last_idx is None and ledger.exists():
        last_idx = ledger.read().agg(F.max("idx")).first()[0]
    return max(last_idx or 0, 0)


def _with_new_ids(df: DataFrame, last_idx: int) -> DataFrame:
    """Assign distinct rows sequential ids after `last_idx`. Order is irrelevant, so hash buckets distribute them evenly."""
    bucket = F.pmod("digest", F.lit(get_shuffle_partitions(df.sparkSession)))
    bucketed = df.withColumn("digest", F.xxhash64(*df.columns)).withColumn(
        "block", bucket
    )
    return with_dense_index(
        bucketed, ["block"], ["completedate", "digest"], last_idx
    ).drop("block", "digest")


def _with_stored_metadata(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Copy the metadata columns to each incoming row from the stored row with identical content, if any."""
    content = F.struct(*incoming.columns).alias("content")
    id_column, *other_columns = _METADATA_COLUMNS
    stored_metadata = stored.groupBy(content).agg(
        first_row_by([id_column], other_columns).alias("kept")
    )
    return (
        incoming.select(content)
        .join(stored_metadata, "content", "left")
        .select("content.*", "kept.*")
    )
