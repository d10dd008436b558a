"""Serial features: whether a customer has a known device serial, and that device's software update history."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toolcast.functions.common import to_flag
from toolcast.functions.devices import KNOWN_RELEASES
from toolcast.operators.extremes import first_row_by
from toolcast.operators.joins import lookup
from toolcast.operators.recompute import recompute_columns
from toolcast.operators.tiles import TILE, TileLayout
from toolcast.periods import DEFAULT_RUN_DATE, Calendar
from toolcast.plans.devices.releases import (
    DEVICE_HISTORY,
    read_status_log,
    get_update_events,
)
from toolcast.plans.features.candidates import build_yearly_examples
from toolcast.plans.features.loyalty import read_loyalty
from toolcast.plans.features.monthly import MONTHLY_TRAINING, MonthlyTables
from toolcast.plans.features.snapshots import SNAPSHOT_KEY
from toolcast.plans.features.training import SERIAL_FEATURES, serial_table_name
from toolcast.plans.features.yearly import YEARLY_TRAINING, write_yearly_training
from toolcast.plans.ledger import (
    LEDGER_ORDER,
    filter_known_buyers,
    read_corrected_ledger,
    read_ledger,
)
from toolcast.sources.scratch import materialise
from toolcast.sources.tables import RetainedMonths, Warehouse, get_warehouse_table

logger = logging.getLogger(__name__)


def build_update_timelines(updates: DataFrame) -> DataFrame:
    """Collect each serial's distinct update events into an `updates` array.

    Valid update dates span only two years per release, which bounds the array size even for placeholder serials.
    """
    return updates.groupBy("serialnumber").agg(
        F.collect_set(F.struct("update_date", "release_name")).alias("updates")
    )


def with_update_features(snapshots: DataFrame) -> DataFrame:
    """Replace the `updates` array with features computed from the updates before `date_predict`.

    `update_count` is the number of distinct releases, `last_update_distance` the days since the latest update
    and `update_frequency` the days since the earliest. All three are null if there is no prior update.
    """
    prior_updates = F.filter(
        "updates", lambda update: update["update_date"] < F.col("date_predict")
    )
    release_count = F.array_size(F.array_distinct("updates.release_name")).cast(
        "bigint"
    )
    features = {
        "update_count": F.nullif(release_count, F.lit(0)),
        "last_update_distance": F.datediff(
            "date_predict", F.array_max("updates.update_date")
        ),
        "update_frequency": F.datediff(
            "date_predict", F.array_min("updates.update_date")
        ),
    }
    return (
        snapshots.withColumn("updates", prior_updates)
        .withColumns(features)
        .drop("updates")
    )


def get_first_serials(
    ledger: DataFrame, serial_column: str = "serialnumber_fuzzy"
) -> DataFrame:
    """Return the earliest `serialnumber` on each customer's orders, with the order timestamp as `known_at`."""
    by_customer = (
        filter_known_buyers(ledger).dropna(subset=[serial_column]).groupBy("partyid")
    )
    first_rows = by_customer.agg(
        first_row_by(LEDGER_ORDER, [serial_column]).alias("first")
    )
    return first_rows.select(
        "partyid", f"first.{serial_column}", "first.completedate"
    ).toDF("partyid", "serialnumber", "known_at")


def with_first_serial(
    snapshots: DataFrame,
    first_serials: DataFrame,
    join_keys: Sequence[str] = ("partyid",),
) -> DataFrame:
    """Join the output of `get_first_serials` and set `serialnumber_fuzzy` and `has_serial` as of `date_predict`."""
    is_known = F.col("known_at") < F.col("date_predict")
    return snapshots.join(first_serials, list(join_keys), "left").withColumns(
        {
            "serialnumber_fuzzy": F.when(is_known, F.col("serialnumber")),
            "has_serial": to_flag(is_known),
        }
    )


def with_serial_features(
    snapshots: DataFrame, ledger: DataFrame, updates: DataFrame
) -> DataFrame:
    """Add `SERIAL_FEATURES` for each customer's first serial, using the output of `get_update_events`.

    Snapshots are shuffled once, by `TileLayout`. Each serial is replicated to every year from `known_at` onward.
    """
    layout = TileLayout.of(snapshots, F.year("date_predict"))
    first_serials = lookup(
        get_first_serials(ledger), build_update_timelines(updates), ["serialnumber"]
    )
    serial_years = first_serials.withColumn("year", F.explode(layout.years())).filter(
        F.col("year") >= F.year("known_at")
    )
    partitioned = (
        layout.deal(serial_years, F.col("year"), "partyid")
        .drop("year")
        .hint("shuffle_hash")
    )
    joined = with_first_serial(
        layout.deal(snapshots, F.year("date_predict"), "partyid"),
        partitioned,
        [TILE, "partyid"],
    )
    joined = joined.withColumn(
        "updates", F.when(F.col("has_serial") == 1, F.col("updates"))
    )
    return with_update_features(joined).select(*snapshots.columns, *SERIAL_FEATURES)


def refresh_serial_features(
    warehouse: Warehouse,
    ledger: DataFrame,
    updates: DataFrame,
    table_name: str = MONTHLY_TRAINING,
) -> int:
    """Recompute a training table's serial features and copy them to a separate table keyed by `idx`.

    The features depend only on customer and date, so one join against a row per customer is enough.
    Only changed month partitions are rewritten. Returns the number of snapshots that have a serial
    but no update.
    """

    def recompute_features(df: DataFrame) -> DataFrame:
        return with_serial_features(df.drop(*SERIAL_FEATURES), ledger, updates).select(
            *df.columns
        )

    training = warehouse.table(table_name)
    serials = warehouse.table(serial_table_name(table_name))
    recompute_columns(
        training,
        list(SERIAL_FEATURES),
        recompute_features,
        copy=serials,
        clustered=True,
    )
    features = training.read().select("idx", *SNAPSHOT_KEY, *SERIAL_FEATURES)
    missing_months = sorted({*training.months()} - {*serials.months()})
    if missing_months or not serials.exists():
        staged = serials.stage(
            features.filter(F.col("date_predict").isin(missing_months)), clustered=True
        )
        serials.publish(staged, RetainedMonths(but=missing_months))
    num_without_updates = features.filter(
        (F.col("has_serial") == 1) & F.col("update_count").isNull()
    ).count()
    logger.info(
        "%d snapshots have a serial but no software update", num_without_updates
    )
    return num_without_updates


def serial_features_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    releases: Sequence[str] = KNOWN_RELEASES,
) -> DataFrame:
    """Populate the serial and software update features of the monthly training table, creating it if missing."""
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.table(MONTHLY_TRAINING).exists():
        ledger = read_ledger(spark, data_dir, warehouse_dir)
        loyalty = read_loyalty(spark, data_dir, warehouse_dir, run_date.year)
        MonthlyTables(warehouse).create_training(
            ledger, loyalty, Calendar.history(run_date)
        )
    return _refresh_serial_features(
        warehouse, data_dir, warehouse_dir, MONTHLY_TRAINING, releases
    )


def yearly_serial_features_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_year: int = DEFAULT_RUN_DATE.year,
    releases: Sequence[str] = KNOWN_RELEASES,
) -> DataFrame:
    """Populate the serial and software update features of the yearly training table, creating it if missing."""
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.table(YEARLY_TRAINING).exists():
        ledger = read_ledger(spark, data_dir, warehouse_dir)
        examples = materialise(build_yearly_examples(ledger, run_year), "examples")
        write_yearly_training(
            warehouse,
            examples,
            ledger,
            read_loyalty(spark, data_dir, warehouse_dir, run_year),
        )
    return _refresh_serial_features(
        warehouse, data_dir, warehouse_dir, YEARLY_TRAINING, releases
    )


def _refresh_serial_features(
    warehouse: Warehouse,
    data_dir: str,
    warehouse_dir: str | None,
    table_name: str,
    releases: Sequence[str],
) -> DataFrame:
    """Refresh serial features from the stored ledger and device history, falling back to the raw input files."""
    spark = warehouse.spark
    history = get_warehouse_table(spark, data_dir, warehouse_dir, DEVICE_HISTORY)
    updates = get_update_events(
        history.read() if history.exists() else read_status_log(spark, data_dir),
        releases,
    )
    refresh_serial_features(
        warehouse,
        read_corrected_ledger(spark, data_dir, warehouse_dir),
        updates,
        table_name,
    )
    return warehouse.table(table_name).read().select(*SNAPSHOT_KEY, *SERIAL_FEATURES)
