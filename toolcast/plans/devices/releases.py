"""Jobs based on the status log, which records device software updates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from toolcast.functions.common import safe_divide
from toolcast.functions.dates import parse_date_prefix, truncate_to_month
from toolcast.functions.devices import (
    KNOWN_RELEASES,
    is_plausible_update,
    is_regular_release,
    release_code,
    release_name,
)
from toolcast.functions.serials import decode_device_serial
from toolcast.operators.extremes import get_latest_per_key, get_latest_with_ties
from toolcast.operators.joins import lookup
from toolcast.plans.ledger import (
    LEDGER_ORDER,
    filter_device_sales,
    read_ledger,
    with_best_serial,
)
from toolcast.sources.inputs import read_input
from toolcast.sources.tables import Warehouse

DEVICE_HISTORY = "device_history"
RELEASE_KEY = ("deviceid", "release_code")

HISTORY_COLUMNS = (
    *(
        "deviceid",
        "platformtype",
        "dealerid",
        "bpnumber",
        "recordcreateddate",
        "market",
        "firsttimeactivateddate",
    ),
    *(
        "subscribedstatus",
        "release_code",
        "bundledid",
        "bundleupdatedate",
        "bundleupdatedby",
        "licenserecordid",
    ),
    *("lastupgradefree", "serialnumber_orig"),
)
_HISTORY_KEY = (
    *RELEASE_KEY,
    "bundleupdatedate",
    "market",
    "firsttimeactivateddate",
    "licenserecordid",
)


def decode_status_log(status_log: DataFrame) -> DataFrame:
    """Add `release_code`, `update_date` and the device's `serialnumber` to status records.

    The input `serialnumber` is only the number on the device casing and is renamed to `serialnumber_orig`.
    """
    return status_log.withColumnRenamed(
        "serialnumber", "serialnumber_orig"
    ).withColumns(
        {
            "release_code": release_code("bundlenumber"),
            "update_date": parse_date_prefix("bundleupdatedate"),
            "serialnumber": decode_device_serial("deviceid"),
        }
    )


def read_status_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and decode the input status log."""
    return decode_status_log(read_input(spark, data_dir, "device_status_log"))


def device_history(records: DataFrame) -> DataFrame:
    """Return the latest update per device and release, merging records with the same licence and timestamp."""
    agg_exprs = {
        name: F.max(name) for name in HISTORY_COLUMNS if name not in _HISTORY_KEY
    }
    agg_exprs["subscribedstatus"] = F.min("subscribedstatus")
    updates = records.groupBy(*_HISTORY_KEY).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    latest_updates = get_latest_with_ties(updates, RELEASE_KEY, "bundleupdatedate")
    return latest_updates.select(
        *HISTORY_COLUMNS, decode_device_serial("deviceid").alias("serialnumber")
    )


def get_update_events(
    records: DataFrame, releases: Sequence[str] = KNOWN_RELEASES
) -> DataFrame:
    """Return installations of `releases` with plausible dates, from the decoded log or the device history.

    Only the latest record per device and release is used. If its date is implausible, the
    device has no update event for that release.
    """
    release_records = records.filter(F.col("release_code").isin(*releases))
    latest_updates = release_records.groupBy(*RELEASE_KEY).agg(
        parse_date_prefix(F.max("bundleupdatedate")).alias("update_date")
    )
    events = latest_updates.filter(
        is_plausible_update("release_code", "update_date")
    ).select(
        decode_device_serial("deviceid").alias("serialnumber"),
        release_name("release_code").alias("release_name"),
        "update_date",
    )
    return events.dropna(subset=["serialnumber"]).distinct()


def get_first_installations(records: DataFrame) -> DataFrame:
    """Return the earliest plausible `update_date` for each serial and regular release."""
    valid_records = records.filter(
        is_regular_release("release_code")
        & is_plausible_update("release_code", "update_date")
    )
    installations = valid_records.dropna(subset=["serialnumber"]).groupBy(
        "serialnumber", "release_code"
    )
    first_installations = installations.agg(F.min("update_date").alias("update_date"))
    return first_installations.withColumn("release_name", release_name("release_code"))


def device_release_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the device history table with the latest update per device and release."""
    table = Warehouse(spark, warehouse_dir).table(DEVICE_HISTORY)
    table.replace(device_history(read_status_log(spark, data_dir)))
    return table.read()


def device_update_events(
    spark: SparkSession, data_dir: str, releases: Sequence[str] = KNOWN_RELEASES
) -> DataFrame:
    """Return the software updates counted in features: updates to `releases` with plausible dates."""
    return get_update_events(read_status_log(spark, data_dir), releases).withColumn(
        "update_year", F.year("update_date")
    )


def release_adoption_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and cumulative adoption per release, based on each device's first installation."""
    adoptions = get_first_installations(read_status_log(spark, data_dir))
    monthly_counts = adoptions.groupBy(
        "release_code", truncate_to_month("update_date").alias("adoption_month")
    ).agg(F.count("*").alias("new_devices"))
    release_window = Window.partitionBy("release_code")
    running_total = F.sum("new_devices").over(release_window.orderBy("adoption_month"))
    return monthly_counts.withColumns(
        {
            "total_devices": running_total,
            "share": safe_divide(
                running_total, F.sum("new_devices").over(release_window)
            ),
        }
    )


def lapsed_software_devices(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count how many releases behind each customer's current device is, to identify software sales leads."""
    sales = filter_device_sales(read_ledger(spark, data_dir, warehouse_dir))
    current_devices = get_latest_per_key(
        sales, ["partyid"], LEDGER_ORDER, ["base_model", "serialnumber_adj"]
    )
    current_devices = with_best_serial(
        current_devices, read_input(spark, data_dir, "serial_guesses")
    )

    records = read_status_log(spark, data_dir).filter(
        is_regular_release("release_code")
    )
    latest_installed = records.groupBy("serialnumber").agg(
        F.max("release_code").alias("latest_release")
    )
    # The array stays small: two-digit years and two seasons allow at most 200 regular releases.
    releases_desc = records.agg(
        F.sort_array(F.collect_set("release_code"), asc=False)
    ).scalar()

    devices = lookup(
        current_devices.withColumnRenamed("serialnumber_fuzzy", "serialnumber"),
        latest_installed,
        ["serialnumber"],
    )
    releases_behind = (
        F.array_position(releases_desc, F.col("latest_release")) - 1
    ).cast("int")
    return devices.select(
        "partyid",
        "base_model",
        "serialnumber",
        "latest_release",
        releases_behind.alias("releases_behind"),
    )
