"""Integration tests for jobs that run sequentially against a shared warehouse."""

from __future__ import annotations

import inspect
from datetime import date

from pyspark.sql import functions as F

from tests.building import device, numbered, make_tool_row, write_tables
from tests.comparing import assert_matches_sql
from toolcast.cli import find_jobs
from toolcast.functions.devices import KNOWN_RELEASES
from toolcast.plans.devices.opportunities import opportunity_refresh
from toolcast.plans.devices.releases import device_release_refresh, device_update_events
from toolcast.plans.features import sql
from toolcast.plans.features.loyalty import shop_loyalty_refresh
from toolcast.plans.features.monthly import (
    MonthlyTables,
    monthly_features_append,
    product_line_matrix,
    shop_technician_matrix,
)
from toolcast.plans.features.serials import serial_features_refresh
from toolcast.plans.features.snapshots import SNAPSHOT_KEY
from toolcast.plans.orders.load import serial_guess_update

SERIAL = "AAB000000001"
OWNER_ROWS = numbered(
    device(1, "2023-03-10", serialnumber_adj=SERIAL), make_tool_row(1, "2022-05-05")
)
UPDATE_ROW = {
    "recordid": 1,
    "deviceid": SERIAL.encode().hex(),
    "bundlenumber": "23.2",
    "bundleupdatedate": "2023-04-20",
}


def test_serial_refresh_preserves_matrices_and_stores_correct_loyalty(
    spark, small_dir, warehouse
):
    product_line_matrix(spark, small_dir, warehouse.root)
    shop_technician_matrix(spark, small_dir, warehouse.root)
    serial_features_refresh(spark, small_dir, warehouse.root)
    tables = MonthlyTables(warehouse)
    assert_matches_sql(
        tables.spend.read_cells(),
        small_dir,
        f"SELECT * EXCLUDE width FROM ({sql.MONTHLY_SPEND_CELLS})",
    )
    assert_matches_sql(
        tables.technicians.read(), small_dir, sql.MONTHLY_TECHNICIAN_COUNTS
    )
    loyalty_query = (
        f"SELECT partyid, date_predict, loyalty FROM ({sql.SNAPSHOT_LOYALTY})"
    )
    assert_matches_sql(
        tables.training.read().select(*SNAPSHOT_KEY, "loyalty"),
        small_dir,
        loyalty_query,
    )
    tables.validate()


def test_append_continues_ids_from_standalone_matrix(spark, tmp_path, warehouse):
    data_dir = write_tables(tmp_path / "data", order_ledger=OWNER_ROWS)
    shop_technician_matrix(spark, data_dir, warehouse.root)
    monthly_features_append(spark, data_dir, warehouse.root)
    stored_df = (
        MonthlyTables(warehouse).technicians.read().select("idx", "date_predict")
    )
    assert sorted(stored_df.collect()) == [(1, date(2023, 5, 1)), (2, date(2023, 6, 1))]


def test_loyalty_uses_stored_opportunities_and_serials(spark, tmp_path, warehouse):
    opportunity = {
        "opportunityid": 1,
        "cartridgeelectronicserialnumber": "42" * 12,
        "upgradedate": date(2023, 1, 1),
    }
    guess = {"idx": 1, "serialnumber_guess": "B" * 12}
    earlier_dir = write_tables(
        tmp_path / "earlier",
        order_ledger=OWNER_ROWS,
        opportunities=[opportunity],
        serial_guesses=[guess],
    )
    opportunity_refresh(spark, earlier_dir, warehouse.root)
    serial_guess_update(spark, earlier_dir, warehouse.root)
    later_dir = write_tables(tmp_path / "later", order_ledger=OWNER_ROWS)
    assert shop_loyalty_refresh(spark, later_dir, warehouse.root).select(
        "shoppartyid", "loyalty"
    ).collect() == [(900, 1)]


def test_newer_releases_are_opt_in_for_log_and_stored_history(
    spark, tmp_path, warehouse
):
    data_dir = write_tables(
        tmp_path / "data", order_ledger=OWNER_ROWS, device_status_log=[UPDATE_ROW]
    )
    releases = (*KNOWN_RELEASES, "23.2")
    assert device_update_events(spark, data_dir).isEmpty()
    assert device_update_events(spark, data_dir, releases).count() == 1

    device_release_refresh(spark, data_dir, warehouse.root)
    no_log_dir = write_tables(tmp_path / "later", order_ledger=OWNER_ROWS)
    for options, expected in [({}, None), ({"releases": releases}, 1)]:
        features_df = serial_features_refresh(
            spark, no_log_dir, warehouse.root, **options
        )
        assert features_df.agg(F.max("update_count")).first()[0] == expected


def test_all_jobs_pass_warehouse_dir_when_reading_ledger():
    for name, job in find_jobs().items():
        source = inspect.getsource(job)
        assert source.count("_ledger(spark, data_dir") == source.count(
            "_ledger(spark, data_dir, warehouse_dir)"
        ), name
