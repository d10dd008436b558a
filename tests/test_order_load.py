"""Tests for rebuilding, reloading and updating the stored order ledger."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.building import (
    make_arrow_table,
    numbered,
    make_order_tables,
    make_tool_row,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.measuring import measure_max_scan_rows, measure_rows_written
from toolcast.plans.features.candidates import device_purchase_sequence
from toolcast.plans.ledger import LEDGER, read_ledger
from toolcast.plans.orders import sql
from toolcast.plans.orders.lines import OrderSources, flatten_order_lines
from toolcast.plans.orders.load import (
    order_ledger_rebuild,
    order_ledger_reload,
    serial_guess_update,
)
from toolcast.sources.inputs import SchemaMismatchError


def read_ledger_dates(warehouse):
    return {
        row.idx: str(row.completedate.date())
        for row in warehouse.table(LEDGER).read().collect()
    }


def test_rebuild_has_all_columns_and_contiguous_ids(spark, data_dir):
    rebuilt_df = order_ledger_rebuild(spark, data_dir)
    assert len(rebuilt_df.columns) == 31
    assert_matches_sql(rebuilt_df.drop("idx"), data_dir, sql.REBUILT_LEDGER_WITHOUT_IDS)
    first_id = 1 + max(
        row.idx for row in read_ledger(spark, data_dir).select("idx").collect()
    )
    assert sorted(row.idx for row in rebuilt_df.select("idx").collect()) == list(
        range(first_id, first_id + rebuilt_df.count())
    )


def test_rebuild_ignores_stale_guesses_and_is_visible_to_reports(
    spark, tmp_path, warehouse
):
    existing_tables = {
        "order_ledger": numbered(make_tool_row(1, "2015-01-01")),
        "serial_guesses": [{"idx": 1, "serialnumber_guess": "OLD"}],
    }
    data_dir = write_tables(
        tmp_path / "data", **existing_tables, **make_order_tables("2023-05-20")
    )
    order_ledger_rebuild(spark, data_dir, warehouse.root)
    assert serial_guess_update(spark, data_dir, warehouse.root).collect() == [
        (2, "ABC123456789", "ABC123456789")
    ]
    assert device_purchase_sequence(spark, data_dir, warehouse.root).select(
        "idx"
    ).collect() == [(2,)]


def test_reload_of_stored_ledger_scans_only_reload_window(spark, tmp_path, warehouse):
    history = numbered(*[make_tool_row(1, "2023-04-30")] * 50)
    data_dir = write_tables(
        tmp_path / "data",
        order_ledger=history,
        **make_order_tables("2023-05-20", "2023-06-01"),
    )
    order_ledger_reload(spark, data_dir, warehouse.root)
    serial_guess_update(spark, data_dir, warehouse.root)
    assert (
        measure_max_scan_rows(
            spark, "idx", lambda: order_ledger_reload(spark, data_dir, warehouse.root)
        )
        == 2
    )


def test_january_reload_replaces_december(spark, tmp_path, warehouse):
    history = numbered(
        make_tool_row(1, "2022-11-30 23:59:59.999999"), make_tool_row(1, "2022-12-01")
    )
    data_dir = write_tables(
        tmp_path / "data",
        order_ledger=history,
        **make_order_tables("2022-11-15", "2023-01-03"),
    )
    order_ledger_reload(spark, data_dir, warehouse.root, date(2023, 1, 10))
    assert read_ledger_dates(warehouse) == {1: "2022-11-30", 3: "2023-01-03"}

    loaded = read_ledger(spark, data_dir, warehouse.root).filter("idx = 3").first()
    assert (loaded.serialnumber_adj, loaded.country, loaded.major, loaded.partyid) == (
        "ABC123456789",
        "U.K.",
        "PF",
        5,
    )
    assert (loaded.age, loaded.shop_type, loaded.time_gap, loaded.loaddate) == (
        33,
        "Body",
        12,
        date(2023, 1, 10),
    )


def test_ids_are_stable_and_never_reused(spark, tmp_path, warehouse):
    def run_reload(batch_name, *order_dates):
        data_dir = write_tables(
            tmp_path / batch_name,
            order_ledger=numbered(make_tool_row(1, "2020-01-01")),
            **make_order_tables(*order_dates),
        )
        order_ledger_reload(spark, data_dir, warehouse.root)
        return read_ledger_dates(warehouse)

    assert run_reload("first", "2023-05-20") == {1: "2020-01-01", 2: "2023-05-20"}
    assert run_reload("late order", "2023-05-02", "2023-05-20") == {
        1: "2020-01-01",
        2: "2023-05-20",
        3: "2023-05-02",
    }
    assert run_reload("all cancelled") == {1: "2020-01-01"}
    assert run_reload("new order", "2023-06-01") == {1: "2020-01-01", 4: "2023-06-01"}


def test_reload_and_serial_update_are_idempotent(spark, awkward_dir, warehouse):
    ledger = warehouse.table(LEDGER)
    order_ledger_reload(spark, awkward_dir, warehouse.root)
    reloaded = ledger.read().drop("serialnumber_fuzzy").toArrow()
    serial_guess_update(spark, awkward_dir, warehouse.root)
    updated = ledger.read().toArrow()
    assert_same_rows(updated.drop_columns("serialnumber_fuzzy"), reloaded)
    for job in (order_ledger_reload, serial_guess_update):
        job(spark, awkward_dir, warehouse.root)
        assert_same_rows(ledger.read().toArrow(), updated)


def test_serial_update_rewrites_only_changed_partitions(spark, tmp_path, warehouse):
    history = numbered(
        *(
            make_tool_row(1, day, serialnumber_adj="OWN")
            for day in ("2015-03-09", "2020-01-31", "2023-02-01")
        )
    )
    ledger = warehouse.table(LEDGER)

    def run_update(batch_name, guesses):
        rows = [
            {"idx": idx, "serialnumber_guess": guess} for idx, guess in guesses.items()
        ]
        data_dir = write_tables(
            tmp_path / batch_name, order_ledger=history, serial_guesses=rows
        )
        rows_written = measure_rows_written(
            ledger, lambda: serial_guess_update(spark, data_dir, warehouse.root)
        )
        return [
            row.serialnumber_fuzzy for row in ledger.read().orderBy("idx").collect()
        ], rows_written

    assert run_update("first", {2: "A"}) == (["OWN", "A", "OWN"], 3)
    assert run_update("same", {2: "A"}) == (["OWN", "A", "OWN"], 0)
    assert run_update("recent", {2: "A", 3: "B"}) == (["OWN", "A", "B"], 1)
    assert run_update("withdrawn", {3: "B"}) == (["OWN", "OWN", "B"], 1)
    assert run_update("oldest", {1: "C", 3: "B"}) == (["C", "OWN", "B"], 1)


def test_source_schema_drift_preserves_stored_rows(spark, tmp_path, warehouse):
    data_dir = write_tables(
        tmp_path / "data",
        order_ledger=numbered(make_tool_row(1, "2023-05-05")),
        **make_order_tables("2023-05-20"),
    )
    pq.write_table(
        make_arrow_table("orderdetailid string", []),
        f"{data_dir}/order_line_types.parquet",
    )
    with pytest.raises(SchemaMismatchError):
        order_ledger_reload(spark, data_dir, warehouse.root)
    assert read_ledger_dates(warehouse) == {1: "2023-05-05"}


def test_strict_names_excludes_cash_account(spark, tmp_path):
    sources = OrderSources.read(
        spark,
        write_tables(tmp_path, **make_order_tables("2023-05-20", name="Cash sale")),
    )
    assert (
        flatten_order_lines(sources).count(),
        flatten_order_lines(sources, strict_names=True).count(),
    ) == (1, 0)
