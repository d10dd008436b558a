"""Tests that streaming output is independent of batch boundaries, arrival order and restarts."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import generate_edge_case_tables
from tests.building import (
    append_source_file,
    numbered,
    make_order_tables,
    make_tool_row,
    write_tables,
)
from tests.comparing import assert_matches_sql
from tests.measuring import measure_rows_written
from toolcast.plans.ledger import LEDGER
from toolcast.plans.orders.load import order_ledger_reload, serial_guess_update
from toolcast.sources.tables import Table
from toolcast.streaming import devices, ledger, orders, sinks, sql
from toolcast.streaming.feeds import WithdrawnRowsError

# Maps each job to its reference SQL query and streaming source tables.
JOBS = {
    orders.stream_order_line_load: (sql.LOADED_ORDER_LINES, ["order_lines"]),
    orders.stream_order_totals: (sql.ORDER_TOTALS, ["order_headers", "order_lines"]),
    orders.stream_first_purchase_year: (sql.FIRST_PURCHASES, ["purchase_export"]),
    devices.stream_device_release_state: (
        sql.DEVICE_RELEASE_STATE,
        ["device_status_log"],
    ),
    devices.stream_serial_corrections: (sql.SERIAL_CORRECTIONS, ["serial_guesses"]),
    ledger.stream_party_device_state: (sql.PARTY_DEVICE_STATE, [LEDGER]),
    ledger.stream_trailing_spend: (sql.TRAILING_SPEND, [LEDGER]),
    ledger.stream_shop_monthly_activity: (sql.SHOP_MONTHLY_ACTIVITY, [LEDGER]),
}
parametrize_jobs = pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)


@parametrize_jobs
def test_stream_reads_single_file_sources(spark, sample_dir, job):
    assert_matches_sql(job(spark, sample_dir), sample_dir, JOBS[job][0])


@parametrize_jobs
def test_stream_handles_empty_tables(spark, empty_dir, job):
    assert_matches_sql(job(spark, empty_dir), empty_dir, JOBS[job][0])


@parametrize_jobs
def test_new_files_and_replayed_batch_are_applied_exactly_once(
    spark, tmp_path, warehouse, monkeypatch, job
):
    reference_sql, streaming_sources = JOBS[job]
    data_dir = tmp_path / "data"
    tables = generate_edge_case_tables(seed=2)
    monkeypatch.setattr("toolcast.sources.tables.MAX_FOLDERS", 2)
    for name, rows in tables.items():
        append_source_file(
            data_dir, name, rows[0::4] if name in streaming_sources else rows
        )
    assert_matches_sql(
        job(spark, str(data_dir), warehouse.root), str(data_dir), reference_sql
    )

    for offset in (1, 2, 3):
        for name in streaming_sources:
            append_source_file(data_dir, name, tables[name][offset::4])
    original_append = Table.append

    def append_then_fail(*args, **kwargs):
        original_append(*args, **kwargs)
        raise InterruptedError

    # Worst-case failure: the batch is written to the table but not yet committed to the checkpoint.
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "append", append_then_fail)
        job(spark, str(data_dir), warehouse.root)
    assert_matches_sql(
        job(spark, str(data_dir), warehouse.root), str(data_dir), reference_sql
    )


def test_single_file_is_split_into_batches_and_read_once(spark, small_dir, warehouse):
    for _ in range(2):
        state_df = devices.stream_device_release_state(spark, small_dir, warehouse.root)
        assert warehouse.table("device_release_state").notes() == {"batch": 2}
    assert_matches_sql(state_df, small_dir, sql.DEVICE_RELEASE_STATE)
    assert warehouse.table("device_release_state").read().count() == state_df.count()
    assert all(
        spark.conf.get(conf_key, None) is None
        for conf_key in sinks.STATE_STORE_DEFAULTS
    )


def test_redelivered_file_appends_new_rows_and_fails_on_missing_rows(
    spark, tmp_path, warehouse
):
    events = generate_edge_case_tables(seed=3)["purchase_export"]
    for rows in (events[:20], events, events):
        data_dir = write_tables(tmp_path / "data", purchase_export=rows)
        first_purchases_df = orders.stream_first_purchase_year(
            spark, data_dir, warehouse.root
        )
        assert_matches_sql(first_purchases_df, data_dir, sql.FIRST_PURCHASES)
        assert warehouse.table("purchase_export_feed").read().count() == len(rows)
    write_tables(tmp_path / "data", purchase_export=events[1:])
    with pytest.raises(WithdrawnRowsError):
        orders.stream_first_purchase_year(spark, data_dir, warehouse.root)


def test_static_tables_are_materialised_once_per_nonempty_run(
    spark, small_dir, warehouse, monkeypatch
):
    labels = []
    original_materialise = orders.materialise
    monkeypatch.setattr(
        orders,
        "materialise",
        lambda *args: labels.append(args[1]) or original_materialise(*args),
    )
    for _ in range(2):
        orders.stream_order_line_load(spark, small_dir, warehouse.root)
        assert (labels.count("static-side"), labels.count("new-lines")) == (3, 3)


def test_interleaved_reloads_and_stream_runs_converge_on_best_serials(
    spark, tmp_path, warehouse
):
    history = numbered(
        *(make_tool_row(1, "2020-01-01", serialnumber_adj=serial) for serial in "AB")
    )
    guesses = [
        {"idx": 1, "serialnumber_guess": "M"},
        {"idx": 4, "serialnumber_guess": "X"},
    ]
    data_dir = str(tmp_path / "data")
    ledger_table = warehouse.table(LEDGER)
    for order_dates in (["2023-05-20"], ["2023-05-20", "2023-06-02"]):
        write_tables(
            tmp_path / "data",
            order_ledger=history,
            serial_guesses=guesses,
            **make_order_tables(*order_dates),
        )
        order_ledger_reload(spark, data_dir, warehouse.root)
        devices.stream_serial_corrections(spark, data_dir, warehouse.root)
    serials = dict(ledger_table.read().select("idx", "serialnumber_fuzzy").collect())
    assert serials == {1: "M", 2: "B", 3: "ABC123456789", 4: "X"}
    assert warehouse.table(devices.SERIAL_ORPHANS).read().isEmpty()

    write_tables(tmp_path / "data", order_ledger=history, serial_guesses=guesses * 2)
    assert (
        measure_rows_written(
            ledger_table,
            lambda: devices.stream_serial_corrections(spark, data_dir, warehouse.root),
        )
        == 0
    )
    assert (
        measure_rows_written(
            ledger_table, lambda: serial_guess_update(spark, data_dir, warehouse.root)
        )
        == 0
    )


def test_empty_source_dir_produces_empty_table(spark, tmp_path):
    (tmp_path / "purchase_export.parquet").mkdir()
    assert orders.stream_first_purchase_year(spark, str(tmp_path)).isEmpty()


def test_best_guesses_update_ledger_and_orphans_are_quarantined(
    spark, tmp_path, warehouse
):
    def apply_corrections(*guesses):
        append_source_file(
            tmp_path,
            "serial_guesses",
            [{"idx": idx, "serialnumber_guess": guess} for idx, guess in guesses],
        )
        devices.stream_serial_corrections(spark, str(tmp_path), warehouse.root)
        return dict(
            warehouse.table(LEDGER).read().select("idx", "serialnumber_fuzzy").collect()
        )

    append_source_file(
        tmp_path,
        LEDGER,
        numbered(
            *(
                make_tool_row(1, "2020-01-01", serialnumber_adj=serial)
                for serial in ("A", "B", None)
            )
        ),
    )
    assert apply_corrections((1, "M"), (2, None), (9, "X")) == {1: "M", 2: "B", 3: None}
    assert apply_corrections((1, "C"), (3, "D")) == {1: "M", 2: "B", 3: "D"}
    assert warehouse.table(devices.SERIAL_ORPHANS).read().collect() == [(9, "X", 1)]
