"""End-to-end tests for the monthly run."""

from __future__ import annotations

import shutil
from datetime import date

import pytest

from tests.building import device, make_dataframe, make_ledger
from tests.comparing import assert_matches_sql
from toolcast.periods import Calendar
from toolcast.plans.features import sql
from toolcast.plans.features.loyalty import SHOP_LOYALTY
from toolcast.plans.features.monthly import MonthlyTables
from toolcast.plans.features.snapshots import SNAPSHOT_COLUMNS, SNAPSHOT_KEY
from toolcast.plans.features.training import SERIAL_FEATURES
from toolcast.plans.ledger import LEDGER
from toolcast.plans.monthly_run import MonthlyRun, monthly_run_all_jobs


def test_interrupted_run_resumes_and_builds_features_from_reloaded_ledger(
    spark, small_dir, warehouse, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(MonthlyTables, "write_technicians", interrupt)
        monthly_run_all_jobs(spark, small_dir, warehouse.root)
    report = monthly_run_all_jobs(spark, small_dir, warehouse.root).collect()
    assert {row.step for row in report if row.status == "ran"} == {
        "append_features",
        "refresh_serial_features",
    }
    assert all(row.row_count for row in report)
    assert (
        monthly_run_all_jobs(spark, small_dir, warehouse.root)
        .filter("status = 'ran'")
        .isEmpty()
    )

    reloaded_dir = str(tmp_path / "reloaded")
    warehouse.table(LEDGER).read().write.parquet(f"{reloaded_dir}/{LEDGER}.parquet")
    for name in ("serial_guesses", "opportunities", "device_status_log"):
        shutil.copyfile(f"{small_dir}/{name}.parquet", f"{reloaded_dir}/{name}.parquet")
    tables = MonthlyTables(warehouse)
    training = tables.training.read()
    assert_matches_sql(
        training.select(*SNAPSHOT_COLUMNS), reloaded_dir, sql.MONTHLY_SNAPSHOTS
    )
    assert_matches_sql(
        training.select(*SNAPSHOT_KEY, *SERIAL_FEATURES),
        reloaded_dir,
        sql.SERIAL_FEATURES,
    )
    loyalty_sql = f"SELECT partyid, date_predict, loyalty FROM ({sql.SNAPSHOT_LOYALTY})"
    assert_matches_sql(
        training.select(*SNAPSHOT_KEY, "loyalty"), reloaded_dir, loyalty_sql
    )
    assert_matches_sql(
        tables.spend.read_cells(),
        reloaded_dir,
        f"SELECT * EXCLUDE width FROM ({sql.MONTHLY_SPEND_CELLS})",
    )
    assert_matches_sql(
        tables.technicians.read(), reloaded_dir, sql.MONTHLY_TECHNICIAN_COUNTS
    )


def test_run_backfills_history_missing_from_standalone_append(
    spark, empty_dir, warehouse
):
    ledger = make_ledger(spark, device(1, "2022-12-15"))
    loyalty = make_dataframe(spark, "shoppartyid bigint, loyalty int", [])
    warehouse.table(LEDGER).replace(ledger)
    warehouse.table(SHOP_LOYALTY).replace(loyalty)
    MonthlyTables(warehouse).append(ledger, loyalty, Calendar.reload(date(2023, 6, 5)))
    MonthlyRun(warehouse, empty_dir, date(2023, 6, 5)).append_features()
    stored_df = MonthlyTables(warehouse).training.read().select("idx", "date_predict")
    assert sorted(stored_df.collect()) == [
        (month, date(2023, month, 1)) for month in range(1, 7)
    ]


def test_run_backfills_snapshots_for_missed_months(spark, empty_dir, warehouse):
    warehouse.table(LEDGER).replace(make_ledger(spark, device(1, "2022-12-15")))
    warehouse.table(SHOP_LOYALTY).replace(
        make_dataframe(spark, "shoppartyid bigint, loyalty int", [])
    )
    for run_date in (date(2023, 1, 5), date(2023, 6, 5)):
        MonthlyRun(warehouse, empty_dir, run_date).append_features()
    stored_df = MonthlyTables(warehouse).training.read().select("idx", "date_predict")
    assert sorted(stored_df.collect()) == [
        (month, date(2023, month, 1)) for month in range(1, 7)
    ]
