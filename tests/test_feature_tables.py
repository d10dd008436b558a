"""Tests for snapshots and the incremental monthly updates of the stored feature tables."""

from __future__ import annotations

import re
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.building import device, make_dataframe, make_ledger, make_tool_row
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.measuring import measure_max_scan_rows, measure_rows_written
from toolcast.operators import slices
from toolcast.operators.joins import DuplicateKeyError
from toolcast.periods import Calendar
from toolcast.plans.features import sql
from toolcast.plans.features.labels import update_matured_labels
from toolcast.plans.features.monthly import (
    InconsistentTablesError,
    MonthlyTables,
    monthly_features_append,
)
from toolcast.plans.features.serials import refresh_serial_features
from toolcast.plans.features.snapshots import SNAPSHOT_COLUMNS, build_monthly_snapshots
from toolcast.plans.features.training import (
    SERIAL_FEATURES,
    TrainingReport,
    merge_features,
)
from toolcast.plans.features.yearly import (
    YEARLY_SPEND,
    YEARLY_TECHNICIANS,
    YEARLY_TRAINING,
    yearly_features_create,
)
from toolcast.plans.ledger import LEDGER, read_ledger
from toolcast.plans.quality.drift import feature_tables_sql_report
from toolcast.session import session_defaults
from toolcast.sources.tables import Warehouse

DECEMBER = date(2022, 12, 10)
JANUARY = date(2023, 1, 10)
EARLY_ROWS = (
    device(1, "2022-09-15", serialnumber_adj="AAB000000001"),
    device(2, "2022-10-15", shoppartyid=901),
    make_tool_row(1, "2021-11-20", "7", family="TS", major="OLD"),
    make_tool_row(1, "2022-10-20", "5"),
)
LATER_ROWS = (
    device(0, "2022-11-20"),
    device(1, "2022-12-24"),
    make_tool_row(2, "2022-12-20", "3", family="ES", major="NEW"),
)


@pytest.fixture
def loyalty(spark):
    return make_dataframe(spark, "shoppartyid bigint, loyalty int", [(900, 1)])


@pytest.fixture
def ledger(spark):
    return make_ledger(spark, *EARLY_ROWS, *LATER_ROWS)


@pytest.fixture
def tables(spark, warehouse, loyalty):
    """Create the monthly feature tables as of the December run."""
    monthly_tables = MonthlyTables(warehouse)
    monthly_tables.create(
        make_ledger(spark, *EARLY_ROWS), loyalty, Calendar.history(DECEMBER)
    )
    return monthly_tables


def read_feature_tables(tables):
    return [
        table.read().toArrow()
        for table in (tables.training, tables.spend, tables.technicians)
    ]


def assert_same_contents(tables, expected_tables):
    for actual, expected in zip(
        read_feature_tables(tables), expected_tables, strict=True
    ):
        assert_same_rows(actual, expected)


def test_purchases_at_snapshot_date_and_horizon_boundaries(spark):
    # Purchase time of a second device -> di_purchased, current model and the three labels on 1 January 2020.
    cases = {
        "2019-12-31 23:59:59": (2, "NEW", 0, 0, 0),
        "2020-01-01 00:00": (2, "SOLUS", 0, 0, 0),
        "2020-01-01 10:00": (2, "SOLUS", 0, 0, 0),
        "2020-01-02": (1, "SOLUS", 1, 1, 1),
        "2020-04-01 13:00": (1, "SOLUS", 1, 1, 1),
        "2020-04-02": (1, "SOLUS", 0, 1, 1),
        "2021-01-01 08:00": (1, "SOLUS", 0, 0, 1),
        "2021-01-02": (1, "SOLUS", 0, 0, 0),
    }
    first_purchases = (device(party, "2019-01-01") for party in range(len(cases)))
    second_purchases = (
        device(party, purchased_at, base_model="NEW")
        for party, purchased_at in enumerate(cases)
    )
    day = date(2020, 1, 1)
    snapshots = build_monthly_snapshots(
        make_ledger(spark, *first_purchases, *second_purchases),
        Calendar(day, day),
        ["base_model"],
    )
    actual = snapshots.orderBy("partyid").select(
        "di_purchased", "base_model", "label1", "label2", "label3"
    )
    assert actual.collect() == list(cases.values())


def test_january_append_preserves_older_rows_and_continues_index(
    tables, ledger, loyalty
):
    older_rows = tables.training.read().filter("date_predict < '2022-12-01'").toArrow()
    report = tables.append(ledger, loyalty, Calendar.reload(JANUARY))
    assert report == TrainingReport(rows=6, positives=1, negatives=5, without_loyalty=2)
    assert_same_rows(tables.training.read().filter("idx <= 3").toArrow(), older_rows)

    appended = tables.training.read().filter("idx > 3").orderBy("idx").collect()
    expected = [
        (month, party, int(party != 2)) for month in (12, 1) for party in range(3)
    ]
    assert [
        (row.date_predict.month, row.partyid, row.loyalty) for row in appended
    ] == expected
    assert dict(tables.training.read().dtypes).items() >= SERIAL_FEATURES.items()
    assert all(row[name] is None for row in appended for name in SERIAL_FEATURES)
    tables.validate()


def test_append_adds_spend_columns_and_is_idempotent(tables, ledger, loyalty):
    tables.append(ledger, loyalty, Calendar.reload(JANUARY))
    spend_df = tables.spend.read().drop("partyid", "date_predict")
    assert spend_df.columns == ["idx", "ES_NEW_0", "HT_WR_0", "TS_OLD_3"]
    assert sorted(spend_df.collect()) == [
        (1, 0, 0, 7),
        (2, 0, 5, 7),
        (5, 0, 5, 0),
        (8, 0, 5, 0),
        (9, Decimal(3), 0, 0),
    ]

    after_first_append = read_feature_tables(tables)
    tables.append(ledger, loyalty, Calendar.reload(JANUARY))
    assert_same_contents(tables, after_first_append)


def test_interrupted_append_leaves_no_stale_rows_and_completes_on_restart(
    spark, tmp_path, warehouse, tables, ledger, loyalty, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    monkeypatch.setattr(tables, "write_spend", interrupt)
    with pytest.raises(InterruptedError):
        tables.append(ledger, loyalty, Calendar.reload(JANUARY))
    restarted = MonthlyTables(warehouse)
    restarted.validate()
    restarted.append(ledger, loyalty, Calendar.reload(JANUARY))

    baseline = MonthlyTables(Warehouse(spark, str(tmp_path / "undisturbed")))
    baseline.create(
        make_ledger(spark, *EARLY_ROWS), loyalty, Calendar.history(DECEMBER)
    )
    baseline.append(ledger, loyalty, Calendar.reload(JANUARY))
    assert_same_contents(restarted, read_feature_tables(baseline))
    assert sorted(restarted.summary().collect())[-1] == (
        date(2023, 1, 1),
        3,
        7,
        9,
        2,
        3,
    )


def test_interrupted_create_leaves_existing_tables_unchanged(
    tables, ledger, loyalty, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    before = read_feature_tables(tables)
    monkeypatch.setattr(tables.technicians, "stage", interrupt)
    with pytest.raises(InterruptedError):
        tables.create(ledger, loyalty, Calendar.history(JANUARY))
    assert_same_contents(tables, before)


def test_spend_and_technician_appends_scan_only_lookback_window(
    spark, warehouse, tables
):
    warehouse.table(LEDGER).replace(
        make_ledger(
            spark,
            *EARLY_ROWS,
            *[make_tool_row(1, "2021-10-31"), make_tool_row(1, "2022-12-01")] * 50,
        )
    )
    ledger_df = warehouse.table(LEDGER).read()
    calendar = Calendar.reload(DECEMBER)
    assert measure_max_scan_rows(
        spark, "completedate", lambda: tables.write_spend(ledger_df, calendar)
    ) <= len(EARLY_ROWS)
    assert measure_max_scan_rows(
        spark, "completedate", lambda: tables.write_technicians(ledger_df, calendar)
    ) == len(EARLY_ROWS)


def test_full_history_build_with_many_range_buckets_shuffles_panel_once(
    spark, awkward_dir, warehouse, loyalty, tiny_slices, monkeypatch
):
    tables, plans = MonthlyTables(warehouse), []
    original_stage = tables.training.stage

    def capture_plan(df, **options):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_stage(df, **options)

    monkeypatch.setattr(tables.training, "stage", capture_plan)
    monkeypatch.setattr(slices, "SLICES_PER_TASK", 64)
    with session_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        tables.create_training(
            read_ledger(spark, awkward_dir),
            loyalty,
            Calendar.history(date(2023, 6, 15)),
        )
    assert_matches_sql(
        tables.training.read().select(*SNAPSHOT_COLUMNS),
        awkward_dir,
        sql.MONTHLY_SNAPSHOTS,
    )
    downstream_plan, _, upstream_plan = plans[0].partition("Generate explode")
    assert re.findall(r"Exchange hashpartitioning\((\w+)", downstream_plan) == []
    assert re.findall(
        r"\bExchange (\w+)", plans[0].rpartition("Generate explode")[0]
    ) == ["shufflepartitionidpassthrough"]
    assert "_position" in upstream_plan


def test_sql_views_reflect_appended_data(spark, warehouse, tables, ledger, loyalty):
    warehouse.register_views()
    tables.append(ledger, loyalty, Calendar.reload(JANUARY))
    view_names = ("monthly_training", "monthly_product_lines", "monthly_technicians")
    assert_same_contents(tables, [spark.table(name).toArrow() for name in view_names])

    custom_report = feature_tables_sql_report(
        spark, warehouse.root, sql="SELECT sum(ES_NEW_0) FROM monthly_product_lines"
    )
    assert custom_report.collect() == [(3,)]
    report = feature_tables_sql_report(
        spark, warehouse.root, run_date=date(2024, 6, 15)
    )
    stats = {row[:2]: row[2:] for row in report.collect()}
    assert len(stats) == 2 * 9
    assert stats["HT_WR_0", 2022] == pytest.approx((6, 2, 10 / 6, 4.5 / 5))
    assert stats["ES_NEW_0", 2022] == (6, 0, 0, 0.5)
    assert stats["ES_NEW_0", 2023] == (3, 1, 1, None)


def test_append_drops_serial_rows_with_reused_ids_and_refresh_writes_only_changes(
    spark, warehouse, tables, ledger, loyalty
):
    def refresh():
        updates = make_dataframe(
            spark, "serialnumber string, release_name string, update_date date", []
        )
        refresh_serial_features(
            warehouse,
            ledger.withColumn("serialnumber_fuzzy", F.col("serialnumber_adj")),
            updates,
        )

    assert [measure_rows_written(tables.serials, refresh) for _ in range(2)] == [5, 0]
    stale_df = tables.serials.read()
    tables.append(ledger, loyalty, Calendar.reload(JANUARY))
    assert tables.serials.read().count() == 3
    assert measure_rows_written(tables.serials, refresh) == 6
    assert_same_rows(
        tables.serials.read().toArrow(),
        tables.training.read().select(*stale_df.columns).toArrow(),
    )
    tables.serials.replace(stale_df)
    with pytest.raises(InconsistentTablesError, match="serials has a row without"):
        tables.validate()


def test_initial_append_starts_index_at_one(spark, small_dir):
    appended = monthly_features_append(spark, small_dir)
    expected = f"""
        SELECT partyid, date_predict, row_number() OVER (ORDER BY idx) AS idx, {", ".join(appended.columns[3:])}
        FROM ({sql.MONTHLY_SNAPSHOTS}) WHERE date_predict >= DATE '2023-05-01'"""
    assert_matches_sql(appended, small_dir, expected)


def test_validation_detects_index_gaps_duplicates_and_orphan_rows(tables):
    training = tables.training.read()
    invalid_cases = {
        "numbered from": training.filter("idx != 3"),
        "without a training row": training.filter("idx < 5"),
        "more than once": training.withColumn("idx", F.greatest("idx", F.lit(2))),
    }
    for message, invalid_df in invalid_cases.items():
        tables.training.replace(invalid_df)
        with pytest.raises((InconsistentTablesError, DuplicateKeyError), match=message):
            tables.validate()

    tables.training.replace(invalid_cases["numbered from"])
    with pytest.raises(InconsistentTablesError, match="numbered from 4 to 5"):
        tables.validate(since=date(2022, 12, 1))


def test_labels_mature_only_after_horizon_ends(tables, ledger):
    run_date = date(2023, 2, 1)
    assert update_matured_labels(tables.training, ledger, run_date).collect() == [
        (1, date(2022, 10, 1), 1, 0, 0)
    ]
    labels = (
        tables.training.read()
        .orderBy("idx")
        .select("label1", "label2", "label3")
        .collect()
    )
    assert labels == [(1, 0, 0), *[(0, 0, 0)] * 4]

    folders = tables.training.folders()
    assert update_matured_labels(tables.training, ledger, run_date).isEmpty()
    assert tables.training.folders() == folders


def test_serial_features_are_merged_and_cleared_when_serial_becomes_null(
    spark, warehouse, tables, ledger
):
    def refresh(serial):
        updates = [
            ("AAB000000001", "2022.2", date(2022, 10, 1)),
            ("AAB000000001", "2022.4", date(2022, 11, 21)),
        ]
        updates = make_dataframe(
            spark, "serialnumber string, release_name string, update_date date", updates
        )
        no_update_count = refresh_serial_features(
            warehouse, ledger.withColumn("serialnumber_fuzzy", serial), updates
        )
        stored_df = (
            tables.training.read()
            .filter("partyid = 1")
            .orderBy("idx")
            .select(*SERIAL_FEATURES)
        )
        return no_update_count, [row[1:] for row in stored_df.collect()]

    assert refresh(F.col("serialnumber_adj")) == (
        1,
        [(None, None, None, 1), (1, 31, 31, 1), (2, 10, 61, 1)],
    )
    assert refresh(F.lit(None).cast("string")) == (0, [(None, None, None, 0)] * 3)

    before = read_feature_tables(tables)
    duplicates_df = make_dataframe(
        spark,
        "partyid bigint, date_predict date, has_serial int",
        [(1, date(2022, 10, 1), 1)] * 2,
    )
    with pytest.raises(DuplicateKeyError):
        merge_features(tables.training, duplicates_df)
    assert_same_contents(tables, before)


def test_yearly_build_stores_three_tables_and_one_country_per_franchise(
    spark, awkward_dir, warehouse
):
    yearly_features_create(spark, awkward_dir, warehouse.root)
    training = warehouse.table(YEARLY_TRAINING).read()
    expected = f"""
        SELECT idx, (SELECT min(country) FROM order_ledger l WHERE l.bpn = e.bpn) AS country,
            coalesce(loyalty, 0) AS loyalty
        FROM ({sql.YEARLY_EXAMPLES}) e LEFT JOIN ({sql.SHOP_LOYALTY}) USING (shoppartyid)"""
    assert_matches_sql(
        training.select("idx", "country", "loyalty"), awkward_dir, expected
    )
    assert dict(training.dtypes).items() >= SERIAL_FEATURES.items()
    assert not any(
        warehouse.table(name).read().isEmpty()
        for name in (YEARLY_SPEND, YEARLY_TECHNICIANS)
    )
