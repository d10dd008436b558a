"""Tests that bound the shuffle volume of jobs on the large tables."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.building import device, make_dataframe, make_ledger, make_tool_row
from tests.comparing import assert_same_rows
from tests.measuring import measure_shuffle
from toolcast.models.stored_features import join_feature_tables
from toolcast.operators import tiles
from toolcast.periods import Calendar
from toolcast.plans.features import snapshots
from toolcast.plans.features.labels import update_matured_labels
from toolcast.plans.features.monthly import MonthlyTables
from toolcast.plans.features.serials import refresh_serial_features
from toolcast.plans.features.spend import (
    aggregate_daily_spend,
    aggregate_quarterly_spend,
)
from toolcast.plans.features.technicians import with_technicians
from toolcast.plans.ledger import LEDGER, store_best_serials
from toolcast.plans.quality.drift import feature_tables_sql_report

CALENDAR = Calendar(date(2020, 1, 1), date(2021, 12, 1))
NUM_OWNERS = 300
NUM_SNAPSHOTS = NUM_OWNERS * 24


@pytest.fixture(autouse=True)
def small_tiles(monkeypatch):
    monkeypatch.setattr(tiles, "TILE_ROWS", 1_200)


@pytest.fixture
def ledger(spark):
    """Build a skewed ledger in which all but ten owners belong to the same shop."""
    rows = []
    for party_id in range(NUM_OWNERS):
        shop_id = min(party_id, 10)
        rows.append(
            device(
                party_id,
                "2019-11-15",
                shoppartyid=shop_id,
                serialnumber_adj=f"AAB{party_id:09}",
            )
        )
        rows += [
            make_tool_row(party_id, day, str(party_id + 1), shoppartyid=shop_id)
            for day in ("2019-12-20", "2020-11-20")
        ]
    return make_ledger(spark, *rows)


@pytest.fixture
def loyalty(spark):
    return make_dataframe(spark, "shoppartyid bigint, loyalty int", [(10, 1)])


@pytest.fixture
def tables(warehouse, ledger, loyalty):
    monthly_tables = MonthlyTables(warehouse)
    monthly_tables.create(ledger, loyalty, CALENDAR)
    return monthly_tables


def test_serial_update_shuffles_full_ledger_rows_once(spark, warehouse, ledger):
    padding = F.concat(
        *(F.sha2(F.concat_ws(" ", "idx", F.lit(salt)), 512) for salt in range(16))
    )
    table = warehouse.table(LEDGER)
    table.replace(ledger.withColumn("guid", padding))
    guesses_df = make_dataframe(
        spark, "idx bigint, serialnumber_guess string", [(5, "A"), (5, "B"), (-1, "C")]
    )
    assert (
        measure_shuffle(spark, lambda: store_best_serials(table, guesses_df)).size
        < 1.5 * 3 * NUM_OWNERS * 16 * 128
    )
    changed_df = table.read().filter(
        "serialnumber_fuzzy IS DISTINCT FROM serialnumber_adj"
    )
    assert changed_df.select("idx", "serialnumber_fuzzy").collect() == [(5, "B")]
    assert table.read().count() == 3 * NUM_OWNERS


def test_feature_join_avoids_sort_and_label_update_shuffles_once(spark, tables, ledger):
    joined_df = join_feature_tables(tables)
    assert len(joined_df.collect()) == NUM_SNAPSHOTS
    assert "Sort" not in joined_df._jdf.queryExecution().executedPlan().toString()
    assert (
        measure_shuffle(
            spark, lambda: update_matured_labels(tables.training, ledger, CALENDAR.last)
        ).rows
        < 1.5 * NUM_SNAPSHOTS
    )


def test_report_joins_dense_features_as_whole_rows(spark, warehouse, tables):
    assert (
        measure_shuffle(
            spark, lambda: feature_tables_sql_report(spark, warehouse.root)
        ).rows
        < 5.5 * NUM_SNAPSHOTS
    )


def test_id_assignment_does_not_shuffle_snapshots(
    spark, warehouse, ledger, loyalty, tiny_slices, monkeypatch
):
    monkeypatch.setattr(snapshots, "BAND_ROWS", 60)
    tables = MonthlyTables(warehouse)
    assert (
        measure_shuffle(
            spark, lambda: tables.create_training(ledger, loyalty, CALENDAR)
        ).rows
        < 0.6 * NUM_SNAPSHOTS
    )
    training_df = tables.training.read().orderBy("date_predict", "partyid")
    assert [row.idx for row in training_df.collect()] == list(
        range(1, NUM_SNAPSHOTS + 1)
    )
    assert len(training_df.inputFiles()) >= 3 * 24


def test_validation_shuffles_each_table_once(spark, tables):
    assert measure_shuffle(spark, tables.validate).rows < 3.2 * NUM_SNAPSHOTS


def test_technician_write_shuffles_once_and_splits_skewed_shop(spark, tables, ledger):
    assert (
        measure_shuffle(spark, lambda: tables.write_technicians(ledger, CALENDAR)).rows
        < 1.6 * NUM_SNAPSHOTS
    )
    stored_df = tables.technicians.read()
    expected_df = with_technicians(tables.training.read(), ledger, CALENDAR).select(
        *stored_df.columns
    )
    assert_same_rows(stored_df.toArrow(), expected_df.toArrow())
    assert (
        stored_df.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
        < NUM_OWNERS / 2
    )


def test_serial_features_shuffle_training_rows_once(spark, warehouse, tables, ledger):
    update_row = ("AAB000000007", "2020.4", date(2020, 12, 31))
    updates_df = make_dataframe(
        spark,
        "serialnumber string, release_name string, update_date date",
        [update_row],
    )
    corrected_df = ledger.withColumn("serialnumber_fuzzy", F.col("serialnumber_adj"))
    assert (
        measure_shuffle(
            spark, lambda: refresh_serial_features(warehouse, corrected_df, updates_df)
        ).rows
        < 1.5 * NUM_SNAPSHOTS
    )
    assert tables.training.read().agg(
        F.sum("has_serial"), F.sum("update_count")
    ).first() == (NUM_SNAPSHOTS, 12)


def test_spend_rows_are_sorted_before_wide_projection(tables, ledger, monkeypatch):
    plans = []
    original_stage = tables.spend.table.stage

    def capture_plan(df, **kwargs):
        plans.append(df._jdf.queryExecution().optimizedPlan())
        return original_stage(df, **kwargs)

    monkeypatch.setattr(tables.spend.table, "stage", capture_plan)
    tables.write_spend(ledger, Calendar.reload(CALENDAR.last))
    assert plans[0].nodeName() == "Project"
    assert plans[0].outputOrdering().mkString().startswith("date_predict")


def test_spend_cells_are_never_shuffled(spark, tables, ledger):
    assert (
        measure_shuffle(spark, lambda: tables.write_spend(ledger, CALENDAR)).rows
        < 2 * NUM_SNAPSHOTS
    )
    expected_df = aggregate_quarterly_spend(
        aggregate_daily_spend(ledger, CALENDAR), CALENDAR, F.col("day")
    )
    assert_same_rows(
        tables.spend.read_cells().drop("idx").toArrow(), expected_df.toArrow()
    )
