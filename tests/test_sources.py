"""Tests for warehouse tables, input schema validation and shared scratch storage."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.building import make_arrow_table, make_dataframe
from toolcast.sources.files import write_json_atomic, read_json
from toolcast.sources.inputs import SchemaMismatchError, validate_input_schemas
from toolcast.sources.schemas import SCHEMAS
from toolcast.sources.scratch import materialise, create_scratch_dir
from toolcast.sources.tables import MAX_FOLDERS, MergeSpec, RetainedMonths


@pytest.fixture
def table(spark, warehouse):
    numbers_table = warehouse.table("numbers")
    numbers_table.replace(spark.range(5))
    return numbers_table


def ids(table):
    return sorted(row.id for row in table.read().collect())


def test_reading_missing_table_raises(warehouse):
    assert not warehouse.table("nothing").exists()
    with pytest.raises(FileNotFoundError):
        warehouse.table("nothing").read()


def test_self_overwrite_preserves_existing_reader_snapshots(table):
    snapshot_df = table.read()
    old_folders = table.folders()
    table.replace(table.read().withColumn("id", F.col("id") * 10))
    assert ids(table) == [0, 10, 20, 30, 40]
    assert snapshot_df.agg(F.max("id")).first()[0] == 4
    assert table.unused_folders() == old_folders


def test_failed_write_leaves_rows_and_metadata_unchanged(spark, table):
    failing_df = spark.range(8).select(
        F.when(F.col("id") == 7, F.raise_error("lost"))
        .otherwise(F.col("id"))
        .alias("id")
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df, keep="id < 2", notes={"batch": 1})
    assert ids(table) == [0, 1, 2, 3, 4]
    assert table.notes() == {}


def test_partial_overwrite_does_not_rewrite_retained_rows(spark, table):
    (first_folder,) = table.folders()
    table.replace(spark.range(3, 4), keep="id < 2")
    assert ids(table) == [0, 1, 3]
    table.replace(spark.range(0), keep="id < 2")
    assert ids(table) == [0, 1]
    table.trim("id < 1")
    assert ids(table) == [0]
    assert table.folders()[0] == first_folder


def test_append_resolves_columns_by_name_and_evolves_schema(spark, table):
    table.append(make_dataframe(spark, "note string, id bigint", [("new", 9)]))
    assert sorted(table.read().filter("id >= 4").collect()) == [(4, None), (9, "new")]
    with pytest.raises(TypeError, match="id is stored as bigint"):
        table.append(make_dataframe(spark, "id string", [("x",)]))


def test_upsert_merges_by_key_and_compacts_folders(spark, warehouse, monkeypatch):
    monkeypatch.setattr("toolcast.sources.tables.MAX_FOLDERS", 2)
    for key in range(1, 5):
        batch_df = make_dataframe(spark, "key int, total bigint", [(0, 10), (key, 1)])
        warehouse.table("totals").upsert(
            batch_df, MergeSpec(["key"], {"total": "sum(total)"})
        )
    assert sorted(warehouse.table("totals").read().collect()) == [
        (0, 40),
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 1),
    ]
    assert len(warehouse.table("totals").folders()) == 2


def test_compaction_of_small_appends_skips_large_folder(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(100_000))
    (large_folder,) = table.folders()
    for i in range(40):
        table.append(spark.range(i, i + 1, numPartitions=1))
    assert large_folder in table.folders() and len(table.folders()) < MAX_FOLDERS
    assert table.read().count() == 100_040


def test_monthly_table_overwrites_and_reads_individual_partitions(spark, warehouse):
    table = warehouse.table("monthly_training")
    months = [date(2020, month, 1) for month in (1, 2, 3, 4)]
    table.replace(
        make_dataframe(
            spark, "date_predict date, id int", zip(months, (1, 2, 3, 4), strict=True)
        )
    )
    january, february, march, april = table.folders()
    table.replace(
        make_dataframe(spark, "date_predict date, id int", [(months[1], 20)]),
        RetainedMonths(months[3], but=[months[1]]),
    )
    assert sorted(table.read().collect()) == list(zip(months, (1, 20, 3), strict=False))
    assert {january, march} < set(table.folders()) and table.unused_folders() == [
        february,
        april,
    ]
    table.trim(RetainedMonths(before=months[0]))
    assert table.exists() and table.months() == [] and table.read().collect() == []


def test_registered_views_refresh_after_each_write(spark, warehouse, table):
    assert warehouse.register_views() == ["numbers"]
    table.replace(spark.range(7, 8).withColumn("note", F.lit("new")), keep="id < 1")
    warehouse.table("later").replace(spark.range(8))
    assert spark.sql("FROM numbers JOIN later USING (id) ORDER BY id").collect() == [
        (0, None),
        (7, "new"),
    ]


def test_append_widens_decimal_precision(spark, warehouse):
    table = warehouse.table("amounts")
    for amount, data_type in (
        ("1.25", "decimal(18,2)"),
        (str(10**20), "decimal(28,2)"),
        ("2", "decimal(18,2)"),
    ):
        table.append(
            spark.range(1).select(F.lit(amount).cast(data_type).alias("amount"))
        )
    assert sorted(row.amount for row in table.read().collect()) == [
        Decimal("1.25"),
        2,
        10**20,
    ]


def test_external_files_are_never_modified(spark, warehouse, tmp_path):
    external_path = tmp_path / "history.parquet"
    pq.write_table(make_arrow_table("id bigint", [{"id": 1}, {"id": 2}]), external_path)
    original_bytes = external_path.read_bytes()
    table = warehouse.table("adopted")
    table.adopt(str(external_path), spark.range(1).schema)
    table.replace(spark.range(7, 8), keep="id < 2")
    assert ids(table) == [1, 7]
    table.replace(spark.range(1))
    assert external_path.read_bytes() == original_bytes
    assert all(folder.startswith(table.path) for folder in table.unused_folders())


def test_same_version_cannot_be_committed_twice(spark, tmp_path):
    path = f"{tmp_path}/1.json"
    write_json_atomic(spark, path, "first")
    with pytest.raises(FileExistsError):
        write_json_atomic(spark, path, "second")
    assert read_json(spark, path) == "first"


def test_sample_tables_match_declared_schemas(spark, small_dir):
    validate_input_schemas(spark, small_dir, SCHEMAS)


def test_input_with_schema_drift_is_rejected(spark, tmp_path):
    pq.write_table(
        make_arrow_table("client_key int", []), tmp_path / "franchises.parquet"
    )
    with pytest.raises(
        SchemaMismatchError,
        match="client_key should be string but is int; .*company .* missing",
    ):
        validate_input_schemas(spark, str(tmp_path), ["franchises"])


def test_materialise_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        path.startswith(checkpoint_uri)
        for path in materialise(spark.range(3), "numbers").inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(SimpleNamespace(conf={}, sparkContext=context), "anything")
