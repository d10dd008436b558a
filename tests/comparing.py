"""Helpers for comparing Spark results with DuckDB queries over the same files."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from toolcast.sources.schemas import SCHEMAS


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query with a view registered for each source table in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(query))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats with a tolerance."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-12, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            for actual_row, expected_row in zip(
                actual.to_pylist(), expected.to_pylist(), strict=True
            ):
                assert actual_row[name] == expected_row[name], (
                    actual_row,
                    expected_row,
                )


def assert_matches_sql(result_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that `result_df` matches the output of a DuckDB query over `data_dir`."""
    assert_same_rows(result_df.toArrow(), run_sql(data_dir, query))
