"""Read and validate input tables, each a Parquet file or directory named `NAME.parquet` in the data directory."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from toolcast.session import run_concurrently
from toolcast.sources.schemas import SCHEMAS


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from an input table or has the wrong type."""


def get_input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        get_input_path(data_dir, table_name)
    )


def validate_input_schemas(
    spark: SparkSession, data_dir: str, table_names: Iterable[str]
) -> None:
    """Raise `SchemaMismatchError` on schema drift, since missing columns would otherwise silently read as null."""

    def find_mismatches(table_name: str) -> list[str]:
        actual_types = {
            column.lower(): dtype
            for column, dtype in spark.read.parquet(
                get_input_path(data_dir, table_name)
            ).dtypes
        }
        return [
            f"{table_name}.{column} should be {dtype} but is {actual_types.get(column, 'missing')}"
            for column, dtype in read_input(spark, data_dir, table_name).dtypes
            if actual_types.get(column) != dtype
        ]

    mismatches = list(
        chain(
            *run_concurrently(
                spark, *(partial(find_mismatches, name) for name in table_names)
            )
        )
    )
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))
