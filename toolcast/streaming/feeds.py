"""Streaming file sources for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from toolcast.session import session_defaults
from toolcast.sources.files import resolve_path, get_size_bytes
from toolcast.sources.inputs import get_input_path, read_input
from toolcast.sources.schemas import SCHEMAS
from toolcast.sources.tables import Table, Warehouse

# Split a backlog into several micro-batches of bounded size to limit the work lost on interruption.
BACKLOG_BATCHES = 3
MAX_BATCH_BYTES = 256 * 2**30

# By default, Spark skips late-arriving files modified more than a week before the latest file.
ANY_FILE_AGE = "36500d"


class WithdrawnRowsError(ValueError):
    """Raised when an updated input file is missing rows that were already staged for streaming."""


def read_input_stream(
    warehouse: Warehouse, data_dir: str, table_name: str
) -> DataFrame:
    """Read an input table as a stream with its declared schema.

    A directory is monitored for new files. A single file cannot be monitored or split across
    micro-batches, so its rows are staged in a warehouse directory. When the file is replaced, only
    the added rows are staged. A stream cannot retract rows, so removed rows raise `WithdrawnRowsError`.
    """
    spark = warehouse.spark
    path = get_input_path(data_dir, table_name)
    file_system, hadoop_path = resolve_path(spark, path)
    status = file_system.getFileStatus(hadoop_path)
    if status.isFile():
        file_fingerprint = [
            hadoop_path.toString(),
            status.getLen(),
            status.getModificationTime(),
        ]
        path = _stage_new_rows(
            read_input(spark, data_dir, table_name),
            file_fingerprint,
            warehouse.table(f"{table_name}_feed"),
        )
    batch_bytes = min(
        get_size_bytes(spark, path) // BACKLOG_BATCHES + 1, MAX_BATCH_BYTES
    )
    reader = spark.readStream.schema(SCHEMAS[table_name]).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=ANY_FILE_AGE
    )
    return reader.parquet(path)


def _stage_new_rows(
    source_df: DataFrame, file_fingerprint: list, staging_table: Table
) -> str:
    """Append unstaged rows to the staging table's single directory and return its path.

    Rerunning this also completes an interrupted attempt.
    """
    if staging_table.notes().get("delivery") != file_fingerprint:
        rows_per_file = source_df.count() // BACKLOG_BATCHES + 1
        with session_defaults(
            staging_table.spark,
            {"spark.sql.files.maxRecordsPerFile": str(rows_per_file)},
        ):
            if not staging_table.exists():
                staging_table.replace(source_df)
            elif staging_table.read().exceptAll(source_df).isEmpty():
                source_df.exceptAll(staging_table.read()).write.parquet(
                    staging_table.folders()[0], "append"
                )
            else:
                raise WithdrawnRowsError(
                    f"{file_fingerprint[0]} has lost rows since its last delivery; use a new warehouse"
                )
        staging_table.note({"delivery": file_fingerprint})
    return staging_table.folders()[0]
