"""Helpers for small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop FileSystem and fully qualified Path for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith("."))


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    file_system, hadoop_path = resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def write_json_atomic(spark: SparkSession, path: str, document: Any) -> None:
    """Atomically write a new JSON file. An existing file is never overwritten."""
    file_system, hadoop_path = resolve_path(spark, path)
    _, temp_path = resolve_path(
        spark, f"{path.rpartition('/')[0]}/.draft-{uuid4().hex}"
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(json.dumps(document, indent=1).encode())
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(f"{path} was written by another run")


def read_latest_version(spark: SparkSession, directory: str) -> dict[str, Any] | None:
    """Return the latest document written to `directory` by `commit_version`, or None if there is none."""
    file_system, pattern = resolve_path(spark, f"{directory}/versions/[0-9]*.json")
    sorted_statuses = file_system.globStatus(pattern)
    return (
        read_json(spark, sorted_statuses[-1].getPath().toString())
        if sorted_statuses
        else None
    )


def commit_version(
    spark: SparkSession,
    directory: str,
    document: dict[str, Any],
    after: dict[str, Any] | None,
) -> None:
    """Commit `document` as the version following `after`, failing if another run has already committed that version."""
    version = (after or {}).get("version", 0) + 1
    write_json_atomic(
        spark,
        f"{directory}/versions/{version:010d}.json",
        {**document, "version": version},
    )
