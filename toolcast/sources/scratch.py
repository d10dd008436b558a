"""Materialisation and caching of intermediate results, tolerant of executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from toolcast.session import is_local, session_defaults
from toolcast.sources.files import resolve_path

# Allow adaptive query execution (AQE) to coalesce small partitions and split skewed ones in cached plans.
ADAPTIVE_CACHE_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

# Maps each DataFrame returned by `materialise` to its scratch directory.
_SCRATCH_DIRS_BY_DF: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Make a new folder, removed again when the application ends, under `spark.checkpoint.dir`.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="toolcast-"))
        checkpoint_dir = sc.getCheckpointDir()
    scratch_dir = f"{checkpoint_dir.rstrip('/')}/toolcast-{label}-{uuid4().hex}"
    file_system, hadoop_path = resolve_path(spark, scratch_dir)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return scratch_dir


def materialise(
    rows: DataFrame, label: str, into: SparkSession | None = None
) -> DataFrame:
    """Write `rows` to shared storage and read them back, using the `into` session if given.

    This truncates the lineage and, unlike a checkpoint, gives the optimizer accurate size
    statistics, so size estimates do not grow with each iteration of an iterative job.
    """
    spark = into or rows.sparkSession
    scratch_dir = create_scratch_dir(spark, label)
    path = f"{scratch_dir}/rows"
    rows.write.parquet(path)
    materialised_df = spark.read.schema(rows.schema).parquet(path)
    _SCRATCH_DIRS_BY_DF[materialised_df] = scratch_dir
    return materialised_df


def release(rows: DataFrame) -> None:
    """Delete the scratch directory backing `rows`, which must not be read afterwards.

    This is a no-op for DataFrames that were not returned by `materialise`.
    """
    if scratch_dir := _SCRATCH_DIRS_BY_DF.pop(rows, None):
        file_system, hadoop_path = resolve_path(rows.sparkSession, scratch_dir)
        file_system.delete(hadoop_path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the context. Lost cache blocks are recomputed from lineage."""
    with session_defaults(rows.sparkSession, ADAPTIVE_CACHE_SETTINGS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
