"""Helpers for measuring the work an action triggers, using Spark's execution metrics."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

from toolcast.session import session_defaults
from toolcast.sources.tables import Table


def measure_max_scan_rows(
    spark: SparkSession, column: str, action: Callable[[], object]
) -> int:
    """Return the maximum output row count of any Parquet scan reading `column` during `action`."""
    return max(_measure_output_rows(spark, "Scan parquet", column, action))


def measure_join_rows(
    spark: SparkSession, column: str, action: Callable[[], object]
) -> int:
    """Return the total output row count of all joins on `column` during `action`."""
    return sum(_measure_output_rows(spark, "Join", column, action))


def measure_max_explode_rows(
    spark: SparkSession, column: str, action: Callable[[], object]
) -> int:
    """Return the maximum output row count of any explode referencing `column` during `action`."""
    return max(_measure_output_rows(spark, "Generate", column, action))


def _measure_output_rows(
    spark: SparkSession, operator_name: str, column: str, action: Callable[[], object]
) -> list[int]:
    store = spark._jsparkSession.sharedState().statusStore()

    def get_execution_ids() -> set[int]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return {
            execution.executionId()
            for execution in _iter_scala_collection(store.executionsList())
        }

    previous_ids, row_counts = get_execution_ids(), []
    action()
    for execution_id in get_execution_ids() - previous_ids:
        metric_values = {
            pair._1(): pair._2()
            for pair in _iter_scala_collection(store.executionMetrics(execution_id))
        }
        for node in _iter_scala_collection(store.planGraph(execution_id).allNodes()):
            if operator_name in node.name() and f"{column}#" in node.desc():
                row_metrics = (
                    metric
                    for metric in _iter_scala_collection(node.metrics())
                    if metric.name() == "number of output rows"
                )
                row_counts += [
                    int(metric_values.get(metric.accumulatorId(), "0").replace(",", ""))
                    for metric in row_metrics
                ]
    return row_counts


class ShuffleMetrics(NamedTuple):
    rows: int
    size: int


def measure_shuffle(
    spark: SparkSession, action: Callable[[], object]
) -> ShuffleMetrics:
    """Return the rows and bytes shuffled by `action`, with auto-broadcast disabled to simulate large tables."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with session_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    return ShuffleMetrics(
        sum(x.shuffleWriteRecords() for x in stages),
        sum(x.shuffleWriteBytes() for x in stages),
    )


def measure_rows_written(table: Table, action: Callable[[], object]) -> int:
    """Count the rows in the directories that `action` added to the table."""
    existing_folders = table.folders()
    action()
    return sum(
        table.spark.read.parquet(folder).count()
        for folder in table.folders()
        if folder not in existing_folders
    )


def _iter_scala_collection(collection: Any) -> Iterator[Any]:
    iterator = collection.iterator()
    while iterator.hasNext():
        yield iterator.next()
