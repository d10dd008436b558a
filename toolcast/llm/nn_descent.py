"""Build a k-NN graph with NN-descent, which assumes a neighbour's neighbour is likely to be a neighbour too.

Based on Dong, Charikar and Li, "Efficient k-nearest neighbor graph construction for generic
similarity measures" (2011). Each pass joins the forward and reverse edges to their endpoint vectors
and repartitions them by their shared node. A local join then scores pairs of that node's neighbours,
and pairs that improve on either endpoint's worst edge are merged into the graph. Neighbourhood size
is bounded, so a pass is linear in the number of nodes. The graph is materialised after each pass.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from toolcast.llm.batches import find_key_runs, rebatch_by_key
from toolcast.llm.corpus import stored
from toolcast.llm.edge_lists import (
    EDGE_LIST_SCHEMA,
    Edges,
    min_admission_score,
    keep_top_edges,
    vectors_to_matrix,
)
from toolcast.operators.joins import hint_shuffle_join

# Number and approximate size of the random groups from which each node takes its best initial edges.
INITIAL_GROUPS = 2
INITIAL_GROUP_NODES = 256
# Stop early once a pass updates at most this fraction of the edges.
CONVERGENCE_THRESHOLD = 0.05

_log = logging.getLogger(__name__)


def build_neighbour_graph(nodes: DataFrame, degree: int, max_passes: int) -> DataFrame:
    """Return edge lists of the approximate top `degree` neighbours by inner product for each (`node`, `vector`).

    `nodes` should be materialised, with unique node ids and vectors of equal length.
    """
    nodes = nodes.select("node", "vector")
    n_groups = max(1, math.ceil(nodes.count() / INITIAL_GROUP_NODES))
    group_ids = [
        F.pmod(F.xxhash64(F.lit(i), "node"), F.lit(n_groups)) + i * n_groups
        for i in range(INITIAL_GROUPS)
    ]
    random_groups = nodes.withColumns(
        {"fresh": F.lit(True), "floor": F.lit(float("-inf"))}
    )
    random_groups = random_groups.withColumn("centre", F.explode(F.array(*group_ids)))
    graph = stored(
        keep_top_edges(_generate_candidate_edges(random_groups, degree, 0), degree),
        "graph",
    )
    for step in range(1, max_passes + 1):
        endpoints = nodes.join(
            graph.select("node", min_admission_score(degree).alias("floor")), "node"
        )
        # Force a separate shuffle so that adaptive query execution can split join partitions skewed by hub nodes.
        endpoints = endpoints.withColumn(
            "node", F.when(F.col("node").isNotNull(), F.col("node"))
        )
        neighbours = hint_shuffle_join(neighbourhoods(graph, degree, step)).join(
            endpoints, "node"
        )
        graph = stored(
            keep_top_edges(
                graph.union(_generate_candidate_edges(neighbours, degree, step)), degree
            ),
            "graph",
        )
        update_stats = graph.select(F.explode("steps").alias("step")).agg(
            F.avg((F.col("step") == step).cast("int"))
        )
        update_rate = update_stats.first()[0] or 0
        _log.info("Pass %d renewed %.1f%% of the edges", step, 100 * update_rate)
        if update_rate <= CONVERGENCE_THRESHOLD:
            break
    return graph


def neighbourhoods(graph: DataFrame, degree: int, step: int = 0) -> DataFrame:
    """Return each `node` with an edge to or from a `centre`, flagged `fresh` if the previous step added the edge.

    Hub nodes are capped at `2 * degree` neighbours, resampled at each step and pruned before the shuffle.
    """
    edges = graph.select("node", F.inline(F.arrays_zip("others", "steps")))
    bidirectional_edges = edges.select(
        F.stack(F.lit(2), "node", "others", "others", "node").alias("centre", "node"),
        (F.col("steps") == step - 1).alias("fresh"),
    )
    sample_rank = F.dense_rank().over(
        Window.partitionBy("centre").orderBy(F.xxhash64(F.lit(step), "centre", "node"))
    )
    sampled = bidirectional_edges.withColumn("draw", sample_rank).filter(
        F.col("draw") <= 2 * degree
    )
    return sampled.groupBy("centre", "node").agg(F.max("fresh").alias("fresh"))


def _generate_candidate_edges(
    neighbours: DataFrame, degree: int, step: int
) -> DataFrame:
    by_centre = neighbours.repartition("centre").sortWithinPartitions("centre", "node")
    return by_centre.mapInArrow(
        partial(_local_join, degree=degree, step=step), EDGE_LIST_SCHEMA
    )


def _local_join(
    batches: Iterator[pa.RecordBatch], degree: int, step: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "centre"):
        nodes = batch["node"].to_numpy()
        min_scores = batch["floor"].to_numpy()
        vectors = vectors_to_matrix(batch["vector"])
        is_old = ~batch["fresh"].to_numpy(zero_copy_only=False)
        candidates = []
        for group in find_key_runs(batch["centre"].to_numpy()):
            scores = vectors[group] @ vectors[group].T
            # Exclude pairs of old neighbours, which were compared in an earlier pass.
            scores[is_old[group, None] & is_old[group]] = -np.inf
            np.fill_diagonal(scores, -np.inf)
            candidates.append(
                Edges.from_scores(
                    nodes[group], nodes[group], scores, degree, step, min_scores[group]
                )
            )
        yield Edges.joined(candidates).to_batch()
