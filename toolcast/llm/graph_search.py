"""Greedy beam search over a neighbour graph, for all queries at once.

Each query keeps a beam of the best nodes seen so far. At each step, nodes newly added to the beam
are joined to their neighbours, and these candidates are scored in the task that holds their vectors.
Vectors are hash-partitioned into blocks of bounded size, and a query is routed once to each block that
contains any of its candidates (a "visit"). Hot blocks, such as those containing hubs, are replicated
across as many tasks as needed. Neither the graph nor the queries are ever collected in one place.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toolcast.llm.batches import (
    to_list_array,
    is_run_start,
    find_key_runs,
    slice_by_weight,
)
from toolcast.llm.corpus import stored
from toolcast.llm.edge_lists import (
    EDGE_LIST_SCHEMA,
    Edges,
    min_admission_score,
    keep_top_edges,
    vectors_to_matrix,
)
from toolcast.llm.nn_descent import neighbourhoods
from toolcast.operators.joins import lookup, hint_shuffle_join, union_by_name

Numbers = TypeVar("Numbers", Column, np.ndarray)

# Entry points for every search: this many vectors with the largest norms, plus as many sampled by hash.
ENTRY_NODES = 16
BLOCK_COMPONENTS = 1 << 21
VISITS_PER_COPY = 100_000

_CANDIDATES_PER_BATCH = 1 << 18
_COMPONENTS_PER_BATCH = 1 << 17


class GraphSearch:
    """A materialised search index over a neighbour graph and its vectors."""

    def __init__(self, nodes: DataFrame, graph: DataFrame, degree: int) -> None:
        self._nodes = nodes.select("node", "vector")
        total_components = nodes.agg(F.sum(F.size("vector"))).first()[0]
        parallelism = nodes.sparkSession.sparkContext.defaultParallelism
        self._block_count = max(
            math.ceil(total_components / BLOCK_COMPONENTS), 2 * parallelism
        )
        blocks = self._nodes.groupBy(
            _hash_to_block(F.col("node"), self._block_count).alias("block")
        )
        packed = blocks.agg(
            F.sort_array(F.collect_list(F.struct("node", "vector"))).alias("rows")
        )
        packed = packed.select(
            "block",
            F.col("rows.node").alias("others"),
            F.flatten("rows.vector").alias("vector"),
        )
        self._blocks = stored(packed, "vector-blocks")
        adjacency_lists = (
            neighbourhoods(graph, degree)
            .groupBy("centre")
            .agg(F.collect_list("node").alias("around"))
        )
        self._around = stored(adjacency_lists, "neighbourhoods")

        squared_norm = F.aggregate(
            "vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)
        )
        top_by_norm = self._nodes.orderBy(squared_norm.desc(), "node").limit(
            ENTRY_NODES
        )
        self._entries = top_by_norm.union(
            self._nodes.orderBy(F.xxhash64("node")).limit(ENTRY_NODES)
        ).toArrow()

    def walk(self, queries: DataFrame, width: int, answers: int) -> DataFrame:
        """Return a beam (edge list) of `width` nodes per materialised query (`node`, `vector`).

        Query vectors must be distinct. Each search starts at the entry nodes and at the node with the same
        vector, if any. Iteration stops once the top `answers` nodes of every beam are unchanged.
        """
        matched = queries.join(
            self._nodes.withColumnRenamed("node", "own"), "vector", "left"
        )
        entries = self._entries["node"].to_numpy(), vectors_to_matrix(
            self._entries["vector"].combine_chunks()
        )
        beams = stored(
            matched.mapInArrow(
                partial(_score_entry_points, entries=entries, width=width),
                EDGE_LIST_SCHEMA,
            ),
            "beams",
        )
        step = 0
        improving = True
        handle_skew = beams.count() > VISITS_PER_COPY
        while improving:
            step += 1
            scored = self._scored(
                self._visits(queries, beams, width, step),
                partial(_score_candidates, step=step),
                handle_skew,
            )
            beams = stored(keep_top_edges(beams.union(scored), width), "beams")
            improved = F.array_contains(F.slice("steps", 1, answers), step)
            improving = beams.agg(F.bool_or(improved)).first()[0]
        return beams

    def scan(self, queries: DataFrame, answers: int) -> DataFrame:
        """Return each materialised query's exact top `answers` nodes as an edge list, using a brute-force scan."""
        block_ids = F.explode(
            F.sequence(F.lit(0).cast("long"), F.lit(self._block_count - 1))
        ).alias("block")
        visits = queries.select(block_ids, "node", "vector")
        visits = visits.join(
            F.broadcast(self._blocks.select("block")), "block", "left_semi"
        )
        scored = self._scored(
            visits,
            partial(_score_all_members, width=answers),
            queries.count() > VISITS_PER_COPY,
        )
        return stored(keep_top_edges(scored, answers), "beams")

    def _visits(
        self, queries: DataFrame, beams: DataFrame, width: int, step: int
    ) -> DataFrame:
        """Return the neighbours of the nodes found in the previous step, grouped by query and block."""
        beam_nodes = beams.select(
            "node",
            min_admission_score(width).alias("floor"),
            F.inline(F.arrays_zip("others", "steps")),
        )
        frontier = beam_nodes.filter(F.col("steps") == step - 1).select(
            "node", "floor", F.col("others").alias("centre")
        )
        candidates = (
            hint_shuffle_join(frontier)
            .join(self._around, "centre")
            .groupBy("node")
            .agg(
                F.max("floor").alias("floor"),
                F.flatten(F.collect_list("around")).alias("others"),
            )
            .join(queries, "node")
        )
        schema = f"block long, others array<long>, node long, floor double, vector {dict(queries.dtypes)['vector']}"
        return candidates.mapInArrow(
            partial(_route_candidates, block_count=self._block_count), schema
        )

    def _scored(
        self, visits: DataFrame, visit: Callable[..., Edges], handle_skew: bool
    ) -> DataFrame:
        """Score candidates with `visit` and return edge lists of those that can enter their query's beam."""
        blocks, partition_cols = self._blocks, ["block"]
        if handle_skew:
            visits = stored(visits, "visits")
            partition_cols = ["block", "copy"]
            replica_counts = visits.groupBy("block").agg(
                F.ceil(F.count("*") / VISITS_PER_COPY).alias("copy")
            )
            visits = lookup(visits, replica_counts, ["block"]).withColumn(
                "copy", F.pmod(F.xxhash64("node"), "copy") + 1
            )
            blocks = blocks.join(replica_counts, "block").withColumn(
                "copy", F.explode(F.sequence(F.lit(1), "copy"))
            )
        # Block data rows have a null `node`, so they sort before the block's query rows.
        partitioned = (
            union_by_name([visits, blocks])
            .repartition(*partition_cols)
            .sortWithinPartitions("block", "node")
        )
        return partitioned.mapInArrow(
            partial(_score_blocks, visit=visit), EDGE_LIST_SCHEMA
        )


def _hash_to_block(nodes: Numbers, block_count: int) -> Numbers:
    """Assign nodes to blocks using a Lehmer hash that gives the same result in Spark and NumPy."""
    prime = 2**31 - 1
    return (nodes % prime + prime) * 950_706_376 % prime % block_count


def _score_entry_points(
    batches: Iterator[pa.RecordBatch],
    entries: tuple[np.ndarray, np.ndarray],
    width: int,
) -> Iterator[pa.RecordBatch]:
    entry_nodes, entry_vectors = entries
    for batch in batches:
        query_ids = batch["node"].to_numpy()
        vectors = vectors_to_matrix(batch["vector"])
        scores = np.einsum("qd,ed->qe", vectors, entry_vectors)
        entry_edges = Edges.from_scores(
            query_ids, entry_nodes, scores, width, 0, np.full(len(batch), -np.inf)
        )
        has_match = batch["own"].is_valid().to_numpy(zero_copy_only=False)
        squared_norms = np.einsum("qd,qd->q", vectors, vectors)
        match_edges = Edges.found(
            query_ids[has_match],
            batch["own"].drop_null().to_numpy(),
            squared_norms[has_match],
            0,
        )
        yield Edges.joined([entry_edges, match_edges]).best(width).to_batch()


def _route_candidates(
    batches: Iterator[pa.RecordBatch], block_count: int
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each query's candidates and group them into one row per block."""
    for batch in batches:
        for row_slice in slice_by_weight(
            batch["others"].value_lengths().to_numpy(), _CANDIDATES_PER_BATCH
        ):
            queries = batch[row_slice]
            distinct_ids = [
                np.unique(ids.values.to_numpy()) for ids in queries["others"]
            ]
            candidate_ids = np.concatenate(distinct_ids)
            rows = np.repeat(np.arange(len(queries)), list(map(len, distinct_ids)))
            visit_keys = rows * block_count + _hash_to_block(candidate_ids, block_count)
            order = np.argsort(visit_keys, kind="stable")
            run_starts = np.flatnonzero(is_run_start(visit_keys[order]))
            query_rows, block_ids = np.divmod(
                visit_keys[order[run_starts]], block_count
            )
            query_columns = {
                name: queries[name].take(query_rows)
                for name in ("node", "floor", "vector")
            }
            candidates = to_list_array(
                candidate_ids[order], np.diff(run_starts, append=len(order))
            )
            yield pa.record_batch(
                {"block": block_ids, "others": candidates, **query_columns}
            )


def _score_blocks(
    batches: Iterator[pa.RecordBatch], visit: Callable[..., Edges]
) -> Iterator[pa.RecordBatch]:
    """Keep one block in memory at a time and score its queries as they stream in."""
    members = np.zeros(0, np.int64)
    vectors = np.zeros((0, 0))
    for batch in batches:
        for block_slice in find_key_runs(batch["block"].to_numpy()):
            visits = batch[block_slice]
            if num_data_rows := visits["node"].null_count:
                members = visits["others"][0].values.to_numpy()
                vectors = vectors_to_matrix(visits["vector"][:1]).reshape(
                    len(members), -1
                )
                visits = visits[num_data_rows:]
            if len(visits):
                yield visit(visits, members, vectors).to_batch()


def _score_candidates(
    visits: pa.RecordBatch, members: np.ndarray, vectors: np.ndarray, step: int
) -> Edges:
    query_ids = visits["node"].to_numpy()
    thresholds = visits["floor"].to_numpy()
    query_vectors = vectors_to_matrix(visits["vector"])
    candidate_ids = visits["others"].flatten()
    positions = pc.index_in(candidate_ids, pa.array(members)).to_numpy()
    rows = np.repeat(
        np.arange(len(visits), dtype=np.int32),
        visits["others"].value_lengths().to_numpy(),
    )
    scores = np.empty(len(rows))
    chunk_size = max(1, _COMPONENTS_PER_BATCH // vectors.shape[1])
    for start in range(0, len(rows), chunk_size):
        chunk = slice(start, start + chunk_size)
        scores[chunk] = np.einsum(
            "pd,pd->p",
            query_vectors.take(rows[chunk], axis=0),
            vectors.take(positions[chunk], axis=0),
        )
    accepted = np.flatnonzero(scores >= thresholds[rows])
    return Edges.found(
        query_ids[rows[accepted]], members[positions[accepted]], scores[accepted], step
    )


def _score_all_members(
    visits: pa.RecordBatch, members: np.ndarray, vectors: np.ndarray, width: int
) -> Edges:
    top_edges = []
    chunk_size = max(1, _CANDIDATES_PER_BATCH // len(members))
    for start in range(0, len(visits), chunk_size):
        chunk = visits[start : start + chunk_size]
        scores = vectors_to_matrix(chunk["vector"]) @ vectors.T
        thresholds = np.full(len(chunk), -np.inf)
        top_edges.append(
            Edges.from_scores(
                chunk["node"].to_numpy(), members, scores, width, 0, thresholds
            ).best(width)
        )
    return Edges.joined(top_edges)
