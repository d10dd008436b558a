"""Top-k edge lists per node, used for both neighbour graphs and search beams.

Each row has a `node` and three parallel arrays sorted by descending score: the target nodes (`others`),
their `scores`, and the iteration in which each edge was first found (`steps`).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toolcast.llm.batches import to_list_array, is_run_start

EDGE_LIST_SCHEMA = (
    "node long, others array<long>, scores array<double>, steps array<short>"
)


class Edges(NamedTuple):
    """Columnar representation of edges within a task, with one array per attribute."""

    nodes: np.ndarray
    others: np.ndarray
    scores: np.ndarray
    steps: np.ndarray

    @classmethod
    def found(
        cls, nodes: np.ndarray, targets: np.ndarray, scores: np.ndarray, step: int
    ) -> Edges:
        """Create edges that were all found in the given `step`."""
        return cls(nodes, targets, scores, np.full(len(nodes), step, np.int16))

    @classmethod
    def from_scores(
        cls,
        nodes: np.ndarray,
        targets: np.ndarray,
        scores: np.ndarray,
        width: int,
        step: int,
        thresholds: np.ndarray,
    ) -> Edges:
        """Create edges from a `nodes` by `targets` matrix, keeping each row's top `width` scores above its threshold."""
        mask = scores > thresholds[:, None]
        if mask.sum(axis=1).max(initial=0) > width:
            mask &= scores >= np.partition(scores, -width, axis=1)[:, [-width]]
        rows, columns = np.nonzero(mask)
        return cls.found(nodes[rows], targets[columns], scores[rows, columns], step)

    @classmethod
    def from_batch(cls, batch: pa.RecordBatch) -> Edges:
        """Flatten a record batch with `EDGE_LIST_SCHEMA` into edges."""
        nodes = np.repeat(
            batch["node"].to_numpy(), batch["others"].value_lengths().to_numpy()
        )
        return cls(
            nodes,
            *(
                batch[name].flatten().to_numpy()
                for name in ("others", "scores", "steps")
            ),
        )

    @classmethod
    def joined(cls, parts: Iterable[Edges]) -> Edges:
        """Concatenate one or more sets of edges."""
        return cls(*map(np.concatenate, zip(*parts, strict=True)))

    def take(self, indexer: np.ndarray) -> Edges:
        """Select edges by index array or boolean mask."""
        return type(self)(*(values[indexer] for values in self))

    def best(self, width: int) -> Edges:
        """Return each node's top `width` edges by score, then smallest target. Duplicates keep the earliest step."""
        edges = self.take(np.lexsort((self.steps, self.others, self.nodes)))
        edges = edges.take(is_run_start(edges.nodes) | is_run_start(edges.others))
        edges = edges.take(np.lexsort((-edges.scores, edges.nodes)))
        positions = np.arange(len(edges.nodes))
        return edges.take(
            positions - np.maximum.accumulate(positions * is_run_start(edges.nodes))
            < width
        )

    def to_batch(self) -> pa.RecordBatch:
        """Build a record batch with `EDGE_LIST_SCHEMA`, one row per run of edges from the same node."""
        run_starts = np.flatnonzero(is_run_start(self.nodes))
        lengths = np.diff(run_starts, append=len(self.nodes))
        columns = [
            self.nodes[run_starts],
            *(to_list_array(values, lengths) for values in self[1:]),
        ]
        return pa.record_batch(columns, ["node", "others", "scores", "steps"])


def keep_top_edges(edge_lists: DataFrame, width: int) -> DataFrame:
    """Return one row per node with its top `width` edges. Rows are merged batch by batch to bound memory for hubs."""
    partitioned = edge_lists.repartition("node").sortWithinPartitions("node")
    return partitioned.mapInArrow(
        partial(_merge_edge_batches, width=width), EDGE_LIST_SCHEMA
    )


def min_admission_score(width: int) -> Column:
    """Return the minimum score an edge needs to enter the top `width`."""
    return F.coalesce(F.get("scores", width - 1), F.lit(float("-inf")))


def vectors_to_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack one or more equal-length vectors as the rows of a float64 matrix."""
    return (
        vectors.flatten()
        .to_numpy()
        .astype(np.float64, copy=False)
        .reshape(len(vectors), -1)
    )


def _merge_edge_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    pending: list[Edges] = []
    for batch in batches:
        edges = Edges.joined([*pending, Edges.from_batch(batch)]).best(width)
        is_last_node = edges.nodes == edges.nodes[-1]
        yield edges.take(~is_last_node).to_batch()
        pending = [edges.take(is_last_node)]
    yield from map(Edges.to_batch, pending)
