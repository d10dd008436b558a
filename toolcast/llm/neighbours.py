"""Approximate nearest neighbours by inner product, using greedy search over an NN-descent graph of all vectors.

Duplicate vectors share one graph node and duplicate queries share one search, so they add no search cost.
Every search measures its recall against brute force and widens the beam if recall is below the target.
If the maximum beam width still misses the target, all queries fall back to exact search.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from toolcast.llm.corpus import stored
from toolcast.llm.edge_lists import (
    EDGE_LIST_SCHEMA,
    Edges,
    keep_top_edges,
    vectors_to_matrix,
)
from toolcast.llm.graph_search import GraphSearch
from toolcast.llm.nn_descent import build_neighbour_graph
from toolcast.operators.joins import lookup, hint_shuffle_join

_RESULT_SCHEMA = (
    "query_id long, rank int, vec_id long, score double, measured_recall double"
)
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SearchConfig:
    """Tuning parameters for graph construction and search.

    The graph has `degree` edges per node and is built in at most `max_passes` passes. A search keeps
    the top `beam` nodes. Recall is measured on `recall_queries` queries, sampled by hash. While it is
    below `min_recall`, the search is retried with double the beam width, up to `max_beam`. After that,
    it falls back to comparing every query with every vector.
    """

    degree: int = 32
    max_passes: int = 5
    beam: int = 256
    max_beam: int = 4096
    min_recall: float = 0.92
    recall_queries: int = 200


DEFAULT_SEARCH_CONFIG = SearchConfig()


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    config: SearchConfig = DEFAULT_SEARCH_CONFIG,
) -> DataFrame:
    """Return the approximate top `k` rows of `vectors` by inner product for each query, or all rows if fewer.

    Both inputs need `vec_id` and `embedding` columns. A query's own id is excluded from its results.
    The output has `query_id`, a 1-based `rank`, `vec_id`, a double-precision `score` and the
    `measured_recall` of the whole search. Ties are broken by the smaller id.

    Rows are dropped if their id is null or their vector is null, all zeros or has a null or non-finite
    component. Ids are deduplicated by keeping the smallest vector in sort order. Shorter vectors are
    zero-padded. Other columns are ignored. Returns no rows if either input is empty.
    """
    if not 0 < k < config.beam <= config.max_beam:
        raise ValueError(
            "The beam must be wider than k, which must be positive, and within its limit"
        )
    combined = (
        _get_valid_vectors(vectors)
        .withColumn("asks", F.lit(False))
        .union(_get_valid_vectors(queries).withColumn("asks", F.lit(True)))
    )
    combined = stored(combined, "vectors")
    dimensions, only_queries, has_queries = combined.agg(
        F.max(F.size("vector")), F.min("asks"), F.max("asks")
    ).first()
    if only_queries or not has_queries:
        return vectors.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    zero = F.lit(0).cast(combined.schema["vector"].dataType.elementType)
    padded = combined.withColumn(
        "vector",
        F.concat("vector", F.array_repeat(zero, dimensions - F.size("vector"))),
    )

    # Fetch k + 1 neighbours, because the results may include the query's own row.
    nodes = stored(_nodes(padded.filter(~F.col("asks")), k + 1), "nodes")
    query_rows = padded.filter("asks")
    distinct_queries = stored(
        query_rows.groupBy("vector").agg(F.min("id").alias("node")), "searches"
    )
    graph = GraphSearch(
        nodes,
        build_neighbour_graph(nodes, config.degree, config.max_passes),
        config.degree,
    )
    beams, recall = _search_to_target_recall(
        graph, nodes, distinct_queries, k + 1, config
    )

    results = distinct_queries.join(
        _select_top_rows(beams, nodes, k + 1), "node"
    ).select("vector", "best")
    top_k = F.slice(F.filter("best", lambda row: row["vec_id"] != F.col("id")), 1, k)
    ranked = lookup(query_rows, results, ["vector"], "inner").select(
        "id", F.posexplode(top_k).alias("place", "row")
    )
    return ranked.select(
        F.col("id").alias("query_id"),
        (F.col("place") + 1).alias("rank"),
        "row.vec_id",
        (0 - F.col("row.loss")).alias("score"),
        F.lit(recall).alias("measured_recall"),
    )


def _get_valid_vectors(df: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return value.isNotNull() & (F.abs(value) < float("inf"))

    df = df.select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector")
    )
    if dict(df.dtypes)["vector"] != "array<float>":
        df = df.withColumn("vector", F.col("vector").cast("array<double>"))
    is_valid = (
        F.col("id").isNotNull()
        & F.forall("vector", is_finite)
        & F.exists("vector", lambda value: value != 0)
    )
    return df.filter(is_valid).groupBy("id").agg(F.min("vector").alias("vector"))


def _nodes(df: DataFrame, answers: int) -> DataFrame:
    """Build one node per distinct `vector`, keyed by its smallest id, with the `ids` eligible for the top `answers`."""
    numbered = df.withColumn(
        "copy", F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    )
    first_copies = numbered.filter(F.col("copy") <= answers)
    return first_copies.groupBy("vector").agg(
        F.min("id").alias("node"), F.collect_list("id").alias("ids")
    )


def _search_to_target_recall(
    graph: GraphSearch,
    nodes: DataFrame,
    queries: DataFrame,
    answers: int,
    config: SearchConfig,
) -> tuple[DataFrame, float]:
    """Return the beams and recall of the first search to reach the target recall, falling back to exact search."""
    sample = queries.orderBy(F.xxhash64("node")).limit(config.recall_queries).toArrow()
    probes = sample["node"].to_numpy(), vectors_to_matrix(
        sample["vector"].combine_chunks()
    )
    exact = keep_top_edges(
        nodes.mapInArrow(
            partial(_brute_force_search, probes=probes, answers=answers),
            EDGE_LIST_SCHEMA,
        ),
        answers,
    )
    # A query trivially finds its own node, so exclude it from the ground truth.
    ground_truth = stored(
        exact.select("node", F.array_except("others", F.array("node")).alias("truth")),
        "truth",
    )
    hits = F.size(F.array_intersect("truth", "others"))

    def compute_recall(beams: DataFrame) -> float:
        n_hits, n_expected = (
            beams.join(ground_truth, "node")
            .agg(F.sum(hits), F.sum(F.size("truth")))
            .first()
        )
        return n_hits / n_expected if n_expected else 1.0

    beam_width = config.beam
    while True:
        beams = graph.walk(queries, beam_width, answers)
        recall = compute_recall(beams)
        below_target = recall < config.min_recall
        _log.log(
            logging.WARNING if below_target else logging.INFO,
            "Recall is %.3f with a beam of %d",
            recall,
            beam_width,
        )
        if not below_target:
            return beams, recall
        if beam_width == config.max_beam:
            _log.warning(
                "The widest beam falls short, so every query is compared with every vector"
            )
            beams = graph.scan(queries, answers)
            return beams, compute_recall(beams)
        beam_width = min(2 * beam_width, config.max_beam)


def _brute_force_search(
    batches: Iterator[pa.RecordBatch],
    probes: tuple[np.ndarray, np.ndarray],
    answers: int,
) -> Iterator[pa.RecordBatch]:
    query_ids, query_vectors = probes
    min_scores = np.full(len(query_ids), -np.inf)
    for batch in batches:
        scores = query_vectors @ vectors_to_matrix(batch["vector"]).T
        yield Edges.from_scores(
            query_ids, batch["node"].to_numpy(), scores, answers, 0, min_scores
        ).best(answers).to_batch()


def _select_top_rows(beams: DataFrame, nodes: DataFrame, answers: int) -> DataFrame:
    """Expand each query's top nodes to their vector ids and collect the top rows as `best`, sorted nearest first."""
    top_nodes = beams.select(
        "node", F.inline(F.slice(F.arrays_zip("others", "scores"), 1, answers))
    )
    candidates = hint_shuffle_join(top_nodes).join(
        nodes.select(F.col("node").alias("others"), "ids"), "others"
    )
    candidates = candidates.select(
        "node", (0 - F.col("scores")).alias("loss"), F.explode("ids").alias("vec_id")
    )
    top_rows = F.slice(
        F.sort_array(F.collect_list(F.struct("loss", "vec_id"))), 1, answers
    )
    return candidates.groupBy("node").agg(top_rows.alias("best"))
