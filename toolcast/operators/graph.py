"""Connected components and traversal to root nodes, in O(log(path length)) iterations.

Each iteration is written to shared storage to truncate lineage, so losing an executor costs only one iteration.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolcast.operators.joins import lookup, union_by_name
from toolcast.sources.scratch import materialise


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each `node` in the (`a`, `b`) edge list to `root`, the smallest node in its connected component.

    Roots themselves are omitted from the result. This alternates the large-star and
    small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    Neighbours are only aggregated to their minimum, so high-degree nodes need no adjacency list.
    """
    links_df = edges_df.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    links_df = materialise(links_df.distinct(), "links")
    while not _is_star_forest(links_df):
        links_df = materialise(_small_star(_large_star(links_df)), "links")
    return links_df


def walk_to_roots(nodes_df: DataFrame, sum_cols: Sequence[str]) -> DataFrame:
    """Follow `parent` from each `node` to its root, summing `sum_cols` along the path.

    A root has a null parent, and every other parent must exist as a node. The result has `node`, `root`
    and the sums, which include both endpoints. The root and sums are null if the path enters a cycle.
    Uses pointer jumping: each iteration doubles the distance covered by the unresolved paths.
    """
    paths_df = nodes_df.select("node", F.col("node").alias("root"), "parent", *sum_cols)
    dtypes = dict(paths_df.dtypes)
    is_unresolved = F.col("parent").isNotNull()
    resolved_dfs: list[DataFrame] = []
    while True:
        paths_df = materialise(paths_df, "walks")
        unresolved_count, resolved_count = paths_df.agg(
            F.count_if(is_unresolved), F.count_if(~is_unresolved)
        ).first()
        resolved_dfs.append(paths_df.filter(~is_unresolved))
        paths_df = paths_df.filter(is_unresolved)
        # Each iteration resolves the shortest remaining path to a root, so no progress means the rest enter cycles.
        if not unresolved_count or not resolved_count:
            break
        parent_paths_df = union_by_name([paths_df, *resolved_dfs]).select(
            F.col("node").alias("parent"),
            F.struct("root", "parent", *sum_cols).alias("onward"),
        )
        paths_df = lookup(paths_df, parent_paths_df, ["parent"], "inner").select(
            "node",
            "onward.root",
            "onward.parent",
            *(
                (F.col(name) + F.col("onward")[name]).cast(dtypes[name]).alias(name)
                for name in sum_cols
            ),
        )
    return union_by_name([*resolved_dfs, paths_df.select("node")]).drop("parent")


def _large_star(links_df: DataFrame) -> DataFrame:
    """Repoint each link from its root to that root's smallest neighbour, if it has a smaller one."""
    min_neighbour_df = (
        links_df.groupBy("node")
        .agg(F.min("root").alias("least"))
        .withColumnRenamed("node", "root")
    )
    return (
        lookup(links_df, min_neighbour_df, ["root"])
        .select("node", F.coalesce("least", "root").alias("root"))
        .distinct()
    )


def _small_star(links_df: DataFrame) -> DataFrame:
    """Link each node and all its smaller neighbours to the smallest of them."""
    min_neighbour_df = links_df.groupBy("node").agg(F.min("root").alias("least"))
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        lookup(links_df, min_neighbour_df, ["node"])
        .select(source_node.alias("node"), F.col("least").alias("root"))
        .distinct()
    )


def _is_star_forest(links_df: DataFrame) -> bool:
    """Return whether every linked node has exactly one root and is not itself a root."""
    endpoints_df = links_df.select(
        F.posexplode(F.array("root", "node")).alias("is_node", "id")
    )
    degrees_df = endpoints_df.groupBy("id").agg(
        F.max("is_node").alias("is_node"), F.count("*").alias("links")
    )
    return degrees_df.filter((F.col("is_node") == 1) & (F.col("links") > 1)).isEmpty()
