"""Cluster distinct lines into connected components by edit similarity, using only Spark expressions.

Candidate pairs come from two blocking strategies. Pigeonhole blocking on fingerprints finds the closest
variants, but changing one word can flip many bits. Lines are therefore also bucketed by their rarest word
n-grams, which misses no similar pair and leaves most lines in singleton buckets. The many buckets produced by a
shared passage are merged into a few, so later stages process few rows per line. Variants of one line can create
a hot bucket, so they are first compared only with its leader (minimum node id), and buckets that then contain a
single cluster are resolved. In the rest, lines outside the largest cluster are compared with the whole bucket.
Hot buckets are first salted into small sub-buckets (tiles), then into much larger ones after merging buckets
that share their largest cluster. The result is identical to clustering by all-pairs edit similarity.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from toolcast.llm.corpus import stored
from toolcast.llm.edit_similarity import (
    passes_position_filter,
    passes_sketch_filter,
    rare_words,
    similar_pairs,
    build_word_buckets,
)
from toolcast.operators.graph import connected_components
from toolcast.operators.joins import lookup, hint_shuffle_join, union_by_name
from toolcast.sources.scratch import release

# Maximum average number of unrelated lines per bucket before longer blocking keys are used.
SMALL_BUCKET_ROWS = 4
# A fingerprint bucket is hot if it exceeds this many tiles of the initial size.
HOT_BUCKET_TILES = 4
# A word bucket is hot if it has more rows than this outside its largest cluster, or if that cluster exceeds a tile.
CROWDED_WORD_ROWS = 256
# Lines are unlikely to share this many word buckets by chance.
MIN_SHARED_BUCKETS = 3
# Large tiles are split into strips of about this many rows to spread their comparisons across tasks.
STRIP_ROWS = 1024
# Factor by which the tile size grows on each iteration.
TILE_GROWTH = 1024
# Word buckets are joined in rounds to limit peak disk usage. Add one round per this many lines, up to MAX_ROUNDS.
TURN_FORMS = 500_000
MAX_ROUNDS = 4


@dataclass(frozen=True)
class LineMatchConfig:
    """Settings for matching normalised lines.

    Lines match if their word-level edit similarity is at least `min_similarity`. The other settings only affect performance:
    lines whose 64-bit fingerprints are within Hamming distance `max_distance` are compared first, in tiles of `tile_rows`.
    """

    max_distance: int = 3
    min_similarity: float = 0.8
    tile_rows: int = 12

    def __post_init__(self) -> None:
        if not (
            0 <= self.max_distance < 32
            and 0 < self.min_similarity <= 1
            and self.tile_rows > 0
        ):
            raise ValueError(
                "Expected a distance below 32 bits, a similarity in (0, 1] and a positive tile size"
            )


DEFAULT_MATCH_CONFIG = LineMatchConfig()


def build_block_masks(max_distance: int, n_lines: int) -> list[int]:
    """Build bit masks such that fingerprints within Hamming distance `max_distance` are equal under at least one.

    When split into `max_distance + n` blocks, such fingerprints share at least `n` blocks. Uses the smallest `n`
    whose keys are long enough to limit random collisions among `n_lines` lines.
    """
    blocks_per_key = 1
    while n_lines > SMALL_BUCKET_ROWS << (
        64 * blocks_per_key // (max_distance + blocks_per_key)
    ):
        blocks_per_key += 1
    n_blocks = max_distance + blocks_per_key
    blocks = [
        sum(1 << bit for bit in range(first_bit, 64, n_blocks))
        for first_bit in range(n_blocks)
    ]
    return [
        (sum(key_blocks) + 2**63) % 2**64 - 2**63
        for key_blocks in combinations(blocks, blocks_per_key)
    ]


def shared_buckets(lines: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Return one row per `node` and shared `bucket`, with the node's blocking key count in that bucket (`codes`).

    `lines` must be materialised. Lines that share too few keys to match any other line are dropped.
    """
    words = stored(rare_words(lines, match.min_similarity), "rare-words")
    members = _filter_alignable_members(
        build_word_buckets(words, match.min_similarity),
        min(1 + lines.count() // TURN_FORMS, MAX_ROUNDS),
    )
    merged = _merge_buckets(members).withColumn(
        "shared", F.sum("codes").over(Window.partitionBy("node"))
    )
    candidates = merged.join(words.select("node", "needed"), "node").filter(
        F.col("shared") >= F.col("needed")
    )
    members = stored(candidates.select("node", "bucket", "codes"), "shared-buckets")
    release(words)
    return members


def cluster_similar_lines(
    lines: DataFrame,
    sketches: DataFrame,
    members: DataFrame,
    n_lines: int,
    match: LineMatchConfig,
) -> DataFrame:
    """Cluster similar lines and return the cluster `root` of each non-root `node`.

    All inputs must be materialised. `members` is the output of `shared_buckets` for `n_lines` distinct lines.
    For each of its nodes, `lines` provides the `line`, and `sketches` provides the `fingerprint` and `word_sketch`.
    """
    fingerprint_pairs = (
        _generate_fingerprint_pairs(sketches, members, match)
        .groupBy("node_a")
        .agg(F.min("node_b"))
    )
    pairs = stored(
        _filter_pairs_by_sketch(
            _generate_leader_pairs(members).union(fingerprint_pairs).distinct(),
            sketches,
        ),
        "line-pairs",
    )
    roots = connected_components(_verify_pairs(pairs, lines, match))
    tile_rows = match.tile_rows
    while not members.isEmpty():
        unresolved = _find_unresolved_members(_with_group(members, roots), match)
        # Each round reshuffles all sketches, so extra rounds are only worthwhile with several rows per distinct line.
        n_rounds = min(
            1 + unresolved.count() // (MAX_ROUNDS * max(n_lines, TURN_FORMS)),
            MAX_ROUNDS,
        )
        pairs = _generate_word_bucket_pairs(unresolved, sketches, n_rounds, tile_rows)
        if not pairs.isEmpty():
            merged_roots = connected_components(
                _verify_pairs(pairs.distinct(), lines, match)
            )
            updated_roots = lookup(
                roots, merged_roots.toDF("root", "merged"), ["root"]
            ).select("node", F.coalesce("merged", "root"))
            roots = stored(merged_roots.union(updated_roots), "line-groups")
        members = _merge_hot_buckets(unresolved.filter(F.col("rows") > tile_rows))
        tile_rows *= TILE_GROWTH
    return roots


def _filter_alignable_members(members: DataFrame, n_rounds: int) -> DataFrame:
    """Return the `node`, `size` and `bucket` of members that may align with another. A semi join avoids fan-out."""

    def filter_round(round_index: int) -> DataFrame:
        batch = hint_shuffle_join(
            members.filter(F.col("bucket") % n_rounds == round_index)
        )
        join_condition = (
            (F.col("a.bucket") == F.col("b.bucket"))
            & (F.col("a.node") != F.col("b.node"))
            & passes_position_filter()
        )
        matched = batch.alias("a").join(batch.alias("b"), join_condition, "left_semi")
        return stored(matched.select("node", "size", "bucket"), "shared-words")

    return union_by_name(map(filter_round, range(n_rounds)))


def _merge_buckets(members: DataFrame) -> DataFrame:
    """Merge buckets with the same shortest and longest line, and count the keys (`codes`) per `node` and `bucket`.

    Lines that share a passage collide on each of its keys, whereas unrelated buckets rarely have two lines in common.
    """
    sort_key = F.shiftleft(F.col("size").cast("long"), 32) + F.hash("node")
    bucket_mapping = members.groupBy("bucket").agg(
        F.shiftrightunsigned(F.xxhash64(F.min(sort_key), F.max(sort_key)), 1).alias(
            "ends"
        )
    )
    remapped = lookup(members, bucket_mapping, ["bucket"], "inner").select(
        "node", F.col("ends").alias("bucket")
    )
    return (
        remapped.repartition("node")
        .groupBy("node", "bucket")
        .agg(F.count("*").alias("codes"))
    )


def _generate_leader_pairs(members: DataFrame) -> DataFrame:
    """Pair each line with every node that is the bucket leader (minimum node id) for several of its blocking keys."""
    leaders = members.groupBy("bucket").agg(F.min("node").alias("leader"))
    non_leaders = lookup(members, leaders, ["bucket"], "inner").filter(
        F.col("node") != F.col("leader")
    )
    candidates = (
        non_leaders.groupBy("node", "leader")
        .agg(F.sum("codes").alias("codes"))
        .filter(F.col("codes") >= MIN_SHARED_BUCKETS)
    )
    return candidates.select("node", "leader").toDF("node_a", "node_b")


def _filter_pairs_by_sketch(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Return the pairs that pass the sketch filter, treating each node as its own cluster (`a`, `b`)."""
    for side in ("a", "b"):
        side_sketches = sketches.select(
            F.col("node").alias(f"node_{side}"), F.struct("*").alias(side)
        )
        pairs = lookup(pairs, side_sketches, [f"node_{side}"], "inner")
    return pairs.filter(passes_sketch_filter()).selectExpr(
        "node_a", "node_b", "node_a AS a", "node_b AS b"
    )


def _generate_fingerprint_pairs(
    sketches: DataFrame, shared: DataFrame, match: LineMatchConfig
) -> DataFrame:
    """Generate pairs within the Hamming distance threshold that share a tile of a fingerprint bucket.

    One block is not selective enough across a whole corpus, and longer keys need more rows per line. Keys therefore
    include an `anchor`: the `shared` bucket holding the most of a line's word keys, which its variants have in common.
    """
    anchors = shared.groupBy("node").agg(F.max_by("bucket", "codes").alias("anchor"))
    anchored = stored(
        sketches.select("node", "fingerprint").join(anchors, "node"), "anchored-lines"
    )
    (max_lines_per_anchor,) = (
        anchored.groupBy("anchor").count().agg(F.max("count")).first()
    )
    masks = build_block_masks(match.max_distance, max_lines_per_anchor or 0)
    blocking_keys = [
        F.xxhash64("anchor", F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
        for mask in masks
    ]
    columns = [
        "node",
        "fingerprint",
        F.explode(F.array(*blocking_keys)).alias("bucket"),
    ]
    # Bucket sizes only affect how work is partitioned, so an estimate from a hash-based sample is sufficient.
    sample = anchored.filter(
        F.pmod(F.xxhash64("node"), F.lit(match.tile_rows)) == 0
    ).select(*columns)
    estimated_sizes = sample.groupBy("bucket").agg(
        (F.count("*") * match.tile_rows).alias("rows")
    )
    hot_buckets = stored(
        estimated_sizes.filter(F.col("rows") > HOT_BUCKET_TILES * match.tile_rows),
        "crowded-buckets",
    )
    members = lookup(anchored.select(*columns), hot_buckets, ["bucket"])
    hamming_distance = F.bit_count(
        F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    )
    return _join_candidate_pairs(
        members,
        members,
        match.tile_rows,
        hamming_distance <= match.max_distance,
        "node",
        "node",
    )


def _generate_word_bucket_pairs(
    unresolved: DataFrame, sketches: DataFrame, n_rounds: int, tile_rows: int
) -> DataFrame:
    """Generate cross-cluster pairs that share a tile and pass the sketch filter, deduplicated within each round."""

    def generate_round_pairs(round_index: int) -> DataFrame:
        members = unresolved.filter(F.col("bucket") % n_rounds == round_index).join(
            sketches, "node"
        )
        probes = members.filter(F.col("order") >= 0)
        return stored(
            _join_candidate_pairs(
                probes, members, tile_rows, passes_sketch_filter(), "group", "order"
            ),
            "word-pairs",
        )

    return union_by_name(map(generate_round_pairs, range(n_rounds)))


def _with_group(members: DataFrame, roots: DataFrame) -> DataFrame:
    grouped = members.join(roots, "node", "left").select(
        "node", "bucket", F.coalesce("root", "node").alias("group")
    )
    return stored(grouped, "grouped-words")


def _find_unresolved_members(members: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Return the members of buckets that contain multiple clusters, with the bucket size in `rows` for hot buckets.

    `order` is -1 for members of the bucket's `largest` cluster, and the cluster id for all others.
    """
    cluster_sizes = members.groupBy("bucket", "group").count()
    bucket_stats = cluster_sizes.groupBy("bucket").agg(
        F.sum("count").alias("rows"), F.max(F.struct("count", "group")).alias("top")
    )
    rows_outside_largest = F.col("rows") - F.col("top.count")
    hot_bucket_size = F.when(
        (rows_outside_largest > CROWDED_WORD_ROWS)
        | (F.col("top.count") > match.tile_rows),
        F.col("rows"),
    ).alias("rows")
    unresolved_buckets = bucket_stats.filter(rows_outside_largest > 0).select(
        "bucket", hot_bucket_size, F.col("top.group").alias("largest")
    )
    order = (
        F.when(F.col("group") == F.col("largest"), -1)
        .otherwise(F.col("group"))
        .alias("order")
    )
    return stored(
        lookup(members, unresolved_buckets, ["bucket"], "inner").select("*", order),
        "unsettled",
    )


def _merge_hot_buckets(hot_members: DataFrame) -> DataFrame:
    """Merge buckets with the same `largest` cluster where that reduces comparisons, returning `node` and `bucket`.

    Variants of a line share most buckets and would be compared again in each. Lines that shared a bucket still do.
    """
    comparisons = F.sum(F.when(F.col("order") >= 0, F.col("rows"))).alias("comparisons")
    node_stats = hot_members.groupBy("largest", "node").agg(
        comparisons, F.min("bucket").alias("bucket")
    )
    should_merge = F.count("comparisons") * F.count("*") < F.sum("comparisons")
    merge_targets = node_stats.groupBy("largest").agg(
        F.when(should_merge, F.min("bucket")).alias("pool")
    )
    members = lookup(hot_members, merge_targets, ["largest"], "inner").select(
        "node", F.coalesce("pool", "bucket").alias("bucket")
    )
    return stored(members.distinct(), "pooled-buckets")


def _join_candidate_pairs(
    probes: DataFrame,
    members: DataFrame,
    tile_rows: int,
    predicate: Column,
    group_col: str,
    order_col: str,
) -> DataFrame:
    """Join probes to same-tile members with a lower `order_col` where `predicate` holds, returning nodes and clusters (`a`, `b`)."""
    tile_key = F.xxhash64(
        "bucket",
        F.pmod(F.xxhash64("bucket", "node"), F.ceil(F.col("rows") / tile_rows)),
    )
    n_strips = F.ceil(
        F.least(F.coalesce("rows", F.lit(1)), F.lit(tile_rows)) / STRIP_ROWS
    )
    probes = probes.withColumn("strip", F.explode(F.sequence(F.lit(0), n_strips - 1)))
    members = members.withColumn("strip", F.pmod(F.xxhash64("node"), n_strips))
    probes, members = (
        side.withColumn("tile", F.xxhash64(tile_key, "strip"))
        for side in (probes, members)
    )
    joined = probes.alias("a").join(hint_shuffle_join(members).alias("b"), "tile")
    candidates = joined.filter(
        (F.col(f"a.{order_col}") > F.col(f"b.{order_col}")) & predicate
    )
    return (
        candidates.select("a.node", "b.node", f"a.{group_col}", f"b.{group_col}")
        .toDF("node_a", "node_b", "a", "b")
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, lines: DataFrame, match: LineMatchConfig
) -> DataFrame:
    candidate_nodes = pairs.select(
        F.explode(F.array("node_a", "node_b")).alias("node")
    ).distinct()
    lines = stored(lines.join(candidate_nodes, "node", "left_semi"), "lines")
    for side in ("a", "b"):
        pairs = lookup(
            pairs, lines.toDF(f"node_{side}", f"line_{side}"), [f"node_{side}"], "inner"
        )
    return similar_pairs(pairs, match.min_similarity)
