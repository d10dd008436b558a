"""Connect all 64-bit fingerprints within a Hamming radius, using pivot-based partitioning and filtering.

A fingerprint's coordinates are its distances to a fixed set of reference fingerprints, the pivots. By
the triangle inequality, two fingerprints within the radius differ by at most the radius in every
coordinate. The coordinates are used for:

1. Partitioning fingerprints into cells. The bits are split into radius + 1 bands, each with a family of
   pivots that are identical outside that band. For a pair within the radius, at least one band contains
   none of the differing bits, so all coordinates of that family differ by the same offset. Fingerprints
   whose coordinates in a family are equal up to such an offset form a cell. Oversized cells are split
   again on the bits that vary within them, which bounds the cell size in each task without losing matches.
2. Pruning pairs within a cell by their largest coordinate difference. The remaining candidates are verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolcast.llm.batches import splitmix64, rebatch_by_key
from toolcast.llm.corpus import stored
from toolcast.operators.joins import lookup, union_by_name

MAX_CELL_ROWS = 1024
# The pivots form a full-rank bit matrix, so the members of a cell match on every bit of their family's band.
PIVOTS = splitmix64(np.arange(64))


def build_hamming_edges(
    fingerprints: DataFrame, radius: int, max_cell_rows: int = MAX_CELL_ROWS
) -> DataFrame:
    """Return edges (`a`, `b`) over distinct `fingerprint` values, with the connectivity of all pairs within `radius`.

    Each task returns a spanning forest of its verified pairs, so there are fewer edges than cell
    members. `max_cell_rows` affects only how the work is partitioned.
    """
    if not 0 <= radius < 16:
        raise ValueError("The radius must be from 0 to 15 bits")
    pending = fingerprints.select(
        "fingerprint", F.lit(0).cast("long").alias("cell"), F.lit(-1).alias("varying")
    )
    completed = []
    while True:
        members = stored(
            pending.mapInArrow(
                partial(_deal, radius=radius), "fingerprint long, cell long"
            ),
            "cells",
        )
        varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        cells = members.groupBy("cell").agg(
            F.count("*").alias("rows"), varying_bits.alias("varying")
        )
        # A cell with over 2 ** radius members has a varying bit for every band, so splitting it makes progress.
        oversized = stored(
            cells.filter(F.col("rows") > max(max_cell_rows, 2**radius)).drop("rows"),
            "crowded",
        )
        if oversized.isEmpty():
            break
        completed.append(lookup(members, oversized, ["cell"], "left_anti"))
        pending = lookup(members, oversized, ["cell"], "inner")
    by_cell = (
        union_by_name([*completed, members])
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    return by_cell.mapInArrow(
        partial(_build_spanning_forest, radius=radius), "a long, b long"
    )


def hamming_distance_matrix(
    fingerprints: np.ndarray, pivots: np.ndarray = PIVOTS
) -> np.ndarray:
    """Return the Hamming distance from each fingerprint (row) to each pivot (column)."""
    return np.bitwise_count(fingerprints[:, None] ^ pivots).astype(np.int8)


def find_pairs_within_radius(
    cells: np.ndarray, fingerprints: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for fingerprints that share a cell and are within `radius` of each other.

    Each cell is sorted by the first coordinate, so a member is compared only with a window of following members.
    """
    distances = hamming_distance_matrix(fingerprints)
    order = np.lexsort((distances[:, 0], cells))
    distances = distances[order]
    cells = cells[order]
    fingerprints = fingerprints[order]
    left = np.arange(len(order))
    for offset in range(1, len(order)):
        left = left[left + offset < len(order)]
        left = left[
            (cells[left + offset] == cells[left])
            & (distances[left + offset, 0] - distances[left, 0] <= radius)
        ]
        if not len(left):
            return
        candidates = left[
            np.abs(distances[left] - distances[left + offset]).max(axis=1) <= radius
        ]
        verified = candidates[
            np.bitwise_count(
                fingerprints[candidates] ^ fingerprints[candidates + offset]
            )
            <= radius
        ]
        yield order[verified], order[verified + offset]


def _deal(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Assign each fingerprint to one child of its current cell per pivot family."""
    hash_multipliers = splitmix64(PIVOTS)
    for batch in batches:
        fingerprints, parent_cells, varying_bits = (
            batch[name].to_numpy().astype(np.uint64)
            for name in ("fingerprint", "cell", "varying")
        )
        popcounts = hamming_distance_matrix(fingerprints, np.zeros(1, np.uint64))
        for band_mask in _split_masks(varying_bits, radius + 1):
            signatures = (
                hamming_distance_matrix(fingerprints, PIVOTS & band_mask[:, None])
                - popcounts
            )
            cells = (
                splitmix64(splitmix64(parent_cells) ^ band_mask)
                + signatures.astype(np.uint64) @ hash_multipliers
            )
            yield pa.record_batch(
                {"fingerprint": batch["fingerprint"], "cell": cells.view(np.int64)}
            )


def _split_masks(masks: np.ndarray, n_bands: int) -> np.ndarray:
    """Distribute the set bits of each mask round-robin across `n_bands` masks."""
    band_masks = np.zeros((n_bands, len(masks)), np.uint64)
    remaining = masks.copy()
    for i in range(64):
        lowest_bit = remaining & (~remaining + np.uint64(1))
        band_masks[i % n_bands] |= lowest_bit
        remaining ^= lowest_bit
    return band_masks


def _build_spanning_forest(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "cell"):
        fingerprints = batch["fingerprint"].to_numpy()
        roots = np.arange(len(batch))
        for left, right in find_pairs_within_radius(
            batch["cell"].to_numpy(), fingerprints.view(np.uint64), radius
        ):
            _union_sets(roots, left, right)
        has_parent = roots != np.arange(len(batch))
        yield pa.record_batch(
            {"a": fingerprints[has_parent], "b": fingerprints[roots[has_parent]]}
        )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place, compressing paths so that every item points to its set's minimum."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
