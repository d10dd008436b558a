"""Split skewed groups that are too large for one task into contiguous slices.

Slice boundaries are sampled, so they affect data distribution but never the result. A row's slice
depends only on its own values, so the assignment is deterministic across task retries.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from toolcast.functions.common import to_flag
from toolcast.session import get_shuffle_partitions

MIN_SLICE_ROWS = 20_000
MAX_SLICE_BOUNDARIES = 20_000
SLICES_PER_TASK = 4
SAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class SliceBoundaries:
    """Boundaries that split large `keys` groups by `order`, capped at roughly `MAX_SLICE_BOUNDARIES`."""

    keys: Sequence[str]
    order: Sequence[str]
    positions: Sequence[str] = ()

    @classmethod
    def find(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        repeats: int = 1,
        min_rows: int | None = None,
        max_rows: int | None = None,
    ) -> SliceBoundaries:
        """Compute boundaries by counting and sampling `rows`, which should be cheap, cached or materialised.

        If each slice later fans out to `repeats` tasks, the slice count is divided by that factor. The
        target slice size is at least `min_rows` (default `MIN_SLICE_ROWS`). Setting `max_rows` limits
        the target size by adding slices, up to `MAX_SLICE_BOUNDARIES`.
        """
        num_slices = math.ceil(
            min(
                SLICES_PER_TASK * get_shuffle_partitions(rows.sparkSession),
                MAX_SLICE_BOUNDARIES,
            )
            / repeats
        )
        row_count = rows.count() if num_slices > 1 or max_rows else 0
        if max_rows:
            num_slices = max(
                num_slices, min(math.ceil(row_count / max_rows), MAX_SLICE_BOUNDARIES)
            )
        rows_per_slice = max(min_rows or MIN_SLICE_ROWS, row_count // num_slices)
        if row_count <= rows_per_slice:
            return cls(keys, order)
        step = min(SAMPLES_PER_SLICE, rows_per_slice)
        sample = rows.select(_position(keys, order).alias("position")).sample(
            step / rows_per_slice, seed=0
        )
        row_number = F.row_number().over(
            Window.partitionBy("position._group").orderBy("position")
        )
        boundaries = sample.withColumn("number", row_number).filter(
            F.col("number") % step == 0
        )
        positions_json = F.transform(
            F.sort_array(F.collect_list("position")),
            lambda position: F.to_json(position),
        )
        return cls(keys, order, boundaries.agg(positions_json).first()[0])

    def is_cut(self) -> Column:
        """Return whether a row's group is split into multiple slices."""
        return _group(self.keys).isin(
            sorted({json.loads(position)["_group"] for position in self.positions})
        )

    def with_slice(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a slice ID that is non-decreasing in each group's sort order, or 0 for unsplit groups.

        Uses a binary search with one projection per level, which supports codegen, unlike a loop in
        a lambda. Each level's pivots are the boundaries midway between those of the levels above.
        """
        sliced = rows.withColumn(name, F.lit(0))
        if not self.positions:
            return sliced
        sliced = sliced.withColumn(
            "_position", F.when(self.is_cut(), _position(self.keys, self.order))
        )
        pivots_schema = ArrayType(sliced.schema["_position"].dataType)
        for level in reversed(range(len(self.positions).bit_length())):
            stride = 1 << level
            pivots = F.from_json(
                F.lit(f"[{','.join(self.positions[stride - 1 :: 2 * stride])}]"),
                pivots_schema,
            )
            is_at_or_after_pivot = F.get(pivots, F.col(name)) <= F.col("_position")
            sliced = sliced.withColumn(
                name, 2 * F.col(name) + to_flag(is_at_or_after_pivot)
            )
        return sliced.drop("_position")


def with_range_bucket(
    rows: DataFrame, order: Sequence[str], repeats: int = 1
) -> DataFrame:
    """Add a `band` column that buckets all rows by `order` into ranges small enough for one task."""
    return SliceBoundaries.find(rows, [], order, repeats).with_slice(rows, "band")


def _group(keys: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(0), *keys)


def _position(keys: Sequence[str], order: Sequence[str]) -> Column:
    return F.struct(_group(keys).alias("_group"), *order)
