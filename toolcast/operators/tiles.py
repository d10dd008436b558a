"""Partitioning that lets a join and the subsequent month-partitioned write share one shuffle.

A tile is a hash partition of one year's keys. Rows with the same key and year are co-located, and each task writes
to at most twelve month partitions. Tile count scales with the data while tile size does not, keeping sorts small.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toolcast.operators.joins import hint_shuffle_join

TILE = "_tile"
TILE_ROWS = 250_000
# Co-locate IDs that differ only in their low-order bits, because such runs compress well in a shuffle.
_RUN_BITS = 10
_SAMPLES_PER_TILE = 100


@dataclass(frozen=True)
class TileLayout:
    """The number of tiles per year. A null year is treated as year 0."""

    per_year: Mapping[int, int]

    @classmethod
    def of(cls, rows: DataFrame, year: Column) -> TileLayout:
        """Build a layout of up to roughly `TILE_ROWS` rows per tile. Counts `rows`, which should be cheap to evaluate."""
        year_counts = rows.groupBy(_year_or_zero(year)).count().collect()
        return cls(
            {
                year_value: math.ceil(row_count / TILE_ROWS)
                for year_value, row_count in sorted(year_counts)
            }
        )

    def years(self) -> Column:
        """Return the years in the layout as an array column."""
        return F.lit(list(self.per_year)).cast("array<int>")

    def deal(self, rows: DataFrame, year: Column, key: str) -> DataFrame:
        """Derive `TILE` from an integer `key` and repartition by it, dropping rows whose year is not in the layout.

        Each tile gets its own partition, so joins and aggregations whose keys include `TILE` need no further shuffle.
        """
        return self._deal(rows, year, _hash_key(key))

    def lookup(
        self,
        rows: DataFrame,
        lookup_df: DataFrame,
        month: str,
        key: str,
        salt_col: str,
        how: str,
    ) -> DataFrame:
        """Join `rows`, which may be skewed on `key`, to `lookup_df`, which has few rows per `month` and `key`.

        Hot keys that would fill a tile are partitioned by `salt_col` instead, and their lookup rows are replicated
        to all tiles of their year. Hot keys are found by sampling, which affects distribution but never the result.
        """
        key_counts = (
            rows.select(key)
            .sample(min(_SAMPLES_PER_TILE / TILE_ROWS, 1.0), seed=0)
            .groupBy(key)
            .count()
        )
        is_hot_key = F.col(key).isin(
            [
                value
                for value, _ in key_counts.filter(
                    F.col("count") >= _SAMPLES_PER_TILE
                ).collect()
            ]
        )
        year, key_hash = F.year(month), _hash_key(key)
        partitioned = self._deal(
            rows, year, F.when(is_hot_key, _hash_key(salt_col)).otherwise(key_hash)
        )
        all_tiles = F.sequence(F.lit(1), self._by_year(self.per_year.values(), year))
        replicated = lookup_df.withColumn(
            TILE, F.explode(F.when(is_hot_key, all_tiles).otherwise(F.array(key_hash)))
        )
        return partitioned.join(
            hint_shuffle_join(self._deal(replicated, year, F.col(TILE))),
            [month, key, TILE],
            how,
        ).drop(TILE)

    def _deal(self, rows: DataFrame, year: Column, place: Column) -> DataFrame:
        *year_offsets, num_tiles = accumulate(self.per_year.values(), initial=0)
        tile_id = self._by_year(year_offsets, year) + F.pmod(
            place, self._by_year(self.per_year.values(), year)
        )
        tiled = rows.filter(_year_or_zero(year).isin(list(self.per_year))).withColumn(
            TILE, F.coalesce(tile_id, F.lit(0))
        )
        return tiled.repartitionById(max(num_tiles, 1), TILE)

    def _by_year(self, values: Iterable[int], year: Column) -> Column:
        return F.map_from_arrays(self.years(), F.lit(list(values)).cast("array<int>"))[
            _year_or_zero(year)
        ]


def copartition_by_id(tables: Sequence[DataFrame], key: str) -> list[DataFrame]:
    """Co-partition tables by row ID alone, for a join whose output is not partitioned by month.

    Triggers a count of the first table to choose the number of tiles.
    """
    num_tiles = max(
        math.ceil(tables[0].count() / TILE_ROWS),
        tables[0].sparkSession.sparkContext.defaultParallelism,
    )
    tile_id = F.pmod(
        F.hash(F.shiftright(F.col(key).cast("long"), _RUN_BITS)), F.lit(num_tiles)
    )
    return [
        table.withColumn(TILE, tile_id).repartitionById(num_tiles, TILE)
        for table in tables
    ]


def _hash_key(key: str) -> Column:
    return F.hash(F.col(key).cast("long"))


def _year_or_zero(year: Column) -> Column:
    return F.coalesce(year, F.lit(0))
