"""As-of join: match each row to the latest prior event for its key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolcast.operators.ordered import last_before, scan


def asof_join(
    df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    row_order: tuple[str, str],
    event_order: tuple[str, str],
    output_col: str,
) -> DataFrame:
    """Add the struct column `output_col` with the key's latest event strictly before the row's time.

    `row_order` and `event_order` each name a time column and a unique id; ties on event time go to the
    highest id. Null keys and times never match. Rows and events are unioned into one timeline
    instead of being joined pairwise, so the cost stays linear when a key has many of both.
    """
    (row_time, row_id), (event_time, event_id) = row_order, event_order
    left_df = df.withColumns(
        {"_time": F.col(row_time), "_is_event": F.lit(0), "_id": F.col(row_id)}
    )
    right_df = events_df.dropna(subset=[*keys, event_time]).select(
        *keys,
        F.col(event_time).alias("_time"),
        F.lit(1).alias("_is_event"),
        F.col(event_id).alias("_id"),
        F.struct(*(name for name in events_df.columns if name not in keys)).alias(
            "_event"
        ),
    )
    timeline_df = left_df.unionByName(right_df, allowMissingColumns=True)
    filled_df = scan(
        timeline_df,
        keys,
        ["_time", "_is_event", "_id"],
        **{output_col: last_before(F.col("_event"))},
    )
    return filled_df.filter(F.col("_is_event") == 0).select(*df.columns, output_col)
