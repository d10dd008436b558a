"""Incrementally recompute derived columns of a monthly table, rewriting only the months that change."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolcast.sources.tables import RetainedMonths, Table


def recompute_columns(
    table: Table,
    columns: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    copy: Table | None = None,
    clustered: bool = False,
) -> None:
    """Recompute and store `columns` using `transform`, which must preserve all rows and other columns.

    A change detection pass reads only the relevant columns to find the months in which a value changes. Full
    rows are read, shuffled and written only for those months. The first run has no baseline and skips this pass.
    If `copy`, a table that duplicates the columns, is given, the changed months are removed from it first.
    Set `clustered` if the output of `transform` is already clustered by month, to avoid another shuffle.
    """
    stored_df, retained_months = table.read(), None
    if is_computed(table, columns):
        recomputed_df = transform(stored_df.withColumn("_stored", F.struct(*columns)))
        changed_df = recomputed_df.filter(F.col("_stored") != F.struct(*columns))
        changed_months = changed_df.agg(F.collect_set(table.month_column)).first()[0]
        if not changed_months:
            return
        stored_df = stored_df.filter(F.col(table.month_column).isin(changed_months))
        retained_months = RetainedMonths(but=changed_months)
    if copy:
        copy.trim(retained_months or RetainedMonths(before=date.min))
    table.publish(
        table.stage(transform(stored_df), clustered),
        retained_months,
        notes={_computed_marker(columns): True},
    )


def is_computed(table: Table, columns: Sequence[str]) -> bool:
    """Return whether `recompute_columns` has ever written these columns to the table."""
    return bool(table.notes().get(_computed_marker(columns)))


def _computed_marker(columns: Sequence[str]) -> str:
    return f"computed {', '.join(columns)}"
