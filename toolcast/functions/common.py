"""Column expression helpers shared across jobs."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(28,2)"


def to_column(col: Column | str) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def null_as_false(condition: Column) -> Column:
    """Coalesce a nullable condition to false."""
    return F.coalesce(condition, F.lit(False))


def to_flag(condition: Column) -> Column:
    """Return 1 where the condition is true, otherwise 0."""
    return F.when(condition, 1).otherwise(0)


def decode(code: Column | str, mapping: Mapping[Any, Any]) -> Column:
    """Look up `code` in `mapping`, returning null for unmapped codes."""
    return F.coalesce(
        *(F.when(to_column(code) == key, value) for key, value in mapping.items())
    )


def regex_full_match(text: Column | str, pattern: str) -> Column:
    """Return whether the pattern matches the entire string. Avoids `$`, which would allow a trailing newline."""
    return to_column(text).rlike(rf"\A(?:{pattern})\z")


def sum_where(col: Column | str, condition: Column) -> Column:
    """Sum `col` over the rows matching the condition; other rows contribute 0."""
    return F.sum(F.when(condition, to_column(col)).otherwise(0))


def sum_money(amount: Column | str) -> Column:
    """Sum monetary amounts as an exact decimal, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL_TYPE)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` as a double, or null when `denominator` is 0."""
    return F.try_divide(
        to_column(numerator).cast("double"), to_column(denominator).cast("double")
    )
