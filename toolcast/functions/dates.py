"""Date expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from toolcast.functions.common import to_column, regex_full_match

_EPOCH = date(1970, 1, 1)
_DAY_MS = 86_400_000


def to_calendar_date(timestamp: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return to_column(timestamp).cast("date")


def truncate_to_month(timestamp: Column | str) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return F.trunc(to_calendar_date(timestamp), "month")


def to_month_index(timestamp: Column | str) -> Column:
    """Return the number of months since year 0, so consecutive months have consecutive indices."""
    return F.year(timestamp) * 12 + F.month(timestamp) - 1


def from_month_index(month_index: Column) -> Column:
    """Convert an index from `to_month_index` to the first day of that month."""
    return F.add_months(F.lit(_EPOCH), month_index - _EPOCH.year * 12)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar days from `start` to `end`, ignoring the time of day."""
    return F.datediff(to_calendar_date(end), to_calendar_date(start))


def parse_date_prefix(text: Column | str) -> Column:
    """Parse a leading yyyy-MM-dd date from a string; null if it is missing or invalid."""
    prefix = F.substring(text, 1, 10)
    return F.when(
        regex_full_match(prefix, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"),
        prefix.try_cast("date"),
    )


def is_valid_epoch_ms(epoch_ms: Column | str) -> Column:
    """Return whether a timestamp in epoch milliseconds falls within years 1 to 9999."""
    start_ms = (date.min - _EPOCH).days * _DAY_MS
    end_ms = ((date.max - _EPOCH).days + 1) * _DAY_MS
    return to_column(epoch_ms).between(start_ms, end_ms - 1)


def year_from_epoch_ms(epoch_ms: Column | str) -> Column:
    """Extract the UTC year from epoch milliseconds. The input must satisfy `is_valid_epoch_ms`."""
    return F.year(
        F.date_from_unix_date(F.floor(to_column(epoch_ms) / _DAY_MS).cast("int"))
    )
