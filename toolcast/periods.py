"""Run dates and the snapshot calendars derived from them.

Jobs take an explicit run date instead of reading the system clock, so every run is reproducible.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

DEFAULT_RUN_DATE = date(2023, 6, 15)
FIRST_SNAPSHOT = date(2013, 1, 1)
FIRST_TRAINING_YEAR = 2014

# Trailing features use a lookback window of four 90-day quarters, i.e. 1 to 359 days.
QUARTER_DAYS = 90
TRAILING_QUARTERS = 4
TRAILING_DAYS = QUARTER_DAYS * TRAILING_QUARTERS - 1


def month_start(day: date, offset: int = 0) -> date:
    """Return the first day of the month `offset` months after the month of `day`."""
    year, month = divmod(day.year * 12 + day.month - 1 + offset, 12)
    return date(year, month + 1, 1)


def reload_cutoff(run_date: date) -> date:
    """Return the first date a monthly run overwrites. The previous month is reloaded for late-arriving orders."""
    return month_start(run_date, -1)


@dataclass(frozen=True)
class Calendar:
    """Snapshot dates from `first` through `last`: month starts, or year starts if `months` is 12."""

    first: date
    last: date
    months: int = 1

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"A calendar cannot run from {self.first} back to {self.last}"
            )

    def periods(self) -> range:
        """Return the snapshot dates as consecutive period indices: months, or years, since year 0."""
        first, last = (
            (day.year * 12 + day.month - 1) // self.months
            for day in (self.first, self.last)
        )
        return range(first, last + 1)

    @classmethod
    def history(cls, run_date: date) -> Calendar:
        """Return all monthly snapshots through the month of the run date."""
        return cls(FIRST_SNAPSHOT, month_start(run_date))

    @classmethod
    def labelled(cls, run_date: date) -> Calendar:
        """Return the monthly snapshots whose twelve-month label horizon ended before the run date."""
        return cls(
            FIRST_SNAPSHOT, month_start(run_date, -12 if run_date.day > 1 else -13)
        )

    @classmethod
    def reload(cls, run_date: date) -> Calendar:
        """Return the two snapshots that a monthly run overwrites or adds."""
        return cls(reload_cutoff(run_date), month_start(run_date))


EVERY_MONTH = Calendar(date.min, month_start(date.max))
TRAINING_YEARS = Calendar(
    date(FIRST_TRAINING_YEAR, 1, 1), date(date.max.year, 1, 1), months=12
)
