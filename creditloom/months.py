"""Ranges of consecutive month start dates, the time dimension of every store."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date argument formats, matching those used in the source files.
_ARGUMENT_FORMATS = (
    "%Y-%m-%d",
    "%Y-%m-%d %H:%M:%S",
    "%m/%d/%y",
    "%m/%d/%Y",
    "%d-%b-%y",
)


def parse_date_argument(value: date | str) -> date:
    """Parse a date argument, raising ``ValueError`` if it is not a valid date."""
    if isinstance(value, date):
        return date(value.year, value.month, value.day)
    for date_format in _ARGUMENT_FORMATS:
        try:
            return datetime.strptime(value.strip(), date_format).date()
        except ValueError:
            continue
    raise ValueError(f"{value!r} is not a readable date")


@dataclass(frozen=True)
class MonthRange:
    """An inclusive range of month start dates from ``first`` to ``last``.

    In query plans, months are indexed from 0 at ``first``. Windows and ranges of months then
    become integer arithmetic, which lets one job compute every month of the range at once.
    ``skipped`` months keep their indices, but no features are computed for them.
    """

    first: date
    last: date
    skipped: frozenset[date] = frozenset()

    def __post_init__(self) -> None:
        if self.first.day != 1 or self.last.day != 1:
            raise ValueError(
                "a month range runs between month starts; use MonthRange.between"
            )
        if self.last < self.first:
            raise ValueError(f"the end {self.last} lies before the start {self.first}")

    @classmethod
    def between(cls, start: date | str, end: date | str) -> MonthRange:
        """Build the range from the month containing ``start`` to the month containing ``end``."""
        return cls(
            parse_date_argument(start).replace(day=1),
            parse_date_argument(end).replace(day=1),
        )

    @classmethod
    def around(cls, month_starts: Collection[date]) -> MonthRange:
        """Build the smallest range covering ``month_starts``, marking all other months as skipped."""
        first, last = min(month_starts), max(month_starts)
        return cls(first, last, frozenset(cls(first, last)).difference(month_starts))

    def __len__(self) -> int:
        return (
            (self.last.year - self.first.year) * 12
            + self.last.month
            - self.first.month
            + 1
        )

    def __iter__(self) -> Iterator[date]:
        return map(self._start, range(len(self)))

    def __contains__(self, day: date) -> bool:
        return self.first <= day.replace(day=1) <= self.last

    def _start(self, month_index: int) -> date:
        years, month = divmod(self.first.month - 1 + month_index, 12)
        return date(self.first.year + years, month + 1, 1)

    def split_at(self, month_starts: Iterable[date]) -> list[MonthRange]:
        """Split into subranges, starting a new one at each of ``month_starts``."""
        split_dates = {self.first, *month_starts}
        boundaries = [
            *(index for index, month in enumerate(self) if month in split_dates),
            len(self),
        ]
        return [
            MonthRange(self._start(start), self._start(end - 1), self.skipped)
            for start, end in pairwise(boundaries)
        ]

    def wanted_numbers(self) -> list[int]:
        """Return the indices of the non-skipped months in ascending order."""
        return [index for index, month in enumerate(self) if month not in self.skipped]

    def wants(self, month_index: Column, lookback: int = 0) -> Column:
        """Match non-skipped months and the ``lookback`` months before each. Assumes no month is after ``last``."""
        if not self.skipped:
            return month_index >= -lookback
        return month_index.isin(
            sorted(
                {
                    index - offset
                    for index in self.wanted_numbers()
                    for offset in range(lookback + 1)
                }
            )
        )

    def covers(self, day: Column) -> Column:
        """Check whether ``day`` falls in one of the range's calendar months."""
        return (day >= self.first) & (day < self._start(len(self)))

    def number_of(self, day: Column) -> Column:
        """Return the index of the month containing ``day``, negative for dates before the range."""
        return (
            F.year(day) * 12 + F.month(day) - (self.first.year * 12 + self.first.month)
        )

    def number_on_or_after(self, day: Column) -> Column:
        """Return the index of the first month starting on or after ``day``."""
        return self.number_of(F.date_sub(day, 1)) + 1

    def start_of(self, month_index: Column) -> Column:
        """Return the start date of the month at ``month_index``."""
        return F.add_months(F.lit(self.first), month_index)

    def numbers(self) -> Column:
        """Return an array column of all month indices."""
        return F.sequence(F.lit(0), F.lit(len(self) - 1))


# Default processing range for jobs.
DEFAULT_MONTHS = MonthRange(date(2023, 1, 1), date(2024, 12, 1))
ALL_MONTHS = MonthRange.between(date.min, date.max)
