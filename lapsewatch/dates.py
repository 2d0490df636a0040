"""Dates and date windows as job parameters."""

import re
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit


def to_date(value: date | str | int) -> date:
    """Parse a ``yyyy-MM-dd`` or ``yyyyMMdd`` value. A ``date`` is returned unchanged."""
    if isinstance(value, date) and not isinstance(value, datetime):
        return value
    if not re.fullmatch(r"\d{8}|\d{4}-\d\d-\d\d", str(value), re.ASCII):
        raise ValueError(f"{value!r} is not a date like 2017-05-28 or 20170528")
    return date.fromisoformat(str(value))


def day_text(day: date) -> str:
    """Format a date as ``yyyyMMdd``, as used in folder names and text files."""
    return day.isoformat().replace("-", "")


def weekly_dates(end: date, weeks: int) -> list[date]:
    """Return ``weeks`` dates one week apart, in ascending order and ending on ``end``."""
    return [end - timedelta(weeks=offset) for offset in reversed(range(weeks))]


def month_ends_before(day: date, months: int) -> list[date]:
    """Return the last ``months`` month-end dates before ``day``, in ascending order."""
    month_ends = []
    for _ in range(months):
        day = day.replace(day=1) - timedelta(1)
        month_ends.append(day)
    return month_ends[::-1]


@dataclass(frozen=True, order=True)
class DayWindow:
    """A date range from ``start`` (exclusive) to ``end`` (inclusive).

    The exclusive start lets a run begin where the previous one ended without overlapping it.
    """

    start: date
    end: date

    @classmethod
    def ending(cls, end: date, days: int) -> "DayWindow":
        """Create a window of ``days`` days ending on ``end``."""
        return cls(end - timedelta(days), end)

    @property
    def first(self) -> date:
        return self.start + timedelta(1)

    @property
    def length(self) -> int:
        return max((self.end - self.start).days, 0)

    def days(self) -> list[date]:
        return [self.first + timedelta(offset) for offset in range(self.length)]

    def overlaps(self, other: "DayWindow") -> bool:
        return max(self.start, other.start) < min(self.end, other.end)

    def holds(self, day: Column) -> Column:
        """Return a predicate that is true for dates inside the window."""
        return (day > self.start) & (day <= self.end)

    def frame(self, spark: SparkSession, date_col: str) -> DataFrame:
        """Build a date spine with one row per day, so reports can include days with no activity."""
        offsets = spark.range(self.length, numPartitions=1)
        return offsets.select(
            date_add(lit(self.first), col("id").cast("int")).alias(date_col)
        )

    def __str__(self) -> str:
        return f"({self.start}, {self.end}]"
