"""Expressions for dates and calendars (ascending arrays of a subject's distinct active days)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    array_union,
    coalesce,
    collect_set,
    concat_ws,
    date_format,
    date_sub,
    datediff,
    size,
    sort_array,
    transform,
    trunc,
    when,
    zip_with,
)


def parse_day(text: Column) -> Column:
    """Parse a ``yyyyMMdd`` date of exactly eight ASCII digits; return null for anything else."""
    # This runs on every line of the log, and a cast is much cheaper than a date pattern.
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(r"\A(?!0000)[0-9]{8}\z"), iso_date.try_cast("date"))


def format_day(day: Column) -> Column:
    """Format a date as ``yyyyMMdd``; the inverse of :func:`parse_day`."""
    return date_format(day, "yyyyMMdd")


def empty_days_between(earlier: Column, later: Column) -> Column:
    """Count the days strictly between two dates: 0 for consecutive days, -1 for the same day."""
    return datediff(later, earlier) - 1


def collect_calendar(day: Column) -> Column:
    """Aggregate dates into a calendar.

    The aggregation buffer deduplicates dates, so it grows with the time span rather than the row
    count, and each input partition shuffles at most one buffer per subject.
    """
    return sort_array(collect_set(day))


def merge_calendars(days: Column, existing_days: Column) -> Column:
    """Return the sorted union of two calendars; ``existing_days`` may be null."""
    return coalesce(sort_array(array_union(days, existing_days)), days)


def days_up_to(days: Column, cutoff: Column) -> Column:
    """Return the active days on or before ``cutoff``."""
    return F.filter(days, lambda day: day <= cutoff)


def recent_days(days: Column, cutoff: Column, lookback_days: Column | int) -> Column:
    """Return the active days in the window of ``lookback_days`` days ending on ``cutoff``."""
    return F.filter(
        days, lambda day: (day <= cutoff) & (day > date_sub(cutoff, lookback_days))
    )


def first_day_after(days: Column, cutoff: Column) -> Column:
    """Return the earliest active day after ``cutoff``, or null if there is none."""
    return array_min(F.filter(days, lambda day: day > cutoff))


def active_months(days: Column) -> Column:
    """Return the distinct active months, each represented by its first day."""
    return array_distinct(transform(days, lambda day: trunc(day, "month")))


def gaps_of(days: Column) -> Column:
    """Count the inactive days between each pair of consecutive active days, in date order."""
    next_days = F.slice(days, 2, size(days))
    gaps = zip_with(days, next_days, empty_days_between)
    return F.slice(gaps, 1, size(next_days))
