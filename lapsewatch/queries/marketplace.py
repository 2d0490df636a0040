"""Reporting dates and shared input readers for the marketplace queries."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.dates import DayWindow, month_ends_before
from lapsewatch.functions.risk import LOST_AFTER_DAYS
from lapsewatch.operators.activity import shipper_calendars
from lapsewatch.operators.scoring import score_calendars
from lapsewatch.sources.lines import (
    parse_profile_lines,
    parse_user_lines,
    select_valid_rows,
)
from lapsewatch.sources.tables import read_table

# Default reporting date: the last day of the log.
AS_OF = date(2017, 5, 28)

# End dates of the stored history and of the new profiles not yet merged into it.
HISTORY_END = date(2017, 1, 28)
NEW_PROFILES_END = date(2017, 2, 27)
# Retention period of the raw text log, in days.
RAW_LOG_DAYS = 90


def past_year_window(as_of: date) -> DayWindow:
    """Return a window covering the month to date at ``as_of`` and the previous eleven months."""
    return DayWindow(month_ends_before(as_of, 12)[0], as_of)


def backtest_cutoff(as_of: date) -> date:
    """Return the latest date whose 90-day outcomes are known on ``as_of``."""
    return as_of - timedelta(LOST_AFTER_DAYS)


def get_log_window(spark: SparkSession, folder: str, as_of: date) -> DayWindow:
    """Return the window from the log's first delivery day through ``as_of``."""
    first_dt = read_table(spark, folder, "cargo_msgs").agg(F.min("dt")).first()[0]
    return DayWindow(first_dt - timedelta(1) if first_dt else as_of, as_of)


def read_calendars(spark: SparkSession, folder: str, as_of: date) -> DataFrame:
    """Return each poster's active days through ``as_of``."""
    return shipper_calendars(read_table(spark, folder, "cargo_msgs"), as_of)


def read_scores(spark: SparkSession, folder: str, as_of: date) -> DataFrame:
    """Return each poster's risk score on ``as_of``."""
    return score_calendars(read_calendars(spark, folder, as_of), as_of)


def read_text_profiles(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Parse a table of profile text lines and return the valid rows."""
    return select_valid_rows(
        parse_profile_lines(read_table(spark, folder, table))
    ).drop("n_lines")


def read_exported_users(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the raw user export and return the valid rows."""
    return select_valid_rows(parse_user_lines(read_table(spark, folder, "user_lines")))
