"""Exact counts of active shippers over time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.operators import engagement
from lapsewatch.queries.marketplace import (
    AS_OF,
    get_log_window,
    past_year_window,
    read_calendars,
)
from lapsewatch.sources.tables import read_table


def cohort_retention(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute monthly shipper retention for each sign-up month cohort."""
    users = read_table(spark, sf_dir, "user_info")
    return engagement.cohort_retention(read_calendars(spark, sf_dir, as_of), users)


def monthly_lifecycle_counts(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count new, retained, returned and dropped shippers per month."""
    return engagement.monthly_lifecycle(
        read_calendars(spark, sf_dir, as_of), past_year_window(as_of)
    )


def rolling_active_shippers(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count rolling 1-, 7-, 30- and 90-day active shippers and dormant shippers per day."""
    calendars = read_calendars(spark, sf_dir, as_of)
    return engagement.rolling_active(calendars, past_year_window(as_of), (1, 7, 30, 90))


def market_lulls(spark: SparkSession, sf_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Flag market-wide activity dips, so a spike in at-risk shippers is not mistaken for churn."""
    log_window = get_log_window(spark, sf_dir, as_of)
    return engagement.detect_activity_dips(
        read_calendars(spark, sf_dir, as_of), past_year_window(as_of), log_window
    )
