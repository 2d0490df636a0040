"""Queries on the typed log: active days, gaps, gap profiles and posting frequency."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.functions.buckets import NO_BUCKET
from lapsewatch.operators import accounts, activity, merging, profiles, rhythm
from lapsewatch.plans.settings import PERIOD_DAYS
from lapsewatch.plans.upserts import ProfileTable, split_by_quarter
from lapsewatch.queries.marketplace import AS_OF, read_calendars, read_text_profiles
from lapsewatch.sources.scratch import new_workspace
from lapsewatch.sources.sinks import replace_table
from lapsewatch.sources.tables import read_table


def shipper_active_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each registered shipper's active days, with row and message counts."""
    days = activity.daily_postings(read_table(spark, sf_dir, "cargo_msgs"))
    return accounts.only_shippers(days, read_table(spark, sf_dir, "user_info"))


def shipper_idle_days(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each registered shipper's last active day and idle time, even if they never posted."""
    shippers = accounts.users_of_type(read_table(spark, sf_dir, "user_info")).toDF(
        "shipper_id"
    )
    return rhythm.idle_summary(shippers, read_calendars(spark, sf_dir, as_of), as_of)


def activity_gaps(spark: SparkSession, sf_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return every gap between a poster's consecutive active days, with its bucket."""
    gaps = activity.gap_rows(read_calendars(spark, sf_dir, as_of))
    return gaps.withColumnRenamed("day", "post_day")


def gap_profiles(spark: SparkSession, sf_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Write each poster's gap histogram to a nested table and return one row per bucket."""
    calendars = read_calendars(spark, sf_dir, as_of)
    nested = profiles.to_nested(profiles.gap_profiles(calendars)).drop("days")
    return _explode_buckets(
        replace_table(nested, new_workspace(spark, "profiles") / "table")
    )


def incremental_gap_profiles(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build gap profiles from quarterly incremental loads, with the load that last changed each."""
    table = ProfileTable(new_workspace(spark, "profiles"))
    for quarter, messages in split_by_quarter(read_table(spark, sf_dir, "cargo_msgs")):
        table.apply(quarter, messages, as_of)
    return _explode_buckets(table.read(), "changed_in")


def gap_distribution_by_user_type(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the aggregate gap histogram for each user type (shippers, vehicle owners, etc.)."""
    users = read_table(spark, sf_dir, "user_info")
    return rhythm.gap_distribution_by_type(read_calendars(spark, sf_dir, as_of), users)


def activity_spells(spark: SparkSession, sf_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Sessionize each poster's activity, starting a new session after a gap of 31 days or more."""
    columns = [
        "shipper_id",
        "spell_no",
        "first_day",
        "last_day",
        "n_days",
        "gap_after",
        "is_open",
    ]
    return rhythm.activity_sessions(read_calendars(spark, sf_dir, as_of), as_of).select(
        columns
    )


def shipper_gap_statistics(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each poster's typical gap, gap spread, long gaps and longest daily streak."""
    return rhythm.gap_statistics(read_calendars(spark, sf_dir, as_of))


def return_survival_curve(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate the probability that a gap exceeds each length, including open (censored) gaps."""
    return rhythm.survival_curve(read_calendars(spark, sf_dir, as_of), as_of)


def profile_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the drift between each user's new and historical profiles before they are merged."""
    history = read_text_profiles(spark, sf_dir, "hist_profile_lines")
    return merging.gap_distribution_drift(
        history, read_text_profiles(spark, sf_dir, "new_profile_lines")
    )


def period_merge_shortfall(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the fraction of gaps per bucket captured by merging 30-day periods.

    Use this to decide when a full rebuild is needed.
    """
    return rhythm.compare_merge_to_rebuild(
        read_table(spark, sf_dir, "cargo_msgs"), as_of, PERIOD_DAYS
    )


def _explode_buckets(nested: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode to one row per bucket. Posters with one active day get a zero row in bucket -1."""
    rows = profiles.bucket_rows(nested).fillna(
        {"bucket_ord": NO_BUCKET, "cnt": 0, "pct_milli": 0}
    )
    return rows.select(
        "shipper_id", "bucket_ord", "cnt", "pct_milli", "last_day", *extra_columns
    )
