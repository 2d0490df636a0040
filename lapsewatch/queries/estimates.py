"""Sketch-based approximations for frequent or ad hoc queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lapsewatch.operators import activity, sketches
from lapsewatch.queries.marketplace import AS_OF, past_year_window, read_calendars
from lapsewatch.sources.scratch import new_workspace
from lapsewatch.sources.sinks import replace_table
from lapsewatch.sources.tables import read_table

# Halfway between the share of rows that must be reported (0.5%) and one that must not (0.25%).
BULK_POSTER_SHARE = 0.00375


def approx_rolling_active_shippers(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate rolling 7-, 30- and 90-day active shippers per day from stored daily sketches."""
    daily_sketches = sketches.build_daily_sketches(_read_postings(spark, sf_dir, as_of))
    sketch_table = replace_table(
        daily_sketches, new_workspace(spark, "sketches") / "daily"
    )
    return sketches.estimate_rolling_distinct_counts(
        sketch_table, past_year_window(as_of), (7, 30, 90)
    )


def approx_month_overlap(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate each month's active shipper overlap with every later month from stored sketches."""
    monthly_sketches = sketches.build_monthly_sketches(
        _read_postings(spark, sf_dir, as_of)
    )
    sketch_table = replace_table(
        monthly_sketches, new_workspace(spark, "sketches") / "monthly"
    )
    return sketches.estimate_month_overlap(sketch_table)


def approx_gap_quantiles(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate monthly gap percentiles across all shippers to validate the bucket boundaries."""
    gaps = activity.gap_rows(read_calendars(spark, sf_dir, as_of))
    return sketches.estimate_monthly_gap_percentiles(gaps, (50, 75, 90, 95, 99))


def approx_heavy_shippers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the log's heavy hitters (bulk posters) without counting rows for every shipper."""
    messages = read_table(spark, sf_dir, "cargo_msgs")
    return sketches.find_heavy_hitters(messages, "shipper_id", BULK_POSTER_SHARE)


def _read_postings(spark: SparkSession, folder: str, as_of: date) -> DataFrame:
    messages = read_table(spark, folder, "cargo_msgs")
    return messages.where(col("shipper_id").isNotNull() & (col("post_day") <= as_of))
