"""Input data quality reports: missing folders, late-arriving rows and unknown posters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    size,
    when,
)

from lapsewatch.dates import DayWindow, day_text
from lapsewatch.functions.days import collect_calendar, format_day
from lapsewatch.operators.accounts import SHIPPER_TYPE
from lapsewatch.sources.lines import EMPTY, VALID


def daily_folder_report(
    parsed_log: DataFrame, users: DataFrame, window: DayWindow
) -> DataFrame:
    """Count lines by category for each expected daily folder, and flag missing folders."""
    status = col("status")
    is_shipper = coalesce("is_shipper", lit(False))
    conditions = {
        "n_lines": lit(True),
        "n_empty": status == EMPTY,
        "n_bad": ~status.isin(VALID, EMPTY),
        "n_counted": is_shipper,
        "n_unmatched": (status == VALID) & ~is_shipper,
    }
    folder_counts = (
        parsed_log.where(
            col("dt").between(day_text(window.first), day_text(window.end))
        )
        .groupBy("dt", "status", "user_id")
        .agg(count("*").alias("n"))
        .join(_shipper_flags(users), "user_id", "left")
        .groupBy("dt")
        .agg(
            *(_sum_if(cond, col("n")).alias(name) for name, cond in conditions.items())
        )
    )
    expected_days = window.frame(parsed_log.sparkSession, "folder_day")
    return (
        expected_days.join(
            folder_counts, format_day(col("folder_day")) == col("dt"), "left"
        )
        .fillna(0, list(conditions))
        .select("folder_day", *conditions, (col("n_lines") == 0).alias("is_missing"))
    )


def delivery_report(messages: DataFrame) -> DataFrame:
    """Count on-time, late, early, undated and redelivered rows per delivery day."""
    delay = datediff("dt", "post_day")
    timeliness = messages.groupBy("dt").agg(
        count("*").alias("n_rows"),
        count_if(delay == 0).alias("n_on_time"),
        count_if(delay > 0).alias("n_late"),
        count_if(delay < 0).alias("n_early"),
        count_if(delay.isNull()).alias("n_undated"),
        F.max(when(delay > 0, delay)).alias("max_delay_days"),
    )
    first_deliveries = (
        messages.groupBy("msg_id")
        .agg(F.min("dt").alias("dt"))
        .groupBy("dt")
        .agg(count("*").alias("n_first"))
    )
    return (
        # Small enough to broadcast: one row per delivery day.
        timeliness.join(broadcast(first_deliveries), "dt", "left")
        .withColumn("n_redelivered", col("n_rows") - coalesce("n_first", lit(0)))
        .drop("n_first")
    )


def dropped_posters(postings: DataFrame, users: DataFrame) -> DataFrame:
    """Return posters excluded from profiling, with the reason: ``unknown`` or ``other_type``."""
    return (
        postings.groupBy("user_id")
        .agg(
            count("*").alias("n_lines"), collect_calendar(col("post_day")).alias("days")
        )
        .join(_shipper_flags(users), "user_id", "left")
        .where(~coalesce("is_shipper", lit(False)))
        .select(
            col("user_id").alias("poster_id"),
            when(col("is_shipper").isNull(), "unknown")
            .otherwise("other_type")
            .alias("reason"),
            "n_lines",
            size("days").cast("bigint").alias("n_days"),
            array_max("days").alias("last_day"),
        )
    )


def _shipper_flags(users: DataFrame) -> DataFrame:
    is_shipper = bool_or(col("user_type") == SHIPPER_TYPE)
    return users.groupBy("user_id").agg(is_shipper.alias("is_shipper"))


def _sum_if(condition: Column, value: Column) -> Column:
    return F.sum(when(condition, value).otherwise(0))
