"""Posting cadence statistics, per entity and in aggregate."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    array_prepend,
    array_size,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    desc,
    element_at,
    flatten,
    floor,
    get,
    greatest,
    lit,
    posexplode,
    posexplode_outer,
    product,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from lapsewatch.functions.arrays import array_sum
from lapsewatch.functions.buckets import (
    BUCKET_LOWER_BOUNDS,
    bucket_counts,
    bucket_label,
    bucket_ord,
    share_milli,
    sum_histograms,
)
from lapsewatch.functions.days import empty_days_between, gaps_of
from lapsewatch.operators import activity
from lapsewatch.operators.scoring import idle_days, filter_calendars_with_gaps


def idle_summary(shippers: DataFrame, calendars: DataFrame, as_of: date) -> DataFrame:
    """Return each shipper's active date range and idle time, including those who never posted."""
    idle = idle_days(array_max("days"), as_of)
    return shippers.join(calendars, "shipper_id", "left").select(
        "shipper_id",
        coalesce(array_size("days"), lit(0)).cast("bigint").alias("n_days"),
        array_min("days").alias("first_day"),
        array_max("days").alias("last_day"),
        idle.alias("idle_days"),
        bucket_ord(idle).alias("idle_bucket_ord"),
    )


def activity_sessions(
    calendars: DataFrame, as_of: date, timeout_days: int = BUCKET_LOWER_BOUNDS[-1]
) -> DataFrame:
    """Return one row per session of active days, splitting on gaps of ``timeout_days`` or more."""
    days = col("days")
    boundaries = transform(
        gaps_of(days), lambda gap, i: when(gap >= timeout_days, i + 1)
    )

    def build_session(start: Column, end: Column) -> Column:
        return struct(
            days[start].alias("first_day"),
            days[end - 1].alias("last_day"),
            (end - start).cast("bigint").alias("n_days"),
            empty_days_between(days[end - 1], get(days, end)).alias("gap_after"),
        )

    sessions = zip_with(
        array_prepend("cuts", 0), array_append("cuts", size(days)), build_session
    )
    within_timeout = idle_days(col("last_day"), as_of) < timeout_days
    return (
        calendars.withColumn("cuts", array_compact(boundaries))
        .select("*", posexplode(sessions).alias("index", "spell"))
        .select("*", (col("index") + 1).alias("spell_no"), "spell.*")
        .withColumn("is_open", col("gap_after").isNull() & within_timeout)
        .drop("days", "cuts", "index", "spell")
    )


def gap_statistics(calendars: DataFrame) -> DataFrame:
    """Compute gap mean, stddev, exact percentiles and longest daily streak per entity with gaps."""
    gaps = col("gaps")
    sorted_gaps = col("ascending")
    n_gaps = size(gaps).cast("bigint")
    total = col("total")
    sum_of_squares = array_sum(transform(gaps, lambda gap: gap.cast("bigint") * gap))

    def percentile(percent: int) -> Column:
        return element_at(sorted_gaps, ceil(n_gaps * percent / 100).cast("int"))

    def update_streak(acc: Column, gap: Column) -> Column:
        current = when(gap == 0, acc["current"] + 1).otherwise(1)
        return struct(
            current.alias("current"), greatest(acc["best"], current).alias("best")
        )

    initial_streak = struct(lit(1).alias("current"), lit(1).alias("best"))
    statistics = {
        "n_gaps": n_gaps,
        "mean_gap": total / n_gaps,
        "sd_gap": sqrt(n_gaps * sum_of_squares - total * total) / n_gaps,
        "median_gap": percentile(50),
        "p90_gap": percentile(90),
        "max_gap": percentile(100),
        "longest_streak": aggregate(gaps, initial_streak, update_streak)["best"],
    }
    return (
        filter_calendars_with_gaps(calendars)
        .withColumn("gaps", gaps_of(col("days")))
        .withColumns({"ascending": sort_array(gaps), "total": array_sum(gaps)})
        .withColumns(statistics)
        .drop("days", "gaps", "ascending", "total")
    )


def gap_distribution_by_type(calendars: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate gap histograms by user type. A poster counts under every type it has ever had."""
    user_types = (
        users.select(col("user_id").alias("shipper_id"), "user_type")
        .dropna()
        .distinct()
    )
    return (
        calendars.select(
            "shipper_id", bucket_counts(gaps_of(col("days"))).alias("counts")
        )
        .join(user_types, "shipper_id")
        .select("user_type", posexplode_outer("counts").alias("bucket_ord", "cnt"))
        .where(col("cnt") > 0)
        .groupBy("user_type", "bucket_ord")
        .agg(F.sum("cnt").alias("n_gaps"), count("*").alias("n_users"))
        .withColumn("all_gaps", F.sum("n_gaps").over(Window.partitionBy("user_type")))
        .withColumn("pct_milli", share_milli("n_gaps", "all_gaps"))
        .drop("all_gaps")
    )


def survival_curve(calendars: DataFrame, as_of: date) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of gap lengths; ongoing gaps are right-censored."""
    duration = empty_days_between(col("day"), coalesce("next_day", lit(as_of)))
    gap_counts = (
        activity.active_day_rows(calendars)
        .groupBy(duration.alias("gap_days"))
        .agg(count("*").alias("n_waits"), count("next_day").alias("n_returned"))
    )
    # The unpartitioned windows sort at most one row per day of the observation period.
    step_survival = 1 - col("n_returned") / col("n_waiting")
    return (
        gap_counts.withColumn(
            "n_waiting", F.sum("n_waits").over(Window.orderBy(desc("gap_days")))
        )
        .where(col("n_returned") > 0)
        .withColumn("survival", product(step_survival).over(Window.orderBy("gap_days")))
        .select("gap_days", "n_waiting", "n_returned", "survival")
    )


def compare_merge_to_rebuild(
    messages: DataFrame, as_of: date, period_days: int
) -> DataFrame:
    """Compare per-bucket gap counts of merged delivery-period profiles with a full rebuild.

    Merging adds no gap between two periods, so long gaps are missed and losses are overestimated.
    """
    period = floor(datediff(lit(as_of), "dt") / period_days)
    delivered = messages.where(col("dt") <= as_of).withColumn("period", period)
    all_days = sort_array(array_distinct(flatten(collect_list("days"))))
    counts = bucket_counts(gaps_of(col("days")))
    totals = (
        sum_histograms(name).alias(name) for name in ("rebuilt_gaps", "merged_gaps")
    )
    return (
        activity.build_calendars(delivered, ["shipper_id", "period"], "post_day", as_of)
        .withColumn("counts", counts)
        .groupBy("shipper_id")
        .agg(all_days.alias("days"), sum_histograms("counts").alias("merged_gaps"))
        .withColumn("rebuilt_gaps", counts)
        .agg(arrays_zip(*totals).alias("totals"))
        .select(posexplode("totals").alias("bucket_ord", "total"))
        .select(
            "bucket_ord", bucket_label(col("bucket_ord")).alias("bucket"), "total.*"
        )
        .fillna(0)
        .withColumn("found_share", try_divide("merged_gaps", "rebuilt_gaps"))
    )
