"""Approximate aggregations using mergeable sketches whose size is independent of data volume."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    collect_list,
    count,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    stack,
    theta_difference,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    trunc,
    unix_date,
    when,
)

from lapsewatch.dates import DayWindow
from lapsewatch.functions.arrays import int_array

# 2^14 entries per sketch give a standard error of about 0.8%.
SKETCH_BITS = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000
# Number of frequent-item counters; keeps the count error under 0.03% of all rows.
TRACKED_KEYS = 10_000
# Per-partition sketches are first merged into this many groups, so no single task reads them all.
MERGE_GROUPS = 512


def build_daily_sketches(postings: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the ``shippers`` active on each ``post_day``."""
    sketch = hll_sketch_agg("shipper_id", SKETCH_BITS)
    return postings.groupBy("post_day").agg(sketch.alias("shippers"))


def estimate_rolling_distinct_counts(
    sketches: DataFrame, period: DayWindow, window_lengths: Sequence[int]
) -> DataFrame:
    """Estimate distinct shippers for each window length ending on each day of ``period``.

    Days are partitioned into blocks of one window length. Each window is a suffix of one block plus
    a prefix of the next, so two running unions cover all windows regardless of their length.
    """
    scan_range = DayWindow(period.start - timedelta(max(window_lengths)), period.end)
    day = col("post_day")
    length = col("window_days")
    block_window = Window.partitionBy(length, floor(unix_date(day) / length))

    def running_union(order: Column) -> Column:
        # An empty union has Spark's default sketch size and would not merge with the others.
        running_window = block_window.orderBy(order)
        union = hll_union_agg("shippers").over(running_window)
        return when(count("shippers").over(running_window) > 0, union)

    window_ends = stack(lit(2), day, "up_to_day", day + length - 1, "from_day")
    partials = (
        scan_range.frame(sketches.sparkSession, "post_day")
        .join(sketches.where(scan_range.holds(day)), "post_day", "left")
        .withColumn("window_days", explode(int_array(window_lengths)))
        .withColumn("up_to_day", running_union(day))
        .withColumn("from_day", running_union(day.desc()))
        .select(length, window_ends.alias("as_of", "half"))
    )
    estimate = hll_sketch_estimate(hll_union_agg("half")).alias("approx_shippers")
    return (
        partials.where(period.holds(col("as_of")))
        .groupBy("as_of", "window_days")
        .agg(estimate)
    )


def build_monthly_sketches(postings: DataFrame) -> DataFrame:
    """Build a theta sketch, which supports intersection, of active ``shippers`` per ``month``."""
    sketch = theta_sketch_agg("shipper_id", SKETCH_BITS).alias("shippers")
    return postings.groupBy(trunc("post_day", "month").alias("month")).agg(sketch)


def estimate_month_overlap(sketches: DataFrame) -> DataFrame:
    """Estimate retained and churned shippers for each month pair, without a shipper-level join."""
    following_window = Window.orderBy("month").rowsBetween(1, Window.unboundedFollowing)
    month_pairs = sketches.select(
        col("month").alias("from_month"),
        collect_list("month").over(following_window).alias("later_months"),
    ).select("from_month", explode("later_months").alias("to_month"))
    retained = theta_intersection("before", "after")
    churned = theta_difference("before", "after")
    return (
        month_pairs.join(sketches.toDF("from_month", "before"), "from_month")
        .join(sketches.toDF("to_month", "after"), "to_month")
        .select(
            "from_month",
            "to_month",
            theta_sketch_estimate(retained).alias("approx_kept"),
            theta_sketch_estimate(churned).alias("approx_gone"),
        )
    )


def estimate_monthly_gap_percentiles(
    gaps: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of the gaps that ended in each month."""
    fractions = [percent / 100 for percent in percentiles]
    estimates = percentile_approx("gap_days", fractions, PERCENTILE_ACCURACY)
    by_percentile = arrays_zip(int_array(percentiles).alias("pct"), "approx_gap")
    return (
        gaps.groupBy(trunc("day", "month").alias("month_start"))
        .agg(count("*").alias("n_gaps"), estimates.alias("approx_gap"))
        .select("month_start", "n_gaps", inline(by_percentile))
        .select("month_start", "pct", "n_gaps", "approx_gap")
    )


def find_heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Find keys whose estimated count is at least ``min_share`` of all rows, in a single pass.

    Each partition is summarised by a frequent-items sketch, which avoids a shuffle by key.
    """
    sketch = call_function("approx_top_k_accumulate", col(key), lit(TRACKED_KEYS))
    merged_sketch = call_function(
        "approx_top_k_combine", col("summary"), lit(TRACKED_KEYS)
    )
    # At most 1 / min_share keys can qualify; twice that leaves room for overestimates.
    top_k = call_function(
        "approx_top_k_estimate", col("summary"), lit(int(2 / min_share))
    )
    return (
        df.dropna(subset=key)
        .withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(sketch.alias("summary"), count("*").alias("n"))
        # Group by a constant so empty input yields no group; Spark fails on merging zero sketches.
        .groupBy(lit("all"))
        .agg(merged_sketch.alias("summary"), F.sum("n").alias("total_rows"))
        .select(inline(top_k).alias(key, "approx_rows"), "total_rows")
        .where(col("approx_rows") >= col("total_rows") * min_share)
    )
