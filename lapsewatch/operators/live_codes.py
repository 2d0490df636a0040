"""Incremental daily risk-code changes, from a fixed-size state per shipper and new active days.

The state holds a shipper's ``counts`` and its last few active days, ``recent``. Lateness is bounded
by the grace period, so a late-arriving day can only fall between those days. The state also holds
the last ``reported`` change, and ``due_on``, the date of the next change if no activity arrives.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_position,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    date_sub,
    get,
    lag,
    lead,
    least,
    lit,
    nvl,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from lapsewatch.functions.buckets import bucket_counts, bucket_ord, build_histogram
from lapsewatch.functions.days import empty_days_between, gaps_of, merge_calendars
from lapsewatch.operators.profiles import with_shares
from lapsewatch.operators.scoring import score_idle_periods

STATE_SCHEMA = (
    "shipper_id bigint, counts array<bigint>, recent array<date>, "
    "reported struct<change_no: int, code: int>, due_on date"
)


def join_state_with_arrivals(state: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return one row per shipper with its state and ``arrived``, a sorted array of unseen days.

    ``arrivals`` has one row per ``shipper_id`` and active ``day``, with its ``known_on`` date.
    """
    arrival = when(col("day").isNotNull(), struct("known_on", "day"))
    new_arrivals = F.filter(
        "arrived", lambda entry: ~array_contains("recent", entry["day"])
    )
    return (
        state.unionByName(arrivals, allowMissingColumns=True)
        .groupBy("shipper_id")
        .agg(
            coalesce(F.max("counts"), build_histogram(lambda _: "0L")).alias("counts"),
            coalesce(F.max("recent"), array()).alias("recent"),
            F.max("reported").alias("reported"),
            sort_array(collect_list(arrival)).alias("arrived"),
        )
        .withColumn("arrived", new_arrivals)
    )


def code_changes(
    shippers: DataFrame, since: date, open_day: date, grace_days: int
) -> DataFrame:
    """Return risk-code changes from ``since`` on, including those projected if no activity arrives.

    A change ``is_certain`` if it falls before ``open_day``, or if it coincides with a posting so
    recent that no additional active day could give the shipper a risk code.
    """
    next_known_on = lead("known_on").over(
        Window.partitionBy("shipper_id").orderBy("step")
    )
    profiles = _profiles_by_step(shippers, since, grace_days).withColumn(
        "next_on", next_known_on
    )
    window = Window.partitionBy("shipper_id").orderBy("as_of")
    is_first = row_number().over(window) == 1
    old_code = when(is_first, col("reported.code")).otherwise(
        lag("risk_code").over(window)
    )
    change_no = nvl("reported.change_no", lit(0)) + row_number().over(window)
    return (
        score_idle_periods(profiles, col("known_on"), date_sub("next_on", 1))
        .withColumn("old_code", old_code)
        .where(~col("old_code").eqNullSafe(col("risk_code")))
        .select(
            "shipper_id",
            change_no.alias("change_no"),
            col("as_of").alias("changed_on"),
            "old_code",
            col("risk_code").alias("new_code"),
            "loss_milli",
            ((col("as_of") < open_day) | (col("idle_days") <= 0)).alias("is_certain"),
        )
    )


def updated_state(
    shippers: DataFrame, changes: DataFrame, grace_days: int
) -> DataFrame:
    """Return each shipper's state after the ``changes`` flagged ``is_certain`` are reported."""
    change = struct("change_no", col("new_code").alias("code"))
    change_summary = changes.groupBy("shipper_id").agg(
        F.max(when(col("is_certain"), change)).alias("latest"),
        F.min(when(~col("is_certain"), col("changed_on"))).alias("due_on"),
    )
    days = col("days")
    recent_histograms = {
        "before": bucket_counts(gaps_of(col("recent"))),
        "after": bucket_counts(gaps_of(days)),
    }
    counts = build_histogram(lambda b: f"counts[{b}] - before[{b}] + after[{b}]")
    # Retain all active days within the grace period, plus the preceding one.
    recent = _trailing_slice(days, size(days), grace_days + 2)
    return (
        shippers.withColumn("days", merge_calendars(col("arrived.day"), col("recent")))
        .withColumns(recent_histograms)
        .select(
            "shipper_id", counts.alias("counts"), recent.alias("recent"), "reported"
        )
        .join(change_summary, "shipper_id", "left")
        .withColumn("reported", coalesce("latest", "reported"))
        .drop("latest")
    )


def _profiles_by_step(shippers: DataFrame, since: date, grace_days: int) -> DataFrame:
    """Return each shipper's stored profile as ``step`` 0, then its profile after each arrival.

    A new day adds a gap to each of its previously seen neighbours and removes the gap between those
    two. Running sums of these deltas produce every profile in a single pass.
    """
    initial = struct(lit(since).alias("known_on"), lit(None).cast("date").alias("day"))
    n_seen = size("recent") + col("step")
    # Between a day and its neighbour, only days within the grace period of either can arrive.
    nearby_days = sort_array(_trailing_slice(col("seen"), n_seen, 2 * grace_days + 2))
    steps = (
        shippers.withColumn("seen", concat("recent", "arrived.day"))
        .select(
            "*", posexplode(array_prepend("arrived", initial)).alias("step", "arrival")
        )
        .select(
            "shipper_id",
            "counts",
            "reported",
            "step",
            "arrival.*",
            n_seen.alias("n_seen"),
            nearby_days.alias("nearby"),
        )
    )

    day = col("day")
    index = array_position("nearby", day).cast("int") - 1
    neighbour_cols = {
        "below": get("nearby", index - 1),
        "above": get("nearby", index + 1),
        "last_day": array_max("nearby"),
    }
    gap_cols = {
        "gap_below": bucket_ord(empty_days_between(col("below"), day)),
        "gap_above": bucket_ord(empty_days_between(day, col("above"))),
        "gap_split": bucket_ord(empty_days_between(col("below"), col("above"))),
    }

    def running_count(b: int) -> str:
        delta = (
            f"int(gap_below <=> {b}) + int(gap_above <=> {b}) - int(gap_split <=> {b})"
        )
        window_spec = "PARTITION BY shipper_id ORDER BY step ROWS UNBOUNDED PRECEDING"
        return f"counts[{b}] + sum({delta}) OVER ({window_spec})"

    step_gaps = steps.withColumns(neighbour_cols).withColumns(gap_cols)
    return with_shares(
        step_gaps.withColumn("counts", build_histogram(running_count)).where(
            "n_seen > 1"
        )
    )


def _trailing_slice(values: Column, end: Column, length: int) -> Column:
    """Return up to ``length`` trailing elements of the first ``end`` elements of ``values``."""
    slice_length = least(end, lit(length))
    return F.slice(values, end - slice_length + 1, slice_length)
