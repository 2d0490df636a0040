"""Counts of active subjects over time.

Calendar days are deduplicated per subject, so exact distinct counts are plain sums over calendars.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    dayofweek,
    explode,
    explode_outer,
    greatest,
    inline,
    lit,
    months_between,
    percentile,
    stack,
    struct,
    trunc,
    try_divide,
    when,
)

from lapsewatch.dates import DayWindow
from lapsewatch.functions.days import active_months
from lapsewatch.operators.accounts import SHIPPER_TYPE
from lapsewatch.operators.activity import active_day_rows


def cohort_retention(calendars: DataFrame, users: DataFrame) -> DataFrame:
    """Compute the share of each monthly shipper cohort that was active in each month from signup."""
    members = (
        users.groupBy(col("user_id").alias("shipper_id"))
        .agg(
            trunc(F.min("registered_at").cast("date"), "month").alias("cohort_month"),
            bool_or(col("user_type") == SHIPPER_TYPE).alias("is_shipper"),
        )
        .where(col("is_shipper") & col("cohort_month").isNotNull())
    )
    cohort_sizes = members.groupBy("cohort_month").agg(count("*").alias("cohort_size"))
    months_since = months_between("month", "cohort_month").cast("int")
    return (
        members.join(
            calendars.withColumn("days", active_months(col("days"))), "shipper_id"
        )
        .select("cohort_month", explode_outer("days").alias("month"))
        .where(col("month") >= col("cohort_month"))
        .groupBy("cohort_month", "month")
        .agg(count("*").alias("n_active"))
        # Small enough to broadcast: one row per calendar month.
        .join(broadcast(cohort_sizes), "cohort_month")
        .select(
            "cohort_month",
            months_since.alias("months_since"),
            "cohort_size",
            "n_active",
            (col("n_active") / col("cohort_size")).alias("retention"),
        )
    )


def monthly_lifecycle(calendars: DataFrame, period: DayWindow) -> DataFrame:
    """Count new, retained, returned and dropped subjects for each month overlapping ``period``."""
    month = col("day")
    next_month = add_months("day", 1)
    status = when(col("prev_day").isNull(), "new")
    status = status.when(add_months("prev_day", 1) == month, "retained").otherwise(
        "returned"
    )
    churn_status = when(~col("next_day").eqNullSafe(next_month), "dropped")
    transitions = active_day_rows(
        calendars.select(active_months(col("days")).alias("days"))
    ).select(
        stack(lit(2), month, status, next_month, churn_status).alias(
            "month_start", "movement"
        )
    )
    date_spine = period.frame(calendars.sparkSession, "day")

    def count_status(label: str) -> Column:
        return count_if(col("movement") == label)

    new, retained, returned, dropped = map(
        count_status, ("new", "retained", "returned", "dropped")
    )
    return (
        transitions.where(
            col("month_start").between(period.first.replace(day=1), period.end)
        )
        .union(date_spine.select(trunc("day", "month"), lit(None)))
        .groupBy("month_start")
        .agg(
            (new + retained + returned).alias("n_active"),
            new.alias("n_new"),
            retained.alias("n_retained"),
            returned.alias("n_returned"),
            dropped.alias("n_dropped"),
            try_divide(dropped, dropped + retained).alias("churn_rate"),
        )
    )


def rolling_active(
    calendars: DataFrame, period: DayWindow, lengths: Sequence[int]
) -> DataFrame:
    """Count, per day, the subjects active in each rolling window and those dormant in all of them.

    A subject enters a window when it posts after being inactive for longer than the window, and
    exits when its latest posting falls out of it. Cumulative sums of these deltas give exact counts.
    """
    day = col("day")

    def count_long_gaps(start_col: str, end_col: str, length: int) -> Column:
        return count_if(coalesce(datediff(end_col, start_col) > length, lit(True)))

    def build_delta(as_of: Column, measure: str, delta: Column) -> Column:
        return struct(
            as_of.alias("day"), lit(measure).alias("measure"), delta.alias("change")
        )

    deltas = [build_delta(day, "ever_active", count_if(col("prev_day").isNull()))]
    measures = [f"active_{length}" for length in lengths]
    for measure, length in zip(measures, lengths):
        deltas.append(
            build_delta(day, measure, count_long_gaps("prev_day", "day", length))
        )
        deltas.append(
            build_delta(
                day + length, measure, -count_long_gaps("day", "next_day", length)
            )
        )
    daily_deltas = (
        active_day_rows(calendars)
        .groupBy(day)
        .agg(array(*deltas).alias("changes"))
        .select(inline("changes"))
        .where(day <= period.end)
        .unionByName(
            period.frame(calendars.sparkSession, "day"), allowMissingColumns=True
        )
    )

    def running_total(measure: str) -> Column:
        net_change = F.sum(when(col("measure") == measure, col("change")).otherwise(0))
        # The unpartitioned window is safe: one row per day of the period.
        return F.sum(net_change).over(Window.orderBy("as_of"))

    dormant = running_total("ever_active") - running_total(f"active_{max(lengths)}")
    return (
        daily_deltas.withColumn("as_of", greatest(day, lit(period.first)))
        .groupBy("as_of")
        .agg(
            *(running_total(measure).alias(measure) for measure in measures),
            dormant.alias("n_dormant"),
        )
    )


def detect_activity_dips(
    calendars: DataFrame,
    period: DayWindow,
    log_period: DayWindow,
    weeks: int = 8,
    threshold: float = 0.75,
) -> DataFrame:
    """Compare daily active subjects with the same weekday's median over the previous ``weeks``.

    ``is_lull`` is true if the ratio is below ``threshold``, e.g. on holidays or when data is missing.
    Only days in ``log_period`` count towards the median, which is null until half of the weeks are
    covered. ``is_lull`` is null unless the median is positive.
    """
    extended_period = DayWindow(period.start - timedelta(weeks=weeks), period.end)
    day = col("day")
    # The window input is small: one row per day of the extended period.
    lookback = Window.partitionBy(dayofweek(day)).orderBy(day).rowsBetween(-weeks, -1)
    observed = when(log_period.holds(day), col("n_active"))
    has_baseline = 2 * count(observed).over(lookback) >= weeks
    return (
        calendars.select(explode("days").alias("day"), lit(True).alias("active"))
        .where(extended_period.holds(day))
        .unionByName(
            extended_period.frame(calendars.sparkSession, "day"),
            allowMissingColumns=True,
        )
        .groupBy(day)
        .agg(count("active").alias("n_active"))
        .withColumn(
            "usual_active", when(has_baseline, percentile(observed, 0.5).over(lookback))
        )
        .where(period.holds(day))
        .withColumn("activity_ratio", try_divide("n_active", "usual_active"))
        .withColumn("is_lull", col("activity_ratio") < threshold)
    )
