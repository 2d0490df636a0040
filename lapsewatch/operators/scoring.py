"""Score profiles against idle time. Scoring needs no shuffle, except for the pooled prior."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    coalesce,
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    sequence,
    size,
    try_divide,
    when,
)

from lapsewatch.functions.arrays import with_pushdown_barrier, int_array
from lapsewatch.functions.buckets import (
    NUMERIC_ORDER,
    histogram_tail_sum,
    sum_histograms,
    histogram_total,
)
from lapsewatch.functions.days import empty_days_between, gaps_of
from lapsewatch.functions.risk import (
    RISK_CODE_THRESHOLDS,
    IDLE_BREAKPOINTS,
    loss_milli,
    risk_code,
    tail_milli,
    tail_start,
    count_breakpoints_reached,
)
from lapsewatch.operators.profiles import from_text, gap_profiles


def idle_days(last_day: Column, as_of: date | Column) -> Column:
    """Count the inactive days since ``last_day``, returning -1 if it equals ``as_of``."""
    return empty_days_between(last_day, lit(as_of))


def score_profiles(
    profiles: DataFrame, as_of: date | Column, compat: bool = False
) -> DataFrame:
    """Replace histograms with ``idle_days``, ``tail_milli``, ``loss_milli`` and ``risk_code``."""
    idle = col("idle_days")
    return (
        profiles.withColumn("idle_days", idle_days(col("last_day"), as_of))
        .withColumn("tail_start", tail_start(idle, compat))
        .withColumn(
            "tail_milli",
            with_pushdown_barrier(tail_milli("shares", "tail_start", compat)),
        )
        .withColumn("loss_milli", loss_milli(col("tail_milli"), idle))
        .withColumn("risk_code", risk_code(col("loss_milli"), compat))
        .drop("counts", "shares", "tail_start")
    )


def score_calendars(calendars: DataFrame, as_of: date | Column) -> DataFrame:
    """Score every entity with at least two active days, the minimum needed to form a gap."""
    return score_profiles(
        gap_profiles(filter_calendars_with_gaps(calendars)).drop("days"), as_of
    )


def score_text_profiles(
    profiles: DataFrame, as_of: date, compat: bool = False
) -> DataFrame:
    """Score non-empty text profiles using their stored shares, without recomputing them."""
    return score_profiles(from_text(profiles.where(col("items") != "")), as_of, compat)


def filter_calendars_with_gaps(calendars: DataFrame) -> DataFrame:
    """Return the calendars with at least two active days."""
    return calendars.where(size("days") > 1)


def filter_at_risk(scores: DataFrame) -> DataFrame:
    """Return the scores with a non-null risk code."""
    return scores.where(col("risk_code").isNotNull())


def score_idle_periods(
    profiles: DataFrame, start_date: Column, end_date: Column
) -> DataFrame:
    """Score unchanged profiles from ``start_date`` to ``end_date`` (open-ended if null).

    The loss changes only at idle-time breakpoints, so each row covers the interval from ``as_of``
    to ``valid_to``. The loss never decreases from one interval to the next.
    """
    last_day = col("last_day")
    interval = col("stretch")
    breakpoints = int_array(IDLE_BREAKPOINTS)
    idle_at_start = idle_days(last_day, col("as_of"))
    idle_at_end = coalesce(
        idle_days(last_day, col("valid_to")), lit(IDLE_BREAKPOINTS[-1])
    )
    intervals = sequence(
        count_breakpoints_reached(idle_at_start), count_breakpoints_reached(idle_at_end)
    )
    interval_bounds = {
        "as_of": greatest("as_of", last_day + get(breakpoints, interval - 1) + 1),
        "valid_to": least("valid_to", last_day + get(breakpoints, interval)),
    }
    exploded = (
        profiles.withColumns({"as_of": start_date, "valid_to": end_date.cast("date")})
        .where(col("as_of") <= coalesce("valid_to", "as_of"))
        .withColumn("stretch", explode(intervals))
        .withColumns(interval_bounds)
    )
    return score_profiles(exploded.drop("stretch"), col("as_of"))


def upcoming_onsets(
    calendars: DataFrame, as_of: date, key: str = "shipper_id"
) -> DataFrame:
    """Project the first date from ``as_of`` when continued inactivity yields each code or worse."""
    onsets = (
        F.min(when(col("risk_code") <= code, col("as_of"))).alias(f"code{code}_on")
        for code in sorted(RISK_CODE_THRESHOLDS, reverse=True)
    )
    projected = score_idle_periods(
        gap_profiles(filter_calendars_with_gaps(calendars)), lit(as_of), lit(None)
    )
    return projected.groupBy(key, "last_day").agg(*onsets)


def score_exact_gaps(calendars: DataFrame, as_of: date) -> DataFrame:
    """Compute ``loss`` as the fraction of an entity's gaps shorter than its current idle time."""
    days = col("days")
    metrics = {
        "n_gaps": size(days).cast("bigint") - 1,
        "idle_days": idle_days(array_max(days), as_of),
    }
    shorter_gaps = F.filter(gaps_of(days), lambda gap: gap < col("idle_days"))
    return (
        filter_calendars_with_gaps(calendars)
        .withColumns(metrics)
        .withColumn("n_shorter", size(shorter_gaps).cast("bigint"))
        .withColumn("loss", col("n_shorter") / col("n_gaps"))
        .drop("days")
    )


def score_with_prior(
    calendars: DataFrame, as_of: date, prior_gaps: float = 5
) -> DataFrame:
    """Compute ``loss`` smoothed with ``prior_gaps`` pseudo-counts from the pooled distribution."""
    profiles = gap_profiles(calendars)
    n_gaps = histogram_total("counts")
    n_tail = histogram_tail_sum("counts", "tail_start")
    prior = (
        profiles.agg(sum_histograms("counts").alias("counts"))
        .withColumn("tail_start", explode(int_array(NUMERIC_ORDER)))
        .select("tail_start", try_divide(n_tail, n_gaps).alias("prior_tail"))
    )
    tail = (col("n_tail") + prior_gaps * col("prior_tail")) / (
        col("n_gaps") + prior_gaps
    )
    return (
        profiles.withColumn("idle_days", idle_days(col("last_day"), as_of))
        .withColumn("tail_start", tail_start(col("idle_days")))
        .withColumns({"n_gaps": n_gaps, "n_tail": n_tail})
        # Small enough to broadcast: one row per bucket.
        .join(broadcast(prior), "tail_start")
        .withColumn("loss", 1 - tail)
        .drop("tail_start", "days", "last_day", "counts", "shares")
    )
