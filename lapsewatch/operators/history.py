"""Point-in-time score history, where each score uses only the activity up to its own date.

A profile changes only on an active day. Cumulative bucket counts therefore give all past profiles
in one pass, and the cost scales with active days plus output rows rather than their product.
"""

from bisect import bisect_left
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    explode,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    struct,
    transform,
    when,
    zip_with,
)

from lapsewatch.dates import DayWindow
from lapsewatch.functions.arrays import array_sum, int_array
from lapsewatch.functions.buckets import bucket_ord, build_histogram
from lapsewatch.functions.days import collect_calendar, empty_days_between
from lapsewatch.functions.risk import RISK_CODE_THRESHOLDS, NO_CODE
from lapsewatch.operators.activity import active_day_rows
from lapsewatch.operators.profiles import with_shares
from lapsewatch.operators.scoring import (
    filter_at_risk,
    score_calendars,
    score_profiles,
    score_idle_periods,
)

STATES = (NO_CODE, *sorted(RISK_CODE_THRESHOLDS))


def historical_profiles(calendars: DataFrame, key: str = "shipper_id") -> DataFrame:
    """Return every profile version per subject, each valid over ``[last_day, next_day)``."""
    window_sql = f"PARTITION BY `{key}` ORDER BY day ROWS UNBOUNDED PRECEDING"
    return with_shares(
        active_day_rows(calendars)
        .where(col("prev_day").isNotNull())
        .withColumn(
            "bucket_ord", bucket_ord(empty_days_between(col("prev_day"), col("day")))
        )
        .withColumn(
            "counts",
            build_histogram(
                lambda b: f"count_if(bucket_ord = {b}) OVER ({window_sql})"
            ),
        )
        .select(key, col("day").alias("last_day"), "next_day", "counts")
    )


def score_on_dates(
    calendars: DataFrame, dates: Iterable[date], key: str = "shipper_id"
) -> DataFrame:
    """Score subjects on each ``as_of`` date. ``next_day`` is the first active day after it."""
    score_dates = sorted(set(dates))
    offsets = [(day - score_dates[0]).days for day in score_dates]
    index_lookup = int_array(
        bisect_left(offsets, offset) for offset in range(offsets[-1] + 1)
    )

    def count_dates_before(day: Column) -> Column:
        offset = datediff(day, lit(score_dates[0]))
        index = when(offset < 0, 0).otherwise(get(index_lookup, offset))
        return coalesce(index, lit(len(score_dates)))

    begin, end = col("begin"), col("end")
    profiles_by_date = (
        historical_profiles(calendars, key)
        .withColumn("begin", count_dates_before(col("last_day")))
        .withColumn("end", count_dates_before(col("next_day")))
        .where(end > begin)
        .withColumn(
            "offset", explode(F.slice(int_array(offsets), begin + 1, end - begin))
        )
        .withColumn("as_of", date_add(lit(score_dates[0]), col("offset")))
    )
    return score_profiles(profiles_by_date.drop("begin", "end", "offset"), col("as_of"))


def inactivity_code_intervals(
    calendars: DataFrame, end_date: date, key: str = "shipper_id"
) -> DataFrame:
    """Return the validity interval of each risk code that an idle period reached by ``end_date``.

    ``next_day`` is the active day that ended the idle period, or null if it is ongoing.
    """
    # With at most 0 idle days, the tail covers the whole profile, so no risk code is assigned.
    gap_days = empty_days_between(col("last_day"), col("next_day"))
    profiles = historical_profiles(calendars, key).where(
        gap_days.isNull() | (gap_days > 1)
    )
    interval_end = least(date_sub("next_day", 1), lit(end_date))
    return (
        filter_at_risk(score_idle_periods(profiles, col("last_day"), interval_end))
        .groupBy(key, "next_day", "risk_code")
        .agg(F.min("as_of").alias("valid_from"), F.max("valid_to").alias("valid_to"))
    )


def code_periods(
    calendars: DataFrame, period: DayWindow, key: str = "shipper_id"
) -> DataFrame:
    """Return the maximal intervals within ``period`` in which a subject had the same risk code.

    The code only worsens during inactivity, and active days have no code. Each idle period thus
    yields at most one interval per code, and intervals of different idle periods are never adjacent.
    """
    valid_from = greatest("valid_from", lit(period.first)).alias("valid_from")
    return (
        inactivity_code_intervals(calendars, period.end, key)
        .where(col("valid_to") >= period.first)
        .select(key, valid_from, "valid_to", "risk_code")
        .withColumn("is_current", col("valid_to") == period.end)
    )


def code_transitions(scores: DataFrame, key: str = "shipper_id") -> DataFrame:
    """Count risk code transitions between consecutive scoring dates."""
    from_code_window = Window.partitionBy("from_code")
    return (
        _with_transitions(scores, key)
        .where(col("from_code").isNotNull())
        .groupBy("from_code", "to_code")
        .agg(count("*").alias("n_moves"), count_distinct(key).alias("n_shippers"))
        .withColumn(
            "move_share", col("n_moves") / F.sum("n_moves").over(from_code_window)
        )
    )


def forecast_states(
    scores: DataFrame, as_of: date, steps: int, key: str = "shipper_id"
) -> DataFrame:
    """Forecast the ``expected`` subject count per ``risk_code`` and ``step`` with a Markov chain.

    The scores are aggregated into a small, constant transition matrix, which is applied repeatedly
    to the state counts on ``as_of``. A state with no observed outgoing transitions is absorbing.
    """

    def state_counts_sql(condition: str) -> str:
        sum_exprs = (
            f"sum(if({condition} AND to_code = {state}, n, 0))" for state in STATES
        )
        return f"array({', '.join(f'coalesce({expr}, 0)' for expr in sum_exprs)})"

    def normalise_row(counts: Column, source: Column) -> Column:
        identity_row = transform(
            counts, lambda _, target: (target == source).cast("double")
        )
        probabilities = transform(counts, lambda n: n / array_sum(counts))
        return when(array_sum(counts) == 0, identity_row).otherwise(probabilities)

    def apply_transition(counts: Column, _step: Column) -> Column:
        flows = zip_with(
            counts, "matrix", lambda n, row: transform(row, lambda prob: n * prob)
        )
        zeros = array_repeat(lit(0.0), len(STATES))
        return aggregate(
            flows, zeros, lambda acc, row: zip_with(acc, row, lambda a, b: a + b)
        )

    matrix_sql = f"array({', '.join(state_counts_sql(f'from_code = {state}') for state in STATES)})"
    expected = aggregate(
        array_repeat(lit(0), col("step")), col("now"), apply_transition
    )
    by_state = arrays_zip(
        int_array(STATES).alias("risk_code"), expected.alias("expected")
    )
    return (
        _with_transitions(scores, key)
        .groupBy("from_code", "to_code", (col("as_of") == as_of).alias("is_now"))
        .agg(count("*").alias("n"))
        .select(
            F.expr(state_counts_sql("is_now")).cast("array<double>").alias("now"),
            transform(F.expr(matrix_sql), normalise_row).alias("matrix"),
        )
        .withColumn("step", explode(int_array(range(steps + 1))))
        .select("step", inline(by_state))
    )


def changes_between_runs(
    messages: DataFrame, old_date: date, new_date: date
) -> DataFrame:
    """Return shippers whose code changed between two runs, each using rows delivered by its date."""

    def build_snapshot(as_of: date) -> Column:
        known_day = when(greatest("dt", "post_day") <= as_of, col("post_day"))
        return struct(
            lit(as_of).alias("as_of"), collect_calendar(known_day).alias("days")
        )

    def get_run_value(as_of: date, col_name: str) -> Column:
        return F.max(when(col("as_of") == as_of, col(col_name)))

    snapshots = (
        messages.where((col("dt") <= new_date) & (col("post_day") <= new_date))
        .dropna(subset="shipper_id")
        .groupBy("shipper_id")
        .agg(array(build_snapshot(old_date), build_snapshot(new_date)).alias("runs"))
        .select("shipper_id", inline("runs"))
    )
    old_code = col("old_code")
    new_code = col("new_code")
    change_kind = when(old_code.isNull(), "entered").when(new_code.isNull(), "cleared")
    change_kind = change_kind.when(new_code < old_code, "worse").otherwise("better")
    return (
        score_calendars(snapshots, col("as_of"))
        .groupBy("shipper_id")
        .agg(
            get_run_value(old_date, "risk_code").alias("old_code"),
            get_run_value(new_date, "risk_code").alias("new_code"),
            get_run_value(new_date, "loss_milli").alias("loss_milli"),
        )
        .where(~old_code.eqNullSafe(new_code))
        .select(
            "shipper_id",
            old_code,
            new_code,
            change_kind.alias("change_kind"),
            "loss_milli",
        )
    )


def _with_transitions(scores: DataFrame, key: str) -> DataFrame:
    """Add ``to_code``, the state on each date, and ``from_code``, the previous state or null."""
    date_window = Window.partitionBy(key).orderBy("as_of")
    states = scores.withColumn("to_code", coalesce("risk_code", lit(NO_CODE)))
    return states.withColumn("from_code", lag("to_code").over(date_window))
