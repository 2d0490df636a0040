"""Evaluate historical scores against observed outcomes.

A *case* is a subject scored at a cutoff. It ``lapsed`` if it had no active day within the following
horizon. Every metric first counts cases per score. Losses have about a thousand distinct values and
idle times one per calendar day, so cumulative sums run over these small aggregates, not the cases.
"""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    floor,
    lit,
    nvl,
    try_divide,
    when,
)

from lapsewatch.dates import DayWindow
from lapsewatch.functions.arrays import int_array
from lapsewatch.functions.buckets import MILLI
from lapsewatch.functions.days import days_up_to, first_day_after, recent_days
from lapsewatch.functions.risk import LOST_AFTER_DAYS, NO_CODE
from lapsewatch.operators.history import inactivity_code_intervals, score_on_dates
from lapsewatch.operators.profiles import gap_profiles
from lapsewatch.operators.scoring import (
    score_calendars,
    score_idle_periods,
    filter_calendars_with_gaps,
)


def has_lapsed(
    next_day: Column, cutoff: Column, horizon: int = LOST_AFTER_DAYS
) -> Column:
    """Return whether the first active day after the cutoff is null or beyond the horizon."""
    return coalesce(next_day > date_add(cutoff, horizon), lit(True))


def cases_at(calendars: DataFrame, cutoff: date) -> DataFrame:
    """Build labelled cases for one cutoff. The calendars must cover the horizon after it."""
    days_to_cutoff = days_up_to(col("days"), lit(cutoff))
    return score_calendars(
        _with_outcome(calendars, cutoff).withColumn("days", days_to_cutoff), cutoff
    )


def cases_on(calendars: DataFrame, cutoffs: Iterable[date]) -> DataFrame:
    """Build labelled cases for multiple cutoffs, each with its ``as_of`` date."""
    lapsed = has_lapsed(col("next_day"), col("as_of"))
    return score_on_dates(calendars, cutoffs).withColumn("lapsed", lapsed)


def outcome_counts(cases: DataFrame, *group_cols: str | Column) -> DataFrame:
    """Return ``n_cases`` and ``n_lapsed`` per group."""
    return cases.groupBy(*group_cols).agg(*_case_count_aggregates())


def backtest(cases: DataFrame) -> DataFrame:
    """Compare the observed lapse rate with the mean predicted loss for each risk code."""
    # The unpartitioned window is safe: one row per risk code.
    total_lapsed = F.sum("n_lapsed").over(Window.partitionBy())
    return (
        cases.groupBy(coalesce("risk_code", lit(NO_CODE)).alias("risk_code"))
        .agg(*_case_count_aggregates(), (avg("loss_milli") / MILLI).alias("mean_loss"))
        .select(
            "risk_code",
            "n_cases",
            "n_lapsed",
            (col("n_lapsed") / col("n_cases")).alias("lapse_rate"),
            "mean_loss",
            try_divide("n_lapsed", total_lapsed).alias("lapsed_share"),
        )
    )


def threshold_sweep(cases: DataFrame, step: int = 10) -> DataFrame:
    """Compute precision and recall at inclusive loss thresholds spaced ``step`` thousandths apart."""
    loss_bin = (floor(col("loss_milli") / step) * step).cast("int")
    thresholds = cases.sparkSession.range(0, MILLI + 1, step, 1).selectExpr(
        "int(id)", "NULL"
    )
    binned_cases = cases.select(loss_bin.alias("threshold_milli"), "lapsed").union(
        thresholds
    )

    desc_window = Window.orderBy(desc("threshold_milli"))
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flagged = F.sum("n_cases").over(desc_window)
    true_positives = F.sum("n_lapsed").over(desc_window)
    total_lapsed = F.sum("n_lapsed").over(full_window)
    return (
        outcome_counts(binned_cases, "threshold_milli")
        .select(
            "threshold_milli",
            flagged.alias("n_flagged"),
            true_positives.alias("n_hit"),
            (total_lapsed - true_positives).alias("n_missed"),
            try_divide(true_positives, flagged).alias("precision_rate"),
            try_divide(true_positives, total_lapsed).alias("recall_rate"),
        )
        .where(col("threshold_milli") >= 0)
    )


def auc(cases: DataFrame, group_col: str, score_cols: dict[str, str]) -> DataFrame:
    """Compute the exact ROC AUC per group; ``score_cols`` maps output names to score columns.

    Uses the Mann-Whitney U statistic: for each lapsed case, count the non-lapsed cases with a lower
    score plus half of the ties. This counts all pairs without materialising them.
    """
    unpivoted = cases.unpivot(
        [group_col, "lapsed"], list(score_cols.values()), "score_name", "score"
    )
    negatives = col("n_cases") - col("n_lapsed")
    score_window = Window.partitionBy(group_col, "score_name").orderBy("score")
    concordant_pairs = col("n_lapsed") * (
        F.sum(negatives).over(score_window) - negatives / 2
    )
    area = try_divide(
        F.sum("wins"), F.sum("n_lapsed").cast("double") * F.sum(negatives)
    )
    auc_cols = (
        F.max(when(col("score_name") == column, col("area"))).alias(name)
        for name, column in score_cols.items()
    )
    return (
        outcome_counts(unpivoted, group_col, "score_name", "score")
        .repartition(group_col)
        .withColumn("wins", concordant_pairs)
        .groupBy(group_col, "score_name")
        .agg(
            *(F.sum(name).alias(name) for name in ("n_cases", "n_lapsed")),
            area.alias("area"),
        )
        .groupBy(group_col, "n_cases", "n_lapsed")
        .agg(*auc_cols)
    )


def compare_windows(
    calendars: DataFrame, cutoff: date, lengths: Sequence[int]
) -> DataFrame:
    """Evaluate lapse predictions from profiles built with each lookback window length."""
    window_days = explode(int_array(lengths)).alias("window_days")
    days_in_window = recent_days(col("days"), lit(cutoff), col("window_days"))
    windows = _with_outcome(calendars, cutoff).select("*", window_days)

    lapsed = col("lapsed")
    flagged = col("risk_code").isNotNull()
    counts = {
        "n_scored": F.count("*"),
        "n_lapsed": count_if(lapsed),
        "n_flagged": count_if(flagged),
        "n_hit": count_if(flagged & lapsed),
    }
    error_milli = col("loss_milli") - lapsed.cast("int") * MILLI
    brier = avg(error_milli * error_milli) / MILLI**2
    metrics = (
        score_calendars(windows.withColumn("days", days_in_window), cutoff)
        .groupBy("window_days")
        .agg(
            *(count.alias(name) for name, count in counts.items()), brier.alias("brier")
        )
    )
    all_lengths = calendars.sparkSession.range(1, numPartitions=1).select(window_days)
    # Small enough to broadcast: one row per window length.
    return all_lengths.join(broadcast(metrics), "window_days", "left").fillna(
        0, list(counts)
    )


def return_rates(
    calendars: DataFrame, period: DayWindow, horizons: Sequence[int]
) -> DataFrame:
    """Count idle periods that reached each risk code in ``period``, with return rates by horizon."""
    wait_days = datediff("next_day", "valid_from")
    rates = (
        (count_if(wait_days <= n) / F.count("*")).alias(f"back_within_{n}")
        for n in horizons
    )
    return (
        inactivity_code_intervals(calendars, period.end)
        .where(period.holds(col("valid_from")))
        .groupBy("risk_code")
        .agg(F.count("*").alias("n_silences"), *rates)
    )


def lead_times(
    entries: DataFrame, calendars: DataFrame, log_period: DayWindow
) -> DataFrame:
    """Return each lost user's risk code on its entry date and how many days earlier it was flagged.

    ``lost_on`` is the user's latest entry up to the end of ``log_period``, or else its next one.
    ``flagged_since`` is the first day with a risk code in the idle period ongoing at that date.
    ``status`` is ``flagged``, ``not_flagged``, or the reason for a missing score: the entry is
    ``undated``, ``future`` or ``before_log``, or the user is ``unscored`` (under two active days).
    """
    lost_on = col("lost_on")
    entry_date = coalesce(
        F.max(when(lost_on <= log_period.end, lost_on)), F.min(lost_on)
    )
    register = entries.groupBy("user_id").agg(entry_date.alias("lost_on"))
    in_period = register.where(log_period.holds(lost_on))
    joined = in_period.join(
        calendars.withColumnRenamed("shipper_id", "user_id"), "user_id"
    )
    calendars_at_entry = filter_calendars_with_gaps(
        joined.withColumn("days", days_up_to(col("days"), lost_on))
    )
    scored = (
        score_idle_periods(gap_profiles(calendars_at_entry), col("last_day"), lost_on)
        .groupBy("user_id")
        .agg(
            when(F.count("risk_code") > 0, "flagged")
            .otherwise("not_flagged")
            .alias("status"),
            F.min("risk_code").alias("risk_code"),
            F.min(when(col("risk_code").isNotNull(), col("as_of"))).alias(
                "flagged_since"
            ),
        )
    )
    status = (
        when(lost_on.isNull(), "undated")
        .when(lost_on > log_period.end, "future")
        .when(lost_on <= log_period.start, "before_log")
        .otherwise(nvl("status", lit("unscored")))
    )
    lead_days = datediff(lost_on, "flagged_since")
    scored_register = register.join(scored, "user_id", "left")
    return scored_register.withColumns({"status": status, "lead_days": lead_days})


def _with_outcome(calendars: DataFrame, cutoff: date) -> DataFrame:
    day = lit(cutoff)
    return calendars.withColumn(
        "lapsed", has_lapsed(first_day_after(col("days"), day), day)
    )


def _case_count_aggregates() -> list[Column]:
    return [F.count("lapsed").alias("n_cases"), count_if("lapsed").alias("n_lapsed")]
