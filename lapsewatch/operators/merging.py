"""Merge a new period's text profiles into the history, and compare the two before merging."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bit_or,
    coalesce,
    col,
    count,
    lit,
    struct,
    when,
)

from lapsewatch.functions.buckets import (
    build_histogram,
    sum_histograms,
    sum_over_buckets,
    histogram_total,
)
from lapsewatch.functions.items import parse_item_counts, parse_item_shares
from lapsewatch.operators.profiles import to_text, with_shares
from lapsewatch.operators.scoring import score_profiles

MERGED_PROFILE_SCHEMA = "user_id string, items string, last_day date, n_lines bigint"


def merge_text_profiles(
    new: DataFrame, history: DataFrame | None = None, compat: bool = False
) -> DataFrame:
    """Merge text profiles into one per ``user_id``, counting the source lines in ``n_lines``.

    A user's only profile passes through unchanged. Multiple profiles have their counts summed and
    shares recomputed; no gap is added between them. With ``compat``, a user in the history keeps
    only the buckets found there, and shares use 32-bit floats, matching the legacy update job.
    """
    merged = to_text(_with_merged_histograms(_aggregate_profiles(new, history), compat))
    items = coalesce("only_items", "items")
    return merged.select("user_id", items.alias("items"), "last_day", "n_lines")


def rule_disagreements(new: DataFrame, history: DataFrame, as_of: date) -> DataFrame:
    """Return users whose risk code differs under the corrected and legacy merge and scoring rules.

    Both rule sets use the same aggregates, so the input is read and shuffled only once.
    """
    users = _aggregate_profiles(new, history).withColumn(
        "only_shares", parse_item_shares("only_items")
    )
    shares = when(col("only_items").isNull(), col("shares")).otherwise(
        col("only_shares")
    )
    for rule_set, compat in (("corrected", False), ("older", True)):
        merged = _with_merged_histograms(users, compat).withColumns(
            {"shares": shares, "has_gaps": array_max("counts") > 0}
        )
        score = when(col("has_gaps"), struct("loss_milli", "risk_code"))
        users = score_profiles(merged, as_of, compat).withColumn(rule_set, score)
    return users.where(
        ~col("corrected.risk_code").eqNullSafe(col("older.risk_code"))
    ).select(
        "user_id",
        "idle_days",
        "corrected.*",
        col("older.loss_milli").alias("compat_loss_milli"),
        col("older.risk_code").alias("compat_risk_code"),
    )


def gap_distribution_drift(history: DataFrame, new: DataFrame) -> DataFrame:
    """Measure gap distribution drift for users with gaps in both sets of text profiles.

    ``drift`` is the total variation distance. ``slower`` is true if the mean bucket increased.
    """

    def aggregate_counts(profiles: DataFrame, side: str) -> DataFrame:
        # Cast to decimal to avoid overflow when cross-multiplying to compare the means.
        weighted_sum = sum_over_buckets(lambda b: f"{b} * {side}[{b}]").cast(
            "decimal(19,0)"
        )
        return (
            profiles.where(col("items") != "")
            .withColumn("counts", parse_item_counts("items"))
            .groupBy("user_id")
            .agg(sum_histograms("counts").alias(side))
            .withColumns(
                {f"{side}_gaps": histogram_total(side), f"{side}_weight": weighted_sum}
            )
        )

    drift = (
        sum_over_buckets(lambda b: f"abs(hist[{b}] / hist_gaps - new[{b}] / new_gaps)")
        / 2
    )
    is_slower = col("new_weight") * col("hist_gaps") > col("hist_weight") * col(
        "new_gaps"
    )
    return (
        aggregate_counts(history, "hist")
        .join(aggregate_counts(new, "new"), "user_id")
        .select(
            "user_id",
            "hist_gaps",
            "new_gaps",
            drift.alias("drift"),
            is_slower.alias("slower"),
        )
    )


def _aggregate_profiles(new: DataFrame, history: DataFrame | None) -> DataFrame:
    """Aggregate each user's profile lines into a single fixed-size row.

    ``only_items`` is null for users with multiple lines. ``history_buckets`` is a bitmask of the
    buckets in the user's history, or null if the user has no history.
    """
    lines = _prepare_merge_input(new, is_history=False)
    if history is not None:
        lines = lines.unionByName(_prepare_merge_input(history, is_history=True))
    bucket_mask = sum_over_buckets(lambda b: f"if(counts[{b}] > 0, {1 << b}, 0)")
    return (
        lines.withColumn("counts", parse_item_counts("items"))
        .groupBy("user_id")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.max("last_day").alias("last_day"),
            when(count("*") == 1, F.min("items")).alias("only_items"),
            sum_histograms("counts").alias("summed"),
            bit_or(when(col("is_history"), bucket_mask)).alias("history_buckets"),
        )
    )


def _with_merged_histograms(aggregated: DataFrame, compat: bool) -> DataFrame:
    """Add the merged ``counts`` and ``shares`` used for users with multiple lines."""
    counts = col("summed")
    if compat:
        counts = build_histogram(
            lambda b: f"if(bit_get(history_buckets, {b}) = 0, 0, summed[{b}])"
        )
    return with_shares(aggregated.withColumn("counts", counts), compat)


def _prepare_merge_input(profiles: DataFrame, is_history: bool) -> DataFrame:
    """Project profiles to the merge input schema, preserving ``n_lines`` from an earlier merge."""
    n_lines = (
        col("n_lines") if "n_lines" in profiles.columns else lit(1).alias("n_lines")
    )
    history_flag = lit(is_history).alias("is_history")
    return profiles.select("user_id", "items", "last_day", n_lines, history_flag)
