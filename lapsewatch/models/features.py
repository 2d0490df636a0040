"""Point-in-time cases and features for the ML models, using only data known at each cutoff."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    datediff,
    explode,
    greatest,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from lapsewatch.functions.arrays import with_pushdown_barrier
from lapsewatch.functions.buckets import MILLI
from lapsewatch.functions.days import days_up_to, first_day_after, gaps_of, recent_days
from lapsewatch.operators.accounts import SHIPPER_TYPE
from lapsewatch.operators.profiles import gap_profiles
from lapsewatch.operators.scoring import score_profiles

# Lookback window ending at the cutoff. Only shippers active within it become cases.
RECENT_DAYS = 90

# Feature names mapped to human-readable descriptions for account managers.
ACTIVITY_FEATURES = {
    "silence": "days since the last posting",
    "postings_missed": "postings missed at the shipper's usual pace",
    "profile_loss": "how unusual the silence is for the shipper's gap profile",
    "usual_wait": "usual days from one posting to the next",
    "longest_gap": "longest recent pause after which the shipper came back",
    "active_week": "active days in the last week",
    "active_month": "active days in the last 30 days",
    "active_quarter": "active days in the last 90 days",
    "posted_once": "has posted on a single day only",
}
ACCOUNT_FEATURES = {
    "has_account": "has a known account",
    "is_shipper": "is registered as a shipper",
    "verified": "identity was checked",
    "account_age": "days since sign-up",
}
FEATURE_DESCRIPTIONS = ACTIVITY_FEATURES | ACCOUNT_FEATURES


def activity_cases(calendars: DataFrame, cutoffs: Iterable[date]) -> DataFrame:
    """Build one row of activity features per ``cutoff`` and recently active shipper.

    ``next_day``, the first activity after the cutoff, is for deriving labels and is not a feature.
    """
    cases = calendars.withColumn("cutoff", explode(lit(list(cutoffs))))
    is_recently_active = size(recent_days(col("days"), col("cutoff"), RECENT_DAYS)) > 0
    return with_activity_features(cases.where(is_recently_active))


def with_activity_features(cases: DataFrame) -> DataFrame:
    """Replace each case's ``days`` array with its activity features as of ``cutoff``."""
    cutoff = col("cutoff")
    days = col("days")
    recent = col("recent")
    history = cases.withColumn(
        "recent", with_pushdown_barrier(recent_days(days, cutoff, RECENT_DAYS))
    )
    history = history.withColumns(
        {"next_day": first_day_after(days, cutoff), "days": days_up_to(days, cutoff)}
    )
    days_since_posting = col("idle_days") + 1
    # Smooth with one assumed 7-day interval so the posting rate stays finite for sparse histories.
    mean_interval = try_divide(
        datediff("last_day", array_min(recent)) + 7, size(recent)
    )
    features = {
        "silence": days_since_posting,
        "postings_missed": days_since_posting / mean_interval,
        "profile_loss": when(size(days) > 1, greatest("loss_milli", lit(0)) / MILLI),
        "usual_wait": mean_interval,
        "longest_gap": array_max(gaps_of(recent)),
        "active_week": size(recent_days(recent, cutoff, 7)),
        "active_month": size(recent_days(recent, cutoff, 30)),
        "active_quarter": size(recent),
        "posted_once": size(days) == 1,
    }
    return score_profiles(gap_profiles(history), cutoff).select(
        *cases.drop("days").columns,
        "idle_days",
        "next_day",
        *_to_numeric_features(features)
    )


def with_account_features(cases: DataFrame, users: DataFrame) -> DataFrame:
    """Add account features, each effective from the date of the first account version with it."""
    exported_on = col("updated_at").cast("date")
    registered_on = col("registered_at").cast("date")
    sign_up = when(
        exported_on.isNotNull() & registered_on.isNotNull(),
        struct(exported_on.alias("known_on"), registered_on.alias("day")),
    )
    accounts = users.groupBy(col("user_id").alias("shipper_id")).agg(
        F.min(exported_on).alias("known_on"),
        F.min(when(col("user_type") == SHIPPER_TYPE, exported_on)).alias("shipper_on"),
        F.min(when(col("verified"), exported_on)).alias("verified_on"),
        F.min(sign_up).alias("sign_up"),
    )
    cutoff = col("cutoff")
    age = greatest(datediff(cutoff, "sign_up.day"), lit(0))
    features = {
        "has_account": col("known_on") <= cutoff,
        "is_shipper": col("shipper_on") <= cutoff,
        "verified": col("verified_on") <= cutoff,
        "account_age": when(col("sign_up.known_on") <= cutoff, age),
    }
    return cases.join(accounts, "shipper_id", "left").select(
        *cases.columns, *_to_numeric_features(features)
    )


def _to_numeric_features(features: dict[str, Column]) -> list[Column]:
    zero = lit(0.0)
    return [
        coalesce(value.cast("double"), zero).alias(name)
        for name, value in features.items()
    ]
