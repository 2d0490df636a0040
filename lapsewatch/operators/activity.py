"""Aggregate an activity log into calendars: one row per subject, with its sorted active ``days``.

Building calendars is the only step whose input grows with the log. It partially aggregates before
its single shuffle and deduplicates dates, so a hot key with a third of all rows costs no more than
a subject that posts daily. Most other operators process calendars row by row, without a shuffle,
and preserve their key columns.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    greatest,
    inline,
    length,
    lit,
    size,
    when,
    zeroifnull,
)

from lapsewatch.functions.buckets import bucket_label, bucket_ord
from lapsewatch.functions.days import collect_calendar, empty_days_between
from lapsewatch.operators.skew import compute_salt, estimate_num_partitions


def build_calendars(
    events: DataFrame, keys: Sequence[str], day_col: str, as_of: date
) -> DataFrame:
    """Build each subject's calendar up to ``as_of``, ignoring rows with a null key or date."""
    valid_events = events.where(col(day_col) <= as_of).dropna(subset=list(keys))
    return valid_events.groupBy(*keys).agg(collect_calendar(col(day_col)).alias("days"))


def shipper_calendars(messages: DataFrame, as_of: date) -> DataFrame:
    """Build a calendar for every ``shipper_id`` in the typed cargo log."""
    return build_calendars(messages, ["shipper_id"], "post_day", as_of)


def active_day_rows(calendars: DataFrame) -> DataFrame:
    """Explode calendars to one row per ``day``, with nullable ``prev_day`` and ``next_day``."""
    days = col("days")
    adjacent_days = arrays_zip(
        days.alias("day"),
        F.slice(array_prepend(days, lit(None).cast("date")), 1, size(days)).alias(
            "prev_day"
        ),
        F.slice(days, 2, size(days)).alias("next_day"),
    )
    return calendars.select("*", inline(adjacent_days)).drop("days")


def gap_rows(calendars: DataFrame) -> DataFrame:
    """Return one row per gap: ``prev_day``, ``day``, ``gap_days``, ``bucket_ord``, ``bucket``."""
    return (
        active_day_rows(calendars)
        .where(col("prev_day").isNotNull())
        .withColumn("gap_days", empty_days_between(col("prev_day"), col("day")))
        .withColumn("bucket_ord", bucket_ord(col("gap_days")))
        .withColumn("bucket", bucket_label(col("bucket_ord")))
        .drop("next_day")
    )


def daily_postings(messages: DataFrame) -> DataFrame:
    """Return the row count, distinct message count and first delivery date per shipper and day.

    Duplicates are rare, so rows are shuffled before aggregation. Salting by ``msg_id`` keeps the
    partial distinct counts additive and spreads a bulk poster's busiest day across tasks.
    """
    keys = ["shipper_id", "post_day"]
    n_partitions = estimate_num_partitions(messages)
    partial_counts = (
        messages.dropna(subset=keys)
        .withColumn("salt", compute_salt("msg_id"))
        .repartition(n_partitions, *keys, "salt")
        .groupBy(*keys, "salt")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("msg_id").alias("n_msgs"),
            F.min("dt").alias("first_dt"),
        )
    )
    totals = (zeroifnull(F.sum(name)).alias(name) for name in ("n_rows", "n_msgs"))
    grouped = partial_counts.repartition(n_partitions, *keys).groupBy(*keys)
    return grouped.agg(*totals, F.min("first_dt").alias("first_dt"))


def offered_freight(messages: DataFrame, as_of: date) -> DataFrame:
    """Sum ``freight_cents`` per shipper, deduplicating messages by keeping the highest price."""
    return (
        _deduplicated_prices(messages, as_of)
        .groupBy("shipper_id")
        .agg(F.sum("price").alias("freight_cents"))
    )


def freight_excluding_outliers(
    messages: DataFrame, as_of: date, max_ratio: int = 100
) -> DataFrame:
    """Return :func:`offered_freight` plus ``plausible_cents``, a total robust to mistyped prices.

    A price is an outlier if it is negative or over ``max_ratio`` times the market median. Outliers
    are counted in ``n_suspect`` and imputed with that median.
    """
    price = col("freight_cents")
    # Truncate to two significant digits: low cardinality keeps the exact median's memory use small.
    unit = F.pow(10, greatest(length(price) - 2, lit(0)))
    priced_messages = messages.where((price > 0) & (col("post_day") <= as_of))
    median = priced_messages.agg(F.median(floor(price / unit) * unit)).first()[0] or 0.0

    is_outlier = ~col("price").between(0, max_ratio * median)
    return (
        _deduplicated_prices(messages, as_of)
        .groupBy("shipper_id")
        .agg(
            F.sum("price").alias("freight_cents"),
            count_if(is_outlier).alias("n_suspect"),
            F.sum(when(is_outlier, int(median)).otherwise(col("price"))).alias(
                "plausible_cents"
            ),
        )
    )


def _deduplicated_prices(messages: DataFrame, as_of: date) -> DataFrame:
    return (
        messages.where(col("shipper_id").isNotNull() & (col("post_day") <= as_of))
        .groupBy("shipper_id", "msg_id")
        .agg(coalesce(F.max("freight_cents"), lit(0)).alias("price"))
    )
