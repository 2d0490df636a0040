"""Gap profiles: per-entity histograms of the gaps between active days.

A profile row holds ``last_day`` and its histogram in one of three representations:

* ``counts`` and ``shares``, two dense arrays, for computation;
* ``buckets``, nested structs of the non-empty buckets, for Parquet tables;
* ``items``, text, for profile files.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_remove,
    col,
    greatest,
    inline_outer,
    lit,
    size,
)

from lapsewatch.functions.arrays import with_pushdown_barrier
from lapsewatch.functions.buckets import (
    FIRST_WIDE_BUCKET,
    bucket_counts,
    dense_histogram,
    build_histogram,
    nested_buckets,
    bucket_shares,
    histogram_total,
)
from lapsewatch.functions.days import gaps_of
from lapsewatch.functions.items import (
    encode_items,
    parse_item_counts,
    parse_item_shares,
)

BUCKETS_TYPE = "array<struct<bucket_ord:int,bucket:string,cnt:bigint,pct_milli:int>>"


def gap_profiles(calendars: DataFrame, compat: bool = False) -> DataFrame:
    """Add ``last_day``, ``counts`` and ``shares`` to calendars.

    With ``compat``, the count of bucket ``[11,15]`` is capped at one and shares use 32-bit floats,
    matching the legacy build job.
    """
    days = col("days")
    profiles = calendars.withColumns(
        {"last_day": array_max(days), "counts": bucket_counts(gaps_of(days))}
    )
    if compat:
        overrides = {FIRST_WIDE_BUCKET: f"least(counts[{FIRST_WIDE_BUCKET}], 1)"}
        profiles = profiles.withColumn(
            "counts", build_histogram(lambda b: overrides.get(b, f"counts[{b}]"))
        )
    return with_shares(profiles, compat)


def with_shares(df: DataFrame, compat: bool = False) -> DataFrame:
    """Compute ``shares`` from ``counts``. All shares are zero for a profile without gaps."""
    with_totals = df.withColumn("all_gaps", greatest(histogram_total("counts"), lit(1)))
    return with_totals.withColumn(
        "shares", bucket_shares("counts", "all_gaps", compat)
    ).drop("all_gaps")


def to_nested(profiles: DataFrame) -> DataFrame:
    """Convert ``counts`` and ``shares`` to ``buckets``."""
    nested = profiles.withColumn("buckets", nested_buckets("counts", "shares"))
    return nested.drop("counts", "shares")


def from_nested(profiles: DataFrame) -> DataFrame:
    """Convert ``buckets`` to ``counts`` and ``shares``."""
    fields = {"counts": "cnt", "shares": "pct_milli"}
    dense_cols = {
        name: dense_histogram(col("buckets"), field) for name, field in fields.items()
    }
    return profiles.withColumns(dense_cols).drop("buckets")


def to_text(profiles: DataFrame) -> DataFrame:
    """Encode ``counts`` and ``shares`` as ``items``."""
    return profiles.withColumn("items", encode_items("counts", "shares")).drop(
        "counts", "shares"
    )


def from_text(profiles: DataFrame) -> DataFrame:
    """Parse valid ``items`` into ``counts`` and ``shares``."""
    parsed_cols = {
        "counts": parse_item_counts("items"),
        "shares": parse_item_shares("items"),
    }
    return profiles.withColumns(parsed_cols).drop("items")


def bucket_rows(nested_profiles: DataFrame) -> DataFrame:
    """Explode nested profiles to one row per bucket; a profile without gaps gets a row of nulls."""
    return nested_profiles.select("*", inline_outer("buckets")).drop("buckets")


def stale_profiles(profiles: DataFrame) -> DataFrame:
    """Return profiles whose stored ``shares`` do not match their ``counts``, with error metrics."""
    errors = build_histogram(lambda b: f"abs(stored[{b}] - shares[{b}])")
    metrics = {
        "n_gaps": histogram_total("counts"),
        "n_stale": size("errors"),
        "stored_sum_milli": histogram_total("stored"),
        "max_error_milli": array_max("errors"),
    }
    return (
        with_shares(profiles.withColumnRenamed("shares", "stored"))
        .withColumn("errors", with_pushdown_barrier(array_remove(errors, 0)))
        .where(size("errors") > 0)
        .withColumns(metrics)
        .drop("counts", "shares", "stored", "errors")
    )
