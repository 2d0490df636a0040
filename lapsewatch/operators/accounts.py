"""Account type filters, latest account versions, and the lost-user register."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode_outer,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from lapsewatch.functions.risk import LOST_CODE
from lapsewatch.operators.profiles import gap_profiles
from lapsewatch.operators.scoring import score_profiles

SHIPPER_TYPE = "2"
UNKNOWN_REGION = "unknown"

# Sort key for account versions. The greatest is current; later columns break ties.
VERSION_ORDER = ("updated_at", "user_type", "province", "city_code")


def users_of_type(users: DataFrame, user_type: str = SHIPPER_TYPE) -> DataFrame:
    """Return the distinct ``user_id`` values that have a row with exactly this type."""
    return users.where(col("user_type") == user_type).select("user_id").distinct()


def only_shippers(rows: DataFrame, users: DataFrame) -> DataFrame:
    """Keep rows whose ``shipper_id`` was a shipper in any version of its account.

    The ids are distinct, so the inner join adds no duplicates. Spark may push a semi join below the
    aggregation that produced ``rows``, which would send all of a bulk poster's messages to one task.
    """
    return rows.join(users_of_type(users).toDF("shipper_id"), "shipper_id")


def without_lost(rows: DataFrame, lost_users: DataFrame) -> DataFrame:
    """Drop rows whose ``shipper_id`` appears in ``lost_users``.

    Avoids an anti join, which could also be pushed below an aggregation; see :func:`only_shippers`.
    """
    lost_ids = lost_users.select(col("user_id").alias("shipper_id")).distinct()
    joined = rows.join(lost_ids.withColumn("_lost", lit(True)), "shipper_id", "left")
    return joined.where(col("_lost").isNull()).drop("_lost")


def current_versions(
    versions: DataFrame, snapshot: DataFrame | None = None
) -> DataFrame:
    """Return each account's latest version, with its small set of type codes to date as ``types``.

    ``snapshot`` is a previous result of this function to merge in. Load order does not matter.
    """
    candidates = versions.select(
        "user_id", *VERSION_ORDER, col("user_type").alias("seen_type")
    )
    if snapshot is not None:
        existing = snapshot.withColumn("seen_type", explode_outer("types"))
        candidates = candidates.unionByName(existing.drop("types"))
    return (
        candidates.groupBy("user_id")
        .agg(
            F.max(struct(*VERSION_ORDER)).alias("newest"),
            sort_array(collect_set("seen_type")).alias("types"),
        )
        .select("user_id", "newest.*", "types")
    )


def with_region(rows: DataFrame, versions: DataFrame) -> DataFrame:
    """Add the current ``province`` and ``city_code``. Expects one row per shipper."""
    regions = current_versions(versions).select(
        col("user_id").alias("shipper_id"), "province", "city_code"
    )
    joined = rows.join(regions, "shipper_id", "left")
    return joined.fillna(UNKNOWN_REGION, ["province", "city_code"])


def lost_register(entries: DataFrame) -> DataFrame:
    """Return one row per lost user, with the date of its latest entry."""
    return entries.groupBy("user_id").agg(F.max("lost_on").alias("lost_on"))


def reconcile_lost_register(
    register: DataFrame, calendars: DataFrame, as_of: date
) -> DataFrame:
    """Return an ``outcome`` and updated ``lost_on`` for each user registered or scored as lost.

    ``added``: newly scored as lost. ``kept``: no posting since the entry. ``renewed``: posted
    since, but scored as lost again. ``removed``: posted since and not scored as lost.
    """
    profiles = gap_profiles(calendars).withColumn("has_gaps", size("days") > 1)
    scored_users = score_profiles(profiles, as_of).select(
        col("shipper_id").alias("user_id"),
        "last_day",
        (col("has_gaps") & (col("risk_code") == LOST_CODE)).alias("judged_lost"),
    )
    outcome = (
        when(col("registered").isNull(), "added")
        .when(~coalesce(col("last_day") > col("lost_on"), lit(False)), "kept")
        .when(col("judged_lost"), "renewed")
        .otherwise("removed")
    )
    lost_on = when(col("outcome") == "kept", col("lost_on"))
    lost_on = lost_on.when(col("outcome") != "removed", as_of)
    return (
        register.withColumn("registered", lit(True))
        .join(scored_users, "user_id", "full")
        .where(col("registered") | col("judged_lost"))
        .withColumn("outcome", outcome)
        .select("user_id", "outcome", lost_on.alias("lost_on"))
    )
