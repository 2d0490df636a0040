"""Entity resolution for accounts linked by a shared phone or device."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, coalesce, col, count

from lapsewatch.operators.components import connected_components
from lapsewatch.operators.scoring import idle_days
from lapsewatch.operators.skew import with_group_aggregates
from lapsewatch.sources.scratch import checkpoint

LINK_COLUMNS = ["phone_key", "device_key"]


def account_links(users: DataFrame) -> DataFrame:
    """Build edges from each account to the smallest id with the same key, avoiding all pairs."""
    user_keys = users.unpivot("user_id", LINK_COLUMNS, "kind", "key").where(
        col("key") != ""
    )
    linked = with_group_aggregates(
        user_keys, ["kind", "key"], "user_id", {"hub": F.min("user_id")}
    )
    return linked.select(col("user_id").alias("a"), col("hub").alias("b"))


def group_idle_days(users: DataFrame, calendars: DataFrame, as_of: date) -> DataFrame:
    """Return each account's group and idle days, with the group's size and minimum idle days."""
    components = connected_components(account_links(users)).toDF("user_id", "group_id")
    user_idle_days = calendars.select(
        col("shipper_id").alias("user_id"),
        idle_days(array_max("days"), as_of).alias("idle_days"),
    )
    accounts = checkpoint(
        users.select("user_id")
        .distinct()
        .join(components, "user_id", "left")
        .join(user_idle_days, "user_id", "left")
        .withColumn("group_id", coalesce("group_id", "user_id"))
    )
    aggs = {"group_size": count("*"), "group_idle_days": F.min("idle_days")}
    grouped = with_group_aggregates(accounts, ["group_id"], "user_id", aggs)
    return grouped.select(
        "user_id", "group_id", "group_size", "idle_days", "group_idle_days"
    )
