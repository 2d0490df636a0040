"""Current loss score queries: standard scoring, its variants, and scoring of other datasets."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lapsewatch.operators import accounts, activity, merging, scoring
from lapsewatch.plans.upserts import LostUserTable
from lapsewatch.queries.marketplace import (
    AS_OF,
    NEW_PROFILES_END,
    read_calendars,
    read_scores,
    read_text_profiles,
)
from lapsewatch.sources.scratch import new_workspace
from lapsewatch.sources.sinks import replace_table
from lapsewatch.sources.tables import read_table

# The day after the last order and the day after the last event, respectively.
ORDERS_AS_OF = date(2001, 8, 2)
EVENTS_AS_OF = date(2024, 1, 31)


def loss_scores(spark: SparkSession, sf_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the loss score and risk code, if any, for each user with at least two active days."""
    return read_scores(spark, sf_dir, as_of)


def risk_list_excluding_lost(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Publish the list of at-risk registered shippers, excluding those already marked as lost."""
    at_risk = scoring.filter_at_risk(read_scores(spark, sf_dir, as_of)).drop(
        "tail_milli"
    )
    at_risk = accounts.only_shippers(at_risk, read_table(spark, sf_dir, "user_info"))
    at_risk = accounts.without_lost(at_risk, read_table(spark, sf_dir, "lost_users"))
    return replace_table(at_risk, new_workspace(spark, "risk-list") / "table")


def lost_register_update(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Update the lost-user table and report each user as added, kept, renewed or removed."""
    lost_user_table = LostUserTable(new_workspace(spark, "lost-register"))
    lost_user_table.start_from(read_table(spark, sf_dir, "lost_users"))
    return lost_user_table.update(read_calendars(spark, sf_dir, as_of), as_of)


def loss_scores_unbucketed(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Score each user on exact gap lengths, so loss keeps increasing beyond 31 idle days."""
    return scoring.score_exact_gaps(read_calendars(spark, sf_dir, as_of), as_of)


def loss_scores_smoothed(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Smooth loss scores with a population prior, so new and infrequent users are scored too."""
    return scoring.score_with_prior(read_calendars(spark, sf_dir, as_of), as_of)


def compat_label_diff(
    spark: SparkSession, sf_dir: str, as_of: date = NEW_PROFILES_END
) -> DataFrame:
    """Return users whose risk code differs between the legacy and corrected merge and scoring."""
    new_profiles = read_text_profiles(spark, sf_dir, "new_profile_lines")
    history = read_text_profiles(spark, sf_dir, "hist_profile_lines")
    return merging.rule_disagreements(new_profiles, history, as_of)


def orders_risk_labels(
    spark: SparkSession, sf_dir: str, as_of: date = ORDERS_AS_OF
) -> DataFrame:
    """Score sparse order data and return at-risk customers with their market segment."""
    orders = read_table(spark, sf_dir, "orders").select(
        col("o_custkey").alias("user_id"), col("o_orderdate").cast("date").alias("day")
    )
    calendars = activity.build_calendars(orders, ["user_id"], "day", as_of)
    customers = read_table(spark, sf_dir, "customer").toDF("user_id", "segment")
    scores = scoring.filter_at_risk(scoring.score_calendars(calendars, as_of))
    return customers.join(scores, "user_id").drop("tail_milli")


def event_type_loss_scores(
    spark: SparkSession, sf_dir: str, as_of: date = EVENTS_AS_OF
) -> DataFrame:
    """Score each user and event type to detect users who stop one activity but continue others."""
    events = read_table(spark, sf_dir, "events").withColumn(
        "day", col("ts").cast("date")
    )
    calendars = activity.build_calendars(
        events, ["user_id", "event_type"], "day", as_of
    )
    return scoring.score_calendars(calendars, as_of)
