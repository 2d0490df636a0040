"""Queries that run the streaming jobs to completion by replaying whole tables in batches."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lapsewatch.operators.accounts import users_of_type
from lapsewatch.queries.marketplace import (
    AS_OF,
    read_exported_users,
    read_text_profiles,
)
from lapsewatch.sources.lines import format_profiles
from lapsewatch.sources.scratch import new_workspace
from lapsewatch.sources.tables import read_table
from lapsewatch.streaming.daily_activity import DailyActivity
from lapsewatch.streaming.idle_alerts import IdleAlerts
from lapsewatch.streaming.live_profiles import LiveProfiles
from lapsewatch.streaming.lost_returns import LostUserReturns
from lapsewatch.streaming.replay import replay, replay_messages
from lapsewatch.streaming.risk_alerts import RiskAlerts
from lapsewatch.streaming.text_feeds import ActiveDayIngest, ProfileUpdates


def stream_cargo_line_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest raw log files incrementally, appending each shipper's deduplicated active days."""
    shippers = users_of_type(read_exported_users(spark, sf_dir))
    job = ActiveDayIngest(new_workspace(spark, "active-days"), shippers)
    replay(job, read_table(spark, sf_dir, "cargo_lines"), col("dt").try_cast("int"))
    return job.read()


def stream_profile_updates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stored history after streaming in the new profile lines in arbitrary order."""
    job = ProfileUpdates(new_workspace(spark, "history"))
    job.start_from(read_text_profiles(spark, sf_dir, "hist_profile_lines"))
    replay(job, read_table(spark, sf_dir, "new_profile_lines"), F.hash("line"))
    return format_profiles(job.read()).select("user_id", "last_day", "line", "n_lines")


def stream_daily_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return exact row, message and shipper counts per posting day, for data up to a week late."""
    job = DailyActivity(new_workspace(spark, "daily-activity"))
    replay_messages(job, read_table(spark, sf_dir, "cargo_msgs"))
    return job.read().drop("is_closed")


def stream_loss_scores(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Score profiles updated incrementally by the message stream. Results match a full rebuild."""
    job = LiveProfiles(new_workspace(spark, "live-profiles"), last_day=as_of)
    replay_messages(job, read_table(spark, sf_dir, "cargo_msgs"))
    job.advance_clock(as_of)
    return job.scores(as_of)


def stream_idle_alerts(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Emit an alert for each idle period that reached 90 days, with the return date, if any."""
    job = IdleAlerts(new_workspace(spark, "idle-alerts"), last_day=as_of)
    replay_messages(job, read_table(spark, sf_dir, "cargo_msgs"))
    job.advance_clock(as_of)
    return job.read()


def stream_lost_user_returns(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Detect accounts in the message stream that posted again after being marked as lost."""
    lost_users = read_table(spark, sf_dir, "lost_users")
    job = LostUserReturns(new_workspace(spark, "returns"), lost_users, last_day=as_of)
    replay_messages(job, read_table(spark, sf_dir, "cargo_msgs"))
    job.advance_clock(as_of)
    return job.read()


def stream_live_risk_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the append-only feed of risk code changes, dated by ingestion date."""
    job = RiskAlerts(new_workspace(spark, "risk-alerts"))
    replay_messages(job, read_table(spark, sf_dir, "cargo_msgs"))
    job.advance_clock(job.clock + timedelta(1))
    return job.read()
