"""Registry of streaming jobs. Each factory takes the job root and an optional static input path."""

from lapsewatch.operators.accounts import users_of_type
from lapsewatch.plans.settings import SettingsError
from lapsewatch.sources import lines
from lapsewatch.sources.location import Location
from lapsewatch.sources.tables import TABLE_SCHEMAS
from lapsewatch.streaming.daily_activity import DailyActivity
from lapsewatch.streaming.idle_alerts import IdleAlerts
from lapsewatch.streaming.job import StreamJob
from lapsewatch.streaming.live_profiles import LiveProfiles
from lapsewatch.streaming.lost_returns import LostUserReturns
from lapsewatch.streaming.responses import OutreachResponses
from lapsewatch.streaming.risk_alerts import RiskAlerts
from lapsewatch.streaming.text_feeds import ActiveDayIngest, ProfileUpdates


def _create_active_days_job(root: Location, using: str | None) -> StreamJob:
    """Extract shippers' active days from raw log files, using the raw user export."""
    user_lines = lines.read_lines(
        root.spark, _require_path(using, "the raw user export")
    )
    return ActiveDayIngest(
        root, users_of_type(lines.select_valid_rows(lines.parse_user_lines(user_lines)))
    )


def _create_profile_updates_job(root: Location, using: str | None) -> StreamJob:
    """Merge profile files into a stored history, optionally bootstrapped from profile text."""
    job = ProfileUpdates(root)
    if using:
        history_df = lines.parse_profile_lines(lines.read_lines(root.spark, using))
        job.start_from(lines.select_valid_rows(history_df))
    return job


def _create_daily_activity_job(root: Location, _using: str | None) -> StreamJob:
    """Aggregate messages into exact counts per posting day."""
    return DailyActivity(root)


def _create_live_profiles_job(root: Location, _using: str | None) -> StreamJob:
    """Update gap profiles incrementally from messages, matching a full rebuild."""
    return LiveProfiles(root)


def _create_idle_alerts_job(root: Location, _using: str | None) -> StreamJob:
    """Monitor messages and raise alerts for shippers who have been idle for 90 days."""
    return IdleAlerts(root)


def _create_risk_alerts_job(root: Location, _using: str | None) -> StreamJob:
    """Derive an append-only feed of risk-code changes from messages."""
    return RiskAlerts(root)


def _create_lost_returns_job(root: Location, using: str | None) -> StreamJob:
    """Detect lost accounts that post again, using the Parquet table of lost users."""
    reader = root.spark.read.schema(TABLE_SCHEMAS["lost_users"])
    return LostUserReturns(
        root, reader.parquet(_require_path(using, "the table of lost users"))
    )


def _create_responses_job(root: Location, _using: str | None) -> StreamJob:
    """Track each contact's status from the cargo_msgs and outreach_log inbox directories."""
    return OutreachResponses(root)


def _require_path(path: str | None, description: str) -> str:
    if not path:
        raise SettingsError([f"--using: give the path of {description}"])
    return path


STREAMS = {
    "active-days": _create_active_days_job,
    "profile-updates": _create_profile_updates_job,
    "daily-activity": _create_daily_activity_job,
    "live-profiles": _create_live_profiles_job,
    "idle-alerts": _create_idle_alerts_job,
    "risk-alerts": _create_risk_alerts_job,
    "lost-returns": _create_lost_returns_job,
    "responses": _create_responses_job,
}
