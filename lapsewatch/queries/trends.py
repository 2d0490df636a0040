"""Risk trend queries: score history, risk code transitions and forecasts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.dates import weekly_dates
from lapsewatch.operators import history, scoring
from lapsewatch.plans.backfill import backfill_scores
from lapsewatch.queries.marketplace import AS_OF, past_year_window, read_calendars
from lapsewatch.sources.scratch import new_workspace
from lapsewatch.sources.tables import read_table

HISTORY_WEEKS = 52
FORECAST_WEEKS = 13


def loss_score_history(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Backfill a year of weekly point-in-time scores, partitioned by date."""
    messages = read_table(spark, sf_dir, "cargo_msgs")
    table_path = new_workspace(spark, "score-history") / "table"
    return backfill_scores(messages, weekly_dates(as_of, HISTORY_WEEKS), table_path)


def risk_code_periods(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each shipper's risk codes with validity periods, for point-in-time lookups."""
    return history.code_periods(
        read_calendars(spark, sf_dir, as_of), past_year_window(as_of)
    )


def risk_code_transitions(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count week-over-week transitions between risk codes; -1 means no code."""
    return history.code_transitions(_compute_weekly_scores(spark, sf_dir, as_of))


def risk_change_feed(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return shippers who entered or left the risk list, or changed code, since last week's run."""
    messages = read_table(spark, sf_dir, "cargo_msgs")
    return history.changes_between_runs(messages, *weekly_dates(as_of, 2))


def risk_onset_dates(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Project when each shipper reaches each risk code if they stay idle, to schedule outreach."""
    return scoring.upcoming_onsets(read_calendars(spark, sf_dir, as_of), as_of)


def risk_state_forecast(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Forecast the number of current shippers per risk code for each of the next 13 weeks."""
    forecast = history.forecast_states(
        _compute_weekly_scores(spark, sf_dir, as_of), as_of, FORECAST_WEEKS
    )
    return forecast.toDF("weeks_ahead", "risk_code", "expected_shippers")


def _compute_weekly_scores(spark: SparkSession, folder: str, as_of: date) -> DataFrame:
    calendars = read_calendars(spark, folder, as_of)
    return history.score_on_dates(calendars, weekly_dates(as_of, HISTORY_WEEKS))
