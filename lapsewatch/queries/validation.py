"""Backtest queries that measure how well past scores predicted 90 days of shipper inactivity."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.dates import DayWindow, month_ends_before
from lapsewatch.models.calibration import calibrate
from lapsewatch.operators import evaluation
from lapsewatch.queries.marketplace import (
    AS_OF,
    backtest_cutoff,
    get_log_window,
    past_year_window,
    read_calendars,
)
from lapsewatch.sources.tables import read_table

CUTOFF_MONTHS = 7
WINDOW_LENGTHS = (30, 60, 90, 180, 270)


def risk_backtest(spark: SparkSession, sf_dir: str, as_of: date = AS_OF) -> DataFrame:
    """For each risk code assigned 90 days ago, count the shippers who have not posted since."""
    return evaluation.backtest(_build_backtest_cases(spark, sf_dir, as_of))


def loss_threshold_sweep(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute precision and recall in 0.01 loss steps to assess the 0.7, 0.8 and 0.9 thresholds."""
    return evaluation.threshold_sweep(_build_backtest_cases(spark, sf_dir, as_of))


def loss_calibration_fit(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Calibrate loss scores to observed lapse rates using isotonic regression."""
    return calibrate(_build_backtest_cases(spark, sf_dir, as_of))


def loss_auc_by_cutoff(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare the AUC of the loss score with an idle-days baseline at each month-end cutoff."""
    month_ends = month_ends_before(backtest_cutoff(as_of), CUTOFF_MONTHS)
    cases = evaluation.cases_on(read_calendars(spark, sf_dir, as_of), month_ends)
    aucs = evaluation.auc(
        cases, "as_of", {"loss_auc": "loss_milli", "idle_auc": "idle_days"}
    )
    return aucs.withColumnRenamed("as_of", "cutoff")


def window_length_comparison(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare true positives and Brier scores across profile window lengths to tune the setting."""
    calendars = read_calendars(spark, sf_dir, as_of)
    return evaluation.compare_windows(calendars, backtest_cutoff(as_of), WINDOW_LENGTHS)


def return_rates_by_code(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute 7-, 30- and 90-day return rates after each code's onset, as an outreach baseline."""
    onset_window = DayWindow(past_year_window(as_of).start, backtest_cutoff(as_of))
    return evaluation.return_rates(
        read_calendars(spark, sf_dir, as_of), onset_window, (7, 30, 90)
    )


def lost_entry_lead_times(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the lead time between the scores flagging an account and staff marking it as lost."""
    lost_users = read_table(spark, sf_dir, "lost_users")
    log_window = get_log_window(spark, sf_dir, as_of)
    return evaluation.lead_times(
        lost_users, read_calendars(spark, sf_dir, as_of), log_window
    )


def _build_backtest_cases(spark: SparkSession, folder: str, as_of: date) -> DataFrame:
    return evaluation.cases_at(
        read_calendars(spark, folder, as_of), backtest_cutoff(as_of)
    )
