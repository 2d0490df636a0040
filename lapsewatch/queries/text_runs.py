"""Queries that run the build, update and score jobs on raw text, individually or end to end.

Each query stages its input tables as text directories, runs the job from a settings file as in
production, and returns the job's published output.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, timedelta
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.dates import DayWindow
from lapsewatch.plans.catch_up import catch_up
from lapsewatch.plans.lapse_run import JOBS, read_settings, run_jobs
from lapsewatch.plans.settings import PERIOD_DAYS, Settings
from lapsewatch.queries.marketplace import (
    AS_OF,
    HISTORY_END,
    NEW_PROFILES_END,
    RAW_LOG_DAYS,
)
from lapsewatch.sources.exports import export_lines, export_log
from lapsewatch.sources.scratch import new_workspace, temporary_workspace
from lapsewatch.sources.tables import read_table

FIXED_WINDOW = DayWindow(date(2017, 5, 2), date(2017, 5, 15))
# Date of the first scheduled run after the period covered by the stored profiles.
NEXT_RUN = NEW_PROFILES_END + timedelta(PERIOD_DAYS)

# Maps each path setting to the tables staged at that path.
Inputs = Mapping[str, Sequence[str]]
RAW_TEXT = {"users_path": ["user_lines"], "log_path": ["cargo_lines"]}
NEW_PROFILES = {"new_profiles_path": ["new_profile_lines"]}
HISTORY = {"history_paths": ["hist_profile_lines"]}
HISTORY_TO_SCORE = {"updated_history_path": ["hist_profile_lines"]}
ALL_AS_HISTORY = {"history_paths": ["hist_profile_lines", "new_profile_lines"]}


def build_profiles_full_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build each shipper's gap profile from the full raw log, in the profile text format."""
    return _run_text_jobs(spark, sf_dir, ["build"], RAW_TEXT, window="full")


def build_profiles_fixed_window(
    spark: SparkSession, sf_dir: str, window: DayWindow = FIXED_WINDOW
) -> DataFrame:
    """Build gap profiles from the log partitions in ``window`` (start exclusive, end inclusive)."""
    bounds = {"window_start": window.start, "window_end": window.end}
    return _run_text_jobs(spark, sf_dir, ["build"], RAW_TEXT, window="fixed", **bounds)


def build_profiles_rolling(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build gap profiles from the last 30 daily log partitions, for merging into the history."""
    return _run_text_jobs(spark, sf_dir, ["build"], RAW_TEXT, as_of=as_of)


def build_profiles_compat(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build full-log profiles with legacy counting and rounding, for line-by-line comparison."""
    return _run_text_jobs(
        spark, sf_dir, ["build"], RAW_TEXT, window="full", compat=True
    )


def update_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the new period's counts into the stored history, producing one line per user."""
    return _run_text_jobs(spark, sf_dir, ["update"], NEW_PROFILES | HISTORY)


def update_profiles_new_only(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Initialize the history from the new period's profiles only, as in an initial load."""
    return _run_text_jobs(spark, sf_dir, ["update"], NEW_PROFILES, first_load=True)


def update_profiles_compat(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the legacy merge, which only adds counts to buckets already in a user's history."""
    return _run_text_jobs(
        spark, sf_dir, ["update"], NEW_PROFILES | HISTORY, compat=True
    )


def score_profiles(
    spark: SparkSession, sf_dir: str, as_of: date = HISTORY_END
) -> DataFrame:
    """Score the stored history, by default as of its last day, and return rows with a risk code."""
    return _run_text_jobs(spark, sf_dir, ["score"], HISTORY_TO_SCORE, as_of=as_of)


def score_profiles_compat(
    spark: SparkSession, sf_dir: str, as_of: date = HISTORY_END
) -> DataFrame:
    """Run legacy scoring: bucket labels compare as strings, and a loss of 0.7 gets no risk code."""
    return _run_text_jobs(
        spark, sf_dir, ["score"], HISTORY_TO_SCORE, as_of=as_of, compat=True
    )


def lapse_initial_load(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Run an initial load: build a history from the raw log, score it and return the risk list."""
    bounds = {"window_start": as_of - timedelta(RAW_LOG_DAYS), "window_end": as_of}
    return _run_text_jobs(
        spark, sf_dir, [*JOBS], RAW_TEXT, first_load=True, as_of=as_of, **bounds
    )


def lapse_periodic_run(
    spark: SparkSession, sf_dir: str, as_of: date = NEXT_RUN
) -> DataFrame:
    """Merge 30 days of logs into the stored profiles, score them and return the risk list."""
    return _run_text_jobs(
        spark, sf_dir, [*JOBS], RAW_TEXT | ALL_AS_HISTORY, as_of=as_of
    )


def lapse_run_compat(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Run the legacy pipeline, which updates the history but scores only the new profiles."""
    legacy_options = {"compat": True, "scored_profiles": "new_profiles"}
    return _run_text_jobs(
        spark, sf_dir, [*JOBS], RAW_TEXT | HISTORY, as_of=as_of, **legacy_options
    )


def lapse_catch_up_restart(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Backfill the history, merging each period missed since the stored profiles exactly once."""
    missed = DayWindow(NEW_PROFILES_END, as_of)
    run_dates = missed.days()[PERIOD_DAYS - 1 :: PERIOD_DAYS]
    window_options = {
        "window": "fixed",
        "window_start": missed.start,
        "window_end": missed.end,
    }
    with _stage_text_inputs(
        spark, sf_dir, RAW_TEXT | ALL_AS_HISTORY, window_options
    ) as settings:
        return catch_up(spark, settings, new_workspace(spark, "store"), run_dates).drop(
            "items"
        )


def _run_text_jobs(
    spark: SparkSession,
    folder: str,
    jobs: Sequence[str],
    inputs: Inputs,
    **options: Any,
) -> DataFrame:
    """Run ``jobs`` on the staged inputs and return the last job's output."""
    with _stage_text_inputs(spark, folder, inputs, options) as settings:
        report = run_jobs(spark, settings, jobs).raise_on_failure()
    return report.outputs[jobs[-1]].rows.drop("items")


@contextmanager
def _stage_text_inputs(
    spark: SparkSession, folder: str, inputs: Inputs, options: Mapping[str, Any]
) -> Iterator[Settings]:
    """Stage inputs as temporary text files and yield the settings. Outputs are kept on exit."""
    output_dir = new_workspace(spark, "text-results")
    output_keys = (
        "new_profiles_path",
        "updated_history_path",
        "scores_path",
        "quarantine_path",
    )
    with temporary_workspace(spark, "text-inputs") as staging_dir:
        paths = {key: f"{output_dir}/{key}" for key in output_keys}
        paths |= {key: f"{staging_dir}/{key}" for key in inputs}
        (staging_dir / "settings.toml").write_text(
            Settings.from_mapping({**paths, **options}).to_toml()
        )
        settings = read_settings(spark, staging_dir / "settings.toml")

        for key, tables in inputs.items():
            lines = reduce(
                DataFrame.union, (read_table(spark, folder, table) for table in tables)
            )
            if key == "log_path" and settings.log_window:
                export_log(lines, staging_dir / key, settings.log_window)
            else:
                export_lines(lines, staging_dir / key)
        yield settings
