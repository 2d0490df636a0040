"""Backfill multiple periods into a stored history, merging each exactly once.

Merging sums counts and is not idempotent: applying a period twice permanently corrupts the history.
The history is therefore committed atomically with the list of merged periods.
"""

import logging
from collections.abc import Iterable
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.dates import DayWindow, day_text, to_date
from lapsewatch.operators.merging import MERGED_PROFILE_SCHEMA, merge_text_profiles
from lapsewatch.plans import text_jobs
from lapsewatch.plans.intake import HISTORY_LINES, USER_LINES, InputCache
from lapsewatch.plans.settings import Settings, SettingsError
from lapsewatch.sources.keyed_table import KeyedTable
from lapsewatch.sources.lines import select_valid_rows
from lapsewatch.sources.location import Location
from lapsewatch.sources.sinks import find_overlapping_targets, recover_target

logger = logging.getLogger(__name__)


class OverlappingPeriodError(ValueError):
    """Raised when two different periods overlap, which would double-count the shared days."""


class _PeriodInputCache(InputCache):
    """Caches the log one period at a time and the user export across all periods.

    The export is scanned once, but its bad lines are still counted and quarantined for each period.
    """

    def admit(self, name: str, parsed: DataFrame) -> DataFrame:
        if name in self._inputs:
            if name == USER_LINES:
                return select_valid_rows(self._inputs[name])
            self._inputs[name].unpersist()
        return super().admit(name, parsed)


def catch_up(
    spark: SparkSession,
    settings: Settings,
    store_path: str | Location,
    run_dates: Iterable[date],
) -> DataFrame:
    """Merge the period ending on each run date into the store, then publish the updated history.

    An empty store is bootstrapped from ``history_paths``. Already merged periods are skipped, so
    retrying an interrupted call resumes from the first pending period.
    """
    _validate_settings(spark, settings, store_path)
    recover_target(Location(spark, settings.updated_history_path))
    store = KeyedTable(Location(spark, store_path), MERGED_PROFILE_SCHEMA, ["user_id"])
    requested = sorted(
        {DayWindow.ending(day, settings.window_days) for day in run_dates}
    )
    pending = _get_pending_periods(requested, _get_merged_periods(store))
    if store.version == 0 and not settings.first_load:
        _bootstrap_from_history(spark, settings, store)
    with _PeriodInputCache() as input_cache:
        for period in pending:
            _merge_period(spark, settings, store, period, input_cache)
    return text_jobs.save_history(store.read(), settings).rows


def _get_merged_periods(store: KeyedTable) -> list[DayWindow]:
    return [
        DayWindow(*map(to_date, bounds)) for bounds in store.progress.get("periods", [])
    ]


def _validate_settings(
    spark: SparkSession, settings: Settings, store_path: str | Location
) -> None:
    required = ["users_path", "log_path", "updated_history_path", "quarantine_path"]
    problems = settings.missing(
        *required, *([] if settings.first_load else ["history_paths"])
    )
    if not settings.save:
        problems.append(
            "save: catching up stores every period and cannot run without saving"
        )
    outputs = {**settings.output_paths, "the store": str(store_path)}
    problems += find_overlapping_targets(spark, settings.input_paths, outputs)
    if problems:
        raise SettingsError(problems)


def _get_pending_periods(
    requested: list[DayWindow], merged: list[DayWindow]
) -> list[DayWindow]:
    pending = []
    for period in requested:
        if period in merged:
            logger.info("period %s is merged already", period)
        elif overlapping := next(filter(period.overlaps, merged + pending), None):
            raise OverlappingPeriodError(
                f"period {period} overlaps period {overlapping}"
            )
        else:
            pending.append(period)
    return pending


def _bootstrap_from_history(
    spark: SparkSession, settings: Settings, store: KeyedTable
) -> None:
    with InputCache() as input_cache:
        parsed = text_jobs.parse_profiles(spark, settings, *settings.history_paths)
        history = input_cache.admit(HISTORY_LINES, parsed)
        text_jobs.settle(input_cache, settings, "history")
        store.replace(merge_text_profiles(history, compat=settings.compat))


def _merge_period(
    spark: SparkSession,
    settings: Settings,
    store: KeyedTable,
    period: DayWindow,
    input_cache: InputCache,
) -> None:
    bounds = [day_text(period.start), day_text(period.end)]
    run_settings = replace(settings, window="rolling", as_of=period.end)
    new_profiles = text_jobs.build_profiles_from_log(spark, run_settings, input_cache)
    text_jobs.settle(input_cache, settings, f"build_{day_text(period.end)}")
    merged = merge_text_profiles(new_profiles, store.read(), settings.compat)
    store.replace(merged, periods=[*store.progress.get("periods", []), bounds])
    logger.info("merged period %s", period)
