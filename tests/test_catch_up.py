"""Tests that catch-up merges each missed period exactly once, even after a failure."""

from dataclasses import replace
from datetime import date

import pytest

from lapsewatch.plans import text_jobs
from lapsewatch.plans.catch_up import OverlappingPeriodError, catch_up
from lapsewatch.plans.settings import SettingsError
from lapsewatch.sources.keyed_table import KeyedTable
from lapsewatch.sources.location import Location
from tests.support import (
    Crash,
    inject_failure_once,
    read_sorted_lines,
    rows,
    snapshot_folder,
    make_user_line,
    write_lines,
)

RUN_DATES = [date(2017, 5, 2), date(2017, 6, 1)]
# The periods yield gaps of 0 and 7 days. No gap is added across the period boundary (2-3 May).
HISTORY_AFTER_CATCH_UP = [
    "daily#(0,2,0.500)\t(7,1,0.250)\t(9,1,0.250)#20170511",
    "gone#(1,1,0.950)#20170101",
    "once##20170510",
]


def test_skips_completed_periods_and_rejects_overlapping_periods(
    spark, settings, tmp_path
):
    store = tmp_path / "store"
    catch_up(spark, settings, str(store), RUN_DATES)
    snapshot = snapshot_folder(store)

    catch_up(spark, settings, str(store), RUN_DATES)
    with pytest.raises(OverlappingPeriodError):
        catch_up(spark, settings, str(store), [date(2017, 1, 1), date(2017, 6, 30)])
    assert snapshot_folder(store) == snapshot
    assert read_sorted_lines(settings.updated_history_path) == HISTORY_AFTER_CATCH_UP


@pytest.mark.parametrize(
    ("owner", "method", "after"),
    [(Location, "write_text", False), (KeyedTable, "replace", True)],
    ids=["before a commit", "after a commit"],
)
def test_restart_does_not_double_count_periods(
    spark, settings, root, monkeypatch, owner, method, after
):
    inject_failure_once(monkeypatch, owner, method, on_call=2, after=after)
    with pytest.raises(Crash):
        catch_up(spark, settings, root, RUN_DATES)
    assert read_sorted_lines(settings.updated_history_path) == []

    catch_up(spark, settings, root, RUN_DATES)
    assert read_sorted_lines(settings.updated_history_path) == HISTORY_AFTER_CATCH_UP


def test_reads_user_export_once_and_caches_one_log_at_a_time(
    spark, settings, root, monkeypatch
):
    original_settle = text_jobs.settle
    cached_counts = []
    baseline_count = spark.sparkContext._jsc.getPersistentRDDs().size()

    def record_cached_count():
        cached_counts.append(
            spark.sparkContext._jsc.getPersistentRDDs().size() - baseline_count
        )

    def settle_and_truncate_export(*args):
        counts = original_settle(*args)
        record_cached_count()
        if "user_lines" in counts:
            write_lines(settings.users_path, [])
        return counts

    monkeypatch.setattr(text_jobs, "settle", settle_and_truncate_export)
    catch_up(spark, settings, root, RUN_DATES)
    record_cached_count()
    assert read_sorted_lines(settings.updated_history_path) == HISTORY_AFTER_CATCH_UP
    assert cached_counts == [1, 2, 2, 0]


def test_each_period_quarantines_bad_users_and_its_own_bad_postings(
    spark, settings, root
):
    # The malformed lines are synthetic test data.
    write_lines(
        settings.users_path,
        ["", "cut", "cut", make_user_line(""), make_user_line("once")],
        "more",
    )
    catch_up(spark, settings, root, [*RUN_DATES, date(2017, 7, 1)])
    assert read_sorted_lines(settings.updated_history_path) == HISTORY_AFTER_CATCH_UP

    bad_users = [
        ("user_lines", make_user_line(""), "no_id", 1),
        ("user_lines", "cut", "short", 2),
    ]
    bad_postings = {"20170502": [("cargo_lines", "cut#off", "short", 1)]}
    for period_end in ("20170502", "20170601", "20170701"):
        quarantined_df = spark.read.parquet(
            f"{settings.quarantine_path}/step=build_{period_end}"
        )
        assert rows(quarantined_df) == bad_postings.get(period_end, []) + bad_users


def test_rejects_mutually_overlapping_periods_before_merging(spark, settings, root):
    with pytest.raises(OverlappingPeriodError):
        catch_up(spark, settings, root, [date(2017, 5, 2), date(2017, 5, 31)])
    assert not root.exists()


def test_catch_up_requires_save_enabled_and_separate_store_path(spark, settings):
    with pytest.raises(SettingsError) as exc_info:
        catch_up(spark, replace(settings, save=False), settings.log_path, RUN_DATES)
    assert len(exc_info.value.problems) == 2
