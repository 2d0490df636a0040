"""Filesystem tests for the build, update and score jobs. The malformed lines are synthetic."""

from dataclasses import replace
from datetime import date

import pytest

from lapsewatch.plans import text_jobs
from lapsewatch.plans.intake import BadLinesError, LineCounts
from lapsewatch.plans.lapse_run import run_jobs
from lapsewatch.plans.settings import SettingsError
from tests import text_site
from tests.support import (
    make_cargo_line,
    read_sorted_lines,
    killed_before_moving_to,
    rows,
    snapshot_folder,
    make_user_line,
    write_lines,
)


def outputs(settings):
    paths = (
        settings.new_profiles_path,
        settings.updated_history_path,
        settings.scores_path,
    )
    return [read_sorted_lines(path) for path in paths]


def test_regular_run_publishes_all_outputs_and_is_idempotent(spark, settings, tmp_path):
    input_snapshot = snapshot_folder(tmp_path / "in")
    write_lines(settings.scores_path, ["left by an earlier run"], "old.txt")
    for _ in range(2):
        report = run_jobs(spark, settings)
        assert [report.status(job) for job in report.jobs] == ["succeeded"] * 3
        assert outputs(settings) == [
            text_site.EXPECTED_NEW_PROFILES,
            text_site.EXPECTED_UPDATED_HISTORY,
            text_site.EXPECTED_SCORES,
        ]
    assert snapshot_folder(tmp_path / "in") == input_snapshot


def test_jobs_run_separately_using_saved_outputs(spark, settings):
    for job in ("build", "update", "score"):
        assert run_jobs(spark, settings, [job]).status(job) == "succeeded"
    assert read_sorted_lines(settings.scores_path) == text_site.EXPECTED_SCORES


def test_save_disabled_returns_results_without_writing(spark, settings, tmp_path):
    report = run_jobs(spark, replace(settings, save=False))
    assert [
        line for (line,) in rows(report.outputs["score"].rows, "line")
    ] == text_site.EXPECTED_SCORES
    assert not (tmp_path / "out").exists()


def test_bad_lines_are_counted_and_quarantined(spark, settings):
    counts = text_jobs.build(spark, settings).line_counts
    assert counts["cargo_lines"] == LineCounts(empty=1, valid=8, reasons={"short": 1})
    assert counts["user_lines"] == LineCounts(empty=0, valid=4, reasons={})
    quarantine_df = spark.read.parquet(settings.quarantine_path)
    assert rows(quarantine_df) == [("cargo_lines", "cut#off", "short", 1, "build")]


def test_strict_mode_reports_input_and_reason_without_writing(
    spark, settings, tmp_path
):
    with pytest.raises(BadLinesError, match=r"cargo_lines: .*1 short"):
        text_jobs.build(spark, replace(settings, strict=True))
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("save", [True, False])
def test_ten_digit_sum_is_reported_and_fails_in_strict_mode(spark, settings, save):
    max_count_line = "a#(0,999999999,1.000)#20170101"
    write_lines(
        settings.new_profiles_path, [max_count_line, max_count_line, "b##20170101"]
    )
    write_lines(settings.updated_history_path, ["earlier##20170101"])
    settings = replace(settings, first_load=True, save=save)
    with pytest.raises(BadLinesError, match="updated_history: .*1 overlong_count"):
        text_jobs.update(spark, replace(settings, strict=True))
    assert read_sorted_lines(settings.updated_history_path) == ["earlier##20170101"]

    output = text_jobs.update(spark, settings)
    assert rows(output.rows, "line") == [
        ("a#(0,1999999998,1.000)#20170101",),
        ("b##20170101",),
    ]
    assert output.line_counts["updated_history"] == LineCounts(
        0, 1, {"overlong_count": 1}
    )


def test_restart_after_crash_between_renames_restores_previous_history(spark, settings):
    write_lines(settings.new_profiles_path, text_site.EXPECTED_NEW_PROFILES)
    write_lines(settings.updated_history_path, text_site.HISTORY[1:])
    with killed_before_moving_to("updated_history"):
        text_jobs.update(spark, settings)
    assert read_sorted_lines(settings.updated_history_path) == []

    text_jobs.score(spark, settings)
    assert outputs(settings)[1:] == [
        text_site.HISTORY[1:],
        text_site.EXPECTED_SCORES[1:],
    ]


def test_partitions_outside_window_are_not_read(spark, settings):
    window = {"window_start": date(2017, 5, 1), "window_end": date(2017, 5, 5)}
    text_jobs.build(spark, replace(settings, window="fixed", strict=True, **window))
    assert read_sorted_lines(settings.new_profiles_path) == [
        "daily#(0,1,1.000)#20170503"
    ]


@pytest.mark.parametrize("change", [{"window_days": 0}, {"as_of": date(2020, 1, 1)}])
def test_window_without_partitions_returns_no_profiles(spark, settings, change):
    assert rows(text_jobs.build(spark, replace(settings, **change)).rows) == []


def test_full_window_builds_profiles_for_configured_user_type(spark, settings):
    text_jobs.build(spark, replace(settings, window="full", as_of=None, user_type="1"))
    assert read_sorted_lines(settings.new_profiles_path) == [
        "owner#(3,1,1.000)#20170505"
    ]


def test_first_load_needs_no_history_and_supports_custom_separators(
    spark, settings, tmp_path
):
    log_lines = [
        make_cargo_line("a#b", date_str, "|") for date_str in ("20170501", "20170502")
    ]
    overrides = {
        "log_path": f"{write_lines(tmp_path / 'piped_log', log_lines)}/part-0.txt",
        "users_path": write_lines(
            tmp_path / "piped_users", [make_user_line("a#b", separator="|")]
        ),
        "history_paths": (str(tmp_path / "absent"),),
        "separator": "|",
        "profile_separator": ";",
    }
    run_jobs(
        spark, replace(settings, first_load=True, window="full", **overrides)
    ).raise_on_failure()
    profile = "a#b;(0,1,1.000);20170502"
    assert outputs(settings) == [[profile], [profile], ["a#b;20170502;7;1.0;0"]]


def test_scored_profiles_setting_selects_new_profiles(spark, settings):
    run_jobs(spark, replace(settings, scored_profiles="new_profiles", compat=True))
    assert outputs(settings)[1:] == [
        text_site.EXPECTED_UPDATED_HISTORY,
        ["daily#20170503#6#1.0#0"],
    ]


def test_failed_job_preserves_previous_output_and_skips_downstream_jobs(
    spark, settings, tmp_path
):
    write_lines(settings.updated_history_path, ["earlier##20170101"])
    report = run_jobs(
        spark, replace(settings, history_paths=(str(tmp_path / "absent"),))
    )
    statuses = [report.status(job).partition(":")[0] for job in report.jobs]
    assert statuses == ["succeeded", "failed", "skipped"]
    assert outputs(settings) == [
        text_site.EXPECTED_NEW_PROFILES,
        ["earlier##20170101"],
        [],
    ]


def test_missing_log_path_raises_instead_of_implying_inactivity(
    spark, settings, tmp_path
):
    with pytest.raises(FileNotFoundError):
        text_jobs.build(spark, replace(settings, log_path=str(tmp_path / "absent")))


def test_missing_downstream_settings_fail_before_any_job_runs(
    spark, settings, tmp_path
):
    with pytest.raises(SettingsError) as exc_info:
        run_jobs(spark, replace(settings, scores_path=None, history_paths=()))
    assert exc_info.value.problems == ["history_paths: missing", "scores_path: missing"]
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "target",
    ["out", "out/updated_history", "in", "in/log/scores", "out/../in/history/"],
)
def test_target_path_overlapping_input_or_output_is_rejected(
    spark, settings, tmp_path, target
):
    before = snapshot_folder(tmp_path)
    with pytest.raises(SettingsError, match="overlaps"):
        run_jobs(spark, replace(settings, scores_path=f"file://{tmp_path}/{target}"))
    assert snapshot_folder(tmp_path) == before


def test_sibling_target_paths_may_share_name_prefix(spark, settings):
    sibling_settings = replace(
        settings, scores_path=f"{settings.updated_history_path}_scores"
    )
    text_jobs.validate_settings(spark, sibling_settings, ["score"])
