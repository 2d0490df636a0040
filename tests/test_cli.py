"""Tests that invoke the CLI as a scheduler would and check its outputs and exit codes."""

from dataclasses import replace
from pathlib import Path

import pytest

from lapsewatch import cli
from lapsewatch.queries.catalog import all_queries
from lapsewatch.queries.marketplace_sql import scores_on
from lapsewatch.streaming.catalog import STREAMS
from tests import text_site
from tests.support import (
    assert_close,
    read_sorted_lines,
    arrow_to_records,
    rows,
    run_sql,
)


@pytest.fixture
def call(spark, capsys):
    """Run a command and return its exit code and combined stdout and stderr."""

    def run(*args):
        exit_code = cli.main([str(arg) for arg in args])
        return exit_code, "".join(capsys.readouterr())

    return run


@pytest.fixture
def settings_file(settings, tmp_path):
    def write(**overrides):
        (tmp_path / "settings.toml").write_text(
            replace(settings, **overrides).to_toml()
        )
        return tmp_path / "settings.toml"

    return write


def test_run_uses_as_of_date_from_command_line(call, settings, settings_file):
    exit_code, output = call("run", settings_file(as_of=None), "--as-of", "20170510")
    assert exit_code == cli.EXIT_OK
    assert "build: succeeded\nupdate: succeeded\nscore: succeeded" in output
    assert read_sorted_lines(settings.scores_path) == text_site.EXPECTED_SCORES


def test_job_failure_and_invalid_settings_return_different_exit_codes(
    call, settings_file, tmp_path
):
    exit_code, output = call(
        "run", settings_file(strict=True), "--job", "update", "--job", "build"
    )
    assert exit_code == cli.EXIT_JOB_FAILED
    assert "build: failed: cargo_lines" in output and "update: skipped" in output
    assert call("run", settings_file(as_of=None)) == (
        cli.EXIT_REFUSED,
        "refused: as_of: missing\n",
    )
    assert call("run", tmp_path / "absent.toml")[0] == cli.EXIT_REFUSED


def test_catch_up_publishes_history(call, settings, settings_file, root):
    assert call("catch-up", settings_file(), root, "2017-05-10")[0] == cli.EXIT_OK
    assert (
        read_sorted_lines(settings.updated_history_path)
        == text_site.EXPECTED_UPDATED_HISTORY
    )


def test_validate_reports_line_counts_and_writes_only_quarantine(
    call, settings_file, tmp_path
):
    exit_code, output = call("validate", settings_file())
    assert exit_code == cli.EXIT_OK
    assert "cargo_lines: 8 valid, 1 empty, 1 bad (1 short)" in output
    assert "hist_profile_lines: 2 valid, 0 empty, 0 bad" in output
    assert [folder.name for folder in (tmp_path / "out").iterdir()] == ["quarantine"]


def test_load_reports_line_counts(call, settings, root):
    paths = settings.log_path, root, settings.quarantine_path
    exit_code, output = call("load", "log", *paths, "--window", "20170430", "20170502")
    assert exit_code == cli.EXIT_OK
    assert "cargo_lines: 4 valid, 1 empty, 1 bad (1 short)" in output


def test_profiles_round_trip_through_load_and_unload(call, settings, root, tmp_path):
    call("load", "profiles", *settings.history_paths, root, settings.quarantine_path)
    assert call("unload", root, tmp_path / "text") == (cli.EXIT_OK, "unload: 2 lines\n")
    assert read_sorted_lines(tmp_path / "text") == text_site.HISTORY


def test_stream_requires_static_input_and_processes_backlog(
    spark, call, settings, root, tmp_path
):
    stream_args = (
        "stream",
        "active-days",
        settings.log_path,
        root,
        "--copy-to",
        tmp_path / "copy",
    )
    assert call(*stream_args)[0] == cli.EXIT_REFUSED
    assert call(*stream_args, "--using", settings.users_path)[0] == cli.EXIT_OK
    active_days_df = spark.read.parquet(str(tmp_path / "copy"))
    assert rows(active_days_df.groupBy("user_id").count()) == [
        ("daily", 5),
        ("once", 1),
    ]


@pytest.mark.parametrize("name", STREAMS)
def test_stream_starts_with_empty_input_directory(
    call, settings, tables, root, tmp_path, name
):
    static_inputs = {
        "active-days": ["--using", settings.users_path],
        "profile-updates": ["--using", *settings.history_paths],
        "lost-returns": ["--using", f"{tables['odd']}/lost_users.parquet"],
    }
    (tmp_path / "inbox").mkdir()
    exit_code, output = call(
        "stream", name, tmp_path / "inbox", root, *static_inputs.get(name, [])
    )
    assert (exit_code, output) == (cli.EXIT_OK, f"{name}: caught up\n")


def test_report_accepts_as_of_date_where_supported(spark, call, tables, root):
    report_args = tables["small"], root, "--as-of", "2016-12-24"
    assert call("report", "loss_scores", *report_args)[0] == cli.EXIT_OK
    report_df = spark.read.parquet(str(root))
    expected = run_sql(tables["small"], scores_on("SELECT DATE '2016-12-24' AS as_of"))
    assert_close(rows(report_df), arrow_to_records(expected.select(report_df.columns)))
    assert call("report", "profile_drift", *report_args)[0] == cli.EXIT_REFUSED


def test_help_and_docs_describe_every_report(capsys):
    with pytest.raises(SystemExit):
        cli.main(["report", "--help"])
    help_text = capsys.readouterr().out
    docs = (Path(__file__).parents[1] / "docs/reports.md").read_text()
    for name, query in all_queries().items():
        assert name in help_text and query.__doc__ in help_text
        assert f"| `{name}` | {query.__doc__} |" in docs
