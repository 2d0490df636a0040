"""Tests for loading text inputs into typed tables. Malformed lines are synthetic."""

from dataclasses import replace
from datetime import date

import pytest

from lapsewatch.dates import DayWindow
from lapsewatch.plans import loads
from lapsewatch.plans.intake import BadLinesError, LineCounts
from lapsewatch.plans.settings import SettingsError
from lapsewatch.sources import lines
from tests.support import (
    make_cargo_line,
    read_sorted_lines,
    frame,
    rows,
    snapshot_folder,
    make_user_line,
    write_lines,
)


@pytest.fixture
def load(tmp_path):
    return loads.LoadConfig(
        *(str(tmp_path / name) for name in ("source", "target", "quarantine"))
    )


def test_load_users_keeps_only_ids_and_types(spark, load):
    write_lines(
        load.source,
        [
            make_user_line("a"),
            make_user_line("a"),
            make_user_line("a", ""),
            make_user_line("b"),
        ],
    )
    loads.load_users(spark, load)
    users_df = spark.read.parquet(load.target)
    assert users_df.columns == ["user_id", "user_type", "n_lines", "conflicting"]
    assert rows(users_df) == [
        ("a", "", 1, True),
        ("a", "2", 2, True),
        ("b", "2", 1, False),
    ]


def test_reload_overwrites_only_partitions_in_window(spark, load, tmp_path):
    for dt in ("20170501", "20170502", "20170503"):
        write_lines(f"{load.source}/dt={dt}", [make_cargo_line("old", "20170501")])
    loads.load_log(spark, load)
    partition_snapshot = snapshot_folder(tmp_path / "target/dt=20170501")

    write_lines(
        f"{load.source}/dt=20170501", [make_cargo_line("not reloaded", "20170501")]
    )
    write_lines(f"{load.source}/dt=20170502", [make_cargo_line("new", "20170501")] * 2)
    write_lines(f"{load.source}/dt=20170503", ["cut"])
    result = loads.load_log(spark, load, DayWindow(date(2017, 5, 1), date(2017, 5, 3)))
    assert rows(result.rows, "dt", "shipper_id") == [
        ("20170501", "old"),
        ("20170502", "new"),
        ("20170502", "new"),
    ]
    assert snapshot_folder(tmp_path / "target/dt=20170501") == partition_snapshot
    assert rows(spark.read.parquet(load.quarantine), "line", "dt") == [
        ("cut", 20170503)
    ]


def test_overlapping_reloads_quarantine_bad_lines_once_and_remove_corrected_lines(
    spark, load
):
    def load_and_read_quarantine(window=None):
        loads.load_log(spark, load, window)
        return rows(spark.read.parquet(load.quarantine), "dt", "line", "n_lines")

    write_lines(f"{load.source}/dt=20170501", ["cut", "cut"])
    write_lines(f"{load.source}/dt=20170502", ["cut", make_cargo_line("a", "20170502")])
    second_day = DayWindow(date(2017, 5, 1), date(2017, 5, 2))
    expected = [(20170501, "cut", 2), (20170502, "cut", 1)]
    assert (
        load_and_read_quarantine() == load_and_read_quarantine(second_day) == expected
    )
    write_lines(f"{load.source}/dt=20170502", [make_cargo_line("a", "20170502")])
    assert load_and_read_quarantine(second_day) == expected[:1]


def test_profile_text_round_trips_through_typed_table(spark, load, tmp_path):
    raw_lines = [
        "a#(1,1,0.900)\t(10,2,0.000)\t(2,3,1.000)\t([31,),4,0.010)#20170101",
        "b##00010101",
    ]
    write_lines(
        load.source,
        [*raw_lines, raw_lines[1], "c#(2,1,0.500)\t(10,1,0.500)#20170101#more"],
    )
    loads.load_profiles(spark, load)
    loads.export_profiles(spark, load.target, str(tmp_path / "text"))
    reordered = "c#(10,1,0.500)\t(2,1,0.500)#20170101"
    assert read_sorted_lines(tmp_path / "text") == [*raw_lines, raw_lines[1], reordered]


@pytest.mark.parametrize("job", [loads.load_users, loads.load_log, loads.load_profiles])
def test_load_writes_nothing_when_strict_validation_fails_or_target_overlaps_source(
    spark, load, tmp_path, job
):
    write_lines(f"{load.source}/dt=20170501", ["cut"])
    snapshot = snapshot_folder(tmp_path)
    with pytest.raises(BadLinesError, match="1 short"):
        job(spark, replace(load, strict=True))
    with pytest.raises(SettingsError, match="overlaps"):
        job(spark, replace(load, target=f"{load.source}/table"))
    assert snapshot_folder(tmp_path) == snapshot


def test_validation_accounts_for_every_line_of_every_input(spark, load):
    lines_df = frame(
        spark, "line string", [("",), ("a##20170101",), ("a##20170101",), ("a####",)]
    )
    parsed_inputs = {
        "users": lines.parse_user_lines(lines_df),
        "profiles": lines.parse_profile_lines(lines_df),
    }
    result = loads.validate_inputs(parsed_inputs, load.quarantine)
    assert result.line_counts == {
        "users": LineCounts(empty=1, valid=1, reasons={"short": 2}),
        "profiles": LineCounts(empty=1, valid=2, reasons={"bad_day": 1}),
    }
    assert rows(spark.read.parquet(load.quarantine)) == [
        ("profiles", "a####", "bad_day", 1),
        ("users", "a##20170101", "short", 2),
    ]
    with pytest.raises(BadLinesError, match=r"users: .*short.*profiles: .*bad_day"):
        loads.validate_inputs(parsed_inputs, load.quarantine, strict=True)
