"""Tests for reading and writing delimited text. Malformed lines are synthetic."""

from datetime import date

import pytest

from lapsewatch.sources import lines
from tests.support import make_cargo_line, day, frame, rows


def get_parse_statuses(spark, parse, raw_lines):
    indexed_df = frame(spark, "n int, line string", list(enumerate(raw_lines)))
    return [status for _, status in rows(parse(indexed_df), "n", "status")]


@pytest.mark.parametrize(
    ("parse", "expected"),
    [
        (
            lines.parse_cargo_lines,
            {
                make_cargo_line("NULL", "20170501"): "valid",
                make_cargo_line('"1', "20170501#more#"): "valid",
                "": "empty",
                " ": "short",
                "#" * 12: "short",
                "#" * 13: "no_id",
                make_cargo_line("1", "20170230"): "bad_day",
                "shifted#" + make_cargo_line("1", "20170501"): "bad_day",
            },
        ),
        (lines.parse_user_lines, {"1####": "valid", "1###": "short", "####2": "no_id"}),
        (
            lines.parse_profile_lines,
            {
                "1##20170501": "valid",
                "1#(0,1,1.000)": "short",
                "#?#?": "no_id",
                "1#?#?": "bad_day",
                "1#?#20170501": "bad_items",
            },
        ),
    ],
)
def test_parse_status_reports_first_failed_check(spark, parse, expected):
    assert get_parse_statuses(spark, parse, expected) == list(expected.values())


@pytest.mark.parametrize("separator", ["|", ".", "\t", "\x01", "::", "\\"])
def test_separator_is_literal_and_field_positions_are_configurable(spark, separator):
    layout = lines.RawLayout(separator, shipper_id_field=2, post_day_field=0)
    log_df = frame(spark, "line string", [(separator.join(["20170501", "", " a#b"]),)])
    parsed_df = lines.select_valid_rows(lines.parse_cargo_lines(log_df, layout))
    assert rows(parsed_df, "user_id", "post_day") == [(" a#b", date(2017, 5, 1))]


def test_count_lines_preserves_valid_and_rejected_totals(spark):
    raw_lines = [make_cargo_line("1", "20170501")] * 3 + ["", "cut", "cut"]
    parsed_df = lines.parse_cargo_lines(
        frame(spark, "line string", [(line,) for line in raw_lines])
    )
    counts_df = lines.count_lines(parsed_df, ["user_id"])
    assert rows(lines.select_valid_rows(counts_df)) == [("1", 3)]
    assert rows(lines.count_rejected_lines(counts_df)) == [("cut", "short", 2)]


def test_risk_coded_scores_round_trip_without_trailing_zeros(spark):
    schema = (
        "user_id string, last_day date, idle_days int, loss_milli int, risk_code int"
    )
    scores = [("u", day(0), 5, loss, 1) for loss in range(700, 1001)]
    formatted_df = lines.format_scores(frame(spark, schema, scores))
    losses = [f"0.{loss}".rstrip("0") for loss in range(700, 1000)] + ["1.0"]
    expected = [
        (*score, f"u#20170101#5#{loss}#1") for score, loss in zip(scores, losses)
    ]
    assert rows(formatted_df) == expected
    assert rows(lines.deserialize_scores(formatted_df.select("line"))) == expected
