"""Test building, converting and merging profiles against hand-computed examples."""

import random

import pytest

from lapsewatch.operators import merging, profiles
from lapsewatch.operators.activity import shipper_calendars
from tests.support import (
    POSTING_SCHEMA,
    make_calendars_df,
    day,
    frame,
    postings,
    rows,
    make_profiles_df,
)


def collect_profiles_as_text(df):
    """Collect text profiles into ``{key: (space-separated items, last day)}``."""
    records = rows(df, df.columns[0], "items", "last_day")
    return {
        key: (items.replace("\t", " "), last_day) for key, items, last_day in records
    }


def test_calendar_contains_distinct_days_up_to_as_of_date(spark):
    records = postings(
        (1, 9), (1, 2), (1, 2), (1, 11), (1, None, 4), (None, 3), (2, 11)
    )
    messages_df = frame(spark, POSTING_SCHEMA, records)
    assert rows(shipper_calendars(messages_df, day(10))) == [(1, [day(2), day(9)])]


@pytest.mark.parametrize(
    ("compat", "items"),
    [
        (False, "(0,2,0.333) ([11,15],2,0.333) ([16,30],1,0.167) ([31,),1,0.167)"),
        (True, "(0,2,0.400) ([11,15],1,0.200) ([16,30],1,0.200) ([31,),1,0.200)"),
    ],
)
def test_gaps_are_counted_per_bucket(spark, compat, items):
    calendars_df = make_calendars_df(spark, {1: [0, 1, 2, 14, 26, 43, 75], 2: [0]})
    profiles_df = profiles.to_text(profiles.gap_profiles(calendars_df, compat))
    assert collect_profiles_as_text(profiles_df) == {
        1: (items, day(75)),
        2: ("", day(0)),
    }


def test_buckets_sort_lexicographically_in_text_and_numerically_in_nested_format(spark):
    profiles_df = profiles.gap_profiles(
        make_calendars_df(spark, {1: [0, 2, 5, 16, 28]})
    )
    items = "(1,1,0.250) (10,1,0.250) (2,1,0.250) ([11,15],1,0.250)"
    assert collect_profiles_as_text(profiles.to_text(profiles_df)) == {
        1: (items, day(28))
    }
    assert rows(profiles.to_nested(profiles_df), "buckets.bucket_ord") == [
        ([1, 2, 10, 11],)
    ]


def test_histogram_round_trips_through_text_and_nested_formats(spark):
    rng = random.Random(1)
    days = {key: rng.sample(range(400), rng.randint(1, 90)) for key in range(200)}
    profiles_df = profiles.gap_profiles(make_calendars_df(spark, days))
    columns = ["shipper_id", "counts", "shares"]
    expected = rows(profiles_df, *columns)
    assert rows(profiles.from_text(profiles.to_text(profiles_df)), *columns) == expected
    assert (
        rows(profiles.from_nested(profiles.to_nested(profiles_df)), *columns)
        == expected
    )
    for key, counts, shares in expected:
        assert sum(counts) == len(days[key]) - 1
        assert not any(counts) or abs(sum(shares) - 1000) <= 7


@pytest.mark.parametrize(
    ("compat", "both_sides", "empty_history"),
    [
        (False, "(0,2,0.333) (1,3,0.500) (3,1,0.167)", "(4,1,1.000)"),
        (True, "(0,2,0.400) (1,3,0.600)", ""),
    ],
)
def test_merge_sums_counts_and_passes_through_single_row_keys(
    spark, compat, both_sides, empty_history
):
    stale_items = "(5,1,0.900) (2,1,0.300)"
    history_rows = [
        ("a", "(0,2,0.500) (1,2,0.500)", 1),
        ("b", stale_items, 2),
        ("c", "", 30),
    ]
    new_rows = [
        ("a", "(1,1,0.500) (3,1,0.500)", 20),
        ("c", "(4,1,1.000)", 9),
        *[("d", stale_items, 4)] * 2,
    ]
    merged_df = merging.merge_text_profiles(
        make_profiles_df(spark, *new_rows),
        make_profiles_df(spark, *history_rows),
        compat,
    )
    assert collect_profiles_as_text(merged_df) == {
        "a": (both_sides, day(20)),
        "b": (stale_items, day(2)),
        "c": (empty_history, day(30)),
        "d": ("(2,2,0.500) (5,2,0.500)", day(4)),
    }


def test_merge_is_associative_and_commutative(spark):
    first_df = make_profiles_df(spark, ("a", "(0,1,0.700)", 1), ("b", "(9,3,0.100)", 5))
    second_df = make_profiles_df(spark, ("a", "", 7), ("c", "(1,1,1.000)", 2))
    third_df = make_profiles_df(
        spark, ("a", "([31,),2,1.000)", 3), ("c", "(1,4,1.000)", 2)
    )
    incremental_df = merging.merge_text_profiles(
        third_df, merging.merge_text_profiles(second_df, first_df)
    )
    assert rows(incremental_df) == rows(
        merging.merge_text_profiles(first_df, third_df.union(second_df))
    )


def test_audit_reports_only_stale_profiles(spark):
    stored_df = make_profiles_df(
        spark,
        ("sound", "(0,7,0.088) (1,73,0.913)", 0),
        ("stale", "(0,1,0.250) (1,1,0.300) (2,2,0.400)", 0),
        ("single day", "", 0),
    )
    stale_df = profiles.stale_profiles(profiles.from_text(stored_df))
    assert rows(stale_df) == [("stale", day(0), 4, 2, 950, 100)]


def test_drift_ranges_from_zero_for_identical_to_one_for_disjoint_distributions(spark):
    history_df = make_profiles_df(
        spark, *((user, "(0,1,0.500) (2,1,0.500)", 0) for user in "abcd")
    )
    new_df = make_profiles_df(
        spark,
        ("a", "(0,5,0.500) (2,5,0.500)", 9),
        ("b", "(1,1,1.000)", 9),
        ("c", "(2,1,1.000)", 9),
        ("d", "", 9),
    )
    drift = rows(
        merging.gap_distribution_drift(history_df, new_df), "user_id", "drift", "slower"
    )
    assert drift == [("a", 0.0, False), ("b", 1.0, False), ("c", 0.5, True)]
