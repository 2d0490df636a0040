"""Test the lapse rule against hand-computed profiles and a day-by-day reference implementation."""

import random
from bisect import bisect_right
from collections import Counter
from itertools import pairwise

import pytest

from lapsewatch.dates import DayWindow
from lapsewatch.operators import history, merging, scoring
from tests.support import make_calendars_df, day, rows, make_profiles_df


def score_at_idle_times(spark, items, idle_times, compat=False):
    """Score one profile at each idle time and return ``{idle_days: (loss_milli, risk_code)}``."""
    profiles_df = make_profiles_df(
        spark, *(("u", items, -idle_days - 1) for idle_days in idle_times)
    )
    scores_df = scoring.score_text_profiles(profiles_df, day(0), compat)
    return {
        row[0]: row[1:]
        for row in rows(scores_df, "idle_days", "loss_milli", "risk_code")
    }


def reference_risk_code(active_days, as_of):
    """Compute one shipper's risk code on a given day directly from the rule's definition."""

    def get_bucket(gap):
        return bisect_right([*range(12), 16, 31], gap)

    observed_days = sorted(n for n in active_days if n <= as_of)
    if len(observed_days) < 2:
        return None
    counts = Counter(
        get_bucket(later - earlier - 1) for earlier, later in pairwise(observed_days)
    )
    idle_days = as_of - observed_days[-1] - 1
    n_gaps = len(observed_days) - 1
    tail = sum(
        (2000 * n + n_gaps) // (2 * n_gaps)
        for b, n in counts.items()
        if b >= get_bucket(idle_days)
    )
    loss = 1000 if tail == 1000 and idle_days >= 90 else 1000 - tail
    return 0 if loss > 900 else 1 if loss >= 800 else 2 if loss >= 700 else None


@pytest.fixture(scope="module")
def activity():
    rng = random.Random(2)
    spans = [rng.choice([20, 60, 250]) for _ in range(40)]
    return {
        key: rng.sample(range(n), rng.randint(1, 18)) for key, n in enumerate(spans)
    }


@pytest.mark.parametrize(
    ("compat", "expected"),
    [
        (False, {-1: (0, None), 3: (500, None), 10: (750, 2), 11: (1000, 0)}),
        (True, {-1: (0, None), 3: (750, 2), 10: (250, None), 11: (1000, 0)}),
    ],
)
def test_tail_sum_uses_numeric_or_lexicographic_bucket_order(spark, compat, expected):
    items = "(0,1,0.250) (10,1,0.250) (2,1,0.250) (5,1,0.250)"
    assert score_at_idle_times(spark, items, expected, compat) == expected


def test_shipper_with_only_long_gaps_is_lost_after_90_idle_days(spark):
    assert score_at_idle_times(spark, "([31,),3,1.000)", [89, 90]) == {
        89: (0, None),
        90: (1000, 0),
    }
    assert score_at_idle_times(spark, "(0,1,0.001) ([31,),999,0.999)", [90]) == {
        90: (1, None)
    }


def test_scoring_uses_stored_shares_without_recomputing(spark):
    assert score_at_idle_times(spark, "(0,1,0.900) (4,1,0.150)", [0, 4]) == {
        0: (-50, None),
        4: (850, 1),
    }


def test_shipper_with_single_active_day_is_not_scored(spark):
    assert score_at_idle_times(spark, "", [200]) == {}
    assert (
        rows(scoring.score_calendars(make_calendars_df(spark, {1: [0]}), day(200)))
        == []
    )


def test_rule_disagreements_lists_only_users_with_different_codes(spark):
    boundary_items = "(0,7,0.700) ([31,),3,0.300)"
    stored_df = make_profiles_df(
        spark, ("a", boundary_items, 0), ("b", "", 0), ("c", "(0,1,1.000)", 0)
    )
    new_df = make_profiles_df(spark, ("b", "(1,1,1.000)", 0))
    assert rows(merging.rule_disagreements(new_df, stored_df, day(41))) == [
        ("a", 40, 700, 2, 700, None),
        ("b", 40, 1000, 0, None, None),
    ]


def test_scores_on_irregular_dates_are_point_in_time_correct(spark, activity):
    dates = [3, 4, 19, 100, 101, 400]
    scores_df = history.score_on_dates(
        make_calendars_df(spark, activity), map(day, dates)
    )
    assert rows(scores_df, "shipper_id", "as_of", "risk_code") == [
        (key, day(as_of), reference_risk_code(days, as_of))
        for key, days in activity.items()
        for as_of in dates
        if sum(n <= as_of for n in days) > 1
    ]


def test_code_periods_cover_exactly_the_days_with_that_code(spark, activity):
    periods_df = history.code_periods(
        make_calendars_df(spark, activity), DayWindow(day(9), day(300))
    )
    actual_codes = [
        (key, as_of, code)
        for key, first_day, last_day, code, _ in rows(periods_df)
        for as_of in range((first_day - day(0)).days, (last_day - day(0)).days + 1)
    ]
    reference_codes = (
        (key, as_of, reference_risk_code(days, as_of))
        for key, days in activity.items()
        for as_of in range(10, 301)
    )
    assert actual_codes == [entry for entry in reference_codes if entry[2] is not None]


def test_onsets_are_first_days_idle_shipper_reaches_each_code(spark, activity):
    def find_onset(days, code):
        matching_days = (
            as_of
            for as_of in range(250, 350)
            if reference_risk_code(days, as_of) in range(code + 1)
        )
        return day(next(matching_days, None))

    assert rows(
        scoring.upcoming_onsets(make_calendars_df(spark, activity), day(250))
    ) == [
        (
            key,
            day(max(days)),
            find_onset(days, 2),
            find_onset(days, 1),
            find_onset(days, 0),
        )
        for key, days in activity.items()
        if len(days) > 1
    ]
