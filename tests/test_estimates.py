"""Tests that compare sketch-based estimates with exact counts."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from lapsewatch.dates import DayWindow
from lapsewatch.operators import sketches
from lapsewatch.queries import estimates
from lapsewatch.queries.marketplace import AS_OF, past_year_window
from lapsewatch.queries.marketplace_sql import ACTIVE_DAYS, GAPS
from tests.support import day, arrow_to_records, rows, run_sql


@pytest.fixture(params=["medium", "odd"])
def folder(request, tables):
    return tables[request.param]


def get_active_shippers_by_period(data_dir, period_fn):
    active_shippers = defaultdict(set)
    for shipper_id, post_day in arrow_to_records(run_sql(data_dir, ACTIVE_DAYS)):
        active_shippers[period_fn(post_day)].add(shipper_id)
    return active_shippers


def test_rolling_counts_are_within_five_percent(spark, folder):
    shippers_by_day = get_active_shippers_by_period(folder, lambda post_day: post_day)
    result = rows(estimates.approx_rolling_active_shippers(spark, folder))
    windows = [
        (as_of, window_days)
        for as_of in past_year_window(AS_OF).days()
        for window_days in (7, 30, 90)
    ]
    assert [row[:2] for row in result] == windows
    for as_of, window_days, estimate in result:
        exact = len(
            set().union(
                *(
                    shippers_by_day[as_of - timedelta(offset)]
                    for offset in range(window_days)
                )
            )
        )
        assert abs(estimate - exact) <= 0.05 * exact


def test_month_overlap_error_is_within_five_percent_of_union_size(spark, folder):
    shippers_by_month = get_active_shippers_by_period(
        folder, lambda post_day: post_day.replace(day=1)
    )
    result = rows(estimates.approx_month_overlap(spark, folder))
    assert [row[:2] for row in result] == list(
        combinations(sorted(shippers_by_month), 2)
    )
    for first_month, second_month, retained, churned in result:
        before = shippers_by_month[first_month]
        after = shippers_by_month[second_month]
        assert abs(retained - len(before & after)) <= 0.05 * len(before | after)
        assert abs(churned - len(before - after)) <= 0.05 * len(before | after)


def test_gap_percentile_rank_error_is_within_half_a_point(spark, folder):
    gaps = defaultdict(list)
    sorted_gaps_sql = f"SELECT post_day, gap_days FROM ({GAPS}) ORDER BY gap_days"
    for end_day, gap_days in arrow_to_records(run_sql(folder, sorted_gaps_sql)):
        gaps[end_day.replace(day=1)].append(gap_days)
    result = rows(estimates.approx_gap_quantiles(spark, folder))
    assert len(result) == 5 * len(gaps)
    for month, percentile, n_gaps, estimate in result:
        assert n_gaps == len(gaps[month]) and estimate in gaps[month]
        assert 100 * bisect_right(gaps[month], estimate) >= (percentile - 0.5) * n_gaps
        assert 100 * bisect_left(gaps[month], estimate) <= (percentile + 0.5) * n_gaps


def test_heavy_hitters_include_all_high_volume_and_no_low_volume_shippers(
    spark, folder
):
    counts_sql = "SELECT shipper_id, count(*) FROM cargo_msgs WHERE shipper_id NOTNULL GROUP BY ALL"
    exact_counts = dict(arrow_to_records(run_sql(folder, counts_sql)))
    total = sum(exact_counts.values())
    result = rows(estimates.approx_heavy_shippers(spark, folder))
    assert {row[0] for row in result} >= {
        key for key, n in exact_counts.items() if n >= 0.005 * total
    }
    for shipper_id, estimate, total_rows in result:
        assert total_rows == total and exact_counts[shipper_id] >= 0.0025 * total
        assert abs(estimate - exact_counts[shipper_id]) <= 0.001 * total


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    """Simulate 50,000 daily active shippers, with 10,000 replaced by new ones each day."""
    postings_df = spark.range(59 * 50_000).selectExpr(
        f"DATE '{day(0)}' + int(id div 50000) AS post_day",
        "id % 50000 + 10000 * (id div 50000) AS shipper_id",
    )
    daily_df = sketches.build_daily_sketches(postings_df)
    monthly_df = sketches.build_monthly_sketches(postings_df)
    assert daily_df.agg(F.max(length("shippers"))).first()[0] < 20_000
    assert monthly_df.agg(F.max(length("shippers"))).first()[0] < 300_000

    weekly_df = sketches.estimate_rolling_distinct_counts(
        daily_df, DayWindow(day(5), day(58)), [7]
    )
    assert [n for (n,) in rows(weekly_df, "approx_shippers")] == [
        pytest.approx(110_000, 0.05)
    ] * 53
    retained = pytest.approx(40_000, abs=10_000)
    churned = pytest.approx(310_000, abs=10_000)
    assert rows(sketches.estimate_month_overlap(monthly_df)) == [
        (day(0), date(2017, 2, 1), retained, churned)
    ]


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 150 = 1 THEN -2 ELSE id END AS key"
    )
    assert rows(
        sketches.find_heavy_hitters(
            spark.range(900_000).selectExpr(key_expr), "key", 0.005
        )
    ) == [
        (-2, pytest.approx(6_000, abs=900), 900_000),
        (-1, pytest.approx(300_000, abs=900), 900_000),
    ]
