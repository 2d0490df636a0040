"""Test the reports on small inputs against hand-computed results."""

from datetime import date, datetime

from lapsewatch.dates import DayWindow
from lapsewatch.models.calibration import calibrate
from lapsewatch.operators import engagement, evaluation, history, outreach, rhythm
from tests.support import (
    POSTING_SCHEMA,
    assert_close,
    make_calendars_df,
    day,
    frame,
    postings,
    rows,
)

CASE_SCHEMA = "loss_milli int, lapsed boolean, risk_code int"
WEEKLY_CODE_SCHEMA = "shipper_id bigint, as_of date, risk_code int"


def make_weekly_codes_df(spark, codes_by_shipper):
    records = [
        (shipper, day(7 * week), code)
        for shipper, codes in codes_by_shipper.items()
        for week, code in enumerate(codes)
    ]
    return frame(spark, WEEKLY_CODE_SCHEMA, records)


def test_period_merge_misses_boundary_gap_and_adds_spurious_gap_for_late_row(spark):
    # The periods are days 1 to 10 and 11 to 20. Shipper 2's day 3 row arrives late, in the second.
    records = postings(
        (1, 8), (1, 9), (1, 13), (1, 14), (2, 2), (2, 4), (2, 3, 12), (2, 21)
    )
    comparison_df = rhythm.compare_merge_to_rebuild(
        frame(spark, POSTING_SCHEMA, records), day(20), 10
    )
    assert rows(
        comparison_df.drop("bucket_ord").where("rebuilt_gaps + merged_gaps > 0")
    ) == [
        ("0", 4, 2, 0.5),
        ("1", 0, 1, None),
        ("3", 1, 0, 0.0),
    ]


def test_return_rates_are_measured_from_risk_code_onset(spark):
    # Two consecutive active days and one idle day give code 0 on day 3. Shipper 5 reaches it after the window.
    days = {1: [0, 1, 10], 2: [0, 1, 11], 3: [0, 1, 93], 4: [0, 1], 5: [1, 2, 5]}
    rates_df = evaluation.return_rates(
        make_calendars_df(spark, days), DayWindow(day(0), day(3)), (7, 30, 90)
    )
    assert rows(rates_df) == [(0, 4, 0.25, 0.5, 0.75)]


def test_every_lost_account_has_lead_time_or_exclusion_reason(spark):
    lost_days = {
        1: [10, 20, 200],
        2: [10],
        3: [10],
        4: [10],
        5: [-1],
        6: [300, 200],
        7: [None],
    }
    records = [(user, day(offset)) for user in lost_days for offset in lost_days[user]]
    # Shipper 1 has three gaps of 0 and one of 2: code 2 from day 8, and code 0 from day 10.
    days = {1: [0, 1, 2, 3, 6, 30], 2: [0, 7], 3: [0, 11], 5: [-9, -8], 6: [0, 1]}
    lost_df = frame(spark, "user_id bigint, lost_on date", records * 2)
    log_window = DayWindow(day(-1), day(99))
    assert rows(
        evaluation.lead_times(lost_df, make_calendars_df(spark, days), log_window)
    ) == [
        (1, day(20), "flagged", 0, day(8), 12),
        (2, day(10), "not_flagged", None, None, None),
        (3, day(10), "unscored", None, None, None),
        (4, day(10), "unscored", None, None, None),
        (5, day(-1), "before_log", None, None, None),
        (6, day(200), "future", None, None, None),
        (7, None, "undated", None, None, None),
    ]


def test_dip_detection_requires_baseline_weeks_within_log_window(spark):
    days = {
        shipper: [n for n in range(36) if n != 30 or shipper < 2]
        for shipper in range(4)
    }
    days[0].remove(31)
    report_window = DayWindow(day(-3), day(35))
    log_window = DayWindow(day(-1), day(35))
    actual = rows(
        engagement.detect_activity_dips(
            make_calendars_df(spark, days), report_window, log_window
        )
    )
    assert [row[2:] for row in actual if row[0] < day(28)] == [(None, None, None)] * 30
    assert actual[-8:-4] == [
        (day(28), 4, 4.0, 1.0, False),
        (day(29), 4, 4.0, 1.0, False),
        (day(30), 2, 4.0, 0.5, True),
        (day(31), 3, 4.0, 0.75, False),
    ]


def test_auc_counts_tied_pairs_as_half(spark):
    # In group 0, the lapsed cases are concordant in 1.5 and 2 of their two pairs. Group 1 has no pairs.
    cases = [(1, False, 0), (2, False, 0), (2, True, 0), (3, True, 0), (1, True, 1)]
    auc_df = evaluation.auc(
        frame(spark, CASE_SCHEMA, cases), "risk_code", {"auc": "loss_milli"}
    )
    assert rows(auc_df) == [(0, 4, 2, 0.875), (1, 1, 1, None)]


def test_calibration_pools_decreasing_rates_weighted_by_case_count(spark):
    outcomes = {100: [False], 200: [True], 300: [True, False, False], 400: [True]}
    cases_df = frame(
        spark,
        CASE_SCHEMA,
        [(loss, lapsed) for loss in outcomes for lapsed in outcomes[loss]],
    )
    calibrated = rows(calibrate(cases_df), "loss_milli", "p_lapse")
    assert calibrated == [(100, 0), (200, 0.5), (300, 0.5), (400, 1)]


def test_backtest_and_threshold_sweep_count_the_same_cases(spark):
    records = [(-1, True, None), (699, False, None), (700, True, 2), (1000, False, 0)]
    cases_df = frame(spark, CASE_SCHEMA, records)
    assert_close(
        rows(evaluation.backtest(cases_df)),
        [
            (-1, 2, 1, 0.5, 0.349, 0.5),
            (0, 1, 0, 0.0, 1.0, 0.0),
            (2, 1, 1, 1.0, 0.7, 0.5),
        ],
    )
    assert_close(
        rows(
            evaluation.threshold_sweep(cases_df).where(
                "threshold_milli IN (0, 700, 710)"
            )
        ),
        [(0, 3, 1, 1, 1 / 3, 0.5), (700, 2, 1, 1, 0.5, 0.5), (710, 1, 0, 2, 0.0, 0.0)],
    )


def test_survival_curve_treats_ongoing_inactivity_as_censored(spark):
    # Returns occur after 0, 2 and 2 idle days; ongoing gaps are censored at 5 and 1 idle days.
    curve_df = rhythm.survival_curve(
        make_calendars_df(spark, {1: [0, 1, 4], 2: [5, 8]}), day(10)
    )
    assert_close(rows(curve_df), [(0, 5, 1, 4 / 5), (2, 3, 2, 4 / 5 * 1 / 3)])


def test_transitions_and_forecast_reflect_weekly_code_changes(spark):
    scores_df = make_weekly_codes_df(spark, {1: [None, None, 2], 2: [2, 2, 0]})
    assert rows(history.code_transitions(scores_df)) == [
        (-1, -1, 1, 1, 0.5),
        (-1, 2, 1, 1, 0.5),
        (2, 0, 1, 1, 0.5),
        (2, 2, 1, 1, 0.5),
    ]
    assert rows(
        history.forecast_states(scores_df, day(14), 2).where("expected > 0")
    ) == [
        (0, 0, 1),
        (0, 2, 1),
        (1, 0, 1.5),
        (1, 2, 0.5),
        (2, 0, 1.75),
        (2, 2, 0.25),
    ]


def test_change_feed_compares_point_in_time_scores(spark):
    records = postings(
        *[(1, 9), (1, 10)],
        *[(2, 0), (2, 1), (2, 17)],
        *[(3, offset) for offset in (2, 3, 4, 5, 8)],
        *[(4, offset) for offset in (0, 1, 2, 3)],
        (4, -20, 15),
        *[(5, 0), (5, 1), (5, 17, 18)],
    )
    messages_df = frame(spark, POSTING_SCHEMA, records)
    assert rows(history.changes_between_runs(messages_df, day(10), day(17))) == [
        (1, None, 0, "entered", 1000),
        (2, 0, None, "cleared", 0),
        (3, 2, 0, "worse", 1000),
        (4, 0, 2, "better", 750),
    ]


def test_cohorts_include_inactive_members_and_use_earliest_signup(spark):
    january = datetime(2017, 1, 31, 23, 59)
    february = datetime(2017, 2, 1)
    accounts = [
        (1, "1", january),
        (1, "2", february),
        (2, "2", january),
        (3, "1", january),
    ]
    users_df = frame(
        spark, "user_id bigint, user_type string, registered_at timestamp_ntz", accounts
    )
    calendars_df = make_calendars_df(spark, {1: [-5, 30, 60, 61], 3: [30], 4: [30]})
    assert rows(engagement.cohort_retention(calendars_df, users_df)) == [
        (date(2017, 1, 1), 0, 2, 1, 0.5),
        (date(2017, 1, 1), 2, 2, 1, 0.5),
    ]


def test_monthly_lifecycle_counts_new_retained_returned_and_dropped_shippers(spark):
    calendars_df = make_calendars_df(spark, {1: [0, 1, 31], 2: [0, 60], 3: [31, 60]})
    assert rows(
        engagement.monthly_lifecycle(calendars_df, DayWindow(day(-1), day(60)))
    ) == [
        (date(2017, 1, 1), 2, 2, 0, 0, 0, None),
        (date(2017, 2, 1), 2, 1, 1, 0, 1, 0.5),
        (date(2017, 3, 1), 2, 0, 1, 1, 1, 0.5),
    ]


def test_rollup_distinguishes_city_named_all_from_province_subtotal(spark):
    schema = "province string, city_code string, loss_milli int, risk_code int"
    scores = [
        ("east", "1", 1000, 0),
        ("east", "all", 700, 2),
        ("east", "all", 100, None),
    ]
    assert rows(
        outreach.region_rollup(frame(spark, schema, [*scores, ("west", "1", 800, 1)]))
    ) == [
        ("city", "east", "1", 1, 1, 0, 0, 1000),
        ("city", "east", "all", 2, 0, 0, 1, 400),
        ("city", "west", "1", 1, 0, 1, 0, 800),
        ("province", "east", "all", 3, 1, 0, 1, 600),
        ("province", "west", "all", 1, 0, 1, 0, 800),
        ("total", "all", "all", 4, 1, 1, 1, 650),
    ]


def test_sessions_split_at_31_idle_days_and_gap_statistics_are_exact(spark):
    calendars_df = make_calendars_df(spark, {1: [0, 1, 2, 33, 65]})
    assert rows(rhythm.activity_sessions(calendars_df, day(96))) == [
        (1, 1, day(0), day(33), 4, 31, False),
        (1, 2, day(65), day(65), 1, None, True),
    ]
    stats_df = rhythm.gap_statistics(calendars_df).drop("sd_gap")
    assert rows(stats_df) == [(1, 4, 15.25, 0, 31, 31, 3)]
