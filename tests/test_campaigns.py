"""Tests for outreach campaign runs, response tracking and uplift measurement."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lapsewatch.models.features import FEATURE_DESCRIPTIONS
from lapsewatch.models.uplift import UpliftModel
from lapsewatch.operators.uplift import build_outreach_cases, compute_uplift_by_segment
from lapsewatch.plans import campaign
from lapsewatch.plans.campaign import OutreachLedger
from lapsewatch.queries.campaigns import outreach_uplift_model
from lapsewatch.queries.campaigns_sql import OUTREACH_CASES
from lapsewatch.queries.marketplace_sql import BACKTEST_CUTOFF
from lapsewatch.sources.keyed_table import KeyedTable
from lapsewatch.sources.tables import TABLE_SCHEMAS
from lapsewatch.streaming.responses import OutreachResponses
from tests.support import (
    POSTING_SCHEMA,
    Crash,
    assert_close,
    make_calendars_df,
    inject_failure_once,
    day,
    frame,
    postings,
    arrow_to_records,
    rows,
    run_sql,
    write_parquet,
)

OUTREACH_LOG_SCHEMA = TABLE_SCHEMAS["outreach_log"]


def entry(shipper_id, selected, delivered=None, channel="call", held_out=False):
    return (
        shipper_id,
        day(selected),
        day(selected if delivered is None else delivered),
        channel,
        held_out,
    )


def make_ledger_inputs(spark, messages, entries):
    return (
        frame(spark, POSTING_SCHEMA, postings(*messages)),
        frame(
            spark,
            "user_id bigint, user_type string",
            [(user_id, "2") for user_id in range(1, 9)],
        ),
        frame(spark, TABLE_SCHEMAS["lost_users"], []),
        frame(spark, OUTREACH_LOG_SCHEMA, entries),
    )


def test_ledger_respects_cooldowns_and_resumes_after_failure(spark, root, monkeypatch):
    lapsed_postings = [
        (shipper_id, offset) for shipper_id in range(1, 7) for offset in (0, 1)
    ]
    inputs = (
        frame(spark, POSTING_SCHEMA, postings(*lapsed_postings, (2, 2, 20))),
        frame(
            spark,
            "user_id bigint, user_type string",
            [(user_id, "2") for user_id in range(1, 6)],
        ),
        frame(spark, TABLE_SCHEMAS["lost_users"], [(3, day(11)), (4, None)]),
        frame(
            spark,
            OUTREACH_LOG_SCHEMA,
            [entry(5, 10, held_out=True), entry(1, 9, delivered=11)],
        ),
    )
    ledger = OutreachLedger(root)
    run_days = [day(10), day(39), day(40)]
    inject_failure_once(monkeypatch, KeyedTable, "upsert", on_call=3)
    with pytest.raises(Crash):
        ledger.run(run_days, *inputs)
    for _ in range(2):
        ledger.run(run_days, *inputs)
        assert rows(ledger.read(), "run_day", "shipper_id", "last_day", "attempt") == [
            (day(10), 1, day(1), 1),
            (day(10), 2, day(1), 1),
            (day(10), 3, day(1), 1),
            (day(40), 1, day(1), 2),
            (day(40), 2, day(2), 1),
            (day(40), 5, day(1), 1),
        ]
    with pytest.raises(ValueError, match="lies before"):
        ledger.run([day(20)], *inputs)


def test_shuffles_only_days_and_delays_that_affect_a_run(spark):
    on_time = [(1, 0, 3), (1, 1, 10), (1, 11, 17), (1, 11, 30)]
    log_df = frame(
        spark, POSTING_SCHEMA, postings(*on_time, (1, 10, 11), (1, 17, 18), (1, 18))
    )
    expected = [(0, 10), (1, 10), (10, 11), (11, 10), (17, 18)]
    assert rows(
        campaign._collect_first_deliveries(
            log_df, "post_day", "postings", [day(10), day(17)], 2
        )
    ) == [(1, [(day(posted), day(delivered)) for posted, delivered in expected])]


def test_ledger_lookup_skips_shippers_in_cooldown(spark, root, monkeypatch):
    original_matching = KeyedTable.matching
    lookups = []

    def spy_matching(table, keys_df, on):
        lookups.append(rows(keys_df, "shipper_id"))
        return original_matching(table, keys_df, on)

    monkeypatch.setattr(KeyedTable, "matching", spy_matching)
    inputs = make_ledger_inputs(spark, [(1, 0), (1, 1), (2, 10), (2, 11)], [])
    OutreachLedger(root).run([day(10), day(17)], *inputs)
    assert lookups == [[(1,)], [(2,)]]


def test_late_undated_and_duplicate_rows_are_visible_from_first_delivery(spark):
    lapsed_postings = [
        (shipper_id, offset) for shipper_id in range(1, 9) for offset in (0, 1)
    ]
    late = [(1, 2, 47), (1, 2, 50), (2, 2, 48), (2, 1, 48), (2, 3, 55), (2, 60, 0)]
    undated = [(3, 2, None), (4, 2, None), (4, 2, 41), (4, 3, None), (4, 3, 99)]
    messages = [*lapsed_postings, *late, *undated, (None, 2), (5, None, 2)]
    entries = [
        entry(5, 10),
        entry(6, 11),
        entry(7, 20, 41),
        entry(7, 20, 99),
        entry(8, 54, 0),
    ]
    entries += [entry(None, 40), entry(5, None, 40), (5, day(40), None, "call", False)]
    last_days_by_run = {
        40: {1: 1, 2: 1, 3: 2, 4: 1, 5: 1, 7: 1, 8: 1},
        47: {1: 2, 2: 1, 3: 2, 4: 2, 5: 1, 6: 1, 8: 1},
        54: {1: 2, 2: 2, 3: 2, 4: 2, 5: 1, 6: 1, 7: 1},
    }
    inputs = make_ledger_inputs(spark, messages * 2, entries * 2)
    assert rows(
        campaign._select_candidates(
            [day(run_day) for run_day in last_days_by_run], *inputs
        )
    ) == [
        (day(run_day), shipper_id, day(last_day), 1000, 0)
        for run_day, last_days in last_days_by_run.items()
        for shipper_id, last_day in last_days.items()
    ]


def test_uplift_counts_first_entry_per_risk_coded_inactive_period(spark):
    active_days = {1: [0, 1, 35], 2: [0, 1, 36], 3: [0, 1, 6], 4: [0, 1], 5: [0, 4]}
    entries = [
        *[
            entry(1, 2),
            entry(1, 5, channel="sms"),
            entry(1, 5),
            entry(1, 6, held_out=True),
        ],
        *[entry(2, 5, channel="a", held_out=True), entry(2, 5)],
        *[entry(3, 4, held_out=None), entry(3, 5, channel=None)],
        *[entry(4, 5, held_out=True), entry(5, 5), entry(5, 71)],
    ]
    cases_df = build_outreach_cases(
        frame(spark, OUTREACH_LOG_SCHEMA, entries * 2),
        make_calendars_df(spark, active_days),
        day(100),
    )
    overall = (3, 1, 2, 0, 2 / 3, (2 / 27) ** 0.5)
    assert_close(
        rows(compute_uplift_by_segment(cases_df)),
        [
            ("channel", "call", 2, 1, 1, 0, 0.5, 0.125**0.5),
            ("channel", "unknown", 1, 0, 1, 0, None, None),
            ("code", "0", *overall),
            ("total", "all", *overall),
        ],
    )


def test_uplift_model_identifies_effective_channel(spark):
    rng = random.Random(9)
    arms = [(rng.choice(["call", "push"]), rng.random() < 0.5) for _ in range(4000)]
    outcomes = [
        (*arm, rng.random() < (0.8 if arm == ("call", False) else 0.5)) for arm in arms
    ]
    cases_df = frame(
        spark, "channel string, held_out boolean, returned boolean", outcomes
    ).selectExpr(
        "*",
        "'referral' AS signup",
        *(f"1D AS {feature}" for feature in FEATURE_DESCRIPTIONS),
    )
    predictions_df = UpliftModel.fit(cases_df).predict(
        cases_df.drop("held_out", "returned").distinct()
    )
    assert rows(predictions_df, "channel", "p_contacted", "p_held") == [
        ("call", pytest.approx(0.8, abs=0.04), pytest.approx(0.5, abs=0.04)),
        ("push", pytest.approx(0.5, abs=0.04), pytest.approx(0.5, abs=0.04)),
    ]


def test_uplift_model_beats_baseline_out_of_time_without_data_leakage(
    spark, tables, tmp_path
):
    result = rows(outreach_uplift_model(spark, tables["medium"]))
    cases_sql = f"""SELECT shipper_id, outreach_day, held_out, returned FROM ({OUTREACH_CASES})
                WHERE outreach_day > {BACKTEST_CUTOFF} ORDER BY ALL"""
    assert [row[:4] for row in result] == arrow_to_records(
        run_sql(tables["medium"], cases_sql)
    )
    base_rate = sum(row[3] for row in result) / len(result)
    squared_errors = [
        (returned - probabilities[held_out]) ** 2
        for _, _, held_out, returned, *probabilities in result
    ]
    assert sum(squared_errors) / len(squared_errors) <= 0.9 * base_rate * (
        1 - base_rate
    )

    date_columns = {
        "cargo_msgs": "post_day",
        "outreach_log": "outreach_day",
        "user_info": "updated_at",
    }
    for name, column in date_columns.items():
        snapshot = run_sql(
            tables["medium"], f"FROM {name} WHERE {column}::DATE <= DATE '{day(80)}'"
        )
        pq.write_table(snapshot, tmp_path / f"{name}.parquet")
    point_in_time_df = outreach_uplift_model(spark, str(tmp_path)).drop("returned")
    assert rows(point_in_time_df) == [
        row[:3] + row[4:] for row in result if row[1] <= day(80)
    ]


def test_contacts_expire_as_stream_time_advances_and_are_corrected_by_late_rows(
    root, tmp_path, monkeypatch
):
    job = OutreachResponses(root)
    input_dir = tmp_path / "inbox"

    def ingest_batch(table, records):
        (input_dir / table).mkdir(parents=True, exist_ok=True)
        write_parquet(
            input_dir / table / str(job.table.version), TABLE_SCHEMAS[table], records
        )
        job.drain(str(input_dir))
        return rows(job.read())

    entries = [
        entry(1, 0),
        entry(1, 0),
        entry(2, 0),
        entry(2, 1, held_out=True),
        entry(3, 50, 1),
    ]
    assert ingest_batch("outreach_log", entries) == [
        (1, day(0), "open", None),
        (2, day(0), "open", None),
    ]
    expired = (2, day(0), "expired", None)
    after_response = ingest_batch("cargo_msgs", postings((1, 0), (1, 20), (9, 30)))
    assert after_response == [(1, day(0), "answered", day(20)), expired]

    inject_failure_once(monkeypatch, job, "write_batch", after=True)
    with pytest.raises(StreamingQueryException, match="Crash"):
        ingest_batch("outreach_log", [entry(1, 10, delivered=31)])
    corrected = [(1, day(0), "superseded", None), (1, day(10), "answered", day(20))]
    after_late_rows = ingest_batch("cargo_msgs", postings((2, 30, 50)))
    assert after_late_rows == [
        *corrected,
        (2, day(0), "answered", day(30)),
        (3, day(50), "open", None),
    ]
