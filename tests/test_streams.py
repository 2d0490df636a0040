"""Batch-by-batch tests for the streaming jobs, including batch replay after a crash."""

import random
from datetime import datetime, timedelta
from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException

from lapsewatch.queries import streams
from lapsewatch.queries.streams_sql import STREAM_LIVE_RISK_ALERTS
from lapsewatch.sources.day_table import DayPartitionedTable
from lapsewatch.sources.keyed_table import KeyedTable
from lapsewatch.sources.scratch import cached
from lapsewatch.sources.tables import MESSAGE_SCHEMA
from lapsewatch.streaming import daily_activity
from lapsewatch.streaming.catalog import STREAMS
from lapsewatch.streaming.daily_activity import DailyActivity
from lapsewatch.streaming.idle_alerts import IdleAlerts
from lapsewatch.streaming.live_profiles import LiveProfiles
from lapsewatch.streaming.lost_returns import LostUserReturns
from lapsewatch.streaming.replay import compute_delivery_boundaries
from lapsewatch.streaming.risk_alerts import RiskAlerts
from lapsewatch.streaming.text_feeds import ActiveDayIngest, ProfileUpdates
from tests.support import (
    POSTING_SCHEMA,
    Crash,
    assert_close,
    make_cargo_line,
    inject_failure_once,
    day,
    frame,
    postings,
    arrow_to_records,
    rows,
    run_sql,
    snapshot_folder,
    make_profiles_df,
    write_lines,
    write_parquet,
)


@pytest.fixture
def deliver(tmp_path, monkeypatch):
    """Write one input file and run the job. With ``crash``, fail after the write and replay."""

    def run(job, records, crash=False, read=True):
        input_dir = tmp_path / f"inbox-of-{job.root.name}"
        input_dir.mkdir(exist_ok=True)
        file_name = f"file-{len(list(input_dir.iterdir()))}"
        if job.file_format == "text":
            write_lines(input_dir, records, file_name)
        else:
            write_parquet(input_dir / file_name, MESSAGE_SCHEMA, records)
        if crash:
            inject_failure_once(monkeypatch, job, "write_batch", after=True)
            with pytest.raises(StreamingQueryException, match="Crash"):
                job.drain(str(input_dir))
        job.drain(str(input_dir))
        return rows(job.read()) if read else None

    return run


def test_active_day_ingest_deduplicates_and_quarantines_bad_lines(spark, root, deliver):
    job = ActiveDayIngest(root, frame(spark, "user_id string", [("a",)]))
    first = make_cargo_line("a", "20170103")
    late = make_cargo_line("a", "20170101")
    assert deliver(
        job, [first, first, make_cargo_line("stranger", "20170103"), ""]
    ) == [("a", day(2))]
    # The truncated lines are synthetic.
    assert deliver(job, [first, late, "cut", "cut"], crash=True) == [
        ("a", day(0)),
        ("a", day(2)),
    ]
    assert deliver(job, ["cut"]) == [("a", day(0)), ("a", day(2))]
    assert rows(job.read_quarantine()) == [("cut", "short", 1), ("cut", "short", 2)]


def test_profile_updates_sum_duplicate_lines_and_are_idempotent_on_replay(
    spark, root, deliver
):
    job = ProfileUpdates(root)
    job.start_from(
        make_profiles_df(spark, ("a", "(0,1,1.000)", 0), ("b", "(3,1,0.900)", 0))
    )
    line = "a#(1,1,1.000)#20170105"
    # The malformed line is synthetic.
    deliver(job, [line, "a#?#20170105"])
    job.start_from(make_profiles_df(spark, ("ignored", "", 0)))
    assert deliver(job, [line, line], crash=True) == [
        ("a", "(0,1,0.250)\t(1,3,0.750)", day(4), 4),
        ("b", "(3,1,0.900)", day(0), 1),
    ]
    assert rows(job.read_quarantine()) == [("a#?#20170105", "bad_items", 1)]


def test_daily_counts_are_exact_across_batches_and_close_after_grace_period(
    root, deliver
):
    job = DailyActivity(root)
    future_dated = (8, 1, day(500), day(0))
    too_late = (9, 1, day(0), day(8))
    deliver(job, [(1, 1, day(0), day(0)), (1, 1, day(0), day(0)), future_dated])
    deliver(job, [(2, 1, day(7), day(7))])
    at_cutoff = [(1, 1, day(0), day(7)), (3, 1, day(0), day(7)), (4, 2, day(0), day(7))]
    assert deliver(job, at_cutoff, crash=True)[0] == (day(0), 5, 3, 2, False)
    assert deliver(job, [(5, 2, day(8), day(8)), too_late]) == [
        (day(0), 5, 3, 2, True),
        (day(7), 1, 1, 1, False),
        (day(8), 1, 1, 1, False),
    ]
    assert rows(job.read_set_aside(), "msg_id", "n_rows") == [(8, 1), (9, 1)]
    assert min(rows(job.read_state(), "post_day")) == (day(7),)


@pytest.mark.parametrize(
    "commit", [(KeyedTable, "replace"), (DayPartitionedTable, "append")]
)
def test_daily_counts_recover_from_crash_before_either_commit(
    root, deliver, monkeypatch, commit
):
    job = DailyActivity(root)
    inject_failure_once(monkeypatch, *commit)
    with pytest.raises(StreamingQueryException, match="Crash"):
        deliver(job, [(1, 1, day(0), day(0)), (2, 1, day(20), day(20))])
    counts = deliver(job, [(2, 1, day(20), day(21))])
    assert counts == [(day(0), 1, 1, 1, True), (day(20), 2, 1, 1, False)]
    assert rows(job.read_set_aside()) == []


def test_days_opened_and_closed_in_one_batch_skip_state_lookup(
    root, deliver, monkeypatch
):
    job, lookup_days = DailyActivity(root), []

    def cached_spy(ids_df):
        lookup_days.extend(rows(ids_df.select("post_day").distinct()))
        return cached(ids_df)

    deliver(job, [(1, 1, day(n), day(7)) for n in (0, 7)])
    monkeypatch.setattr(daily_activity, "cached", cached_spy)
    assert deliver(
        job, [(1, 1, day(n), day(n + 7)) for n in (0, 7, 8, 22, 23, 30)]
    ) == [
        (day(0), 2, 1, 1, True),
        (day(7), 2, 1, 1, True),
        (day(8), 1, 1, 1, True),
        (day(22), 1, 1, 1, True),
        (day(23), 1, 1, 1, False),
        (day(30), 1, 1, 1, False),
    ]
    assert lookup_days == [(day(n),) for n in (0, 7, 23, 30)]


def test_null_and_duplicate_ids_are_counted_consistently_on_closed_and_open_days(
    root, deliver
):
    job = DailyActivity(root)
    incomplete = [(1, None, day(0), day(0)), (2, 1, None, day(0)), (3, 1, day(0), None)]
    assert deliver(job, []) == deliver(job, incomplete * 2) == []
    duplicates = [
        (msg_id, 1, day(n), day(n)) for n in (0, 20) for msg_id in (None, None, 4, 4)
    ]
    assert deliver(job, duplicates) == [
        (day(0), 4, 2, 1, True),
        (day(20), 4, 2, 1, False),
    ]
    assert rows(job.read_set_aside(), "msg_id", "n_rows") == [(1, 2), (2, 2), (3, 2)]


@pytest.mark.parametrize("name", ["open_ids", "active_days"])
def test_batch_does_not_read_or_rewrite_other_day_partitions(
    spark, root, tmp_path, deliver, name
):
    if name == "open_ids":
        job = DailyActivity(root)
        records = postings((1, 0), (1, 1), (2, 1))
    else:
        job = ActiveDayIngest(root, frame(spark, "user_id string", ["a", "b"]))
        records = [
            make_cargo_line(user, f"2017010{n}")
            for user, n in [("a", 1), ("a", 2), ("b", 2)]
        ]
    deliver(job, records[:2])
    # Corrupt the first day's partition so that reading it would fail the batch.
    other_partition = snapshot_folder(tmp_path / "root" / name / "2017-01-01")
    for file in other_partition:
        file.write_bytes(b"spoiled")
    before = snapshot_folder(tmp_path / "root" / name)
    deliver(job, records[2:], read=False)
    assert (
        other_partition
        and before.items() < snapshot_folder(tmp_path / "root" / name).items()
    )


def test_quarantined_message_preserves_all_columns(spark, root, tmp_path, monkeypatch):
    late = (
        1,
        2,
        day(0),
        day(30),
        datetime(2017, 1, 1, 9),
        "from",
        "to",
        "steel",
        3,
        4,
        "remark",
    )
    write_parquet(tmp_path / "cargo_msgs.parquet", MESSAGE_SCHEMA, [late])
    monkeypatch.setattr(streams, "new_workspace", lambda *_: root)
    assert rows(streams.stream_daily_activity(spark, str(tmp_path))) == []
    assert rows(DailyActivity(root).read_set_aside()) == [(*late, 1)]


def test_late_records_for_closed_day_are_quarantined(root, deliver):
    job = DailyActivity(root)
    closed_day_row, _ = deliver(job, [(1, 1, day(0), day(0)), (2, 1, day(8), day(8))])
    for msg_id in (3, 4):
        counts = deliver(
            job, [(msg_id, 2, day(0), day(1)), (msg_id, 2, day(1), day(1))]
        )
    assert counts[:2] == [closed_day_row, (day(1), 2, 2, 1, False)]
    assert rows(job.read_set_aside(), "msg_id", "post_day") == [
        (3, day(0)),
        (4, day(0)),
    ]


def test_live_profiles_merge_late_data_and_retain_inactive_shippers(root, deliver):
    job = LiveProfiles(root)
    deliver(job, postings((1, 10), (1, 50), (2, 0), (2, 1)))
    deliver(job, postings((1, 48, 60), (1, 9, 60), (1, 50, 60), (3, 60)), crash=True)
    assert rows(job.read(), "shipper_id", "buckets.bucket") == [
        (1, ["0", "1", "[31,)"]),
        (2, ["0"]),
        (3, []),
    ]
    assert rows(job.scores(day(60)), "shipper_id", "loss_milli") == [
        (1, 667),
        (2, 1000),
    ]


def test_processing_time_trigger_picks_up_new_files(root, tmp_path):
    job = LiveProfiles(root)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    query = job.start(str(input_dir), every="100 milliseconds")
    try:
        for day_offset in (0, 3):
            write_parquet(
                tmp_path / "upload", POSTING_SCHEMA, postings((1, day_offset))
            )
            (tmp_path / "upload").rename(input_dir / f"file-{day_offset}")
            query.processAllAvailable()
            assert rows(job.read(), "last_day") == [(day(day_offset),)]
    finally:
        query.stop()


def test_idle_alerts_fire_as_clock_advances_and_are_closed_or_retracted(root, deliver):
    job = IdleAlerts(root)
    assert deliver(job, postings((1, 0), (2, 0), (3, 0), (4, 90))) == []
    open_alerts = [(shipper_id, day(0), day(91), None) for shipper_id in (1, 2, 3)]
    assert deliver(job, postings((None, None, 91))) == open_alerts

    closed_alert = (1, day(0), day(91), day(95))
    assert deliver(job, postings((1, 95), (2, 60, 95)), crash=True) == [
        closed_alert,
        open_alerts[2],
    ]
    job.advance_clock(day(151))
    assert rows(job.read()) == [
        closed_alert,
        (2, day(60), day(151), None),
        open_alerts[2],
    ]


@pytest.mark.parametrize("job_type", [DailyActivity, LiveProfiles, IdleAlerts])
def test_batch_output_is_unchanged_after_cache_loss(
    job_type, root, deliver, monkeypatch
):
    """Executor loss makes Spark recompute the batch, including any stateful operators."""
    baseline_job = job_type(root / "steady")
    uncached_job = job_type(root / "unlucky")
    write = uncached_job.write_batch
    monkeypatch.setattr(
        uncached_job,
        "write_batch",
        lambda df, batch_id: write(df.unpersist(True), batch_id),
    )
    for records in (
        postings((1, 0), (2, 95), (2, 95)),
        postings((2, 95, 96), (3, 95, 96)),
    ):
        assert deliver(uncached_job, records) == deliver(baseline_job, records) != []


def test_lost_user_returns_count_only_days_after_latest_lost_date(spark, root, deliver):
    lost_users = [(1, day(0)), (1, day(10)), (1, None), (2, None)]
    job = LostUserReturns(
        root, frame(spark, "user_id bigint, lost_on date", lost_users)
    )
    assert deliver(job, postings((1, 10), (2, 20), (3, 20))) == []
    deliver(job, postings((1, 20), (1, 20)))
    late = postings((1, 15, 30), (1, 20, 30))
    assert deliver(job, late, crash=True) == [(1, day(10), day(15), 2, day(20))]


def test_risk_alerts_report_inactivity_and_reactivation_but_drop_too_late_rows(
    root, deliver
):
    job = RiskAlerts(root)
    assert deliver(job, postings((1, 0), (1, 1), (1, 2))) == []
    risk_alert = (1, 1, day(4), None, 0, 1000)
    assert deliver(job, postings((1, 4, 12)), crash=True) == [risk_alert]
    assert deliver(job, postings((1, 12))) == [risk_alert, (1, 2, day(12), 0, None, 0)]


def test_day_split_across_batches_raises_no_false_alert(root, deliver):
    job = RiskAlerts(root)
    assert deliver(job, postings((1, 0), (1, 1), (1, 2), (3, 1), (3, 2), (2, 4))) == []
    assert deliver(job, postings((1, 4))) == []
    job.advance_clock(day(5))
    assert rows(job.read()) == [(3, 1, day(4), None, 0, 1000)]


@pytest.mark.parametrize("after", [False, True])
def test_risk_change_is_emitted_once_when_advance_clock_crashes(
    root, deliver, monkeypatch, after
):
    job = RiskAlerts(root)
    deliver(job, postings((1, 0), (1, 1)))
    inject_failure_once(monkeypatch, KeyedTable, "upsert", after=after)
    with pytest.raises(Crash):
        job.advance_clock(day(9))
    assert deliver(job, postings((2, 6))) == [(1, 1, day(3), None, 0, 1000)]


def test_risk_alerts_match_daily_rescoring_with_bounded_state(root, deliver, tmp_path):
    rng = random.Random(3)
    messages = postings(
        *(
            (shipper_id, post_day, post_day + rng.choice([0, 1, 3, 5, 6, 7, 7, 9]))
            for shipper_id in range(60)
            for post_day in rng.sample(range(40), rng.choice([2, 6, 20, 34, 38]))
        )
    )
    job = RiskAlerts(root)
    sorted_messages = sorted(
        rng.sample(messages, len(messages)), key=lambda message: message[3]
    )
    for start, end in pairwise([0, 400, 410, 440, 600, len(messages)]):
        deliver(job, sorted_messages[start:end], read=False)
    job.advance_clock(job.clock + timedelta(1))

    write_parquet(tmp_path / "cargo_msgs.parquet", POSTING_SCHEMA, messages)
    # A change that clears a risk code is emitted before its day ends, with the loss at that
    # point, so its loss is excluded from the comparison.
    projection = "shipper_id, change_no, changed_on, old_code, new_code, loss_milli + 0 * new_code"
    expected = run_sql(
        tmp_path, f"SELECT {projection} FROM ({STREAM_LIVE_RISK_ALERTS})"
    )
    assert_close(
        rows(job.read().selectExpr(*projection.split(", "))), arrow_to_records(expected)
    )
    assert max(len(recent) for (recent,) in rows(job.table.read(), "recent")) == 9


def test_future_dated_posting_is_deferred_until_clock_reaches_it(
    root, deliver, tmp_path
):
    lost_users_path = tmp_path / "lost_users.parquet"
    write_parquet(lost_users_path, "user_id bigint, lost_on date", [(1, day(50))])
    profiles, alerts, returns = jobs = [
        STREAMS[name](root / name, str(lost_users_path))
        for name in ("live-profiles", "idle-alerts", "lost-returns")
    ]
    for job in jobs:
        deliver(
            job, postings((1, 0), (1, 1), (1, 3000, 100), (2, 3001, 100)), read=False
        )
    assert rows(profiles.read(), "shipper_id") == [(1,)]
    assert rows(profiles.scores(day(100)), "idle_days", "risk_code") == [(98, 0)]
    assert rows(alerts.read()) == [(1, day(1), day(92), None)]
    assert rows(returns.read()) == []

    for job in jobs:
        job.advance_clock(day(3000))
    assert rows(profiles.read(), "last_day", "buckets.bucket") == [
        (day(3000), ["0", "[31,)"])
    ]
    assert rows(alerts.read()) == [(1, day(1), day(92), day(3000))]
    assert rows(returns.read()) == [(1, day(50), day(3000), 1, day(100))]


def test_backlog_is_processed_in_size_limited_batches(root, tmp_path):
    job = ProfileUpdates(root)
    input_dir = tmp_path / "inbox"
    for file_name in ("first", "second"):
        write_lines(input_dir, ["a#(1,1,1.000)#20170105"], file_name)
    job.drain(str(input_dir), max_batch_bytes=30)
    assert (root / "checkpoint/commits").names("[0-9]") == ["0", "1"]
    assert rows(job.read(), "items") == [("(1,2,1.000)",)]


def test_replay_delivery_count_scales_with_log_size(spark):
    assert len(compute_delivery_boundaries(spark.range(1000))) == 2
    assert (
        len(compute_delivery_boundaries(spark.range(1000), rows_per_delivery=100)) == 9
    )
