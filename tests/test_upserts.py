"""Tests for tables maintained by incremental loads."""

import pytest

from lapsewatch.plans.backfill import backfill_scores
from lapsewatch.plans.upserts import (
    AccountTable,
    LostUserTable,
    ProfileTable,
    split_by_quarter,
)
from lapsewatch.sources.location import Location
from tests.support import (
    POSTING_SCHEMA,
    Crash,
    make_calendars_df,
    inject_failure_once,
    day,
    frame,
    postings,
    rows,
    snapshot_folder,
)


def test_stale_or_duplicate_account_version_does_not_overwrite_latest(spark, root):
    def make_versions_df(*records):
        schema = "user_id bigint, day date, user_type string, province string, city_code string"
        df = frame(spark, schema, records)
        return df.withColumn("updated_at", df["day"].cast("timestamp_ntz"))

    newer_df = make_versions_df(
        (1, day(9), "2", None, "c"), (2, None, None, "east", None)
    )
    older_df = make_versions_df(
        (1, day(1), "1", "west", "c"), (1, None, "0", "west", "c")
    )
    for batch_df in (newer_df, older_df, older_df):
        AccountTable(root).apply(batch_df)
    current = rows(
        AccountTable(root).read(), "user_id", "user_type", "province", "n_types"
    )
    assert current == [(1, "2", None, 3), (2, None, "east", 0)]


def test_late_posting_splits_gap_and_restart_resumes_at_failed_load(
    spark, root, monkeypatch
):
    first_quarter = [(1, 0), (1, 40), (2, 0), (2, 1)]
    second_quarter = [(1, 38, 100), (2, 1, 100), (3, 100)]
    messages_df = frame(
        spark, POSTING_SCHEMA, postings(*first_quarter, *second_quarter)
    )

    def apply_quarterly_loads():
        for quarter, batch_df in split_by_quarter(messages_df):
            ProfileTable(root).apply(quarter, batch_df, as_of=day(200))

    def read_profiles():
        return rows(
            ProfileTable(root).read(), "shipper_id", "buckets.bucket", "changed_in"
        )

    inject_failure_once(monkeypatch, Location, "move_to", on_call=2)
    with pytest.raises(Crash):
        apply_quarterly_loads()
    assert read_profiles() == [(1, ["[31,)"], day(0)), (2, ["0"], day(0))]

    for _ in range(2):
        apply_quarterly_loads()
        assert read_profiles() == [
            (1, ["1", "[31,)"], day(90)),
            (2, ["0"], day(0)),
            (3, [], day(90)),
        ]


def test_lost_user_update_adds_and_removes_users_and_is_idempotent(spark, root):
    lost_users = [(2, day(50)), (3, day(5)), (3, day(1)), (4, day(5)), (5, None)]
    idle, active = [10, 11], [99, 100]
    activity_df = make_calendars_df(
        spark, {1: idle, 2: idle, 3: idle, 4: active, 5: active, 6: active}
    )
    outcomes = []
    for _ in range(2):
        table = LostUserTable(root)
        table.start_from(frame(spark, "user_id bigint, lost_on date", lost_users))
        outcomes.append(
            dict(rows(table.update(activity_df, day(100)), "user_id", "outcome"))
        )
        assert rows(table.read()) == [
            (1, day(100)),
            (2, day(50)),
            (3, day(100)),
            (5, None),
        ]
    assert outcomes[0] == {1: "added", 2: "kept", 3: "renewed", 4: "removed", 5: "kept"}
    assert outcomes[1] == dict.fromkeys([1, 2, 3, 5], "kept")


def test_score_backfill_overwrites_only_requested_partitions(spark, root, tmp_path):
    def backfill(active_days, as_of_days):
        messages_df = frame(
            spark, POSTING_SCHEMA, postings(*((1, n) for n in active_days))
        )
        return rows(
            backfill_scores(messages_df, [day(n) for n in as_of_days], root),
            "as_of",
            "idle_days",
        )

    assert backfill([0, 1], [7, 14, 21]) == [(day(7), 5), (day(14), 12), (day(21), 19)]
    partition_snapshot = snapshot_folder(tmp_path / f"root/as_of={day(21)}")
    assert backfill([0, 10], [7, 14]) == [(day(14), 3), (day(21), 19)]
    assert snapshot_folder(tmp_path / f"root/as_of={day(21)}") == partition_snapshot
