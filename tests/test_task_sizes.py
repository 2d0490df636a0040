"""Tests that task size stays bounded as the log grows or is skewed by a high-volume shipper."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from lapsewatch.operators import skew
from lapsewatch.operators.accounts import only_shippers, without_lost
from lapsewatch.operators.activity import daily_postings, shipper_calendars
from lapsewatch.plans import campaign
from lapsewatch.sources.tables import TABLE_SCHEMAS
from tests.support import POSTING_SCHEMA, day, frame, postings, rows

USER_SCHEMA = "user_id bigint, user_type string"


def get_max_partition_row_count(df):
    return max(n_rows for _, n_rows in rows(df.groupBy(spark_partition_id()).count()))


@pytest.mark.parametrize(
    ("choose", "expected"), [(only_shippers, 1), (without_lost, 3)]
)
def test_accounts_are_joined_after_log_aggregation(spark, capsys, choose, expected):
    messages_df = frame(
        spark, POSTING_SCHEMA, postings((1, 0), (1, 0), (2, 0), (3, 0), (None, 0))
    )
    users_df = frame(
        spark, USER_SCHEMA, [(1, "2"), (1, "2"), (1, "1"), (2, " 2"), (None, "2")]
    )
    filtered_df = choose(shipper_calendars(messages_df, day(9)), users_df)
    filtered_df.explain()
    assert re.search("Join.*partial_collect_set", capsys.readouterr().out, re.DOTALL)
    assert rows(filtered_df) == [(expected, [day(0)])]


def test_daily_postings_partition_count_scales_with_log_size(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100, raising=False)
    n_days = 300 * spark.sparkContext.defaultParallelism
    daily_df = daily_postings(
        frame(spark, POSTING_SCHEMA, postings(*((1, n) for n in range(n_days))))
    )
    assert get_max_partition_row_count(daily_df) < 150
    assert rows(daily_df) == [(1, day(n), 1, 1, day(n)) for n in range(n_days)]


def test_skewed_day_counts_each_message_once_across_partitions(spark):
    skewed = [
        (n, 1, day(0), day(delivery_day))
        for n in range(500)
        for delivery_day in (3, 2, 2)
    ]
    null_values = [
        (None, 1, day(0), day(1)),
        (7, 1, day(1), None),
        (None, 2, day(0), day(0)),
    ]
    null_keys = [(7, None, day(0), day(0)), (7, 1, None, day(0))]
    assert rows(
        daily_postings(frame(spark, POSTING_SCHEMA, skewed + null_values + null_keys))
    ) == [
        (1, day(0), 1501, 500, day(1)),
        (1, day(1), 1, 1, None),
        (2, day(0), 1, 0, day(0)),
    ]


def test_outreach_candidates_partition_count_scales_with_log_size(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100, raising=False)
    shipper_ids = range(150 * spark.sparkContext.defaultParallelism)
    candidates_df = campaign._select_candidates(
        [day(10)],
        frame(
            spark,
            POSTING_SCHEMA,
            postings(*((key, n) for key in shipper_ids for n in (0, 1))),
        ),
        frame(spark, USER_SCHEMA, [(key, "2") for key in shipper_ids] * 2),
        frame(spark, TABLE_SCHEMAS["lost_users"], [(0, None)]),
        frame(
            spark, TABLE_SCHEMAS["outreach_log"], [(1, day(5), day(5), "call", False)]
        ),
    )
    assert get_max_partition_row_count(candidates_df) < 100
    assert rows(candidates_df) == [
        (day(10), key, day(1), 1000, 0) for key in shipper_ids[2:]
    ]
