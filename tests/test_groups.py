"""Tests for operations on large or skewed groups, compared with brute-force results."""

import math
import random
from bisect import bisect_left
from collections import defaultdict
from itertools import pairwise

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from lapsewatch.operators.components import connected_components
from lapsewatch.operators.grading import with_grades
from lapsewatch.operators.linking import account_links
from lapsewatch.operators.outreach import in_holdout
from lapsewatch.operators.skew import salted_left_join, with_group_aggregates
from lapsewatch.queries import outreach
from lapsewatch.queries.scores_sql import LOSS_SCORES
from tests.support import frame, arrow_to_records, rows, run_sql


def brute_force_connected_components(edges):
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node.update(dict.fromkeys(merged, merged))
    return {
        frozenset(component)
        for component in component_by_node.values()
        if len(component) > 1
    }


def test_connected_components_handles_long_chains_and_large_stars(spark):
    rng = random.Random(5)
    chain = list(pairwise(rng.sample(range(-300, 0), 300)))
    star = [(2**63 - 1, leaf) for leaf in range(1000, 1200)]
    random_edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(150)]
    ascending_chain = list(pairwise(range(2000, 2100)))
    edges = [
        *chain,
        *ascending_chain,
        *star,
        *random_edges,
        *random_edges[:5],
        (5000, 5000),
    ]

    nodes_by_component = defaultdict(set)
    labels_df = connected_components(frame(spark, "a bigint, b bigint", edges))
    for node, component in rows(labels_df):
        nodes_by_component[component].add(node)
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == brute_force_connected_components(edges)
    assert all(
        component == min(nodes) for component, nodes in nodes_by_component.items()
    )
    assert labels_df.count() == sum(map(len, nodes_by_component.values()))


def test_connected_components_ignores_self_loops_and_null_endpoints(spark):
    assert (
        rows(
            connected_components(
                frame(spark, "a bigint, b bigint", [(1, 1), (2, None)])
            )
        )
        == []
    )


def test_shared_key_yields_one_link_per_account_and_phones_never_match_devices(spark):
    shared_phone_users = [(user_id, "shared", None) for user_id in range(500)]
    other_users = [(600, "", "shared"), (601, "", None)]
    users_df = frame(
        spark,
        "user_id bigint, phone_key string, device_key string",
        shared_phone_users + other_users,
    )
    assert rows(account_links(users_df)) == [
        *((user_id, 0) for user_id in range(500)),
        (600, 600),
    ]


def test_group_aggregates_handle_hot_key_without_partition_skew(shuffling):
    members_df = shuffling.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id) AS team"
    )
    aggregates = {"size": count("*"), "last": F.max("id")}
    result_df = with_group_aggregates(members_df, ["team"], "id", aggregates)
    assert rows(result_df, "id", "size", "last") == [
        (n, 1, n) if n % 3 else (n, 10_000, 29_997) for n in range(30_000)
    ]
    assert max(rows(result_df.groupBy(spark_partition_id()).count(), "count")) < (
        5_000,
    )


def test_salted_join_handles_hot_key_without_partition_skew(shuffling):
    members_df = shuffling.range(9_000).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id, 1)) AS team"
    )
    names_df = shuffling.range(0, 9_000, 2).selectExpr("id AS team", "-id AS name")
    result_df = salted_left_join(members_df, names_df, ["team"], "id")
    assert rows(result_df, "id", "name") == [
        (n, 0 if n % 3 == 0 else None if n % 2 else -n) for n in range(9_000)
    ]
    assert max(rows(result_df.groupBy(spark_partition_id()).count(), "count")) < (
        1_800,
    )


def test_grades_are_exact_across_ranges_and_equal_for_ties(shuffling):
    rng = random.Random(6)
    values = [7] * 333 + [
        rng.getrandbits(bits) - 50 for bits in (7, 62) for _ in range(333)
    ]
    sorted_values = sorted(values)
    graded_df = with_grades(
        frame(shuffling, "x bigint", zip(values)), {"grade": col("x")}
    )
    assert rows(graded_df) == [
        (x, 1 + 5 * bisect_left(sorted_values, x) // 999) for x in sorted_values
    ]


def test_holdout_is_deterministic_ten_percent_sample_per_risk_code(spark, tables):
    assignments = rows(outreach.risk_holdout_sample(spark, tables["medium"]))
    risk_codes_sql = f"SELECT shipper_id, risk_code FROM ({LOSS_SCORES}) WHERE risk_code NOTNULL ORDER BY 1"
    assert [row[:2] for row in assignments] == arrow_to_records(
        run_sql(tables["medium"], risk_codes_sql)
    )

    by_code = [[row for row in assignments if row[1] == code] for code in range(3)]
    for segment in [
        *by_code,
        assignments[: len(assignments) // 2],
        assignments[len(assignments) // 2 :],
    ]:
        assert (
            abs(sum(row[2] for row in segment) - len(segment) / 10)
            <= 1.2 * math.sqrt(len(segment)) + 1
        )

    subset = [(shipper_id, held_out) for shipper_id, _, held_out in assignments[::3]]
    subset_df = frame(spark, "id bigint", subset)
    assert rows(subset_df, "id", in_holdout(col("id"), outreach.HOLDOUT_SEED)) == subset
