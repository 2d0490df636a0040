import random

import pyarrow as pa
import pytest

from lapsewatch.llm.bloom import build_cascade
from lapsewatch.llm.queries import URL_RULES
from lapsewatch.llm.url_filter import apply_url_rules
from tests.llm.brute_force import get_executed_plan
from tests.support import frame, in_order, rows

RULE_SCHEMA = "host string, path string, verdict string"


def keys(spark, end, step=1):
    return spark.range(0, end, step).selectExpr("string(id) AS key")


def test_bloom_cascade_eliminates_false_positives_within_universe(spark):
    cascade = build_cascade(
        keys(spark, 60_000, 20), keys(spark, 50_000).union(keys(spark, 100))
    )
    universe = pa.array(map(str, range(50_000)))
    assert cascade.contains(universe).tolist() == [n % 20 == 0 for n in range(50_000)]
    assert cascade.levels[0].might_contain(universe).sum() > 4_000
    assert sum(level.bits.nbytes for level in cascade.levels) < 2 * 3_000


def test_build_cascade_raises_when_max_bytes_is_exceeded(spark):
    with pytest.raises(ValueError, match="do not fit"):
        build_cascade(keys(spark, 1000), keys(spark, 2000), max_bytes=100)


def test_handles_edge_case_urls_and_column_name_collisions(spark):
    long_host = "a." * 20_000 + "net"
    long_path = "/es/" + "x/" * 50_000
    cases = [
        ("http://a.com/x?y", "a.com", "/x", "com/", "allow"),
        ("http://example.com/en/", "example.com", "/en/", "example.com/en/", "block"),
        ("http://example.com/en/", "example.com", "/en/", "example.com/en/", "block"),
        (
            "HTTP://É.Example.COM/en/A#b",
            "É.example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        (
            "x://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com/en", "example.com", "/en", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("http://a.net:80/es/", "a.net:80", "/es/", None, "allow"),
        ("://net/fr/\n://a.com/", "net", "/fr/\n://a.com/", "net/fr/", "block"),
        (f"http://{long_host}{long_path}", long_host, long_path, "net/es/", "block"),
        ("http:///es/", "", "/es/", None, "allow"),
        ("a.net/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = frame(spark, "url string", cases).selectExpr(
        "*", "1 AS host", "2 AS rule", "3 AS key"
    )
    result_df = apply_url_rules(pages_df, frame(spark, RULE_SCHEMA, URL_RULES))
    assert rows(result_df, "url", "host", "path", "rule", "verdict") == in_order(cases)
    assert "Join" not in get_executed_plan(
        result_df
    ) and "Exchange" not in get_executed_plan(result_df)


def test_large_rule_set_matches_brute_force(spark):
    rng = random.Random(3)

    def random_host_and_path():
        host = ".".join(rng.choices(["a", "b", "cc", "dd", "eee"], k=rng.randint(2, 5)))
        return host, "/" + "".join(rng.choices("xyz/", k=rng.randrange(6)))

    rules = [
        (*random_host_and_path(), rng.choice(["allow", "block"])) for _ in range(600)
    ]
    url_parts = [random_host_and_path() for _ in range(3000)]
    expected = []
    for n, (host, path) in enumerate(url_parts):
        matching_rules = [
            r
            for r in rules
            if f".{host}".endswith(f".{r[0]}") and path.startswith(r[1])
        ]
        best_match = max(
            matching_rules,
            key=lambda r: (len(r[0] + r[1]), len(r[0]), r[2]),
            default=None,
        )
        expected.append(
            (n, best_match[0] + best_match[1], best_match[2])
            if best_match
            else (n, None, "block")
        )

    pages_df = frame(
        spark, "n int, link string", enumerate(f"http://{h}{p}" for h, p in url_parts)
    )
    rules_df = frame(spark, RULE_SCHEMA, [*rules, (None, "/", "block")])
    result_df = apply_url_rules(pages_df, rules_df, default="block", url_column="link")
    assert rows(result_df, "n", "rule", "verdict") == expected


def test_null_path_matches_whole_host_and_empty_rule_set_matches_nothing(spark):
    pages_df = frame(spark, "url string", [("http://a.org",)])
    host_rule_df = frame(spark, RULE_SCHEMA, [("A.org", None, "block")])
    assert rows(apply_url_rules(pages_df, host_rule_df), "rule", "verdict") == [
        ("a.org", "block")
    ]
    assert rows(
        apply_url_rules(pages_df, frame(spark, RULE_SCHEMA, [])), "rule", "verdict"
    ) == [(None, "allow")]


@pytest.mark.parametrize(
    "rule", [("a", "/", "deny"), ("a", "/", None), ("a", "x", "block")]
)
def test_rejects_malformed_rules(spark, rule):
    with pytest.raises(ValueError, match="1 rules"):
        apply_url_rules(
            frame(spark, "url string", []), frame(spark, RULE_SCHEMA, [rule])
        )
