import random

import pytest

from lapsewatch.llm import substring_dedup
from lapsewatch.llm.substring_dedup import remove_repeated_passages
from tests.llm.brute_force import (
    DOCS_SCHEMA,
    random_text,
    deduplicate_substrings,
    split_words,
)
from tests.support import frame, rows


def assert_matches_brute_force(spark, docs, window, **options):
    indexed_df = frame(
        spark, f"{DOCS_SCHEMA}, row int", [(*doc, n) for n, doc in enumerate(docs)]
    )
    result_df = remove_repeated_passages(indexed_df.repartition(3), window, **options)
    actual = rows(result_df, "row", "text", "n_words", "n_removed")
    assert len(actual) == len(docs)
    for (_, text), expected, row in zip(
        docs, deduplicate_substrings(docs, window), actual
    ):
        n_words = len(split_words(text))
        assert (split_words(row[1]), *row[2:]) == (
            expected,
            n_words,
            n_words - len(expected),
        )


@pytest.mark.parametrize("window", [1, 7])
def test_overlapping_passages_and_duplicate_ids_match_brute_force(
    shuffling, monkeypatch, window
):
    monkeypatch.setattr(substring_dedup, "AUTOMATON_CHARS", 200)
    rng = random.Random(window)
    vocabulary = ["a", "aa", "A", "é"] if window > 1 else random_text(0, 4000).split()
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(80))) for _ in range(150)]
    docs = [(rng.choice([None, *range(-50, 50)]), text) for text in texts + texts[:20]]
    assert_matches_brute_force(shuffling, docs + docs[:5], window, shard_bytes=1500)


def test_long_periodic_and_shared_passages_match_brute_force(spark):
    long_text = random_text(1, 60_000)
    shared_passage = random_text(2, 55)
    docs = [
        (0, long_text),
        (1, long_text.replace(long_text.split()[30_000], "changed")),
        (2, "again " * 20_000),
        (3, "again " * 30_000),
        (
            4,
            f"{random_text(3, 60)} {' '.join(long_text.split()[100:149])} {random_text(4, 60)}",
        ),
        *(
            (n, f"{random_text(n, 30)} {shared_passage} {random_text(-n - 1000, 30)}")
            for n in range(10, 300)
        ),
    ]
    assert_matches_brute_force(spark, docs, 50, shard_bytes=100_000)


def test_reports_removed_ranges_and_preserves_whitespace_and_other_columns(spark):
    docs = [
        (1, "a b c  a b c"),
        (2, " x\ty a\nb c z\n\nw a b c\n"),
        (3, "a b c"),
        (4, "xa b cx"),
        (5, None),
        (6, " "),
    ]
    docs_df = frame(spark, "key int, body string", docs).selectExpr(
        "*", "'x' AS n_words", "'y' AS text", "-key AS shard", "7 AS `odd.name`"
    )
    result_df = remove_repeated_passages(
        docs_df, 3, id_column="key", text_column="body"
    )
    assert result_df.columns[:5] == ["key", "body", "text", "shard", "odd.name"]
    assert rows(result_df) == [
        (1, "a b c  a b c", "y", -1, 7, 6, 0, []),
        (2, " x\ty z\n\nw", "y", -2, 7, 10, 6, [(2, 5), (7, 10)]),
        (3, "", "y", -3, 7, 3, 3, [(0, 3)]),
        (4, "xa b cx", "y", -4, 7, 3, 0, []),
        (5, None, "y", -5, 7, 0, 0, []),
        (6, " ", "y", -6, 7, 0, 0, []),
    ]
