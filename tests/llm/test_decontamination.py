import re

import pytest

from lapsewatch.llm.decontamination import MatchRules, find_leaks, with_contamination
from lapsewatch.llm.queries import benchmark_contamination
from tests.llm.brute_force import DOCS_SCHEMA, random_text, stored
from tests.support import frame, rows

BENCHMARK_SCHEMA = "item_id bigint, text string"
# A synthetic benchmark question.
QUESTION_TEMPLATE = (
    "{0} walks {4} {6} to the market and {1} cycles {5} {7} to the same place. "
    "How much farther does {2} travel than {3}?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Alice", "Bob", "Bob", "Alice", "3", "12", "miles", "miles"
)
RENAMED_QUESTION = QUESTION_TEMPLATE.format(
    "Émile", "Priya", "Priya", "Émile", "seven", "1,200.5", "km", "km"
)
INCONSISTENTLY_RENAMED_QUESTION = QUESTION_TEMPLATE.format(
    "Kim", "Lee", "Sam", "Noor", "3", "12", "miles", "hours"
)
SINGLE_NAME_QUESTION = QUESTION_TEMPLATE.format(
    "Kim", "Kim", "Kim", "Kim", "3", "12", "miles", "miles"
)
NUMBER_SEQUENCE = "2 3 5 7 11 13 17 19 23 29 31 37 41 43"
BENCHMARK = [
    (1, ORIGINAL_QUESTION),
    (2, NUMBER_SEQUENCE),
    (3, "Why is the sky blue?"),
    (4, "the end"),
    (5, None),
]


@pytest.mark.parametrize("block_windows", [30, 1000])
def test_leak_detection_allows_only_consistent_slot_substitutions(
    shuffling, block_windows
):
    texts = {
        "verbatim": f"{random_text(1, 20)} {ORIGINAL_QUESTION} {random_text(2, 20)}",
        "shouted": ORIGINAL_QUESTION.upper().replace(" ", " \n"),
        "renamed": f"Exercise 4: {RENAMED_QUESTION}",
        "at the end of a long text": f"{random_text(3, 100_000)} {RENAMED_QUESTION}",
        "twice": f"{INCONSISTENTLY_RENAMED_QUESTION} {ORIGINAL_QUESTION} {ORIGINAL_QUESTION}",
        "13 tokens": " ".join(ORIGINAL_QUESTION.split()[:13]),
        "12 tokens": " ".join(ORIGINAL_QUESTION.split()[:12]),
        "edited": ORIGINAL_QUESTION.replace(
            "cycles 12 miles to", "cycles 12 miles towards"
        ),
        "muddled": INCONSISTENTLY_RENAMED_QUESTION,
        "series": f"primes: {NUMBER_SEQUENCE}",
        "other numbers": " ".join(map(str, range(100, 200))),
        "short item": "Ask why is the sky blue, and the end is near.",
        "empty": "",
        "null": None,
    }
    docs = frame(shuffling, "name string, text string", texts.items())
    rules = MatchRules(block_windows=block_windows)
    leaks = find_leaks(
        docs, frame(shuffling, BENCHMARK_SCHEMA, BENCHMARK * 2), rules, id_column="name"
    )
    assert rows(leaks) == [
        ("13 tokens", 1, 13, 13 / 24, 1, False),
        ("at the end of a long text", 1, 24, 1, 1, True),
        ("edited", 1, 23, 23 / 24, 1, False),
        ("renamed", 1, 24, 1, 1, True),
        ("series", 2, 14, 1, 1, False),
        ("short item", 3, 5, 1, 1, False),
        ("shouted", 1, 24, 1, 1, False),
        ("twice", 1, 24, 1, 1, False),
        ("verbatim", 1, 24, 1, 1, False),
    ]


def test_slot_consistency_penalizes_one_to_many_and_many_to_one_mappings(spark):
    docs = frame(
        spark,
        DOCS_SCHEMA,
        enumerate(
            [RENAMED_QUESTION, SINGLE_NAME_QUESTION, INCONSISTENTLY_RENAMED_QUESTION]
        ),
    )
    leaks = find_leaks(
        docs, frame(spark, BENCHMARK_SCHEMA, BENCHMARK), MatchRules(min_consistency=0)
    )
    assert rows(leaks, "doc_id", "slot_consistency") == [(0, 1), (1, 7 / 8), (2, 5 / 8)]


def test_labels_all_rows_with_nulls_duplicates_and_column_name_collisions(spark):
    texts = [
        (1, f"{RENAMED_QUESTION} {NUMBER_SEQUENCE}"),
        *[(2, "clean")] * 2,
        (3, None),
        (None, random_text(1, 15)),
    ]
    docs = frame(spark, DOCS_SCHEMA, texts).selectExpr(
        "*", "'x' contaminated", "0 key", "0 AS values"
    )
    result = with_contamination(
        docs, frame(spark, BENCHMARK_SCHEMA, [*BENCHMARK, (None, random_text(1, 15))])
    )
    assert rows(result.drop("text")) == [
        (1, 0, 0, True, [1, 2], 1, True),
        (2, 0, 0, False, [], 0, False),
        (2, 0, 0, False, [], 0, False),
        (3, 0, 0, False, [], 0, False),
        (None, 0, 0, True, [], 1, False),
    ]
    assert (
        rows(
            with_contamination(docs, frame(spark, BENCHMARK_SCHEMA, [])), "contaminated"
        )
        == [(False,)] * 5
    )


def test_flags_sample_documents_containing_benchmark_items(spark, corpus):
    def load_normalized_texts(table, id_column):
        texts = stored(corpus, table, id_column, "text")
        word_re = re.compile(r"[^\W\d_]+")
        return [
            (row_id, " ".join(["", *word_re.findall(text.casefold()), ""]))
            for row_id, text in texts
        ]

    items = load_normalized_texts("benchmark", "item_id")
    expected = [
        (doc_id, [item_id for item_id, item in items if item in text])
        for doc_id, text in load_normalized_texts("documents", "doc_id")
    ]
    assert any(item_ids for _, item_ids in expected)
    assert (
        rows(benchmark_contamination(spark, corpus), "doc_id", "item_ids") == expected
    )
