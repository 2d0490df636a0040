import math
from fractions import Fraction

import pytest

from lapsewatch.llm.queries import CONTEXT_LIMITS, QUANTILES, token_length_profile
from lapsewatch.llm.token_counts import length_histogram, length_profile
from tests.llm.brute_force import DOCS_SCHEMA, stored, token_ids
from tests.support import frame, rows

HISTOGRAM_SCHEMA = "n_tokens bigint, n_docs bigint"


def test_histogram_counts_every_row_by_token_length(spark, tokenizer):
    docs = [
        (1, None),
        (2, ""),
        (3, " the the"),
        (3, " the the"),
        (None, " the" * 300_000),
    ]
    colliding_columns_df = frame(spark, DOCS_SCHEMA, docs).selectExpr(
        "*", "'x' AS n_tokens", "9 AS n_docs"
    )
    assert rows(length_histogram(colliding_columns_df, tokenizer)) == [
        (0, 2),
        (2, 2),
        (300_000, 1),
    ]


def test_profile_of_unioned_histograms_matches_hand_computed_values(spark):
    histogram_df = frame(
        spark, HISTOGRAM_SCHEMA, [(0, 1), (10, 4), (10, 2), (2000, 2), (9000, 1)]
    )
    assert rows(
        length_profile(histogram_df, [4, 10, 10, 10_000], [0, 0.5, 0.7, 0.71, 1])
    ) == [
        (0, 1, 9, 0, 13_060, 10, 13_060, False, [0]),
        (4, 0, 9, 36, 13_024, 10, 13_060, True, []),
        (10, 6, 3, 90, 12_970, 10, 13_060, True, [0.5, 0.7]),
        (2000, 2, 1, 6060, 7000, 10, 13_060, False, [0.71]),
        (9000, 1, 0, 13_060, 0, 10, 13_060, False, [1]),
        (10_000, 0, 0, 13_060, 0, 10, 13_060, True, []),
    ]


def test_limits_and_quantiles_are_optional_but_validated(spark):
    histogram_df = frame(spark, HISTOGRAM_SCHEMA, [(3, 2)])
    assert rows(length_profile(histogram_df)) == [(3, 2, 0, 6, 0, 2, 6, False, [])]
    with pytest.raises(ValueError):
        length_profile(histogram_df, quantiles=[50])


def test_sample_corpus_profile_matches_brute_force(spark, corpus):
    lengths = sorted(
        len(token_ids(text)) for (text,) in stored(corpus, "documents", "text")
    )
    length_by_quantile = {
        q: lengths[max(math.ceil(Fraction(str(q)) * len(lengths)), 1) - 1]
        for q in QUANTILES
    }
    assert rows(token_length_profile(spark, corpus)) == [
        (
            limit,
            lengths.count(limit),
            sum(length > limit for length in lengths),
            sum(min(length, limit) for length in lengths),
            sum(max(length - limit, 0) for length in lengths),
            len(lengths),
            sum(lengths),
            limit in CONTEXT_LIMITS,
            [q for q in QUANTILES if length_by_quantile[q] == limit],
        )
        for limit in sorted({*lengths, *CONTEXT_LIMITS})
    ]
