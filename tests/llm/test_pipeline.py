import pytest

import corpus_pipeline
from lapsewatch.sources.scratch import materialize
from tests.llm.brute_force import TABLE_SCHEMAS, random_text, stored, token_ids
from tests.support import frame, rows

PASSAGE = random_text(100, 60)


@pytest.fixture(scope="module")
def texts(corpus):
    """Synthetic documents that exercise every pipeline stage."""
    benchmark_item = min(
        (text for (text,) in stored(corpus, "benchmark", "text")), key=len
    )
    return {
        1: f"{random_text(1, 300)} {PASSAGE}",
        2: "buy$$$ now### " * 100,
        3: random_text(3, 30_000),
        4: f"{random_text(3, 30_000)} edited",
        5: f"{random_text(5, 100)} {PASSAGE} {random_text(6, 100)}",
        6: PASSAGE,
        7: f"{random_text(7, 100)} {benchmark_item}",
        8: random_text(8, 80),
    }


@pytest.fixture(scope="module")
def results(spark, corpus, texts):
    """The input DataFrame, followed by the output of each stage."""
    records = [(doc_id, text, None, "web", len(text)) for doc_id, text in texts.items()]
    docs = frame(
        spark,
        TABLE_SCHEMAS["documents"],
        [*records, records[-1], (None, random_text(9, 80))],
    )
    stage_dfs = [
        docs.selectExpr(
            "*", "1 AS score", "2 AS n_words", "3 AS contaminated", "4 AS others"
        )
    ]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus), name))
    return stage_dfs


def test_each_stage_drops_expected_documents(results):
    assert [[doc_id for (doc_id,) in rows(docs, "doc_id")] for docs in results[1:]] == [
        [1, 3, 4, 5, 6, 7, 8, 8, None],
        [1, 3, 5, 6, 7, 8],
        [1, 3, 5, 7, 8],
        [1, 3, 5, 8],
        [1, 3, 5, 8],
    ]


def test_preserves_columns_and_updates_text_lengths(results):
    assert all(docs.dtypes == results[0].dtypes for docs in results[1:-1])
    for _, text, *other_values in rows(results[-2]):
        assert other_values == [None, "web", len(text), 1, 2, 3, 4]


def test_token_ids_match_cleaned_text(results, texts):
    cleaned = {
        1: texts[1],
        3: texts[3],
        5: f"{random_text(5, 100)} {random_text(6, 100)}",
        8: texts[8],
    }
    assert rows(results[-1], "doc_id", "token_ids") == [
        (doc_id, token_ids(cleaned[doc_id])) for doc_id in cleaned
    ]


def test_downstream_stages_handle_null_and_empty_text(spark, corpus):
    docs = frame(spark, TABLE_SCHEMAS["documents"], [(1, None), (2, "")])
    for _, stage in corpus_pipeline.STAGES[1:]:
        docs = stage(spark, docs, corpus).checkpoint()
    assert rows(docs, "doc_id", "token_ids") == [(1, [])]


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert rows(corpus_pipeline.run(spark, empty_corpus)) == []
