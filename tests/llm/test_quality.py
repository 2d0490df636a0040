import math
import random
import re
from zlib import crc32

from lapsewatch.llm.quality import fit_quality_model, text_statistics, with_quality
from lapsewatch.llm.queries import fit_corpus_quality_model, quality_scores
from lapsewatch.llm.rule_ensemble import (
    Condition,
    RuleEnsemble,
    fit_rule_ensemble,
    parse_tree_rules,
)
from tests.llm.brute_force import (
    DOCS_SCHEMA,
    TABLE_SCHEMAS,
    get_executed_plan,
    random_text,
    stored,
)
from tests.support import assert_close, frame, rows, write_parquet

TREE_DEBUG_STRING = """
  Tree 0 (weight 1.0):
    If (feature 0 <= 5.0)
     If (feature 0 <= 1.0E-4)
      Predict: 0.0
     Else (feature 0 > 1.0E-4)
      Predict: 1.0
    Else (feature 0 > 5.0)
     Predict: 0.0
"""


def test_text_statistics_match_hand_computed_values(spark):
    texts = [None, "", " go go go\n\n go go go\nÉTÉ!! 12 #$", "word " * 200_000]
    stats_df = frame(spark, DOCS_SCHEMA, enumerate(texts)).withColumn(
        "s", text_statistics("text")
    )
    assert_close(
        rows(stats_df, "doc_id", "s.*"),
        [
            (0, *[0.0] * 9),
            (1, *[0.0] * 9),
            (2, 9.0, 32 / 9, 3.0, 5 / 9, 1 / 3, 5 / 9, 2 / 9, 1 / 9, 1 / 9),
            (3, 200_000.0, 5.0, 200_000.0, 0.99, 0.0, 0.999995, 0.0, 0.0, 0.0),
        ],
    )


def test_parse_tree_rules_yields_one_rule_per_node_with_tightest_bounds():
    assert list(parse_tree_rules(TREE_DEBUG_STRING, ["x"])) == [
        (("x", "<=", 5),),
        (("x", "<=", 1e-4),),
        (("x", "<=", 5), ("x", ">", 1e-4)),
        (("x", ">", 5),),
    ]


def test_lasso_selects_sparse_set_of_predictive_rules(spark):
    rng = random.Random(1)
    points = [{name: float(rng.randrange(10)) for name in "xyz"} for _ in range(1500)]
    records = [(int(point["x"] > 4 and point["y"] < 3), point) for point in points]
    schema = "label int, statistics struct<x: double, y: double, z: double>"
    model = fit_rule_ensemble(
        frame(spark, schema, records[:1000]).coalesce(1), penalty=0.01
    )
    assert len(model.weights) <= 5
    assert model.describe()[0].endswith("if x > 4.5D AND y <= 2.5D")
    holdout_rows = rows(
        frame(spark, schema, records[1000:]), "label", model.probability("statistics")
    )
    assert all(label == round(score) for label, score in holdout_rows)


def test_rules_compile_to_single_expression_that_computes_statistics_once(spark):
    is_short = Condition("n_words", "<=", 2.0)
    is_symbol_heavy = Condition("symbols_per_word", ">", 0.5)
    model = RuleEnsemble(2.0, {(is_short,): -2.0, (is_short, is_symbol_heavy): -1.0})
    docs = [(1, "a b c"), (1, "a b c"), (2, "a# b#"), (3, ""), (None, None)]
    docs_df = frame(spark, DOCS_SCHEMA, docs).selectExpr(
        "*", "'x' score", "'y' predicted", "0 n_words"
    )
    scored_df = with_quality(docs_df, model)
    good_score = 1 / (1 + math.exp(-2))
    bad_score = 1 / (1 + math.exp(1))
    assert_close(
        rows(scored_df, "doc_id", "score", "predicted"),
        [
            (1, good_score, 1),
            (1, good_score, 1),
            (2, bad_score, 0),
            (3, 0.5, 1),
            (None, 0.5, 1),
        ],
    )
    plan = get_executed_plan(scored_df.where("predicted = 1"))
    assert plan.count("[0-9]+") == 1 and not re.search("Python|Exchange", plan)


def test_fit_ignores_invalid_labels_and_caps_sample_size(spark):
    docs_df = frame(
        spark,
        DOCS_SCHEMA,
        [(n, random_text(n, 5)) for n in range(10)] * 2 + [(None, "x"), (10, None)],
    )
    negative_labels = [(n, 0) for n in (0, 1, 2, 3, 3, 10)]
    invalid_labels = [(0, 1), (4, None), (5, 7), (99, 1), (None, 1)]
    labels_df = frame(spark, TABLE_SCHEMAS["labels"], negative_labels + invalid_labels)
    assert fit_quality_model(docs_df, labels_df) == RuleEnsemble(math.log(1 / 6), {})
    assert fit_quality_model(docs_df, labels_df, max_examples=2) == RuleEnsemble(
        math.log(1 / 3), {}
    )
    assert fit_quality_model(docs_df, labels_df.limit(0)) == RuleEnsemble(0, {})


def test_holdout_documents_are_classified_without_label_leakage(
    spark, corpus, tmp_path
):
    labels = stored(corpus, "labels", "doc_id", "quality")
    holdout_labels = {
        n: quality for n, quality in labels if crc32(str(n).encode()) % 3 == 1
    }
    flipped_labels = [
        (n, 1 - quality if n in holdout_labels else quality) for n, quality in labels
    ]
    write_parquet(tmp_path / "labels.parquet", TABLE_SCHEMAS["labels"], flipped_labels)
    docs = stored(corpus, "documents", "doc_id", "text")
    write_parquet(
        tmp_path / "documents.parquet", TABLE_SCHEMAS["documents"], docs[::-1]
    )

    result = rows(quality_scores(spark, corpus))
    assert_close(rows(quality_scores(spark, str(tmp_path))), result)
    predictions = {n: prediction for n, held_out, _, prediction in result if held_out}
    assert sum(
        predictions[n] == holdout_labels[n] for n in holdout_labels
    ) >= 0.97 * len(holdout_labels)


def test_clean_text_longer_than_training_examples_scores_high(spark, corpus):
    good_doc_ids = {
        doc_id
        for doc_id, quality in stored(corpus, "labels", "doc_id", "quality")
        if quality
    }
    long_text = "\n".join(
        text
        for n, text in stored(corpus, "documents", "doc_id", "text")
        if n in good_doc_ids
    )
    scored_df = with_quality(
        frame(spark, DOCS_SCHEMA, [(1, long_text)]),
        fit_corpus_quality_model(spark, corpus),
    )
    assert rows(scored_df, "score")[0][0] > 0.9
