from zlib import crc32

import pytest

from lapsewatch.llm.language_id import fit_language_filters, with_language
from lapsewatch.llm.queries import predicted_languages
from tests.llm.brute_force import (
    DOCS_SCHEMA,
    TABLE_SCHEMAS,
    get_executed_plan,
    random_text,
    stored,
)
from tests.support import frame, rows, write_parquet

LABELLED_SCHEMA = "lang string, text string"
# Synthetic five-letter alphabets. More than eight languages require a second byte per filter slot.
ALPHABETS = {
    f"l0{n}": "".join(map(chr, range(0x4E00 + 5 * n, 0x4E05 + 5 * n))) for n in range(9)
}
ALPHABETS["latin"] = "abcdé"


@pytest.fixture(scope="module")
def filters(spark):
    examples = [
        (lang, random_text(0, 3000, alphabet)) for lang, alphabet in ALPHABETS.items()
    ]
    foreign_quote = ("l00", random_text(0, 100, ALPHABETS["latin"]))
    edge_cases = [(None, "xyz"), ("latin", None), ("mute", "123")]
    return fit_language_filters(
        frame(spark, LABELLED_SCHEMA, [*examples, foreign_quote, *edge_cases])
    )


def test_identifies_many_languages_despite_foreign_quotations(spark, filters):
    unseen = [
        (lang, random_text(1, 5, alphabet).upper())
        for lang, alphabet in ALPHABETS.items()
    ]
    quoted = ("latin", random_text(0, 100, ALPHABETS["latin"]))
    predictions = with_language(
        frame(spark, LABELLED_SCHEMA, [*unseen, quoted]), filters
    )
    assert rows(predictions, "lang", "lang_pred") == rows(predictions, "lang", "lang")
    assert "Exchange" not in get_executed_plan(predictions)


def test_handles_edge_case_texts_and_column_name_collisions(spark, filters):
    mixed_language_text = f"{random_text(2, 50_000, ALPHABETS['l01'])} {random_text(3, 60_000, ALPHABETS['l08'])}"
    texts = [None, "", " \n", "12 + 3!", "\u0301", "(Éa)", "(Éa)", mixed_language_text]
    docs = frame(spark, DOCS_SCHEMA, enumerate(texts)).selectExpr(
        "*", "1 AS lang_pred", "'x' AS score"
    )
    _, languages, scores = zip(
        *rows(with_language(docs, filters), "doc_id", "lang_pred", "score")
    )
    assert languages == (*["und"] * 5, "latin", "latin", "l08")
    assert scores == (*[0] * 5, 1, 1, pytest.approx(0.52, abs=0.04))


def test_saturated_filter_false_positives_do_not_bias_prediction(spark):
    examples = [
        ("large", random_text(0, 600)),
        ("small", random_text(0, 20, "αβγδεζηθ")),
    ]
    saturated_filters = fit_language_filters(
        frame(spark, LABELLED_SCHEMA, examples), max_bytes=7000
    )
    assert (
        saturated_filters.masks.nbytes <= 7000
        and saturated_filters.false_positive_rates[0] > 0.4
    )
    text = f"{random_text(0, 20, 'αβγδεζηθ')} {random_text(1, 60, 'абвгдежз')}"
    docs = frame(spark, DOCS_SCHEMA, [(1, text)])
    assert rows(with_language(docs, saturated_filters), "lang_pred", "score") == [
        ("small", pytest.approx(0.25, abs=0.05))
    ]


def test_ties_break_alphabetically_and_untrained_filters_predict_undetermined(spark):
    docs = frame(spark, DOCS_SCHEMA, [(1, "same words")])
    tied_filters = fit_language_filters(
        frame(spark, LABELLED_SCHEMA, [("b", "same words"), ("a", "same words")])
    )
    assert rows(with_language(docs, tied_filters), "lang_pred") == [("a",)]
    untrained_filters = fit_language_filters(frame(spark, LABELLED_SCHEMA, []))
    assert rows(with_language(docs, untrained_filters), "lang_pred", "score") == [
        ("und", 0)
    ]


def test_classifies_held_out_documents_without_label_leakage(spark, corpus, tmp_path):
    docs = stored(corpus, "documents", "doc_id", "text", "lang")
    expected = {
        doc_id: lang for doc_id, _, lang in docs if crc32(str(doc_id).encode()) % 3 == 1
    }
    masked = [
        (doc_id, text, "hidden" if doc_id in expected else lang)
        for doc_id, text, lang in docs
    ]
    write_parquet(tmp_path / "documents.parquet", TABLE_SCHEMAS["documents"], masked)

    result = rows(predicted_languages(spark, str(tmp_path)))
    assert len(result) == len(docs) and all(0 <= row[3] <= 1 for row in result)
    predictions = {doc_id: lang for doc_id, held_out, lang, _ in result if held_out}
    assert predictions.keys() == expected.keys()
    assert sum(
        predictions[doc_id] == expected[doc_id] for doc_id in expected
    ) >= 0.98 * len(expected)
