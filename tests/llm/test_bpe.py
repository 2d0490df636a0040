import random
from hashlib import sha256

import pytest
import sentencepiece
from pyspark.sql.functions import lit

from lapsewatch.llm import bpe
from lapsewatch.llm.bpe import ByteLevelBpe, serialise_model, with_tokens
from lapsewatch.llm.queries import token_round_trip
from tests.llm.brute_force import (
    DOCS_SCHEMA,
    get_executed_plan,
    random_text,
    stored,
    build_tiktoken_encoding,
    token_ids,
)
from tests.support import frame, rows

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, tokenizer):
    code_points = [*range(0x860), *range(0x2000, 0x2070), 0x3000, 0xFEFF, 0xFFFD]
    texts = [
        None,
        "",
        " ",
        "I'll say it's THEY'RE   here\r\n\r\n\tand 12,345.6 ",
        "<unk> <s> <|endoftext|> ▁ ⁇ \0",
        "世界你好 Привет مرحبا नमस्ते 👩‍👩‍👧",
        "".join(
            f"a{chr(code)} {chr(code)}{chr(code)}1  {chr(code)}" for code in code_points
        ),
        "x" * 50_000 + " " * 5_000 + "!" * 5_000,
        *[random_text(1, 50_000)] * 2,
    ]
    docs = frame(spark, DOCS_SCHEMA, enumerate(texts)).selectExpr(
        "*", "'x' AS token_ids", "0 AS n_tokens"
    )
    encoded = with_tokens(docs, tokenizer)
    assert rows(
        encoded, "doc_id", "token_ids", "n_tokens", tokenizer.decode("token_ids")
    ) == [
        (doc_id, token_ids(text), len(token_ids(text)), (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]
    assert "Exchange" not in get_executed_plan(encoded)


def test_assigned_and_unassigned_code_points_match_tiktoken(spark, tokenizer):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x40000),
        *range(0xE0000, 0xE0200),
        0x10FFFF,
    ]
    # The contraction stays intact after a letter or digit; other symbols consume its apostrophe.
    texts = [
        "".join(f"{chr(code)}'s " for code in code_points[start : start + 1000])
        for start in range(0, len(code_points), 1000)
    ]
    encoded = rows(
        frame(spark, DOCS_SCHEMA, enumerate(texts)), "doc_id", tokenizer.encode("text")
    )
    assert len(encoded) == len(texts)
    assert [doc_id for doc_id, ids in encoded if ids != token_ids(texts[doc_id])] == []


def test_custom_vocabulary_merges_by_rank_with_small_chunks(spark, monkeypatch):
    monkeypatch.setattr(bpe, "CHUNK_BYTES", 300)
    # Use shuffled, non-contiguous ranks and include tokens that are unreachable by merging.
    tokens = sorted({word.encode() for word in random_text(1, 150, "abc").split()})
    ranks = SINGLE_BYTE_RANKS | dict(
        zip(tokens, random.Random(2).sample(range(300, 9000), len(tokens)))
    )
    texts = [random_text(seed, 30, "abc") for seed in range(100)]
    custom_bpe = ByteLevelBpe(ranks)
    encoded = with_tokens(
        frame(spark, DOCS_SCHEMA, enumerate(texts)).coalesce(1), custom_bpe
    )
    expected = build_tiktoken_encoding(ranks).encode_ordinary_batch(texts)
    assert rows(
        encoded, "doc_id", "token_ids", custom_bpe.decode("token_ids").cast("string")
    ) == list(zip(range(100), expected, texts))


def test_invalid_token_ids_decode_to_null(spark):
    arrays = [[], [104, 105], [200], None, [104, None], [104, 256], [-1]]
    ids = frame(spark, "n int, ids array<bigint>", enumerate(arrays))
    decoded = rows(ids, "n", ByteLevelBpe(SINGLE_BYTE_RANKS).decode("ids"))
    assert decoded == list(enumerate([b"", b"hi", b"\xc8", None, None, None, None]))


def test_invalid_utf8_encodes_as_replacement_character(spark, tokenizer):
    invalid_utf8 = lit(b"a\xffb").cast("string")
    assert rows(spark.range(1), tokenizer.encode(invalid_utf8)) == [
        (token_ids("a\ufffdb"),)
    ]


def test_model_scores_pieces_by_negative_rank():
    model = sentencepiece.SentencePieceProcessor(
        model_proto=serialise_model(SINGLE_BYTE_RANKS | {b" a": 700})
    )
    assert (model.id_to_piece(256), model.get_score(256), model.unk_id()) == (
        "Ġš",
        -700,
        257,
    )


@pytest.mark.parametrize(
    "ranks", [{}, SINGLE_BYTE_RANKS | {b"ab": 3}, SINGLE_BYTE_RANKS | {b"ab": -1}]
)
def test_rejects_invalid_vocabularies(ranks):
    with pytest.raises(ValueError):
        ByteLevelBpe(ranks)


def test_sample_corpus_matches_tiktoken(spark, corpus):
    expected = []
    for doc_id, text in stored(corpus, "documents", "doc_id", "text"):
        ids = token_ids(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert rows(token_round_trip(spark, corpus)) == sorted(expected)
