import random
from itertools import combinations

import numpy as np
import pytest

from lapsewatch.llm.queries import simhash_near_duplicates
from lapsewatch.llm.simhash import fingerprint_edges, near_duplicate_groups, simhash
from tests.llm.brute_force import (
    DOCS_SCHEMA,
    fingerprint,
    random_text,
    connected_component_labels,
    stored,
)
from tests.support import frame, in_order, rows, write_parquet


def to_int64(value):
    return np.uint64(value).view(np.int64).item()


def collect_fingerprint_links(spark, fingerprints, max_distance):
    fingerprints_df = frame(
        spark, "fingerprint bigint", [(to_int64(value),) for value in fingerprints]
    )
    return [
        (a % 2**64, b % 2**64)
        for a, b in rows(fingerprint_edges(fingerprints_df, max_distance))
    ]


def test_simhash_matches_reference_implementation(spark):
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "One TWO",
        "a b c d",
        "É é\xa0x\x0by\x1cz w",
        random_text(1, 9000),
    ]
    docs_df = frame(spark, DOCS_SCHEMA, enumerate(texts))
    assert rows(docs_df, "doc_id", simhash("text"), simhash("text", 5)) == [
        (doc_id, to_int64(fingerprint(text)), to_int64(fingerprint(text, 5)))
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3, 4])
def test_emits_exactly_one_edge_per_pair_within_hamming_distance(spark, max_distance):
    rng = random.Random(max_distance)
    pairs = []
    for distance in [1, 2, 3, 4, 5] * 60:
        value = rng.getrandbits(64)
        pairs.append(
            (value, value ^ sum(1 << bit for bit in rng.sample(range(64), distance)))
        )
    expected_edges = [
        (max(a, b), min(a, b)) for a, b in pairs if (a ^ b).bit_count() <= max_distance
    ]
    fingerprints = [value for pair in pairs for value in pair]
    assert sorted(
        collect_fingerprint_links(spark, fingerprints, max_distance)
    ) == sorted(expected_edges)


def test_dense_cluster_is_connected_without_enumerating_all_pairs(spark):
    bits = [0, 9, 18, 27, 36, 1, 10, 19, 63]
    fingerprints = [
        sum(1 << bit for n, bit in enumerate(bits) if mask >> n & 1)
        for mask in range(512)
    ]
    edges = collect_fingerprint_links(spark, fingerprints, 3)
    assert set(connected_component_labels(fingerprints, edges).values()) == {0}
    assert len(edges) < 5 * len(fingerprints)


def test_sample_corpus_with_shifted_copies_matches_brute_force(spark, corpus, tmp_path):
    words = random_text(1, 700).split()
    shifted_docs = [(-n, " ".join(words[3 * n : 3 * n + 500])) for n in range(1, 60)]
    docs = stored(corpus, "documents", "doc_id", "text") + shifted_docs
    write_parquet(tmp_path / "documents.parquet", DOCS_SCHEMA, docs)
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in docs}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    component_ids = connected_component_labels(fingerprints, edges)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in fingerprints
    ]
    assert rows(simhash_near_duplicates(spark, str(tmp_path))) == sorted(expected)


def test_handles_nulls_duplicates_and_column_name_collisions(spark):
    text_a = random_text(1, 40)
    text_b = random_text(2, 40)
    unique_text = random_text(3, 40)
    cases = [
        (7, None, 5),
        (5, "", 5),
        (2, text_a, 2),
        (2, text_a, 2),
        (9, text_a.upper(), 2),
        (9, text_b, 9),
        (None, text_b, 9),
        (None, unique_text, None),
    ]
    docs_df = frame(spark, "key bigint, body string", cases).selectExpr(
        "*", "'x' AS fingerprint", "0 AS id", "1 AS component_id", "2 AS route"
    )
    groups_df = near_duplicate_groups(docs_df, id_column="key", text_column="body")
    assert rows(groups_df, "key", "component_id") == in_order(
        (key, component_id) for key, _, component_id in cases
    )
