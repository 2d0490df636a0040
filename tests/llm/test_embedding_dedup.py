import math
from functools import reduce

import numpy as np
import pytest

from lapsewatch.llm import embedding_dedup
from lapsewatch.llm.embedding_dedup import near_duplicate_vectors
from lapsewatch.llm.product_code import ProductCodes
from lapsewatch.llm.queries_sql import EMBEDDING_NEAR_DUPLICATES
from lapsewatch.llm.tables import read_table
from tests.llm.brute_force import TABLE_SCHEMAS
from tests.support import (
    frame,
    in_order,
    arrow_to_records,
    rows,
    run_sql,
    write_parquet,
)


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    noise = rng.standard_normal(vectors.shape)
    noise = l2_normalize(noise - vectors * (noise * vectors).sum(axis=1, keepdims=True))
    return cosine * vectors + math.sqrt(1 - cosine**2) * noise


def test_list_decoding_returns_exactly_the_codewords_above_threshold():
    codes = ProductCodes(
        n_codes=2, n_blocks=3, block_size=5, n_words=12, threshold=0.55, seed=1
    )
    vectors = l2_normalize(np.random.default_rng(1).standard_normal((40, 14)))
    expected = set()
    for code in range(2):
        for row, scores in enumerate(codes.block_scores(vectors, code).swapaxes(0, 1)):
            dot_products = reduce(np.add.outer, scores).ravel()
            expected |= {
                (row, code * 12**3 + i) for i in np.flatnonzero(dot_products >= 0.55)
            }
    assert len(expected) > 500
    assert sorted(zip(*codes.decode(3 * vectors))) == sorted(expected)


@pytest.mark.parametrize(
    ("dimension", "n_vectors"), [(8, 100), (64, 10**4), (384, 10**7)]
)
def test_tuned_codes_meet_target_recall_with_few_false_positives(dimension, n_vectors):
    rng = np.random.default_rng(2)
    codes = ProductCodes.tuned(dimension, n_vectors, min_cosine=0.95, recall=0.999)
    base_vectors = l2_normalize(rng.standard_normal((1000, dimension)))
    base_buckets, similar_buckets, orthogonal_buckets = (
        set(zip(*(column.tolist() for column in codes.decode(vectors))))
        for vectors in (
            base_vectors,
            make_vectors_at_cosine(base_vectors, 0.95, rng),
            make_vectors_at_cosine(base_vectors, 0, rng),
        )
    )
    assert len({row for row, _ in base_buckets & similar_buckets}) >= 995
    assert len({row for row, _ in base_buckets & orthogonal_buckets}) <= 2
    assert len(base_buckets) < 150 * len(base_vectors)


def test_clusters_chains_and_exact_duplicates_match_brute_force(shuffling, tmp_path):
    rng = np.random.default_rng(3)
    base_vectors = l2_normalize(rng.standard_normal((200, 64)))
    chain = [base_vectors[:1]]
    for _ in range(10):
        chain.append(make_vectors_at_cosine(chain[-1], 0.96, rng))
    vector_groups = [
        base_vectors,
        *chain[1:],
        make_vectors_at_cosine(base_vectors[1:30], 0.9501, rng) * 7,
        make_vectors_at_cosine(base_vectors[30:60], 0.9499, rng),
        make_vectors_at_cosine(base_vectors[[60] * 150], 0.975, rng),
        make_vectors_at_cosine(base_vectors[[60] * 150], 0.9875, rng),
        make_vectors_at_cosine(base_vectors[[61] * 150], 0.999, rng),
        make_vectors_at_cosine(base_vectors[[61] * 10], 0.951, rng),
        base_vectors[[60] * 100],
    ]
    vectors = rng.permutation(np.concatenate(vector_groups)).astype(np.float32).tolist()
    write_parquet(
        tmp_path / "embeddings.parquet", TABLE_SCHEMAS["embeddings"], enumerate(vectors)
    )

    result = near_duplicate_vectors(
        read_table(shuffling, tmp_path, "embeddings"), part_size=40
    )
    assert rows(result) == in_order(
        arrow_to_records(run_sql(tmp_path, EMBEDDING_NEAR_DUPLICATES))
    )


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark, monkeypatch):
    rng = np.random.default_rng(4)
    base_vectors = l2_normalize(rng.standard_normal((4000, 64)))
    vectors = np.concatenate(
        [base_vectors[1:], make_vectors_at_cosine(base_vectors[[0] * 2000], 0.995, rng)]
    )
    original_verify = embedding_dedup._verified
    tile_sizes = []

    def verify_spy(tiles, min_cosine):
        tile_sizes.extend(size for (size,) in rows(tiles.selectExpr("size(members)")))
        return original_verify(tiles, min_cosine)

    monkeypatch.setattr(embedding_dedup, "_verified", verify_spy)
    embeddings = frame(spark, TABLE_SCHEMAS["embeddings"], enumerate(vectors.tolist()))
    duplicates = near_duplicate_vectors(embeddings).where("n_links > 0")
    assert rows(duplicates, "n_links", "component_id") == [(1999, 3999)] * 2000
    assert sum(tile_sizes) < 3 * len(vectors)


def test_handles_edge_case_vectors_duplicate_ids_and_column_name_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    records = [
        (1, [3.0, 4.0]),
        (1, [3.0, 4.0]),
        (2, [3e300, 4e300]),
        (3, [3e-300, 4e-300]),
        (3, None),
        (4, [-3.0, -4.0]),
        (5, [3.0, 4.0, 0.0]),
        (6, [1.0, 0.0, 0.0, 0.0, 0.0]),
        (7, [19.0, 6.0, 1.0, 1.0, 1.0]),
        (None, [3.0, 4.0]),
    ]
    vectors = frame(
        spark, "key int, v array<double>", [*records, *enumerate(invalid_vectors, 100)]
    )
    with_collisions = vectors.selectExpr(
        "*", "0 AS id", "'x' AS vector", "1 AS kept", "2 AS filter"
    )
    assert rows(
        near_duplicate_vectors(with_collisions, id_column="key", vector_column="v")
    ) == [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        (4, 0, 4, True),
        (5, 0, 5, True),
        (6, 1, 6, True),
        (7, 1, 6, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(100, 112)),
        (None, 0, None, True),
    ]
