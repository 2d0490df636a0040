"""Near-duplicate detection using SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints are within Hamming distance ``r`` if and only if flipping up to ``ceil(r / 2)``
bits of one and up to ``floor(r / 2)`` bits of the other gives the same *variant*. Each fingerprint
therefore emits all its variants within half the radius, and a shuffle co-locates equal variants.

At radius 3 there are 2,081 variants per fingerprint, too many to shuffle individually. Instead they
are bucketed by ``route``, the variant XOR-folded to a few bits. Folding is linear, so a Hamming
ball maps to only a few dozen buckets, and one row per bucket represents all its variants there. The
receiving task expands the variants, then deduplicates and verifies the colliding pairs.
"""

from functools import reduce
from itertools import combinations, repeat
from math import comb
from operator import xor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, shiftrightunsigned
from xxhash import xxh64_intdigest

from lapsewatch.functions.arrays import int_array
from lapsewatch.llm.kernels import equi_join_indices, spanning_forest_edges
from lapsewatch.llm.tasks import chunked_udf, to_utf8_bytes
from lapsewatch.operators.components import connected_components
from lapsewatch.operators.skew import salted_left_join, with_group_aggregates
from lapsewatch.session import register_pickle_by_value
from lapsewatch.sources.scratch import checkpoint

HASH_SEED = 42
# Approximate maximum variants per bucket. The route key widens as the corpus grows to maintain it.
VARIANTS_PER_ROUTE = 1 << 20
MIN_ROUTE_BITS = 9


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text as a signed bigint.

    Text is split on ASCII whitespace, and A-Z are lowercased. A bit is set if it is set in more
    than half of the shingles' XXH64 hashes, including duplicates. Text shorter than
    ``shingle_words`` is treated as one shingle. Null text or text with no words hashes to zero.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(doc, shingle_words) for doc in texts.to_pylist()], pa.int64()
        )

    return chunked_udf(lambda: compute_fingerprints, "bigint")(to_utf8_bytes(text))


def near_duplicate_groups(
    docs: DataFrame,
    max_distance: int = 3,
    shingle_words: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``fingerprint`` and near-duplicate ``component_id`` of each input row.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``; the
    search is exact. ``component_id`` is the smallest id in the connected component. Null and empty
    texts match each other. Each row is fingerprinted from its own text, even if its id is
    duplicated or null. A component with only null ids has a null ``component_id``.
    """
    fingerprint = simhash(text_column, shingle_words).alias("fingerprint")
    hashed = checkpoint(docs.select(col(id_column).alias("id"), fingerprint))
    distinct = checkpoint(
        hashed.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    )

    roots = connected_components(fingerprint_edges(distinct, max_distance))
    with_roots = distinct.join(roots.toDF("fingerprint", "root"), "fingerprint", "left")
    with_roots = checkpoint(
        with_roots.withColumn("root", coalesce("root", "fingerprint"))
    )
    groups = with_group_aggregates(
        with_roots, ["root"], "fingerprint", {"component_id": F.min("first_id")}
    )
    labelled = salted_left_join(hashed, groups, ["fingerprint"], spread_by="id")
    return labelled.select(col("id").alias(id_column), "fingerprint", "component_id")


def fingerprint_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges ``(a, b)`` connecting distinct fingerprints within ``max_distance`` bits.

    Each bucket reduces its pairs to a spanning forest, so dense clusters do not emit every pair.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError(
            "max_distance must be from 0 to 6; larger balls hold too many variants"
        )
    radius = (max_distance + 1) // 2
    n_variants = fingerprints.count() * sum(
        comb(64, n_flips) for n_flips in range(radius + 1)
    )
    route_bits = max(MIN_ROUTE_BITS, (n_variants // VARIANTS_PER_ROUTE).bit_length())
    masks = _hamming_ball_masks(64, radius)
    masks = masks[np.argsort(_xor_fold(masks, route_bits), kind="stable")]

    def find_bucket_edges(bucket: pa.Table) -> pa.Table:
        values = bucket["fingerprint"].to_numpy().view(np.uint64)
        pairs = _colliding_pairs(
            values, bucket["route"][0].as_py(), route_bits, masks, max_distance
        )
        return pa.table(
            [nodes.view(np.int64) for nodes in spanning_forest_edges(*pairs)],
            ["a", "b"],
        )

    slices = (
        shiftrightunsigned("fingerprint", shift) for shift in range(0, 64, route_bits)
    )
    base_route = reduce(lambda a, b: a.bitwiseXOR(b), slices).bitwiseAND(
        (1 << route_bits) - 1
    )
    route_masks = explode(
        int_array(_hamming_ball_masks(route_bits, radius).tolist())
    ).alias("detour")
    routed = fingerprints.select("fingerprint", route_masks).select(
        base_route.bitwiseXOR(col("detour")).alias("route"), "fingerprint"
    )
    register_pickle_by_value()
    return routed.groupBy("route").applyInArrow(find_bucket_edges, "a bigint, b bigint")


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[n:] for n in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def _hamming_ball_masks(n_bits: int, radius: int) -> np.ndarray:
    """Return all XOR masks that flip at most ``radius`` of the lowest ``n_bits`` bits."""
    bits = [1 << position for position in range(n_bits)]
    masks = [
        sum(subset) for size in range(radius + 1) for subset in combinations(bits, size)
    ]
    return np.array(masks, np.uint64)


def _xor_fold(values: np.ndarray, n_bits: int) -> np.ndarray:
    return reduce(xor, (values >> shift for shift in range(0, 64, n_bits))) & (
        (1 << n_bits) - 1
    )


def _colliding_pairs(
    values: np.ndarray,
    route: int,
    route_bits: int,
    masks: np.ndarray,
    max_distance: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Find the pairs within ``max_distance`` in one bucket. ``masks`` must be sorted by route."""
    value_idx, mask_idx = equi_join_indices(
        _xor_fold(values, route_bits) ^ route, _xor_fold(masks, route_bits)
    )
    variants = values[value_idx] ^ masks[mask_idx]

    build_idx = np.flatnonzero((np.bitwise_count(masks) <= max_distance // 2)[mask_idx])
    build_idx = build_idx[np.argsort(variants[build_idx])]
    probe_idx = np.flatnonzero(pc.is_in(variants, pa.array(variants[build_idx])))
    probe_matches, build_matches = equi_join_indices(
        variants[probe_idx], variants[build_idx]
    )
    left_idx = probe_idx[probe_matches]
    right_idx = build_idx[build_matches]
    a = values[value_idx[left_idx]]
    b = values[value_idx[right_idx]]

    # A pair collides on several variants. Deduplicate by keeping the one where the larger
    # fingerprint flips the lower half of the differing bits and the smaller flips the rest.
    mask_a = masks[mask_idx[left_idx]]
    mask_b = masks[mask_idx[right_idx]]
    distance = np.bitwise_count(a ^ b)
    is_canonical = (
        (a < b)
        & (np.bitwise_count(mask_b) == distance // 2)
        & (mask_b < mask_a & -mask_a)
    )
    is_edge = is_canonical & (distance <= max_distance)
    return a[is_edge], b[is_edge]
