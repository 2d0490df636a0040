"""Near-duplicate detection for embeddings using spherical-cap filters.

Each distinct vector is list-decoded to all the filters it passes. Only ids are shuffled to find the
filters shared by multiple vectors, and only those candidates are then joined and verified. A pair
is counted only in its first shared filter. Skew from large groups is handled in three ways:

- Exact duplicates are decoded and compared as a single vector.
- Vectors within half the threshold angle of a common centroid form a *core*. A core is a clique, so
  its edges are counted without pairwise comparisons.
- The remaining comparisons in a large filter are split into *tiles* of bounded size, which return
  edge counts and a spanning forest, never the full edge list.
"""

import math
from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    forall,
    greatest,
    hypot,
    least,
    lit,
    nvl,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from lapsewatch.functions.arrays import bind
from lapsewatch.llm.kernels import spanning_forest_edges
from lapsewatch.llm.product_code import ProductCodes
from lapsewatch.llm.tasks import map_chunks
from lapsewatch.operators.components import connected_components
from lapsewatch.operators.skew import salted_left_join, with_group_aggregates
from lapsewatch.sources.scratch import checkpoint, materialize

# Approximate maximum number of vectors per part. A tile compares two parts of a filter.
PART_SIZE = 1024
# Minimum number of vectors in a filter for its members to be considered for cores.
CROWD_SIZE = 128
MAX_DISTINCT_LENGTHS = 256
# Composite key of a filter, since each vector length has its own set of filters.
FILTER = ["length", "filter"]


def near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    recall: float = 0.999,
    part_size: int = PART_SIZE,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicates, returning ``n_links``, ``component_id`` and ``kept`` for each id.

    Two vectors are linked only if their cosine similarity, in double precision, is at least
    ``min_cosine``. A pair exactly at the threshold is found with probability ``recall``, closer
    pairs with higher probability, and exact duplicates always. ``component_id`` is the smallest id
    in the connected component, and that id is marked as ``kept``.

    Null, empty and zero vectors, those with null or non-finite elements, and those with a null id
    are never linked. Neither are vectors of different lengths. Rows with the same id are
    deduplicated to the valid vector that sorts last.
    """
    if not 0 < min_cosine <= 1 or not 0 < recall < 1:
        raise ValueError("min_cosine must lie in (0, 1] and recall in (0, 1)")
    raw_vectors = embeddings.select(
        col(id_column).cast("bigint").alias("id"), col(vector_column).alias("vector")
    )
    vectors = materialize(_with_exact_duplicates(raw_vectors), "vectors")
    unique_vectors = vectors.where("id = first_id AND vector IS NOT NULL").drop(
        "first_id"
    )
    shared = materialize(
        _shared_filters(unique_vectors, min_cosine, recall), "shared-filters"
    )
    cores = checkpoint(_find_dense_cores(unique_vectors, shared, min_cosine))
    tiles = _build_comparison_tiles(unique_vectors, _parts(shared, cores, part_size))
    edges = checkpoint(_verified(tiles, min_cosine)).union(cores)

    components = connected_components(edges.selectExpr("id AS a", "partner AS b"))
    degrees = edges.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    nodes = degrees.join(components.toDF("id", "component"), "id")
    members = vectors.select("id", "first_id", "copies")
    labelled = salted_left_join(
        members, nodes.withColumnRenamed("id", "first_id"), ["first_id"], "id"
    )
    component_id = coalesce("component", "first_id")
    return labelled.select(
        col("id").alias(id_column),
        (nvl("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def _is_valid_vector(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return is_finite & exists(vector, lambda value: value != 0)


def _with_exact_duplicates(raw_vectors: DataFrame) -> DataFrame:
    """Return each id's valid ``vector`` and its duplicate group's ``first_id`` and ``copies``."""
    valid_vector = when(
        col("id").isNotNull() & _is_valid_vector(col("vector")), col("vector")
    )
    vectors = raw_vectors.groupBy("id").agg(F.max(valid_vector).alias("vector"))
    # Two hashes form a 128-bit digest. A null vector is hashed with its id so it has no duplicates.
    hash_inputs = ["vector", when(col("vector").isNull(), col("id").cast("string"))]
    digests = {name: xxhash64(lit(name), *hash_inputs) for name in ("high", "low")}
    aggregates = {"first_id": F.min("id"), "copies": count("*")}
    grouped = with_group_aggregates(
        vectors.withColumns(digests), list(digests), "id", aggregates
    )
    return grouped.drop(*digests)


def _shared_filters(
    unique_vectors: DataFrame, min_cosine: float, recall: float
) -> DataFrame:
    """Return one row per ``id`` and filter that it shares with another vector.

    Each row includes the filter's ``size`` and a pseudo-random ``leader``, its minimum id hash.
    """
    length_counts = (
        unique_vectors.groupBy(size("vector")).count().take(MAX_DISTINCT_LENGTHS + 1)
    )
    if len(length_counts) > MAX_DISTINCT_LENGTHS:
        raise ValueError(
            f"the vectors have more than {MAX_DISTINCT_LENGTHS} different lengths"
        )
    codes = {
        length: ProductCodes.tuned(length, n, min_cosine, recall)
        for length, n in length_counts
    }

    def decode_chunk(chunk: pa.RecordBatch) -> Iterator[list]:
        for length, group in _group_by_length(chunk):
            rows, filters = codes[length].decode(_to_scaled_matrix(group["vector"]))
            yield [group["id"].to_numpy()[rows], np.full(len(rows), length), filters]

    vectors = unique_vectors.select("id", "vector", size("vector").alias("length"))
    memberships = materialize(
        map_chunks(vectors, decode_chunk, "id long, length int, filter long"), "filters"
    )
    aggregates = {"size": count("*"), "leader": F.min(xxhash64("id"))}
    return with_group_aggregates(memberships, FILTER, "id", aggregates).where(
        "size > 1"
    )


def _find_dense_cores(
    unique_vectors: DataFrame, shared: DataFrame, min_cosine: float
) -> DataFrame:
    """Return each core member's ``id``, in-core ``n_links`` and the core's min id as ``partner``.

    Near-duplicates all share some filter with the lowest leader among them, so grouping by that
    leader puts them in one candidate cluster (``crowd``).
    """
    large_filters = shared.where(col("size") >= CROWD_SIZE)
    clusters = (
        large_filters.groupBy("id")
        .agg(F.min("leader").alias("crowd"))
        .join(unique_vectors, "id")
    )
    clusters = checkpoint(clusters.withColumn("vector", _l2_normalise(col("vector"))))
    sums = (
        clusters.select("crowd", posexplode("vector"))
        .groupBy("crowd", "pos")
        .sum("col")
    )
    sorted_sums = sort_array(
        collect_list(struct("pos", col("sum(col)").alias("value")))
    )
    centroids = sums.groupBy("crowd").agg(
        _l2_normalise(sorted_sums["value"]).alias("centre")
    )

    # The 1e-9 margin is far larger than any rounding error.
    is_in_core = (
        _dot(col("vector"), col("centre")) > math.cos(math.acos(min_cosine) / 2) + 1e-9
    )
    members = salted_left_join(clusters, centroids, ["crowd"], "id").where(is_in_core)
    aggregates = {"all_copies": F.sum("copies"), "partner": F.min("id")}
    cores = with_group_aggregates(
        checkpoint(members.drop("vector", "centre")), ["crowd"], "id", aggregates
    )
    return cores.selectExpr("id", "all_copies - copies AS n_links", "partner")


def _parts(shared: DataFrame, cores: DataFrame, part_size: int) -> DataFrame:
    """Hash-partition the ids of each shared filter into parts.

    Each ``part`` is compared with the first ``n_rivals`` parts. The last parts are reserved for the
    filter's largest core and are not compared with each other. A vector outside all cores uses its
    own id as its ``core``.
    """
    labelled = shared.join(cores.selectExpr("id", "partner AS core"), "id", "left")
    core_sizes = labelled.dropna(subset="core").groupBy(*FILTER, "core").count()
    largest_cores = core_sizes.groupBy(FILTER).agg(
        F.max(struct("count", "core")).alias("largest")
    )

    n_in_core = nvl("largest.count", lit(0))
    is_in_core = col("core") == col("largest.core")
    n_core_parts, n_other_parts = (
        ceil(n / part_size) for n in (n_in_core, col("size") - n_in_core)
    )
    row_hash = F.hash("id", "filter")
    part = when(is_in_core, n_other_parts + pmod(row_hash, n_core_parts)).otherwise(
        pmod(row_hash, n_other_parts)
    )
    n_compared_parts = n_other_parts + when(is_in_core, 0).otherwise(n_core_parts)
    columns = {"part": part, "n_rivals": n_compared_parts, "core": nvl("core", "id")}
    return salted_left_join(labelled, largest_cores, FILTER, "id").withColumns(columns)


def _build_comparison_tiles(unique_vectors: DataFrame, parts: DataFrame) -> DataFrame:
    """Collect the ``members`` of each compared part pair, with their ``earlier`` shared filters."""
    entries = sort_array(collect_list(struct("filter", "part", "n_rivals"))).alias(
        "entries"
    )
    part = col("entry.part")
    compared_part = col("rival")
    member = struct(
        "id",
        "copies",
        "core",
        "vector",
        F.slice("entries.filter", 1, col("rank")).alias("earlier"),
        (part <= compared_part).alias("is_left"),
        (part >= compared_part).alias("is_right"),
    )
    tile_key = [
        "entry.filter",
        least(part, compared_part),
        greatest(part, compared_part),
    ]
    return (
        parts.groupBy("id")
        .agg(F.max("core").alias("core"), entries)
        .join(unique_vectors, "id")
        .select("*", posexplode("entries").alias("rank", "entry"))
        .where("entry.n_rivals > 0")
        .withColumn("rival", explode(sequence(lit(0), col("entry.n_rivals") - 1)))
        .groupBy(size("vector").alias("length"), *tile_key)
        .agg(collect_list(member).alias("members"))
        .select("length", "members")
    )


def _verified(tiles: DataFrame, min_cosine: float) -> DataFrame:
    """Verify the candidate pairs in each tile against ``min_cosine``.

    Each row has a linked ``id``, a partial ``n_links`` count and a ``partner`` in its component.
    """

    def verify_chunk(chunk: pa.RecordBatch) -> Iterator[list]:
        for _, group in _group_by_length(chunk):
            members = group["members"].flatten()
            ids, copies = (members.field(name).to_numpy() for name in ("id", "copies"))
            src, dst = _find_new_edges(
                members, group["members"].value_lengths().to_pylist(), min_cosine
            )
            node_ids, endpoints = np.unique(
                ids[np.append(src, dst)], return_inverse=True
            )
            root_ids = node_ids.copy()
            children, roots = spanning_forest_edges(*np.split(endpoints, 2))
            root_ids[children] = node_ids[roots]
            yield [
                node_ids,
                np.bincount(endpoints, copies[np.append(dst, src)]).astype(np.int64),
                root_ids,
            ]

    return map_chunks(tiles, verify_chunk, "id bigint, n_links bigint, partner bigint")


def _find_new_edges(
    members: pa.StructArray, tile_sizes: list[int], min_cosine: float
) -> np.ndarray:
    """Return the index pairs of similar ``members`` that share no core or earlier filter."""
    vectors = _to_scaled_matrix(members.field("vector"))
    cores = members.field("core").to_numpy()
    sq_norms = np.einsum("ij,ij->i", vectors, vectors)
    is_left, is_right = (
        np.array(members.field(side)) for side in ("is_left", "is_right")
    )
    edges = [np.empty((2, 0), np.int64)]
    for start, end in pairwise(accumulate(tile_sizes, initial=0)):
        left, right = (
            start + side[start:end].nonzero()[0] for side in (is_left, is_right)
        )
        cosines = (
            vectors[left]
            @ vectors[right].T
            / np.sqrt(sq_norms[left, None] * sq_norms[right])
        )
        is_match = (cosines >= min_cosine) & (cores[left, None] != cores[right])
        if is_match.any():
            # A part compared with itself is on both sides and yields each pair twice, so keep one.
            is_match &= ~is_left[right] | (left[:, None] < right)
            earlier_filters = _incidence_matrix(members[start:end].field("earlier"))
            i, j = np.nonzero(
                is_match
                & (
                    earlier_filters[left - start] @ earlier_filters[right - start].T
                    == 0
                )
            )
            edges.append([left[i], right[j]])
    return np.hstack(edges)


def _dot(left: Column, right: Column) -> Column:
    products = zip_with(left, right, lambda a, b: a * b)
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)


def _l2_normalise(vector: Column) -> Column:
    """Scale the vector to unit L2 norm, using ``hypot`` to avoid overflow from squaring."""
    norm = aggregate(vector, lit(0.0), lambda acc, value: hypot(acc, value))
    return bind(
        norm,
        lambda l2_norm: transform(vector, lambda value: try_divide(value, l2_norm)),
    )


def _group_by_length(chunk: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    for length in chunk["length"].unique():
        yield length.as_py(), chunk.filter(pc.equal(chunk["length"], length))


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert to a float64 matrix, scaling each row by a power of two so squares can't overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _incidence_matrix(filters: pa.ListArray) -> np.ndarray:
    """Multi-hot encode each row's filters, with one column per distinct filter."""
    unique_filters, columns = np.unique(
        filters.flatten().to_numpy(), return_inverse=True
    )
    matrix = np.zeros((len(filters), len(unique_filters)), np.float32)
    matrix[
        np.repeat(np.arange(len(filters)), filters.value_lengths().to_numpy()), columns
    ] = 1
    return matrix
