"""Bloom filters built with Spark, and filter cascades that are exact over a known set of keys."""

import math
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, bit_or, expr, shiftright
from xxhash import xxh3_64_intdigest

from lapsewatch.llm.kernels import mix64
from lapsewatch.llm.tasks import chunked_udf, map_chunks
from lapsewatch.sources.scratch import checkpoint

# Filters are shipped to every task, so their size is checked against a limit before they are built.
MAX_FILTER_BYTES = 64 << 20
# Lower than the space-optimal rate of 1/2, because every level costs a Spark job.
DEEP_LEVEL_FALSE_POSITIVE_RATE = 1 / 16


def probe_slots(hashes: np.ndarray, probe_index: int, n_slots: int) -> np.ndarray:
    """Map each 64-bit hash to its slot for the given probe."""
    mixed = mix64(hashes + np.uint64(probe_index * 0x9E3779B97F4A7C15 % 2**64))
    return ((mixed >> 32) * np.uint64(n_slots) >> 32).view(np.int64)


def collect_bits(positions: DataFrame, n_bits: int) -> np.ndarray:
    """Return the bytes of a bitmap with each ``bit`` set. Collects at most one row per 64 bits."""
    word_index = shiftright("bit", 6).alias("word")
    bit_mask = expr("shiftleft(1L, int(bit & 63))")
    nonzero_words = (
        positions.groupBy(word_index).agg(bit_or(bit_mask).alias("bits")).toArrow()
    )
    words = np.zeros(math.ceil(n_bits / 64), "<i8")
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words.view(np.uint8)


@dataclass(frozen=True)
class BloomFilter:
    bits: np.ndarray
    n_probes: int
    seed: int

    def might_contain(self, keys: pa.Array) -> np.ndarray:
        slots = _bit_positions(keys, self.seed, self.n_probes, 8 * len(self.bits))
        return (self.bits[slots >> 3] >> (slots & 7) & 1).all(axis=0)


@dataclass(frozen=True)
class BloomCascade:
    """Exact membership for the keys of a known universe (Larisch et al., "CRLite", 2017).

    The first level stores the member keys. The second stores the non-members that match the first,
    the third the members that match the second, and so on until a level has no false positives.
    """

    levels: tuple[BloomFilter, ...]

    def contains(self, keys: pa.Array) -> np.ndarray:
        """Test each key for membership. Keys outside the universe may be false positives."""
        is_member = np.zeros(len(keys), bool)
        candidates = np.arange(len(keys))
        for level in self.levels:
            candidates = candidates[level.might_contain(keys.take(candidates))]
            is_member[candidates] ^= True
        return is_member


def build_cascade(
    members: DataFrame, universe: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> BloomCascade:
    """Build a cascade that distinguishes ``members`` from all other keys in ``universe``.

    Keys are read from the string column ``key``. Duplicates are allowed and nulls are ignored. The
    first level yields about as many false positives as there are members, so the size grows linearly
    with the member count and only logarithmically with the universe.
    Raises ``ValueError`` if the cascade would exceed ``max_bytes``.
    """
    included = checkpoint(members.select("key").dropna().distinct())
    excluded = universe.select("key").dropna()
    universe_size = excluded.agg(approx_count_distinct("key")).first()[0]
    levels: list[BloomFilter] = []
    while n_included := included.count():
        false_positive_rate = (
            DEEP_LEVEL_FALSE_POSITIVE_RATE
            if levels
            else min(DEEP_LEVEL_FALSE_POSITIVE_RATE, n_included / max(universe_size, 1))
        )
        remaining_bytes = max_bytes - sum(level.bits.nbytes for level in levels)
        levels.append(
            _build_filter(
                included,
                n_included,
                false_positive_rate,
                seed=len(levels),
                max_bytes=remaining_bytes,
            )
        )
        false_positives = _filter_candidate_keys(excluded, levels[-1])
        if len(levels) == 1:
            false_positives = false_positives.distinct().exceptAll(included)
        included, excluded = checkpoint(false_positives), included
    return BloomCascade(tuple(levels))


def _build_filter(
    keys: DataFrame, n_keys: int, false_positive_rate: float, seed: int, max_bytes: int
) -> BloomFilter:
    n_probes = round(-math.log2(false_positive_rate))
    n_bits = 64 * math.ceil(n_keys * n_probes / math.log(2) / 64)
    if n_bits > min(8 * max_bytes, 1 << 32):
        raise ValueError(
            f"{n_keys} keys do not fit into the {max_bytes} bytes that are left"
        )
    positions = map_chunks(
        keys,
        lambda chunk: [[_bit_positions(chunk["key"], seed, n_probes, n_bits).ravel()]],
        "bit bigint",
    )
    return BloomFilter(collect_bits(positions, n_bits), n_probes, seed)


def _filter_candidate_keys(keys: DataFrame, bloom_filter: BloomFilter) -> DataFrame:
    def might_contain(chunk: pa.Array) -> pa.Array:
        return pa.array(bloom_filter.might_contain(chunk))

    return keys.where(chunked_udf(lambda: might_contain, "boolean")("key"))


def _bit_positions(keys: pa.Array, seed: int, n_probes: int, n_bits: int) -> np.ndarray:
    key_bytes = keys.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxh3_64_intdigest, key_bytes, repeat(seed)), np.uint64, len(keys)
    )
    return np.stack(
        [probe_slots(hashes, probe_index, n_bits) for probe_index in range(n_probes)]
    )
