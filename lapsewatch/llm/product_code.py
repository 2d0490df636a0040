"""Spherical-cap filters whose directions form random product codes.

A unit vector passes a filter if its inner product with the filter's direction reaches a threshold.
A code's directions are all concatenations of one short codeword per block, so the few filters a
vector passes can be listed without scanning the millions of others (Becker, Ducas, Gama and
Laarhoven, "New directions in nearest neighbor searching", 2016). Using multiple independent codes
increases recall.
"""

import math
from dataclasses import dataclass, replace
from itertools import product

import numpy as np

from lapsewatch.llm.kernels import equi_join_indices

# Average number of filters a vector passes per code.
FILTERS_PER_CODE = 3
# Codes are sized so that a passed filter contains an unrelated vector with about this probability.
COLLISION_PROBABILITY = 1 / 64
MAX_WORDS_PER_BLOCK = 4096
# Shorter vectors are zero-padded, which preserves the angles between them.
MIN_DIMENSION = 64
CALIBRATION_PAIRS = 8000
# Decoding stores a score for every vector and codeword, so vectors are batched to bound memory.
DECODE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class ProductCodes:
    """Product code parameters. Tasks generate the same codewords and rotations from ``seed``."""

    n_codes: int
    n_blocks: int
    block_size: int
    n_words: int
    threshold: float
    seed: int

    @classmethod
    def tuned(
        cls,
        dimension: int,
        n_vectors: int,
        min_cosine: float,
        recall: float,
        seed: int = 0,
    ) -> "ProductCodes":
        """Tune codes so that a pair at ``min_cosine`` shares a filter with probability ``recall``.

        Each code applies a random rotation, so this probability is independent of the data. It is
        estimated on synthetic pairs.
        """
        n_filters = FILTERS_PER_CODE * max(n_vectors, 1000) / COLLISION_PROBABILITY
        n_blocks = math.ceil(math.log(n_filters, MAX_WORDS_PER_BLOCK))
        n_words = math.ceil(n_filters ** (1 / n_blocks))
        block_size = math.ceil(max(dimension, MIN_DIMENSION) / n_blocks)
        threshold = _spherical_cap_threshold(
            n_blocks * block_size, FILTERS_PER_CODE / n_words**n_blocks
        )
        single_code = cls(1, n_blocks, block_size, n_words, threshold, seed)
        miss_rate = min(max(1 - single_code._meeting_rate(min_cosine), 0.1), 0.999)
        return replace(single_code, n_codes=math.ceil(math.log(1 - recall, miss_rate)))

    def decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row indices in ``vectors`` and ids of the filters they pass."""
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        results = []
        for code_index, start in product(
            range(self.n_codes), range(0, len(unit_vectors), DECODE_BATCH_SIZE)
        ):
            scores = self.block_scores(
                unit_vectors[start : start + DECODE_BATCH_SIZE], code_index
            )
            rows, filters = self._list_decode(scores, code_index)
            results.append((rows + start, filters))
        return tuple(np.concatenate(column) for column in zip(*results))

    def block_scores(self, unit_vectors: np.ndarray, code_index: int) -> np.ndarray:
        """Return inner products indexed by block, row and codeword.

        The inner product with a filter's direction is the sum over its codewords.
        """
        rng = np.random.default_rng([self.seed, code_index])
        rotated = np.pad(
            unit_vectors,
            [(0, 0), (0, self.n_blocks * self.block_size - unit_vectors.shape[1])],
        )
        # Approximate a dense random rotation with rounds of sign flips and Hartley transforms.
        for signs in rng.choice([-1.0, 1.0], (3, rotated.shape[1])):
            spectrum = np.fft.fft(rotated * signs, norm="ortho")
            rotated = spectrum.real - spectrum.imag
        codewords = rng.standard_normal(
            (self.n_blocks, self.block_size, self.n_words), np.float32
        )
        codewords /= np.linalg.norm(codewords, axis=1, keepdims=True) * math.sqrt(
            self.n_blocks
        )
        return (
            np.stack(np.split(rotated.astype(np.float32), self.n_blocks, axis=1))
            @ codewords
        )

    def _list_decode(
        self, scores: np.ndarray, code_index: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """List passing filters block by block, pruning prefixes that cannot reach the threshold."""
        max_scores = scores.max(axis=2)
        initial_slack = max_scores.sum(axis=0) - self.threshold
        rows = np.flatnonzero(initial_slack >= 0)
        filters, slack = np.full(len(rows), code_index), initial_slack[rows]
        for block, block_max in zip(scores, max_scores):
            candidates = np.flatnonzero(block >= (block_max - initial_slack)[:, None])
            candidate_rows, candidate_codewords = np.divmod(candidates, self.n_words)
            prefix_indices, candidate_indices = equi_join_indices(rows, candidate_rows)
            rows, codewords = (
                rows[prefix_indices],
                candidate_codewords[candidate_indices],
            )
            slack = slack[prefix_indices] - (block_max[rows] - block[rows, codewords])
            filters = filters[prefix_indices] * self.n_words + codewords
            rows, filters, slack = (
                values[slack >= 0] for values in (rows, filters, slack)
            )
        return rows, filters

    def _meeting_rate(self, cosine: float) -> float:
        """Estimate the collision rate of random pairs at ``cosine``, minus two standard errors."""
        shape = (2, CALIBRATION_PAIRS, self.n_blocks * self.block_size)
        left, orthogonal = np.random.default_rng(self.seed + 1).standard_normal(shape)
        left /= np.linalg.norm(left, axis=1, keepdims=True)
        orthogonal -= left * (orthogonal * left).sum(axis=1, keepdims=True)
        orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
        right = cosine * left + math.sqrt(1 - cosine**2) * orthogonal
        collisions = set(zip(*self.decode(left))) & set(zip(*self.decode(right)))
        rate = len({row for row, _ in collisions}) / CALIBRATION_PAIRS
        return rate - 2 * math.sqrt(rate * (1 - rate) / CALIBRATION_PAIRS)


def _spherical_cap_threshold(dimension: int, area_fraction: float) -> float:
    """Return the inner product threshold of a cap covering ``area_fraction`` of the unit sphere."""
    heights = np.linspace(1, -1, 200_001)
    cumulative_area = np.cumsum((1 - heights**2) ** ((dimension - 3) / 2))
    return float(
        heights[np.searchsorted(cumulative_area, area_fraction * cumulative_area[-1])]
    )
