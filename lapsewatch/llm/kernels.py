"""NumPy building blocks that several operators use inside their tasks."""

from collections.abc import Callable

import numpy as np


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of unsigned 64-bit values, with the constants of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sliding_reduce(
    values: np.ndarray,
    size: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Fold every ``size`` consecutive values, by combining spans that double and may overlap."""
    span = 1
    while step := min(span, size - span):
        values = combine(values[:-step], values[step:])
        span += step
    return values


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The positions of the first row and of all rows that differ from the one before."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(is_start)


def equi_join_indices(
    keys: np.ndarray, sorted_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """All index pairs ``(i, j)`` with ``keys[i] == sorted_keys[j]``, in ascending order."""
    starts = np.searchsorted(sorted_keys, keys, "left")
    counts = np.searchsorted(sorted_keys, keys, "right") - starts
    shifts = np.repeat(starts + counts - np.cumsum(counts), counts)
    return np.repeat(np.arange(len(keys)), counts), shifts + np.arange(len(shifts))


def true_runs(mask: np.ndarray) -> list[list[int]]:
    """The ``[start, end)`` of every run of true values."""
    return (
        np.flatnonzero(np.diff(mask, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    )


def spanning_forest_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """At most one link per node, to its smallest relative, that connect what the given links do."""
    nodes, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    root = np.arange(len(nodes))
    left, right = np.split(ends, 2)
    while (left != right).any():
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
        left, right = root[left], root[right]
    is_child = root != np.arange(len(nodes))
    return nodes[is_child], nodes[root[is_child]]
