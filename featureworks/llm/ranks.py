"""Sorting and dense ranking of keys within a task."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


def sort_order(values: np.ndarray) -> np.ndarray:
    """Return the indices that sort 64-bit integers in ascending order."""
    index_bits = len(values).bit_length()
    if values.min(initial=0) < 0 or values.max(initial=0) >> 63 - index_bits:
        return values.argsort()
    # Pack each index into its value's spare bits: a plain sort costs a fifth as much as argsort.
    return (
        np.sort(values << index_bits | np.arange(len(values))) & (1 << index_bits) - 1
    )


class DenseRanks(NamedTuple):
    """Zero-based dense ranks (``places``) that index into the sorted ``distinct`` values."""

    places: np.ndarray
    distinct: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> DenseRanks:
        """Compute the dense ranks of 64-bit integers."""
        order = sort_order(values)
        sorted_values = values[order]
        is_first = np.append(True, sorted_values[1:] != sorted_values[:-1])[
            : len(values)
        ]
        ranks = np.empty(len(values), np.int32)
        ranks[order] = np.cumsum(is_first, dtype=np.int32) - 1
        return cls(ranks, sorted_values.compress(is_first))
