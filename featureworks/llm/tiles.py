"""Task-level filtering and verification for one tile of the similarity join.

A tile pairs the blocks ``low`` and ``high`` of one bucket, which may be the same block. Each row is
a set with its ``set_id``, ``n_shingles``, ``copies``, count vector ``counts`` and ``in_low`` flag.
Pairs with the same ``circle`` are already accounted for. Every other pair is verified in a single
tile of the first bucket that contains both sets, so each link is found exactly once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from featureworks.llm.components import merge_roots
from featureworks.llm.count_tree import CountTree, meets_jaccard_threshold
from featureworks.llm.shingles import GROUPS
from featureworks.runtime.arrays import (
    flatten_binary,
    flatten_lists,
    list_lengths,
    owners,
)

# Number of 64-bit bitset words compared per batch.
_WORDS_PER_STEP = 1 << 19


def survivors(tile: pa.Table, percent: int) -> pa.Table:
    """Return the rows that have at least one candidate match after count-vector filtering."""
    has_candidate = np.zeros(len(tile), bool)
    for left, right in _candidate_pairs(tile, percent):
        has_candidate[left] = has_candidate[right] = True
    return tile.filter(has_candidate)


def verified(tile: pa.Table, percent: int) -> pa.Table:
    """Verify candidates and return each matched ``set_id`` with its ``root`` and ``linked`` count.

    Input rows must also have ``shingles`` and ``earlier``, the preceding buckets in which they
    passed the count-vector filter.
    """
    set_ids, sizes, copies = (
        tile[name].to_numpy() for name in ("set_id", "n_shingles", "copies")
    )
    shingles = _BitSets(tile["shingles"])
    earlier_buckets = _BitSets(tile["earlier"])
    roots = np.arange(len(tile))
    link_counts = np.zeros(len(tile), np.int64)
    for left, right in _candidate_pairs(tile, percent):
        is_new_pair = earlier_buckets.overlaps(left, right) == 0
        left = left[is_new_pair]
        right = right[is_new_pair]
        is_match = meets_jaccard_threshold(
            shingles.overlaps(left, right), sizes[left] + sizes[right], percent
        )
        left, right = left[is_match], right[is_match]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        roots = merge_roots(roots, left, right)
    columns = {"set_id": set_ids, "root": set_ids[roots], "linked": link_counts}
    return pa.table({name: values[link_counts > 0] for name, values in columns.items()})


def _candidate_pairs(
    tile: pa.Table, percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row index pairs that pass the count-tree filter and differ in ``circle``."""
    circle_ids = tile["circle"].to_numpy()
    vectors = (
        flatten_binary(tile["counts"].combine_chunks())[0]
        .view(np.int32)
        .reshape(-1, GROUPS)
    )
    if tile["low"][0] == tile["high"][0]:
        left_rows = right_rows = np.arange(len(tile))
    else:
        in_low = tile["in_low"].to_numpy()
        left_rows = np.flatnonzero(in_low)
        right_rows = np.flatnonzero(~in_low)
    if not (len(left_rows) and len(right_rows)) or (circle_ids == circle_ids[0]).all():
        return
    tree = CountTree(vectors[left_rows])
    for a, b in tree.pairs(
        tree if right_rows is left_rows else CountTree(vectors[right_rows]), percent
    ):
        circles_differ = circle_ids[left_rows[a]] != circle_ids[right_rows[b]]
        yield left_rows[a[circles_differ]], right_rows[b[circles_differ]]


class _BitSets:
    """A column of sets encoded as bitsets, with one bit per element shared by multiple sets."""

    def __init__(self, sets: pa.ChunkedArray):
        _, elements, counts = np.unique(
            flatten_lists(sets), return_inverse=True, return_counts=True
        )
        is_shared = counts[elements] > 1
        bits = (np.cumsum(counts > 1) - 1)[elements[is_shared]]
        self._rows = np.zeros((len(sets), (counts > 1).sum() // 64 + 1), np.uint64)
        words = owners(list_lengths(sets))[is_shared] * self._rows.shape[1] + bits // 64
        np.add.at(
            self._rows.reshape(-1), words, np.uint64(1) << (bits % 64).astype(np.uint64)
        )

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the intersection size for each pair of rows."""
        sizes = np.empty(len(left), np.int64)
        batch_size = _WORDS_PER_STEP // self._rows.shape[1] + 1
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(left), batch_size)
        ):
            intersection = self._rows[left[batch]] & self._rows[right[batch]]
            sizes[batch] = np.bitwise_count(intersection).sum(axis=1)
        return sizes
