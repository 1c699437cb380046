"""The least-squares step of matrix factorization, run on batches of ids in tasks.

With one side's factors fixed, an id's observed entries contribute only through their *moments*: the
sum of ``z z'`` where ``z`` is the fixed factor vector followed by the entry's value. Moments are
additive, so the entries of one id can be partially aggregated across any number of tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from featureworks.runtime.arrays import flatten_binary, lengths_to_offsets, to_binary

MOMENT_SCHEMA = "id long, moments binary"


@dataclass(frozen=True)
class RidgeProblem:
    """The ridge regression solved for each factor vector of one side.

    Attributes:
        penalty: The weight of the vector's squared distance from ``prior``.
        unrated_weight: The weight of the squared score of each unobserved entry.
        prior: The vector assigned to an id with no observations; zero by default.
        pinned: Index of a component fixed at 1, so the other side's component acts as a bias.
    """

    penalty: float
    unrated_weight: float = 0.0
    prior: np.ndarray | float = 0.0
    pinned: int | None = None

    def solve(self, moments: np.ndarray, gram: np.ndarray) -> np.ndarray:
        """Return the exact minimiser for each id. ``gram`` sums ``v v'`` over all fixed factors."""
        identity = np.eye(len(gram))
        lhs = moments[:, :-1, :-1] * (1 - self.unrated_weight)
        lhs += self.unrated_weight * gram + self.penalty * identity
        rhs = moments[:, :-1, -1] + self.penalty * self.prior
        if self.pinned is not None:
            lhs[:, self.pinned], rhs[:, self.pinned] = identity[self.pinned], 1.0
        return np.linalg.solve(lhs, rhs[..., None])[..., 0]

    def losses(
        self, factors: np.ndarray, moments: np.ndarray, gram: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each id's squared error on observed entries, and its total loss.

        The total adds the terms for unobserved entries and regularisation.
        """
        rated = np.einsum("ni,nij,nj->n", factors, moments[:, :-1, :-1], factors)
        errors = (
            moments[:, -1, -1] - 2 * (factors * moments[:, :-1, -1]).sum(axis=1) + rated
        )
        unrated = ((factors @ gram) * factors).sum(axis=1) - rated
        distances = np.square(factors - self.prior).sum(axis=1)
        return errors, errors + self.unrated_weight * unrated + self.penalty * distances


def segment_moments(
    lengths: np.ndarray, factors: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Compute moments per contiguous segment, with one batched matmul per distinct length."""
    entries = np.column_stack([factors, values])
    starts = lengths_to_offsets(lengths)[:-1]
    width = entries.shape[1]
    moments = np.empty((len(lengths), width, width))
    by_length = np.argsort(lengths, kind="stable")
    unique_lengths, group_starts = np.unique(lengths[by_length], return_index=True)
    for length, segments in zip(unique_lengths, np.split(by_length, group_starts[1:])):
        stacked = entries[starts[segments, None] + np.arange(length)]
        moments[segments] = stacked.transpose(0, 2, 1) @ stacked
    return moments


def pack_moments(ids: np.ndarray | pa.Array, moments: np.ndarray) -> pa.RecordBatch:
    """Serialise symmetric moments as ``MOMENT_SCHEMA`` rows, storing only the upper triangle."""
    triangles = moments[:, *np.triu_indices(moments.shape[1])]
    packed = to_binary(
        triangles, np.full(len(ids), triangles.shape[1] * triangles.itemsize)
    )
    return pa.record_batch({"id": ids, "moments": packed})


def sum_moments_by_id(
    batches: Iterable[pa.RecordBatch], rank: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sum moments by id in bounded memory, yielding each id once. Input must be sorted by id."""
    carry_id = np.empty(0, np.int64)
    carry = _unpack_triangles(pa.array([], pa.binary()), rank)
    for batch in filter(len, batches):
        ids = np.concatenate([carry_id, batch["id"].to_numpy()])
        ids, starts = np.unique(ids, return_index=True)
        sums = np.add.reduceat(
            np.concatenate([carry, _unpack_triangles(batch["moments"], rank)]), starts
        )
        carry_id, carry = ids[-1:], sums[-1:]
        yield ids[:-1], _to_symmetric_matrices(sums[:-1], rank)
    yield carry_id, _to_symmetric_matrices(carry, rank)


def total_moments(packed: pa.Array, rank: int) -> np.ndarray:
    """Sum the matrices in a ``moments`` column."""
    return _to_symmetric_matrices(
        _unpack_triangles(packed, rank).sum(axis=0, keepdims=True), rank
    )[0]


def _unpack_triangles(packed: pa.Array, rank: int) -> np.ndarray:
    return (
        flatten_binary(packed)[0]
        .view(np.float64)
        .reshape(-1, (rank + 1) * (rank + 2) // 2)
    )


def _to_symmetric_matrices(triangles: np.ndarray, rank: int) -> np.ndarray:
    rows, columns = np.triu_indices(rank + 1)
    packed_indices = np.empty((rank + 1, rank + 1), int)
    packed_indices[rows, columns] = packed_indices[columns, rows] = np.arange(len(rows))
    return triangles.take(packed_indices, axis=1)
