"""Steps that compute Kneser-Ney n-gram counts and weights, one order and shard at a time.

N-grams are partitioned by their own hash, so no word or context becomes a hot key. Counts propagate
from the highest-order n-grams to their suffixes and contexts, which respond with probabilities.
Shards are processed in batches (waves), so only part of each shuffle is on disk at a time.

An n-gram is represented by its ``keys``: its own hash, then its suffix hashes, longest first.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from featureworks.llm.gram_weights import padded_token_hashes, shard_of
from featureworks.llm.parcels import MessageBatch, Message
from featureworks.llm.words import WINDOW_ROTATION, window_hashes
from featureworks.runtime.arrays import positions_within_runs, run_starts

COUNT_STATS_SCHEMA = (
    "total long, grams long, ones long, twos long, threes long, fours long"
)
WEIGHT_SCHEMA = "gram long, weight float, uses long"


class ShardBatches(NamedTuple):
    """A split of ``shards`` shards into ``count`` contiguous batches (waves)."""

    shards: int
    count: int

    def to_owners(self, topic: str, arrays: Sequence[np.ndarray]) -> Iterator[Message]:
        """Route rows to shards by the hashes in the first array, which must be sorted."""
        return self.to(topic, shard_of(arrays[0], self.shards), arrays)

    def to(
        self, topic: str, shard_ids: np.ndarray, arrays: Sequence[np.ndarray]
    ) -> Iterator[Message]:
        """Yield messages for the sorted ``shard_ids``, appending the wave number to the topic."""
        wave_ids = shard_ids * self.count // self.shards
        for start, end in pairwise([*run_starts(wave_ids), len(wave_ids)]):
            payload = [values[start:end] for values in arrays]
            yield Message(f"{topic}{wave_ids[start]}", shard_ids[start:end], payload)


class Smoothing(NamedTuple):
    """Per-order ``discounts``, the ``total`` unigram count and the ``unknown`` word probability."""

    discounts: dict[int, Sequence[float]]
    total: int
    unknown: float


def tokenize(order: int, block: int, rows: pa.RecordBatch) -> Iterator[Message]:
    """Tokenize a block's texts and dictionary-encode the token hashes."""
    tokens, lengths = padded_token_hashes(rows["text"], order)
    yield Message("tokens", block, [*np.unique(tokens, return_inverse=True), lengths])


def deal(
    order: int, waves: ShardBatches, wave: int, _: int, tokens: MessageBatch
) -> Iterator[Message]:
    """Send a block's highest-order n-grams to one wave's shards, using raw frequencies as counts."""
    vocabulary, codes, lengths = tokens.arrays
    hashes = vocabulary[codes]
    keys = [window_hashes(hashes, size).view(np.int64) for size in range(order, 0, -1)]
    in_wave = shard_of(keys[0], waves.shards) * waves.count // waves.shards == wave
    selected = np.flatnonzero(in_wave & (positions_within_runs(lengths) >= order - 1))
    keys, (frequencies,), _ = _sum_by_key(
        [values[selected] for values in keys], np.ones(len(selected))
    )
    yield from waves.to_owners("grams", [*keys, frequencies, frequencies])


def count(waves: ShardBatches, shard: int, grams: MessageBatch) -> Iterator[Message]:
    """Emit a shard's count statistics, suffix continuation counts and context totals."""
    keys, (counts, frequencies), _ = _sum_by_key(grams.arrays[:-2], *grams.arrays[-2:])
    count_stats = [
        counts.sum(),
        len(counts),
        *((counts == k).sum() for k in (1, 2, 3, 4)),
    ]
    yield Message("tally", shard, [np.array([stat]) for stat in count_stats])
    if len(keys) > 1:
        suffixes, sums, _ = _sum_by_key(keys[1:], np.ones(len(counts)), frequencies)
        yield from waves.to_owners("grams", [*suffixes, *sums])
        count_buckets = counts == 1, counts == 2, counts > 2
        contexts, sums, _ = _sum_by_key(
            [_context_hashes(keys)], counts, frequencies, *count_buckets
        )
        yield from waves.to_owners("contexts", [*contexts, *sums])


def weigh(
    size: int,
    smoothing: Smoothing,
    waves: ShardBatches,
    shard: int,
    grams: MessageBatch | None = None,
    contexts: MessageBatch | None = None,
    lower: MessageBatch | None = None,
    backoffs: MessageBatch | None = None,
) -> Iterator[Message]:
    """Compute a shard's n-gram weights and send probabilities and backoffs to the next order up.

    ``lower`` and ``backoffs`` are the responses to the messages :func:`count` sent from this shard.
    """
    terms = []
    if grams:
        keys, (counts, frequencies), inverse = _sum_by_key(
            grams.arrays[:-2], *grams.arrays[-2:]
        )
        total = smoothing.total
        backoff_probability = smoothing.unknown
        dtype = np.float64
        if size > 1:
            context_indices = _ranks(_context_hashes(keys))
            total, backoff = (values[context_indices] for values in backoffs.arrays)
            backoff_probability = backoff * lower.arrays[0][_ranks(keys[1])]
            dtype = np.float32
        discount = np.array(smoothing.discounts[size])[np.minimum(counts, 3) - 1]
        probability = (counts - discount) / total + backoff_probability
        terms.append(
            (
                keys[0],
                np.log10(probability / backoff_probability).astype(dtype),
                frequencies,
            )
        )
        if size + 1 in smoothing.discounts:
            yield from waves.to(
                "lower", grams.senders, [probability.astype(dtype)[inverse]]
            )
    if contexts:
        keys, (total, frequencies, *count_buckets), inverse = _sum_by_key(
            contexts.arrays[:1], *contexts.arrays[1:]
        )
        backoff = (
            sum(map(np.multiply, smoothing.discounts[size + 1], count_buckets)) / total
        )
        terms.append((keys[0], np.log10(backoff), frequencies))
        yield from waves.to(
            "backoffs", contexts.senders, [total[inverse], backoff[inverse]]
        )

    hashes, weights, frequencies = map(np.concatenate, zip(*terms))
    # An n-gram that is also a context has the same frequency in both roles, so keep either one.
    (hashes, frequencies), _, inverse = _sum_by_key([hashes, frequencies])
    yield Message(
        "weights",
        shard,
        [hashes, np.bincount(inverse, weights).astype(np.float32), frequencies],
    )


def _sum_by_key(
    keys: Sequence[np.ndarray], *value_arrays: np.ndarray
) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """Group and sort by the first key. Return per-group keys and sums, and the inverse indices."""
    unique_keys, inverse = np.unique(keys[0], return_inverse=True)
    representative_indices = np.empty(len(unique_keys), np.int64)
    representative_indices[inverse] = np.arange(len(inverse))
    sums = [np.bincount(inverse, values).astype(np.int64) for values in value_arrays]
    return [values[representative_indices] for values in keys], sums, inverse


def _ranks(hashes: np.ndarray) -> np.ndarray:
    return np.unique(hashes, return_inverse=True)[1]


def _context_hashes(keys: Sequence[np.ndarray]) -> np.ndarray:
    """Return the window hash of each n-gram with its last word removed."""
    rotated = (keys[0] ^ keys[-1]).view(np.uint64)
    return (rotated >> WINDOW_ROTATION | rotated << (64 - WINDOW_ROTATION)).view(
        np.int64
    )
