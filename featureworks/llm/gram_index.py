"""Assign ids to all distinct n-grams in a corpus, one n-gram order per level.

An n-gram is represented as a pair of (n-1)-grams: its *context* (prefix) and its *parent* (suffix).
N-grams are hash-partitioned on that pair, so frequent words and contexts do not cause shard skew.
An id stores the shard in its upper 32 bits and the index within the shard in its lower 32 bits.
Level 0 contains only the empty n-gram, with id 0.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from featureworks.llm.parcels import (
    MessageBatch,
    Message,
    MessageStore,
    ShuffleExchange,
    serialize_table,
)
from featureworks.llm.ranks import DenseRanks
from featureworks.llm.words import (
    END_MARK,
    START_MARK,
    hash_words,
    pad_sequences,
    splitmix64_mix,
    split_words,
)
from featureworks.runtime.arrays import lengths_to_offsets, run_sums


class Grams(NamedTuple):
    """Distinct n-grams, stored as indices into sorted arrays of context ids and parent ids."""

    context_of: np.ndarray
    parent_of: np.ndarray
    contexts: np.ndarray
    parents: np.ndarray

    @classmethod
    def of(cls, contexts: DenseRanks, parents: DenseRanks) -> tuple[Grams, np.ndarray]:
        """Return the sorted, deduplicated pairs and the index of each input pair among them."""
        parent_bits = len(parents.distinct).bit_length()
        pairs = DenseRanks.of(
            contexts.places.astype(np.int64) << parent_bits | parents.places
        )
        unpacked = (
            pairs.distinct >> parent_bits,
            pairs.distinct & (1 << parent_bits) - 1,
        )
        int32_indices = (indices.astype(np.int32) for indices in unpacked)
        return cls(*int32_indices, contexts.distinct, parents.distinct), pairs.places


class DocumentBlock(NamedTuple):
    """The documents in one block. ``lengths`` counts the words plus the start and end markers."""

    lengths: np.ndarray
    held_out: np.ndarray
    stowed: np.ndarray


class Level(NamedTuple):
    """The index of all n-grams of one order.

    ``in_blocks`` holds ``tokens``, which maps each token to an index into the n-grams its block
    emitted. ``in_shards`` holds each shard's ``grams``, their ``counts`` excluding held-out
    documents, and ``askers``, which records the n-grams each block sent to the shard.
    """

    post: ShuffleExchange
    documents: DataFrame
    in_blocks: MessageStore
    in_shards: MessageStore

    @classmethod
    def of_words(cls, exchange: ShuffleExchange, docs: DataFrame) -> Level:
        """Build the unigram level from ``doc_id``, ``held_out`` and non-null ``text`` columns."""
        block_messages = exchange.from_blocks(
            docs, partial(_emit_unigrams, exchange.shards)
        )
        return cls._numbered(
            exchange, block_messages["documents"], block_messages, words=True
        )

    def longer(self) -> Level:
        """Build the next level. :meth:`sum_by_document` cannot be used on this one afterwards."""
        block_messages = self._per_block(
            partial(_emit_higher_order_ngrams, self.post.shards), values=None
        )
        self.in_blocks.free("tokens")
        self.in_shards.free("askers")
        return self._numbered(self.post, self.documents, block_messages, words=False)

    def sum_by_document(self, values: DataFrame) -> MessageStore:
        """Aggregate the shards' per-n-gram ``values`` into each block's per-document ``sums``."""
        return self._per_block(_sum, values)

    def _per_block(self, step: Callable, values: DataFrame | None) -> MessageStore:
        """Run ``step`` on each block's documents, tokens and n-gram ``values`` (ids if None)."""
        responses = self.post.from_step(
            _serve_lookups, askers=self.in_shards["askers"], values=values
        )
        inputs = {"tokens": self.in_blocks["tokens"], "values": responses["values"]}
        block_messages = self.post.from_step(step, documents=self.documents, **inputs)
        responses.free()
        return block_messages

    @classmethod
    def _numbered(
        cls,
        exchange: ShuffleExchange,
        documents: DataFrame,
        block_messages: MessageStore,
        words: bool,
    ) -> Level:
        shard_messages = exchange.from_step(
            partial(_assign_ngram_ids, words), pairs=block_messages["pairs"]
        )
        block_messages.free("pairs")
        return cls(exchange, documents, block_messages, shard_messages)


def shard_of(ids: np.ndarray) -> np.ndarray:
    """Extract the shard number from each n-gram id."""
    return ids >> 32


def local_index_of(ids: np.ndarray) -> np.ndarray:
    """Extract the shard-local index from each n-gram id."""
    return ids & 0xFFFFFFFF


def _emit_unigrams(shards: int, block: int, rows: pa.RecordBatch) -> Iterator[Message]:
    words = split_words(pc.ascii_lower(rows["text"]))
    hashes = DenseRanks.of(
        np.append([START_MARK, END_MARK], hash_words(words.vocabulary)).view(int)
    )
    tokens = hashes.places[pad_sequences(words.codes + 2, words.lengths, [0], [1])]
    held_out = np.asarray(rows["held_out"])
    documents = DocumentBlock(
        words.lengths + 2, held_out, serialize_table(rows.drop_columns("text"))
    )
    yield Message("documents", block, documents)
    empty_contexts = DenseRanks(np.zeros_like(tokens), np.zeros(1, np.int64))
    yield from _emit_pairs(
        shards, block, documents, empty_contexts, DenseRanks(tokens, hashes.distinct)
    )


def _emit_higher_order_ngrams(
    shards: int,
    block: int,
    documents: MessageBatch,
    tokens: MessageBatch,
    values: MessageBatch,
) -> Iterator[Message]:
    documents = DocumentBlock(*documents.arrays)
    # Shards assign ids in the same order that blocks send n-grams, so the ids are already sorted.
    parents = DenseRanks(*tokens.arrays, *values.arrays)
    starts = lengths_to_offsets(documents.lengths)[:-1]
    contexts = parents._replace(places=np.roll(parents.places, 1))
    # Documents are implicitly left-padded with start markers.
    contexts.places[starts] = parents.places[starts]
    return _emit_pairs(shards, block, documents, contexts, parents)


def _emit_pairs(
    shards: int,
    block: int,
    documents: DocumentBlock,
    contexts: DenseRanks,
    parents: DenseRanks,
) -> Iterator[Message]:
    grams, gram_indices = Grams.of(contexts, parents)
    contexts = grams.contexts[grams.context_of]
    parents = grams.parents[grams.parent_of]
    count_mask = np.repeat(~documents.held_out, documents.lengths)
    count_mask[lengths_to_offsets(documents.lengths)[:-1]] = False
    counts = np.bincount(gram_indices[count_mask], minlength=len(contexts)).astype(
        np.int32
    )

    shard_ids = splitmix64_mix(
        splitmix64_mix(contexts) ^ parents.view(np.uint64)
    ) % np.uint64(shards)
    sort_order = shard_ids.astype(np.min_scalar_type(shards)).argsort(kind="stable")
    inverse_order = np.empty(len(sort_order), np.int32)
    inverse_order[sort_order] = np.arange(len(sort_order))
    yield Message("tokens", block, [inverse_order[gram_indices]])
    yield Message(
        "pairs",
        shard_ids[sort_order],
        [contexts[sort_order], parents[sort_order], counts[sort_order]],
    )


def _assign_ngram_ids(
    words: bool, shard: int, pairs: MessageBatch
) -> Iterator[Message]:
    contexts, parents, counts = pairs.arrays
    grams, gram_indices = Grams.of(DenseRanks.of(contexts), DenseRanks.of(parents))
    if words:
        # Word hashes were only needed to distinguish unigrams. Their parent is the empty n-gram.
        grams = grams._replace(parent_of=grams.context_of, parents=grams.contexts)
    yield Message("grams", shard, grams)
    yield Message("counts", shard, [np.bincount(gram_indices, counts).astype(np.int64)])
    yield Message("askers", shard, [pairs.senders, gram_indices])


def _serve_lookups(
    shard: int, askers: MessageBatch, values: MessageBatch | None = None
) -> Iterator[Message]:
    blocks, gram_indices = askers.arrays
    if values:
        yield Message(
            "values",
            blocks,
            [gram_values[gram_indices] for gram_values in values.arrays],
        )
    else:
        yield Message("values", blocks, [np.int64(shard << 32) | gram_indices])


def _sum(
    block: int, documents: MessageBatch, tokens: MessageBatch, values: MessageBatch
) -> Iterator[Message]:
    lengths = DocumentBlock(*documents.arrays).lengths
    scored_indices = np.delete(tokens.arrays[0], lengths_to_offsets(lengths)[:-1])
    sums = [
        run_sums(gram_values.astype(float)[scored_indices], lengths - 1)
        for gram_values in values.arrays
    ]
    yield Message("sums", block, sums)
