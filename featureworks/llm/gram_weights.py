"""Sum n-gram weights per document using a sharded join against a weight table.

Two size-bounded filters reduce shuffle volume without affecting results. The most frequent n-grams
are broadcast and looked up map-side, and a Bloom filter drops most n-grams that are not in the
table. Each document block sends the shards one lookup request per distinct remaining n-gram.

A large table is joined in a fixed number of passes over the texts, one per hash range. Both filters
then cover only that range, and only its shuffle data is on disk. Partial totals from each pass are
partitioned by text hash and merged, and output rows are built only in the final step.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    expr,
    length,
    shiftright,
    struct,
    xxhash64,
)

from featureworks.llm.corpus import valid_utf8_text
from featureworks.llm.parcels import (
    MessageBatch,
    Message,
    MessageStore,
    ShuffleExchange,
    gather,
    serialize_table,
    deserialize_table,
)
from featureworks.llm.words import (
    END_MARK,
    START_MARK,
    split_and_hash_words,
    pad_sequences,
    slice_by_bytes,
    window_hashes,
)
from featureworks.runtime.arrays import owners, positions_within_runs, run_starts
from featureworks.runtime.limits import BROADCAST_BYTES
from featureworks.runtime.scratch import ScratchTable, releasing_shuffles

_BLOCK_BYTES = 4 << 20

# Bytes of text per slice, sized so its n-grams stay in CPU cache during hashing and filtering.
_CACHED_BYTES = 512 << 10

# Weights per shard and blocks per shard. Each block makes few lookups, so a shard can serve several.
_SHARD_WEIGHTS, _SHARD_BLOCKS = 500_000, 4

# Blocks per shard when merging the partial totals from each pass.
_TOTAL_SHARD_BLOCKS = 64

# Fixed because every pass scans all texts. Scaling the pass count with the table, which itself
# grows with the corpus, would make the cost proportional to table size times corpus size.
_PASSES = 4

# Offsets of the six-bit key fields that each select one bit to set in a Bloom filter word.
_FILTER_FIELDS = (0, 6, 12, 18)

# The bits just below this position select the filter word, so adjacent sorted keys share a word.
# Higher bits are skipped because they are constant within a pass.
_FILTER_WORD_END = 64 - (_PASSES - 1).bit_length()


class _BroadcastWeights(NamedTuple):
    """Broadcast data: the most frequent ``grams`` (sorted), their ``weights`` and a Bloom filter."""

    grams: np.ndarray
    weights: np.ndarray
    bloom: np.ndarray


def padded_token_hashes(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased word hashes padded with start and end markers, and the padded lengths."""
    hashes, lengths = split_and_hash_words(pc.ascii_lower(texts))
    return (
        pad_sequences(hashes, lengths, [START_MARK] * (order - 1), [END_MARK]),
        lengths + order,
    )


def sum_weights(
    docs: DataFrame,
    weights: DataFrame,
    order: int,
    passthrough_cols: Sequence[Column | str],
) -> DataFrame:
    """Return each document's ``carried`` struct, ``n_tokens`` and ``total`` n-gram weight.

    ``weights`` is a materialized table with columns ``gram`` (a window hash of up to ``order``
    tokens, including markers), ``weight`` and ``uses`` (its frequency in the source corpus).
    """
    # The frequent n-grams and the Bloom filter each get an eighth of the broadcast limit.
    num_weights = weights.count()
    budget_bytes = BROADCAST_BYTES.of(docs.sparkSession) // 8
    num_passes = 1 if 2 * num_weights < budget_bytes else _PASSES
    num_blocks = ShuffleExchange.sized_for(docs, _BLOCK_BYTES).shards
    num_shards = num_blocks // _SHARD_BLOCKS + num_weights // _SHARD_WEIGHTS + 1
    lookup_exchange = ShuffleExchange(_BLOCK_BYTES, math.ceil(num_shards / num_passes))

    text_key = xxhash64(valid_utf8_text()).alias("text_key")
    texts = docs.select(
        struct(*passthrough_cols).alias("carried"), text_key, valid_utf8_text()
    )
    bounds = (
        2**64 * pass_index // num_passes - 2**63 for pass_index in range(num_passes + 1)
    )
    *earlier_ranges, last_range = ((start, end - 1) for start, end in pairwise(bounds))
    text_exchange = ShuffleExchange(_BLOCK_BYTES, num_blocks // _TOTAL_SHARD_BLOCKS + 1)
    run_pass = partial(
        _sum_range,
        weights,
        order,
        lookup_exchange,
        num_shards,
        budget_bytes,
        text_exchange,
    )
    earlier_passes = [
        run_pass(texts.drop("carried"), span, _emit_totals) for span in earlier_ranges
    ]
    last_pass = run_pass(texts, last_range, _request_totals)
    partial_totals = {
        f"totals{pass_index}": store["totals"]
        for pass_index, store in enumerate(earlier_passes)
    }
    merged = text_exchange.from_step(
        _merge_totals, texts=last_pass["texts"], **partial_totals
    )

    schema = f"{texts.select('carried').schema.toDDL()}, n_tokens long, total double"
    doc_totals = gather(
        _build_document_totals,
        schema,
        documents=last_pass["documents"],
        rest=merged["totals"],
    )
    materialized = ScratchTable.of(doc_totals).rows
    for store in (*earlier_passes, last_pass, merged):
        store.free()
    return materialized


def _sum_range(
    weights: DataFrame,
    order: int,
    post: ShuffleExchange,
    shards: int,
    room: int,
    by_text: ShuffleExchange,
    texts: DataFrame,
    span: tuple[int, int],
    onward: Callable[[int, int, pa.Table], Iterator[Message]],
) -> MessageStore:
    """Sum each text's weights in hash range ``span`` and return what ``onward`` emits per block."""
    spark = texts.sparkSession
    weights = weights.where(col("gram").between(*span))
    is_frequent = col("uses") >= _frequency_cutoff(weights, room // 12)
    frequent_weights = (
        weights.where(is_frequent).select("gram", "weight").toArrow().sort_by("gram")
    )
    bloom = _build_bloom_filter(weights, min(weights.count() // 2, room // 8))
    broadcast_weights = spark.sparkContext.broadcast(
        [*(values.to_numpy() for values in frequent_weights.columns), bloom]
    )

    requests = post.from_blocks(
        texts, partial(_request_weights, order, span, shards, broadcast_weights)
    )
    broadcast_weights.destroy()
    rare_weights = weights.where(~is_frequent).select("gram", "weight")
    sharded_weights = post.in_passing(rare_weights, partial(_partition_weights, shards))
    responses = post.from_step(
        _serve_weight_lookups, grams=requests["grams"], held=sharded_weights
    )
    requests.free("grams")

    step = partial(_sum_block_weights, partial(onward, by_text.shards))
    pass_output = by_text.from_step(
        step, documents=requests["documents"], answers=responses["weights"]
    )
    requests.free()
    responses.free()
    return pass_output


def _frequency_cutoff(weights: DataFrame, room: int) -> float:
    """Return the lowest power-of-two frequency cutoff that selects at most ``room`` n-grams."""
    cutoff = math.inf
    histogram = weights.groupBy(length(F.bin("uses")) - 1).count().collect()
    for exponent, num_grams in sorted(histogram, reverse=True):
        room -= num_grams
        if room >= 0:
            cutoff = 2**exponent
    return cutoff


def _build_bloom_filter(weights: DataFrame, max_words: int) -> np.ndarray:
    num_words = 1 << max(max_words.bit_length() - 1, 0)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(gram, {offset}) & 63))"
        for offset in _FILTER_FIELDS
    )
    word_index = (
        shiftright("gram", _word_shift(num_words))
        .bitwiseAND(num_words - 1)
        .alias("word")
    )
    with releasing_shuffles(weights.sparkSession):
        nonzero_words = (
            weights.groupBy(word_index)
            .agg(bit_or(expr(mask_sql)).alias("bits"))
            .toArrow()
        )
    bloom = np.zeros(num_words, np.int64)
    bloom[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom


def _bloom_might_contain(grams: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    masks = reduce(
        np.bitwise_or,
        (np.int64(1) << (grams >> offset & 63) for offset in _FILTER_FIELDS),
    )
    return bloom[grams >> _word_shift(len(bloom)) & len(bloom) - 1] & masks == masks


def _word_shift(num_words: int) -> int:
    return _FILTER_WORD_END - (num_words - 1).bit_length()


def shard_of(grams: np.ndarray, shards: int) -> np.ndarray:
    """Range-partition hashes into equal-width shards, so sorted hashes have sorted shard ids."""
    return ((grams >> 32) + 2**31) * shards >> 32


def _lookup_weights(
    lookup_keys: np.ndarray, grams: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the weight for each lookup key, or NaN if it is not in the sorted ``grams``."""
    indices = grams.searchsorted(lookup_keys)
    in_bounds = np.flatnonzero(indices < len(grams))
    matched = in_bounds[grams[indices[in_bounds]] == lookup_keys[in_bounds]]
    result = np.full(len(lookup_keys), np.nan, weights.dtype)
    result[matched] = weights[indices[matched]]
    return result


def _candidate_ngrams(
    order: int, span: tuple[int, int], bloom: np.ndarray, texts: pa.Array, part: slice
) -> tuple[np.ndarray, ...]:
    """Return token counts, n-grams to look up and their text indices for ``texts[part]``."""
    tokens, lengths = padded_token_hashes(texts[part], order)
    positions = positions_within_runs(lengths)
    text_indices = (owners(lengths) + part.start).astype(np.int32)
    candidates = []
    for size in range(1, order + 1):
        grams = window_hashes(tokens, size).view(np.int64)
        # Include lower-order n-grams ending at the last start marker: the first word's contexts.
        is_scored = positions >= max(order - 2, size - 1)
        indices = np.flatnonzero(is_scored & (grams >= span[0]) & (grams <= span[1]))
        indices = indices.compress(_bloom_might_contain(grams[indices], bloom))
        candidates.append((grams[indices], text_indices[indices]))
    return lengths - order + 1, *map(np.concatenate, zip(*candidates))


def _request_weights(
    order: int,
    span: tuple[int, int],
    shards: int,
    shared: Broadcast,
    block: int,
    rows: pa.RecordBatch,
) -> Iterator[Message]:
    broadcast_weights = _BroadcastWeights(*shared.value)
    find_candidates = partial(
        _candidate_ngrams, order, span, broadcast_weights.bloom, rows["text"]
    )
    candidate_batches = map(
        find_candidates, slice_by_bytes(rows["text"], _CACHED_BYTES)
    )
    n_tokens, grams, text_indices = map(np.concatenate, zip(*candidate_batches))
    sort_order = grams.argsort()
    grams = grams[sort_order]
    text_indices = text_indices[sort_order]
    starts = run_starts(grams)
    unique_grams = grams[starts]
    frequencies = np.diff(starts, append=len(grams))

    local_weights = _lookup_weights(
        unique_grams, broadcast_weights.grams, broadcast_weights.weights
    )
    totals = np.bincount(
        text_indices, np.repeat(np.nan_to_num(local_weights), frequencies), len(rows)
    ).astype(float)
    is_missing = np.isnan(local_weights)
    unique_grams = unique_grams[is_missing]
    text_indices = text_indices[np.repeat(is_missing, frequencies)]
    frequencies = frequencies[is_missing]
    doc_arrays = [serialize_table(rows.drop_columns("text")), n_tokens, totals]
    yield Message("documents", block, [*doc_arrays, text_indices, frequencies])
    yield Message("grams", shard_of(unique_grams, shards), [unique_grams])


def _partition_weights(shards: int, _: int, rows: pa.RecordBatch) -> Iterator[Message]:
    grams, weights = (values.to_numpy() for values in rows.sort_by("gram").columns)
    yield Message("weights", shard_of(grams, shards), [grams, weights])


def _serve_weight_lookups(
    _: int, grams: MessageBatch | None = None, held: MessageBatch | None = None
) -> Iterator[Message]:
    if grams:
        shard_grams, weights = (
            held.arrays if held else (np.empty(0, np.int64), np.empty(0, np.float32))
        )
        sort_order = shard_grams.argsort()
        requested_weights = _lookup_weights(
            *grams.arrays, shard_grams[sort_order], weights[sort_order]
        )
        yield Message("weights", grams.senders, [np.nan_to_num(requested_weights)])


def _sum_block_weights(
    onward: Callable[[int, pa.Table], Iterator[Message]],
    block: int,
    documents: MessageBatch,
    answers: MessageBatch | None = None,
) -> Iterator[Message]:
    serialized_rows, n_tokens, totals, text_indices, frequencies = documents.arrays
    if answers:
        totals += np.bincount(
            text_indices, np.repeat(answers.arrays[0], frequencies), len(totals)
        )
    rows = (
        deserialize_table(serialized_rows)
        .append_column("n_tokens", [n_tokens])
        .append_column("total", [totals])
    )
    return onward(block, rows)


def _emit_totals(shards: int, _: int, rows: pa.Table) -> Iterator[Message]:
    keys, first_indices = np.unique(rows["text_key"].to_numpy(), return_index=True)
    yield Message(
        "totals",
        shard_of(keys, shards),
        [keys, rows["total"].to_numpy()[first_indices]],
    )


def _request_totals(shards: int, block: int, rows: pa.Table) -> Iterator[Message]:
    keys, inverse = np.unique(rows["text_key"].to_numpy(), return_inverse=True)
    [passthrough_batch] = rows.select(["carried", "n_tokens"]).to_batches()
    yield Message(
        "documents",
        block,
        [serialize_table(passthrough_batch), rows["total"].to_numpy(), inverse],
    )
    yield Message("texts", shard_of(keys, shards), [keys])


def _merge_totals(
    _: int, texts: MessageBatch, **passes: MessageBatch
) -> Iterator[Message]:
    """Emit each requested text's total across ``passes``, counting duplicates once per pass."""
    sums = np.zeros(len(texts.senders))
    for keys, totals in (batch.arrays for batch in passes.values()):
        sort_order = keys.argsort()
        sums += _lookup_weights(*texts.arrays, keys[sort_order], totals[sort_order])
    yield Message("totals", texts.senders, [sums])


def _build_document_totals(
    _: int, documents: MessageBatch, rest: MessageBatch
) -> pa.Table:
    serialized_rows, totals, inverse = documents.arrays
    return deserialize_table(serialized_rows).append_column(
        "total", [totals + rest.arrays[0][inverse]]
    )
