"""Shingle sets and the prefix-filter index used to find candidate pairs of similar sets.

Given a global shingle order, a set's prefix is its first ``size - ceil(t * size) + 1`` shingles.
Two sets with Jaccard similarity of at least t must have overlapping prefixes. Ordering by corpus
frequency puts boilerplate last, so most documents have a prefix made up only of shingles that
appear in no other document. Those documents are never compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from featureworks.llm.corpus import row_key, valid_utf8_text
from featureworks.llm.parcels import (
    MessageBatch,
    Message,
    ShuffleExchange,
    gather,
    serialize_table,
    deserialize_table,
)
from featureworks.llm.ranks import DenseRanks, sort_order
from featureworks.llm.words import (
    pad_sequences,
    splitmix64_mix,
    split_words,
    window_hashes,
)
from featureworks.runtime.arrays import (
    lengths_to_offsets,
    owners,
    positions_within_runs,
    run_starts,
    run_sums,
    to_binary,
)
from featureworks.runtime.scratch import ScratchTable

# Number of groups that shingles are hashed into, which is also the length of a count vector.
GROUPS = 64

_MEMBERS_SCHEMA = (
    "doc_id long, row_key long, set_id long, n_shingles long, counts binary"
)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated 64-bit hashes of each text's distinct shingles, and the set sizes.

    A shingle is ``width`` consecutive ASCII-lowercased words, or all words of a shorter text.
    """
    words = split_words(pc.ascii_lower(texts))
    padded_lengths = words.lengths + width - 1
    windows = window_hashes(
        pad_sequences(words.hashes(), words.lengths, [0] * (width - 1), []), width
    )
    word_positions = positions_within_runs(padded_lengths) - width + 2
    hashes = splitmix64_mix(
        windows[
            word_positions
            >= np.repeat(np.clip(words.lengths, 1, width), padded_lengths)
        ]
    )
    sizes = np.maximum(words.lengths - width + 1, words.lengths > 0)
    for start, end in pairwise(lengths_to_offsets(sizes).tolist()):
        hashes[start:end].sort()
    is_first = (hashes != np.roll(hashes, 1)) | (positions_within_runs(sizes) == 0)
    return hashes[is_first], run_sums(is_first, sizes)


def index_shingles(
    docs: DataFrame, width: int, percent: int, block_bytes: int
) -> tuple[DataFrame, ScratchTable]:
    """Shingle all documents once and return two materialized tables.

    The first has one row per document: ``doc_id``, ``row_key``, ``set_id`` (a hash of its shingle
    set), ``n_shingles`` and ``counts`` (its count vector as 32-bit integers). The second lists each
    ``cell`` in the prefix of each ``set_id``, excluding cells that occur only once in the corpus.

    A cell is the leading bits of a shingle's hash, with enough bits that most shingles do not
    collide. A collision only costs an extra comparison.
    """
    exchange = ShuffleExchange.sized_for(docs, block_bytes)
    cell_bits = min((exchange.shards * block_bytes).bit_length() + 4, 63)
    texts_df = docs.select(col("doc_id").cast("long"), row_key(), valid_utf8_text())
    emitted = exchange.from_blocks(
        texts_df, partial(_emit_cells, width, cell_bits, exchange.shards)
    )
    cell_counts = exchange.from_step(_count_cells, cells=emitted["cells"])
    emitted.free("cells")
    members = ScratchTable.of(
        gather(_deserialize_members, _MEMBERS_SCHEMA, members=emitted["members"])
    )
    prefix_inputs = {
        "postings": emitted["postings"],
        "frequencies": cell_counts["frequencies"],
    }
    prefixes_df = gather(
        partial(_build_prefixes, percent), "set_id long, cell long", **prefix_inputs
    )
    prefixes = ScratchTable.of(prefixes_df)
    emitted.free()
    cell_counts.free()
    return members.rows, prefixes


def _emit_cells(
    width: int, cell_bits: int, shards: int, block: int, rows: pa.RecordBatch
) -> Iterator[Message]:
    hashes, sizes = shingle_sets(rows["text"], width)
    set_ids = run_sums(hashes, sizes).view(np.int64)
    row_indices = owners(sizes)
    groups = row_indices * GROUPS + (hashes % GROUPS).view(np.int64)
    counts = np.bincount(groups, minlength=len(sizes) * GROUPS).astype(np.int32)
    members = {
        **{name: rows[name] for name in ("doc_id", "row_key")},
        "set_id": set_ids,
        "n_shingles": sizes,
        "counts": to_binary(counts, np.full(len(sizes), 4 * GROUPS)),
    }
    yield Message("members", block, [serialize_table(pa.record_batch(members))])

    in_first_copy = np.isin(
        row_indices, np.unique(set_ids, return_index=True)[1], kind="table"
    )
    cells = (hashes[in_first_copy] >> 64 - cell_bits).view(np.int64)
    order = sort_order(cells)
    cells = cells[order]
    row_indices = row_indices[in_first_copy][order].astype(np.int32)
    starts = run_starts(cells)
    cells, local_counts = cells[starts], np.diff(starts, append=len(cells)).astype(
        np.int32
    )
    if len(cells):
        yield Message("postings", block, [row_indices, local_counts, set_ids, sizes])
        yield Message(
            "cells", cells // ((2**cell_bits - 1) // shards), [cells, local_counts]
        )


def _count_cells(_: int, cells: MessageBatch) -> Iterator[Message]:
    cell_ids, local_counts = cells.arrays
    ranks = DenseRanks.of(cell_ids).places
    frequencies = np.bincount(ranks, local_counts).astype(np.int64)[ranks]
    yield Message(
        "frequencies",
        cells.senders,
        [frequencies, np.where(frequencies > 1, cell_ids, 0)],
    )


def _deserialize_members(_: int, members: MessageBatch) -> pa.Table:
    return deserialize_table(*members.arrays)


def _build_prefixes(
    percent: int, _: int, postings: MessageBatch, frequencies: MessageBatch
) -> pa.Table:
    row_indices, local_counts, set_ids, sizes = postings.arrays
    frequency, cells = (
        np.repeat(values, local_counts) for values in frequencies.arrays
    )
    row_indices, frequency, cells = (
        values[frequency > 1] for values in (row_indices, frequency, cells)
    )
    # Cells arrive in ascending order and the sort is stable, so ties are broken by cell.
    order = np.lexsort([frequency, row_indices])
    row_indices, cells = row_indices[order], cells[order]
    shared_counts = np.bincount(row_indices, minlength=len(sizes))
    suffix_lengths = shared_counts[row_indices] - positions_within_runs(shared_counts)
    in_prefix = 100 * suffix_lengths >= percent * sizes[row_indices]
    return pa.table(
        {"set_id": set_ids[row_indices[in_prefix]], "cell": cells[in_prefix]}
    )
