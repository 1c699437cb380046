"""Byte-level BPE encoding and decoding by a file of ranks.

Encoding repeatedly merges the neighbouring tokens whose joined bytes have the lowest rank, the
leftmost first. A segment tree over the byte positions of a piece holds ``rank * width + position``
for the pair that starts at each live position, so its root names the next merge. A merge changes
three leaves, and a piece of n bytes takes O(n log n) however long it is.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex, pre_tokenizers

from featureworks.llm.corpus import apply_text_udf, to_struct_array, with_struct_fields
from featureworks.llm.tokenization import token_ids_column, build_cached_encoder
from featureworks.runtime.arrays import (
    split_batches_by_elements,
    list_lengths,
    lengths_to_offsets,
    positions_within_runs,
    run_sums,
    to_lists,
)

# The pieces of a text that are encoded separately, as the rank files expect them.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_TOKEN = -1
_NO_MERGE = 2**31 - 1

# With fewer pieces to merge in, array operations cost more than they save.
_LOCKSTEP_MERGE_THRESHOLD = 24


class BytePairCodec:
    """The tokenizer of a file whose lines hold a token's bytes in Base64 and its rank, its id."""

    def __init__(self, path: Path):
        self._definition = Path(path).read_bytes()
        ranks = _parse_ranks(self._definition)
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(f"{path} lacks a token for some single byte")
        by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(map(by_rank.get, range(max(by_rank) + 2)), pa.binary())

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add ``ids``, the tokens of the whole text. A null or empty text has none."""
        encode = build_cached_encoder(docs.sparkSession, self._definition, PairMerger)
        return docs.withColumn("ids", token_ids_column(encode))

    def decode(self, ids: Column | str) -> Column:
        """The bytes that a list of ids spells. Null if the list or an id is null or unknown."""
        tokens = self._tokens

        def spell(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tables = (pa.record_batch({"ids": lists}) for lists in batches)
            yield from (
                _decode_token_ids(tokens, part[0])
                for part in split_batches_by_elements(tables, "ids", 1 << 20)
            )

        return arrow_udf(spell, "binary")(ids)

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Add ``ids`` and the bytes ``decoded`` from them, in one Python worker instead of two."""
        encode = build_cached_encoder(docs.sparkSession, self._definition, PairMerger)
        tokens = self._tokens

        def both_ways(texts: pa.Array) -> pa.StructArray:
            ids = encode(texts)
            return to_struct_array(
                {"ids": ids, "decoded": _decode_token_ids(tokens, ids)}
            )

        return with_struct_fields(
            docs, apply_text_udf(both_ways, "ids array<int>, decoded binary")
        )


class PairMerger:
    """Encodes strings inside a task."""

    def __init__(self, definition: bytes):
        self._ranks = ranks = _parse_ranks(definition)
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._merges = _MergeTable(ranks)

    def __call__(self, strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all strings, end to end, and how many each string has."""
        pieces = [
            piece.encode()
            for piece in _pre_tokenize([text.decode() for text in strings])
        ]
        sizes = np.fromiter(map(len, pieces), np.int64)
        starts = lengths_to_offsets(sizes)[:-1]
        single_bytes = self._byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]

        # Each token ends up at the position of its first byte. A known piece is one token as it is.
        tokens = np.full(len(single_bytes), _NO_TOKEN, np.int32)
        tokens[starts] = [self._ranks.get(piece, _NO_TOKEN) for piece in pieces]
        widths = np.where(tokens[starts] == _NO_TOKEN, 2 ** np.frexp(sizes + 1)[1], 0)
        for width in set(widths.tolist()) - {0}:
            alike = widths == width
            places = np.repeat(starts[alike], sizes[alike]) + positions_within_runs(
                sizes[alike]
            )
            # One row per piece, with an empty position at both ends.
            inside = (np.arange(width) >= 1) & (np.arange(width) <= sizes[alike, None])
            rows = np.full(inside.shape, _NO_TOKEN)
            rows[inside] = single_bytes[places]
            _PairSegmentTrees(rows, self._merges).merge()
            tokens[places] = rows[inside]
        live = tokens != _NO_TOKEN
        return tokens[live], run_sums(live, np.fromiter(map(len, strings), np.int64))


class _MergeTable:
    """The rank of every pair of tokens that joins to a token. A pair is ``left << 32 | right``."""

    def __init__(self, ranks: dict[bytes, int]):
        self.by_pair = {
            ranks[token[:cut]] << 32 | ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        in_order = [*sorted(self.by_pair.items()), (2**63 - 1, _NO_MERGE)]
        self._pairs, self._ranks = np.array(in_order).T.copy()

    def of(self, pairs: np.ndarray) -> np.ndarray:
        """The ranks of many pairs."""
        found = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[found] == pairs, self._ranks[found], _NO_MERGE)


class _PairSegmentTrees:
    """A segment tree and a list of live positions for each row of ids, which it merges in place."""

    def __init__(self, rows: np.ndarray, merges: _MergeTable):
        count, width = rows.shape
        everywhere = np.arange(rows.size)
        self._merges = merges
        self._width = width
        self._ids = rows.reshape(-1)
        self._before = everywhere - 1
        self._after = (everywhere + 1) % rows.size
        self._trees = np.zeros((count, 2 * width), np.int64)
        self._trees[:, width:] = self._leaves(everywhere).reshape(rows.shape)
        for level in (width >> depth for depth in range(1, width.bit_length())):
            children = self._trees[:, 2 * level : 4 * level]
            self._trees[:, level : 2 * level] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )

    def merge(self) -> None:
        """Merge in all rows at once while many have work left, and finish the rest one by one."""
        busy = np.arange(len(self._trees))
        done = _NO_MERGE * self._width
        while (
            len(busy := busy[self._trees[busy, 1] < done]) >= _LOCKSTEP_MERGE_THRESHOLD
        ):
            self._merge_once_in_each(busy)
        for row in busy.tolist():
            self._finish(row)

    def _leaves(self, at: np.ndarray) -> np.ndarray:
        ranks = self._merges.of(self._ids[at] << 32 | self._ids[self._after[at]])
        return ranks * self._width + at % self._width

    def _merge_once_in_each(self, rows: np.ndarray) -> None:
        ids = self._ids
        before = self._before
        after = self._after
        width = self._width
        rank, position = np.divmod(self._trees[rows, 1], width)
        at = rows * width + position
        gone = after[at]
        ids[at], ids[gone] = rank, _NO_TOKEN
        after[at], before[after[gone]] = after[gone], at

        changed = np.stack([before[at], at, gone])
        nodes = self._trees.reshape(-1)
        tree = rows * 2 * width
        node = width + changed % width
        nodes[tree + node] = self._leaves(changed)
        for _ in range(1, width.bit_length()):
            node >>= 1
            left = tree + 2 * node
            nodes[tree + node] = np.minimum(nodes[left], nodes[left + 1])

    def _finish(self, row: int) -> None:
        arrays = (self._ids, self._before, self._after, self._trees[row])
        ids, before, after, tree = map(memoryview, arrays)
        width = self._width
        rank_of = self._merges.by_pair.get
        while tree[1] < _NO_MERGE * width:
            rank, position = divmod(tree[1], width)
            at = row * width + position
            gone = after[at]
            ids[at], ids[gone] = rank, _NO_TOKEN
            after[at], before[after[gone]] = after[gone], at

            for changed in (before[at], at, gone):
                node = width + changed % width
                pair = ids[changed] << 32 | ids[after[changed]]
                least = rank_of(pair, _NO_MERGE) * width + changed % width
                while node and tree[node] != least:
                    tree[node] = least
                    node, least = node >> 1, min(least, tree[node ^ 1])


def _pre_tokenize(texts: list[str]) -> Iterator[str]:
    """The matches of the split pattern in all texts, by the tokenizer libraries' Unicode tables.

    The ``regex`` module is faster, but may follow another version of Unicode. It is used when both
    agree on which of the characters at hand are letters and numbers.
    """
    characters = "".join(set("".join(texts)))
    kinds = (r"\p{L}+", r"\p{N}+")
    agree = all(
        regex.findall(kind, characters) == _build_matcher(kind)(characters)
        for kind in kinds
    )
    split = (
        regex.compile(SPLIT_PATTERN).findall if agree else _build_matcher(SPLIT_PATTERN)
    )
    return chain.from_iterable(map(split, texts))


def _build_matcher(pattern: str) -> Callable[[str], list[str]]:
    matches = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
    return lambda text: [match for match, _ in matches.pre_tokenize_str(text)]


def _decode_token_ids(tokens: pa.Array, lists: pa.ListArray) -> pa.Array:
    """The last of ``tokens`` is null, and stands for every unknown id."""
    unknown = len(tokens) - 1
    ids = lists.flatten().fill_null(unknown).to_numpy()
    spellings = tokens.take(np.where((ids < 0) | (ids > unknown), unknown, ids))
    joined = pc.binary_join(to_lists(spellings, list_lengths(lists)), b"")
    return pc.if_else(lists.is_valid(), joined, None)


def _parse_ranks(definition: bytes) -> dict[bytes, int]:
    lines = filter(None, map(bytes.split, definition.splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}
