"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each value is split into bit chunks, least significant first, and level k stores the k-th chunk of
every value that needs one. A continuation bitmap flags the values that have more chunks. A value's
rank in that bitmap, computed with a rank directory, is its index in the next level. Small values
take few bits, and the encoding supports random access.

A serialized level contains its chunk width and value count as little-endian 64-bit integers,
followed by its chunks, bitmap and directory. Bits are packed least significant first, and all three
arrays are padded to whole blocks of 512 values, with at least one spare slot.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from featureworks.runtime.arrays import lengths_to_offsets

DEFAULT_WIDTHS = (8, 4, 4, 8, 8)

# Values per block. The rank directory stores one cumulative count for each block.
_BLOCK = 512
_BLOCK_WORDS = _BLOCK // 64


class Level(NamedTuple):
    """The packed chunks, continuation bitmap and rank directory of one level."""

    width: int
    size: int
    chunks: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    @classmethod
    def of(cls, chunks: np.ndarray, has_next: np.ndarray, width: int) -> Level:
        """Bit-pack ``width``-bit chunks, given one per byte, and their continuation flags."""
        padding = (0, _BLOCK - len(chunks) % _BLOCK)
        lanes = np.pad(chunks, padding).reshape(-1, 8 // width).T
        packed = sum(
            lane << lane_index * width for lane_index, lane in enumerate(lanes)
        )
        bitmap = np.packbits(np.pad(has_next, padding), bitorder="little")
        popcounts = (
            np.bitwise_count(bitmap.view("<u8")).reshape(-1, _BLOCK_WORDS).sum(axis=1)
        )
        return cls(
            width,
            len(chunks),
            packed,
            bitmap,
            lengths_to_offsets(popcounts)[:-1].astype("<i8"),
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the continuation bits set before each position."""
        block, bit_offsets = np.divmod(positions, _BLOCK)
        words = self.bitmap.view("<u8").reshape(-1, _BLOCK_WORDS)[block]
        prefix_bits = np.clip(
            bit_offsets[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64
        )
        popcounts = np.bitwise_count(words << (64 - prefix_bits).astype(np.uint64))
        return self.directory[block] + popcounts.sum(axis=1, dtype=np.int64)


class DirectCodes(NamedTuple):
    """A compressed sequence of unsigned 32-bit integers with random access."""

    levels: list[Level]

    @classmethod
    def encode(
        cls, values: np.ndarray, widths: Sequence[int] = DEFAULT_WIDTHS
    ) -> DirectCodes:
        """Encode ``values`` with the given bit widths, using only as many levels as needed."""
        if any(width not in (1, 2, 4, 8) for width in widths):
            raise ValueError("a chunk is 1, 2, 4 or 8 bits wide")
        levels = []
        remaining = values.astype(np.uint32, copy=False)
        for width in widths:
            has_next = remaining >= 1 << width
            levels.append(
                Level.of(remaining.astype(np.uint8) & (1 << width) - 1, has_next, width)
            )
            remaining = remaining.compress(has_next) >> width
            if not len(remaining):
                return cls(levels)
        raise ValueError(f"a number needs more than {sum(widths)} bits")

    @classmethod
    def view(cls, buffer: np.ndarray) -> DirectCodes:
        """Create a zero-copy view of the bytes from :meth:`parts`, reading only level headers."""
        levels = []
        while len(buffer):
            width, size = buffer[:16].view("<i8").tolist()
            num_blocks = size // _BLOCK + 1
            ends = np.cumsum(
                [
                    16,
                    num_blocks * _BLOCK * width // 8,
                    num_blocks * _BLOCK // 8,
                    num_blocks * 8,
                ]
            )
            _, chunks, bitmap, directory, buffer = np.split(buffer, ends)
            levels.append(Level(width, size, chunks, bitmap, directory.view("<i8")))
        return cls(levels)

    def parts(self) -> Iterator[np.ndarray]:
        """Yield the arrays whose concatenated bytes make up the serialized form."""
        for width, size, *arrays in self.levels:
            yield from (np.array([width, size], "<i8"), *arrays)

    def take(self, positions: np.ndarray) -> np.ndarray:
        """Decode the values at ``positions``, using one rank query per value and level."""
        values = np.zeros(len(positions), np.uint32)
        active_indices = np.arange(len(positions))
        shift = 0
        for level in self.levels:
            values[active_indices] |= (
                _unpack_at(level.chunks, level.width, positions).astype(np.uint32)
                << shift
            )
            has_next = _unpack_at(level.bitmap, 1, positions) == 1
            active_indices = active_indices[has_next]
            positions = level.rank(positions[has_next])
            shift += level.width
        return values

    def span(self, start: int, stop: int) -> np.ndarray:
        """Decode the index range ``[start, stop)``, using two rank queries per level."""
        level, *next_levels = self.levels
        values = _unpack_range(level.chunks, level.width, start, stop).astype(np.uint32)
        if next_levels:
            high_bits = DirectCodes(next_levels).span(
                *level.rank(np.array([start, stop]))
            )
            has_next = _unpack_range(level.bitmap, 1, start, stop).view(bool)
            values[np.flatnonzero(has_next)] |= high_bits << level.width
        return values


def _unpack_at(packed: np.ndarray, width: int, positions: np.ndarray) -> np.ndarray:
    byte, bit = np.divmod(positions * width, 8)
    return packed[byte] >> bit & (1 << width) - 1


def _unpack_range(packed: np.ndarray, width: int, start: int, stop: int) -> np.ndarray:
    per_byte = 8 // width
    packed_slice = packed[start // per_byte : stop // per_byte + 1]
    lanes = [packed_slice >> bit & (1 << width) - 1 for bit in range(0, 8, width)]
    return np.column_stack(lanes).ravel()[start % per_byte :][: stop - start]
