"""The frames of a TFRecord file, handled a block at a time inside tasks.

A frame is 8 bytes of payload length, their checksum, the payload and its checksum, all
little-endian. A checksum is a masked CRC-32C of 4 bytes.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from featureworks.runtime.arrays import (
    flatten_binary,
    lengths_to_offsets,
    positions_within_runs,
    to_binary,
)

# The reflected CRC-32C polynomial, and the rotation and offset of the format's checksum mask.
CRC_POLYNOMIAL = 0x82F63B78
MASK_ROTATION = 15
MASK_OFFSET = 0xA282EAD8

HEADER_BYTES = 12
FRAMING_BYTES = 16
OK = "ok"
TRUNCATED = "truncated"
BAD_LENGTH = "bad_length"
BAD_PAYLOAD = "bad_payload"

BLOCK_BYTES = 2 << 20

_STRIDE = 32
_CACHED_STRIDES = 512


class Spans(NamedTuple):
    """Byte ranges of one buffer."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def joined(cls, parts: Sequence[Spans]) -> Spans:
        """The ranges of several buffers as ranges of one."""
        shifts = lengths_to_offsets(np.array([len(part.data) for part in parts]))
        moved = [
            (data, starts + by, ends + by)
            for (data, starts, ends), by in zip(parts, shifts)
        ]
        return cls(*map(np.concatenate, zip(*moved)))


def _advance_crc_by_zeros(states: np.ndarray, count: int) -> np.ndarray:
    """CRC states after ``count`` further bytes of zeros."""
    for _ in range(8 * count):
        states = (states >> 1) ^ (states & 1) * np.uint32(CRC_POLYNOMIAL)
    return states


_BYTES = np.arange(256, dtype=np.uint32)

# What each byte at each place in a stride adds to the stride's CRC.
_PLACE_TABLE = np.concatenate(
    [_advance_crc_by_zeros(_BYTES, _STRIDE - at) for at in range(_STRIDE)]
)

# What the initial state adds to a first stride of each length.
_START_TABLE = np.concatenate(
    [_advance_crc_by_zeros(~_BYTES[:1], length) for length in range(_STRIDE)]
)

# What one stride of zeros does to a state, for each value of each of its four bytes.
_STRIDE_TABLE = np.stack(
    [_advance_crc_by_zeros(_BYTES << shift, _STRIDE) for shift in (0, 8, 16, 24)]
)


def _advance_crc(table: np.ndarray, states: np.ndarray) -> np.ndarray:
    low = table[0].take(states & 0xFF) ^ table[1].take((states >> 8) & 0xFF)
    return low ^ table[2].take((states >> 16) & 0xFF) ^ table[3].take(states >> 24)


def compute_checksums(spans: Spans) -> np.ndarray:
    """The masked CRC-32C of every span.

    A CRC is linear. So spans are cut from their end into short strides, all strides are summed from
    a table, and each is then moved to its place. Many short spans are as fast as a long one.
    """
    data, starts, ends = spans
    full, rest = np.divmod(ends - starts, _STRIDE)
    behind = positions_within_runs(full + 1)
    bounds = lengths_to_offsets(full + 1)
    windows = sliding_window_view(
        np.concatenate([np.zeros(_STRIDE, np.uint8), data]), _STRIDE
    )
    strides = windows[np.repeat(ends, full + 1) - behind * _STRIDE]
    places = np.arange(_STRIDE)
    strides[bounds[1:] - 1] *= places >= _STRIDE - rest[:, None]

    states = np.empty(len(strides), np.uint32)
    for at in range(0, len(strides), _CACHED_STRIDES):
        part = slice(at, at + _CACHED_STRIDES)
        entries = np.add(strides[part].T, places[:, None] * 256, order="C")
        states[part] = np.bitwise_xor.reduce(_PLACE_TABLE.take(entries, mode="wrap"))
    states[bounds[1:] - 1] ^= _START_TABLE[rest]

    table = _STRIDE_TABLE
    while behind.any():
        states = np.where(behind & 1, _advance_crc(table, states), states)
        table = _advance_crc(table, table)
        behind = behind >> 1
    crc = ~np.bitwise_xor.reduceat(states, bounds[:-1])
    return ((crc >> MASK_ROTATION) | (crc << (32 - MASK_ROTATION))) + np.uint32(
        MASK_OFFSET
    )


def encode_frames(payloads: pa.Array) -> np.ndarray:
    """The bytes of one frame per payload."""
    data, lengths = flatten_binary(payloads)
    bounds = lengths_to_offsets(lengths)
    count = len(lengths)
    heads = lengths.astype("<u8").view(np.uint8)
    head_starts = np.arange(count) * 8
    parts = (
        to_binary(heads, np.full(count, 8)),
        _checksum_column(Spans(heads, head_starts, head_starts + 8)),
        payloads,
        _checksum_column(Spans(data, bounds[:-1], bounds[1:])),
    )
    return flatten_binary(pc.binary_join_element_wise(*parts, b""))[0]


def _checksum_column(spans: Spans) -> pa.BinaryArray:
    return to_binary(
        compute_checksums(spans).astype("<u4"), np.full(len(spans.starts), 4)
    )


def _has_valid_checksum(spans: Spans) -> np.ndarray:
    """Whether each span is followed by its checksum."""
    stored = spans.data[spans.ends[:, None] + np.arange(4)].view("<u4").ravel()
    return compute_checksums(spans) == stored


class FrameReader:
    """Reads the frames that begin from ``start`` up to ``stop``, until the first fault.

    Iterating gives the payloads, a block at a time. Afterwards ``status`` names the fault,
    ``records`` counts the good frames and ``offset`` is where they end.
    """

    def __init__(self, file: pa.NativeFile, start: int, stop: int):
        self._file = file
        self._stop = stop
        self.offset = start
        self.records = 0
        self.status = OK

    def __iter__(self) -> Iterator[Spans]:
        while self.status == OK and self.offset < self._stop:
            needed = self._next_frame_bytes()
            if self.status == OK:
                wanted = max(needed, min(BLOCK_BYTES, self._stop - self.offset))
                yield self._take(self._file.read_at(wanted, self.offset))

    def finish(self) -> FrameReader:
        """Walk to the end without using the payloads."""
        for _ in self:
            pass
        return self

    def _next_frame_bytes(self) -> int:
        """The size of the next frame. One beyond the block or the file is checked before use."""
        header = np.frombuffer(self._file.read_at(HEADER_BYTES, self.offset), np.uint8)
        needed = int.from_bytes(header[:8].tobytes(), "little") + FRAMING_BYTES
        remaining = self._file.size() - self.offset
        if needed <= min(BLOCK_BYTES, remaining):
            return needed
        if (
            len(header) == HEADER_BYTES
            and not _has_valid_header(header, np.array([0]))[0]
        ):
            self.status = BAD_LENGTH
        elif needed > remaining:
            self.status = TRUNCATED
        return needed

    def _take(self, block: bytes) -> Spans:
        """The payloads of the block's leading good frames."""
        bounds, last = [0], len(block) - FRAMING_BYTES
        length_at = struct.Struct("<Q").unpack_from
        while (
            bounds[-1] <= last
            and (end := bounds[-1] + length_at(block, bounds[-1])[0]) <= last
        ):
            bounds.append(end + FRAMING_BYTES)

        data = np.frombuffer(block, np.uint8)
        edges = np.array(bounds)
        starts = edges[:-1] + HEADER_BYTES
        ends = edges[1:] - 4
        good_header = _has_valid_header(data, edges[:-1])
        good = good_header & _has_valid_checksum(Spans(data, starts, ends))
        count = len(good) if good.all() else int(good.argmin())
        if count < len(good):
            self.status = BAD_PAYLOAD if good_header[count] else BAD_LENGTH
        self.records += count
        self.offset += bounds[count]
        return Spans(data, starts[:count], ends[:count])


def _has_valid_header(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return _has_valid_checksum(Spans(data, starts, starts + 8))


def find_frame(file: pa.NativeFile, start: int, stop: int) -> int | None:
    """The first offset from ``start`` up to ``stop`` that holds a valid frame header."""
    step = 1 << 16
    for offset in range(start, stop, step):
        block = file.read_at(min(step, stop - offset) + HEADER_BYTES - 1, offset)
        candidates = np.arange(max(0, len(block) - HEADER_BYTES + 1))
        found = np.flatnonzero(
            _has_valid_header(np.frombuffer(block, np.uint8), candidates)
        )
        if len(found):
            return offset + int(found[0])
    return None
