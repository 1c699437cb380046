"""Compact binary serialization of numeric arrays.

Bytes of the same significance tend to be similar, so each byte plane is compressed separately and
all-zero planes are omitted. A header stores the length, a bitmap of the planes and the dtype.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import zstandard


class ArrayPacker:
    """Serializes and deserializes one-dimensional arrays. Not thread-safe."""

    def __init__(self) -> None:
        self._compressor = zstandard.ZstdCompressor(level=1)
        self._decompressor = zstandard.ZstdDecompressor()

    def pack(self, values: np.ndarray) -> bytes:
        """Serialize an array to compressed bytes."""
        unsigned = np.ascontiguousarray(values).view(f"u{values.itemsize}")
        nonzero = np.bitwise_or.reduce(unsigned, keepdims=True).view(np.uint8) > 0
        planes = unsigned.view(np.uint8).reshape(-1, values.itemsize).T
        stream = self._compressor.compressobj(len(values) * int(nonzero.sum()))
        parts = [
            len(values).to_bytes(4),
            np.packbits(nonzero).tobytes(),
            values.dtype.str.encode(),
        ]
        for plane in compress(planes, nonzero):
            parts += stream.compress(plane.copy()), stream.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
        return b"".join([*parts, stream.flush()])

    def unpack(self, payload: bytes) -> np.ndarray:
        """Deserialize an array written by :meth:`pack`."""
        count = int.from_bytes(payload[:4])
        dtype = np.dtype(payload[5:8].decode())
        plane_indices = [index for index in range(8) if payload[4] & 128 >> index]
        planes = np.frombuffer(self._decompressor.decompress(payload[8:]), np.uint8)
        values = np.zeros((count, dtype.itemsize), np.uint8)
        for index, plane in zip(
            plane_indices, planes.reshape(len(plane_indices), count)
        ):
            values[:, index] = plane
        return values.view(dtype).ravel()
