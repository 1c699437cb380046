"""Pure-Python reference implementation of the TFRecord format, used to verify the vectorized code."""

from __future__ import annotations

import struct
from collections.abc import Iterator


def crc32c(data: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


def masked_checksum(data: bytes) -> bytes:
    crc = crc32c(data)
    return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32)


def framed(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return length + masked_checksum(length) + payload + masked_checksum(payload)


def read_frames(content: bytes) -> tuple[list[bytes], str]:
    """Return the payloads up to the first corrupt record, and the file's status."""
    payloads, offset = [], 0
    while offset < len(content):
        if len(content) - offset < 12:
            return payloads, "truncated"
        if (
            masked_checksum(content[offset : offset + 8])
            != content[offset + 8 : offset + 12]
        ):
            return payloads, "bad_length"
        end = offset + 12 + struct.unpack_from("<Q", content, offset)[0]
        if end + 4 > len(content):
            return payloads, "truncated"
        if masked_checksum(content[offset + 12 : end]) != content[end : end + 4]:
            return payloads, "bad_payload"
        payloads.append(content[offset + 12 : end])
        offset = end + 4
    return payloads, "ok"


def encode_varint(value: int) -> bytes:
    high_bits, low_bits = divmod(value % 2**64, 128)
    return (
        bytes([low_bits | 128]) + encode_varint(high_bits)
        if high_bits
        else bytes([low_bits])
    )


def encode_length_delimited(field_number: int, body: bytes) -> bytes:
    return encode_varint(field_number << 3 | 2) + encode_varint(len(body)) + body


def encode(features: dict, packed: bool = True) -> bytes:
    """Serialize a dict of scalars or non-empty lists as a ``tf.train.Example``, omitting ``None``."""
    entries = b""
    for name, raw_value in features.items():
        if raw_value is None:
            continue
        values = raw_value if isinstance(raw_value, list) else [raw_value]
        if isinstance(values[0], str):
            feature = encode_length_delimited(
                1,
                b"".join(
                    encode_length_delimited(1, value.encode()) for value in values
                ),
            )
        else:
            is_float = isinstance(values[0], float)
            items = [
                struct.pack("<f", value) if is_float else encode_varint(value)
                for value in values
            ]
            tag = b"\x0d" if is_float else b"\x08"
            body = (
                encode_length_delimited(1, b"".join(items))
                if packed
                else tag + tag.join(items)
            )
            feature = encode_length_delimited(2 if is_float else 3, body)
        entries += encode_length_delimited(
            1,
            encode_length_delimited(1, name.encode())
            + encode_length_delimited(2, feature),
        )
    return encode_length_delimited(1, entries)


def decode(payload: bytes) -> dict[str, list]:
    """Parse the features of a ``tf.train.Example``. Numeric lists must use packed encoding."""
    features = {}
    for _, entry in _fields(dict(_fields(payload)).get(1, b"")):
        entry_fields = dict(_fields(entry))
        [(kind, body)] = _fields(entry_fields[2])
        chunks = [chunk for _, chunk in _fields(body)]
        if kind == 1:
            values = [chunk.decode() for chunk in chunks]
        elif kind == 2:
            values = [value for (value,) in struct.iter_unpack("<f", b"".join(chunks))]
        else:
            values, remaining = [], b"".join(chunks)
            while remaining:
                value, remaining = _read_varint(remaining)
                values.append(value - 2**64 if value >= 2**63 else value)
        features[entry_fields[1].decode()] = values
    return features


def _read_varint(data: bytes) -> tuple[int, bytes]:
    size = next(i for i, byte in enumerate(data) if byte < 128) + 1
    return sum((byte & 127) << 7 * i for i, byte in enumerate(data[:size])), data[size:]


def _fields(message: bytes) -> Iterator[tuple[int, bytes]]:
    while message:
        tag, message = _read_varint(message)
        length, message = _read_varint(message)
        yield tag >> 3, message[:length]
        message = message[length:]
