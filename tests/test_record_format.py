"""Test TFRecord framing and Example encoding against a byte-level reference implementation.

All records, including the corrupted ones, are synthetic.
"""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from featureworks.runtime.arrays import lengths_to_offsets
from featureworks.sources.record_codec import decode_examples, encode_examples
from featureworks.sources.record_frames import (
    FrameReader,
    Spans,
    find_frame,
    encode_frames,
)
from tests import plain_records as plain

SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "score": pa.float32(),
        "näme": pa.string(),
        "ids": pa.list_(pa.int64()),
        "scores": pa.list_(pa.float32()),
        "names": pa.list_(pa.string()),
    }
)
_VALUES = [
    st.integers(-(2**63), 2**63 - 1),
    st.floats(width=32, allow_nan=False),
    st.text(),
]
_FEATURES = [
    *_VALUES,
    *(st.lists(values, min_size=1, max_size=40) for values in _VALUES),
]
RECORDS = st.lists(
    st.fixed_dictionaries(
        {name: st.none() | f for name, f in zip(SCHEMA.names, _FEATURES)}
    ),
    max_size=6,
)
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


def decode(payloads, schema=SCHEMA):
    offsets = lengths_to_offsets(np.array([len(payload) for payload in payloads], int))
    spans = Spans(
        np.frombuffer(b"".join(payloads), np.uint8), offsets[:-1], offsets[1:]
    )
    return pa.table(decode_examples(spans, schema), schema=schema).to_pylist()


def walk(content):
    reader = FrameReader(pa.BufferReader(content), 0, len(content))
    payloads = [
        data[a:b].tobytes()
        for data, starts, ends in reader
        for a, b in zip(starts, ends)
    ]
    assert (reader.records, reader.offset) == (
        len(payloads),
        sum(len(p) + 16 for p in payloads),
    )
    return payloads, reader.status


def test_reference_crc32c_matches_standard_check_value():
    assert plain.crc32c(b"123456789") == 0xE3069283


def test_encode_frames_matches_reference_across_payload_sizes():
    payloads = [
        random.Random(size).randbytes(size) for size in [*range(140), 4096, 70_001]
    ]
    assert encode_frames(pa.array(payloads)).tobytes() == b"".join(
        map(plain.framed, payloads)
    )


def test_reads_frames_across_block_boundaries():
    payloads = [b"x" * size for size in (3 << 20, 2 << 20, 0, 5 << 20, 7)]
    assert walk(encode_frames(pa.array(payloads)).tobytes()) == (payloads, "ok")


def test_truncation_and_bit_flip_handling_matches_reference():
    content = b"".join(map(plain.framed, [b"first", b"", b"a longer third payload"]))
    for pos in range(len(content) + 1):
        assert walk(content[:pos]) == plain.read_frames(content[:pos])
    for pos in range(len(content)):
        corrupted = (
            content[:pos] + bytes([content[pos] ^ 1 << pos % 8]) + content[pos + 1 :]
        )
        assert walk(corrupted) == plain.read_frames(corrupted)


def test_finds_next_frame_from_any_offset():
    file = pa.BufferReader(plain.framed(b"abcd") * 3)
    offsets = [find_frame(file, start, 60) for start in (0, 1, 20, 21, 40, 41)]
    assert offsets == [0, 20, 20, 40, 40, None]
    assert find_frame(file, 1, 20) is None


@deterministic_settings
@given(RECORDS)
def test_encode_examples_matches_reference(records):
    batch = pa.RecordBatch.from_pylist([*records[:1], *records], SCHEMA).slice(
        len(records[:1])
    )
    assert encode_examples(batch).to_pylist() == [*map(plain.encode, batch.to_pylist())]


@deterministic_settings
@given(RECORDS, st.booleans())
def test_decoding_ignores_order_packing_and_unknown_features(records, packed):
    reordered = [
        {"unknown": [1, 2], **dict(reversed(record.items()))} for record in records
    ]
    assert decode([plain.encode(record, packed) for record in reordered]) == records


def test_round_trip_distinguishes_empty_lists_from_nulls():
    records = [
        dict.fromkeys(SCHEMA.names) | {"ids": [], "scores": [], "names": [], "näme": ""}
    ]
    records.append(dict.fromkeys(SCHEMA.names))
    payloads = encode_examples(pa.RecordBatch.from_pylist(records, SCHEMA)).to_pylist()
    assert decode([*payloads, b""]) == [*records, records[1]]


def test_duplicate_feature_name_keeps_last_value():
    assert decode([plain.encode({"id": 1}) + plain.encode({"id": 2})])[0]["id"] == 2


@pytest.mark.parametrize(
    ("payload", "message"),
    [
        (plain.encode({"id": 1.5}), "not stored as"),
        (plain.encode({"id": [1, 2]}), "several values"),
        (plain.encode({"id": 1})[:-1], "not an Example"),
        (b"\x0a" + b"\xff" * 9 + b"\x01", "not an Example"),
    ],
)
def test_decoding_rejects_invalid_records(payload, message):
    with pytest.raises(ValueError, match=message):
        decode([payload])


def test_encoding_rejects_null_list_elements():
    with pytest.raises(ValueError, match="cannot hold null"):
        encode_examples(pa.record_batch({"ids": [[1, None]]}))
