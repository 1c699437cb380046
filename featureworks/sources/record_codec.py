"""Vectorized conversion between ``Example`` protobuf messages and Arrow batches.

A message maps names to features, and each feature is a list of bytes, floats or 64-bit integers.
A scalar is stored as a single-element list, and a null as a missing feature.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from featureworks.runtime.arrays import (
    list_lengths,
    lengths_to_offsets,
    positions_within_runs,
    to_binary,
    to_lists,
)
from featureworks.sources.record_frames import Spans

# Protobuf field numbers of the three list types in a Feature message.
BYTES_LIST, FLOAT_LIST, INT64_LIST = 1, 2, 3

# Protobuf wire types.
_VARINT = 0
_FIXED64 = 1
_DELIMITED = 2
_FIXED32 = 5

_VARINT_BYTES = 10


def encode_examples(batch: pa.RecordBatch) -> pa.Array:
    """Serialize each row as an ``Example``, using packed lists and minimal-length varints."""
    entries = []
    for name, values in zip(batch.schema.names, batch.columns):
        key = _encode_length_delimited(1, pa.array([name.encode()]))[0]
        entries.append(
            _encode_length_delimited(
                1,
                _concat_binary(
                    key, _encode_length_delimited(2, _encode_feature(values))
                ),
            ).fill_null(b"")
        )
    return _encode_length_delimited(1, _concat_binary(*entries))


def decode_examples(payloads: Spans, schema: pa.Schema) -> list[pa.Array]:
    """Decode ``Example`` payloads into one column per ``schema`` field, ignoring other features."""
    data = payloads.data
    num_records = len(payloads.starts)
    messages = _Fields(
        np.arange(num_records),
        np.zeros(num_records, int),
        payloads.starts,
        payloads.ends,
    )
    entries = _parse_child_fields(
        data, _parse_child_fields(data, messages).numbered(1)
    ).numbered(1)
    entry_fields = _parse_child_fields(
        data, entries._replace(owner=np.arange(len(entries.owner)))
    )
    keys, feature_lists = entry_fields.numbered(1), _parse_child_fields(
        data, entry_fields.numbered(2)
    )

    names = pa.array([name.encode() for name in schema.names], pa.binary())
    entry_to_column = np.full(len(entries.owner), -1)
    entry_to_column[keys.owner] = (
        pc.index_in(_fields_to_binary(data, keys), names).fill_null(-1).to_numpy()
    )

    # For duplicate names in a record, keep the last entry. Unknown names share one extra column.
    last_entry = np.full((num_records, len(schema) + 1), -1)
    np.maximum.at(
        last_entry, (entries.owner, entry_to_column), np.arange(len(entries.owner))
    )
    record_indices = entries.owner[feature_lists.owner]
    column_indices = entry_to_column[feature_lists.owner]
    column_indices[
        last_entry[record_indices, column_indices] != feature_lists.owner
    ] = -1
    feature_lists = feature_lists._replace(owner=record_indices)
    return [
        _decode_feature(
            data, feature_lists.where(column_indices == index), field, num_records
        )
        for index, field in enumerate(schema)
    ]


def _is_list(data_type: pa.DataType) -> bool:
    return pa.types.is_list(data_type) or pa.types.is_large_list(data_type)


def _kind(data_type: pa.DataType) -> int:
    element_type = data_type.value_type if _is_list(data_type) else data_type
    if pa.types.is_integer(element_type):
        return INT64_LIST
    return FLOAT_LIST if pa.types.is_floating(element_type) else BYTES_LIST


def _concat_binary(*parts: pa.Array | pa.Scalar | bytes) -> pa.Array:
    return pc.binary_join_element_wise(*parts, b"")


def _encode_length_delimited(field_number: int, payloads: pa.Array) -> pa.Array:
    """Encode each payload as a length-delimited protobuf field, preserving nulls."""
    lengths = pc.binary_length(payloads).fill_null(0).to_numpy()
    return _concat_binary(
        bytes([field_number << 3 | _DELIMITED]), _encode_varints(lengths), payloads
    )


def _encode_varints(values: np.ndarray) -> pa.Array:
    values = values.astype(np.int64).view(np.uint64)
    if values.max(initial=0) < 128:
        return to_binary(values.astype(np.uint8), np.ones(len(values), int))
    thresholds = np.uint64(1) << np.arange(7, 64, 7, dtype=np.uint64)
    widths = np.searchsorted(thresholds, values, side="right") + 1
    shifts = (positions_within_runs(widths) * 7).astype(np.uint64)
    encoded = (np.repeat(values, widths) >> shifts).astype(np.uint8) | 0x80
    encoded[np.cumsum(widths) - 1] &= 0x7F
    return to_binary(encoded, widths)


def _encode_feature(values: pa.Array) -> pa.Array:
    kind = _kind(values.type)
    if _is_list(values.type):
        flat_values = values.flatten()
        lengths = list_lengths(values)
    else:
        flat_values = values.drop_null()
        lengths = values.is_valid().to_numpy(zero_copy_only=False)
    if flat_values.null_count:
        raise ValueError("a list in an Example record cannot hold null")

    if kind == INT64_LIST:
        encoded = _encode_varints(flat_values.to_numpy())
    elif kind == FLOAT_LIST:
        encoded = to_binary(
            flat_values.to_numpy().astype("<f4"), np.full(len(flat_values), 4)
        )
    else:
        encoded = _encode_length_delimited(1, flat_values.cast(pa.binary()))
    payloads = pc.binary_join(to_lists(encoded, lengths), b"")
    if kind != BYTES_LIST:
        payloads = pc.if_else(lengths > 0, _encode_length_delimited(1, payloads), b"")
    return pc.if_else(values.is_valid(), _encode_length_delimited(kind, payloads), None)


class _Fields(NamedTuple):
    """Protobuf fields in file order: parent message index, field number and content byte range."""

    owner: np.ndarray
    number: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def take(self, indices: np.ndarray) -> _Fields:
        return _Fields(*(array.take(indices) for array in self))

    def where(self, mask: np.ndarray) -> _Fields:
        return self if mask.all() else self.take(np.flatnonzero(mask))

    def numbered(self, field_number: int) -> _Fields:
        return self.where(self.number == field_number)


def _parse_child_fields(data: np.ndarray, parents: _Fields) -> _Fields:
    """Parse the child fields of all parents at once, reading one field from each per iteration."""
    parsed = []
    remaining = parents.where(parents.start < parents.end)
    while len(remaining.owner):
        tag, tag_end = _read_varints(data, remaining.start)
        value, varint_end = _read_varints(data, tag_end)
        wire_type = tag & 7
        start = varint_end
        end = varint_end + value
        if (wire_type != _DELIMITED).any():
            start = np.where(wire_type == _DELIMITED, start, tag_end)
            end = np.select(
                [
                    wire_type == _DELIMITED,
                    wire_type == _VARINT,
                    wire_type == _FIXED32,
                    wire_type == _FIXED64,
                ],
                [end, varint_end, tag_end + 4, tag_end + 8],
                default=-1,
            )
        if ((end < start) | (end > remaining.end)).any():
            raise ValueError(
                "a record has valid checksums but is not an Example message"
            )
        parsed.append(_Fields(remaining.owner, tag >> 3, start, end))
        remaining = remaining._replace(start=end).where(end < remaining.end)
    if len(parsed) < 2:
        return parsed[0] if parsed else remaining
    fields = _Fields(*map(np.concatenate, zip(*parsed)))
    return fields.take(np.argsort(fields.start, kind="stable"))


def _read_varints(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the varint at each offset and return the values and their exclusive end offsets."""
    byte = data.take(offsets, mode="clip")
    values = (byte & 0x7F).astype(np.int64)
    next_offsets = offsets + 1
    pending = np.flatnonzero(byte > 127)
    for byte_index in range(1, _VARINT_BYTES):
        if not len(pending):
            break
        byte = data.take(next_offsets[pending], mode="clip")
        values[pending] |= (byte & 0x7F).astype(np.int64) << (7 * byte_index)
        next_offsets[pending] += 1
        pending = pending[byte > 127]
    return values, next_offsets


def _gather_field_bytes(
    data: np.ndarray, fields: _Fields
) -> tuple[np.ndarray, np.ndarray]:
    lengths = fields.end - fields.start
    return (
        data[np.repeat(fields.start, lengths) + positions_within_runs(lengths)],
        lengths,
    )


def _fields_to_binary(data: np.ndarray, fields: _Fields) -> pa.Array:
    return to_binary(*_gather_field_bytes(data, fields))


def _decode_feature(
    data: np.ndarray, feature_lists: _Fields, field: pa.Field, num_records: int
) -> pa.Array:
    kind = _kind(field.type)
    if (feature_lists.number != kind).any():
        raise ValueError(f"the feature {field.name!r} is not stored as {field.type}")

    # An unpacked value has the same bytes as a single-element packed list.
    value_fields = _parse_child_fields(data, feature_lists).numbered(1)
    value_bytes, widths = _gather_field_bytes(data, value_fields)
    if kind == BYTES_LIST:
        values = to_binary(value_bytes, widths)
        record_indices = value_fields.owner
    elif kind == FLOAT_LIST:
        values = pa.array(value_bytes.view("<f4"))
        record_indices = np.repeat(value_fields.owner, widths // 4)
    else:
        varint_starts = np.concatenate([[0], np.flatnonzero(value_bytes < 128) + 1])[
            :-1
        ]
        values = pa.array(_read_varints(value_bytes, varint_starts)[0])
        record_indices = np.repeat(value_fields.owner, widths)[varint_starts]

    lengths = np.bincount(record_indices, minlength=num_records)
    if _is_list(field.type):
        is_missing = np.bincount(feature_lists.owner, minlength=num_records) == 0
        decoded = to_lists(values, lengths).take(
            pa.array(np.arange(num_records), mask=is_missing)
        )
    elif (lengths > 1).any():
        raise ValueError(
            f"the feature {field.name!r} has several values, but is not a list"
        )
    else:
        decoded = values.take(
            pa.array(lengths_to_offsets(lengths)[:-1], mask=lengths == 0)
        )
    return decoded.cast(field.type)
