"""Shuffle whole arrays between document blocks and key shards.

One row per token costs Spark about twenty bytes and a microsecond in every shuffle. Steps that
touch every token therefore pre-aggregate within a block of documents and send each shard its keys
as a message: one row of compressed arrays. A shard responds in request order, so responses need no
keys. There are no hot keys, because a block sends each key at most once.

Every step is a ``groupBy`` whose result is materialized. A request and its response therefore
always come from the same task attempt, even if executors are lost.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from featureworks.llm.corpus import sliced, text_bytes
from featureworks.llm.packing import ArrayPacker
from featureworks.llm.words import splitmix64_mix
from featureworks.runtime.arrays import rebatch, run_starts, iter_single_row_batches
from featureworks.runtime.scratch import releasing_shuffles, create_scratch_folder

# Above this shard count, a block has too few keys per shard to justify the per-row overhead.
DIRECT_SHARDS = 2048

_SCHEMA = "address long, sender long, arrays array<binary>, topic string"

# Sentinel sender for a row merged by a relay. The row's first array holds the original senders.
_RELAYED = -1


class Message(NamedTuple):
    """Arrays addressed to ``to``: either a single block or shard ID, or one ID per element."""

    topic: str
    to: int | np.ndarray
    arrays: Sequence[np.ndarray]


class MessageBatch(NamedTuple):
    """The arrays for one topic and address, concatenated in the order of their ``senders``."""

    arrays: Sequence[np.ndarray]
    senders: np.ndarray


class MessageStore:
    """The output messages of one step, materialized as Parquet and partitioned by topic."""

    def __init__(self, rows: DataFrame):
        spark = rows.sparkSession
        self._folder = create_scratch_folder(spark, "parcels")
        with self._folder.removed_on_error(), releasing_shuffles(spark):
            rows.write.parquet(self._folder.path, "append", "topic", "uncompressed")
        self._rows = spark.read.schema(_SCHEMA).parquet(self._folder.path)

    def __getitem__(self, topic: str) -> DataFrame:
        return self._rows.where(col("topic") == topic)

    def free(self, *topics: str) -> None:
        """Delete the given topics, or the whole store if none are given."""
        for folder in [self._folder.part(f"topic={topic}") for topic in topics] or [
            self._folder
        ]:
            folder.remove()


class ShuffleExchange(NamedTuple):
    """Runs steps on text blocks of about ``block_bytes`` and on a similar number of ``shards``."""

    block_bytes: int
    shards: int

    @classmethod
    def sized_for(cls, docs: DataFrame, block_bytes: int) -> ShuffleExchange:
        """Create an exchange with a shard count derived from the total text size of ``docs``."""
        return cls(block_bytes, text_bytes(docs) // block_bytes + 1)

    @property
    def relays(self) -> int:
        """The number of hash groups for both senders and addresses, or 0 up to ``DIRECT_SHARDS``.

        With relays, a sender emits one message per address group, and an extra shuffle regroups
        each sender group's messages by address. Messages stay large in both stages at any scale.
        """
        return math.isqrt(self.shards) if self.shards > DIRECT_SHARDS else 0

    def from_blocks(
        self, rows: DataFrame, step: Callable[..., Iterable[Message]]
    ) -> MessageStore:
        """Run ``step(block_id, block)`` on each block of ``rows`` and materialize its messages."""
        return MessageStore(self.in_passing(rows, step))

    def in_passing(
        self, rows: DataFrame, step: Callable[..., Iterable[Message]]
    ) -> DataFrame:
        """Like :meth:`from_blocks`, but lazy. Use for materialized rows that need no response."""
        block_bytes = self.block_bytes
        relays = self.relays
        split_blocks = sliced if "text" in rows.columns else rebatch

        def run_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            first_id = TaskContext.get().partitionId() << 32
            for block_id, block in enumerate(
                split_blocks(batches, block_bytes), start=first_id
            ):
                yield _serialize_messages(
                    block_id, _route_messages(step(block_id, block), relays)
                )

        return self._relayed(rows.mapInArrow(run_step, _SCHEMA))

    def from_step(
        self, step: Callable[..., Iterable[Message]], **inputs: DataFrame | None
    ) -> MessageStore:
        """Like :func:`gather`, but for a step that emits messages, which are materialized."""
        relays = self.relays

        def run_step(address: int, **batches: MessageBatch) -> pa.Table:
            return pa.table(
                _serialize_messages(
                    address, _route_messages(step(address, **batches), relays)
                )
            )

        return self._stored(gather(run_step, _SCHEMA, **inputs))

    def from_kept(
        self, state: DataFrame, step: Callable[..., Iterable[Message]]
    ) -> MessageStore:
        """Like :meth:`from_step` without its shuffle, for state saved as one message per block."""
        relays = self.relays

        def run_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in iter_single_row_batches(batches):
                block_id = row["address"][0].as_py()
                yield _serialize_messages(
                    block_id,
                    _route_messages(step(block_id, _deserialize_messages(row)), relays),
                )

        return self._stored(state.mapInArrow(run_step, _SCHEMA))

    def _stored(self, rows: DataFrame) -> MessageStore:
        return MessageStore(self._relayed(rows))

    def _relayed(self, rows: DataFrame) -> DataFrame:
        if self.relays:
            sender_group = pmod(xxhash64("sender"), lit(self.relays))
            rows = rows.groupBy("topic", "address", sender_group).applyInArrow(
                _forward_messages, _SCHEMA
            )
        return rows


def gather(
    step: Callable[..., pa.Table], schema: str, **inputs: DataFrame | None
) -> DataFrame:
    """Group messages by address and return the rows of ``step(address, **batches)`` per group.

    Each input is passed under its keyword, which is omitted if it has no messages for the address.
    """

    def process_group(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("topic", "ascending"), ("sender", "ascending")])
        topics = rows["topic"].to_numpy()
        bounds = pairwise([*run_starts(topics), len(topics)])
        batches = {
            topics[start]: _deserialize_messages(rows[start:end])
            for start, end in bounds
        }
        return step(rows["address"][0].as_py(), **batches)

    tagged = (
        rows.withColumn("topic", lit(name)) for name, rows in inputs.items() if rows
    )
    return (
        reduce(DataFrame.unionByName, tagged)
        .groupBy("address")
        .applyInArrow(process_group, schema)
    )


def messages_to_dataframe(messages: DataFrame, schema: str) -> DataFrame:
    """Explode single-address messages of equal-length arrays into one row per element."""
    columns = StructType.fromDDL(schema).names

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(_deserialize_messages(row).arrays, columns)
            for row in iter_single_row_batches(batches)
        )

    return messages.mapInArrow(unpack_batches, schema)


def serialize_table(rows: pa.RecordBatch) -> np.ndarray:
    """Serialize columns of any type to an Arrow IPC byte array that can be sent in a message."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as stream:
        stream.write(rows)
    return np.frombuffer(sink.getvalue(), np.uint8)


def deserialize_table(payload: np.ndarray) -> pa.Table:
    """Deserialize a table written by :func:`serialize_table`."""
    return pa.ipc.open_stream(pa.py_buffer(payload)).read_all()


def _route_messages(messages: Iterable[Message], relays: int) -> Iterator[Message]:
    """Split messages so that each has a single address. Relay addresses are negative."""
    for topic, dest, arrays in messages:
        if np.isscalar(dest):
            yield Message(topic, dest, arrays)
            continue
        if relays:
            dest = dest.astype(np.int64)
            dest, *arrays = _sort_by_key(
                -1 - (splitmix64_mix(dest) % relays).view(np.int64), dest, *arrays
            )
        for start, end in pairwise([*run_starts(dest), len(dest)]):
            yield Message(
                topic, int(dest[start]), [values[start:end] for values in arrays]
            )


def _forward_messages(rows: pa.Table) -> pa.Table:
    if rows["address"][0].as_py() >= 0:
        return rows
    (dest, *arrays), senders = _deserialize_messages(rows)
    dest, *arrays = _sort_by_key(dest, senders, *arrays)
    forwarded = _route_messages(
        [Message(rows["topic"][0].as_py(), dest, arrays)], relays=0
    )
    return pa.table(_serialize_messages(_RELAYED, forwarded))


def _sort_by_key(keys: np.ndarray, *arrays: np.ndarray) -> list[np.ndarray]:
    order = keys.argsort(kind="stable")
    return [values[order] for values in (keys, *arrays)]


def _serialize_messages(sender: int, messages: Iterable[Message]) -> pa.RecordBatch:
    pack = ArrayPacker().pack
    rows = [
        (dest, sender, list(map(pack, arrays)), topic)
        for topic, dest, arrays in messages
    ]
    id_fields = [("address", pa.int64()), ("sender", pa.int64())]
    row_type = pa.struct(
        [*id_fields, ("arrays", pa.list_(pa.binary())), ("topic", pa.string())]
    )
    return pa.RecordBatch.from_struct_array(pa.array(rows, row_type))


def _deserialize_messages(rows: pa.Table) -> MessageBatch:
    unpack = ArrayPacker().unpack
    senders = rows["sender"].to_numpy()
    messages = [list(map(unpack, arrays)) for arrays in rows["arrays"].to_pylist()]
    arrays = [np.concatenate(parts) for parts in zip(*messages)]
    if senders[0] == _RELAYED:
        senders, *arrays = _sort_by_key(*arrays)
        return MessageBatch(arrays, senders)
    return MessageBatch(
        arrays, np.repeat(senders, [len(first) for first, *_ in messages])
    )
