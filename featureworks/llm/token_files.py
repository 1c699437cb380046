"""Storage of a corpus as a single stream of token ids, in files of directly addressable codes.

A folder holds ``.dac`` files of whole documents and a Parquet table ``index`` with each file's
``start`` offset in the stream. A file begins with eight magic bytes and a header of little-endian
64-bit integers: the document count, the document ids, a validity flag per id, each document's start
offset, and the total token count. The payload format is in :mod:`~featureworks.llm.direct_codes`.

Each task attempt writes to unique file names, and readers only open files listed in the index, so
orphan files from failed or speculative tasks are never read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    explode,
    expr,
    xxhash64,
)

from featureworks.llm.corpus import broadcast_if_small, sliced, valid_utf8_text
from featureworks.llm.direct_codes import DEFAULT_WIDTHS, DirectCodes
from featureworks.llm.words import pad_sequences
from featureworks.operators.positions import add_monotonic_id
from featureworks.runtime.arrays import (
    flatten_lists,
    list_lengths,
    lengths_to_offsets,
    rebatch,
    run_starts,
    to_binary,
    to_lists,
)
from featureworks.runtime.files import Location, unique_name
from featureworks.runtime.parallel import get_shuffle_partitions
from featureworks.runtime.scratch import temporary_table
from featureworks.runtime.session import create_small_df
from featureworks.sources.publish import staged
from featureworks.sources.shards import resolve_file_system

MAGIC = b"FWDAC\x00\x00\x01"

_INDEX_SCHEMA = "file string, file_bytes long, start long, n_tokens long"

# Number of tokens decoded at a time, and the bin size for the range join of positions to files.
_TOKENS_PER_CHUNK = 1 << 20


@dataclass(frozen=True)
class TokenFiles:
    """Reader and writer for the token stream stored under ``path``."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        encode: Callable[[pa.Array], pa.ListArray],
        end_id: int = 0,
        widths: Sequence[int] = DEFAULT_WIDTHS,
        file_tokens: int = 1 << 22,
    ) -> TokenFiles:
        """Encode each text, append ``end_id``, and write the tokens in ascending ``doc_id`` order.

        A null or empty text is stored as just ``end_id``. Null ids sort last, ties are broken by a
        hash of the text, and duplicate rows are kept. ``path`` must not exist, and only appears
        once the write is complete. A file is closed when it reaches ``file_tokens`` tokens.
        """
        spark = docs.sparkSession
        texts_df = docs.select(col("doc_id").cast("long"), valid_utf8_text())
        sort_keys = [asc_nulls_last("doc_id"), "tie"]
        sorted_df = add_monotonic_id(
            texts_df.withColumn("tie", xxhash64("text")), sort_keys, "serial"
        )
        with staged(Location(spark, path)) as staging_dir:
            write = partial(
                _write_files, staging_dir.uri, encode, end_id, widths, file_tokens
            )
            with temporary_table(
                sorted_df.mapInArrow(write, f"{_INDEX_SCHEMA}, part long")
            ) as files_df:
                _to_global_offsets(files_df).write.parquet((staging_dir / "index").path)
        return cls(spark, path)

    @property
    def index(self) -> DataFrame:
        """The file index, with each file's name, size, start offset and token count."""
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.path}/index")

    def documents(self, *, packed: bool = False) -> DataFrame:
        """Read all documents as ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

        If ``packed`` is true, ``ids`` is binary (little-endian 32-bit integers), not an array.
        """
        ids_type = "binary" if packed else "array<int>"
        read = partial(_read_documents, Location(self.spark, self.path).uri, packed)
        files_df = self.index.repartition(get_shuffle_partitions(self.spark))
        return files_df.mapInArrow(
            read, f"doc_id long, start long, n_tokens long, ids {ids_type}"
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token_id`` at each ``position``, dropping out-of-range positions."""
        end = col("start") + col("n_tokens")
        bins = expr(
            f"sequence(start div {_TOKENS_PER_CHUNK}, (start + n_tokens) div {_TOKENS_PER_CHUNK})"
        )
        files_df = broadcast_if_small(self.index.withColumn("stretch", explode(bins)))
        requested_df = positions.select(col("position").cast("long"))
        joined_df = (
            requested_df.withColumn(
                "stretch", expr(f"position div {_TOKENS_PER_CHUNK}")
            )
            .join(files_df, "stretch")
            .where(col("position").between(col("start"), end - 1))
            .hint("rebalance", "file")
            .sortWithinPartitions("start")
        )
        read = partial(_read_tokens, Location(self.spark, self.path).uri)
        return joined_df.mapInArrow(read, "position long, token_id int")


class TokenFile(NamedTuple):
    """The contents of one token file: document ids, document offsets and encoded tokens."""

    doc_ids: pa.Array
    bounds: np.ndarray
    codes: DirectCodes

    @classmethod
    def open(cls, uri: str, expected_bytes: int) -> TokenFile:
        """Memory-map a local file or fetch a remote one, and validate its size and magic bytes."""
        filesystem, path = resolve_file_system(uri)
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        with (
            pa.memory_map(path) if is_local else filesystem.open_input_file(path)
        ) as source:
            content = np.frombuffer(source.read_buffer(), np.uint8)
        if len(content) != expected_bytes or content[:8].tobytes() != MAGIC:
            raise ValueError(f"{uri} is not the token file that the index describes")
        n_docs = int(content[8:16].view("<i8")[0])
        header, codes = np.split(content[16:], [8 * (3 * n_docs + 1)])
        doc_ids, validity, offsets = np.split(header.view("<i8"), [n_docs, 2 * n_docs])
        return cls(
            pa.array(doc_ids, mask=validity == 0), offsets, DirectCodes.view(codes)
        )

    def save(self, uri: str) -> int:
        """Write the file and return its size in bytes."""
        ids = self.doc_ids
        header = np.concatenate(
            [[len(ids)], ids.fill_null(0), ids.is_valid(), self.bounds]
        )
        filesystem, path = resolve_file_system(uri)
        with filesystem.open_output_stream(path, compression=None) as stream:
            for part in (MAGIC, header.astype("<i8"), *self.codes.parts()):
                stream.write(part)
            return stream.tell()


def _write_files(
    folder: str,
    encode: Callable[[pa.Array], pa.ListArray],
    end_id: int,
    widths: Sequence[int],
    file_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write one sorted partition and yield index entries with partition-relative offsets."""

    def encode_with_end_token(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = encode(batch["text"])
        lengths = list_lengths(ids)
        terminated_ids = pad_sequences(
            flatten_lists(ids).view(np.uint32), lengths, [], [end_id]
        )
        return pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": to_lists(terminated_ids, lengths + 1)}
        )

    partition_id = TaskContext.get().partitionId()
    start = 0
    for file_number, batch in enumerate(
        rebatch(map(encode_with_end_token, sliced(batches)), 4 * file_tokens)
    ):
        name = unique_name(f"part-{partition_id:06d}-{file_number:05d}") + ".dac"
        offsets = lengths_to_offsets(list_lengths(batch["ids"]))
        codes = DirectCodes.encode(flatten_lists(batch["ids"]), widths)
        size = TokenFile(batch["doc_id"], offsets, codes).save(f"{folder}/{name}")
        entry = {
            "file": name,
            "file_bytes": size,
            "start": start,
            "n_tokens": offsets[-1],
        }
        yield pa.RecordBatch.from_pylist([entry | {"part": partition_id}])
        start += offsets[-1]


def _to_global_offsets(files_df: DataFrame) -> DataFrame:
    """Shift each file's start offset by the total token count of the preceding partitions."""
    totals = sorted(files_df.groupBy("part").sum("n_tokens").collect())
    offsets = zip(
        (part for part, _ in totals), accumulate((n for _, n in totals), initial=0)
    )
    offsets = broadcast(
        create_small_df(files_df.sparkSession, offsets, "part long, shift long")
    )
    shifted_df = files_df.join(offsets, "part").withColumn(
        "start", col("start") + col("shift")
    )
    return shifted_df.drop("part", "shift").hint("rebalance")


def _read_documents(
    folder: str, packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        doc_ids, offsets, codes = TokenFile.open(
            f"{folder}/{entry['file']}", entry["file_bytes"]
        )
        for start, end in pairwise(
            [*run_starts(offsets[:-1] // _TOKENS_PER_CHUNK), len(doc_ids)]
        ):
            ids = codes.span(offsets[start], offsets[end]).astype("<i4")
            lengths = np.diff(offsets[start : end + 1])
            columns = {
                "doc_id": doc_ids[start:end],
                "start": entry["start"] + offsets[start:end],
                "n_tokens": lengths,
                "ids": (
                    to_binary(ids, 4 * lengths) if packed else to_lists(ids, lengths)
                ),
            }
            yield pa.record_batch(columns)


def _read_tokens(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_file, codes = None, None
    for batch in batches:
        for start, end in pairwise(
            [*run_starts(batch["start"].to_numpy()), len(batch)]
        ):
            (entry,) = batch.slice(start, 1).to_pylist()
            if current_file != entry["file"]:
                current_file = entry["file"]
                codes = TokenFile.open(
                    f"{folder}/{current_file}", entry["file_bytes"]
                ).codes
            positions = batch["position"][start:end]
            ids = codes.take(positions.to_numpy() - entry["start"]).view(np.int32)
            yield pa.record_batch({"position": positions, "token_id": ids})
