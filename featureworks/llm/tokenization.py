"""Byte-level tokenization with a cache to avoid re-encoding repeated words.

The split pattern of byte-level tokenizers never merges a word with its trailing whitespace. A text
can therefore be split there, and its chunks' concatenated ids exactly match those of the full text.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import partial
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from featureworks.llm.corpus import apply_text_udf
from featureworks.llm.words import Words
from featureworks.runtime.arrays import (
    flatten_binary,
    lengths_to_offsets,
    to_binary,
    to_lists,
)

# Maps UTF-8 strings to their concatenated 32-bit token ids and the token count of each string.
Encoder = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]

# Cache limits per Python worker (about 100 MB at most) and encoding batch sizes.
_MAX_CACHED_CHUNKS = 600_000
_MAX_CACHED_CHUNK_BYTES = 32
_CHUNKS_PER_CALL = 8192
_CHUNKS_PER_TEXT = 64

# Whether a character with this UTF-8 lead byte can be ASCII or Unicode whitespace.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of vocabulary file ``name`` in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder, name)


def build_tokenizers_encoder(
    spark: SparkSession, path: Path
) -> Callable[[pa.Array], pa.ListArray]:
    """Build an executor-side function that encodes texts using a ``tokenizers`` JSON file.

    No special tokens are added, and special-token strings in the input are encoded as ordinary
    text. Anything other than a plain byte-level tokenizer receives whole texts instead of chunks.
    """
    definition = path.read_bytes()
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    supports_chunking = (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(token["special"] for token in config["added_tokens"])
    )
    if supports_chunking:
        return build_cached_encoder(spark, definition, _build_chunk_encoder)
    return build_cached_encoder(
        spark, definition, _build_text_encoder, _as_single_chunks
    )


def token_ids_column(encode: Callable[[pa.Array], pa.ListArray]) -> Column:
    """Return the token ids of the ``text`` column. Null text produces no tokens."""
    return apply_text_udf(encode, "array<int>")


def build_cached_encoder(
    spark: SparkSession,
    definition: bytes,
    encoder_factory: Callable[[bytes], Encoder],
    splitter: Callable[[pa.Array], Words] | None = None,
) -> Callable[[pa.Array], pa.ListArray]:
    """Build an executor-side function that encodes chunks with ``encoder_factory(definition)``."""
    # Workers keep broadcast values between tasks, so the encoder and its cache are reused.
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": definition, "memory": {}}
    )

    def encode(texts: pa.Array) -> pa.ListArray:
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = encoder_factory(state["definition"])
        chunks = (splitter or _split_into_chunks)(texts)
        distinct_chunks = chunks.vocabulary.to_numpy(zero_copy_only=False).tolist()
        packed = _encode_with_cache(distinct_chunks, state["memory"], state["encoder"])
        token_counts = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        ids = to_lists(np.frombuffer(b"".join(packed), np.int32), token_counts)
        return to_lists(ids.take(chunks.codes).flatten(), chunks.total(token_counts))

    return encode


def _encode_with_cache(
    chunks: list[bytes], cache: dict[bytes, bytes], encoder: Encoder
) -> list[bytes]:
    """Return the packed token ids of each chunk, encoding only the cache misses."""
    if len(cache) > _MAX_CACHED_CHUNKS:
        # Frequent words tend to be cached early, so evict the newest entries.
        for _ in range(len(cache) // 4):
            cache.popitem()
    packed = list(map(cache.get, chunks))
    miss_indices = [i for i, ids in enumerate(packed) if ids is None]
    for batch_indices in batched(miss_indices, _CHUNKS_PER_CALL):
        batch_chunks = [chunks[i] for i in batch_indices]
        ids, lengths = encoder(batch_chunks)
        encoded = to_binary(ids, 4 * lengths).to_numpy(zero_copy_only=False)
        for i, chunk, encoded_chunk in zip(batch_indices, batch_chunks, encoded):
            packed[i] = encoded_chunk
            if len(chunk) <= _MAX_CACHED_CHUNK_BYTES:
                cache[chunk] = encoded_chunk
    return packed


def _split_into_chunks(texts: pa.Array) -> Words:
    """Split texts before a space that precedes a word, and before a newline that follows one."""
    data, lengths = flatten_binary(texts)
    offsets = lengths_to_offsets(lengths)
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces] = ~_MAY_BE_SPACE[data[spaces + 1]]
    # A trailing space never starts a word, regardless of how the next text begins.
    is_boundary[offsets - 1] = False
    before_newlines = np.flatnonzero(data[1:] == ord("\n"))
    is_boundary[before_newlines + 1] = (data[before_newlines] > 0x20) & (
        data[before_newlines] < 0x80
    )
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary)
    chunks = to_binary(data, np.diff(starts)).dictionary_encode()
    return Words(
        chunks.dictionary,
        chunks.indices.to_numpy(),
        np.diff(starts.searchsorted(offsets)),
    )


def _as_single_chunks(texts: pa.Array) -> Words:
    return Words(
        texts.cast(pa.binary()), np.arange(len(texts)), np.ones(len(texts), np.int64)
    )


def _load_tokenizer(definition: bytes) -> Tokenizer:
    # Spark runs one task per core, so the library must not start threads of its own.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_texts(
    tokenizer: Tokenizer, texts: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    encodings = tokenizer.encode_batch_fast(
        list(map(bytes.decode, texts)), add_special_tokens=False
    )
    ids = [encoding.ids for encoding in encodings]
    return np.fromiter(chain.from_iterable(ids), np.int32), np.fromiter(
        map(len, ids), np.int64
    )


def _build_text_encoder(definition: bytes) -> Encoder:
    return partial(_encode_texts, _load_tokenizer(definition))


def _build_chunk_encoder(definition: bytes) -> Encoder:
    """Build an encoder that concatenates chunks at safe split points to reduce per-text overhead.

    Byte-level tokens have one character per byte, so token lengths locate the chunk boundaries.
    """
    tokenizer = _load_tokenizer(definition)
    vocabulary = tokenizer.get_vocab()
    token_lengths = np.bincount(
        list(vocabulary.values()), list(map(len, vocabulary))
    ).astype(int)

    def encode(chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        content = b"".join(chunks)
        offsets = lengths_to_offsets(np.fromiter(map(len, chunks), np.int64))
        data = np.frombuffer(content + b" ", np.uint8)
        starts = offsets[:-1]
        can_merge = (data[starts] == ord(" ")) & ~_MAY_BE_SPACE[data[starts + 1]]
        can_merge &= np.diff(offsets) > 1
        can_merge[::_CHUNKS_PER_TEXT] = False
        texts = [
            content[start:end]
            for start, end in pairwise([*starts[~can_merge], len(content)])
        ]
        ids, _ = _encode_texts(tokenizer, texts)
        return ids, np.diff(
            lengths_to_offsets(token_lengths[ids]).searchsorted(offsets)
        )

    return encode
