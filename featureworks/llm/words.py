"""Vectorized tokenization and hashing of words, word windows and character n-grams within tasks."""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from featureworks.runtime.arrays import (
    flatten_binary,
    list_lengths,
    lengths_to_offsets,
    owners,
    run_starts,
    run_sums,
)

# Approximate amount of text a task processes at a time, which bounds its memory usage.
SLICE_BYTES = 2 << 20

# Number of bits to rotate a window's hash before XORing in the next word's hash.
WINDOW_ROTATION = 21

# Sentinel hashes for the start and end of a text. The space keeps them distinct from real words.
START_MARK, END_MARK = (
    np.uint64(xxhash.xxh3_64_intdigest(marker)) for marker in (b" start", b" end")
)

# Words up to this length use vectorized hashing. The few longer ones are hashed individually.
_SHORT_WORD_BYTES = 48

# Bitmasks that keep the first 0 to 8 bytes of a little-endian integer.
_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Flattened words of a batch of texts, dictionary-encoded as ``codes`` into ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for every word of every text."""
        return hash_words(self.vocabulary)[self.codes]

    def total(self, vocab_values: np.ndarray) -> np.ndarray:
        """Sum ``vocab_values`` (one value per vocabulary entry) over the words of each text."""
        return run_sums(vocab_values[self.codes], self.lengths)

    def distinct(self) -> tuple[Words, np.ndarray]:
        """Deduplicate the words within each text and return them with their occurrence counts."""
        vocab_size = max(1, len(self.vocabulary))
        pairs, counts = np.unique(
            owners(self.lengths) * vocab_size + self.codes, return_counts=True
        )
        lengths = np.bincount(pairs // vocab_size, minlength=len(self.lengths))
        return Words(self.vocabulary, pairs % vocab_size, lengths), counts


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return contiguous, evenly sized slices of whole texts, about ``target_bytes`` each."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    # Avoid an extra slice when a batch only slightly exceeds a multiple of the target size.
    num_slices = math.ceil(offsets[-1] / (1.1 * target_bytes))
    slice_ids = offsets[:-1] * num_slices // max(offsets[-1], 1)
    return (slice(*bounds) for bounds in pairwise([*run_starts(slice_ids), len(texts)]))


def split_words(texts: pa.Array) -> Words:
    """Tokenize texts on ASCII whitespace, dropping empty tokens."""
    tokens = pc.ascii_split_whitespace(texts)
    non_empty = pc.binary_length(tokens.flatten()).to_numpy() > 0
    words = tokens.flatten() if non_empty.all() else tokens.flatten().filter(non_empty)
    encoded = words.dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        run_sums(non_empty, list_lengths(tokens)),
    )


def normalized_words(texts: pa.Array) -> Words:
    """Tokenize, lowercase and strip surrounding punctuation, which may leave empty words."""
    words = split_words(texts)
    normalized = pc.ascii_trim(
        pc.utf8_lower(words.vocabulary), string.punctuation
    ).dictionary_encode()
    return Words(
        normalized.dictionary, normalized.indices.to_numpy()[words.codes], words.lengths
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)


def split_and_hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize like :func:`split_words` and return 64-bit word hashes and per-text word counts.

    Words are hashed directly from the buffer, eight bytes at a time, to avoid building a
    vocabulary. The hashes differ from those of :func:`hash_words`.
    """
    data, sizes = flatten_binary(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b" " * 8, b"")
    )
    is_whitespace = (data == 0x20) | (data >= 0x09) & (data <= 0x0D)
    starts, ends = np.flatnonzero(np.diff(is_whitespace, prepend=True)).reshape(-1, 2).T
    uint64_view = np.ndarray(len(data[7:]), "<u8", data, strides=(1,))

    def mix_chunk(
        hashes: np.ndarray, positions: np.ndarray, remaining: np.ndarray
    ) -> np.ndarray:
        return splitmix64_mix(
            hashes ^ uint64_view[positions] & _BYTE_MASKS.take(remaining, mode="clip")
        )

    lengths = ends - starts
    hashes = mix_chunk(
        lengths.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15), starts, lengths
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix_chunk(
            hashes[pending], starts[pending] + offset, remaining
        )
        pending = pending[remaining > 8]
    for word_index in pending:
        hashes[word_index] = xxhash.xxh3_64_intdigest(
            data[starts[word_index] : ends[word_index]]
        )
    return hashes, np.diff(starts.searchsorted(lengths_to_offsets(sizes)))


def code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened Unicode code points of all words and the length of each word."""
    utf32_bytes = flatten_binary(words)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, np.uint32), pc.utf8_length(words).to_numpy()


def hash_character_ngrams(
    words: pa.Array, sizes: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the character n-gram hashes and n-gram count of each word, padded as ``<word>``."""
    chars, lengths = code_points(words)
    chars = pad_sequences(chars, lengths, [ord("<")], [ord(">")])
    word_indices = owners(lengths + 2)
    rolling_hashes = np.zeros(len(chars), np.uint64)
    ngrams = np.zeros((len(chars), len(sizes)), np.uint64)
    within_word = np.zeros(ngrams.shape, bool)
    for size in range(1, max(sizes) + 1):
        end_chars = chars[size - 1 :]
        rolling_hashes = (rolling_hashes[: len(end_chars)] ^ end_chars) * np.uint64(
            0x9E3779B97F4A7C15
        )
        if size in sizes:
            ngrams[: len(end_chars), sizes.index(size)] = rolling_hashes
            within_word[: len(end_chars), sizes.index(size)] = (
                word_indices[: len(end_chars)] == word_indices[size - 1 :]
            )
    return ngrams[within_word], sum(np.maximum(lengths + 3 - size, 0) for size in sizes)


def pad_sequences(
    values: np.ndarray,
    lengths: np.ndarray,
    prefix: Sequence[int],
    suffix: Sequence[int],
) -> np.ndarray:
    """Add ``prefix`` and ``suffix`` to each of the flattened sequences with the given lengths."""
    offsets = lengths_to_offsets(lengths + len(prefix) + len(suffix))
    result = np.empty(offsets[-1], values.dtype)
    value_mask = np.ones(offsets[-1], bool)
    for starts, markers in (
        (offsets[:-1], prefix),
        (offsets[1:] - len(suffix), suffix),
    ):
        for i, marker in enumerate(markers):
            result[starts + i], value_mask[starts + i] = marker, False
    result[value_mask] = values
    return result


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of up to ``width`` words ending at each position."""
    windows = hashes.copy()
    for lag in range(1, width):
        rotation = lag * WINDOW_ROTATION % 64
        windows[lag:] ^= hashes[:-lag] << rotation | hashes[:-lag] >> (64 - rotation)
    return windows


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = values.view(np.uint64)
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
