"""Language identification for multilingual documents (based on Lui, Lau and Baldwin, 2014).

Each language is a distribution over character n-grams, which gives every word a likelihood. A
document is a mixture: each word comes from one language, in proportions estimated by
expectation-maximisation (EM). Starting from the best single language, another one is added only
if it raises the log-likelihood by more than a penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from featureworks.llm.corpus import (
    apply_text_udf,
    to_struct_array,
    sliced,
    valid_utf8_text,
    with_struct_fields,
)
from featureworks.llm.words import (
    SLICE_BYTES,
    Words,
    normalized_words,
    hash_character_ngrams,
    code_points,
)
from featureworks.runtime.arrays import owners, run_sums, to_lists
from featureworks.runtime.limits import get_max_task_bytes

GRAM_SIZES = (1, 2, 3, 4, 5)
UNDETERMINED = "und"

_RESULT_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"

# The weight of the uniform distribution in each language's n-gram distribution.
_SMOOTHING = 0.01

# Cap a word's likelihood ratio between any two languages at e^8, so that a single name or quoted
# term cannot add a language.
_MAX_WORD_EVIDENCE = 8.0

_EM_STEPS = 200
_EM_TOLERANCE = 1e-4


@dataclass(frozen=True)
class LanguageModel:
    """A character n-gram model: sorted ``languages`` and their log-probabilities per bucket."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, buckets: int = 1 << 17) -> LanguageModel:
        """Fit the model from n-gram counts per ``lang``. Rows with a null ``lang`` are ignored.

        N-grams are hashed into ``buckets``, so the model's size depends only on the number of
        languages. Raises ``ValueError`` if the model would not fit in a task's memory.
        """
        labeled = docs.select(col("lang").cast("string"), valid_utf8_text()).dropna(
            subset="lang"
        )
        max_langs = get_max_task_bytes(docs.sparkSession) // (8 * buckets)
        langs = sorted(
            lang for (lang,) in labeled.select("lang").distinct().take(max_langs + 1)
        )
        if len(langs) > max_langs:
            raise ValueError(
                f"{buckets} buckets leave room for only {max_langs} languages"
            )

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros((len(langs), buckets))
            for batch in sliced(batches):
                encoded = batch["lang"].dictionary_encode()
                for code, lang in enumerate(encoded.dictionary.to_pylist()):
                    words = _words_with_letters(
                        batch["text"].filter(encoded.indices.to_numpy() == code)
                    )
                    bucket_ids, per_word = _bucket_ngrams(words, buckets)
                    freqs = np.repeat(
                        np.bincount(words.codes, minlength=len(per_word)), per_word
                    )
                    counts[langs.index(lang)] += np.bincount(bucket_ids, freqs, buckets)
            cells = np.flatnonzero(counts)
            yield pa.record_batch({"cell": cells, "uses": counts.ravel()[cells]})

        partial_counts = labeled.mapInArrow(count_ngrams, "cell long, uses double")
        totals = (
            partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
        )
        counts = np.zeros((len(langs), buckets))
        counts.ravel()[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
        has_ngrams = counts.any(axis=1)
        probs = counts[has_ngrams] / counts[has_ngrams].sum(axis=1, keepdims=True)
        log_probs = np.log((1 - _SMOOTHING) * probs + _SMOOTHING / buckets).astype(
            np.float32
        )
        return cls(
            tuple(lang for lang, seen in zip(langs, has_ngrams) if seen), log_probs
        )

    def transform(self, docs: DataFrame, penalty: float = 12.0) -> DataFrame:
        """Add ``languages``, each with its ``share`` of the words, in descending order of share.

        ``lang_pred`` and ``score`` are the top language and its share, with ties broken
        alphabetically. Each additional language must raise the log-likelihood by ``penalty`` plus
        half the log of the word count. A null text, a text without letters, or any text under an
        empty model gets ``und`` with score 0 and no languages. Requires no shuffle.
        """
        # Processing a slice holds a few values in memory per word and language.
        slice_bytes = SLICE_BYTES * 4 // max(4, len(self.languages))
        predictions = apply_text_udf(
            lambda texts: self._identify(texts, penalty), _RESULT_SCHEMA, slice_bytes
        )
        return with_struct_fields(docs, predictions)

    def _identify(self, texts: pa.Array, penalty: float) -> pa.StructArray:
        words, freqs = _words_with_letters(texts).distinct()
        langs = pa.array([UNDETERMINED, *self.languages])
        shares = np.zeros((len(texts), len(langs)))
        if self.languages and len(freqs):
            non_empty = words.lengths > 0
            likelihoods = WordLikelihoods(
                self._likelihoods(words)[words.codes], freqs, words.lengths[non_empty]
            )
            shares[non_empty, 1:] = select_mixture(likelihoods, penalty)
        order = np.argsort(-shares, axis=1, kind="stable")
        shares = np.take_along_axis(shares, order, axis=1)
        present = shares > 0
        entries = to_struct_array(
            {"lang": langs.take(order[present]), "share": shares[present]}
        )
        return to_struct_array(
            {
                "lang_pred": langs.take(order[:, 0]),
                "score": np.minimum(shares[:, 0], 1),
                "languages": to_lists(entries, present.sum(axis=1)),
            }
        )

    def _likelihoods(self, words: Words) -> np.ndarray:
        """Return each vocabulary entry's likelihood per language, relative to its best language."""
        bucket_ids, per_word = _bucket_ngrams(words, self.log_probabilities.shape[1])
        sums = [
            run_sums(table[bucket_ids], per_word) for table in self.log_probabilities
        ]
        # Average over n-gram sizes: each covers the same word, so it is not independent evidence.
        scores = np.column_stack(sums).astype(np.float64) / len(GRAM_SIZES)
        return np.exp(
            np.maximum(scores - scores.max(axis=1, keepdims=True), -_MAX_WORD_EVIDENCE)
        )


class WordLikelihoods(NamedTuple):
    """Per-language likelihoods of the distinct words of each document in a batch.

    ``uses`` holds the term frequencies and ``lengths`` the distinct word count per document.
    """

    likelihoods: np.ndarray
    uses: np.ndarray
    lengths: np.ndarray

    def of(self, doc_mask: np.ndarray) -> WordLikelihoods:
        """Filter the documents by a boolean mask."""
        mask = np.repeat(doc_mask, self.lengths)
        return WordLikelihoods(
            self.likelihoods[mask], self.uses[mask], self.lengths[doc_mask]
        )

    def mixed(self, shares: np.ndarray) -> np.ndarray:
        """Return the likelihood of each word under its document's mixture proportions."""
        return np.einsum("wl,wl->w", self.likelihoods, shares[owners(self.lengths)])

    def log_likelihood(self, shares: np.ndarray) -> np.ndarray:
        """Return the log-likelihood of each document."""
        return run_sums(self.uses * np.log(self.mixed(shares)), self.lengths)

    def growth(self, shares: np.ndarray) -> np.ndarray:
        """Return the multiplicative update that one EM iteration applies to each proportion."""
        ratios = self.likelihoods * (self.uses / self.mixed(shares))[:, None]
        return (
            run_sums(ratios, self.lengths) / run_sums(self.uses, self.lengths)[:, None]
        )


def select_mixture(words: WordLikelihoods, penalty: float) -> np.ndarray:
    """Return per-document proportions, greedily adding languages whose gain exceeds the penalty."""
    word_counts = run_sums(words.uses, words.lengths)
    min_gain = penalty + np.log(word_counts) / 2
    lang_scores = run_sums(
        np.log(words.likelihoods) * words.uses[:, None], words.lengths
    )
    shares = np.eye(lang_scores.shape[1])[lang_scores.argmax(axis=1)]
    best_scores = lang_scores.max(axis=1)
    tried = shares > 0
    active = np.arange(len(word_counts))
    while True:
        # The log-likelihood is concave, so this is an upper bound on the gain from a new language.
        gain_bound = word_counts[active, None] * np.log(words.growth(shares[active]))
        gain_bound[tried[active]] = -np.inf
        can_improve = gain_bound.max(axis=1) > min_gain[active]
        if not can_improve.any():
            return shares
        active = active[can_improve]
        words = words.of(can_improve)
        candidates = gain_bound[can_improve].argmax(axis=1)
        tried[active, candidates] = True
        initial_shares = (
            0.8 * shares[active] + 0.2 * np.eye(shares.shape[1])[candidates]
        )
        proposed = estimate_proportions(words, initial_shares)
        scores = words.log_likelihood(proposed)
        accept = scores - best_scores[active] > min_gain[active]
        shares[active[accept]], best_scores[active[accept]] = (
            proposed[accept],
            scores[accept],
        )


def estimate_proportions(
    words: WordLikelihoods, initial_shares: np.ndarray
) -> np.ndarray:
    """Run EM over the languages in ``initial_shares`` until each document converges."""
    shares = initial_shares.copy()
    active = np.arange(len(initial_shares))
    for _ in range(_EM_STEPS):
        updated = shares[active] * words.growth(shares[active])
        unconverged = np.abs(updated - shares[active]).max(axis=1) > _EM_TOLERANCE
        shares[active] = updated
        if not unconverged.any():
            break
        active = active[unconverged]
        words = words.of(unconverged)
    return shares


def _words_with_letters(texts: pa.Array) -> Words:
    """Tokenize the texts, keeping only words that contain a letter."""
    words = normalized_words(texts)
    chars, lengths = code_points(words.vocabulary)
    has_letter = run_sums(np.strings.isalpha(chars.view("U1")), lengths) > 0
    return Words(
        words.vocabulary, words.codes[has_letter[words.codes]], words.total(has_letter)
    )


def _bucket_ngrams(words: Words, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    hashes, per_word = hash_character_ngrams(words.vocabulary, GRAM_SIZES)
    return ((hashes >> 32) * np.uint64(buckets) >> 32).view(np.int64), per_word
