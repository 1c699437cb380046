"""Toxicity classification with a bag-of-subwords model (Joulin et al., 2017).

Each text is represented by the average embedding of its words' character n-grams and classified by
a linear softmax layer. The embeddings and classifier are trained jointly. An inflected or misspelt
insult shares most of its n-grams with the known form, so it gets a similar embedding.

An embedding that occurs n times in a text has weight log(1 + n). This keeps a long text from
diluting a few insults, and a heavily repeated harmless word from causing a false positive.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lit,
    log,
    try_divide,
    when,
    xxhash64,
)

from featureworks.llm.corpus import SampleLimit, apply_text_udf, to_struct_array, sliced
from featureworks.llm.words import Words, normalized_words, hash_character_ngrams
from featureworks.runtime.arrays import flatten_lists, list_lengths, run_sums, to_lists
from featureworks.runtime.scratch import temporary_table

GRAM_SIZES = (3, 4, 5, 6)

# Feature selection expands every word into n-grams, which use far more memory than the text.
_SCREENING_SLICE_BYTES = 1 << 18


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity model: a vocabulary of hashed ``subwords`` and the learned parameters.

    The last row of ``embeddings`` is shared by all out-of-vocabulary n-grams.
    """

    subwords: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def transform(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (the toxicity probability) and ``predicted`` (1 if ``score`` >= 0.5).

        Texts that are null, empty or contain no words score 0. Does not trigger a shuffle.
        """
        scored = docs.withColumn("score", apply_text_udf(self._scores, "double"))
        return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))

    def keep_clean(self, docs: DataFrame) -> DataFrame:
        """Return the documents that score below 0.5, without adding columns."""
        return docs.where(apply_text_udf(self._scores, "double") < 0.5)

    def _scores(self, texts: pa.Array) -> pa.Array:
        bags = pa.Table.from_struct_array(_build_embedding_bags(self.subwords, texts))
        toxic_probs = _predict_probabilities(
            bags, self.embeddings, self.weights, self.bias
        )[:, 1]
        has_words = (
            run_sums(flatten_lists(bags["shares"]), list_lengths(bags["shares"])) > 0
        )
        return pa.array(np.where(has_words, toxic_probs, 0.0))


@dataclass(frozen=True)
class ToxicityClassifier:
    """Estimator that trains a :class:`ToxicityModel`.

    Training uses a ``sample`` of the labelled documents. An n-gram gets its own embedding if the G
    statistic between its presence and the label is at least ``min_evidence`` and ranks in the top
    ``max_subwords``. Embeddings for other n-grams would only fit noise.
    """

    sample: SampleLimit = SampleLimit(rows=20_000, text_bytes=24 << 20)
    max_subwords: int = 20_000
    min_evidence: float = 10.83
    dimensions: int = 16
    steps: int = 2000
    batch_size: int = 128
    learning_rate: float = 1.0
    seed: int = 42

    def fit(self, docs: DataFrame, labels: DataFrame) -> ToxicityModel:
        """Train a model on ``labels`` (``doc_id``, ``toxic`` 0 or 1). Null labels are ignored.

        If there are no labelled documents, the model classifies every text as non-toxic.
        """
        targets = labels.select("doc_id", (col("toxic").cast("int") > 0).alias("label"))
        with temporary_table(self.sample.draw(docs, targets)) as sample:
            subwords = self._telling_subwords(sample)
            bag = apply_text_udf(
                partial(_build_embedding_bags, subwords),
                "rows array<int>, shares array<float>",
            )
            bags = sample.select(
                xxhash64("text").alias("order"), "label", bag.alias("bag")
            )
            examples = bags.select("order", "label", "bag.*").toArrow().sort_by("order")
        return ToxicityModel(subwords, *self._train(examples, len(subwords) + 1))

    def _telling_subwords(self, sample: DataFrame) -> np.ndarray:
        total_docs, total_toxic = sample.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        ngram_stats = (
            sample.mapInArrow(_presence_counts, "gram long, texts long, toxic long")
            .groupBy("gram")
            .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
            .withColumn(
                "evidence",
                _g_statistic(col("toxic"), col("texts"), total_toxic, total_docs),
            )
        )
        significant = ngram_stats.where(col("evidence") >= self.min_evidence)
        top_ngrams = significant.orderBy(desc("evidence"), "gram").limit(
            self.max_subwords
        )
        return top_ngrams.toArrow()["gram"].to_numpy().view(np.uint64)

    def _train(self, examples: pa.Table, num_embeddings: int) -> list[np.ndarray]:
        """Fit the embeddings, weights and bias with mini-batch AdaGrad on cross-entropy loss."""
        rng = np.random.default_rng(self.seed)
        embeddings = np.zeros((num_embeddings, self.dimensions))
        weights = rng.normal(size=(self.dimensions, 2))
        bias = np.log(
            np.bincount(examples["label"].to_numpy(), minlength=2) + [1.0, 0.1]
        )
        params = [embeddings, weights, bias]
        accumulators = [np.full_like(param, 1e-12) for param in params]
        for _ in range(self.steps if len(examples) else 0):
            batch = examples.take(rng.integers(len(examples), size=self.batch_size))
            for param, accumulator, grad in zip(
                params, accumulators, gradients(batch, *params)
            ):
                accumulator += grad**2
                param -= self.learning_rate * grad / np.sqrt(accumulator)
        return params


def gradients(
    batch: pa.Table, embeddings: np.ndarray, weights: np.ndarray, bias: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute mean cross-entropy gradients for a batch of ``rows``, ``shares`` and ``label``."""
    errors = _predict_probabilities(batch, embeddings, weights, bias)
    errors[np.arange(len(batch)), batch["label"].to_numpy()] -= 1
    errors /= len(batch)
    rows = flatten_lists(batch["rows"])
    bag_weights = flatten_lists(batch["shares"])
    weighted_errors = (
        np.repeat(errors.T, list_lengths(batch["rows"]), axis=1) * bag_weights
    )
    row_errors = np.column_stack(
        [np.bincount(rows, err, len(embeddings)) for err in weighted_errors]
    )
    return row_errors @ weights.T, embeddings.T @ row_errors, errors.sum(axis=0)


def _predict_probabilities(
    bags: pa.Table, embeddings: np.ndarray, weights: np.ndarray, bias: np.ndarray
) -> np.ndarray:
    # Pooling and projection commute, so average two logits per subword instead of a full embedding.
    projected = (embeddings @ weights)[flatten_lists(bags["rows"])]
    pooled = run_sums(
        projected * flatten_lists(bags["shares"])[:, None], list_lengths(bags["rows"])
    )
    logits = pooled + bias
    return np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))


def _extract_subwords(texts: pa.Array) -> Words:
    """Return the dictionary-encoded character n-gram hashes of each text."""
    words = normalized_words(texts)
    ngrams, ngrams_per_word = hash_character_ngrams(words.vocabulary, GRAM_SIZES)
    encoded = pa.array(ngrams).dictionary_encode()
    codes = flatten_lists(to_lists(encoded.indices, ngrams_per_word).take(words.codes))
    return Words(encoded.dictionary, codes, words.total(ngrams_per_word))


def _presence_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches, _SCREENING_SLICE_BYTES):
        (ngrams, codes, lengths), _ = _extract_subwords(batch["text"]).distinct()
        is_toxic = np.repeat(batch["label"].to_numpy() == 1, lengths)
        counts = [
            np.bincount(subset, minlength=len(ngrams))
            for subset in (codes, codes[is_toxic])
        ]
        yield pa.record_batch(
            [ngrams.view(pa.int64()), *counts], ["gram", "texts", "toxic"]
        )


def _build_embedding_bags(subwords: np.ndarray, texts: pa.Array) -> pa.StructArray:
    """Return each text's embedding indices (``rows``) and normalized weights (``shares``)."""
    words = normalized_words(texts)
    vocabulary = pa.array(subwords)
    ngrams, ngrams_per_word = hash_character_ngrams(words.vocabulary, GRAM_SIZES)
    vocab_indices = pc.index_in(ngrams, vocabulary)
    in_vocab_counts = run_sums(np.asarray(vocab_indices.is_valid()), ngrams_per_word)
    codes = flatten_lists(
        to_lists(vocab_indices.drop_null(), in_vocab_counts).take(words.codes)
    )
    bags, counts = Words(vocabulary, codes, words.total(in_vocab_counts)).distinct()

    ends = np.cumsum(bags.lengths)
    lengths = bags.lengths + 1
    rows = np.insert(bags.codes, ends, len(subwords)).astype(np.int32)
    log_counts = np.log1p(
        np.insert(counts, ends, words.total(ngrams_per_word - in_vocab_counts)),
        dtype=np.float32,
    )
    bag_weights = log_counts / np.repeat(
        np.maximum(run_sums(log_counts, lengths), 1e-9), lengths
    )
    return to_struct_array(
        {"rows": to_lists(rows, lengths), "shares": to_lists(bag_weights, lengths)}
    )


def _g_statistic(
    toxic_count: Column, doc_count: Column, total_toxic: int, total_docs: int
) -> Column:
    """Compute the G statistic (twice the log-likelihood ratio) of n-gram presence vs. the label."""

    def log_likelihood(positives: Column, trials: Column) -> Column:
        counts = (positives, trials - positives)
        return sum(
            when(n > 0, n * log(try_divide(n, trials))).otherwise(0) for n in counts
        )

    alternative_ll = log_likelihood(toxic_count, doc_count) + log_likelihood(
        total_toxic - toxic_count, total_docs - doc_count
    )
    return 2 * (alternative_ll - log_likelihood(lit(total_toxic), lit(total_docs)))
