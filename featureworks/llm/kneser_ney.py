"""Perplexity filtering with an interpolated modified Kneser-Ney model (Chen and Goodman, 1998).

The model is a table with one additive weight per n-gram: its log-probability gain over backing off,
plus the backoff penalty it applies to the next word (Heafield et al., 2012). The log-probability
of a text is then the sum of its n-gram weights, computed with a join and an aggregation.

Text is tokenized on ASCII whitespace, and only A to Z are lowercased. Each text is one sequence,
padded with start markers and followed by an end marker that counts as a token.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    grouping,
    lit,
    log10,
    pmod,
    xxhash64,
)

from featureworks.llm import gram_levels
from featureworks.llm.corpus import broadcast_if_small, filter_by_keys, valid_utf8_text
from featureworks.llm.gram_levels import (
    COUNT_STATS_SCHEMA,
    WEIGHT_SCHEMA,
    Smoothing,
    ShardBatches,
)
from featureworks.llm.gram_weights import sum_weights
from featureworks.llm.parcels import (
    MessageStore,
    ShuffleExchange,
    messages_to_dataframe,
)
from featureworks.runtime.scratch import (
    materialize,
    releasing_shuffles,
    new_scratch_path,
)

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Thresholds are exact quantiles of log10 perplexity, rounded up to this many steps per unit.
_STEPS_PER_DECADE = 1000

# Sizing for fitting: bytes of text per shard, shards per batch, and the maximum number of batches.
_SHARD_BYTES = 3 << 20
_WAVE_SHARDS = 10
_MOST_WAVES = 6


@dataclass(frozen=True)
class KneserNeyModel:
    """A model of the given ``order``, stored as ``weights`` (``gram``, ``weight``, ``uses``).

    ``unknown`` is the log10 probability of an out-of-vocabulary word.
    """

    order: int
    weights: DataFrame
    unknown: float

    @classmethod
    def fit(cls, docs: DataFrame, order: int = 3) -> KneserNeyModel:
        """Fit the model on all of ``docs``. If it is empty, every text has probability 1."""
        fitter = _KneserNeyFitter(docs, order)
        count_stats = {size: fitter.count(size) for size in range(order, 0, -1)}
        discounts_by_size = {
            size: discounts(stats[2:]) for size, stats in count_stats.items()
        }

        # Unigrams back off to a uniform distribution over the vocabulary plus one unknown word.
        total, vocab_size, n1, n2, *_ = count_stats[1]
        discounted_mass = math.sumprod(
            discounts_by_size[1], (n1, n2, vocab_size - n1 - n2)
        )
        oov_prob = discounted_mass / total / (vocab_size + 1) if vocab_size else 1.0
        return cls(
            order,
            fitter.weights(Smoothing(discounts_by_size, total, oov_prob)),
            math.log10(oov_prob),
        )

    def score(self, docs: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
        """Return ``n_tokens``, ``log10_prob`` and ``perplexity`` for each document.

        ``passthrough_cols`` are included. A null or empty text is scored as just the end marker.
        """
        log10_prob = col("n_tokens") * self.unknown + col("total")
        return sum_weights(docs, self.weights, self.order, passthrough_cols).select(
            "carried.*",
            "n_tokens",
            log10_prob.alias("log10_prob"),
            F.pow(10, -log10_prob / col("n_tokens")).alias("perplexity"),
        )


@dataclass(frozen=True)
class PerplexityFilter:
    """Keeps documents whose perplexity is within a threshold calibrated on trusted text.

    Trusted texts are split in half by hash. The model is trained on the distinct texts of one half.
    The entire holdout half sets each language's threshold at the given ``quantile``.
    """

    order: int = 3
    quantile: float = 0.99
    min_documents: int = 20

    def apply(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang``, scores, ``threshold`` and ``kept`` for each document.

        A document is trusted if all its non-null ``labels`` have ``quality`` 1. A null language,
        or one with fewer than ``min_documents`` for calibration, uses the quantile over all
        languages. If there is none, the threshold is null and everything is kept. Ties are kept.
        """
        min_labels = labels.groupBy("doc_id").agg(
            F.min(col("quality").cast("int")).alias("label")
        )
        trusted_ids = materialize(min_labels.where("label > 0").select("doc_id"))
        is_holdout = pmod(xxhash64(valid_utf8_text()), 2) == 0
        train_df = filter_by_keys(
            docs.where(~is_holdout), col("doc_id"), trusted_ids, "semi"
        )
        model = KneserNeyModel.fit(
            train_df.select(valid_utf8_text()).distinct(), self.order
        )
        scored = model.score(docs, "doc_id", "lang", is_holdout.alias("unseen"))
        scored = scored.withColumn(
            "step", ceil(log10("perplexity") * _STEPS_PER_DECADE)
        )

        calibration_df = scored.where("unseen").join(trusted_ids, "doc_id", "semi")
        thresholds = materialize(self._quantiles(calibration_df))
        (pooled_threshold,) = thresholds.where("pooled").agg(F.max("limit")).first()
        by_lang = thresholds.where(
            ~col("pooled") & (col("documents") >= self.min_documents)
        )
        threshold = coalesce("limit", lit(pooled_threshold))
        return scored.join(broadcast_if_small(by_lang), "lang", "left").select(
            *("doc_id", "lang", "n_tokens", "log10_prob", "perplexity"),
            F.pow(10, threshold / _STEPS_PER_DECADE).alias("threshold"),
            (threshold.isNull() | (col("step") <= threshold)).alias("kept"),
        )

    def _quantiles(self, scored: DataFrame) -> DataFrame:
        """Compute per-language and pooled quantiles of ``step`` from bounded-size histograms."""
        histograms = scored.groupingSets(
            [["lang", "step"], ["step"]], "lang", "step"
        ).agg((grouping("lang") == 1).alias("pooled"), F.count("*").alias("count"))
        lang_window = Window.partitionBy("pooled", "lang")
        return (
            histograms.withColumn("documents", F.sum("count").over(lang_window))
            .withColumn("so_far", F.sum("count").over(lang_window.orderBy("step")))
            .where(col("so_far") >= self.quantile * col("documents"))
            .groupBy("pooled", "lang", "documents")
            .agg(F.min("step").alias("limit"))
        )


def discounts(count_of_counts: Sequence[int]) -> tuple[float, ...]:
    """Estimate discounts for counts of 1, 2 and 3+ from how many n-grams have counts 1 to 4."""
    if not all(count_of_counts):
        return FALLBACK_DISCOUNTS
    n = (None, *count_of_counts)
    estimates = tuple(
        k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k] for k in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


class _KneserNeyFitter:
    """Runs the steps of :mod:`featureworks.llm.gram_levels` and frees their intermediate data."""

    def __init__(self, docs: DataFrame, order: int):
        texts = docs.select(valid_utf8_text())
        self._spark = docs.sparkSession
        self._order = order
        with releasing_shuffles(self._spark):
            self._post = ShuffleExchange.sized_for(texts, _SHARD_BYTES)
        shards = self._post.shards
        self._waves = ShardBatches(
            shards, min(_MOST_WAVES, math.ceil(shards / _WAVE_SHARDS))
        )
        self._tokens = self._post.from_blocks(
            texts, partial(gram_levels.tokenize, order)
        )
        self._counted: dict[int, list[MessageStore]] = {}

    def count(self, size: int) -> list[int]:
        """Count n-grams of one size and return count statistics. Larger sizes must run first."""
        step = partial(gram_levels.count, self._waves)
        self._counted[size] = [
            self._post.from_step(step, grams=_union_topic(stores, f"grams{batch}"))
            for batch, stores in enumerate(self._sent_to(size))
        ]
        stats = messages_to_dataframe(
            _union_topic(self._counted[size], "tally"), COUNT_STATS_SCHEMA
        )
        return [total or 0 for total in stats.groupBy().sum().first()]

    def weights(self, smoothing: Smoothing) -> DataFrame:
        """Compute and write the weights, shortest n-grams first, freeing the counts once used."""
        path = new_scratch_path(self._spark, "weights")
        responses = []
        for size in range(1, self._order + 1):
            step = partial(gram_levels.weigh, size, smoothing, self._waves)
            outputs = []
            for batch, stores in enumerate(self._sent_to(size)):
                sources = {
                    "grams": stores,
                    "contexts": stores,
                    "lower": responses,
                    "backoffs": responses,
                }
                inputs = {
                    name: _union_topic(source, f"{name}{batch}")
                    for name, source in sources.items()
                }
                outputs.append(self._post.from_step(step, **inputs))
                for name, source in sources.items():
                    _free_topics(source, f"{name}{batch}")
            _free_topics([*responses, *self._counted.pop(size)])
            if size == self._order:
                self._tokens.free()
            # The Parquet v2 writer delta-encodes the sorted hashes.
            writer = messages_to_dataframe(
                _union_topic(outputs, "weights"), WEIGHT_SCHEMA
            ).write.mode("append")
            writer.option("parquet.writer.version", "v2").parquet(
                path, compression="zstd"
            )
            _free_topics(outputs, "weights")
            responses = outputs
        _free_topics(responses)
        return self._spark.read.schema(WEIGHT_SCHEMA).parquet(path)

    def _sent_to(self, size: int) -> Iterator[list[MessageStore]]:
        """Yield the input message stores for each shard batch.

        The highest-order n-grams are too numerous to keep, so they are recomputed.
        """
        for batch in range(self._waves.count):
            if size < self._order:
                yield self._counted[size + 1]
            else:
                step = partial(gram_levels.deal, size, self._waves, batch)
                ngram_store = self._post.from_kept(self._tokens["tokens"], step)
                yield [ngram_store]
                ngram_store.free()


def _union_topic(held: Sequence[MessageStore], topic: str) -> DataFrame | None:
    return reduce(DataFrame.union, (store[topic] for store in held)) if held else None


def _free_topics(held: Sequence[MessageStore], *topics: str) -> None:
    for store in held:
        store.free(*topics)
