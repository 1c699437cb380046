"""Detect benchmark contamination in training text, allowing for word substitutions.

A spaced seed hashes the words at the 1 positions of a mask and ignores those at the 0 positions
(Ma, Tromp and Li, 2002). A seed shared by a document and a benchmark item gives a candidate
alignment, which is then verified word by word. Only built-in Spark SQL functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_remove,
    broadcast,
    col,
    count_distinct,
    explode,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    spark_partition_id,
    stack,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from featureworks.llm.corpus import (
    NARROW_ROW_BYTES,
    skew_safe_join,
    filter_by_keys,
    valid_utf8_text,
)
from featureworks.runtime.limits import BROADCAST_BYTES
from featureworks.runtime.scratch import ScratchTable, materialize, temporary_table

# Words are lowercased runs of letters and digits, so matching ignores punctuation and whitespace.
WORD_PATTERN = r"[\p{L}\p{N}]+"

# Number of salt buckets for spreading hot seeds or items when the benchmark is too big to broadcast.
_SALTS = 16


@dataclass(frozen=True)
class SpacedSeeds:
    """Detect overlaps of ``window`` words with an item, with up to ``substitutions`` mismatches.

    The ``masks`` must be lossless so that no overlap is missed: for any substitution positions, some
    mask must fit in the window without a 1 on any of them. Items shorter than the window must match
    exactly and in full. Null items never match, nor do items with fewer than ``min_words`` words,
    since such short phrases are too common to indicate contamination.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1101111", "110010111")
    min_words: int = 8

    def __post_init__(self) -> None:
        if min(map(len, self.masks)) > self.min_words:
            raise ValueError(f"no mask fits in an item of {self.min_words} words")
        mask_placements = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(
                placement.isdisjoint(mismatches) for placement in mask_placements
            ):
                raise ValueError(
                    f"the masks miss a window with substitutions at {mismatches}"
                )

    def overlaps(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return one row per document, ``benchmark`` item (``item_id``, ``text``) and alignment.

        ``doc_start`` and ``item_start`` are zero-based word offsets. ``n_words`` spans the first
        matching window through the end of the last, and ``n_changed`` counts mismatches in that span.
        """
        doc_keys = docs.select("doc_id", _text_key())
        matches = self._overlaps_by_text(docs, benchmark)
        return skew_safe_join(doc_keys, matches, "text_key", "inner").drop("text_key")

    def flag(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return ``contaminated``, ``n_items`` and the longest overlap's ``n_words`` per document.

        Null, empty and very short texts are never flagged. An empty benchmark flags nothing.
        """
        item_count = count_distinct(struct("item_id"))
        max_words = F.max("n_words")
        matches = self._overlaps_by_text(docs, benchmark).groupBy("text_key")
        matches = materialize(
            matches.agg(item_count.alias("n_items"), max_words.alias("n_words"))
        )
        joined = skew_safe_join(
            docs.select("doc_id", _text_key()), matches, "text_key", "left"
        )
        counts = (
            zeroifnull(name).cast("long").alias(name) for name in ("n_items", "n_words")
        )
        return joined.select(
            "doc_id", isnotnull("n_items").alias("contaminated"), *counts
        )

    def remove(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Drop documents that overlap the benchmark and return the rest unchanged."""
        matches = self._overlaps_by_text(docs, benchmark)
        return filter_by_keys(docs, _text_key(), matches.select("text_key"), "anti")

    def _overlaps_by_text(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Find overlaps per distinct text, so that duplicates are verified only once."""
        tokenized_items = benchmark.select("item_id", _words()).where(
            F.size("words") >= self.min_words
        )
        keyed_items = tokenized_items.distinct().withColumn(
            "item_key", xxhash64("item_id", "words")
        )
        with (
            temporary_table(keyed_items) as items,
            temporary_table(self._alignments(docs, items)) as alignments,
        ):
            candidate_docs = filter_by_keys(
                docs, _text_key(), alignments.select("text_key"), "semi"
            )
            texts = candidate_docs.select(_text_key(), _words()).dropDuplicates(
                ["text_key"]
            )
            passages = (
                alignments.join(texts, "text_key")
                .withColumn("in_text", F.slice("words", col("doc_start") + 1, "length"))
                .drop("words")
            )
            item_bytes = NARROW_ROW_BYTES + 8 * F.size("words").cast("long")
            aligned = _join_benchmark(
                passages, items, "item_key", item_bytes, col("text_key")
            )
            item_passage = F.slice("words", col("item_start") + 1, "length")
            return ScratchTable.of(
                self._verified(aligned.withColumn("in_item", item_passage))
            ).rows

    def _alignments(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Find distinct alignments by extending seed hits both ways until the text or item ends."""
        item_seeds = self._seeds(items, "item_key").toDF(
            "item_key", "item_size", "item_at", "seed"
        )
        doc_seeds = self._seeds(docs.select(_text_key(), _words()), "text_key")
        seed_bytes = lit(NARROW_ROW_BYTES)
        hits = _join_benchmark(
            doc_seeds, item_seeds, "seed", seed_bytes, spark_partition_id()
        )
        left_extent = least("at", "item_at")
        right_extent = least(col("size") - col("at"), col("item_size") - col("item_at"))
        return hits.select(
            "text_key",
            "item_key",
            (col("at") - left_extent).alias("doc_start"),
            (col("item_at") - left_extent).alias("item_start"),
            (left_extent + right_extent).alias("length"),
        ).distinct()

    def _seeds(self, texts: DataFrame, key: str) -> DataFrame:
        """Return one row per ``seed``, with ``key``, word count ``size`` and start offset ``at``."""
        position, size = col("at"), F.size("words")
        seeds = (
            when(
                position + len(mask) <= size,
                xxhash64(
                    lit(mask_index),
                    *(
                        get("words", position + offset)
                        for offset in _mask_offsets(mask)
                    ),
                ),
            )
            for mask_index, mask in enumerate(self.masks)
        )
        exploded = texts.withColumn("at", explode(sequence(lit(0), size)))
        stacked_seeds = stack(lit(len(self.masks)), *seeds)
        seed_rows = exploded.select(key, size, "at", stacked_seeds)
        return seed_rows.toDF(key, "size", "at", "seed").where(isnotnull("seed"))

    def _verified(self, aligned: DataFrame) -> DataFrame:
        """Keep alignments that have at least one window within the substitution limit."""
        window = least(F.size("words"), lit(self.window))
        max_mismatches = when(window == self.window, self.substitutions).otherwise(0)

        def count_mismatches(start: Column, length: Column) -> Column:
            return F.size(array_remove(F.slice("same", start + 1, length), True))

        starts = sequence(lit(0), greatest(col("length") - window, lit(0)))
        match_start = array_min("starts")
        match_length = array_max("starts") + window - match_start
        return (
            aligned.where(col("length") >= window)
            .withColumn("same", zip_with("in_text", "in_item", lambda a, b: a == b))
            .withColumn(
                "starts",
                F.filter(
                    starts,
                    lambda start: count_mismatches(start, window) <= max_mismatches,
                ),
            )
            .where(F.size("starts") > 0)
            .select(
                "text_key",
                "item_id",
                (col("doc_start") + match_start).alias("doc_start"),
                (col("item_start") + match_start).alias("item_start"),
                match_length.alias("n_words"),
                count_mismatches(match_start, match_length).alias("n_changed"),
            )
        )


def _join_benchmark(
    df: DataFrame,
    benchmark: DataFrame,
    join_key: str,
    row_bytes: Column,
    salt_source: Column,
) -> DataFrame:
    """Join a benchmark-derived table, avoiding skew by broadcasting it or, if too big, salting."""
    estimated_bytes = benchmark.agg(F.sum(row_bytes)).first()[0] or 0
    if estimated_bytes <= BROADCAST_BYTES.of(df.sparkSession):
        return df.join(broadcast(benchmark), join_key)
    replicated = benchmark.withColumn("salt", explode(lit(list(range(_SALTS)))))
    salted = df.withColumn("salt", pmod(salt_source, lit(_SALTS)))
    return salted.join(replicated, [join_key, "salt"]).drop("salt")


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, digit in enumerate(mask) if digit == "1"]


def _text_key() -> Column:
    return xxhash64("text").alias("text_key")


def _words() -> Column:
    words = regexp_extract_all(lower(valid_utf8_text()), lit(WORD_PATTERN), 0)
    return transform(words, lambda word: xxhash64(word)).alias("words")
