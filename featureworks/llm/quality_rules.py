"""Document quality filtering with two fixed rules and an isolation forest over text statistics.

Instead of using a hand-tuned threshold per statistic, the forest detects multivariate outliers.
The anomaly score threshold is then calibrated on labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count_if,
    floor,
    greatest,
    lit,
    xxhash64,
)

from featureworks.llm.corpus import apply_text_udf, to_struct_array
from featureworks.llm.isolation_forest import IsolationForest
from featureworks.llm.words import (
    Words,
    code_points,
    splitmix64_mix,
    split_words,
    window_hashes,
)
from featureworks.runtime.arrays import (
    list_lengths,
    owners,
    positions_within_runs,
    run_sums,
    to_matrix,
)
from featureworks.runtime.scratch import materialize, temporary_table

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

# Non-alphanumeric characters expected in ordinary prose.
_PROSE_PUNCTUATION = ".,'’-"

STATISTICS = {
    "n_words": "runs of characters between ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": f"characters of {SYMBOLS}",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": f"words in windows of {REPEAT_WINDOW} words that the text has twice or more",
    "n_letters": "letters",
    "n_capitals": "upper-case letters",
    "n_marks": f"characters that are no letters, digits or one of {_PROSE_PUNCTUATION}",
    "n_marked_words": "words with such a character",
    "n_short_words": "words of up to three characters that have a letter",
    "n_stutters": "words that equal the word before them",
}

# Number of anomaly score bins used for threshold selection.
_SCORE_STEPS = 10_000


def rule_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``STATISTICS`` counts for each full text. Null text yields zeros."""
    counts = apply_text_udf(
        _compute_statistics, ", ".join(f"{name} long" for name in STATISTICS)
    )
    return docs.select("doc_id", counts.alias("counts")).select("doc_id", "counts.*")


@dataclass(frozen=True)
class QualityRules:
    """Quality filter using an isolation forest of ``trees`` trees, each fit on ``tree_rows`` rows.

    Training is unsupervised and uses at most ``trees * tree_rows`` of the labelled rows.
    The threshold is calibrated on all labelled rows.
    """

    trees: int = 200
    tree_rows: int = 128
    seed: int = 42

    def apply(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Return each document's statistics, ``base_failed``, ``anomaly_score`` and ``kept``.

        A document fails the fixed rules if it has fewer than 20 words (including null or empty text)
        or more than 30% of its words are in repeated windows. Otherwise it is kept unless its score
        reaches the threshold that misclassifies the fewest ``labels`` (``doc_id``, ``quality`` 0 or
        1). Null labels are ignored, and if no label is 0 the forest rejects nothing.
        """
        n_words = col("n_words")
        n_repeat_words = col("n_repeat_words")
        base_failed = (n_words < MIN_WORDS) | (
            100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
        )
        stats_df = materialize(
            rule_statistics(docs).withColumn("base_failed", base_failed)
        )
        is_good = (F.min(col("quality").cast("int")) > 0).alias("good")
        doc_labels_df = labels.groupBy("doc_id").agg(is_good).dropna()
        joined_df = stats_df.where(~col("base_failed")).join(doc_labels_df, "doc_id")
        with temporary_table(
            joined_df.select("doc_id", "good", _ratio_features())
        ) as labelled_df:
            score_udf = self._anomaly_score(labelled_df)
            threshold = _min_error_threshold(
                labelled_df.select("good", score_udf("shares").alias("score"))
            )
        is_inlier = floor(col("anomaly_score") * _SCORE_STEPS) < threshold
        scored_df = stats_df.withColumn("anomaly_score", score_udf(_ratio_features()))
        return scored_df.withColumn("kept", ~col("base_failed") & is_inlier)

    def _anomaly_score(self, labelled_df: DataFrame):
        """Fit an isolation forest and return a UDF that scores arrays of ratio features."""
        sample_df = labelled_df.orderBy(xxhash64("doc_id", "shares")).limit(
            self.trees * self.tree_rows
        )
        sample_ratios = sample_df.toArrow()["shares"]
        feature_matrix = to_matrix(sample_ratios, len(_RATIO_COLUMNS))
        forest = IsolationForest.grow(
            feature_matrix, self.trees, self.tree_rows, self.seed
        )

        def score_batch(ratios: pa.Array) -> pa.Array:
            return pa.array(forest.scores(to_matrix(ratios, len(_RATIO_COLUMNS))))

        return arrow_udf(score_batch, "double")


# Forest features as (numerator, denominator) pairs. Ratios keep length alone from being an anomaly.
_RATIO_COLUMNS = (
    ("word_chars", "n_words"),
    ("n_symbols", "n_words"),
    ("n_dup_lines", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_letters", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_marks", "word_chars"),
    ("n_marked_words", "n_words"),
    ("n_short_words", "n_words"),
    ("n_stutters", "n_words"),
)


def _ratio_features() -> Column:
    ratios = (
        col(numerator) / greatest(denominator, lit(1))
        for numerator, denominator in _RATIO_COLUMNS
    )
    return array(*ratios).alias("shares")


def _min_error_threshold(scored_df: DataFrame) -> int:
    """Return the threshold bin that misclassifies the fewest rows, taking the middle bin on ties."""
    score_bin = floor(col("score") * _SCORE_STEPS)
    histogram = (
        scored_df.groupBy(score_bin)
        .agg(count_if("good"), count_if(~col("good")))
        .collect()
    )
    gains = np.zeros(_SCORE_STEPS + 1, np.int64)
    for bin_index, n_good, n_bad in histogram:
        gains[bin_index] = n_bad - n_good
    cumulative_gains = np.cumsum(gains[::-1])[::-1]
    best_bins = np.flatnonzero(cumulative_gains == cumulative_gains.max())
    return (
        int(best_bins[len(best_bins) // 2])
        if cumulative_gains.max() > 0
        else len(gains)
    )


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    char_codes, word_lengths = code_points(words.vocabulary)
    chars = char_codes.view("U1")

    def is_in_charset(charset: str) -> np.ndarray:
        return np.isin(char_codes, [ord(char) for char in charset])

    letter_counts = run_sums(np.strings.isalpha(chars), word_lengths)
    special_char_counts = run_sums(
        ~(np.strings.isalnum(chars) | is_in_charset(_PROSE_PUNCTUATION)), word_lengths
    )
    positions = positions_within_runs(words.lengths)
    repeats_previous = (words.codes == np.roll(words.codes, 1)) & (positions > 0)
    return to_struct_array(
        {
            "n_words": words.lengths,
            "word_chars": words.total(word_lengths),
            "n_symbols": words.total(run_sums(is_in_charset(SYMBOLS), word_lengths)),
            "n_dup_lines": _count_duplicate_lines(texts),
            "n_repeat_words": _count_repeated_words(words, positions),
            "n_letters": words.total(letter_counts),
            "n_capitals": words.total(
                run_sums(np.strings.isupper(chars), word_lengths)
            ),
            "n_marks": words.total(special_char_counts),
            "n_marked_words": words.total(special_char_counts > 0),
            "n_short_words": words.total((word_lengths <= 3) & (letter_counts > 0)),
            "n_stutters": run_sums(repeats_previous, words.lengths),
        }
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    line_lists = pc.split_pattern(texts, "\n")
    encoded = line_lists.flatten().dictionary_encode()
    has_word = (
        pc.binary_length(pc.ascii_ltrim_whitespace(encoded.dictionary)).to_numpy() > 0
    )
    lines = Words(
        encoded.dictionary, encoded.indices.to_numpy(), list_lengths(line_lists)
    )
    return lines.total(has_word) - lines.distinct()[0].total(has_word)


def _count_repeated_words(words: Words, positions: np.ndarray) -> np.ndarray:
    # Salt word hashes with the document index so that windows only match within a document.
    hashes = splitmix64_mix((owners(words.lengths) + 1) << 32 | words.codes)
    window_ends = np.flatnonzero(positions >= REPEAT_WINDOW - 1)
    windows = window_hashes(hashes, REPEAT_WINDOW)[window_ends]
    unique_windows, counts = np.unique(windows, return_counts=True)
    window_ends = window_ends[
        np.asarray(pc.is_in(windows, pa.array(unique_windows[counts > 1])))
    ]
    is_repeated = np.zeros(len(hashes), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[window_ends - offset] = True
    return run_sums(is_repeated, words.lengths)
