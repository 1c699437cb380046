"""Tests for the Kneser-Ney model (against the textbook recursion) and the perplexity filter."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, format_string, lit, log10, pmod, xxhash64

from featureworks.llm import kneser_ney, parcels
from featureworks.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    KneserNeyModel,
    PerplexityFilter,
    discounts,
)
from featureworks.llm.words import split_and_hash_words
from featureworks.runtime.limits import BROADCAST_BYTES, HOT_KEY_ROWS
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    split_lowercase_words,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.plans import recorded_plans

DOCUMENTS_WITH_LANG_SCHEMA = "doc_id long, text string, lang string"
LABELS_SCHEMA = "doc_id long, quality int"


def extract_ngrams(text, order):
    tokens = [*[" start"] * (order - 1), *split_lowercase_words(text), " end"]
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


def fit_reference_model(texts, order):
    counts = {
        order: Counter(ngram for text in texts for ngram in extract_ngrams(text, order))
    }
    for n in reversed(range(1, order)):
        counts[n] = Counter(ngram[1:] for ngram in counts[n + 1])
    discounted_counts = {}
    context_totals = defaultdict(int)
    backoff_mass = defaultdict(float)
    for ngram_counts in counts.values():
        discount_values = discounts(
            [list(ngram_counts.values()).count(k) for k in (1, 2, 3, 4)]
        )
        for ngram, count in ngram_counts.items():
            discounted_counts[ngram] = count - discount_values[min(count, 3) - 1]
            context_totals[ngram[:-1]] += count
            backoff_mass[ngram[:-1]] += count - discounted_counts[ngram]

    def probability(ngram):
        backoff_prob = (
            probability(ngram[1:]) if len(ngram) > 1 else 1 / (len(counts[1]) + 1)
        )
        total = context_totals[ngram[:-1]]
        return (
            (discounted_counts.get(ngram, 0) + backoff_mass[ngram[:-1]] * backoff_prob)
            / total
            if total
            else backoff_prob
        )

    return probability, [word for (word,) in counts[1]]


def test_discounts_match_published_estimates():
    assert discounts([100, 50, 20, 10]) == pytest.approx((0.5, 1.4, 2.0))
    assert (
        discounts([100, 50, 0, 10]) == discounts([100, 1, 90, 1]) == FALLBACK_DISCOUNTS
    )


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_reference_at_default_and_low_broadcast_limits(
    documents, set_limit, order
):
    training_rows = [
        *enumerate(generate_text(i % 25, 60, "a b Ca d") for i in range(30)),
        *make_edge_case_rows(),
    ]
    rows = [
        *training_rows[:3],
        *make_edge_case_rows(),
        (50, generate_text(50, 200, "a b cA d e")),
    ]
    probability, vocabulary = fit_reference_model(
        [text for _, text in training_rows], order
    )
    context = ("a", "b")[: order - 1]
    assert sum(
        probability((*context, word)) for word in [*vocabulary, "?"]
    ) == pytest.approx(1)

    def build_expected_row(doc_id, text):
        log_probs = [
            math.log10(probability(ngram)) for ngram in extract_ngrams(text, order)
        ]
        return doc_id, len(log_probs), sum(log_probs) / len(log_probs)

    model = KneserNeyModel.fit(documents(training_rows), order)
    for limit in (BROADCAST_BYTES.default, 2000):
        set_limit(BROADCAST_BYTES, limit)
        set_limit(HOT_KEY_ROWS, limit // 100)
        scored_df = model.score(documents(rows), "doc_id")
        result_df = scored_df.select("doc_id", "n_tokens", -log10("perplexity"))
        assert_rows_equal(
            result_df, [build_expected_row(*row) for row in rows], tolerance=1e-5
        )


def test_reads_and_rows_per_document_do_not_grow_with_model_size(
    spark, make, set_limit
):
    docs_df = make(
        DOCUMENTS_SCHEMA,
        *((i % 28, generate_text(i % 25, 20, "a b Ca d")) for i in range(30)),
    )
    model = KneserNeyModel.fit(docs_df, 1)
    single_pass_rows = collect_sorted_rows(model.score(docs_df, "doc_id"))

    def measure_scoring_cost(bytes_per_weight):
        rows_read = spark.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                rows_read.add(len(batch))
                yield batch

        set_limit(BROADCAST_BYTES, bytes_per_weight * model.weights.count())
        with recorded_plans(spark) as plans:
            scored_df = model.score(
                docs_df.mapInArrow(count_rows, docs_df.schema), "doc_id"
            )
        assert_rows_equal(scored_df, single_pass_rows)
        return rows_read.value, sum("n_tokens" in plan for plan in plans)

    rows_read, num_document_plans = measure_scoring_cost(12)
    assert measure_scoring_cost(2) == (rows_read, num_document_plans)
    assert num_document_plans == 1


def test_word_hashes_match_only_for_equal_words():
    similar_words = (
        "x" * size + suffix
        for size in range(60)
        for suffix in ("", "y", "\x00", "y" + "x" * 8)
    )
    texts = [*filter(None, EDGE_CASE_TEXTS), "", *similar_words] * 2
    hashes, lengths = split_and_hash_words(pa.array(["cut off", *texts])[1:])
    assert list(lengths) == [len(split_words(text)) for text in texts]
    words = [word for text in texts for word in split_words(text)]
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )


def test_sharded_fit_matches_single_shard_fit(documents, monkeypatch):
    docs_df = documents(
        [
            *enumerate(generate_text(i % 25, 60, "a b Ca d") for i in range(30)),
            (30, None),
        ]
    )
    single_shard_model = KneserNeyModel.fit(docs_df)
    monkeypatch.setattr(kneser_ney, "_SHARD_BYTES", 500)
    monkeypatch.setattr(parcels, "DIRECT_SHARDS", 4)
    sharded_model = KneserNeyModel.fit(docs_df)
    assert sharded_model.unknown == single_shard_model.unknown
    assert sorted(sharded_model.weights.collect()) == sorted(
        single_shard_model.weights.collect()
    )


def test_thresholds_are_calibrated_per_language(documents, make):
    syllables = {"plain": "a b", "rich": "ka lo mi nu pe"}
    trusted_rows = [
        (i, generate_text(i, 80, syllables[lang]), lang)
        for i, lang in enumerate([*syllables] * 150)
    ]
    outlier_rows = [
        (1000, generate_text(1, 80, syllables["rich"]), "plain"),
        (1001, generate_text(0, 80, "x y z"), "rich"),
    ]
    edge_case_rows = [(doc_id, text, None) for doc_id, text in make_edge_case_rows()]
    labels_df = make(
        LABELS_SCHEMA,
        *((i, 1) for i in range(300)),
        (0, 1),
        (1001, 0),
        (None, 1),
        (1000, None),
    )
    docs_df = documents(
        [*trusted_rows, *outlier_rows, *edge_case_rows, (1002, "a b", "rare")],
        DOCUMENTS_WITH_LANG_SCHEMA,
    )
    result_df = PerplexityFilter(order=2, quantile=0.9).apply(docs_df, labels_df)

    result_pdf = result_df.toPandas()
    assert len(result_pdf) == 303 + len(edge_case_rows)
    assert (result_pdf.kept == (result_pdf.perplexity <= result_pdf.threshold)).all()
    assert not result_pdf.kept[result_pdf.doc_id.isin([1000, 1001])].any()
    held_out_df = docs_df.where(
        col("doc_id").between(0, 299) & (pmod(xxhash64("text"), 2) == 0)
    )
    calibration_pdf = result_pdf[
        result_pdf.doc_id.isin(
            [i for (i,) in collect_sorted_rows(held_out_df.select("doc_id"))]
        )
    ]
    for lang, thresholds in (
        result_pdf.fillna({"lang": "none"}).groupby("lang").threshold
    ):
        sample_pdf = (
            calibration_pdf[calibration_pdf.lang == lang]
            if lang in syllables
            else calibration_pdf
        )
        quantile = np.quantile(sample_pdf.perplexity, 0.9, method="inverted_cdf")
        assert thresholds.to_numpy() == pytest.approx(quantile, rel=0.003)


def test_model_uses_all_distinct_trusted_texts_in_training_split(spark):
    text_col = format_string("a%d b%d", col("id") % 7, col("id") % 42_000).alias("text")
    docs_df = spark.range(44_000).select(
        col("id").alias("doc_id"), text_col, lit("en").alias("lang")
    )
    is_trusted = col("doc_id") % 100 != 0
    labels_df = docs_df.select("doc_id", is_trusted.cast("int").alias("quality"))
    training_df = docs_df.where(is_trusted & (pmod(xxhash64("text"), 2) == 1))
    training_texts = {row.text for row in training_df.collect()}
    assert len(training_texts) > 20_000
    probability, _ = fit_reference_model(training_texts, 2)

    result_df = PerplexityFilter(order=2).apply(docs_df, labels_df)
    actual = dict(result_df.select("doc_id", "log10_prob").collect())
    expected = {
        row.doc_id: sum(
            math.log10(probability(ngram)) for ngram in extract_ngrams(row.text, 2)
        )
        for row in docs_df.collect()
    }
    assert actual.keys() == expected.keys()
    assert max(abs(actual[doc_id] - expected[doc_id]) for doc_id in expected) < 1e-4


@pytest.mark.parametrize("rows", [[], [(1, "some text", "en"), (2, None, None)]])
def test_keeps_all_documents_when_none_are_trusted(documents, make, rows):
    result_df = PerplexityFilter(order=2).apply(
        documents(rows, DOCUMENTS_WITH_LANG_SCHEMA), make(LABELS_SCHEMA)
    )
    expected = [(doc_id, 1.0, None, True) for doc_id, *_ in rows]
    assert_rows_equal(
        result_df.select("doc_id", "perplexity", "threshold", "kept"), expected
    )
