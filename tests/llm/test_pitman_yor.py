"""Test the Pitman-Yor model against exact distributions and a sequential Gibbs sampler."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from featureworks.llm import parcels
from featureworks.llm.pitman_yor import PitmanYorScorer
from featureworks.llm.seating import PitmanYorProcess
from tests.compare import assert_rows_equal
from tests.faults import inject_task_failures
from tests.llm.texts import split_lowercase_words, make_edge_case_rows, generate_text


def extract_ngrams(text, order):
    tokens = [*[" start"] * (order - 1), *split_lowercase_words(text), " end"]
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


class ReferenceFranchiseSampler:
    """Chinese restaurant franchise sampler that tracks table sizes and reseats one customer at a time."""

    def __init__(self, processes, words):
        self.processes = processes
        self.uniform = 1 / (words + 1)
        self.random = random.Random(0)
        self.tables = defaultdict(list)
        self.customers_in = Counter()
        self.tables_in = Counter()

    def probability(self, ngram):
        if not ngram:
            return self.uniform
        weights, (_, strength) = self._weights(ngram), self.processes[len(ngram) - 1]
        return sum(weights) / (strength + self.customers_in[ngram[:-1]])

    def seat(self, ngram):
        tables = self.tables[ngram]
        weights = self._weights(ngram)
        (table_index,) = self.random.choices(range(len(weights)), weights)
        self.customers_in[ngram[:-1]] += 1
        if table_index == len(tables):
            tables.append(0)
            self.tables_in[ngram[:-1]] += 1
            if ngram[1:]:
                self.seat(ngram[1:])
        tables[table_index] += 1

    def unseat(self, ngram):
        tables = self.tables[ngram]
        (table_index,) = self.random.choices(range(len(tables)), tables)
        self.customers_in[ngram[:-1]] -= 1
        tables[table_index] -= 1
        if not tables[table_index]:
            del tables[table_index]
            self.tables_in[ngram[:-1]] -= 1
            if ngram[1:]:
                self.unseat(ngram[1:])

    def _weights(self, ngram):
        discount, strength = self.processes[len(ngram) - 1]
        new_table_weight = (
            strength + discount * self.tables_in[ngram[:-1]]
        ) * self.probability(ngram[1:])
        return [*(size - discount for size in self.tables[ngram]), new_table_weight]


def test_stirling_numbers_match_known_values():
    stirling_numbers = np.exp(PitmanYorProcess(0.5, 1.0).log_stirling(3))
    assert stirling_numbers[3] == pytest.approx([0, 0.5 * 1.5, 3 * 0.5, 1])


@pytest.mark.parametrize("customers", [2, 7, 256, 257, 1500])
@pytest.mark.parametrize("weight", [0.01, 2.0, 60.0, 5000.0])
@pytest.mark.parametrize("discount", [0.3, 0.9])
def test_sampled_table_counts_match_exact_mean_and_stddev(customers, weight, discount):
    process = PitmanYorProcess(discount, 1.0)
    table_counts = np.arange(customers + 1)
    log_weights = process.log_stirling(customers)[customers] + table_counts * math.log(
        weight
    )
    exact_pmf = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = exact_pmf @ table_counts
    stddev = math.sqrt(exact_pmf @ (table_counts - mean) ** 2)
    sampler_args = np.full(4000, customers), np.full(4000, weight)
    samples = process.draw_tables(*sampler_args, np.random.default_rng(0))
    assert 1 <= samples.min() and samples.max() <= customers
    assert samples.mean() == pytest.approx(mean, abs=0.2 * stddev + 0.01)
    assert samples.std() == pytest.approx(stddev, rel=0.1, abs=0.05)


def test_trigram_model_matches_reference_sampler(documents):
    processes = (
        PitmanYorProcess(0.5, 5.0),
        PitmanYorProcess(0.7, 2.0),
        PitmanYorProcess(0.8, 1.0),
    )
    phrases = [generate_text(i, 3, "a b c") for i in range(40)]
    texts = [
        " ".join(random.Random(i).choices(phrases, k=10)) + f" w{i % 30}"
        for i in range(60)
    ]
    train_ngrams = [ngram for text in texts[:50] for ngram in extract_ngrams(text, 3)]
    sampler = ReferenceFranchiseSampler(
        processes, len({ngram[-1] for ngram in train_ngrams})
    )
    samples = {ngram: [] for text in texts for ngram in extract_ngrams(text, 3)}
    for sweep in range(25):
        for ngram in train_ngrams:
            if sweep:
                sampler.unseat(ngram)
            sampler.seat(ngram)
        for ngram, probabilities in samples.items():
            probabilities.append(sampler.probability(ngram))
    log_probs = {
        ngram: math.log10(np.mean(probabilities[5:]))
        for ngram, probabilities in samples.items()
    }
    expected = [sum(map(log_probs.get, extract_ngrams(text, 3))) for text in texts]

    scorer = PitmanYorScorer(processes, burn_in=2, samples=2, block_bytes=2000)
    scored_df = scorer.score(documents(enumerate(texts)), col("doc_id") >= 50).orderBy(
        "doc_id"
    )
    scores = [row.score for row in scored_df.collect()]
    assert scores == pytest.approx(expected, rel=0.05)
    assert sum(scores[50:]) == pytest.approx(sum(expected[50:]), rel=0.015)


def test_base_scores_are_exact_and_output_is_stable_across_retries_and_routing(
    documents, monkeypatch
):
    rows = [
        *enumerate(generate_text(i % 9, 30, "a B c") for i in range(12)),
        *make_edge_case_rows(),
    ]
    held_out_flags = [doc_id is not None and doc_id % 3 == 0 for doc_id, _ in rows]
    tokens = [extract_ngrams(text, 1) for _, text in rows]
    counts = Counter(
        t
        for unigrams, held_out in zip(tokens, held_out_flags)
        if not held_out
        for t in unigrams
    )
    denominator = counts.total() + len(counts) + 1
    expected = [
        (
            doc_id,
            held_out,
            len(unigrams),
            sum(t in counts for t in unigrams),
            counts.total(),
        )
        + (sum(math.log10((counts[t] + 1) / denominator) for t in unigrams),)
        for (doc_id, _), held_out, unigrams in zip(rows, held_out_flags, tokens)
    ]
    scorer = PitmanYorScorer(burn_in=1, samples=1, block_bytes=9000)
    is_held_out = expr("doc_id % 3 = 0")
    scored_df = scorer.score(documents(rows), is_held_out)
    assert_rows_equal(scored_df.drop("score", "perplexity"), expected)
    assert all(-math.inf < row.score < 0 for row in scored_df.collect())
    monkeypatch.setattr(parcels, "DIRECT_SHARDS", 1)
    flaky_df = inject_task_failures(
        documents(rows).select("doc_id", "text").repartition(2), attempts=1
    )
    assert_rows_equal(scorer.score(flaky_df, is_held_out), scored_df)


@pytest.mark.parametrize(
    "rows", [[], [(1, "unseen words"), (2, None)]], ids=["empty", "held out"]
)
def test_scores_are_zero_without_training_data(documents, rows):
    scored_df = PitmanYorScorer(burn_in=1, samples=1).score(documents(rows), lit(True))
    expected = [(0, 0.0, 0.0)] * len(rows)
    assert_rows_equal(scored_df.select("train_tokens", "base_score", "score"), expected)
