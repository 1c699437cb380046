"""Document scoring with a hierarchical Pitman-Yor language model (Teh, 2006).

In the Chinese restaurant process representation, each context is a restaurant and the words that
follow it are its dishes. Each table adds one customer to the parent restaurant: the backoff context
without the first word, which many contexts share. The parent of the empty context is a uniform
distribution over the vocabulary plus one unknown token.

A Gibbs sweep resamples all table counts (:mod:`~featureworks.llm.seating`) from the longest contexts
to the shortest, then propagates predictive probabilities back. As is usual in distributed samplers,
each level uses parent probabilities from the previous sweep. All counts and seatings stay sharded.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from featureworks.llm.corpus import valid_utf8_text
from featureworks.llm.gram_index import (
    DocumentBlock,
    Grams,
    Level,
    local_index_of,
    shard_of,
)
from featureworks.llm.parcels import (
    MessageBatch,
    Message,
    MessageStore,
    ShuffleExchange,
    gather,
    deserialize_table,
)
from featureworks.llm.seating import PitmanYorProcess
from featureworks.runtime.scratch import ScratchTable

_SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, counts double, score double"


@dataclass(frozen=True)
class PitmanYorScorer:
    """An n-gram model with one of ``processes`` per level, unigrams first; two give a bigram model.

    Predictive probabilities are averaged over ``samples`` sweeps after ``burn_in`` initial sweeps.
    Each task holds the n-grams for about ``block_bytes`` of text at a time.
    """

    processes: tuple[PitmanYorProcess, ...] = (
        PitmanYorProcess(0.7, 100.0),
        PitmanYorProcess(0.9, 10.0),
    )
    burn_in: int = 3
    samples: int = 3
    block_bytes: int = 8 << 20
    seed: int = 42

    def __post_init__(self) -> None:
        if not all(
            0 < discount < 1 and strength > 0 for discount, strength in self.processes
        ):
            raise ValueError(
                "a discount lies between 0 and 1, and a strength is positive"
            )
        if not self.processes or self.burn_in < 1 or self.samples < 1:
            raise ValueError("a model needs a level, a sweep of burn-in and a sample")

    def score(self, docs: DataFrame, held_out: Column) -> DataFrame:
        """Train on the documents where ``held_out`` is not true, then score all documents.

        Tokens are the ASCII-lowercased words plus one end token; null or empty text has only the
        end token. Training rows are not deduplicated. Returns these columns for each document:

        * ``doc_id``, ``held_out``, ``n_tokens``, and ``n_known``, the in-vocabulary token count;
        * ``train_tokens``, the number of training tokens;
        * ``base_score``, the log10 probability under an add-one smoothed unigram baseline;
        * ``score``, the log10 probability under the model, and its per-token ``perplexity``.

        Both scores are 0 if there is no training text.
        """
        held_out = held_out.eqNullSafe(True).alias("held_out")
        texts = docs.select(col("doc_id").cast("long"), held_out, valid_utf8_text())
        levels = [
            Level.of_words(ShuffleExchange.sized_for(docs, self.block_bytes), texts)
        ]
        unigram_sums, train_tokens, vocab_size = _count_words(levels[0])
        while len(levels) < len(self.processes):
            levels.append(levels[-1].longer())

        mean_probs = self._sample(levels, 1 / (vocab_size + 1))
        model_sums = levels[-1].sum_by_document(mean_probs["logs"])
        sums = {"unigram": unigram_sums["sums"], "model": model_sums["sums"]}
        scores = ScratchTable.of(
            gather(_rows, _SCORES_SCHEMA, documents=levels[0].documents, **sums)
        ).rows
        for store in (unigram_sums, model_sums, mean_probs):
            store.free()
        for level in levels:
            level.in_blocks.free()
            level.in_shards.free()
        base_score = col("counts") - col("n_tokens") * math.log10(
            train_tokens + vocab_size + 1
        )
        return scores.select(
            *("doc_id", "held_out", "n_tokens", "n_known"),
            lit(train_tokens).cast("long").alias("train_tokens"),
            base_score.alias("base_score"),
            "score",
            F.pow(10, -col("score") / col("n_tokens")).alias("perplexity"),
        )

    def _sample(self, levels: list[Level], uniform_prob: float) -> MessageStore:
        """Run the Gibbs sweeps and return the ``logs`` of the longest n-grams' mean probabilities."""
        responses: list[MessageStore | None] = [None] * len(levels)
        running_mean = None
        for sweep in range(self.burn_in + self.samples):
            seatings = self._reseat(levels, responses, sweep)
            responses = self._predict(levels, seatings, uniform_prob, sweep)
            if sweep >= self.burn_in:
                prev_mean = running_mean
                running_mean = levels[-1].post.from_step(
                    partial(
                        _update_running_mean, self.processes[-1], sweep - self.burn_in
                    ),
                    logs=prev_mean and prev_mean["logs"],
                    **_probability_inputs(levels[-1], seatings[-1], responses[-1]),
                )
                if prev_mean:
                    prev_mean.free()
            for seating in seatings:
                seating.free()
        for response in responses:
            response.free()
        return running_mean

    def _reseat(
        self, levels: list[Level], responses: list[MessageStore | None], sweep: int
    ) -> list[MessageStore]:
        """Resample each level's table counts, longest contexts first. Frees ``responses``."""
        seatings = []
        customer_inputs = {"counts": levels[-1].in_shards["counts"]}
        for depth, response in reversed(list(enumerate(responses))):
            seating = levels[depth].post.from_step(
                partial(
                    _seat_customers, self.processes[depth], (self.seed, sweep, depth, 0)
                ),
                grams=levels[depth].in_shards["grams"],
                restaurants=response and response["restaurants"],
                parents=response and response["parents"],
                **customer_inputs,
            )
            if response:
                response.free()
            seatings.insert(0, seating)
            customer_inputs = {"orders": seating["orders"]}
        return seatings

    def _predict(
        self,
        levels: list[Level],
        seatings: list[MessageStore],
        uniform_prob: float,
        sweep: int,
    ) -> list[MessageStore]:
        """Send each level its per-context totals and its n-grams' parent probabilities."""
        responses = []
        state = {}
        probability_fn = lambda: np.array([uniform_prob])
        for depth, (process, level, seating) in enumerate(
            zip(self.processes, levels, seatings)
        ):
            step = partial(
                _serve_next_level, process, probability_fn, (self.seed, sweep, depth, 1)
            )
            requests = {"totals": seating["totals"], "orders": seating["orders"]}
            responses.append(level.post.from_step(step, **requests, **state))
            state = _probability_inputs(level, seating, responses[-1])
            probability_fn = partial(_predictive_probabilities, process)
        return responses


def _count_words(unigram_level: Level) -> tuple[MessageStore, int, int]:
    """Return per-document sums (known tokens, log10(count + 1)), token count and vocabulary size."""

    def summarize_shard(_: int, counts: MessageBatch) -> pa.Table:
        (word_counts,) = counts.arrays
        return pa.table(
            {"tokens": [word_counts.sum()], "words": [np.count_nonzero(word_counts)]}
        )

    def emit_word_values(shard: int, counts: MessageBatch) -> Iterator[Message]:
        yield Message(
            "values", shard, [counts.arrays[0] > 0, np.log10(counts.arrays[0] + 1)]
        )

    counts = unigram_level.in_shards["counts"]
    shard_totals = gather(summarize_shard, "tokens long, words long", counts=counts)
    train_tokens, vocab_size = shard_totals.agg(F.sum("tokens"), F.sum("words")).first()
    word_values = unigram_level.post.from_step(emit_word_values, counts=counts)
    sums = unigram_level.sum_by_document(word_values["values"])
    word_values.free()
    return sums, train_tokens or 0, vocab_size or 0


def _probability_inputs(
    level: Level, seating: MessageStore, response: MessageStore
) -> dict[str, DataFrame]:
    """Return the inputs for :func:`_predictive_probabilities`."""
    response_inputs = {topic: response[topic] for topic in ("restaurants", "parents")}
    return {
        "grams": level.in_shards["grams"],
        "seats": seating["seats"],
        **response_inputs,
    }


def _seat_customers(
    process: PitmanYorProcess,
    seed: tuple[int, ...],
    shard: int,
    grams: MessageBatch,
    counts: MessageBatch | None = None,
    orders: MessageBatch | None = None,
    restaurants: MessageBatch | None = None,
    parents: MessageBatch | None = None,
) -> Iterator[Message]:
    """Sample a shard's table counts from observed ``counts`` or child table counts (``orders``)."""
    grams = Grams(*grams.arrays)
    if counts:
        (customers,) = counts.arrays
    else:
        child_tables = np.bincount(
            local_index_of(orders.arrays[0]), orders.arrays[1], len(grams.context_of)
        )
        customers = child_tables.astype(np.int64)
    if restaurants:
        context_weights = restaurants.arrays[2].astype(float)[grams.context_of]
        weights = context_weights * parents.arrays[0][grams.parent_of]
        tables = process.draw_tables(
            customers, weights, np.random.default_rng([*seed, shard])
        )
    else:
        # Initialise the chain from the process's expected power-law growth in table count.
        tables = np.rint(customers**process.discount).astype(np.int64)

    def sum_by_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(groups, values).astype(np.int64)

    totals = sum_by_group(grams.context_of, customers), sum_by_group(
        grams.context_of, tables
    )
    yield Message("seats", shard, [customers, tables])
    yield Message("totals", shard_of(grams.contexts), [grams.contexts, *totals])
    yield Message(
        "orders",
        shard_of(grams.parents),
        [grams.parents, sum_by_group(grams.parent_of, tables)],
    )


def _serve_next_level(
    process: PitmanYorProcess,
    probabilities: Callable[..., np.ndarray],
    seed: tuple[int, ...],
    shard: int,
    totals: MessageBatch | None = None,
    orders: MessageBatch | None = None,
    **state: MessageBatch,
) -> Iterator[Message]:
    """Send the next level the context totals and parent probabilities it requests from this shard."""
    if totals:
        indices = local_index_of(totals.arrays[0])
        customers, tables = (
            np.bincount(indices, n).astype(np.int64) for n in totals.arrays[1:]
        )
        context_weights = process.draw_appetite(
            tables, np.random.default_rng([*seed, shard])
        )
        context_stats = (customers, tables, context_weights.astype(np.float32))
        yield Message(
            "restaurants", totals.senders, [values[indices] for values in context_stats]
        )
    if orders:
        indices = local_index_of(orders.arrays[0])
        yield Message(
            "parents",
            orders.senders,
            [probabilities(**state).astype(np.float32)[indices]],
        )


def _predictive_probabilities(
    process: PitmanYorProcess,
    grams: MessageBatch,
    seats: MessageBatch,
    restaurants: MessageBatch,
    parents: MessageBatch,
) -> np.ndarray:
    """Return the predictive probability of each n-gram's last word. Unseen n-grams have zero counts."""
    grams = Grams(*grams.arrays)
    totals = tuple(values[grams.context_of] for values in restaurants.arrays[:2])
    return process.predict(
        tuple(seats.arrays), totals, parents.arrays[0][grams.parent_of]
    )


def _update_running_mean(
    process: PitmanYorProcess,
    earlier: int,
    shard: int,
    logs: MessageBatch | None = None,
    **state: MessageBatch,
) -> Iterator[Message]:
    """Add one sample to the running mean (stored as log10) of the previous ``earlier`` samples."""
    total = _predictive_probabilities(process, **state)
    if logs:
        total += earlier * 10 ** logs.arrays[0].astype(float)
    yield Message("logs", shard, [np.log10(total / (earlier + 1)).astype(np.float32)])


def _rows(
    _: int, documents: MessageBatch, unigram: MessageBatch, model: MessageBatch
) -> pa.Table:
    documents = DocumentBlock(*documents.arrays)
    return pa.table(
        {
            "doc_id": deserialize_table(documents.stowed)["doc_id"],
            "held_out": documents.held_out,
            "n_tokens": documents.lengths - 1,
            "n_known": unigram.arrays[0].astype(np.int64),
            "counts": unigram.arrays[1],
            "score": model.arrays[0],
        }
    )
