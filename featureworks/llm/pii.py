"""PII detection and redaction.

Strict patterns identify some spans directly. For the rest, permissive generators produce overlapping
candidates, and boosted trees score each one from its format and context. Candidates are accepted
using a per-kind threshold calibrated on held-out examples.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    count,
    count_if,
    floor,
    pmod,
    xxhash64,
)

from featureworks.llm.boosted_trees import BoostedTrees
from featureworks.llm.corpus import apply_text_udf, sliced, valid_utf8_text
from featureworks.llm.pii_candidates import (
    ANY_CANDIDATE,
    FEATURE_COUNT,
    KINDS,
    Span,
    find_candidate_spans,
    find_strict_spans,
    features,
)
from featureworks.runtime.arrays import from_matrix, to_matrix
from featureworks.runtime.scratch import temporary_table

_FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, score: double, certain: boolean>>"
)
_FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "score": pa.float64(),
        "certain": pa.bool_(),
    }
)

# Thresholds are multiples of 1 / _SCORE_STEPS.
_SCORE_STEPS = 1000

_CANDIDATES_PER_STEP = 4096


class Finding(NamedTuple):
    """A scored PII span. ``certain`` findings matched a strict pattern and have a score of 1."""

    kind: str
    start: int
    end: int
    score: float
    certain: bool


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees that score candidates, with an acceptance threshold for each PII kind."""

    trees: BoostedTrees
    thresholds: Mapping[str, float]

    def find(self, docs: DataFrame) -> DataFrame:
        """Add a ``findings`` column, sorted by kind in ``KINDS`` order and then by start offset.

        All strict matches are kept, even where kinds overlap. Accepted candidates are added by
        descending score, unless they overlap one already added or start or end inside a strict
        match; they may enclose one. Null or empty text has no findings. No shuffle is required.
        """

        def find_batch(texts: pa.Array) -> pa.Array:
            findings = self._findings(texts)
            return pa.array(
                [findings.get(row, []) for row in range(len(texts))],
                pa.list_(_FINDING_TYPE),
            )

        return docs.withColumn("findings", apply_text_udf(find_batch, _FINDINGS_SCHEMA))

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each finding in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

        Overlapping findings share one placeholder. All other text, including nulls, is unchanged.
        """

        def redact_batch(texts: pa.Array) -> pa.Array:
            redacted = [None] * len(texts)
            for row, findings in self._findings(texts).items():
                redacted[row] = (
                    _mask_findings(texts[row].as_py(), findings) if findings else None
                )
            return pa.array(redacted, pa.string())

        return docs.withColumn(
            "text", coalesce(apply_text_udf(redact_batch, "string"), "text")
        )

    def _findings(self, texts: pa.Array) -> dict[int, list[Finding]]:
        """Return findings by row index, for the rows that pass the regex prefilter."""
        rows = np.flatnonzero(pc.match_substring_regex(texts, ANY_CANDIDATE))
        text_by_row = dict(zip(rows.tolist(), texts.take(rows).to_pylist()))
        accepted = {row: [] for row in text_by_row}
        candidates = (
            (row, span)
            for row in text_by_row
            for span in find_candidate_spans(text_by_row[row])
        )
        for chunk in batched(candidates, _CANDIDATES_PER_STEP):
            feature_matrix = np.array(
                [features(text_by_row[row], span) for row, span in chunk], float
            )
            for (row, span), score in zip(
                chunk, self.trees.probabilities(feature_matrix).tolist()
            ):
                if score >= self.thresholds[span.kind]:
                    accepted[row].append(Finding(*span, score, certain=False))
        return {
            row: _select_findings(text, accepted[row])
            for row, text in text_by_row.items()
        }


@dataclass(frozen=True)
class PiiDetector:
    """Estimator that trains a :class:`PiiModel`.

    The trees are trained on at most ``max_candidates`` candidates from 75% of the annotated texts.
    All candidates from the other 25% are used for calibration: each kind gets the lowest threshold
    of at least 0.5 that reaches ``precision``. If none does, that kind uses strict patterns only.
    """

    trees: int = 60
    depth: int = 6
    learning_rate: float = 0.4
    precision: float = 0.98
    max_candidates: int = 100_000

    def fit(self, annotated: DataFrame) -> PiiModel:
        """Train on ``text`` and its true ``spans`` (``kind``, ``start``, ``end``; null means none)."""
        texts = annotated.select(
            valid_utf8_text(), "spans", xxhash64("text").alias("key")
        )
        schema = "key long, kind string, real boolean, features array<double>"
        with temporary_table(
            texts.mapInArrow(_labelled_candidates, schema)
        ) as candidates:
            is_held_out = pmod("key", 4) == 0
            train_df = candidates.where(~is_held_out).orderBy(
                xxhash64("key", "features"), "real"
            )
            sample = train_df.limit(self.max_candidates).toArrow()
            feature_matrix = to_matrix(sample["features"], FEATURE_COUNT)
            labels = sample["real"].to_numpy()
            trees = BoostedTrees.fit(
                feature_matrix, labels, self.trees, self.depth, self.learning_rate
            )
            return PiiModel(
                trees, self._calibrated(trees, candidates.where(is_held_out))
            )

    def _calibrated(
        self, trees: BoostedTrees, candidates: DataFrame
    ) -> dict[str, float]:
        def score_batch(feature_vectors: pa.Array) -> pa.Array:
            return pa.array(
                trees.probabilities(to_matrix(feature_vectors, FEATURE_COUNT))
            )

        score_bin = floor(
            arrow_udf(score_batch, "double")("features") * _SCORE_STEPS
        ).alias("step")
        grouped = candidates.select("kind", score_bin, "real").groupBy("kind", "step")
        counts = {kind: np.zeros((2, _SCORE_STEPS + 1)) for kind in KINDS}
        for kind, bin_index, positives, total in grouped.agg(
            count_if("real"), count("*")
        ).collect():
            counts[kind][:, : bin_index + 1] += [[positives], [total]]
        cutoffs = np.arange(_SCORE_STEPS + 1) / _SCORE_STEPS
        thresholds = {}
        for kind, (positives, total) in counts.items():
            meets_precision = (
                (cutoffs >= 0.5)
                & (positives > 0)
                & (positives >= self.precision * total)
            )
            thresholds[kind] = cutoffs[meets_precision].min(initial=np.inf)
        return thresholds


def _labelled_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_candidates() -> Iterator[tuple]:
        for row in (row for batch in sliced(batches) for row in batch.to_pylist()):
            true_spans = {
                Span(span["kind"], span["start"], span["end"])
                for span in row["spans"] or ()
            }
            for span in find_candidate_spans(row["text"]):
                yield row["key"], span.kind, span in true_spans, features(
                    row["text"], span
                )

    for chunk in batched(iter_candidates(), _CANDIDATES_PER_STEP):
        keys, kinds, labels, feature_vectors = zip(*chunk)
        columns = [
            *map(pa.array, (keys, kinds, labels)),
            from_matrix(np.array(feature_vectors, float)),
        ]
        yield pa.record_batch(columns, ["key", "kind", "real", "features"])


def _select_findings(text: str, accepted: list[Finding]) -> list[Finding]:
    selected = [Finding(*span, 1.0, certain=True) for span in find_strict_spans(text)]
    strict_mask, interior_mask, added_mask = np.zeros((3, len(text) + 1), bool)
    for _, start, end, *_ in selected:
        strict_mask[start:end] = interior_mask[start + 1 : end] = True
    for finding in sorted(
        accepted, key=lambda finding: (-finding.score, finding.start - finding.end)
    ):
        span, splits_match = (
            slice(finding.start, finding.end),
            interior_mask[finding.start] or interior_mask[finding.end],
        )
        if not (splits_match or strict_mask[span].all() or added_mask[span].any()):
            added_mask[span] = True
            selected.append(finding)
    return sorted(
        selected, key=lambda finding: (KINDS.index(finding.kind), finding.start)
    )


def _mask_findings(text: str, findings: list[Finding]) -> str:
    parts, offset = [], 0
    for finding in sorted(findings, key=lambda finding: (finding.start, -finding.end)):
        if finding.start >= offset:
            parts += text[offset : finding.start], f"[{finding.kind.upper()}]"
        offset = max(offset, finding.end)
    return "".join([*parts, text[offset:]])
