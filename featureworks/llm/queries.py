"""Queries that run each operator with its production settings on the full input tables.

The data directory contains ``documents`` (``doc_id``, ``text``, ``lang``), ``labels`` (``doc_id``,
``quality``, ``toxic``) for a subset of the documents, and ``benchmark`` (``item_id``, ``text``).
The ``*_SQL`` constants are DuckDB reference queries for the columns that can be expressed in SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from featureworks.llm.byte_pairs import BytePairCodec
from featureworks.llm.corpus import in_fold, limit_arrow_batches
from featureworks.llm.decontamination import SpacedSeeds
from featureworks.llm.jaccard_join import JaccardJoin
from featureworks.llm.kneser_ney import PerplexityFilter
from featureworks.llm.languages import LanguageModel
from featureworks.llm.pii import PiiDetector
from featureworks.llm.pii_examples import generate_synthetic_examples
from featureworks.llm.pitman_yor import PitmanYorScorer
from featureworks.llm.quality_rules import QualityRules
from featureworks.llm.token_files import TokenFiles
from featureworks.llm.tokenization import build_tokenizers_encoder, tokenizer_file
from featureworks.llm.toxicity import ToxicityClassifier
from featureworks.queries.tables import table
from featureworks.runtime.parallel import ensure_min_partitions
from featureworks.runtime.scratch import new_scratch_path

ENGLISH_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier with one of five folds held out, and score every document."""
    docs = _load_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    model = ToxicityClassifier().fit(
        docs, table(spark, data_dir, "labels").where(~held_out)
    )
    scored_df = model.transform(ensure_min_partitions(docs))
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to token files and read back each one's offset, length and checksum."""
    encode = build_tokenizers_encoder(spark, tokenizer_file(ENGLISH_TOKENIZER))
    docs = _load_documents(spark, data_dir)
    stored_df = TokenFiles.write(
        docs, new_scratch_path(spark, "tokens"), encode
    ).documents(packed=True)
    return stored_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the rules and isolation forest."""
    docs = ensure_min_partitions(_load_documents(spark, data_dir))
    evaluated_df = QualityRules().apply(docs, table(spark, data_dir, "labels"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "anomaly_score"
    )


RULE_STATISTICS_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT row, start, count(*) OVER (PARTITION BY row, content) AS uses
    FROM (SELECT row, unnest(range(1, len(words) - 6)) AS start,
                 unnest([array_to_string(words[i:i + 7], ' ') FOR i IN range(1, len(words) - 6)])
                     AS content
          FROM texts)
), repeats AS (
    SELECT row, count(DISTINCT start + step) AS n
    FROM windows, range(8) AS steps(step) WHERE uses > 1 GROUP BY row
), lined AS (
    SELECT *, [l FOR l IN string_split(text, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')]
                  AS lines
    FROM texts
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM lined LEFT JOIN repeats USING (row)
"""


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and keep flag under a trigram model of trusted text."""
    docs = ensure_min_partitions(_load_documents(spark, data_dir))
    return PerplexityFilter().apply(docs, table(spark, data_dir, "labels"))


def language_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language and its share, with one of four folds held out."""
    docs = ensure_min_partitions(_load_documents(spark, data_dir))
    held_out = in_fold(2, 4)
    predictions_df = LanguageModel.fit(docs.where(~held_out)).transform(docs)
    languages = array_join("languages.lang", ",").alias("languages")
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", languages
    )


def pitman_yor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log-probability, with one of seven folds held out from training."""
    return PitmanYorScorer().score(
        ensure_min_partitions(_load_documents(spark, data_dir)), in_fold(2, 7)
    )


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and link count at 85% similarity of four-word shingles."""
    return JaccardJoin(width=4, percent=85).classes(
        ensure_min_partitions(_load_documents(spark, data_dir))
    )


JACCARD_CLASSES_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[i:i + 3], ' ')
        FOR i IN range(1, greatest(len(words) - 2, 2)) IF len(words) > 0]) AS shingles
    FROM texts
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM postings a JOIN postings b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reach AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION
    SELECT reach.doc_id, links.other FROM reach JOIN links ON reach.other = links.doc_id
)
SELECT doc_id, len(shingles) AS n_shingles,
       (SELECT min(other) FROM reach WHERE reach.doc_id = sets.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links
FROM sets
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that overlap benchmark items, with the item count and overlap length."""
    docs = table(spark, data_dir, "documents")
    return SpacedSeeds().flag(docs, table(spark, data_dir, "benchmark"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of those marked ``certain``."""
    docs = _load_documents(spark, data_dir)
    findings_df = (
        PiiDetector()
        .fit(generate_synthetic_examples(docs))
        .find(ensure_min_partitions(docs))
    )

    def count_certain_spans(kind: str) -> Column:
        matching_spans = F.filter("certain", lambda span: span.kind == kind)
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    def format_spans(spans_col: str) -> Column:
        formatted = transform(
            spans_col, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return findings_df.withColumn(
        "certain", F.filter("findings", lambda span: span.certain)
    ).select(
        "doc_id",
        *map(count_certain_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans("certain"), 256).alias("base_sha256"),
        format_spans("findings").alias("spans"),
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    codec = BytePairCodec(tokenizer_file(MULTILINGUAL_RANKS))
    return codec.round_trip(
        ensure_min_partitions(_load_documents(spark, data_dir))
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    limit_arrow_batches(spark)
    return table(spark, data_dir, "documents")
