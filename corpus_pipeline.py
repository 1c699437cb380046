"""Pipeline that converts raw documents into token ids for training.

The stages filter toxic documents, remove near duplicates, drop documents that overlap the
benchmark, redact PII and tokenize the result. Every stage except the last preserves its input
columns, and each stage's output is materialized before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, xxhash64, zeroifnull

from featureworks.llm.byte_pairs import BytePairCodec
from featureworks.llm.corpus import limit_arrow_batches, valid_utf8_text
from featureworks.llm.decontamination import SpacedSeeds
from featureworks.llm.jaccard_join import JaccardJoin
from featureworks.llm.pii import PiiDetector
from featureworks.llm.pii_examples import generate_synthetic_examples
from featureworks.llm.queries import MULTILINGUAL_RANKS
from featureworks.llm.tokenization import tokenizer_file
from featureworks.llm.toxicity import ToxicityClassifier
from featureworks.queries.tables import table
from featureworks.runtime.parallel import ensure_min_partitions
from featureworks.runtime.scratch import ScratchTable


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the ``labels`` table in ``sf_dir``."""
    limit_arrow_batches(spark)
    training_tables = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    return (
        ToxicityClassifier()
        .fit(*training_tables)
        .keep_clean(ensure_min_partitions(docs))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard >= 80% on 5-word shingles)."""
    limit_arrow_batches(spark)
    return JaccardJoin(width=5, percent=80).deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap any item of the ``benchmark`` table in ``sf_dir``."""
    return SpacedSeeds().remove(docs, table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and adjust ``n_chars``. No documents are dropped."""
    limit_arrow_batches(spark)
    model = PiiDetector().fit(generate_synthetic_examples(docs))
    text_length = zeroifnull(length("text"))
    redacted_df = model.redact(docs.withColumn("n_chars", col("n_chars") - text_length))
    return redacted_df.withColumn("n_chars", col("n_chars") + text_length)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``ids`` and whether the ids decode to the original text."""
    limit_arrow_batches(spark)
    codec = BytePairCodec(tokenizer_file(MULTILINGUAL_RANKS))
    texts_df = docs.select(
        "doc_id", "text", xxhash64(valid_utf8_text()).alias("checksum")
    )
    return codec.round_trip(texts_df).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        (xxhash64("decoded") == col("checksum")).alias("round_trips"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the token ids."""
    docs = table(spark, sf_dir, "documents")
    current_table = None
    for _, stage in STAGES:
        previous_table = current_table
        current_table = ScratchTable.of(stage(spark, docs, sf_dir))
        docs = current_table.rows
        if previous_table:
            previous_table.free()
    return docs
