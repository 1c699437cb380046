"""Vocabularies that index the distinct values of string features by descending frequency.

A vocabulary grows with the data, so it is always a DataFrame and is applied with joins. Tokens are
matched exactly. Nulls and empty strings are not indexed.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    desc,
    inline,
    lit,
    octet_length,
    raise_error,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from featureworks.functions.columns import column
from featureworks.operators.positions import add_row_numbers
from featureworks.operators.skew import join_lookup
from featureworks.runtime.files import Location
from featureworks.runtime.parallel import run_concurrently
from featureworks.runtime.session import create_small_df

UNKNOWN_ID = -1

_FITTED_SCHEMA = "feature string, token string, token_index long, frequency long"
_SUMMARY_FILE = "_vocabulary.json"

# Per-row overhead of a broadcast hash table, excluding the token string.
_ENTRY_BYTES = 64


def count_tokens(df: DataFrame, tokens: Mapping[str, Column]) -> DataFrame:
    """Compute the ``frequency`` per ``feature`` and ``token``, for all features in one pass."""
    pairs = array(
        *(struct(lit(name), expr.cast("string")) for name, expr in tokens.items())
    )
    return (
        df.select(inline(pairs.cast("array<struct<feature:string,token:string>>")))
        .where(col("token") != "")
        .groupBy("feature", "token")
        .agg(count("*").alias("frequency"))
    )


def rank_tokens(counts_df: DataFrame) -> DataFrame:
    """Add a 0-based ``token_index`` per feature, by descending frequency and then UTF-8 bytes."""
    order = [desc("frequency"), desc("token")]
    ranked_df = add_row_numbers(
        counts_df, order, within=["feature"], name="token_index"
    )
    return ranked_df.select("feature", "token", "token_index", "frequency")


def categorical_metadata(size: int) -> dict[str, Any]:
    """Return metadata that marks a column as categorical, with ids from 0 to ``size - 1``."""
    return {"is_categorical": True, "max_value": size - 1}


def get_category_count(field: StructField) -> int | None:
    """Return the cardinality of a categorical column, or ``None`` for other columns."""
    return (
        field.metadata["max_value"] + 1
        if field.metadata.get("is_categorical")
        else None
    )


def validate_category_id(name: str, size: int) -> Column:
    """Return a categorical column's id, or null for -1. Other out-of-range ids raise an error."""
    category_id = column(name).cast("long")
    error_message = concat(
        lit(f"{name} has {size} buckets, but holds the id "), category_id
    )
    valid_id = when(category_id.between(0, size - 1), category_id)
    return valid_id.when(category_id != UNKNOWN_ID, raise_error(error_message))


class VocabularySize(NamedTuple):
    """A feature's id count and the estimated broadcast size of its tokens in bytes."""

    ids: int = 0
    bytes: int = 0


class Vocabulary:
    """A lookup table of ``feature``, ``token``, ``token_index`` and optional token attributes."""

    def __init__(
        self, table: DataFrame, extents: Mapping[str, VocabularySize] | None = None
    ):
        self.table = table
        self._extents = extents

    @classmethod
    def fit(cls, df: DataFrame, tokens: Mapping[str, Column]) -> Vocabulary:
        """Index the distinct values of each expression in ``tokens`` under its feature name."""
        if not tokens:
            return cls(create_small_df(df.sparkSession, [], _FITTED_SCHEMA), extents={})
        return cls(rank_tokens(count_tokens(df, tokens)))

    def with_identities(self, sizes: Mapping[str, int]) -> Vocabulary:
        """Add identity features, which map each integer from 0 to ``size - 1`` to itself."""
        if not sizes:
            return self
        table, extents = self.table, dict(self.extents)
        for feature, size in sizes.items():
            range_df = table.sparkSession.range(size, numPartitions=size // 10**7 + 1)
            identity_df = range_df.select(lit(feature), col("id").cast("string"), "id")
            identity_df = identity_df.toDF("feature", "token", "token_index")
            table = table.unionByName(identity_df, allowMissingColumns=True)
            extents[feature] = VocabularySize(
                size, size * (len(str(size)) + _ENTRY_BYTES)
            )
        return Vocabulary(table, extents)

    @property
    def extents(self) -> Mapping[str, VocabularySize]:
        """The vocabulary size of each feature with at least one token, computed lazily."""
        if self._extents is None:
            sizes_df = self.table.groupBy("feature").agg(
                F.max("token_index") + 1, F.sum(octet_length("token") + _ENTRY_BYTES)
            )
            self._extents = {
                feature: VocabularySize(*size) for feature, *size in sizes_df.collect()
            }
        return self._extents

    def size(self, feature: str) -> int:
        """Return the number of ids that ``feature`` uses."""
        return self.extents.get(feature, VocabularySize()).ids

    def save(self, path: str) -> None:
        """Write the table as Parquet, with its schema and per-feature sizes in a JSON sidecar."""
        spark = self.table.sparkSession
        write = partial(self.table.write.parquet, path)
        _, extents = run_concurrently(spark, write, lambda: self.extents)
        summary = {"schema": self.table.schema.jsonValue(), "extents": extents}
        (Location(spark, path) / _SUMMARY_FILE).write_json(summary)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Vocabulary:
        """Read a saved vocabulary."""
        summary = (Location(spark, path) / _SUMMARY_FILE).read_json()
        table = spark.read.schema(StructType.fromJson(summary["schema"])).parquet(path)
        return cls(
            table,
            {name: VocabularySize(*size) for name, size in summary["extents"].items()},
        )

    def attach(
        self,
        df: DataFrame,
        feature: str,
        token: Column,
        attribute: str,
        output_col: str,
    ) -> DataFrame:
        """Add the ``attribute`` of each row's token as ``output_col``; null for unknown tokens."""
        lookup_df = self.table.where(col("feature") == feature).select(
            col("token").alias("_token"), col(attribute).alias(output_col)
        )
        size_bytes = self.extents.get(feature, VocabularySize()).bytes
        keyed_df = df.withColumn("_token", token.cast("string"))
        return join_lookup(keyed_df, lookup_df, "_token", size_bytes).drop("_token")

    def apply(self, df: DataFrame, tokens: Mapping[str, Column]) -> DataFrame:
        """Encode each feature as a categorical column of token ids, with -1 for unknown tokens."""
        id_cols = {}
        for feature, token in tokens.items():
            temp_col = f"_id_{len(id_cols)}"
            df = self.attach(df, feature, token, "token_index", temp_col)
            id_cols[temp_col] = coalesce(temp_col, lit(UNKNOWN_ID)).alias(
                feature, metadata=categorical_metadata(self.size(feature))
            )
        other_cols = (
            name for name in df.columns if name not in tokens and name not in id_cols
        )
        return df.select(*map(column, other_cols), *id_cols.values())

    def extend(self, counts_df: DataFrame) -> DataFrame:
        """Assign ids to the tokens in ``counts_df``, preserving existing ids.

        New tokens are indexed after their feature's maximum id, in the order of
        :func:`rank_tokens`, and have ``is_new`` set.
        """
        join_keys = ["feature", "token"]
        ids_df = self.table.select(*join_keys, "token_index")
        existing_df = counts_df.join(ids_df, join_keys).withColumn("is_new", lit(False))
        id_offset = coalesce(
            *(when(col("feature") == name, self.size(name)) for name in self.extents),
            lit(0),
        )
        new_df = rank_tokens(
            counts_df.join(ids_df, join_keys, "left_anti")
        ).withColumns(
            {"token_index": col("token_index") + id_offset, "is_new": lit(True)}
        )
        return new_df.unionByName(existing_df)
