"""Assemble transformed columns into a model's one-hot wide input and dense deep input."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col, lit, when
from pyspark.sql.types import NumericType, StructType

from featureworks.functions.columns import column
from featureworks.functions.numbers import finite_or_null
from featureworks.operators.vocabulary import get_category_count, validate_category_id


def dense_number(number: Column) -> Column:
    """Cast ``number`` to double, replacing null and non-finite values with 0."""
    return coalesce(finite_or_null(number), lit(0.0))


def assemble_dense_input(numeric_cols: Iterable[Column]) -> Column:
    """Apply :func:`dense_number` to each column and combine the results into an array."""
    return array(*map(dense_number, numeric_cols)).cast("array<double>")


@dataclass(frozen=True)
class InputLayout:
    """Maps feature columns to the model's wide and deep inputs.

    ``wide`` maps each categorical column to its bucket count. Bucket ranges are concatenated.
    """

    wide: Mapping[str, int]
    deep: Sequence[str]

    @classmethod
    def of(cls, schema: StructType, skip: Collection[str | None] = ()) -> InputLayout:
        """Assign categorical ids to ``wide`` and other numeric columns to ``deep``; ignore the rest."""
        numeric_fields = [
            f
            for f in schema
            if f.name not in skip and isinstance(f.dataType, NumericType)
        ]
        cardinalities = {
            field.name: get_category_count(field) for field in numeric_fields
        }
        return cls(
            wide={
                name: size for name, size in cardinalities.items() if size is not None
            },
            deep=[name for name, size in cardinalities.items() if size is None],
        )

    @property
    def wide_size(self) -> int:
        """The total number of buckets across all categorical columns."""
        return sum(self.wide.values())

    @property
    def block_starts(self) -> dict[str, int]:
        """The bucket offset of each categorical column."""
        return dict(zip(self.wide, accumulate(self.wide.values(), initial=0)))

    def wide_input(self) -> Column:
        """Return active bucket indices, ascending. Skip id -1 and fail on other out-of-range ids."""
        buckets = (
            validate_category_id(name, self.wide[name]) + offset
            for name, offset in self.block_starts.items()
        )
        return array_compact(array(*buckets).cast("array<long>"))

    def deep_input(self) -> Column:
        """Return the dense features as an array, in column order."""
        return assemble_dense_input(map(column, self.deep))

    def to_buckets(self, tokens_df: DataFrame) -> DataFrame:
        """Replace ``feature`` and ``token_index`` with the corresponding ``bucket`` index."""
        offsets = (
            when(col("feature") == name, offset)
            for name, offset in self.block_starts.items()
        )
        bucket = coalesce(*offsets, lit(None).cast("long")) + col("token_index")
        buckets_df = tokens_df.withColumn("bucket", bucket).drop(
            "feature", "token_index"
        )
        return buckets_df.where(col("bucket").isNotNull())

    def to_tokens(self, buckets_df: DataFrame) -> DataFrame:
        """Map ``bucket`` back to ``feature`` and ``token_index``. Inverse of :meth:`to_buckets`."""
        feature = lit(None).cast("string")
        feature_offset = lit(0)
        for name, offset in self.block_starts.items():
            feature = when(col("bucket") >= offset, name).otherwise(feature)
            feature_offset = when(col("bucket") >= offset, offset).otherwise(
                feature_offset
            )
        tokens_df = buckets_df.withColumns(
            {"feature": feature, "token_index": col("bucket") - feature_offset}
        )
        return tokens_df.drop("bucket")


def assemble(
    df: DataFrame, label: str | None = None, key: str | None = None
) -> DataFrame:
    """Assemble transformed rows into the key, ``label``, ``wide``, ``wide_size`` and ``deep``."""
    layout = InputLayout.of(df.schema, skip=(label, key))
    passthrough_cols = [column(key)] if key else []
    if label:
        passthrough_cols.append(finite_or_null(column(label)).alias("label"))
    return df.select(
        *passthrough_cols,
        layout.wide_input().alias("wide"),
        lit(layout.wide_size).cast("long").alias("wide_size"),
        layout.deep_input().alias("deep"),
    )
