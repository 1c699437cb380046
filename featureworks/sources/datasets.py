"""Load training datasets from CSV or TFRecord files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, struct, when
from pyspark.sql.types import (
    BooleanType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from featureworks.functions.columns import column, require_columns
from featureworks.functions.numbers import is_finite
from featureworks.functions.text import text_or_empty
from featureworks.operators.batches import Schedule
from featureworks.sources.csv import DEFAULT_DIALECT, Dialect, read_csv
from featureworks.sources.csv_schema import read_header
from featureworks.sources.paths import Paths
from featureworks.sources.tfrecord import read_records, to_storage_type

CSV, TFRECORDS = FORMATS = ("csv", "tfrecords")
TRAIN, EVAL, PREDICT = MODES = ("train", "eval", "predict")


def fill_missing_values(df: DataFrame, *, non_finite: bool = False) -> DataFrame:
    """Fill nulls with the trainer's defaults: the empty string for strings, 0 for numbers.

    Booleans are cast to strings. If ``non_finite`` is set, NaN and infinity also become 0.
    """

    def fill_column(field: StructField) -> Column:
        value = column(field.name)
        if isinstance(field.dataType, (StringType, BooleanType)):
            value = text_or_empty(value)
        elif isinstance(field.dataType, NumericType):
            is_valid = (
                is_finite(value.cast("double")) if non_finite else value.isNotNull()
            )
            value = when(is_valid, value).otherwise(lit(0).cast(field.dataType))
        return value.alias(field.name, metadata=field.metadata)

    return df.select(*map(fill_column, df.schema))


def split_label(df: DataFrame, label_col: str, mode: str) -> DataFrame:
    """Return a ``features`` struct column and, except in 'predict' mode, a ``label`` column."""
    if mode not in MODES:
        raise ValueError(f"the mode must be one of {MODES}, not {mode!r}")
    features = struct(*(column(name) for name in df.columns if name != label_col))
    if mode == PREDICT:
        return df.select(features.alias("features"))
    require_columns(df.columns, [label_col])
    return df.select(features.alias("features"), column(label_col).alias("label"))


@dataclass(frozen=True)
class DatasetLoader:
    """Loader for a dataset with the given ``schema`` and ``label`` column."""

    schema: StructType
    label: str
    dialect: Dialect = DEFAULT_DIALECT

    def load(
        self, spark: SparkSession, paths: Paths, input_format: str, mode: str
    ) -> DataFrame:
        """Load one epoch of valid rows, fill missing values and apply :func:`split_label`.

        Both formats return the same types, so floating-point columns are cast to float32. The
        label column is optional in prediction input.
        """
        if input_format == TFRECORDS:
            df = read_records(spark, paths, self.schema)
        elif input_format == CSV:
            schema = self.schema
            if mode == PREDICT and len(read_header(spark, paths, self.dialect)) < len(
                schema
            ):
                schema = StructType(
                    [field for field in schema if field.name != self.label]
                )
            df = read_csv(spark, paths, schema, self.dialect).rows()
        else:
            raise ValueError(
                f"the format must be one of {FORMATS}, not {input_format!r}"
            )
        typed_df = df.select(
            [column(f.name).cast(to_storage_type(f.dataType)) for f in df.schema]
        )
        return split_label(fill_missing_values(typed_df), self.label, mode)

    def batches(
        self,
        spark: SparkSession,
        paths: Paths,
        input_format: str,
        mode: str,
        schedule: Schedule,
    ) -> DataFrame:
        """Load the dataset as one columnar batch per step, for use by an external trainer.

        Data is shuffled only in 'train' mode: by batch for CSV, and by row for TFRecord.
        """
        df = self.load(spark, paths, input_format, mode)
        shuffle = (
            ("batches" if input_format == CSV else "rows") if mode == TRAIN else None
        )
        return schedule.feed(df.select("features.*", *df.columns[1:]), shuffle)
