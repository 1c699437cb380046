"""Schema inference and validation for CSV files.

Only well-formed data lines are considered: those with valid quoting and the same number of fields
as their header.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, count_if, posexplode, size, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from featureworks.functions.columns import with_column_computed_once
from featureworks.functions.csv_fields import parse_integer, parse_number
from featureworks.functions.text import BOOLEAN_TEXT_KEY
from featureworks.sources.archives import data_lines, get_header_lines
from featureworks.sources.csv import DEFAULT_DIALECT, Dialect, read_data_lines
from featureworks.sources.paths import Paths, as_list, escape_glob

# Number of lines sampled from the start of a file to infer the training schema.
HEAD_LINES = 1000

_TYPES = {
    dtype.typeName(): dtype
    for dtype in (LongType(), DoubleType(), StringType(), BooleanType())
}
_VALUE_KINDS = ("gaps", "integers", "fractions", "words")


def read_header(
    spark: SparkSession, paths: Paths, dialect: Dialect = DEFAULT_DIALECT
) -> list[str]:
    """Return the column names of the first non-empty file by name, or an empty list if none.

    Files without a header get the names ``c0``, ``c1`` and so on.
    """
    files = map(unquote, spark.read.text(as_list(paths)).inputFiles())
    for path in sorted(files, key=lambda path: (path.rpartition("/")[2], path)):
        lines = read_data_lines(
            spark, escape_glob(path), replace(dialect, header=False)
        )
        first_row = lines.select(dialect.fields(col("line"))).first()
        if first_row is None:
            continue
        if first_row[0] is None:
            raise ValueError(f"the first line of {path} is badly quoted")
        return (
            first_row[0]
            if dialect.header
            else [f"c{i}" for i in range(len(first_row[0]))]
        )
    return []


def infer_schema(
    spark: SparkSession,
    paths: Paths,
    dialect: Dialect = DEFAULT_DIALECT,
    overrides: Mapping[str, DataType] | None = None,
) -> StructType:
    """Infer one schema for all files, with names from the first header and types from all lines.

    Types in ``overrides`` take precedence, and the data scan is skipped if they cover every column.
    Any other column is inferred as string if it has a non-missing, non-numeric value, so inference
    never causes a row to be rejected. Booleans are read as the strings 'true' and 'false', and
    flagged in the field metadata.
    """
    names = read_header(spark, paths, dialect)
    fields = {
        name: _make_field(name, data_type)
        for name, data_type in (overrides or {}).items()
    }
    if not fields.keys() >= set(names):
        counts = _count_value_kinds(
            read_data_lines(spark, paths, dialect), dialect, by=[]
        )
        is_boolean = (col("flags") > 0) & (
            col("flags") == sum(map(col, _VALUE_KINDS[1:]))
        )
        inferred_type = when(is_boolean, "boolean").otherwise(_inferred_type_expr())
        valid_counts = counts.where(col("width") == len(names))
        for position, type_name in valid_counts.select(
            "position", inferred_type
        ).collect():
            fields.setdefault(
                names[position], _make_field(names[position], _TYPES[type_name])
            )
    return StructType(
        [fields.get(name, _make_field(name, DoubleType())) for name in names]
    )


def describe_files(lines: DataFrame, dialect: Dialect = DEFAULT_DIALECT) -> DataFrame:
    """Return the ``data_type`` and missing-value count (``gaps``) per archived file and column.

    The type is 'long' if all values are 64-bit integers, 'double' if all are numeric, and 'string'
    otherwise. A column with no values defaults to 'double'.
    """
    return _profile_columns(lines, dialect).select(
        "file_name",
        "position",
        "column_name",
        _inferred_type_expr().alias("data_type"),
        "gaps",
    )


def validate_files(
    lines: DataFrame,
    is_training_file: Column,
    dialect: Dialect = DEFAULT_DIALECT,
    head_lines: int = HEAD_LINES,
) -> DataFrame:
    """Validate an archive against a schema inferred from the start of its first training file.

    Returns one row per file and column, with the ``data_type`` ('number' or 'string') and counts of
    validated lines (``checked``), missing values (``gaps``) and non-numeric values in a numeric
    column (``misfits``).
    """
    headers = get_header_lines(lines).withColumn(
        "width", array_size(dialect.fields(col("header")))
    )
    first_header = headers.where(is_training_file).orderBy("file_name").first()
    string_positions = []
    if first_header is not None:
        sample_df = (
            data_lines(lines.where(col("file_name") == first_header.file_name))
            .where(array_size(dialect.fields(col("line"))) == first_header.width)
            .orderBy("line_no")
            .limit(head_lines)
        )
        string_counts = _count_value_kinds(sample_df, dialect, by=[]).where(
            col("words") > 0
        )
        string_positions = [row.position for row in string_counts.collect()]

    is_string = col("position").isin(string_positions)
    return _profile_columns(lines, dialect).select(
        "file_name",
        "column_name",
        when(is_string, "string").otherwise("number").alias("data_type"),
        sum(map(col, _VALUE_KINDS)).alias("checked"),
        "gaps",
        when(is_string, 0).otherwise(col("words")).alias("misfits"),
    )


def _make_field(name: str, data_type: DataType) -> StructField:
    if data_type == BooleanType():
        return StructField(name, StringType(), metadata={BOOLEAN_TEXT_KEY: True})
    return StructField(name, data_type)


def _count_value_kinds(
    lines: DataFrame, dialect: Dialect, by: Sequence[str]
) -> DataFrame:
    """Count values of each kind, grouped by ``by``, field count (``width``) and ``position``."""
    field = col("field")
    kind = (
        when(dialect.is_gap(field), "gaps")
        .when(parse_integer(field).isNotNull(), "integers")
        .when(parse_number(field).isNotNull(), "fractions")
        .otherwise("words")
    )
    return (
        with_column_computed_once(lines, "all", dialect.fields(col("line")))
        .select(
            *by,
            size("all").alias("width"),
            posexplode("all").alias("position", "field"),
        )
        .withColumn("kind", kind)
        .groupBy(*by, "width", "position")
        .agg(
            *(count_if(col("kind") == name).alias(name) for name in _VALUE_KINDS),
            count_if(field.isin("true", "false")).alias("flags"),
        )
    )


def _profile_columns(lines: DataFrame, dialect: Dialect) -> DataFrame:
    """Count values of each kind per file and header column, using only well-formed lines.

    Lines are aggregated by field count before the join with the headers, so raw lines are never
    joined or shuffled, regardless of file size.
    """
    headers = get_header_lines(lines).select(
        "file_name", dialect.fields(col("header")).alias("names")
    )
    columns = headers.select(
        "file_name",
        size("names").alias("width"),
        posexplode("names").alias("position", "column_name"),
    )
    counts = _count_value_kinds(data_lines(lines), dialect, by=["file_name"])
    return columns.join(counts, ["file_name", "width", "position"], "left").fillna(
        0, list(_VALUE_KINDS)
    )


def _inferred_type_expr() -> Column:
    int_count = col("integers")
    float_count = col("fractions")
    string_count = col("words")
    return (
        when(string_count > 0, "string")
        .when((int_count > 0) & (float_count == 0), "long")
        .otherwise("double")
    )
