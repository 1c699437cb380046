"""Read CSV files with one record per line, with strict schema validation."""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    col,
    get,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    LongType,
    StringType,
    StructType,
)

from featureworks.functions.columns import (
    with_column_computed_once,
    bind_once,
    require_columns,
)
from featureworks.functions.csv_fields import (
    FLOAT_OVERFLOW,
    PLAIN_INTEGER,
    PLAIN_NUMBER,
    literal_pattern,
    parse_integer,
    parse_number,
    parse_integer_part,
    split_fields,
)
from featureworks.sources.decoded import DecodeResult
from featureworks.sources.paths import Paths, as_list, source_file_name
from featureworks.sources.shards import resolve_file_system

# Codec name -> (file extension that Spark uses to detect it, Arrow codec name).
CODECS = {
    "gzip": (".gz", "gzip"),
    "zlib": (".deflate", "gzip"),
    "bzip2": (".bz2", "bz2"),
    "zstd": (".zst", "zstd"),
}

_BATCH_CHARACTERS = 4 << 20


@dataclass(frozen=True)
class Dialect:
    """Format and parsing options for a set of CSV files.

    Attributes:
        delimiter: The field separator.
        quote: The quote character, or ``None`` to disable quoting.
        header: Whether each file starts with a header line.
        missing: A token treated as a missing value, in addition to the empty string.
        compression: The codec for all files. Inferred from each file's extension by default.
        cut_fractions: Accept any number in integer columns and truncate its fractional part.
        float_range: Reject numbers that overflow float32, the type used in training.
    """

    delimiter: str = ","
    quote: str | None = '"'
    header: bool = True
    missing: str = ""
    compression: str | None = None
    cut_fractions: bool = False
    float_range: bool = True

    def __post_init__(self) -> None:
        if (
            len(self.delimiter) != 1
            or len(self.quote or " ") != 1
            or self.delimiter == self.quote
        ):
            raise ValueError(
                "the delimiter and the quote must be two different single characters"
            )
        if self.delimiter in "+-.0123456789" or {self.delimiter, self.quote} & set(
            self.missing
        ):
            raise ValueError(
                "the delimiter and the quote cannot occur in numbers or gaps"
            )
        if self.compression not in (None, *CODECS):
            raise ValueError(f"compression must be one of {list(CODECS)}")

    def fields(self, line: Column) -> Column:
        """Split a line into fields, returning null if its quoting is malformed."""
        return split_fields(line, self.delimiter, self.quote or None)

    def is_gap(self, field: Column) -> Column:
        """Return whether a field is empty or equals the missing-value token."""
        return field.isin("", self.missing)

    def parse(self, field: Column, data_type: DataType) -> Column:
        """Parse a field as ``data_type``, returning null if it is missing or invalid."""
        value = field
        if data_type == LongType():
            value = (
                parse_integer_part(field)
                if self.cut_fractions
                else parse_integer(field)
            )
        elif data_type != StringType():
            value = parse_number(
                field, FLOAT_OVERFLOW if self.float_range else math.inf
            )
        return when(~self.is_gap(field), value.cast(data_type))

    def plain_line_pattern(self, schema: StructType) -> str:
        """Build a regex that matches only valid, unquoted lines with simple numeric formats."""
        separator = literal_pattern(self.delimiter)
        missing = rf"(?:{literal_pattern(self.missing)})?(?={separator}|\z)"
        type_patterns = {
            StringType(): f"[^{separator}{literal_pattern(self.quote or '')}]++",
            LongType(): PLAIN_INTEGER,
            DoubleType(): PLAIN_NUMBER,
            FloatType(): PLAIN_NUMBER,
        }
        patterns = []
        for field in schema:
            if field.dataType not in type_patterns:
                raise TypeError(
                    f"a CSV column is string, long, double or float, unlike {field}"
                )
            value = type_patterns[field.dataType]
            patterns.append(
                f"(?>{missing}|{value})" if field.nullable else f"(?!{missing}){value}"
            )
        return rf"^{separator.join(patterns)}\z"


DEFAULT_DIALECT = Dialect()


def read_data_lines(
    spark: SparkSession, paths: Paths, dialect: Dialect = DEFAULT_DIALECT
) -> DataFrame:
    """Read files as ``file_name`` and ``line`` columns, skipping empty lines and headers."""
    # Spark's CSV source would also skip space-only lines, which must be counted and rejected.
    text_df = spark.read.text(as_list(paths))
    if dialect.compression:
        suffix, codec = CODECS[dialect.compression]
        if not all(name.endswith(suffix) for name in text_df.inputFiles()):
            return _read_decompressed_lines(spark, paths, codec, dialect.header)
    first_split_id = when(
        col("_metadata.file_block_start") == 0, xxhash64("_metadata.file_path")
    )
    lines = text_df.where(col("value") != "").select(
        source_file_name(),
        col("value").alias("line"),
        zeroifnull(first_split_id).alias("opening"),
    )
    if dialect.header:
        lines = lines.where(
            ~arrow_udf(_flag_run_starts, "boolean").asNondeterministic()("opening")
        )
    return lines.drop("opening")


def _flag_run_starts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Flag the first row of each run of equal non-zero IDs within a task."""
    previous_id = 0
    for ids in (batch.to_numpy() for batch in filter(len, batches)):
        yield pa.array((ids != 0) & (ids != np.append(previous_id, ids[:-1])))
        previous_id = ids[-1]


def _read_decompressed_lines(
    spark: SparkSession, paths: Paths, codec: str, header: bool
) -> DataFrame:
    """Stream data lines on executors when Spark cannot infer the codec from the file extension."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            fs, path = resolve_file_system(uri)
            with io.TextIOWrapper(
                fs.open_input_stream(path, codec), "utf-8-sig"
            ) as stream:
                if header:
                    stream.readline()
                while lines := stream.readlines(_BATCH_CHARACTERS):
                    name = pa.repeat(path.rpartition("/")[2], len(lines))
                    yield pa.record_batch(
                        {"file_name": name, "line": pc.utf8_rtrim(lines, "\n")}
                    )

    files = spark.read.format("binaryFile").load(as_list(paths)).select("path")
    return files.mapInArrow(read_partition, "file_name string, line string").where(
        col("line") != ""
    )


def split_raw_lines(
    lines: DataFrame, names: Sequence[str], delimiter: str = ","
) -> DataFrame:
    """Replace ``line`` with string columns by splitting on every delimiter, ignoring quotes.

    Extra fields are dropped, and short lines are padded with nulls.
    """
    fields = split_fields(col("line"), delimiter, quote=None)
    return lines.withColumns(
        {name: get(fields, i) for i, name in enumerate(names)}
    ).drop("line")


def decode_csv(
    lines: DataFrame,
    schema: StructType,
    dialect: Dialect = DEFAULT_DIALECT,
    columns: Sequence[str] | None = None,
) -> DecodeResult:
    """Decode a batch or streaming DataFrame of CSV lines, optionally selecting only ``columns``.

    A line is rejected with the first reason that applies: 'fields' for malformed quoting or a wrong
    field count, 'number' for a value that cannot be parsed as its column's type, and 'gap' for a
    missing value in a non-nullable column.
    """
    selected_columns = list(columns or schema.names)
    require_columns(schema.names, selected_columns)
    line = col("line")
    fast_path_fields = col("_parsed.pieces")
    positions = {name: schema.names.index(name) for name in selected_columns}

    def build_record(
        fields: Column, convert: Callable[[Column, DataType], Column]
    ) -> Column:
        values = (
            convert(get(fields, i), schema[i].dataType) for i in positions.values()
        )
        return struct(*(value.alias(name) for name, value in zip(positions, values)))

    def validate(fields: Column, record: Column) -> Column:
        type_mismatch = lit(False)
        missing_required = lit(False)
        for name, i in positions.items():
            is_missing = dialect.is_gap(get(fields, i))
            type_mismatch |= record[name].isNull() & ~is_missing
            if not schema[i].nullable:
                missing_required |= is_missing
        wrong_width = ~array_size(fields).eqNullSafe(len(schema))
        reason = (
            when(wrong_width, "fields")
            .when(type_mismatch, "number")
            .when(missing_required, "gap")
        )
        return struct(record.alias("record"), reason.alias("reason"))

    def cast_field(field: Column, data_type: DataType) -> Column:
        return when(~dialect.is_gap(field), field.cast(data_type))

    # Most lines take the fast path (regex match, split, cast). The rest are parsed field by field.
    slow_path = bind_once(
        dialect.fields(line),
        lambda fields: bind_once(
            build_record(fields, dialect.parse), partial(validate, fields)
        ),
    )
    fast_path = split_fields(line, dialect.delimiter, quote=None)
    parsed = when(
        line.rlike(dialect.plain_line_pattern(schema)),
        struct(fast_path.alias("pieces"), lit(None).alias("careful")),
    ).otherwise(struct(lit(None).alias("pieces"), slow_path.alias("careful")))

    record = when(fast_path_fields.isNull(), col("_parsed.careful.record"))
    decoded_df = with_column_computed_once(lines, "_parsed", parsed).withColumns(
        {
            "record": record.otherwise(build_record(fast_path_fields, cast_field)),
            "reason": col("_parsed.careful.reason"),
        }
    )
    return DecodeResult(decoded_df.drop("_parsed"))


def read_csv(
    spark: SparkSession,
    paths: Paths,
    schema: StructType,
    dialect: Dialect = DEFAULT_DIALECT,
    columns: Sequence[str] | None = None,
) -> DecodeResult:
    """Read all CSV files matching ``paths`` with a single schema; see :func:`decode_csv`."""
    return decode_csv(read_data_lines(spark, paths, dialect), schema, dialect, columns)
