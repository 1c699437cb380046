"""Read and write prediction instances as JSON Lines. Value types must match the training schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    get_json_object,
    lit,
    schema_of_variant,
    size,
    struct,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    FractionalType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from featureworks.functions.columns import column, with_column_computed_once
from featureworks.functions.numbers import is_finite
from featureworks.functions.text import BOOLEAN_TEXT_KEY
from featureworks.sources.decoded import DecodeResult
from featureworks.sources.paths import Paths, as_list, source_file_name

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def decode_instances(lines: DataFrame, schema: StructType) -> DecodeResult:
    """Decode non-empty JSON lines, batch or streaming, ignoring fields not in ``schema``.

    A line is rejected with the first reason that applies: 'json' if it is not exactly one JSON
    object, 'type' if a field's type does not match the schema, and 'gap' if a non-nullable field
    is missing or null.
    """
    instance = get("_parsed.objects", 0)
    parsed_fields = []
    values = []
    type_mismatch = lit(False)
    missing_required = lit(False)
    for field in schema:
        value = instance[field.name]
        is_string = field.dataType == StringType()
        # Spark would coerce any JSON value to a string. A variant preserves the original type.
        parsed_fields.append(
            StructField(field.name, VariantType() if is_string else field.dataType)
        )
        if is_string:
            extra_types = ["BOOLEAN"] if field.metadata.get(BOOLEAN_TEXT_KEY) else []
            type_mismatch |= ~schema_of_variant(value).isin(
                "STRING", "VOID", *extra_types
            )
            value = value.try_cast("string")
        values.append(value.alias(field.name))
        if not field.nullable:
            missing_required |= value.isNull()

    # The parser stops after one value, so append a sentinel to verify it consumed the whole line.
    wrapped = concat(lit('{"objects":['), "line", lit('],"end_of_line":true}'))
    wrapper_schema = (
        StructType()
        .add("objects", ArrayType(StructType(parsed_fields)))
        .add("end_of_line", "boolean")
        .add("corrupt", "string")
    )
    variant = try_variant_get(try_parse_json(wrapped), "$.objects[0]", "variant")
    is_object = schema_of_variant(variant).startswith("OBJECT")
    is_single_value = col("_parsed.end_of_line") & (size("_parsed.objects") == 1)
    reason = (
        when(_has_multiple_json_values(col("line")), "json")
        .when(
            col("_parsed.corrupt").isNotNull(),
            when(is_object, "type").otherwise("json"),
        )
        .when(~is_single_value.eqNullSafe(True) | instance.isNull(), "json")
        .when(type_mismatch, "type")
        .when(missing_required, "gap")
    )
    non_empty_df = lines.where(col("line") != "")
    parsed_df = with_column_computed_once(
        non_empty_df,
        "_parsed",
        from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS),
    )
    validated_df = with_column_computed_once(parsed_df, "reason", reason)
    return DecodeResult(
        validated_df.select(*lines.columns, struct(*values).alias("record"), "reason")
    )


def _has_multiple_json_values(line: Column) -> Column:
    """Flag lines that contain ``]`` and are not a single value, as they could escape the wrapper.

    The line is parsed as ``[<line>,<hash>]``, where the second element is the hash only if the line
    is a single value. The sentinel cannot be spoofed because a line cannot contain its own hash,
    and parsing stops if the line closes the array early.
    """
    sentinel = xxhash64(line).cast("string")
    second = get_json_object(
        concat(lit("["), line, lit(","), sentinel, lit("]")), "$[1]"
    )
    return line.contains("]") & ~second.eqNullSafe(sentinel)


def read_instances(
    spark: SparkSession, paths: Paths, schema: StructType
) -> DecodeResult:
    """Read all JSON Lines files matching ``paths``; see :func:`decode_instances`."""
    lines = spark.read.text(as_list(paths)).select(
        source_file_name(), col("value").alias("line")
    )
    return decode_instances(lines, schema)


def write_instances(df: DataFrame, schema: StructType, path: str) -> None:
    """Write the columns in ``schema`` as JSON Lines, omitting null and non-finite values."""

    def nullify_non_finite(field: StructField) -> Column:
        value = column(field.name)
        if isinstance(field.dataType, FractionalType):
            value = when(is_finite(value), value)
        return value.alias(field.name)

    df.select(*map(nullify_non_finite, schema)).write.json(path, ignoreNullFields=True)
