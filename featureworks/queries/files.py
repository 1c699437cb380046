"""Jobs that read, validate and load raw CSV, JSON and TFRecord files."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from featureworks.operators.batches import Schedule
from featureworks.plans.preprocess_ratings import RATINGS_DIALECT
from featureworks.queries import shared_sql as sql
from featureworks.queries.tables import (
    EXAMPLE_FILES_SPEC,
    EXAMPLES_SPEC,
    rating_schema,
    restored,
    table,
)
from featureworks.runtime.parallel import run_concurrently, ensure_min_partitions
from featureworks.runtime.scratch import new_scratch_path
from featureworks.sources.archives import RestoredFiles, archived_name, data_lines
from featureworks.sources.csv import decode_csv, read_csv, split_raw_lines
from featureworks.sources.csv_schema import validate_files, describe_files
from featureworks.sources.datasets import (
    CSV,
    MODES,
    TFRECORDS,
    TRAIN,
    DatasetLoader,
    fill_missing_values,
)
from featureworks.sources.instances import read_instances
from featureworks.sources.tfrecord import audit_archive, read_records, read_schema


def csv_schema_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's column names and types and count missing values, using all lines."""

    def describe_source(table_name: str) -> DataFrame:
        columns_df = describe_files(
            ensure_min_partitions(table(spark, data_dir, table_name))
        )
        return columns_df.select(lit(table_name).alias("source"), "*")

    return describe_source("rating_lines").union(describe_source("example_lines"))


CSV_COLUMN_TYPES_SQL = f"""
WITH lines AS (
    SELECT 'rating_lines' AS source, * FROM {sql.csv_fields("rating_lines")}
    UNION ALL SELECT 'example_lines', * FROM {sql.csv_fields("example_lines")}
), headers AS (
    SELECT source, file_name, len(f) AS width, generate_subscripts(f, 1) AS place,
           unnest(f) AS column_name
    FROM lines WHERE line_no = 1
), fields AS (
    SELECT h.*, f[place] AS x FROM headers h LEFT JOIN lines l
    ON l.source = h.source AND l.file_name = h.file_name AND line_no <> 1 AND len(f) = width
)
SELECT source, file_name, (place - 1)::INTEGER AS position, column_name,
       CASE WHEN bool_and({sql.is_integer("x")}) FILTER (x <> '') THEN 'long'
            WHEN NOT bool_and({sql.is_number("x")}) FILTER (x <> '') THEN 'string'
            ELSE 'double' END AS data_type,
       count(*) FILTER (x = '') AS gaps
FROM fields GROUP BY source, file_name, place, column_name"""


def csv_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate example files against the schema inferred from the head of the first train file."""
    lines_df = table(spark, data_dir, "example_lines")
    return validate_files(lines_df, col("file_name").startswith("train-"))


CSV_SCHEMA_MISMATCHES_SQL = f"""
WITH lines AS {sql.csv_fields("example_lines")}, headers AS (
    SELECT file_name, len(f) AS width, generate_subscripts(f, 1) AS place, unnest(f) AS column_name
    FROM lines WHERE line_no = 1
), fields AS (
    SELECT h.*, line_no, f[place] AS x FROM headers h LEFT JOIN lines l
    ON l.file_name = h.file_name AND line_no <> 1 AND len(f) = width
), head AS (
    SELECT * FROM fields
    WHERE file_name = (SELECT min(file_name) FROM headers WHERE file_name LIKE 'train-%')
    QUALIFY row_number() OVER (PARTITION BY place ORDER BY line_no) <= 1000
), typed AS (
    SELECT *,
           place IN (SELECT place FROM head WHERE x <> '' AND NOT {sql.is_number("x")}) AS is_text
    FROM fields
)
SELECT file_name, column_name, if(is_text, 'string', 'number') AS data_type, count(x) AS checked,
       count(*) FILTER (x = '') AS gaps,
       count(*) FILTER (NOT is_text AND x <> '' AND NOT {sql.is_number("x")}) AS misfits
FROM typed GROUP BY file_name, place, column_name, is_text"""


def csv_scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the well-formed lines of the ratings files into typed records keyed by user ID."""
    paths = restored(spark, data_dir, "rating_lines").paths()
    decoded = read_csv(spark, paths, rating_schema(required=False), RATINGS_DIALECT)
    return _with_archived_names(decoded.keyed("user_id"))


RATING_RECORDS_SQL = f"""
SELECT file_name, user_id AS key_id, struct_pack(user_id, movie_id, rating, rated_at) AS record
FROM {sql.RATING_LINES} WHERE coalesce(reason, 'gap') = 'gap'"""


def csv_scan_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the ratings lines on every comma to inspect the raw file contents."""
    lines_df = data_lines(table(spark, data_dir, "rating_lines")).drop("line_no")
    return split_raw_lines(lines_df, rating_schema(required=False).names)


RAW_FIELDS_SQL = """
SELECT file_name, p[1] AS user_id, p[2] AS movie_id, p[3] AS rating, p[4] AS rated_at
FROM (SELECT *, string_split(line, ',') AS p FROM rating_lines) WHERE line_no <> 1 AND line <> ''"""


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the valid ratings lines and return the rejected ones with their rejection reason."""
    lines_df = ensure_min_partitions(data_lines(table(spark, data_dir, "rating_lines")))
    decoded = decode_csv(lines_df, rating_schema(required=True), RATINGS_DIALECT)
    return decoded.store(new_scratch_path(spark, "rating-lines")).rejected()


REJECTED_LINES_SQL = f"""
SELECT file_name, line_no, line, reason FROM {sql.RATING_LINES} WHERE reason IS NOT NULL"""


def csv_scan_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid example lines, filling missing values with "" or 0. Malformed lines are counted."""
    paths = restored(spark, data_dir, "example_lines").paths()
    decoded = read_csv(spark, paths, EXAMPLE_FILES_SPEC.schema).store(
        new_scratch_path(spark, "example-lines")
    )
    return _with_archived_names(fill_missing_values(decoded.accepted()))


FILLED_EXAMPLE_LINES_SQL = f"""
SELECT * REPLACE ({sql.expand_template("coalesce($, 0) AS $", ("y", *sql.NUMERIC_FEATURES))})
FROM {sql.EXAMPLE_LINES}"""


def tfrecord_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all readable records in the example shards using the schema stored with them."""
    shards = restored(spark, data_dir, "example_shards")
    schema = read_schema(spark, shards.root.path)
    records_df = read_records(spark, shards.paths("*.tfrecords"), schema, origin=True)
    return _with_archived_names(records_df.drop("payload_bytes"))


def tfrecord_shard_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each example shard's first error and the number of records and bytes before it."""
    return audit_archive(
        ensure_min_partitions(table(spark, data_dir, "example_shards"))
    )


def json_instances_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read JSON instances with the training data types, quarantining invalid lines."""
    paths = restored(spark, data_dir, "instance_lines").paths()
    decoded = read_instances(spark, paths, EXAMPLES_SPEC.instance_schema)
    return _with_archived_names(
        decoded.store(new_scratch_path(spark, "instances")).accepted()
    )


TYPED_INSTANCES_SQL = f"SELECT * EXCLUDE (line_no) FROM {sql.INSTANCES}"


def dataset_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the features for every format and mode, including the label except in 'predict' mode."""
    archives = run_concurrently(
        spark,
        *(
            partial(restored, spark, data_dir, f"example_{suffix}")
            for suffix in ("lines", "shards")
        ),
    )
    loader = DatasetLoader(EXAMPLE_FILES_SPEC.schema, EXAMPLE_FILES_SPEC.label)

    def load_dataset(input_format: str, archive: RestoredFiles, mode: str) -> DataFrame:
        paths = archive.paths(
            f"{'train' if mode == TRAIN else 'eval'}-*.{input_format}"
        )
        dataset_df = loader.load(spark, paths, input_format, mode)
        tag_columns = lit(input_format).alias("input_format"), lit(mode).alias("mode")
        return dataset_df.select(*tag_columns, "features.*", *dataset_df.columns[1:])

    load_tasks = [
        partial(load_dataset, input_format, archive, mode)
        for input_format, archive in zip((CSV, TFRECORDS), archives)
        for mode in MODES
    ]
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(union_by_name, run_concurrently(spark, *load_tasks))


def training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the train shards as ten shuffled epochs of columnar training batches."""
    paths = restored(spark, data_dir, "example_shards").paths("train-*.tfrecords")
    loader = DatasetLoader(EXAMPLE_FILES_SPEC.schema, EXAMPLE_FILES_SPEC.label)
    return loader.batches(spark, paths, TFRECORDS, TRAIN, Schedule())


def _with_archived_names(df: DataFrame) -> DataFrame:
    return df.withColumn("file_name", archived_name(col("file_name")))
