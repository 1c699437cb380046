"""Readers, schemas and column roles for the ``<name>.parquet`` tables in a data directory.

* ``ratings``, ``rating_lists``: rating events, and sparse rows written by previous runs.
* ``user_factors``, ``movie_factors``: factor vectors of a saved recommender.
* ``examples``: one row of features per account, with the key ``id`` and the label ``y``.
* ``rating_lines``, ``example_lines``, ``instance_lines``, ``example_shards``: archived raw files.
* ``export_stats``, ``export_vocab``, ``export_layers``: exported regressors.
* ``instance_arrivals``, ``export_arrivals``: arrival times of lines and exports at a scoring job.
* ``customer``, ``orders``, ``lineitem``, ``events``: business tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructType

from featureworks.models.exports import ExportTables, load_exported_transform
from featureworks.operators.factors import FactorTable
from featureworks.operators.features import FeatureSpec, FeatureTransform
from featureworks.operators.interactions import ColumnRoles
from featureworks.runtime.scratch import new_scratch_path
from featureworks.sources.archives import RestoredFiles, restore_files, restore_lines
from featureworks.sources.tfrecord import write_schema

RATING_ROLES = ColumnRoles(keys="user_id", indices="movie_id", values="rating")


def _example_schema(is_member_type: BooleanType | StringType) -> StructType:
    schema = StructType().add("id", LongType(), nullable=False).add("y", DoubleType())
    for name in ("x1", "channel", "referrer"):
        schema.add(name, StringType())
    schema.add("is_member", is_member_type)
    for name in ("spend_sum", "hours_sum", "transactions", "risk_summary", "flat"):
        schema.add(name, DoubleType())
    return schema


EXAMPLES_SPEC = FeatureSpec(_example_schema(BooleanType()), label="y", key="id")

# CSV and TFRecord have no boolean type, so they store ``is_member`` as a string.
EXAMPLE_FILES_SPEC = FeatureSpec(_example_schema(StringType()), label="y", key="id")

_LINES_SCHEMA = "file_name string, line_no long, line string"

# Explicit schemas avoid a schema inference job per read and are required for streaming reads.
_SCHEMAS = {
    "ratings": "user_id long, movie_id long, rating double, rated_at long, delivery int",
    "rating_lists": "user_id long, indices array<long>, vals array<float>",
    "user_factors": "user_id long, features array<float>",
    "movie_factors": "movie_id long, features array<float>",
    "examples": EXAMPLES_SPEC.schema,
    "rating_lines": _LINES_SCHEMA,
    "example_lines": _LINES_SCHEMA,
    "instance_lines": _LINES_SCHEMA,
    "instance_arrivals": "file_name string, line_no long, arrived_at long",
    "example_shards": "file_name string, file_bytes binary",
    "export_stats": "export_name string, feature string, min_value double, max_value double, "
    "mean_value double, std_value double",
    "export_vocab": "export_name string, feature string, token string, token_index long, "
    "weight float",
    "export_layers": "export_name string, layer int, unit int, bias float, weights array<float>",
}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    reader = spark.read.schema(_SCHEMAS[name]) if name in _SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a file stream, with about one 128 MiB split per core in each micro-batch."""
    batch_bytes = spark.sparkContext.defaultParallelism * (128 << 20)
    reader = spark.readStream.schema(_SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # Use a glob pattern so the path can be either a single file or a directory.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def rating_schema(*, required: bool) -> StructType:
    """Return the ratings CSV schema. If ``required`` is true, only ``rated_at`` is nullable."""
    return (
        StructType()
        .add("user_id", LongType(), not required)
        .add("movie_id", LongType(), not required)
        .add("rating", DoubleType(), not required)
        .add("rated_at", LongType())
    )


def rating_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved sparse rows with the library's standard column names."""
    return table(spark, data_dir, "rating_lists").toDF("key_id", "indices", "values")


def user_factors(spark: SparkSession, data_dir: str) -> FactorTable:
    """Load the saved user factor vectors."""
    return FactorTable(table(spark, data_dir, "user_factors"), "user_id")


def movie_factors(spark: SparkSession, data_dir: str) -> FactorTable:
    """Load the saved movie factor vectors."""
    return FactorTable(table(spark, data_dir, "movie_factors"), "movie_id")


def exports(spark: SparkSession, data_dir: str) -> ExportTables:
    """Load the statistics, vocabulary and layer tables of the exported regressors."""
    export_dfs = (
        table(spark, data_dir, f"export_{suffix}")
        for suffix in ("stats", "vocab", "layers")
    )
    return ExportTables(EXAMPLES_SPEC, *export_dfs)


def load_latest_transform(spark: SparkSession, data_dir: str) -> FeatureTransform:
    """Load the feature transform from the latest export."""
    stats_df, vocab_df = (
        table(spark, data_dir, f"export_{suffix}") for suffix in ("stats", "vocab")
    )
    return load_exported_transform(EXAMPLES_SPEC, stats_df, vocab_df)


def restored(spark: SparkSession, data_dir: str, name: str) -> RestoredFiles:
    """Restore an archive table's files to scratch, writing the schema alongside TFRecord shards."""
    archive_df = table(spark, data_dir, name)
    path = new_scratch_path(spark, name)
    if name != "example_shards":
        return restore_lines(archive_df, path, header=name != "instance_lines")
    shards = restore_files(archive_df, path)
    write_schema(spark, path, EXAMPLE_FILES_SPEC.schema)
    return shards
