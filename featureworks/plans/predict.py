"""Batch prediction: score JSON instance files and write a CSV of keys and predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featureworks.models.exports import ExportStore
from featureworks.runtime.files import Location
from featureworks.runtime.parallel import run_concurrently
from featureworks.runtime.scratch import new_scratch_path
from featureworks.sources.instances import read_instances
from featureworks.sources.paths import Paths
from featureworks.sources.publish import VersionedOutput
from featureworks.sources.tfrecord import read_schema, write_schema

# Each output version is a directory named predictions-out-<timestamp>.csv.
DELIVERY_PREFIX = "predictions-out-"
DELIVERY_SUFFIX = ".csv"

# CSV readers ignore names that start with an underscore.
QUARANTINE, REPORT = "_quarantine", "_report.json"

_CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def get_prediction_versions(spark: SparkSession, output_dir: str) -> VersionedOutput:
    """Return the versioned prediction output under ``output_dir``."""
    return VersionedOutput(spark, output_dir, DELIVERY_PREFIX, DELIVERY_SUFFIX)


def predict(
    spark: SparkSession,
    exports: ExportStore,
    paths: Paths,
    output_dir: str,
    export_name: str | None = None,
) -> Location:
    """Score all instances with the named or latest export, and return the published directory.

    Invalid lines are written to its quarantine subdirectory, with their rejection reasons.
    """
    resolved_name = exports.resolve(export_name)
    model = exports.load(resolved_name)
    decoded = read_instances(spark, paths, model.spec.instance_schema)
    lines = decoded.store(new_scratch_path(spark, "instances"))
    predictions = model.predict(lines.rows())

    def write(staging: Location) -> None:
        run_concurrently(
            spark,
            lambda: predictions.write.mode("append").csv(
                staging.path, **_CSV_WRITE_OPTIONS
            ),
            lambda: lines.rejected().write.parquet(
                (staging / QUARANTINE / "lines").path
            ),
        )
        write_schema(spark, staging.path, predictions.schema)
        (staging / REPORT).write_json({"export_name": resolved_name, **lines.counts})

    return get_prediction_versions(spark, output_dir).publish(write)


def read_predictions(folder: Location) -> DataFrame:
    """Read the predictions published in ``folder``."""
    schema = read_schema(folder.spark, folder.path)
    return folder.spark.read.schema(schema).csv(
        folder.path, mode="FAILFAST", **_CSV_WRITE_OPTIONS
    )
