"""Batch inference and monitoring jobs for exported regression models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featureworks.models.reports import (
    feature_coverage,
    errors_by_segment,
    prediction_shift,
    rmse_by_export,
)
from featureworks.operators.splits import split_by_key
from featureworks.plans.predict import predict, read_predictions
from featureworks.queries import shared_sql as sql
from featureworks.queries.tables import (
    EXAMPLES_SPEC,
    exports,
    load_latest_transform,
    restored,
    table,
)
from featureworks.runtime.parallel import ensure_min_partitions
from featureworks.runtime.scratch import new_scratch_path
from featureworks.sources.instances import decode_instances


def batch_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every example with the latest export."""
    return (
        exports(spark, data_dir)
        .load()
        .predict(ensure_min_partitions(table(spark, data_dir, "examples")))
    )


EXAMPLE_PREDICTIONS_SQL = f"SELECT id, prediction FROM {sql.predictions('examples')}"


def predict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the JSON instance files with the latest export and read back the output CSV."""
    paths = restored(spark, data_dir, "instance_lines").paths()
    prediction_output = predict(
        spark, exports(spark, data_dir), paths, new_scratch_path(spark, "predictions")
    )
    return read_predictions(prediction_output)


INSTANCE_PREDICTIONS_SQL = (
    f"SELECT id, prediction FROM {sql.predictions(sql.INSTANCES)}"
)


def export_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each export's RMSE on the labeled eval rows."""
    return rmse_by_export(
        exports(spark, data_dir), _load_eval_rows(spark, data_dir), "y"
    )


EXPORT_ERRORS_SQL = f"""
SELECT export_name, count(y) AS eval_rows, sqrt(avg((y - prediction) ** 2)) AS rmse
FROM (SELECT DISTINCT export_name FROM export_stats)
LEFT JOIN {sql.predictions(sql.EVAL_EXAMPLES, "export_stats")} USING (export_name)
GROUP BY export_name"""


def rmse_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest export's eval RMSE, grouped by channel and membership."""
    model = exports(spark, data_dir).load()
    return errors_by_segment(
        model, _load_eval_rows(spark, data_dir), ["channel", "is_member"]
    )


SEGMENT_ERRORS_SQL = f"""
SELECT coalesce(channel, '') AS channel, coalesce(is_member::VARCHAR, '') AS is_member,
       count(*) AS eval_rows, avg(y) AS mean_y, avg(prediction) AS mean_prediction,
       sqrt(avg((y - prediction) ** 2)) AS rmse
FROM {sql.predictions(sql.EVAL_EXAMPLES)} GROUP BY 1, 2"""


def export_prediction_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the prediction shift between consecutive exports on the serving instances."""
    return prediction_shift(exports(spark, data_dir), _load_instances(spark, data_dir))


PREDICTION_SHIFT_SQL = f"""
WITH scored AS MATERIALIZED {sql.predictions(sql.INSTANCES, "export_stats")}, steps AS (
    SELECT export_name, lag(export_name) OVER (ORDER BY export_name) AS previous_export
    FROM (SELECT DISTINCT export_name FROM export_stats)
), changes AS (
    SELECT export_name, prediction AS later,
           lag(prediction) OVER (PARTITION BY file_name, line_no ORDER BY export_name) AS earlier
    FROM scored
)
SELECT export_name, previous_export, count(later) AS instances, avg(earlier) AS mean_before,
       avg(later) AS mean_after, sqrt(avg((later - earlier) ** 2)) AS rms_change,
       max(abs(later - earlier)) AS max_change
FROM steps LEFT JOIN changes USING (export_name) WHERE previous_export IS NOT NULL GROUP BY ALL"""


def transform_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the instances outside the latest export's vocabulary or fitted range, per feature."""
    return feature_coverage(
        load_latest_transform(spark, data_dir), _load_instances(spark, data_dir)
    )


_TEXT_COVERAGE_SQL = f"""
    SELECT '$' AS feature, count(*) AS instances,
           count(*) FILTER (coalesce($::VARCHAR, '') = '') AS gaps,
           count(*) FILTER ($::VARCHAR <> '' AND token IS NULL) AS outside
    FROM given LEFT JOIN {sql.newest("export_vocab")} ON feature = '$' AND token = $::VARCHAR"""
_NUMBER_COVERAGE_SQL = f"""
    SELECT '$', count(*), count(*) - count($), count(*) FILTER ($ < min_value OR $ > max_value)
    FROM given JOIN {sql.newest("export_stats")} ON feature = '$'"""

COVERAGE_SQL = f"""
WITH given AS MATERIALIZED {sql.INSTANCES}
SELECT *, outside / nullif(instances - gaps, 0) AS outside_share FROM (
    {sql.expand_template(_TEXT_COVERAGE_SQL, sql.TEXT_FEATURES, " UNION ALL ")} UNION ALL
    {sql.expand_template(_NUMBER_COVERAGE_SQL, sql.NUMERIC_FEATURES, " UNION ALL ")})"""


def _load_eval_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(
        split_by_key(table(spark, data_dir, "examples"), ["id"])[1]
    )


def _load_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    lines_df = ensure_min_partitions(table(spark, data_dir, "instance_lines"))
    return decode_instances(lines_df, EXAMPLES_SPEC.instance_schema).rows()
