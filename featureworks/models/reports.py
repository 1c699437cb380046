"""Reports on exported regressors: error metrics, prediction drift and feature coverage."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
)

from featureworks.functions.columns import column
from featureworks.functions.numbers import finite_or_null
from featureworks.functions.text import text_or_empty
from featureworks.models.exports import ExportStore
from featureworks.models.wide_deep import PREDICTION_COL, WideDeepModel
from featureworks.operators.features import FeatureTransform
from featureworks.runtime.parallel import run_concurrently
from featureworks.runtime.session import create_small_df

# Maximum number of exports loaded and copied to the executors at a time.
EXPORT_BATCH_SIZE = 4


def rmse(actual: Column, predicted: Column) -> Column:
    """Return an aggregate expression for the root mean squared error; null for empty input."""
    error = actual - predicted
    return sqrt(avg(error * error))


def rmse_by_export(exports: ExportStore, df: DataFrame, label_col: str) -> DataFrame:
    """Compute ``eval_rows`` and ``rmse`` for every export over the rows with a finite label."""

    def build_aggregates(predictions: Mapping[str, Column]) -> list[Sequence[Column]]:
        return [
            (lit(name), count("*"), rmse(column(label_col), predicted))
            for name, predicted in predictions.items()
        ]

    labelled_df = df.where(finite_or_null(column(label_col)).isNotNull())
    return _report_by_export_group(
        exports,
        labelled_df,
        "export_name string, eval_rows long, rmse double",
        build_aggregates,
    )


def errors_by_segment(
    model: WideDeepModel, df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the row count, means and ``rmse`` of labelled rows grouped by ``group_cols``.

    Nulls are grouped with empty strings.
    """
    label_col = model.spec.label
    return (
        model.score(model.spec.labelled(df))
        .groupBy(*(text_or_empty(column(name)).alias(name) for name in group_cols))
        .agg(
            count("*").alias("eval_rows"),
            avg(column(label_col)).alias(f"mean_{label_col}"),
            avg(PREDICTION_COL).alias("mean_prediction"),
            rmse(column(label_col), col(PREDICTION_COL)).alias("rmse"),
        )
    )


def prediction_shift(exports: ExportStore, df: DataFrame) -> DataFrame:
    """Measure prediction drift between consecutive exports on the same instances."""

    def build_aggregates(predictions: Mapping[str, Column]) -> list[Sequence[Column]]:
        return [
            (
                lit(name),
                lit(previous_name),
                count("*"),
                avg(before),
                avg(after),
                rmse(after, before),
                F.max(F.abs(after - before)),
            )
            for (previous_name, before), (name, after) in pairwise(predictions.items())
        ]

    schema = (
        "export_name string, previous_export string, instances long, "
        "mean_before double, mean_after double, rms_change double, max_change double"
    )
    return _report_by_export_group(exports, df, schema, build_aggregates, overlap=1)


def feature_coverage(features: FeatureTransform, df: DataFrame) -> DataFrame:
    """Count each feature's missing values and its out-of-vocabulary or out-of-range values."""
    conditions = {}
    for i, name in enumerate(features.spec.text):
        index_col = f"_id_{i}"
        df = features.vocabulary.attach(
            df, name, column(name), "token_index", index_col
        )
        conditions[name] = (text_or_empty(column(name)) == "", col(index_col).isNull())
    for name in features.spec.numeric:
        scale = features.scales[name]
        in_range = coalesce(
            column(name).between(scale.min_value, scale.max_value), lit(False)
        )
        conditions[name] = (column(name).isNull(), ~in_range)

    counts_df = _aggregate_report(
        df,
        "feature string, instances long, gaps long, outside long",
        [
            (
                lit(name),
                count("*"),
                count_if(is_missing),
                count_if(~is_missing & is_outside),
            )
            for name, (is_missing, is_outside) in conditions.items()
        ],
    )
    non_missing_count = col("instances") - col("gaps")
    return counts_df.withColumn(
        "outside_share", try_divide("outside", non_missing_count)
    )


def _report_by_export_group(
    exports: ExportStore,
    df: DataFrame,
    schema: str,
    build_aggregates: Callable[[Mapping[str, Column]], Sequence[Sequence[Column]]],
    overlap: int = 0,
) -> DataFrame:
    """Build a report on all exports, scanning ``df`` once per group of consecutive exports."""
    spark, names = df.sparkSession, exports.names()

    def collect_report(group: Sequence[str]) -> list[Row]:
        scored_df, predictions = df, {}
        models = run_concurrently(
            spark, *(partial(exports.load, name) for name in group)
        )
        for i, (name, model) in enumerate(zip(group, models)):
            scored_df = model.score(scored_df, f"_prediction_{i}")
            predictions[name] = col(f"_prediction_{i}")
        return _aggregate_report(
            scored_df, schema, build_aggregates(predictions)
        ).collect()

    starts = range(0, len(names) - overlap, EXPORT_BATCH_SIZE - overlap)
    rows = [
        row
        for start in starts
        for row in collect_report(names[start : start + EXPORT_BATCH_SIZE])
    ]
    return create_small_df(spark, rows, schema)


def _aggregate_report(
    df: DataFrame, schema: str, aggregates: Sequence[Sequence[Column]]
) -> DataFrame:
    """Compute one row per sequence of aggregates in a single pass, even if ``df`` is empty."""
    structs = array(*(struct(*exprs) for exprs in aggregates)).cast(
        f"array<struct<{schema}>>"
    )
    return df.agg(structs.alias("table")).select(inline("table"))
