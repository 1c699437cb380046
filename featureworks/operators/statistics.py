"""Table-level summary statistics for numeric columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    count_if,
    inline,
    lit,
    sqrt,
    struct,
    var_pop,
    when,
)
from pyspark.sql.types import StructField

from featureworks.functions.columns import column
from featureworks.functions.numbers import ScalerStats, finite_or_null
from featureworks.operators.vocabulary import get_category_count


def compute_column_statistics(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Return one row per named column with its counts, min, max, mean and population variance.

    Missing values are counted but excluded from the other statistics. All columns are aggregated
    in a single pass, with each task emitting one row. ``df`` may be a streaming DataFrame.
    """
    numeric_df = df.select(
        *(finite_or_null(column(name)).alias(name) for name in col_names)
    )
    summaries = numeric_df.agg(
        array(*map(_summarize_column, col_names)).alias("summaries")
    )
    return summaries.select(inline("summaries"))


def fit_scales(df: DataFrame, col_names: Sequence[str]) -> dict[str, ScalerStats]:
    """Compute scaler statistics for each named column, for use as literals in expressions."""
    if not col_names:
        return {}
    stats_df = compute_column_statistics(df, col_names).withColumn(
        "std_value", sqrt("variance")
    )
    return collect_scales(stats_df)


def collect_scales(stats_df: DataFrame) -> dict[str, ScalerStats]:
    """Collect scaler statistics from a DataFrame with one row per feature."""
    return {
        row.feature: ScalerStats(
            row.min_value, row.max_value, row.mean_value, row.std_value
        )
        for row in stats_df.collect()
    }


def describe_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its type, categorical range (if any) and non-null count."""

    def describe_field(field: StructField) -> Column:
        num_categories = get_category_count(field)
        return struct(
            lit(field.name).alias("column_name"),
            lit(field.dataType.typeName()).alias("data_type"),
            lit(num_categories is not None).alias("is_categorical"),
            (lit(num_categories).cast("long") - 1).alias("max_value"),
            count(column(field.name)).alias("present"),
        )

    descriptions = df.agg(array(*map(describe_field, df.schema)).alias("descriptions"))
    return descriptions.select(inline("descriptions"))


def _summarize_column(name: str) -> Column:
    value = column(name)
    min_value, max_value = F.min(value), F.max(value)
    return struct(
        lit(name).alias("feature"),
        count(value).alias("present"),
        count_if(value.isNull()).alias("missing"),
        min_value.alias("min_value"),
        max_value.alias("max_value"),
        avg(value).alias("mean_value"),
        when(min_value == max_value, 0.0).otherwise(var_pop(value)).alias("variance"),
    )
