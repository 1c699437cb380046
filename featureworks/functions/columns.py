"""Helpers for referencing, validating and computing columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, transform


def column(name: str) -> Column:
    """Return the top-level column ``name``, even if the name contains dots or backticks."""
    escaped = name.replace("`", "``")
    return col(f"`{escaped}`")


def require_columns(available: Iterable[str], required: Iterable[str]) -> None:
    """Raise ``ValueError`` if any required column is missing."""
    available = list(available)
    missing = [name for name in required if name not in available]
    if missing:
        raise ValueError(
            f"no column named {', '.join(map(repr, missing))} among {available}"
        )


def with_column_computed_once(
    df: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add an expensive column that is evaluated only once per row.

    Spark inlines a plain projection into every filter that references it. Generator output is
    never inlined, and exploding a single-element array leaves the rows unchanged.
    """
    return df.withColumn(name, expression).withColumn(
        name, explode(array(column(name)))
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it.

    The expression is interpreted rather than code-generated. This suits long, rarely evaluated
    expressions that would otherwise make a stage's generated method too large for the JVM to
    compile.
    """
    return transform(array(value), lambda x: func(x))[0]
