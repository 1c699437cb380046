"""Tests for the linear regressor against a dense least-squares reference."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import cos, lit, pmod, sin, xxhash64

from featureworks.models.linear import LinearModel, fit_linear
from featureworks.operators.assemble import InputLayout
from featureworks.queries.shared_sql import NUMERIC_FEATURES
from tests.compare import assert_rows_equal


@pytest.mark.parametrize(("head_ids", "tolerance"), [(100, 1e-9), (6, 1e-3)])
def test_fit_matches_ridge_solution_with_and_without_tail_ids(
    spark, tmp_path, head_ids, tolerance
):
    a = pmod(F.hash("id"), lit(4)) - 1
    b = pmod(xxhash64("id"), lit(9))
    df = spark.range(200, numPartitions=2).select(
        "id",
        (a * b + cos("id")).alias("y"),
        a.alias("a"),
        b.alias("b"),
        sin("id").alias("x"),
    )
    layout = InputLayout({"a": 3, "b": 9}, ["x"])
    fit_linear(df, "y", layout, 30.0, 1e-4, head_ids).save(spark, str(tmp_path))

    pdf = df.toPandas()
    one_hot = [
        pdf[name] == i for name, size in layout.wide.items() for i in range(size)
    ]
    design = np.column_stack([*one_hot, np.ones(200), pdf.x])
    weights = np.linalg.solve(
        design.T @ design + np.diag([30] * 12 + [0, 0]), design.T @ pdf.y
    )
    scored_df = (
        LinearModel.load(spark, str(tmp_path)).score(df).select("id", "prediction")
    )
    assert_rows_equal(scored_df, zip(pdf.id, (design @ weights).tolist()), tolerance)


def test_fit_raises_when_not_converged(spark):
    df = spark.range(90, numPartitions=2).selectExpr(
        "id % 9 AS b", "double(id % 9) AS y"
    )
    with pytest.raises(ArithmeticError, match="not converged in 2 passes"):
        fit_linear(
            df, "y", InputLayout({"b": 9}, []), penalty=1.0, head_ids=2, passes=2
        )
