"""Least-squares regression on dense and one-hot features: the regressor without hidden layers.

Spark aggregates the normal equations of the dense inputs and the most frequent ids (the head), a
system of bounded size whose solution is exact even when inputs are collinear. Weights of the
remaining ids (the tails) are stored in tables. Block coordinate descent alternates exact solves of
the head and the tails, which converges to the same optimum as solving the full system.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, var_pop, when

from featureworks.functions.columns import column
from featureworks.functions.numbers import finite_or_null
from featureworks.operators.assemble import InputLayout, dense_number
from featureworks.operators.skew import join_lookup
from featureworks.runtime.files import Location
from featureworks.runtime.scratch import ScratchTable
from featureworks.runtime.session import create_small_df

# Maximum number of ids in the head system, which takes 8 MB at this size.
HEAD_IDS = 1024

_WEIGHT_ROW_BYTES = 48
_FAINT_RIDGE, _REFINEMENTS = 1e-10, 3


@dataclass(frozen=True)
class LinearModel:
    """An intercept, a slope per dense column, and a table of ``id`` and ``weight`` per category."""

    layout: InputLayout
    intercept: float
    slopes: Sequence[float]
    tables: Mapping[str, DataFrame]

    def score(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add the prediction as ``output_col``. Missing values and the id -1 contribute zero."""
        scored_df, prediction = df, lit(self.intercept)
        for feature, slope in zip(self.layout.deep, self.slopes):
            prediction += dense_number(column(feature)) * slope
        for i, (feature, table) in enumerate(self.tables.items()):
            weight_col = f"_weight_{i}"
            size_bytes = self.layout.wide[feature] * _WEIGHT_ROW_BYTES
            keyed_df = scored_df.withColumn("_id", column(feature))
            scored_df = join_lookup(
                keyed_df, table.toDF("_id", weight_col), "_id", size_bytes
            )
            prediction += coalesce(weight_col, lit(0.0))
        return scored_df.select(*map(column, df.columns), prediction.alias(output_col))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write all categorical weights to the ``weights`` table, then write ``model.json``."""
        weights_df = create_small_df(
            spark, [], "feature string, id long, weight double"
        )
        for feature, table in self.tables.items():
            weights_df = weights_df.union(table.select(lit(feature), "id", "weight"))
        weights_df.hint("rebalance").write.parquet(f"{path}/weights")
        Location(spark, f"{path}/model.json").write_json(
            {
                **vars(self.layout),
                "intercept": self.intercept,
                "slopes": list(self.slopes),
            }
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        """Load a saved model."""
        metadata = Location(spark, f"{path}/model.json").read_json()
        weights_df = spark.read.parquet(f"{path}/weights")
        tables = {
            feature: weights_df.where(col("feature") == feature).select("id", "weight")
            for feature in metadata["wide"]
        }
        layout = InputLayout(metadata["wide"], metadata["deep"])
        return cls(layout, metadata["intercept"], metadata["slopes"], tables)


def fit_linear(
    df: DataFrame,
    label_col: str,
    layout: InputLayout,
    penalty: float = 0.0,
    tolerance: float = 1e-6,
    head_ids: int = HEAD_IDS,
    passes: int = 500,
) -> LinearModel:
    """Minimise the sum of squared errors over the rows with a finite label.

    Args:
        df: Transformed rows, ideally materialised, with ids assigned by descending frequency.
        penalty: L2 regularisation strength for the weights of all ids.
        tolerance: Convergence threshold for the residual of the normal equations, relative to the
            norm of the centred label. With at most ``head_ids`` ids the first pass is exact.
        passes: Maximum number of passes. Raises ``ArithmeticError`` if not converged by then.
    """
    df = df.select(
        finite_or_null(column(label_col)).alias("_label"),
        *(column(name).cast("long").alias(name) for name in layout.wide),
        *(dense_number(column(name)).alias(name) for name in layout.deep),
    ).where(col("_label").isNotNull())
    mean_exprs = (avg(column(name)) for name in [*layout.deep, "_label"])
    total_sum_squares, *means = df.agg(
        var_pop("_label") * count("*"), *mean_exprs
    ).first()
    centre = [mean or 0.0 for mean in means]
    head = InputLayout(_head_sizes(layout.wide, head_ids), layout.deep)
    tail_features = [
        name for name in layout.wide if head.wide[name] < layout.wide[name]
    ]

    tails: dict[str, ScratchTable] = {}
    for _ in range(passes):
        residual_df = _residuals(
            df, _merge_head_and_tails(layout, LinearModel(head, 0.0, [], {}), tails)
        )
        head_model = _solve_head(residual_df, head, centre, penalty)
        # The head equations now hold exactly, so only the tails contribute to the residual.
        squared_residual = 0.0
        for name in tail_features:
            previous = tails.pop(name, None)
            tail_df = df.where(column(name) >= head.wide[name])
            residual_df = _residuals(
                tail_df, _merge_head_and_tails(layout, head_model, tails)
            )
            tails[name] = ScratchTable.of(
                _solve_tail(residual_df, name, penalty, previous)
            )
            squared_residual += (
                tails[name].rows.agg(F.sum("residual")).first()[0] or 0.0
            )
            if previous:
                previous.free()
        if (
            not total_sum_squares
            or squared_residual <= tolerance**2 * total_sum_squares
        ):
            return _merge_head_and_tails(layout, head_model, tails)
    raise ArithmeticError(f"least squares has not converged in {passes} passes")


def _solve_tail(
    df: DataFrame, feature: str, penalty: float, previous: ScratchTable | None
) -> DataFrame:
    """Return each id's optimal ``weight`` and its squared, scaled pre-update ``residual``."""
    weights_df = df.groupBy(column(feature).alias("id")).agg(
        (count("*") + penalty).alias("diagonal"),
        (F.sum("_label") / (count("*") + penalty)).alias("weight"),
    )
    delta = col("weight")
    if previous:
        weights_df = weights_df.join(
            previous.rows.select("id", col("weight").alias("before")), "id"
        )
        delta -= col("before")
    return weights_df.select(
        "id", "weight", (col("diagonal") * delta**2).alias("residual")
    )


def _head_sizes(sizes: Mapping[str, int], budget: int) -> dict[str, int]:
    """Allocate head ids: low-cardinality features fit in full; the others split the remainder."""
    allocations = {}
    for i, name in enumerate(sorted(sizes, key=sizes.get)):
        allocations[name] = min(sizes[name], budget // (len(sizes) - i))
        budget -= allocations[name]
    return {name: allocations[name] for name in sizes}


def _residuals(df: DataFrame, model: LinearModel) -> DataFrame:
    scored_df = model.score(df, "_fitted")
    return scored_df.withColumn("_label", col("_label") - col("_fitted")).drop(
        "_fitted"
    )


def _merge_head_and_tails(
    layout: InputLayout, head_model: LinearModel, tails: Mapping[str, ScratchTable]
) -> LinearModel:
    tables = dict(head_model.tables)
    for name, tail in tails.items():
        weights_df = tail.rows.select("id", "weight")
        tables[name] = tables[name].union(weights_df) if name in tables else weights_df
    return LinearModel(layout, head_model.intercept, head_model.slopes, tables)


def _solve_head(
    df: DataFrame, head: InputLayout, centre: Sequence[float], penalty: float
) -> LinearModel:
    """Solve the normal equations for the dense inputs and the head ids."""
    moments = _moment_matrix(df, head, centre)
    num_ids = head.wide_size
    gram, rhs = moments[:-1, :-1], moments[:-1, -1]
    gram[np.diag_indices(num_ids)] += penalty
    solution = _solve_collinear(gram, rhs)

    slopes = solution[num_ids + 1 :]
    intercept = solution[num_ids] + centre[-1] - slopes @ centre[:-1]
    tables = {}
    for name, start in head.block_starts.items():
        ids = np.arange(head.wide[name])
        weights = pa.table({"id": ids, "weight": solution[start + ids]})
        tables[name] = df.sparkSession.createDataFrame(weights)
    return LinearModel(head, float(intercept), slopes.tolist(), tables)


def _solve_collinear(gram: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve normal equations that may be singular.

    A small ridge term makes them solvable, and iterative refinement removes its bias.
    """
    ridge = _FAINT_RIDGE * np.where(np.diag(gram) > 0, np.diag(gram), 1.0)
    solution = np.zeros(len(rhs))
    for _ in range(_REFINEMENTS):
        solution += np.linalg.solve(gram + np.diag(ridge), rhs - gram @ solution)
    return solution


def _moment_matrix(
    df: DataFrame, head: InputLayout, centre: Sequence[float]
) -> np.ndarray:
    """Compute the Gram matrix of the head ids, a constant, and the centred dense inputs and label.

    Rows are pre-aggregated by their ids, so only the group sums are expanded into matrix entries.
    """
    num_ids = head.wide_size
    buckets = {
        f"bucket_{i}": when(
            column(name).between(0, head.wide[name] - 1), column(name) + start
        )
        for i, (name, start) in enumerate(head.block_starts.items())
    }
    centred = (
        column(name) - mean for name, mean in zip([*head.deep, "_label"], centre)
    )
    dense_cols = [lit(1.0), *centred]
    index_pairs = list(combinations_with_replacement(range(len(dense_cols)), 2))
    sums_df = df.groupBy(*(bucket.alias(name) for name, bucket in buckets.items())).agg(
        *(
            F.sum(dense_cols[i] * dense_cols[j]).alias(f"sum_{i}_{j}")
            for i, j in index_pairs
        )
    )

    upper = [f"{a}, {b}, sum_0_0" for a, b in combinations_with_replacement(buckets, 2)]
    upper += [
        f"{a}, {num_ids + j}L, sum_0_{j}"
        for a in buckets
        for j in range(len(dense_cols))
    ]
    upper += [f"{num_ids + i}L, {num_ids + j}L, sum_{i}_{j}" for i, j in index_pairs]
    entries = (
        sums_df.selectExpr(f"stack({len(upper)}, {', '.join(upper)}) AS (i, j, value)")
        .dropna()
        .groupBy("i", "j")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    i, j, value = (entries[name].to_numpy() for name in ("i", "j", "value"))
    matrix = np.zeros((num_ids + len(dense_cols), num_ids + len(dense_cols)))
    matrix[i, j] = matrix[j, i] = value
    return matrix
