"""Ranking quality and item exposure metrics for recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    sequence,
    size,
    try_divide,
)

from featureworks.operators.factors import FactorTable
from featureworks.operators.top_k import DEFAULT_TOP_K, top_k
from featureworks.runtime.scratch import materialize


def compute_hit_rates(
    users: FactorTable,
    items: FactorTable,
    known_cells: DataFrame,
    held_out_cells: DataFrame,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Compute hit rate, precision and recall at every cutoff from 1 to ``k``.

    ``known_cells`` and ``held_out_cells`` must be deduplicated and disjoint. Only users with a
    factor vector and a held-out cell are evaluated, with known items excluded from their rankings.
    """
    relevant_counts = held_out_cells.groupBy("keys").agg(count("*").alias("wanted"))
    eval_users = materialize(users.named("keys").join(relevant_counts, "keys"))
    queries = FactorTable(eval_users, "keys")
    hits = (
        top_k(queries, items, k, excluded=known_cells)
        .join(held_out_cells, ["keys", "indices"], "left_semi")
        .groupBy("keys")
        .agg(collect_list("rank").alias("ranks"))
        .join(eval_users.select("keys", "wanted"), "keys")
        .withColumn("k", explode(sequence(array_min("ranks"), lit(k))))
        .withColumn("hits", size(F.filter("ranks", lambda rank: rank <= col("k"))))
    )
    totals = hits.groupBy("k").agg(
        F.sum("hits").alias("hits"),
        count("*").alias("users_hit"),
        F.sum(col("hits") / col("wanted")).alias("recalled"),
    )
    cutoffs = known_cells.sparkSession.range(1, k + 1, 1, 1).select(
        col("id").cast("int").alias("k")
    )
    num_users = lit(queries.rows).cast("long")
    return (
        cutoffs.join(totals, "k", "left")
        .fillna(0)
        .select(
            "k",
            num_users.alias("users"),
            "hits",
            try_divide("users_hit", num_users).alias("hit_rate"),
            try_divide("hits", num_users * col("k")).alias("precision_at_k"),
            try_divide("recalled", num_users).alias("recall_at_k"),
        )
    )


def compute_item_exposure(
    recommendations: DataFrame, items: FactorTable, cells: DataFrame
) -> DataFrame:
    """Count how often each item is recommended and ranked first, and how many users rated it."""
    exposure_counts = recommendations.groupBy("indices").agg(
        count("*").alias("times_listed"),
        count_if(col("rank") == 1).alias("times_first"),
    )
    rater_counts = cells.groupBy("indices").agg(count_distinct("keys").alias("raters"))
    item_ids = items.named("indices").select("indices")
    return (
        item_ids.join(exposure_counts, "indices", "left")
        .join(rater_counts, "indices", "left")
        .fillna(0)
    )
