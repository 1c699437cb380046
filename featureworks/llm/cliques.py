"""Find cliques of similar shingle sets without pairwise comparisons.

A group's centre consists of the shingles found in a majority of its sets. If two sets are missing
m and m' of the centre's c shingles and have e and e' extra ones, their intersection is at least
c - m - m' and their union at most c + e + e'. All sets within half the allowed difference of the
centre therefore form a clique, and their edges can be counted with a sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    size,
)

from featureworks.llm.corpus import NARROW_ROW_BYTES
from featureworks.operators.skew import broadcast_if_small, join_lookup
from featureworks.runtime.scratch import ScratchTable, temporary_table


def find_clique_edges(sets_df: DataFrame, threshold_pct: int) -> DataFrame:
    """Return the sets near their group's centre, with pairwise similarity >= ``threshold_pct``.

    ``sets_df`` is a materialized table of ``set_id``, ``group``, ``copies`` and ``shingles``. The
    result has ``set_id``, ``root`` (the minimum set id in the clique) and ``linked`` (the total
    ``copies`` of the other sets in the clique).
    """
    with temporary_table(_compute_group_centres(sets_df)) as centres_df:
        size_bytes = centres_df.agg(
            F.sum(8 * size("centre").cast("long") + NARROW_ROW_BYTES)
        ).first()[0]
        joined_df = join_lookup(sets_df, centres_df, "group", size_bytes or 0)
        num_shared = size(array_intersect("shingles", "centre")).cast("long")
        num_missing = size("centre") - num_shared
        num_extra = size("shingles") - num_shared
        max_diff = (100 - threshold_pct) * size("centre").cast("long")
        near_centre_df = joined_df.where(
            2 * (100 * num_missing + threshold_pct * num_extra) <= max_diff
        )
        with temporary_table(
            near_centre_df.select("set_id", "group", "copies")
        ) as members_df:
            totals_df = members_df.groupBy("group").agg(
                F.min("set_id").alias("root"), F.sum("copies").alias("total")
            )
            linked_count = (col("total") - col("copies")).alias("linked")
            edges = members_df.join(broadcast_if_small(totals_df), "group")
            return ScratchTable.of(edges.select("set_id", "root", linked_count)).rows


def _compute_group_centres(sets_df: DataFrame) -> DataFrame:
    """Compute each group's ``centre``, whose size is less than twice the group's mean set size."""
    group_sizes_df = broadcast_if_small(
        sets_df.groupBy("group").agg(count("*").alias("sets"))
    )
    grouped_shingles = sets_df.select(
        "group", explode("shingles").alias("shingle")
    ).groupBy("group", "shingle")
    majority_df = (
        grouped_shingles.count()
        .join(group_sizes_df, "group")
        .where(2 * col("count") > col("sets"))
    )
    return majority_df.groupBy("group").agg(collect_list("shingle").alias("centre"))
