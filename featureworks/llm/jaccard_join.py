"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Identical shingle sets are deduplicated, so exact duplicates add no further cost.
2. Sets are bucketed by their rarest shingles (:mod:`~featureworks.llm.shingles`). A bucket is
   keyed by its anchor, the smallest ID among the sets with such a shingle, so the many shingles
   that two near-duplicates share map to one bucket.
3. Large buckets are split into blocks, and each pair of blocks forms a tile of bounded size.
   Near-duplicates that provably form a clique (:mod:`~featureworks.llm.cliques`) are counted
   instead of compared pairwise.
4. Within a tile, R-trees of count vectors (:mod:`~featureworks.llm.count_tree`) prune candidate
   pairs. Shingles are joined in only for the sets that still have a candidate.
5. The remaining pairs are verified. A tile emits one row per linked set rather than per pair.
6. Connected components merge the results of all tiles.

Nothing is capped or sampled. Shingles and sets are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from featureworks.llm.cliques import find_clique_edges
from featureworks.llm.components import connected_components
from featureworks.llm.corpus import filter_by_keys, apply_text_udf, row_key
from featureworks.llm.shingles import index_shingles, shingle_sets
from featureworks.llm.tiles import survivors, verified
from featureworks.operators.skew import broadcast_if_small, join_lookup_salted
from featureworks.runtime.arrays import to_lists
from featureworks.runtime.parallel import get_shuffle_partitions
from featureworks.runtime.scratch import ScratchTable, temporary_table

_TILE = ("anchor", "low", "high")
_LINKS_SCHEMA = "set_id long, root long, linked long"

# Overhead added to a set's shingle count when sizing blocks, to bound the pair count of tiny sets.
_SET_WEIGHT = 256

# Up to this many blocks per bucket, processing every tile is cheaper than a pre-clustering pass.
_BLOCK_COUNT_THRESHOLD = 8

# A pre-clustering pass: takes documents and skewed-bucket entries, returns one link row per set.
_Shortcut = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``width``-word shingles are at least ``percent`` similar.

    A text with fewer words is a single shingle. A null or wordless text has an empty set and
    matches nothing, not even its own duplicates. A task holds the shingles of about ``block_bytes``
    of text, or two blocks of ``block_shingles``; neither setting affects the result.
    """

    width: int = 5
    percent: int = 80
    block_bytes: int = 4 << 20
    block_shingles: int = 1 << 18

    def __post_init__(self) -> None:
        if not (1 <= self.width < 64 and 1 <= self.percent <= 100):
            raise ValueError(
                "a shingle has 1 to 63 words, and a similarity is 1 to 100 percent"
            )

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

        ``component_id`` is the smallest ``doc_id`` in the document's connected component, or null
        if all of them are null. ``n_links`` is the number of other rows it is directly linked to.
        A huge group of duplicates takes linear time as long as they are close to one common text.
        """
        component_id = col("first.doc_id").alias("component_id")
        classified = self._classified(docs, self._cliques)
        return classified.select("doc_id", "n_shingles", component_id, "n_links")

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the document with the smallest ``doc_id`` (nulls last) per component, unchanged.

        Link counts are not needed, so any huge, well-connected group takes only linear time.
        """
        linked = self._classified(docs, self._early_components).where("n_links > 0")
        is_canonical = (col("row_key") == col("first.row_key")).alias("stays")
        key_counts = ScratchTable.of(
            linked.groupBy("row_key", is_canonical).count()
        ).rows
        unique_docs = filter_by_keys(
            docs,
            row_key(),
            _select_row_keys(key_counts, "NOT stays OR count > 1"),
            "anti",
        )
        duplicate_keys = _select_row_keys(key_counts, "stays AND count > 1")
        if duplicate_keys.isEmpty():
            return unique_docs
        deduped = filter_by_keys(
            docs, row_key(), duplicate_keys, "semi"
        ).dropDuplicates(["doc_id", "text"])
        return unique_docs.union(deduped)

    def _classified(self, docs: DataFrame, precluster: _Shortcut) -> DataFrame:
        """Return each document's index row with ``n_links`` and its component's ``first`` row."""
        members, prefixes = index_shingles(
            docs, self.width, self.percent, self.block_bytes
        )
        set_aggs = (
            F.min(name).alias(name) for name in ("row_key", "n_shingles", "counts")
        )
        sets = members.groupBy("set_id").agg(count("*").alias("copies"), *set_aggs)
        with temporary_table(
            sets.join(_assign_anchor_buckets(prefixes.rows), "set_id")
        ) as bucketed:
            prefixes.free()
            entries = bucketed.withColumn("anchor", explode("anchors")).drop("anchors")
            links = self._all_links(
                docs, entries.withColumn("circle", col("set_id")), precluster
            )

        sort_key = struct(isnull("doc_id").alias("last"), "doc_id", "row_key")
        non_empty = members.where("n_shingles > 0")
        roots = connected_components(links.select("set_id", "root")).toDF(
            "set_id", "root"
        )
        set_stats = ScratchTable.of(
            non_empty.groupBy("set_id")
            .agg(count("*").alias("copies"), F.min(sort_key).alias("first"))
            .join(
                links.groupBy("set_id").agg(F.sum("linked").alias("linked")),
                "set_id",
                "left",
            )
            .join(roots, "set_id", "left")
            .withColumn("root", coalesce("root", "set_id"))
            .withColumn("n_links", col("copies") - 1 + zeroifnull("linked"))
        ).rows
        canonical = set_stats.groupBy("root").agg(F.min("first").alias("first"))
        by_set = join_lookup_salted(
            set_stats.select("set_id", "root", "n_links"), canonical, "root"
        )
        defaults = {
            "first": coalesce("first", sort_key),
            "n_links": zeroifnull("n_links"),
        }
        return join_lookup_salted(members, by_set, "set_id").withColumns(defaults)

    def _all_links(
        self, docs: DataFrame, entries: DataFrame, precluster: _Shortcut
    ) -> DataFrame:
        """The links that ``shortcut`` finds in crowded buckets, and those of all other pairs.

        The sets that the shortcut gives one root form a circle, and never meet each other again.
        """
        block_counts = entries.groupBy("anchor").agg(
            self._blocks(lit(True)).alias("blocks")
        )
        skewed = broadcast_if_small(
            block_counts.where(col("blocks") > _BLOCK_COUNT_THRESHOLD)
        )
        if skewed.isEmpty():
            return self._links(
                docs, self._tiles(entries.withColumn("settled", lit(False)))
            )
        cluster_links = precluster(docs, entries.join(skewed, "anchor"))

        with_roots = entries.join(
            cluster_links.select("set_id", "root"), "set_id", "left"
        )
        sizes = (
            with_roots.join(skewed, "anchor").groupBy("anchor", "root").count().dropna()
        )
        largest = sizes.groupBy("anchor").agg(
            F.max(struct("count", "root")).alias("largest")
        )
        in_largest_cluster = (
            col("circle").eqNullSafe(col("largest.root")).alias("settled")
        )
        flagged = (
            with_roots.withColumn("circle", coalesce("root", "set_id"))
            .join(broadcast_if_small(largest), "anchor", "left")
            .select(*entries.columns, in_largest_cluster)
        )
        return cluster_links.union(self._links(docs, self._tiles(flagged)))

    def _cliques(self, docs: DataFrame, skewed: DataFrame) -> DataFrame:
        """Pre-cluster sets into cliques, searching each set's largest bucket."""
        group = max_by("anchor", struct("blocks", "anchor")).alias("group")
        with (
            temporary_table(
                skewed.groupBy("set_id", "row_key", "copies").agg(group)
            ) as grouped,
            temporary_table(
                grouped.join(self._shingles(docs, grouped), "row_key")
            ) as sets,
        ):
            return find_clique_edges(sets, self.percent)

    def _early_components(self, docs: DataFrame, skewed: DataFrame) -> DataFrame:
        """Pre-cluster sets into connected components. ``linked`` is a flag here, not a count.

        Each bucket is hash-partitioned into blocks with two different salts, and sets are only
        compared within a block. This connects most of a group of duplicates.
        """
        block_id = 2 * pmod(xxhash64("set_id", "way"), "blocks") + col("way")
        salted = skewed.withColumn("way", explode(lit([0, 1])))
        links = self._links(
            docs, salted.withColumns({"low": block_id, "high": block_id})
        )
        roots = connected_components(links.select("set_id", "root")).toDF(
            "set_id", "root"
        )
        return roots.union(roots.select("root", "root").distinct()).withColumn(
            "linked", lit(1)
        )

    def _blocks(self, condition: Column) -> Column:
        """Build an aggregate for the number of blocks needed by entries matching ``condition``."""
        weight = F.sum(when(condition, col("n_shingles") + _SET_WEIGHT))
        return least(ceil(weight / self.block_shingles), count_if(condition))

    def _tiles(self, entries: DataFrame) -> DataFrame:
        """Explode each entry into one row per tile. Two ``settled`` entries are never paired."""
        is_settled = col("settled")
        block_counts = entries.groupBy("anchor").agg(
            self._blocks(~is_settled).alias("open"),
            self._blocks(is_settled).alias("closed"),
        )
        split_buckets = broadcast_if_small(
            block_counts.where("open != 1 OR closed != 0")
        )
        block_id = when(is_settled, col("open") + pmod("set_id", "closed"))
        block_id = block_id.otherwise(pmod("set_id", "open"))
        num_tiles = col("open") + when(is_settled, 0).otherwise(col("closed"))
        return (
            entries.join(split_buckets, "anchor", "left")
            .fillna({"open": 1, "closed": 0})
            .where("open > 0")
            .withColumn("other", explode(sequence(lit(0), num_tiles - 1)))
            .withColumns(
                {"low": least(block_id, "other"), "high": greatest(block_id, "other")}
            )
            .withColumn("in_low", block_id == col("low"))
            .drop("settled", "open", "closed", "other")
        )

    def _links(self, docs: DataFrame, tiles: DataFrame) -> DataFrame:
        """Return a connected ``root`` and a ``linked`` row count per tile and linked ``set_id``."""
        percent = self.percent
        num_partitions = get_shuffle_partitions(docs.sparkSession)

        def map_tiles(
            df: DataFrame, func: Callable, schema: StructType | str
        ) -> DataFrame:
            # Tiles are compute-heavy for their byte size, so partitions must not be coalesced.
            by_tile = df.repartition(num_partitions, *_TILE).groupBy(*_TILE)
            return by_tile.applyInArrow(lambda tile: func(tile, percent), schema)

        with temporary_table(map_tiles(tiles, survivors, tiles.schema)) as candidates:
            sets = self._shingles(docs, candidates)
            buckets = candidates.groupBy("row_key").agg(
                collect_set("anchor").alias("earlier")
            )
            earlier = F.filter("earlier", lambda anchor: anchor < col("anchor"))
            enriched = candidates.join(buckets, "row_key").join(sets, "row_key")
            links = map_tiles(
                enriched.withColumn("earlier", earlier), verified, _LINKS_SCHEMA
            )
            return ScratchTable.of(links).rows

    def _shingles(self, docs: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Compute ``shingles`` for each ``row_key`` in the materialized table ``keys_df``."""
        matched = filter_by_keys(docs, row_key(), keys_df.select("row_key"), "semi")
        shingles = apply_text_udf(partial(_shingle_lists, self.width), "array<long>")
        return matched.select(row_key(), shingles.alias("shingles")).dropDuplicates(
            ["row_key"]
        )


def _shingle_lists(width: int, texts: pa.Array) -> pa.ListArray:
    hashes, sizes = shingle_sets(texts, width)
    return to_lists(hashes.view(np.int64), sizes)


def _select_row_keys(df: DataFrame, condition: str) -> DataFrame:
    return df.where(condition).select("row_key")


def _assign_anchor_buckets(prefixes: DataFrame) -> DataFrame:
    """Assign buckets to each set that shares a prefix cell, at most one bucket per cell."""
    shared_cells = (
        prefixes.groupBy("cell")
        .agg(F.min("set_id").alias("anchor"), F.max("set_id").alias("other"))
        .where("anchor != other")
        .drop("other")
    )
    anchored = join_lookup_salted(prefixes, shared_cells, "cell").where(
        isnotnull("anchor")
    )
    return anchored.groupBy("set_id").agg(collect_set("anchor").alias("anchors"))
