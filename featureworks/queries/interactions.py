"""Jobs that convert ratings and purchases to matrix cells, sparse rows, files and stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType

from featureworks.operators.interactions import (
    ColumnRoles,
    key_by,
    scale_values,
    transpose,
)
from featureworks.operators.sparse_rows import (
    chunk_cells,
    drop_missing_entries,
    group_cells,
    is_valid_sparse_row,
    merge_rows,
    explode_rows,
)
from featureworks.plans.preprocess_ratings import ORIENTATIONS, preprocess_ratings
from featureworks.plans.stores import LatestRatingStore, SparseRowStore
from featureworks.queries import shared_sql as sql
from featureworks.queries.tables import RATING_ROLES, rating_lists, restored, table
from featureworks.runtime.scratch import materialize, new_scratch_path
from featureworks.sources.sparse_files import (
    RECORDS,
    publish_sparse_text,
    read_sparse_records,
    read_sparse_text,
    write_sparse_records,
)

CHUNK_LENGTH = 1000


def ratings_by_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating event as a full record keyed by movie ID."""
    return key_by(table(spark, data_dir, "ratings"), "movie_id")


KEYED_RATINGS_SQL = "SELECT movie_id AS key_id, ratings AS record FROM ratings"


def rename_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename event columns to the recommender's three role names, without casting or filtering."""
    return ColumnRoles("user_id", "event_type", "value").rename(
        table(spark, data_dir, "events")
    )


EVENT_ROLES_SQL = (
    'SELECT user_id AS keys, event_type AS indices, value AS "values" FROM events'
)


def interaction_triples_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert ratings to cells scaled to [0, 1], quarantining rows that are missing either ID."""
    ratings_df = table(spark, data_dir, "ratings")
    ratings_df.where(~RATING_ROLES.has_ids()).write.parquet(
        new_scratch_path(spark, "quarantine")
    )
    return scale_values(RATING_ROLES.cells(ratings_df))


SCALED_CELLS_SQL = f"""
WITH kept AS (SELECT * FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL)
SELECT user_id AS keys, movie_id AS indices, {sql.finite("rating")} AS "values",
       {sql.unit_range("rating", "s")} AS values_0_1
FROM kept, {sql.statistics_of("kept", ["rating"])} s"""


def items_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one sparse row of movie IDs and ratings per user."""
    return group_cells(RATING_ROLES.cells(table(spark, data_dir, "ratings")))


ITEMS_PER_USER_SQL = sql.sparse_rows("SELECT user_id, movie_id, rating FROM ratings")


def users_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one sparse row of user IDs and ratings per movie."""
    return group_cells(transpose(RATING_ROLES.cells(table(spark, data_dir, "ratings"))))


USERS_PER_ITEM_SQL = sql.sparse_rows("SELECT movie_id, user_id, rating FROM ratings")


def sparse_rows_chunked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each movie's finite ratings into chunks of up to 1,000 entries to bound record size."""
    cells_df = RATING_ROLES.rated_cells(table(spark, data_dir, "ratings"))
    return chunk_cells(transpose(cells_df), CHUNK_LENGTH)


MOVIE_CHUNKS_SQL = f"""
WITH whole AS (
    SELECT *, ceil(len(indices) / {CHUNK_LENGTH})::BIGINT AS chunks
    FROM ({sql.sparse_rows(f"SELECT movie_id, user_id, rating FROM {sql.VALID_RATINGS}")})
), pieces AS (SELECT *, unnest(range(chunks)) AS chunk_no FROM whole)
SELECT key_id, chunk_no, chunks,
       indices[chunk_no * {CHUNK_LENGTH} + 1 : (chunk_no + 1) * {CHUNK_LENGTH}] AS indices,
       "values"[chunk_no * {CHUNK_LENGTH} + 1 : (chunk_no + 1) * {CHUNK_LENGTH}] AS "values"
FROM pieces"""


def parts_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one sparse row of purchased parts and quantities per customer."""
    line_items_df, orders_df = (
        table(spark, data_dir, name) for name in ("lineitem", "orders")
    )
    purchases_df = line_items_df.join(orders_df, col("l_orderkey") == col("o_orderkey"))
    # group_cells scans for hot keys first; materialize the projected cells to avoid joining twice.
    return group_cells(
        materialize(
            ColumnRoles("o_custkey", "l_partkey", "l_quantity").cells(purchases_df)
        )
    )


PARTS_PER_CUSTOMER_SQL = sql.sparse_rows(
    "SELECT o_custkey, l_partkey, l_quantity FROM lineitem JOIN orders ON l_orderkey = o_orderkey"
)


def sparse_rows_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the stored sparse rows into one row per user, quarantining invalid rows."""
    sparse_rows_df = rating_lists(spark, data_dir)
    sparse_rows_df.where(~is_valid_sparse_row()).write.parquet(
        new_scratch_path(spark, "quarantine")
    )
    return merge_rows(sparse_rows_df.where(is_valid_sparse_row()))


MERGED_LISTS_SQL = f"""
SELECT key_id, coalesce(indices, []) AS indices, coalesce("values", []) AS "values"
FROM (SELECT DISTINCT user_id AS key_id FROM {sql.VALID_LISTS})
LEFT JOIN ({sql.sparse_rows(sql.LIST_ENTRIES)}) USING (key_id)"""


def sparse_rows_transpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transpose the stored per-user sparse rows into per-movie rows."""
    return group_cells(
        transpose(
            explode_rows(rating_lists(spark, data_dir).where(is_valid_sparse_row()))
        )
    )


TRANSPOSED_LISTS_SQL = sql.sparse_rows(
    f"SELECT movie_id, user_id, rating FROM {sql.LIST_ENTRIES}"
)


def sparse_rows_text_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid sparse rows as text shards and read them back."""
    valid_df = rating_lists(spark, data_dir).where(is_valid_sparse_row())
    output_path = new_scratch_path(spark, "sparse-text")
    publish_sparse_text(valid_df, output_path)
    return read_sparse_text(spark, output_path)


VALID_SPARSE_ROWS_SQL = f"""
SELECT user_id AS key_id, indices, [{sql.finite("v")} FOR v IN vals] AS "values"
FROM {sql.VALID_LISTS}"""


def sparse_rows_tfrecord_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid rows' finite entries as TFRecords and read them back with their payload size."""
    output_path = new_scratch_path(spark, "sparse-records")
    valid_df = rating_lists(spark, data_dir).where(is_valid_sparse_row())
    write_sparse_records(drop_missing_entries(valid_df), output_path)
    records_df = read_sparse_records(spark, output_path, origin=True)
    return records_df.select("key_id", "indices", "values", "payload_bytes")


def _varint_bytes_sql(value_sql: str) -> str:
    return f"ceil(len(bin(({value_sql})::BIGINT)) / 7)"


def _field_bytes_sql(payload_size_sql: str) -> str:
    return f"(1 + {_varint_bytes_sql(payload_size_sql)} + {payload_size_sql})"


def _feature_bytes_sql(name: str) -> str:
    feature_size_sql = _field_bytes_sql(
        _field_bytes_sql(_field_bytes_sql(f"{name}_bytes"))
    )
    return _field_bytes_sql(f"{2 + len(name)} + {feature_size_sql}")


_FEATURES_BYTES_SQL = " + ".join(map(_feature_bytes_sql, ("keys", "indices", "values")))

SIZED_RECORDS_SQL = f"""
WITH present AS (
    SELECT user_id, [e FOR e IN list_zip(indices, vals) IF isfinite(e[2])] AS entries
    FROM {sql.VALID_LISTS}
), sized AS (
    SELECT *, {_varint_bytes_sql("user_id")} AS keys_bytes, 4 * len(entries) AS values_bytes,
           list_sum([{_varint_bytes_sql("e[1]")} FOR e IN entries]) AS indices_bytes
    FROM present WHERE len(entries) > 0
)
SELECT user_id AS key_id, [e[1] FOR e IN entries] AS indices, [e[2] FOR e IN entries] AS "values",
       {_field_bytes_sql(_FEATURES_BYTES_SQL)}::BIGINT AS payload_bytes
FROM sized"""


def preprocess_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the ratings files to sparse row shards in both orientations and read them back."""
    published_dir = preprocess_ratings(
        spark,
        restored(spark, data_dir, "rating_lines").paths(),
        new_scratch_path(spark, "processed"),
        other_types={"timestamp": LongType()},
    )
    orientation_dfs = (
        read_sparse_records(spark, (published_dir / name / RECORDS).path).select(
            lit(name).alias("orientation"), "*"
        )
        for name in ORIENTATIONS
    )
    return reduce(DataFrame.union, orientation_dfs)


BOTH_ORIENTATIONS_SQL = f"""
WITH accepted AS MATERIALIZED (SELECT * FROM {sql.RATING_LINES} WHERE reason IS NULL)
SELECT 'indices_for_keys' AS orientation, *
FROM ({sql.sparse_rows("SELECT user_id, movie_id, rating FROM accepted")})
UNION ALL
SELECT 'keys_for_indices', *
FROM ({sql.sparse_rows("SELECT movie_id, user_id, rating FROM accepted")})"""


def sparse_store_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a store with the existing sparse rows, merge in each delivery and return its rows."""
    store = SparseRowStore(spark, new_scratch_path(spark, "sparse-store"), RATING_ROLES)
    store.seed(rating_lists(spark, data_dir))
    store.merge_deliveries(table(spark, data_dir, "ratings"))
    return store.read()


ALL_ENTRIES_PER_USER_SQL = sql.sparse_rows(
    f"""SELECT user_id, movie_id, rating FROM {sql.VALID_RATINGS}
    UNION ALL SELECT * FROM {sql.LIST_ENTRIES} WHERE isfinite(rating)"""
)


def latest_ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each delivery into a store and return the latest rating per user-movie pair."""
    store = LatestRatingStore(
        spark, new_scratch_path(spark, "latest"), RATING_ROLES, time="rated_at"
    )
    store.merge_deliveries(table(spark, data_dir, "ratings"))
    return store.read().toDF("user_id", "movie_id", "rating", "rated_at", "delivery")


LATEST_RATINGS_SQL = f"""
SELECT * FROM {sql.VALID_RATINGS}
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, delivery DESC, rating DESC
) = 1"""
