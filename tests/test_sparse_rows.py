"""Tests for matrix cells, sparse rows, their stores and the ratings preprocessing job."""

import json
import re
from math import nan

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, when

from featureworks.operators import sparse_rows
from featureworks.operators.interactions import ColumnRoles, key_by, transpose, drop_key
from featureworks.operators.sparse_rows import (
    SPARSE_ROW_SCHEMA,
    chunk_cells,
    compact_rows,
    group_cells,
    join_chunks,
    merge_rows,
    explode_rows,
)
from featureworks.plans.preprocess_ratings import (
    BY_ITEM,
    BY_USER,
    CellTransform,
    preprocess_ratings,
)
from featureworks.plans.stores import LatestRatingStore, SparseRowStore
from featureworks.queries.interactions import items_per_user
from featureworks.sources.publish import VersionedOutput
from featureworks.sources.sparse_files import (
    publish_sparse_text,
    read_sparse_records,
    read_sparse_text,
)
from tests import plain_records
from tests.compare import assert_rows_equal, get_physical_plan
from tests.plans import recorded_plans

ROLES = ColumnRoles("user", "movie", "stars")
RATINGS_SCHEMA = "user long, movie long, stars double, time long, delivery int"


@pytest.fixture
def cells(spark):
    """Return skewed matrix cells: a third have key 0, including many exact duplicates."""
    return spark.range(600, numPartitions=4).select(
        when(col("id") % 3 == 0, 0).otherwise(col("id") % 50).alias("keys"),
        (col("id") % 7).alias("indices"),
        nullif(col("id") % 4, lit(0)).cast("double").alias("values"),
    )


def test_groups_cells_by_user_and_by_item(make):
    rows = [
        (1, 10, 4.0),
        (1, 20, 3.5),
        (2.9, 10, 5.0),
        (1, 10, nan),
        (1, 10, 2.0),
        (None, 1, 1.0),
    ]
    cells_df = ROLES.cells(
        make("user double, movie long, stars double", *rows, (nan, 1, 1.0))
    )
    by_user = [(1, [10, 10, 10, 20], [2.0, 4.0, None, 3.5]), (2, [10], [5.0])]
    assert_rows_equal(group_cells(cells_df), by_user)
    assert_rows_equal(
        group_cells(transpose(cells_df)),
        [(10, [1, 1, 1, 2], [2.0, 4.0, None, 5.0]), (20, [1], [3.5])],
    )


def test_column_roles_reject_missing_column(make):
    with pytest.raises(ValueError, match="'stars'"):
        ROLES.rename(make("user long, movie long"))


def test_key_by_preserves_original_columns(make):
    df = make("`a.b` long, c string", (1, "x"), (None, "y"))
    assert_rows_equal(key_by(df, "a.b").select("key_id"), [(1,), (None,)])
    assert_rows_equal(drop_key(key_by(df, "a.b")), df)


def test_explode_rows_restores_cells(cells, either_size):
    assert_rows_equal(explode_rows(group_cells(cells)), cells)


def test_chunks_are_full_except_last_and_reassemble_into_rows(cells, either_size):
    chunks_df = chunk_cells(cells, 7)
    size = F.size("indices")
    is_last = col("chunk_no") == col("chunks") - 1
    assert chunks_df.where(
        ~when(is_last, size.between(1, 7)).otherwise(size == 7)
    ).isEmpty()
    assert_rows_equal(join_chunks(chunks_df), group_cells(cells))


def test_merging_partial_rows_matches_grouping_all_cells(cells, either_size):
    low_df, high_df = (
        group_cells(cells.where(cond)) for cond in ("indices < 3", "indices >= 3")
    )
    assert_rows_equal(
        merge_rows(compact_rows(high_df.union(low_df))), group_cells(cells)
    )


def test_compaction_limits_chunk_size_for_hot_keys(cells, as_if_huge):
    def get_max_chunk_size(df):
        return compact_rows(df).agg(F.max(F.size("indices"))).first()[0]

    sparse_df = group_cells(cells)
    assert get_max_chunk_size(sparse_df) <= 40
    # Tripling the entries gives every task more than one chunk of data, forcing a split.
    assert (
        get_max_chunk_size(
            sparse_df.union(sparse_df).union(sparse_df).where("key_id = 0")
        )
        == 40
    )


def test_grouping_reads_three_columns_and_shuffles_once(spark, tiny_dir):
    plan = get_physical_plan(items_per_user(spark, tiny_dir))
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint,rating:double>" in plan
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(movie_id)]" in plan
    assert plan.count(") Exchange") == 1


def test_sparse_store_resumes_and_skips_merged_deliveries(spark, make, tmp_path):
    seed_df = make(SPARSE_ROW_SCHEMA, (1, [9, 8], [1.0, nan]), (2, [1, 2], [1.0]))
    ratings_df = make(
        RATINGS_SCHEMA, (1, 5, 2.0, 0, 1), (None, 5, 2.0, 0, 1), (3, 5, 3.0, 0, 2)
    )
    store = SparseRowStore(spark, str(tmp_path), ROLES)
    store.seed(seed_df)
    assert store.merge_deliveries(ratings_df.where("delivery = 1")) == [1]

    reopened_store = SparseRowStore(spark, str(tmp_path), ROLES)
    reopened_store.seed(seed_df)
    assert reopened_store.merge_deliveries(ratings_df) == [2]
    assert_rows_equal(reopened_store.read(), [(1, [5, 9], [2.0, 1.0]), (3, [5], [3.0])])
    assert_rows_equal(reopened_store.quarantine.read(), [(None, 5, 2.0, 0, 1)])
    assert_rows_equal(reopened_store.unsound_rows.read(), [(2, [1, 2], [1.0])])


def test_keeps_latest_rating_regardless_of_merge_order(spark, make, tmp_path):
    rows = [
        (1, 1, 1.0, 9, 1),
        (1, 1, 5.0, 8, 2),
        (2, 1, 5.0, None, 1),
        (2, 1, 1.0, None, 2),
    ]
    ratings_df = make(RATINGS_SCHEMA, *rows, (3, 1, nan, 9, 2))
    store = LatestRatingStore(spark, str(tmp_path), ROLES, time="time")
    assert store.merge_deliveries(ratings_df.where("delivery = 2")) == [2]
    assert store.merge_deliveries(ratings_df) == [1]
    assert_rows_equal(store.read(), [(1, 1, 1.0, 9, 1), (2, 1, 1.0, None, 2)])
    assert store.quarantine.read().count() == 1


def test_republished_text_supersedes_previous_version(spark, make, tmp_path):
    df = make(SPARSE_ROW_SCHEMA, (2**63 - 1, [2, 1], [0.1, 1e-45]), (1, [], []))
    with pytest.raises(FileNotFoundError):
        read_sparse_text(spark, str(tmp_path))
    first_version = publish_sparse_text(df.union(df), str(tmp_path))
    publish_sparse_text(df, str(tmp_path))
    assert_rows_equal(read_sparse_text(spark, str(tmp_path)), df, 0)
    assert read_sparse_text(spark, first_version.path).count() == 4


def test_key_exceeding_row_entry_limit_fails_before_grouping(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(sparse_rows, "MOST_ROW_ENTRIES", 150)
    cells_df = spark.range(300).selectExpr(
        "greatest(id, 199) keys", "id indices", "1f AS values"
    )
    with pytest.raises(ValueError, match="199 has 200 entries.*chunk_cells"):
        group_cells(cells_df)
    assert chunk_cells(cells_df, 150).count() == 102


def test_delivery_reads_use_partition_pruning(spark, make, tmp_path):
    make(RATINGS_SCHEMA, *((1, n, 1.0, n, n % 3) for n in range(9))).write.parquet(
        f"{tmp_path}/input"
    )
    store = LatestRatingStore(spark, f"{tmp_path}/store", ROLES, time="time")
    with recorded_plans(spark) as plans:
        assert store.merge_deliveries(spark.read.parquet(f"{tmp_path}/input")) == [
            0,
            1,
            2,
        ]
    assert sum("/input]" in plan for plan in plans) == 1
    assert any(
        re.search(r"PartitionFilters: .*delivery#\d+ = 2", plan) for plan in plans
    )


def test_preprocess_ratings_writes_all_outputs_and_supports_reruns(
    spark, make, tmp_path
):
    source = tmp_path / "in.csv"
    output = str(tmp_path / "out")
    source.write_text(
        "note,stars,movie,user\na,1,10,16777217\nb,5,10,2.0\nc,3,20,2\nd,x,20,2\n"
    )
    preprocess_ratings(spark, str(source), output, ROLES)
    version_dir = preprocess_ratings(
        spark, str(source), output, ROLES, scale_values=True, max_row_length=1
    )

    assert VersionedOutput(spark, output).newest().path == version_dir.path
    assert (version_dir / "lines" / "_counts.json").read_json() == {
        "accepted": 3,
        "rejected": 1,
    }
    by_item = [(10, [2], [1.0]), (10, [16777217], [0.0]), (20, [2], [0.5])]
    assert_rows_equal(
        read_sparse_text(spark, (version_dir / BY_ITEM / "text").path), by_item
    )
    assert_rows_equal(
        read_sparse_records(spark, (version_dir / BY_ITEM / "records").path), by_item
    )
    new_ratings_df = make("user long, movie long, stars double", (1, 1, 9.0))
    assert_rows_equal(
        CellTransform.load(version_dir).apply(new_ratings_df), [(1, 1, 2.0)]
    )

    by_user = min(tmp_path.glob("out/2*")) / BY_USER
    lines = [
        line
        for path in by_user.glob("text/*.txt")
        for line in path.read_text().splitlines()
    ]
    shards = (
        plain_records.read_frames(path.read_bytes())[0]
        for path in by_user.glob("*/*.tfrecords")
    )
    records = [plain_records.decode(payload) for shard in shards for payload in shard]
    assert {"keys": [2], "indices": [10, 20], "values": [5.0, 3.0]} in records
    assert sorted(map(str, map(json.loads, lines))) == sorted(map(str, records))
