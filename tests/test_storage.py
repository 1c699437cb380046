"""Tests for versioned outputs, merge tables and scratch storage."""

from types import SimpleNamespace

import pytest

from featureworks.runtime.files import Location
from featureworks.runtime.scratch import new_scratch_path, temporary_table
from featureworks.sources import merge_table
from featureworks.sources.merge_table import MergeTable, keep_max_by, sum_by
from featureworks.sources.publish import VersionedOutput, staged
from tests.compare import assert_rows_equal
from tests.faults import inject_task_failures


def test_files_are_never_overwritten(spark, tmp_path):
    file = Location(spark, str(tmp_path / "note.json"))
    file.write_json({"a": 1})
    with pytest.raises(FileExistsError):
        file.write_json({"a": 2})
    with pytest.raises(FileExistsError), staged(file):
        pass
    assert file.read_json() == {"a": 1}
    assert not hasattr(file, "remove")


def test_versions_sort_in_publish_order(spark, tmp_path):
    versions = VersionedOutput(spark, str(tmp_path), "out-", ".csv")
    names = [
        versions.publish(lambda _: None, after="29990101_000000").name for _ in range(3)
    ]
    assert names == [f"out-29990101_000000-000{number}.csv" for number in (1, 2, 3)]
    assert versions.newest().name == names[-1]


def test_incomplete_versions_are_ignored(spark, tmp_path):
    def write_and_interrupt(staging_dir):
        (staging_dir / "part").write_bytes(b"half")
        raise KeyboardInterrupt

    versions = VersionedOutput(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        versions.newest()
    complete_version = versions.publish(lambda _: None)
    with pytest.raises(KeyboardInterrupt):
        versions.publish(write_and_interrupt)
    assert [path.name for path in tmp_path.iterdir()] == [complete_version.name]
    (tmp_path / "29990101_000000").mkdir()
    assert versions.stamps() == [complete_version.name]


def test_merge_is_idempotent_and_accepts_out_of_order_batches(spark, make, tmp_path):
    def open_table():
        return MergeTable(spark, str(tmp_path), "key long, n long", sum_by("key"))

    assert_rows_equal(open_table().read(), [])
    batch_ids = [3, 1, 3, 5, 2, 1, 4]
    merged = [
        open_table().merge(b, make("key long, n long", (0, 1), (b, b)))
        for b in batch_ids
    ]
    assert merged == [True, True, False, True, True, False, True]
    assert_rows_equal(
        open_table().read(), [(0, 5), (1, 1), (2, 2), (3, 3), (4, 4), (5, 5)]
    )
    assert_rows_equal(open_table().read(lambda df: df.where("key = 0")), [(0, 5)])
    assert open_table().scan().rows.where("key = 0").count() == 1
    assert open_table().holds(4) and not open_table().holds(6)


def test_small_batches_do_not_rewrite_large_table(spark, make, tmp_path):
    table = MergeTable(spark, str(tmp_path), combine=sum_by("key"))
    table.merge(0, spark.range(50_000).selectExpr("id AS key", "1L AS n"))
    base_files = set(table.scan().rows.inputFiles())
    for batch_id in range(1, 6):
        table.merge(batch_id, make("key long, n long", (7, 1)))
    assert base_files < set(table.scan().rows.inputFiles())
    assert_rows_equal(table.read().where("n > 1"), [(7, 6)])


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(spark, make, tmp_path):
    table = MergeTable(spark, str(tmp_path), combine=keep_max_by("key"))
    schema = "key long, time long, value string"
    table.merge(1, make(schema, (1, 5, "old"), (2, 5, "old")))
    updates_df = make(schema, (1, 6, "new"), (2, None, "late"), (3, 1, "new"))
    with pytest.raises(Exception, match="executor lost"):
        table.merge(2, inject_task_failures(updates_df, attempts=9))
    snapshot_df = table.read()
    assert table.merge(2, inject_task_failures(updates_df, attempts=1))
    assert_rows_equal(snapshot_df, [(1, 5, "old"), (2, 5, "old")])
    assert_rows_equal(table.read(), [(1, 6, "new"), (2, 5, "old"), (3, 1, "new")])


def test_cleanup_removes_only_superseded_dirs_from_current_run(
    spark, make, tmp_path, monkeypatch
):
    monkeypatch.setattr(merge_table, "GRACE_MERGES", 0)
    MergeTable(spark, str(tmp_path)).merge(0, make("n long", [0]))
    table = MergeTable(spark, str(tmp_path))
    for batch_id in (1, 2, 3):
        table.merge(batch_id, make("n long", [batch_id]))
    remaining_dirs = sorted(path.name[:7] for path in tmp_path.glob("data/*"))
    assert remaining_dirs == ["merge-1", "merge-3", "merge-4"]
    assert_rows_equal(table.read(), zip(range(4)))


def test_scratch_uses_checkpoint_dir_and_is_cleaned_up(spark, make):
    root_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert new_scratch_path(spark, "test").startswith(Location(spark, root_dir).uri)
    with temporary_table(make("n long", [1])) as temp_df:
        [file] = temp_df.inputFiles()
        assert Location(spark, file).exists()
    assert not Location(spark, file).exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", applicationId="other", getCheckpointDir=lambda: None
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "test")
