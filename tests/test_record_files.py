"""Tests for the TFRecord source and sink, and for loading CSV and TFRecord datasets.

The corrupt shards are synthetic test data.
"""

import numpy as np
import pytest
from pyspark.sql.functions import current_date, explode, spark_partition_id
from pyspark.sql.types import StructType

from featureworks.queries import files
from featureworks.queries.shared_sql import EXAMPLE_COLUMNS, TEXT_FEATURES
from featureworks.runtime.limits import RECORD_SPLIT_BYTES
from featureworks.sources.datasets import DatasetLoader
from featureworks.sources.tfrecord import audit_shards, read_records, write_records
from tests import plain_records as plain
from tests.compare import assert_rows_equal, collect_sorted_rows, run_sql
from tests.faults import inject_task_failures


def load_archived_shards(data_dir):
    return collect_sorted_rows(run_sql("FROM example_shards", data_dir))


def reference_records(data_dir):
    for name, content in load_archived_shards(data_dir):
        for index, payload in enumerate(plain.read_frames(content)[0]):
            features = plain.decode(payload)
            yield name, index, *(
                features.get(column, [None])[0] for column in EXAMPLE_COLUMNS
            )


@pytest.fixture(params=["tiny_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    if request.param == "odd_dir":
        request.getfixturevalue("as_if_huge")
    return request.getfixturevalue(request.param)


def test_scan_returns_readable_records(spark, data_dir):
    assert_rows_equal(
        files.tfrecord_scan(spark, data_dir), reference_records(data_dir), tolerance=0
    )


def test_audit_reports_first_error_per_shard(spark, data_dir):
    expected = []
    for name, content in load_archived_shards(data_dir):
        payloads, status = plain.read_frames(content)
        valid_bytes = sum(len(payload) + 16 for payload in payloads)
        expected.append(
            (name, status, len(payloads), valid_bytes, len(content) - valid_bytes)
        )
    assert_rows_equal(files.tfrecord_shard_audit(spark, data_dir), expected)


def test_loader_supports_all_formats_and_modes(spark, data_dir):
    rows_by_format = {
        "csv": collect_sorted_rows(run_sql(files.FILLED_EXAMPLE_LINES_SQL, data_dir)),
        "tfrecords": [
            (name, *values) for name, _, *values in reference_records(data_dir)
        ],
    }
    expected = []
    for input_format, rows in rows_by_format.items():
        for name, key, *values in rows:
            label, *features = (
                (
                    value or ""
                    if column in TEXT_FEATURES
                    else float(np.float32(value or 0))
                )
                for column, value in zip(EXAMPLE_COLUMNS[1:], values)
            )
            is_train = name.startswith("train")
            modes = {"train": label} if is_train else {"eval": label, "predict": None}
            expected += [
                (input_format, mode, key, *features, y) for mode, y in modes.items()
            ]
    assert_rows_equal(files.dataset_load(spark, data_dir), expected, tolerance=0)


def test_batches_include_each_training_record_once_per_epoch(spark, data_dir):
    train_ids = [
        key
        for name, _, key, *_ in reference_records(data_dir)
        if name.startswith("train")
    ]
    actual_df = files.training_batches(spark, data_dir).select("epoch", explode("id"))
    assert_rows_equal(
        actual_df, [(epoch, key) for epoch in range(10) for key in train_ids]
    )


def test_label_is_optional_in_predict_mode(spark, tmp_path):
    (tmp_path / "new.csv").write_text("id,x\n1,\n")
    (tmp_path / "new.tfrecords").write_bytes(plain.framed(plain.encode({"id": 1})))
    loader = DatasetLoader(StructType.fromDDL("id long, y double, x double"), "y")
    for input_format in ("csv", "tfrecords"):
        loaded_df = loader.load(
            spark, f"{tmp_path}/*.{input_format}", input_format, "predict"
        )
        assert_rows_equal(loaded_df, [({"id": 1, "x": 0.0},)])
    with pytest.raises(ValueError, match="format"):
        loader.load(spark, str(tmp_path), "xml", "train")
    with pytest.raises(ValueError, match="mode"):
        loader.load(spark, f"{tmp_path}/*.csv", "csv", "serve")


def test_written_shards_are_bounded_and_readable_by_reference_decoder(spark, tmp_path):
    df = spark.range(25_000, numPartitions=1).withMetadata("id", {"max_value": 9})
    write_records(df, str(tmp_path / "out"), shard_bytes=1000)
    shards = sorted(tmp_path.glob("out/*.tfrecords"))
    assert len(shards) == 3
    payloads, status = plain.read_frames(shards[-1].read_bytes())
    assert status == "ok"
    assert [plain.decode(p) for p in payloads] == [
        {"id": [i]} for i in range(20_000, 25_000)
    ]
    actual_df = read_records(spark, str(tmp_path / "out"), strict=True)
    assert actual_df.schema["id"].metadata == {"max_value": 9}
    assert actual_df.count() == actual_df.distinct().count() == 25_000


def test_retried_write_does_not_duplicate_records(spark, tmp_path):
    df = spark.range(90_000, numPartitions=3)
    write_records(
        inject_task_failures(df, attempts=1), str(tmp_path / "out"), shard_bytes=1000
    )
    actual_df = read_records(spark, str(tmp_path / "out"), strict=True)
    assert actual_df.count() == actual_df.distinct().count() == 90_000
    assert not list(tmp_path.glob("out/_attempt*"))


def test_failed_write_leaves_no_output(spark, tmp_path):
    with pytest.raises(Exception, match="executor lost"):
        write_records(
            inject_task_failures(spark.range(9, numPartitions=1), attempts=9),
            str(tmp_path / "out"),
        )
    assert not list(tmp_path.iterdir())


def test_write_rejects_unsupported_column_types(spark, tmp_path):
    with pytest.raises(TypeError, match="date"):
        write_records(spark.range(1).select(current_date()), str(tmp_path / "out"))


def test_strict_mode_fails_on_corrupt_shard(spark, tmp_path):
    (tmp_path / "a.tfrecords").write_bytes(
        plain.framed(plain.encode({"id": 1})) + b"junk"
    )
    schema = StructType.fromDDL("id long")
    assert_rows_equal(read_records(spark, str(tmp_path), schema), [(1,)])
    with pytest.raises(Exception, match="a.tfrecords is damaged.*truncated"):
        read_records(spark, str(tmp_path), schema, strict=True).collect()


def test_split_reads_match_whole_file_reads(spark, tmp_path, set_limit):
    def encode_record(record_id, padding=b""):
        return plain.framed(
            plain.encode({"id": record_id}) + plain.encode_length_delimited(9, padding)
        )

    valid_frames = b"".join(map(encode_record, range(40)))
    # Synthetic corruption, plus a payload of valid frames to mislead record boundary detection.
    contents = {
        "sound": valid_frames,
        "flipped": valid_frames[:600] + b"\xff" + valid_frames[601:],
        "cut": valid_frames[:-5],
        "nested": valid_frames + encode_record(40, padding=valid_frames) + valid_frames,
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    schema = StructType.fromDDL("id long")
    unsplit_rows = collect_sorted_rows(
        read_records(spark, str(tmp_path), schema, origin=True)
    )
    audit_rows = collect_sorted_rows(audit_shards(spark, str(tmp_path)))
    assert [row[:3] for row in audit_rows] == [
        (name, plain.read_frames(content)[1], len(plain.read_frames(content)[0]))
        for name, content in sorted(contents.items())
    ]

    set_limit(RECORD_SPLIT_BYTES, 310)
    split_df = read_records(spark, str(tmp_path), schema, origin=True)
    assert_rows_equal(split_df, unsplit_rows)
    assert (
        split_df.where("file_name = 'sound'")
        .select(spark_partition_id())
        .distinct()
        .count()
        > 1
    )
    assert_rows_equal(audit_shards(spark, str(tmp_path)), audit_rows)
