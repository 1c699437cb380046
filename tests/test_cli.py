"""End-to-end CLI tests, from raw input files to prediction output."""

import math
from pathlib import Path

import pytest

from featureworks import cli
from featureworks.plans.predict import read_predictions
from featureworks.runtime.files import Location
from featureworks.sources.sparse_files import read_sparse_records
from featureworks.sources.tfrecord import write_records
from tests.plans import recorded_plans


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command with a shared project options file."""
    options_file = tmp_path / "project.options"
    options_file.write_text(
        f"--workspace {tmp_path}/workspace  # shared by all commands\n"
        "--label price --key id --delimiter ';'\n"
        "--first-layer 8 --num-layers 1 --epochs 2 --sweeps 3 --trials 2 --top-items 3\n"
    )
    return lambda *args: cli.run(spark, [*map(str, args), f"@{options_file}"])


def test_regressor_from_csv_to_predictions(spark, run, tmp_path):
    lines = [f"{i};{i % 3 + math.sin(i)};kind{i % 3};{math.sin(i)}" for i in range(300)]
    source = tmp_path / "raw.csv"
    source.write_text("\n".join(["id;price;kind;size", *lines, "300;1;kind0;NA"]))

    processed_dir = Path(run("preprocess", "--input", source, "--missing", "NA"))
    assert spark.read.parquet(str(processed_dir / "examples")).count() == 301
    trials_dir = run("tune", "--first-layer-range", 4, 9, "--num-layers-range", 1, 2)
    assert (
        spark.read.parquet(trials_dir).where("first_layer BETWEEN 4 AND 9").count() == 2
    )
    export_dir = run("train")
    assert run("train") == export_dir

    output_dir = Location(spark, run("predict"))
    assert (output_dir / "_report.json").read_json()["export_name"] == Path(
        export_dir
    ).name
    held_out_df = spark.read.parquet(str(processed_dir / "examples" / "split=eval"))
    assert (
        read_predictions(output_dir).join(held_out_df, "id").count()
        == held_out_df.count()
        > 0
    )


def test_mostly_numeric_column_is_inferred_as_string_without_dropping_rows(
    spark, run, tmp_path
):
    lines = [
        f"{i};1;{'SW1A' if i % 25 == 0 else 10_000 + i % 3};{i % 4}"
        for i in range(1000)
    ]
    source = tmp_path / "raw.csv"
    source.write_text("\n".join(["id;price;postcode;floor", *lines]))
    processed_dir = run("preprocess", "--input", source, "--categorical", "floor", 3)
    examples_df = spark.read.parquet(f"{processed_dir}/examples")
    assert examples_df.count() == examples_df.where("floor = id % 4").count() == 1000
    assert examples_df.where("postcode = 3").count() == 40


def test_training_from_tfrecords_reports_corrupt_shards(spark, run, tmp_path):
    shards_dir = tmp_path / "shards"
    job_dir = tmp_path / "job"
    write_records(
        spark.range(50).selectExpr("id", "id % 5 AS price", "sin(id) AS x"),
        str(shards_dir),
    )
    (shards_dir / "cut.tfrecords").write_bytes(b"made up")
    input_args = [
        "--input-format",
        "tfrecords",
        "--train-files",
        shards_dir,
        "--eval-files",
        shards_dir,
    ]
    export_dir = run("train", *input_args, "--train-steps", 1, "--job-dir", job_dir)
    assert Path(export_dir, "transform.json").exists()
    corrupt_shards_df = spark.read.parquet(f"{job_dir}/intake/*/train/damaged_shards")
    assert corrupt_shards_df.collect() == [("cut.tfrecords", "truncated", 0, 0, 7)]


@pytest.mark.parametrize("route", ["raw files", "preprocessed"])
def test_predict_accepts_json_booleans_for_features_trained_as_strings(
    spark, run, tmp_path, route
):
    source = tmp_path / "raw.csv"
    instances_file = tmp_path / "new.json"
    lines = [f"{i};{('9;true', '1;false', '5;')[i % 3]}" for i in range(30)]
    source.write_text("\n".join(["id;price;member", *lines]))
    instances_file.write_text(
        '{"id": 1, "member": true}\n{"id": 2, "member": "true"}\n{"id": 3}'
    )
    if route == "preprocessed":
        run("preprocess", "--input", source)
        run("train", "--train-steps", 1)
    else:
        run(
            "train", "--train-files", source, "--eval-files", source, "--train-steps", 1
        )
    predictions = dict(
        read_predictions(
            Location(spark, run("predict", "--input", instances_file))
        ).collect()
    )
    assert predictions[1] == predictions[2] > predictions[3]


def test_recommender_from_csv_to_recommendations(spark, run, tmp_path):
    rated_pairs = {
        (user, (user * step) % 20) for user in range(30) for step in (1, 3, 7, 11)
    }
    source = tmp_path / "ratings.csv"
    model_args = ("--model", "recommender")
    source.write_text(
        "\n".join(["userId;movieId;rating", *(f"{u};{m};4" for u, m in rated_pairs)])
    )

    run("preprocess", *model_args, "--input", source)
    assert spark.read.parquet(run("tune", *model_args)).count() == 2
    report = Location(
        spark, f"{run('train', *model_args, '--penalty', 0.5)}/report.json"
    ).read_json()
    assert report["training_cells"] + report["held_out_cells"] == len(rated_pairs)
    assert report["settings"]["penalty"] == 0.5 and report["skipped_rows"] == 0
    recommendations = (
        spark.read.parquet(run("predict", *model_args))
        .select("keys", "indices")
        .collect()
    )
    assert len(recommendations) == 90 and not rated_pairs & set(
        map(tuple, recommendations)
    )


def test_recommender_learns_preferences_from_chunked_shards(spark, run, tmp_path):
    rated_pairs = [
        (u, m)
        for u in range(60)
        for m in range(40)
        if u % 2 == m % 2 and (u + m // 2) % 5
    ]
    source = tmp_path / "ratings.csv"
    model_args = ("--model", "recommender")
    source.write_text(
        "\n".join(["userId;movieId;rating", *(f"{u};{m};4" for u, m in rated_pairs)])
    )

    processed_dir = run(
        "preprocess", *model_args, "--input", source, "--max-row-length", 5
    )
    records_df = read_sparse_records(spark, f"{processed_dir}/indices_for_keys/records")
    assert records_df.selectExpr("max(size(indices))").first()[0] == 5
    with recorded_plans(spark) as plans:
        run(
            "train",
            *model_args,
            "--train-share",
            1,
            "--vector-length",
            2,
            "--penalty",
            0.1,
        )
    assert f"{processed_dir}/lines" not in "".join(plans)
    recommendations_df = spark.read.parquet(run("predict", *model_args))
    assert recommendations_df.where("keys % 2 = indices % 2").count() >= 0.9 * 180


def test_missing_input_raises_descriptive_error(run):
    with pytest.raises(ValueError, match="preprocess needs --input"):
        run("preprocess")
    with pytest.raises(FileNotFoundError, match="processed"):
        run("train")


def test_main_exits_with_error_message_on_invalid_option(spark, tmp_path):
    with pytest.raises(SystemExit, match="featureworks train: dropout must be"):
        cli.main(["train", "--workspace", str(tmp_path), "--dropout", "1.5"])
