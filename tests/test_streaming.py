"""Test that streaming jobs match batch results regardless of micro-batching or restarts."""

import random
import re

import pyarrow.parquet as pq
import pytest

from featureworks.models.exports import ExportFolder, ExportTimeline
from featureworks.plans.preprocess_ratings import RATINGS_DIALECT
from featureworks.queries import features, files, shared_sql, streams, tables
from featureworks.queries.predictions import EXAMPLE_PREDICTIONS_SQL
from featureworks.queries.tables import EXAMPLES_SPEC, RATING_ROLES
from featureworks.sources.archives import data_lines
from featureworks.streaming.features import (
    StatisticsStream,
    TransformStream,
    VocabularyStream,
)
from featureworks.streaming.predictions import PredictionStream, TimedPredictionStream
from featureworks.streaming.ratings import (
    CsvIngest,
    DailyErrorStream,
    RecommendationStream,
    SparseRowStream,
)
from tests.compare import assert_matches_sql, assert_rows_equal, run_sql
from tests.dense_factors import RatingMatrix, fold_in_recommendations
from tests.plans import recorded_plans


@pytest.fixture
def interrupted(spark, odd_dir, tmp_path):
    """Stream a table to a job in three shuffled micro-batches, simulating a crash after the second.

    The crash occurs after the batch is written to the job's tables but before it is committed to
    the checkpoint, so the batch is replayed on restart.
    """

    def run_with_restart(table_name, create_job, prepare=lambda df: df):
        table = pq.read_table(f"{odd_dir}/{table_name}.parquet")
        shuffled_indices = random.Random(0).sample(range(len(table)), len(table))
        input_dir = tmp_path / "inbox"
        job_dir = tmp_path / "job"
        input_dir.mkdir()
        reader = spark.readStream.schema(
            tables.table(spark, odd_dir, table_name).schema
        )
        stream_df = prepare(
            reader.option("maxFilesPerTrigger", 1).parquet(str(input_dir))
        )

        for part in (0, 1):
            pq.write_table(
                table.take(shuffled_indices[part::3]), input_dir / f"{part}.parquet"
            )
        create_job(str(job_dir)).catch_up(stream_df)
        for commit_file in ("1", ".1.crc"):
            (job_dir / "checkpoint" / "commits" / commit_file).unlink()
        pq.write_table(table.take(shuffled_indices[2::3]), input_dir / "2.parquet")
        return create_job(str(job_dir)).catch_up(stream_df)

    return run_with_restart


def test_ingest(spark, odd_dir, interrupted):
    schema = tables.rating_schema(required=True)
    job = interrupted(
        "rating_lines",
        lambda path: CsvIngest(spark, path, schema, RATINGS_DIALECT),
        data_lines,
    )
    assert_matches_sql(job.read().rejected(), files.REJECTED_LINES_SQL, odd_dir)
    accepted_sql = f"""SELECT * EXCLUDE (line, reason) FROM {shared_sql.RATING_LINES}
        WHERE reason IS NULL"""
    assert_matches_sql(job.read().accepted(), accepted_sql, odd_dir)


def test_sparse_rows(spark, odd_dir, interrupted):
    job = interrupted(
        "ratings", lambda path: SparseRowStream(spark, path, RATING_ROLES)
    )
    assert_matches_sql(job.store.read(), streams.RATED_ITEMS_PER_USER_SQL, odd_dir)


def test_recommendations(spark, odd_dir, interrupted):
    movies = tables.movie_factors(spark, odd_dir)
    job = interrupted(
        "ratings",
        lambda path: RecommendationStream(spark, path, RATING_ROLES, movies, 0.1),
    )
    assert_rows_equal(job.read(), fold_in_recommendations(RatingMatrix.read(odd_dir)))


def test_micro_batch_reads_history_only_for_affected_buckets(spark, odd_dir, tmp_path):
    ratings = tables.table(spark, odd_dir, "ratings")
    movies = tables.movie_factors(spark, odd_dir)
    job = RecommendationStream(spark, str(tmp_path), RATING_ROLES, movies, 0.1)
    job.absorb(ratings.where("user_id != 3"), 0)
    with recorded_plans(spark) as plans:
        job.absorb(ratings.where("user_id = 3"), 1)
    filters = re.findall(r"Location: .*/totals/data/.*\n(.*)", "".join(plans))
    assert filters and all(
        re.match(r"PartitionFilters: .*bucket#\d+L = ", f) for f in filters
    )
    assert_rows_equal(job.read(), fold_in_recommendations(RatingMatrix.read(odd_dir)))


def test_recommendations_on_sample_tables(spark, tiny_dir):
    expected = fold_in_recommendations(RatingMatrix.read(tiny_dir))
    assert_rows_equal(streams.stream_recommendations(spark, tiny_dir), expected)


def test_daily_error(spark, odd_dir, interrupted):
    factors = tables.user_factors(spark, odd_dir), tables.movie_factors(spark, odd_dir)
    job = interrupted(
        "ratings",
        lambda path: DailyErrorStream(spark, path, RATING_ROLES, "rated_at", *factors),
    )
    assert_matches_sql(job.read(), streams.DAILY_ERRORS_SQL, odd_dir)


def test_transform(spark, odd_dir, interrupted):
    transform = tables.load_latest_transform(spark, odd_dir)
    job = interrupted("examples", lambda path: TransformStream(spark, path, transform))
    assert_matches_sql(job.read(), features.EXPORT_TRANSFORM_SQL, odd_dir)


def test_model_scores_streaming_dataframe(spark, odd_dir, tmp_path, either_size):
    model = tables.exports(spark, odd_dir).load()
    predictions_df = model.predict(tables.read_table_stream(spark, odd_dir, "examples"))
    writer = predictions_df.writeStream.option(
        "checkpointLocation", f"{tmp_path}/checkpoint"
    )
    writer.trigger(availableNow=True).start(f"{tmp_path}/out").awaitTermination()
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"), EXAMPLE_PREDICTIONS_SQL, odd_dir
    )


def test_statistics(spark, odd_dir, interrupted):
    job = interrupted(
        "examples", lambda path: StatisticsStream(spark, path, EXAMPLES_SPEC.numeric)
    )
    assert_matches_sql(job.read(), features.COLUMN_STATISTICS_SQL, odd_dir)


def test_vocabulary(spark, odd_dir, interrupted):
    job = interrupted(
        "examples", lambda path: VocabularyStream(spark, path, EXAMPLES_SPEC.text)
    )
    assert_matches_sql(job.issue().table, features.VOCABULARY_SQL, odd_dir)


def test_predictions(spark, odd_dir, interrupted):
    exports = tables.exports(spark, odd_dir)
    job = interrupted(
        "instance_lines", lambda path: PredictionStream(spark, path, exports)
    )
    predictions_df = job.predictions.read().drop("export_name")
    assert_matches_sql(predictions_df, streams.LATEST_PREDICTIONS_SQL, odd_dir)
    rejected_sql = f"""FROM instance_lines ANTI JOIN {shared_sql.INSTANCES} USING (file_name, line_no)
        WHERE line <> ''"""
    assert job.quarantine.read().count() == len(run_sql(rejected_sql, odd_dir))


def test_predictions_by_arrival_time(spark, odd_dir, interrupted):
    lines, export_files = (
        tables.table(spark, odd_dir, n) for n in ("instance_lines", "export_arrivals")
    )
    timeline = ExportTimeline.of(tables.exports(spark, odd_dir), export_files)
    assert timeline.switches == {20: "20240101_000000", 40: "29990101_000000"}
    job = interrupted(
        "instance_arrivals",
        lambda path: TimedPredictionStream(
            spark, path, EXAMPLES_SPEC, lambda: timeline
        ),
        lambda arrivals: arrivals.join(lines, ["file_name", "line_no"]),
    )
    assert_matches_sql(job.predictions.read(), streams.TIMED_PREDICTIONS_SQL, odd_dir)


def test_running_stream_switches_to_latest_complete_export(
    spark, make, odd_dir, tmp_path
):
    source = tables.exports(spark, odd_dir)
    published = ExportFolder(spark, f"{tmp_path}/exports")
    schema = "file_name string, line_no long, line string"
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    old_export = published.publish(source.load(source.names()[0]))
    job = PredictionStream(spark, f"{tmp_path}/job", published)
    query = job.start(
        spark.readStream.schema(schema).parquet(str(input_dir)), "100 milliseconds"
    )

    def append_and_process(key):
        make(schema, ("a", key, f'{{"id": {key}}}')).write.parquet(
            str(input_dir), "append"
        )
        query.processAllAvailable()

    try:
        (tmp_path / "exports" / "29990101_000000").mkdir()
        append_and_process(1)
        new_export = published.publish(source.load())
        append_and_process(2)
    finally:
        query.stop()
    first, second = job.predictions.read().orderBy("id").collect()
    assert (first.export_name, second.export_name) == (old_export, new_export)
    assert first.prediction != second.prediction
