"""Tests for train/eval splits, batching, epochs and shuffling."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import array, col

from featureworks.operators.batches import (
    Schedule,
    assign_batches,
    describe_batches,
    repeat_batches,
    shuffle_rows,
)
from featureworks.operators.splits import assign_split, split_and_write
from featureworks.queries import schedules
from featureworks.queries.shared_sql import finite
from tests.compare import assert_rows_equal, collect_sorted_rows, run_sql
from tests.faults import inject_task_failures
from tests.plans import recorded_plans


def test_split_changes_exactly_at_key_hash_threshold(make):
    ratios = [0, 1409445407 / 2**32, 1409445408 / 2**32, 1]
    df = make("id long", [7]).select(
        array(*(assign_split(["id"], ratio) for ratio in ratios))
    )
    assert df.first()[0] == ["eval", "eval", "train", "train"]
    with pytest.raises(ValueError, match="share"):
        assign_split(["id"], 80)


def test_rows_without_key_are_split_independently(spark, odd_dir):
    split_df = schedules.split_without_key(spark, odd_dir)
    ratings = run_sql(
        f"SELECT * REPLACE ({finite('rating')} AS rating) FROM ratings", odd_dir
    )
    assert_rows_equal(split_df.drop("split"), collect_sorted_rows(ratings))
    for df in (
        split_df,
        split_df.where("movie_id = 4127 AND rating = 4 AND rated_at = 0"),
    ):
        counts = Counter(row.split for row in df.collect())
        assert abs(counts["eval"] - 0.2 * counts.total()) < 2 * counts.total() ** 0.5


def test_each_row_is_in_exactly_one_split_after_task_retries(spark, tmp_path):
    df = spark.range(3000, numPartitions=3)
    split_and_write(
        inject_task_failures(df.repartition(4), attempts=1), str(tmp_path / "out")
    )
    train_df, eval_df = (
        spark.read.parquet(f"{tmp_path}/out/split={s}") for s in ("train", "eval")
    )
    assert_rows_equal(train_df.union(eval_df), df)


def test_repeat_batches_respects_max_steps(spark):
    batches_df = describe_batches(assign_batches(spark.range(5), ["id"], size=2), "id")

    def get_sizes(max_steps):
        steps_df = repeat_batches(batches_df, epochs=2, max_steps=max_steps).orderBy(
            "step"
        )
        return [row.n_rows for row in steps_df.collect()]

    assert get_sizes(None) == get_sizes(99) == [2, 2, 1, 2, 2, 1]
    assert (get_sizes(4), get_sizes(3), get_sizes(2)) == (
        [2, 2, 1, 2],
        [2, 2, 1],
        [2, 2],
    )


def test_all_rows_are_reshuffled_each_epoch(spark, tiny_dir):
    shuffled_pdf = schedules.shuffle_examples(spark, tiny_dir).toPandas()
    assert (shuffled_pdf.batch_no == shuffled_pdf.position // 100).all()
    positions = (
        shuffled_pdf.pivot(index="id", columns="epoch", values="position").to_numpy().T
    )
    ranks = np.arange(positions.shape[1])
    assert len(positions) == 10 and (np.sort(positions) == ranks).all()
    correlations = np.corrcoef([ranks, *positions]) - np.eye(11)
    assert np.abs(correlations).max() < 5 / len(ranks) ** 0.5


def test_shuffle_order_depends_on_seed_not_partitioning(spark):
    df = spark.range(300)
    baseline = collect_sorted_rows(shuffle_rows(df, ["id"], epochs=2))
    assert baseline == collect_sorted_rows(
        shuffle_rows(df.repartition(5), ["id"], epochs=2)
    )
    assert baseline != collect_sorted_rows(shuffle_rows(df, ["id"], epochs=2, seed=1))


def test_whole_batches_are_reshuffled_each_epoch(spark, sample_dir):
    schedule_pdf = schedules.shuffle_batches(spark, sample_dir).toPandas()
    ids = sorted(run_sql("SELECT id FROM examples", sample_dir)["id"].to_pylist())
    batches = [ids[start : start + 100] for start in range(0, len(ids), 100)]
    summaries = schedule_pdf[["batch_no", "n_rows", "first_id", "last_id"]].itertuples(
        index=False
    )
    assert set(summaries) == {(i, len(b), b[0], b[-1]) for i, b in enumerate(batches)}

    steps = schedule_pdf.pivot(
        index="epoch", columns="batch_no", values="step"
    ).to_numpy()
    assert (np.sort(steps).ravel() == np.arange(10 * len(batches))).all()
    assert len(np.unique(steps % len(batches), axis=0)) == 10
    correlations = np.corrcoef([np.arange(len(batches)), *steps])[0, 1:]
    assert np.abs(correlations).max() < 4.5 / len(batches) ** 0.5


@pytest.mark.parametrize("shuffle", [None, "batches", "rows"])
def test_feed_emits_each_row_once_per_epoch_including_duplicates(spark, shuffle):
    df = spark.range(50).select(
        (col("id") % 40).alias("x"), (col("id") % 40 * 2).alias("y")
    )
    steps = collect_sorted_rows(
        Schedule(batch_size=4, epochs=3, max_steps=30).feed(df, shuffle)
    )
    assert [step[:2] for step in steps] == [(step, step // 13) for step in range(30)]
    assert all(n == len(xs) and ys == [2 * x for x in xs] for _, _, n, xs, ys in steps)

    first, second = (
        [xs for _, epoch, _, xs, _ in steps if epoch == target] for target in (0, 1)
    )
    assert (
        sorted(sum(first, []))
        == sorted(sum(second, []))
        == sorted(i % 40 for i in range(50))
    )
    assert (first == second) == (shuffle is None)
    assert (sorted(first) == sorted(second)) == (shuffle != "rows")


def test_limit_steps_avoids_global_sort(spark, tiny_dir):
    with recorded_plans(spark) as plans:
        schedules.limit_steps(spark, tiny_dir).collect()
    assert "TakeOrdered" in "".join(plans) and "rangepartitioning" not in "".join(plans)
