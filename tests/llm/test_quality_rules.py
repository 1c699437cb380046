"""Test quality rule statistics against reference SQL, and isolation forest anomaly detection."""

import numpy as np
import pytest

from featureworks.llm.isolation_forest import IsolationForest
from featureworks.llm.quality_rules import QualityRules
from featureworks.llm.queries import RULE_STATISTICS_SQL, quality_rule_verdicts
from featureworks.queries.tables import table
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.llm.texts import make_edge_case_rows, generate_text

LABELS_SCHEMA = "doc_id long, quality int"


def test_sample_statistics_match_sql(spark, tiny_dir):
    stats_df = quality_rule_verdicts(spark, tiny_dir).drop("kept", "anomaly_score")
    assert_matches_sql(stats_df, RULE_STATISTICS_SQL, tiny_dir)


@pytest.mark.parametrize("filled", [True, False], ids=["odd", "empty"])
def test_edge_cases_match_sql_and_only_base_rules_reject_without_low_quality_labels(
    spark, documents, make, tmp_path, filled
):
    passage = generate_text("passage", 9)
    repetitive_texts = [
        f"{passage} {generate_text(n, n)}\n{passage}" for n in (0, 41, 42, 43)
    ]
    boundary_rows = enumerate(
        [
            *repetitive_texts,
            generate_text(1, 19),
            generate_text(1, 20),
            "a b " * 4,
            "a " * 9,
        ]
    )
    rows = [*make_edge_case_rows(), *boundary_rows] if filled else []
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = make(LABELS_SCHEMA, (2, 1), (2, 1), (3, None), (None, 0), (9000, 0))
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")

    result_df = quality_rule_verdicts(spark, str(tmp_path))
    assert_matches_sql(
        result_df.drop("kept", "anomaly_score"), RULE_STATISTICS_SQL, str(tmp_path)
    )
    assert all(
        kept is not failed
        for kept, failed in collect_sorted_rows(result_df.select("kept", "base_failed"))
    )


def test_threshold_generalizes_to_held_out_labels(spark, sample_dir):
    labels_df = table(spark, sample_dir, "labels")
    train_labels_df = labels_df.where("doc_id % 2 = 0")
    test_labels_df = labels_df.where("doc_id % 2 = 1")
    result_df = QualityRules().apply(
        table(spark, sample_dir, "documents"), train_labels_df
    )
    held_out_pdf = (
        result_df.where("NOT base_failed").join(test_labels_df, "doc_id").toPandas()
    )
    retention_rate = held_out_pdf.groupby("quality").kept.mean()
    assert retention_rate[1] > 0.95 and retention_rate[0] < 0.25


def test_outliers_have_higher_anomaly_scores():
    rows = np.random.default_rng(0).normal(size=(500, 3))
    forest = IsolationForest.grow(rows, trees=100, tree_rows=128, seed=1)
    centre, edge, outlier = forest.scores(
        np.array([[0.0, 0, 0], [2, 0, 0], [5, -5, 5]])
    )
    assert centre < 0.42 < edge < 0.65 < outlier


@pytest.mark.parametrize("count", [0, 1, 2, 300])
def test_constant_or_empty_training_data_gives_neutral_scores(count):
    forest = IsolationForest.grow(np.ones((count, 2)), trees=5, tree_rows=16, seed=1)
    assert forest.scores(np.array([[1.0, 1], [9, 9]])) == pytest.approx(0.5)
