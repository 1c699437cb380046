"""Tests for the subword toxicity classifier: gradients, held-out accuracy and edge cases."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from featureworks.llm.corpus import SampleLimit
from featureworks.llm.queries import toxicity_scores
from featureworks.llm.toxicity import ToxicityClassifier, gradients
from featureworks.queries.tables import table
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.texts import make_edge_case_rows, generate_text

LABELS_SCHEMA = "doc_id long, toxic int"

# Invented words that stand in for insults.
INSULTS = ("grumpfzag", "snorkwhiff", "blaffwodux")


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    bags = {
        "rows": [[0, 2], [1], [0, 1, 3]],
        "shares": [[0.5, 0.5], [1.0], [0.2, 0.3, 0.5]],
    }
    batch = pa.table(bags | {"label": [1, 0, 1]})
    parameters = [rng.normal(size=shape) for shape in ((4, 3), (3, 2), 2)]

    def compute_loss():
        embeddings, weights, bias = parameters
        text_embeddings = np.array(
            [
                bag_weights @ embeddings[indices]
                for indices, bag_weights in zip(*bags.values())
            ]
        )
        logits = text_embeddings @ weights + bias
        return np.mean(np.logaddexp(*logits.T) - logits[[0, 1, 2], [1, 0, 1]])

    for parameter, gradient in zip(parameters, gradients(batch, *parameters)):
        for index in np.ndindex(parameter.shape):
            base_loss = compute_loss()
            parameter[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )


def test_flags_misspelled_and_embedded_insults_but_not_edge_case_rows(documents, make):
    insults = [f" {INSULTS[i % 3]}" * (i % 4 == 0) for i in range(300)]
    train_rows = [
        (i, generate_text(i, 20 + i) + insult) for i, insult in enumerate(insults)
    ]
    labels = [(i, int(bool(insult))) for i, insult in enumerate(insults)]
    edge_case_labels = [
        (9000, 0),
        (9001, 1),
        (9003, None),
        (None, 1),
        (0, 1),
        (77_777, 1),
    ]
    labels_df = make(LABELS_SCHEMA, *labels, *edge_case_labels)
    model = ToxicityClassifier().fit(
        documents(train_rows + make_edge_case_rows()), labels_df
    )

    toxic = [
        (1, generate_text("a", 60) + " GRUMPFZAAG!!"),
        (2, "sn0rkwhiff, " + generate_text("b", 60)),
        (3, generate_text("c", 20_000) + " blaffwoduxes grumpfzag"),
    ]
    clean = [
        (4, generate_text("d", 60)),
        (5, generate_text("e", 20_000)),
        *make_edge_case_rows(),
    ]
    docs_df = documents(toxic + clean)
    scored_df = model.transform(docs_df)
    expected = [
        (doc_id, int((doc_id, text) in toxic)) for doc_id, text in toxic + clean
    ]
    assert_rows_equal(scored_df.select("doc_id", "predicted"), expected)
    assert all(
        0 <= score <= 1 for (score,) in collect_sorted_rows(scored_df.select("score"))
    )
    assert_rows_equal(
        scored_df.where("doc_id IN (9000, 9001, 9002)").select("score"), [(0.0,)] * 3
    )
    assert_rows_equal(model.keep_clean(docs_df), documents(clean))


def test_model_fit_on_empty_data_flags_nothing(documents, make):
    model = ToxicityClassifier().fit(documents([]), make(LABELS_SCHEMA))
    assert model.transform(documents([])).isEmpty()
    assert model.keep_clean(documents(make_edge_case_rows())).count() == len(
        make_edge_case_rows()
    )


def test_sample_respects_limits_and_returns_distinct_untruncated_texts(documents, make):
    texts = [generate_text(i % 40, 30) for i in range(120)]
    docs_df = documents(enumerate(texts))
    labels_df = make("doc_id long, label int", *((i, 1) for i in range(120)))
    assert SampleLimit(1000, 10**6).draw(docs_df, labels_df).count() == 40
    assert 5 < SampleLimit(10, 10**6).draw(docs_df, labels_df).count() <= 10
    sampled_texts = [
        text
        for text, _ in collect_sorted_rows(
            SampleLimit(1000, 1000).draw(docs_df, labels_df)
        )
    ]
    assert (
        set(sampled_texts) < set(texts) and 700 < sum(map(len, sampled_texts)) <= 1000
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scored_df = toxicity_scores(spark, sample_dir)
    labels_df = table(spark, sample_dir, "labels")
    joined_df = scored_df.join(labels_df, "doc_id")
    accuracy = avg((col("predicted") == col("toxic")).cast("int"))
    assert joined_df.where("held_out").agg(accuracy).first()[0] > 0.96

    flipped_labels_df = joined_df.selectExpr(
        "doc_id", "if(held_out, 1 - toxic, toxic) AS toxic"
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    table(spark, sample_dir, "documents").write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows_equal(toxicity_scores(spark, str(tmp_path)), scored_df)
