"""Tests for regressor training: both execution plans, limits, checkpoints, exports and tuning."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, nullif, sin, when
from featureworks.models.reports import rmse
from featureworks.models.trainer import Trainer
from featureworks.operators.features import AutoFeatures
from featureworks.plans.predict import (
    QUARANTINE,
    REPORT,
    get_prediction_versions,
    predict,
    read_predictions,
)
from featureworks.queries.tables import exports, table
from featureworks.runtime.scratch import materialize
from tests.compare import assert_rows_equal, collect_sorted_rows

ROLES = AutoFeatures(label="y", key="id")


@pytest.fixture(scope="module")
def rows(spark):
    """Return data whose label needs both model components: quadratic in ``x``, offset by ``kind``."""
    x = sin(col("id") * 1000) * 2
    kind = col("id") % 4
    return materialize(
        spark.range(2600).select(
            "id",
            when(col("id") % 50 != 0, 100 + x * x + kind).alias("y"),
            when(col("id") % 99 != 0, x).alias("x"),
            nullif(kind, lit(0)).cast("string").alias("kind"),
        )
    )


def run_training(data, settings):
    trainer = Trainer(data, settings)
    state = trainer.initial_state()
    while not trainer.is_finished(state):
        state = trainer.run_epoch(state)
    return trainer, state


def compute_model_rmse(model, df):
    return model.transform(df).agg(rmse(col("y"), col("prediction"))).first()[0]


def test_predict_uses_requested_export(spark, odd_dir, tmp_path):
    source = tmp_path / "in.json"
    output = str(tmp_path / "out")
    models = exports(spark, odd_dir)
    source.write_text('{"id": 9007199254740993}\n\nnot json\n')
    older = predict(spark, models, str(source), output, "20240101_000000")
    latest = predict(spark, models, str(source), output)

    assert get_prediction_versions(spark, output).newest().path == latest.path
    assert latest.name.startswith("predictions-out-2") and latest.name.endswith(".csv")
    expected_report = {"export_name": "20240101_000000", "accepted": 1, "rejected": 1}
    assert (older / REPORT).read_json() == expected_report
    assert collect_sorted_rows(read_predictions(older)) != collect_sorted_rows(
        read_predictions(latest)
    )
    [csv_file] = (tmp_path / "out" / latest.name).glob("*.csv")
    assert csv_file.read_text().startswith("id,prediction\n9007199254740993,")
    quarantine_df = spark.read.parquet((latest / QUARANTINE / "lines").path)
    assert_rows_equal(quarantine_df, [("in.json", "not json", "json")])
    with pytest.raises(LookupError, match="nope"):
        predict(spark, models, str(source), output, "nope")
