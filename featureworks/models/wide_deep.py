"""Spark ML estimator and model for wide-and-deep regression on raw feature tables."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, size

from featureworks.functions.columns import column
from featureworks.models.network import Layer, forward, cast_layers
from featureworks.models.trainer import MAX_PARAMETERS, Trainer, ModelWeights
from featureworks.models.training_data import TrainingData
from featureworks.models.training_settings import TrainingSettings
from featureworks.operators.assemble import InputLayout, assemble_dense_input
from featureworks.operators.features import AutoFeatures, FeatureSpec, FeatureTransform
from featureworks.operators.splits import EVAL, TRAIN
from featureworks.operators.vocabulary import Vocabulary
from featureworks.runtime.arrays import from_matrix, to_matrix
from featureworks.runtime.parallel import run_concurrently
from featureworks.runtime.persistence import PersistableModel
from featureworks.runtime.scratch import new_scratch_path, temporary_table

PREDICTION_COL = "prediction"

_UNIT_SCHEMA = "layer int, unit int, bias float, weights array<float>"


class WideDeepModel(PersistableModel):
    """A feature transform with a ``weight`` per vocabulary token, combined with a neural network.

    The prediction is the network output for the dense features plus the sum of the row's token
    weights. Missing numeric values are imputed with 0, and out-of-vocabulary tokens contribute 0.
    """

    def __init__(self, features: FeatureTransform, layers: Sequence[Layer]):
        super().__init__()
        self.features = features
        self.layers = cast_layers(layers, np.float32)

    @classmethod
    def from_weights(
        cls, features: FeatureTransform, weights: ModelWeights
    ) -> WideDeepModel:
        """Build a model from trained weights and the feature transform used in training."""
        tokens_df = features.vocabulary.table.select("feature", "token", "token_index")
        joined_df = tokens_df.join(
            weights.tokens, ["feature", "token_index"], "left"
        ).fillna(0.0)
        vocabulary = Vocabulary(
            joined_df.select(*tokens_df.columns, "weight"), features.vocabulary.extents
        )
        return cls(
            FeatureTransform(features.spec, features.scales, vocabulary), weights.layers
        )

    @property
    def spec(self) -> FeatureSpec:
        """The input schema and column roles."""
        return self.features.spec

    @property
    def hidden_units(self) -> tuple[int, ...]:
        """The size of each hidden layer."""
        return tuple(len(bias) for _, bias in self.layers[:-1])

    @property
    def weights(self) -> ModelWeights:
        """The model weights, which can be used to warm-start training."""
        return ModelWeights(self.layers, self.features.vocabulary.table.drop("token"))

    @cached_property
    def _shared_layers(self) -> Broadcast:
        return self.features.vocabulary.table.sparkSession.sparkContext.broadcast(
            self.layers
        )

    def score(
        self, df: DataFrame, output_col: str = PREDICTION_COL, *, parts: bool = False
    ) -> DataFrame:
        """Validate ``df`` against the input schema and add the prediction as ``output_col``.

        If ``parts`` is true, also add its components, ``wide_part`` and ``deep_part``, before it.
        """
        self.spec.check(df)
        scored_df, wide = df, lit(0.0)
        for index, (feature, token) in enumerate(self.spec.tokens().items()):
            weight_col = f"_weight_{index}"
            scored_df = self.features.vocabulary.attach(
                scored_df, feature, token, "weight", weight_col
            )
            wide += coalesce(col(weight_col).cast("double"), lit(0.0))

        broadcast_layers = self._shared_layers
        input_dim = len(self.spec.dense_names)

        @arrow_udf("double")
        def predict_deep(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            layers = cast_layers(broadcast_layers.value, np.float64)
            yield from (
                pa.array(forward(layers, to_matrix(batch, input_dim)))
                for batch in batches
            )

        deep = predict_deep(
            assemble_dense_input(self.features.dense_columns().values())
        )
        part_cols = {"wide_part": col("_wide"), "deep_part": col("_deep")}
        score_cols = (part_cols if parts else {}) | {
            output_col: col("_deep") + col("_wide")
        }
        return scored_df.withColumns({"_wide": wide, "_deep": deep}).select(
            *map(column, df.columns),
            *(expr.alias(name) for name, expr in score_cols.items()),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Return each row's prediction, with the key column if both the spec and ``df`` have it."""
        key_cols = [column(self.spec.key)] if self.spec.key in df.columns else []
        return self.score(df).select(*key_cols, PREDICTION_COL)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.score(dataset)

    def write_into(self, path: str) -> None:
        """Write the feature transform and a ``layers`` table with one row per network unit."""
        spark = self.features.vocabulary.table.sparkSession
        units = pa.concat_tables(
            pa.table(
                {
                    "layer": np.full(len(bias), layer_index, np.int32),
                    "unit": np.arange(len(bias), dtype=np.int32),
                    "bias": bias,
                    "weights": from_matrix(weights.T),
                }
            )
            for layer_index, (weights, bias) in enumerate(self.layers)
        )
        run_concurrently(
            spark,
            lambda: spark.createDataFrame(units)
            .coalesce(1)
            .write.parquet(f"{path}/layers"),
            lambda: self.features.write_into(path),
        )

    @classmethod
    def read_from(cls, spark: SparkSession, path: str) -> WideDeepModel:
        """Read a saved model."""
        units_df = spark.read.schema(_UNIT_SCHEMA).parquet(f"{path}/layers")
        return cls(FeatureTransform.read_from(spark, path), read_layers(units_df))


def read_layers(units_df: DataFrame) -> list[Layer]:
    """Collect network layers from a DataFrame of ``layer``, ``unit``, ``bias`` and ``weights``."""
    num_parameters = units_df.agg(F.sum(size("weights") + 1)).first()[0]
    if not num_parameters or num_parameters > MAX_PARAMETERS:
        raise ValueError(
            f"a network needs 1 to {MAX_PARAMETERS} parameters, not {num_parameters}"
        )
    table = (
        units_df.select("layer", "unit", "bias", "weights").toArrow().sort_by("unit")
    )
    layers = []
    for layer_index in sorted(pc.unique(table["layer"]).to_pylist()):
        layer_units = table.filter(pc.field("layer") == layer_index)
        weights = to_matrix(layer_units["weights"], len(layer_units["weights"][0]))
        layers.append((np.ascontiguousarray(weights.T), layer_units["bias"].to_numpy()))
    return layers


def write_training_data(
    features: FeatureTransform,
    train_df: DataFrame,
    eval_df: DataFrame | None,
    path: str,
) -> TrainingData:
    """Transform the labelled training and evaluation rows and write them as shards to ``path``."""
    spec = features.spec
    raw_df = train_df.select(*map(column, spec.schema.names), lit(TRAIN).alias("_side"))
    if eval_df is not None:
        raw_df = raw_df.unionByName(
            eval_df.select(*map(column, spec.schema.names), lit(EVAL).alias("_side"))
        )
    with temporary_table(features.transform(spec.labelled(raw_df))) as transformed_df:
        train_df, eval_df = (
            transformed_df.where(col("_side") == split) for split in (TRAIN, EVAL)
        )
        return TrainingData.write(
            train_df, eval_df, spec, get_input_layout(features), path
        )


def get_input_layout(features: FeatureTransform) -> InputLayout:
    """Return the layout that maps the transform's output columns to the wide and deep inputs."""
    vocab_sizes = {
        name: features.vocabulary.size(name) for name in features.spec.categorical_names
    }
    return InputLayout(vocab_sizes, features.spec.dense_names)


class WideDeepRegressor(Estimator):
    """Fits the default transform and the regressor on the labelled rows of a raw table.

    For evaluation, checkpoints and exports see :mod:`featureworks.plans.train_regressor`.
    """

    def __init__(
        self, features: AutoFeatures, settings: TrainingSettings | None = None
    ):
        super().__init__()
        if not features.label:
            raise ValueError("a regressor needs a label")
        self.features = features
        self.settings = settings or TrainingSettings()

    def _fit(self, dataset: DataFrame) -> WideDeepModel:
        spec = self.features.spec_for(dataset.schema)
        features = FeatureTransform.fit(spec.labelled(dataset), spec)
        path = new_scratch_path(dataset.sparkSession, "shards")
        trainer = Trainer(
            write_training_data(features, dataset, None, path), self.settings
        )
        state = trainer.initial_state()
        while not trainer.is_finished(state):
            state = trainer.run_epoch(state)
        return WideDeepModel.from_weights(features, trainer.weights(state))
