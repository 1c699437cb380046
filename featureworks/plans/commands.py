"""CLI command implementations for each model type."""

from __future__ import annotations

import hashlib
from argparse import Namespace
from collections.abc import Callable
from dataclasses import fields, replace
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from featureworks.models.exports import ExportFolder
from featureworks.models.factorization import (
    PREDICTION_SETTINGS,
    RANKING_SETTINGS,
    FactorSettings,
)
from featureworks.models.training_settings import TrainingSettings, tapered_units
from featureworks.operators.features import AutoFeatures
from featureworks.operators.interactions import ColumnRoles
from featureworks.operators.top_k import top_k
from featureworks.plans.predict import predict
from featureworks.plans.prepare_features import PreparedFeatures, prepare_features
from featureworks.plans.preprocess_ratings import preprocess_ratings, read_cells
from featureworks.plans.recommender import (
    Factors,
    FactorSearch,
    split_cells,
    train_recommender,
    tune_recommender,
)
from featureworks.plans.train_regressor import TrainingFiles, open_job
from featureworks.plans.training_job import TrainingInputs
from featureworks.plans.tune_regressor import LayerSearch, tune_regressor
from featureworks.runtime.files import unique_name
from featureworks.runtime.scratch import materialize
from featureworks.sources.csv import Dialect, read_csv
from featureworks.sources.csv_schema import infer_schema
from featureworks.sources.datasets import CSV, TFRECORDS
from featureworks.sources.publish import VersionedOutput
from featureworks.sources.tfrecord import read_records, read_schema

_CELL_ROLES = ColumnRoles("keys", "indices", "values")

Search = TypeVar("Search", LayerSearch, FactorSearch)


class Commands:
    """Shared CLI options and workspace paths. Every command returns the path that it published."""

    def __init__(self, spark: SparkSession, options: Namespace):
        self.spark = spark
        self.options = options

    def _folder(self, name: str) -> str:
        return f"{self.options.workspace}/{name}/{self.options.model}"

    def _required(self, name: str) -> list[str]:
        value = getattr(self.options, name)
        if not value:
            raise ValueError(f"{self.options.command} needs --{name.replace('_', '-')}")
        return value

    def _dialect(self) -> Dialect:
        opts = self.options
        return Dialect(
            opts.delimiter, opts.quote, opts.header, opts.missing, opts.compression
        )

    def _declared_types(self) -> dict[str, DataType]:
        schema = StructType.fromDDL(self.options.schema) if self.options.schema else []
        return {field.name: field.dataType for field in schema}

    def _job_dir(self, *key_parts: object) -> str:
        """Return a deterministic job directory, so rerunning an interrupted command resumes it."""
        digest = hashlib.sha256(repr(key_parts).encode()).hexdigest()[:12]
        return (
            self.options.job_dir
            or f"{self._folder('jobs')}/{self.options.command}-{digest}"
        )

    def _search(self, defaults: Search) -> Search:
        overrides = {
            "trials": self.options.trials,
            "parallel_trials": self.options.parallel_trials,
        }
        for field in fields(defaults):
            if bounds := getattr(self.options, f"{field.name}_range", None):
                low, high = bounds
                overrides[field.name] = replace(
                    getattr(defaults, field.name), low=low, high=high
                )
        return replace(defaults, **overrides)


class RegressorCommands(Commands):
    """Commands for the regressor, which predicts a label from tabular data."""

    def preprocess(self) -> str:
        """Split and transform the input, and write its eval rows as instances."""
        paths = self._required("input")
        if self.options.input_format == CSV:
            schema = self._schema(paths)
            staging_path = f"{self._folder('intake')}/{unique_name('lines')}"
            lines = read_csv(self.spark, paths, schema, self._dialect()).store(
                staging_path
            )
            # Decoding keeps names and types only, and the export needs the column metadata too.
            df = lines.rows().to(schema)
        elif self.options.input_format == TFRECORDS:
            df = read_records(self.spark, paths, self._schema(paths))
        else:
            df = self.spark.read.parquet(*paths)
        prepared = prepare_features(
            df,
            self._folder("processed"),
            self._roles(),
            train_share=self.options.train_share,
            seed=self.options.seed,
            instances=True,
        )
        return prepared.folder.path

    def tune(self) -> str:
        """Tune the layer hyperparameters and export the best model."""
        settings = self._settings()
        search = self._search(LayerSearch())
        job_dir, build_inputs = self._training_inputs(settings, search)
        tune_regressor(
            self.spark, build_inputs, job_dir, search, settings, self._exports()
        )
        return VersionedOutput(self.spark, f"{job_dir}/trials").newest().path

    def train(self) -> str:
        """Start or resume training, then export the model."""
        settings = self._settings()
        job_dir, build_inputs = self._training_inputs(settings)
        job = open_job(self.spark, job_dir, settings, build_inputs)
        job.train()
        return f"{self._folder('exports')}/{job.export(self._exports())}"

    def predict(self) -> str:
        """Score the input, defaulting to the instances written by preprocessing."""
        paths = self.options.input or self._prepared().instances_path
        output_dir = self._folder("predictions")
        return predict(
            self.spark, self._exports(), paths, output_dir, self.options.export
        ).path

    def _roles(self) -> AutoFeatures:
        opts = self.options
        max_values = {name: int(value) for name, value in opts.categorical}
        return AutoFeatures(opts.label, opts.key, opts.divisor, opts.cross, max_values)

    def _exports(self) -> ExportFolder:
        return ExportFolder(self.spark, self._folder("exports"))

    def _prepared(self) -> PreparedFeatures:
        return PreparedFeatures.newest(self.spark, self._folder("processed"))

    def _schema(self, paths: list[str]) -> StructType:
        if self.options.input_format == CSV:
            return infer_schema(
                self.spark, paths, self._dialect(), self._declared_types()
            )
        if self.options.schema:
            return StructType.fromDDL(self.options.schema)
        return read_schema(self.spark, self.options.schema_dir or paths[0])

    def _settings(self) -> TrainingSettings:
        opts = self.options
        return TrainingSettings(
            hidden_units=tapered_units(
                opts.first_layer, opts.num_layers, opts.scale_factor
            ),
            dropout=opts.dropout,
            batch_size=opts.batch_size,
            eval_batch_size=opts.eval_batch_size,
            epochs=opts.epochs,
            max_steps=opts.train_steps,
            eval_steps=opts.eval_steps,
            seed=opts.seed,
        )

    def _training_inputs(
        self, *key_parts: object
    ) -> tuple[str, Callable[[], TrainingInputs]]:
        """Return the job directory and a factory for its inputs, from processed or raw data."""
        train_paths = self.options.train_files
        if not train_paths:
            prepared = self._prepared()
            job_dir = self._job_dir(prepared.folder.name, *key_parts)
            return job_dir, partial(TrainingInputs.from_prepared, prepared, job_dir)
        # Raw files can be modified in place, so resuming requires an explicit job directory.
        job_dir = self._job_dir(unique_name("files"))
        spec = self._roles().spec_for(
            self._schema(train_paths), transformed=self.options.transformed
        )
        files = TrainingFiles(
            train_paths,
            self._required("eval_files"),
            spec,
            self.options.input_format,
            self._dialect(),
        )
        return job_dir, partial(files.to_inputs, self.spark, job_dir)


class RecommenderCommands(Commands):
    """Commands for the recommender, which learns each user's top items from ratings."""

    def preprocess(self) -> str:
        """Convert ratings CSV files to sparse rows."""
        opts = self.options
        published = preprocess_ratings(
            self.spark,
            self._required("input"),
            self._folder("processed"),
            ColumnRoles(opts.keys, opts.indices, opts.values),
            other_types=self._declared_types(),
            dialect=replace(self._dialect(), cut_fractions=True),
            scale_values=opts.scale_values,
            max_row_length=opts.max_row_length,
        )
        return published.path

    def tune(self) -> str:
        """Tune the vector length and the regularization penalty."""
        job_dir = self._job_dir(unique_name("search"))
        settings = self._settings(PREDICTION_SETTINGS)
        splits = split_cells(
            self._cells(), _CELL_ROLES, self.options.train_share, settings.seed
        )
        tune_recommender(*splits, job_dir, self._search(FactorSearch()), settings)
        return VersionedOutput(self.spark, f"{job_dir}/trials").newest().path

    def train(self) -> str:
        """Fit and export factors, with recommendations and their held-out hit count."""
        opts = self.options
        output_dir = self._folder("exports")
        settings = self._settings(RANKING_SETTINGS)
        return train_recommender(
            self._cells(),
            _CELL_ROLES,
            output_dir,
            settings,
            opts.top_items,
            opts.train_share,
        ).path

    def predict(self) -> str:
        """Recommend the top items for each user, excluding pairs in the processed ratings."""
        exports = VersionedOutput(self.spark, self._folder("exports"))
        folder = (
            exports[self.options.export] if self.options.export else exports.newest()
        )
        top_k_df = top_k(
            *Factors.load(folder), self.options.top_items, excluded=self._cells()
        )
        versions = VersionedOutput(self.spark, self._folder("predictions"))
        return versions.publish(
            lambda staging: top_k_df.write.parquet(staging.path, "append")
        ).path

    def _cells(self) -> DataFrame:
        return materialize(
            read_cells(VersionedOutput(self.spark, self._folder("processed")).newest())
        )

    def _settings(self, defaults: FactorSettings) -> FactorSettings:
        overrides = {
            field.name: getattr(self.options, field.name, None)
            for field in fields(defaults)
        }
        return replace(
            defaults, **{name: v for name, v in overrides.items() if v is not None}
        )


MODELS = {"regressor": RegressorCommands, "recommender": RecommenderCommands}
