"""Custom feature transforms defined by a user-supplied column function.

The function receives an :class:`Analyzer` and returns the output columns by name::

    def standardize_spend(analyzer):
        spend = F.col("spend")
        return {"spend_z": analyzer.scale("spend", spend).to_z_score(spend)}

At fit time, each analyzer call runs over the full dataset, so later statistics can be computed on
expressions that depend on earlier ones. At transform time, the same calls look up the fitted
statistics by name, regardless of the input DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import asdict

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from featureworks.functions.numbers import ScalerStats
from featureworks.operators.statistics import fit_scales
from featureworks.operators.vocabulary import (
    UNKNOWN_ID,
    Vocabulary,
    categorical_metadata,
)
from featureworks.runtime.files import Location


class Analyzer:
    """Provides full-dataset statistics and vocabularies to a column function."""

    def __init__(
        self,
        rows: DataFrame,
        scales: dict[str, ScalerStats],
        vocabularies: dict[str, Vocabulary],
        *,
        fitting: bool,
    ):
        self._rows = rows
        self._scales = scales
        self._vocabularies = vocabularies
        self._fitting = fitting

    def scales(self, exprs: Mapping[str, Column]) -> dict[str, ScalerStats]:
        """Return scaler statistics for the named expressions, fitting any new ones in one pass."""
        unfitted_names = [name for name in exprs if self._must_fit(name, self._scales)]
        selected_df = self._rows.select(
            *(exprs[name].alias(name) for name in unfitted_names)
        )
        self._scales.update(fit_scales(selected_df, unfitted_names))
        return {name: self._scales[name] for name in exprs}

    def scale(self, name: str, expr: Column) -> ScalerStats:
        """Return the min, max, mean and standard deviation of ``expr``."""
        return self.scales({name: expr})[name]

    def vocabulary_id(self, name: str, token: Column) -> Column:
        """Return the id of ``token``, or -1 if unknown. Calls with the same name share a vocabulary."""
        if self._must_fit(name, self._vocabularies):
            self._vocabularies[name] = Vocabulary.fit(self._rows, {name: token})
        vocabulary = self._vocabularies[name]
        id_col = f"_id_{len(self._rows.columns)}"
        self._rows = (
            vocabulary.attach(self._rows, name, token, "token_index", id_col)
            .withColumn(id_col, coalesce(id_col, lit(UNKNOWN_ID)))
            .withMetadata(id_col, categorical_metadata(vocabulary.size(name)))
        )
        return col(id_col)

    def run(self, function: ColumnFunction) -> DataFrame:
        """Call ``function`` and select the columns it returns."""
        outputs = function(self)
        return self._rows.select(*(expr.alias(name) for name, expr in outputs.items()))

    def _must_fit(self, name: str, fitted: Mapping[str, object]) -> bool:
        if name not in fitted and not self._fitting:
            raise KeyError(
                f"the function asked for {name!r}, which it did not while fitting"
            )
        return name not in fitted


ColumnFunction = Callable[[Analyzer], Mapping[str, Column]]


class AnalyzedTransform(Model):
    """A column function with its fitted statistics and output ``schema``."""

    def __init__(
        self,
        function: ColumnFunction,
        scales: dict[str, ScalerStats],
        vocabularies: dict[str, Vocabulary],
        schema: StructType,
    ):
        super().__init__()
        self.function = function
        self.scales = scales
        self.vocabularies = vocabularies
        self.schema = schema

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return Analyzer(dataset, self.scales, self.vocabularies, fitting=False).run(
            self.function
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the statistics, vocabularies and output schema. The function is not serialized."""
        for index, vocabulary in enumerate(self.vocabularies.values()):
            vocabulary.save(f"{path}/vocabulary-{index}")
        Location(spark, f"{path}/analysis.json").write_json(
            {
                "scales": {name: asdict(stats) for name, stats in self.scales.items()},
                "vocabularies": list(self.vocabularies),
                "schema": self.schema.jsonValue(),
            }
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, function: ColumnFunction
    ) -> AnalyzedTransform:
        """Load a saved transform. ``function`` must be the one it was fitted with."""
        metadata = Location(spark, f"{path}/analysis.json").read_json()
        scales = {
            name: ScalerStats(**values) for name, values in metadata["scales"].items()
        }
        vocabularies = {
            name: Vocabulary.load(spark, f"{path}/vocabulary-{index}")
            for index, name in enumerate(metadata["vocabularies"])
        }
        return cls(
            function, scales, vocabularies, StructType.fromJson(metadata["schema"])
        )


class Analyze(Estimator):
    """Fits the statistics and vocabularies required by a column function."""

    def __init__(self, function: ColumnFunction):
        super().__init__()
        self.function = function

    def _fit(self, dataset: DataFrame) -> AnalyzedTransform:
        scales, vocabularies = {}, {}
        output_df = Analyzer(dataset, scales, vocabularies, fitting=True).run(
            self.function
        )
        return AnalyzedTransform(self.function, scales, vocabularies, output_df.schema)
