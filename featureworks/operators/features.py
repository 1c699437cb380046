"""The default feature transform: index text columns, scale numeric columns and derive averages."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from copy import deepcopy
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
)

from featureworks.functions.columns import column, require_columns
from featureworks.functions.hashing import crossed_bucket
from featureworks.functions.numbers import ScalerStats, finite_or_null, safe_divide
from featureworks.operators.statistics import fit_scales
from featureworks.operators.vocabulary import (
    Vocabulary,
    categorical_metadata,
    get_category_count,
    validate_category_id,
)
from featureworks.runtime.files import Location
from featureworks.runtime.parallel import run_concurrently
from featureworks.runtime.persistence import PersistableModel

# Naming convention: a column ending in SUM_SUFFIX is a sum over the rows counted by the divisor.
SUM_SUFFIX = "_sum"
AVERAGE_SUFFIX = "_avg"
UNIT_RANGE_SUFFIX = "_0_1"
Z_SCORE_SUFFIX = "_z"
DEFAULT_DIVISOR_COL = "transactions"


def build_average_columns(
    numeric_cols: Sequence[str], divisor: str = DEFAULT_DIVISOR_COL
) -> dict[str, Column]:
    """Build an ``<x>_avg`` expression for each ``<x>_sum`` column in ``numeric_cols``."""
    avg_sum_pairs = _totals(numeric_cols, divisor).items()
    return {
        avg_col: safe_divide(column(sum_col), column(divisor))
        for avg_col, sum_col in avg_sum_pairs
    }


def _totals(numeric_cols: Sequence[str], divisor: str) -> dict[str, str]:
    """Map each average column name to its source sum column in ``numeric_cols``."""
    sum_cols = [name for name in numeric_cols if name.endswith(SUM_SUFFIX)]
    if sum_cols and divisor not in numeric_cols:
        raise ValueError(f"averaging {sum_cols} needs the numeric column {divisor!r}")
    return {name.removesuffix(SUM_SUFFIX) + AVERAGE_SUFFIX: name for name in sum_cols}


def _kind(data_type: DataType) -> str | None:
    if isinstance(data_type, (StringType, BooleanType)):
        return "text"
    return "numeric" if isinstance(data_type, NumericType) else None


@dataclass(frozen=True)
class FeatureSpec:
    """A flat table's schema and column roles. All columns except the key and label are features.

    Each entry in ``crosses`` lists columns that are hashed together into a crossed text feature.

    Integer columns marked as categorical in the schema already contain ids and are used unchanged.
    If ``transformed`` is true, other numeric columns are also used unchanged and text is ignored.
    """

    schema: StructType
    label: str | None = None
    key: str | None = None
    divisor: str = DEFAULT_DIVISOR_COL
    crosses: tuple[tuple[str, ...], ...] = ()
    transformed: bool = False

    def __post_init__(self) -> None:
        crossed_cols = [name for cross in self.crosses for name in cross]
        require_columns(self.schema.names, [*self._roles, *crossed_cols])
        unsupported_cols = self._features(None)
        if unsupported_cols:
            raise TypeError(
                f"features must be text, boolean or numeric, unlike {unsupported_cols}"
            )
        if not all(
            isinstance(self.schema[name].dataType, IntegralType) for name in self.ids
        ):
            raise TypeError(
                f"the categorical columns {list(self.ids)} must hold integers"
            )
        if self.label and _kind(self.schema[self.label].dataType) != "numeric":
            raise TypeError(f"the label {self.label!r} must be numeric")
        name_counts = Counter(
            [*self._roles, *self.categorical_names, *self.dense_names]
        )
        duplicate_names = [name for name, count in name_counts.items() if count > 1]
        if duplicate_names:
            raise ValueError(
                f"the transform would give two columns each named {duplicate_names}"
            )

    @property
    def _roles(self) -> list[str]:
        return [name for name in (self.key, self.label) if name]

    def _features(self, kind: str | None) -> list[str]:
        fields = (field for field in self.schema if field.name not in self._roles)
        return [field.name for field in fields if _kind(field.dataType) == kind]

    @property
    def text(self) -> list[str]:
        """The string and boolean features, in schema order."""
        return [] if self.transformed else self._features("text")

    @property
    def ids(self) -> dict[str, int]:
        """The cardinality of each feature marked as categorical."""
        counts = {
            name: get_category_count(self.schema[name])
            for name in self._features("numeric")
        }
        return {name: count for name, count in counts.items() if count is not None}

    @property
    def numeric(self) -> list[str]:
        """The non-categorical numeric features, in schema order."""
        return [name for name in self._features("numeric") if name not in self.ids]

    @property
    def features(self) -> list[str]:
        """All columns that the transform reads and replaces."""
        return [*self.text, *self.ids, *self.numeric]

    @property
    def categorical_names(self) -> list[str]:
        """The categorical output columns: text features, pre-indexed ids, then feature crosses."""
        return [*self.text, *self.ids, *("_x_".join(cross) for cross in self.crosses)]

    @property
    def dense_names(self) -> list[str]:
        """The dense output columns: each feature's min-max and z-score scalings, then averages."""
        if self.transformed:
            return self.numeric
        suffixes = (UNIT_RANGE_SUFFIX, Z_SCORE_SUFFIX)
        scaled_cols = [name + suffix for name in self.numeric for suffix in suffixes]
        return [*scaled_cols, *_totals(self.numeric, self.divisor)]

    @property
    def instance_schema(self) -> StructType:
        """The scoring input schema: all columns except the label. Only the key is non-nullable."""
        schema = StructType()
        for field in self.schema:
            if field.name != self.label:
                schema.add(
                    field.name, field.dataType, field.name != self.key, field.metadata
                )
        return schema

    def tokens(self) -> dict[str, Column]:
        """Return the vocabulary lookup expression for each categorical output column."""
        buckets = [crossed_bucket(*map(column, cross)) for cross in self.crosses]
        ids = [validate_category_id(name, count) for name, count in self.ids.items()]
        return dict(
            zip(self.categorical_names, [*map(column, self.text), *ids, *buckets])
        )

    def check(self, df: DataFrame) -> None:
        """Raise if any feature column is missing from ``df`` or has an incompatible type."""
        features, actual_schema = self.features, df.schema
        require_columns(actual_schema.names, features)
        for name in features:
            expected_type = self.schema[name].dataType
            actual_type = actual_schema[name].dataType
            if _kind(actual_type) != _kind(expected_type):
                raise TypeError(
                    f"{name!r} is {actual_type.simpleString()}, "
                    f"but was {expected_type.simpleString()} in training"
                )

    def labelled(self, df: DataFrame) -> DataFrame:
        """Return the rows with a finite, non-null label."""
        return df.where(finite_or_null(column(self.label)).isNotNull())

    def to_json(self) -> dict[str, Any]:
        """Return the spec as a JSON-serializable dict."""
        return {**vars(self), "schema": self.schema.jsonValue()}

    @classmethod
    def from_json(cls, data: Mapping[str, Any]) -> FeatureSpec:
        """Deserialize a spec from the output of :meth:`to_json`."""
        schema = StructType.fromJson(data["schema"])
        return cls(
            **{**data, "schema": schema, "crosses": tuple(map(tuple, data["crosses"]))}
        )


class FeatureTransform(PersistableModel):
    """The default feature transform with fitted statistics and vocabularies.

    The output contains the key and label if present, then ``spec.categorical_names``, then
    ``spec.dense_names``. Raw features are dropped. Columns not in the spec are passed through.
    """

    def __init__(
        self,
        spec: FeatureSpec,
        scales: Mapping[str, ScalerStats],
        vocabulary: Vocabulary,
    ):
        super().__init__()
        self.spec = spec
        self.scales = scales
        self.vocabulary = vocabulary

    @classmethod
    def fit(cls, df: DataFrame, spec: FeatureSpec) -> FeatureTransform:
        """Fit the scaler statistics and vocabulary concurrently, each in one pass over ``df``.

        Pre-indexed ids and already transformed numeric columns do not need a pass.
        """
        spec.check(df)
        tokens = {
            name: token for name, token in spec.tokens().items() if name not in spec.ids
        }
        scales, vocabulary = run_concurrently(
            df.sparkSession,
            lambda: {} if spec.transformed else fit_scales(df, spec.numeric),
            lambda: Vocabulary.fit(df, tokens).with_identities(spec.ids),
        )
        return cls(spec, scales, vocabulary)

    def dense_columns(self) -> dict[str, Column]:
        """Return the expression for each column in ``spec.dense_names``."""
        if self.spec.transformed:
            return {name: column(name) for name in self.spec.numeric}
        scaled_cols = {}
        for name in self.spec.numeric:
            scaled_cols[name + UNIT_RANGE_SUFFIX] = self.scales[name].to_unit_range(
                column(name)
            )
            scaled_cols[name + Z_SCORE_SUFFIX] = self.scales[name].to_z_score(
                column(name)
            )
        return scaled_cols | build_average_columns(self.spec.numeric, self.spec.divisor)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        spec = self.spec
        spec.check(dataset)
        features = spec.features
        passthrough_cols = [
            (
                finite_or_null(column(name)).alias(name)
                if name == spec.label
                else column(name)
            )
            for name in dataset.columns
            if name not in features
        ]
        return self.vocabulary.apply(dataset, spec.tokens()).select(
            *passthrough_cols,
            *map(column, spec.categorical_names),
            *(expr.alias(name) for name, expr in self.dense_columns().items()),
        )

    def write_into(self, path: str) -> None:
        """Write the table ``vocabulary``, then the spec and statistics as ``transform.json``."""
        self.vocabulary.save(f"{path}/vocabulary")
        scales = {name: asdict(stats) for name, stats in self.scales.items()}
        metadata_file = Location(
            self.vocabulary.table.sparkSession, f"{path}/transform.json"
        )
        metadata_file.write_json({"spec": self.spec.to_json(), "scales": scales})

    @classmethod
    def read_from(cls, spark: SparkSession, path: str) -> FeatureTransform:
        """Read a saved transform. The original training data is not required."""
        metadata = Location(spark, f"{path}/transform.json").read_json()
        scales = {
            name: ScalerStats(**values) for name, values in metadata["scales"].items()
        }
        vocabulary = Vocabulary.load(spark, f"{path}/vocabulary")
        return cls(FeatureSpec.from_json(metadata["spec"]), scales, vocabulary)


class AutoFeatures(Estimator):
    """Fits a :class:`FeatureTransform` inferred from the input schema, standalone or in a pipeline.

    ``categorical`` maps each pre-indexed integer column to its maximum id.
    """

    def __init__(
        self,
        label: str | None = None,
        key: str | None = None,
        divisor: str = DEFAULT_DIVISOR_COL,
        crosses: Sequence[Sequence[str]] = (),
        categorical: Mapping[str, int] | None = None,
    ):
        super().__init__()
        self.label = label
        self.key = key
        self.divisor = divisor
        self.crosses = tuple(map(tuple, crosses))
        self.categorical = dict(categorical or {})

    def spec_for(self, schema: StructType, *, transformed: bool = False) -> FeatureSpec:
        """Build a :class:`FeatureSpec` by applying the configured column roles to ``schema``."""
        require_columns(schema.names, self.categorical)
        annotated_schema = deepcopy(schema)
        for name, max_id in self.categorical.items():
            annotated_schema[name].metadata |= categorical_metadata(max_id + 1)
        return FeatureSpec(
            annotated_schema,
            self.label,
            self.key,
            self.divisor,
            self.crosses,
            transformed,
        )

    def _fit(self, dataset: DataFrame) -> FeatureTransform:
        return FeatureTransform.fit(dataset, self.spec_for(dataset.schema))
