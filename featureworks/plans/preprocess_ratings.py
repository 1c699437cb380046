"""Convert raw ratings CSV files to a sparse user-item matrix and its transpose.

Each run publishes one timestamped directory::

    lines/outcome=accepted, lines/outcome=quarantine    parsed and rejected lines
    lines/_counts.json                                  line counts by outcome
    transform.json                                      the row-to-cell transform
    transformed/_schema.json                            the schema of a cell
    indices_for_keys/{text,records}                     one sparse row per user
    keys_for_indices/{text,records}                     one sparse row per item
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from featureworks.functions.columns import require_columns
from featureworks.functions.numbers import ScalerStats
from featureworks.operators.interactions import ColumnRoles, transpose
from featureworks.operators.sparse_rows import chunk_cells, group_cells, explode_rows
from featureworks.operators.statistics import fit_scales
from featureworks.runtime.files import Location
from featureworks.runtime.parallel import run_concurrently
from featureworks.sources.csv import Dialect, read_csv
from featureworks.sources.csv_schema import read_header
from featureworks.sources.paths import Paths
from featureworks.sources.publish import VersionedOutput
from featureworks.sources.sparse_files import (
    RECORDS,
    read_sparse_records,
    write_both_formats,
)
from featureworks.sources.tfrecord import write_schema

# Directory names for the per-user and per-item sparse rows.
BY_USER, BY_ITEM = ORIENTATIONS = ("indices_for_keys", "keys_for_indices")

# Default column names of a ratings file.
DEFAULT_ROLES = ColumnRoles(keys="userId", indices="movieId", values="rating")

# Default maximum record length for the CLI commands.
MAX_ROW_LENGTH = 100_000

# Spreadsheets can export integer ids as floats, e.g. 17.0.
RATINGS_DIALECT = Dialect(cut_fractions=True)


@dataclass(frozen=True)
class CellTransform:
    """Converts rows to matrix cells, scaling values to [0, 1] if there is a fitted ``scale``."""

    roles: ColumnRoles
    scale: ScalerStats | None = None

    def apply(self, df: DataFrame) -> DataFrame:
        """Return one cell for each row that has both ids and a finite value."""
        cells = self.roles.rated_cells(df)
        if self.scale is None:
            return cells
        return cells.withColumn("values", self.scale.to_unit_range(col("values")))

    def save(self, folder: Location) -> None:
        """Write the transform to ``folder`` as JSON."""
        (folder / "transform.json").write_json(asdict(self))

    @classmethod
    def load(cls, folder: Location) -> CellTransform:
        """Load the transform saved in ``folder`` so it can be applied to new ratings."""
        config = (folder / "transform.json").read_json()
        return cls(
            ColumnRoles(**config["roles"]),
            config["scale"] and ScalerStats(**config["scale"]),
        )


def preprocess_ratings(
    spark: SparkSession,
    paths: Paths,
    output_dir: str,
    roles: ColumnRoles = DEFAULT_ROLES,
    *,
    other_types: Mapping[str, DataType] | None = None,
    dialect: Dialect = RATINGS_DIALECT,
    scale_values: bool = False,
    max_row_length: int | None = None,
) -> Location:
    """Preprocess the ratings and return the directory published under ``output_dir``.

    Args:
        other_types: Required types for columns not in ``roles``, which default to string.
        scale_values: Scale the values to [0, 1].
        max_row_length: Split longer rows into multiple records. Required when an item has more
            ratings than fit in one record.
    """
    role_types = {
        roles.keys: LongType(),
        roles.indices: LongType(),
        roles.values: DoubleType(),
    }
    columns = read_header(spark, paths, dialect) or list(role_types)
    require_columns(columns, role_types)
    types = {**(other_types or {}), **role_types}
    schema = StructType(
        [
            StructField(name, types.get(name, StringType()), name not in role_types)
            for name in columns
        ]
    )

    def write(staging: Location) -> None:
        lines = read_csv(spark, paths, schema, dialect).store((staging / "lines").path)
        ratings = lines.rows()
        scale = (
            fit_scales(ratings, [roles.values])[roles.values] if scale_values else None
        )
        transform = CellTransform(roles, scale)
        cells = transform.apply(ratings)
        run_concurrently(
            spark,
            partial(_write_orientation, cells, staging / BY_USER, max_row_length),
            partial(
                _write_orientation, transpose(cells), staging / BY_ITEM, max_row_length
            ),
        )
        transform.save(staging)
        write_schema(spark, (staging / "transformed").path, cells.schema)

    return VersionedOutput(spark, output_dir).publish(write)


def read_cells(folder: Location) -> DataFrame:
    """Read the matrix cells from the per-user record shards published in ``folder``."""
    return explode_rows(
        read_sparse_records(folder.spark, (folder / BY_USER / RECORDS).path)
    )


def _write_orientation(
    cells: DataFrame, folder: Location, max_row_length: int | None
) -> None:
    grouped_df = (
        chunk_cells(cells, max_row_length) if max_row_length else group_cells(cells)
    )
    write_both_formats(grouped_df, folder)
