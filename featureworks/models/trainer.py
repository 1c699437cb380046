"""Data-parallel training of the wide-and-deep regressor.

The prediction is one weight per active wide bucket plus a ReLU network over the dense inputs,
trained jointly on squared error (Cheng et al., 2016). One Spark job per batch would be dominated by
overhead, so an epoch is one job: every shard takes local steps from the shared weights, and the
results are averaged (McMahan et al., 2017).

Averaging would dilute the weight of a rare token across all the shards that never saw it. So shards
report residual sums and counts per bucket instead, which are additive.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
)

from featureworks.models.network import (
    Layer,
    AdamTrainer,
    as_layers,
    as_parameters,
    forward,
    initial_parameters,
    parameter_count,
)
from featureworks.models.step_budget import BudgetedBatches, count_visits
from featureworks.models.training_data import Shard, Shards, TrainingData
from featureworks.models.training_settings import TrainingSettings
from featureworks.runtime.arrays import (
    flatten_lists,
    iter_single_row_batches,
    to_binary,
    to_lists,
)
from featureworks.runtime.limits import BROADCAST_BYTES
from featureworks.runtime.reduce import Finish, tree_merge
from featureworks.runtime.scratch import ScratchTable, temporary_table
from featureworks.runtime.session import create_small_df

# The network is copied to every task; this is 512 MB in single precision.
MAX_PARAMETERS = 1 << 27

# The network is averaged in chunks of this many parameters, one task per chunk.
PARAMETERS_PER_CHUNK = 1 << 19

# Wide weights are passed to Spark in arrays of this length.
_WEIGHTS_PER_LIST = 1 << 16

# An update holds three 8-byte values per wide bucket: its index, residual sum and count.
_WIDE_SUM_COLUMNS = ("buckets", "pulls", "counts")
_UPDATE_SCHEMA = (
    "part long, piece long, rows long, steps long, network binary, "
    "buckets array<long>, pulls array<double>, counts array<double>"
)
_DELTA_SCHEMA = (
    "rows long, steps long, network binary, moved binary, moves array<double>"
)
_ERROR_SCHEMA = "part long, piece long, rows long, squares double"


class ModelWeights(NamedTuple):
    """Weights in the data's original units: layers, and ``feature``, ``token_index``, ``weight``."""

    layers: Sequence[Layer]
    tokens: DataFrame


class BatchUsage(NamedTuple):
    """The number of batches run, their total row count, and the ``visits`` per ``row_key``."""

    steps: int
    rows: int
    visits: DataFrame


@dataclass(frozen=True)
class TrainingState:
    """The state needed to resume training, in training units.

    ``wide`` is an array if the buckets fit within the broadcast limit, and otherwise a materialised
    table of ``bucket`` and ``weight``.
    """

    network: np.ndarray
    wide: np.ndarray | DataFrame
    epoch: int = 0
    steps: int = 0
    rows_seen: int = 0


class Trainer:
    """Advances a :class:`TrainingState` one epoch at a time.

    A table of wide weights is deleted once the next epoch's table is materialised.
    """

    def __init__(self, data: TrainingData, settings: TrainingSettings):
        self.data = data
        self.settings = settings
        self._spark = data.train.table.sparkSession
        self._sizes = (len(data.layout.deep), *settings.hidden_units, 1)
        self._wide_bytes = data.layout.wide_size * len(_WIDE_SUM_COLUMNS) * 8
        self._wide_table: ScratchTable | None = None
        if parameter_count(self._sizes) > MAX_PARAMETERS:
            raise ValueError(
                f"layers of {settings.hidden_units} are too large to copy to tasks"
            )

    def initial_state(self, warm_start: ModelWeights | None = None) -> TrainingState:
        """Initialise weights randomly or from ``warm_start``, whose layer sizes must match."""
        layout, units = self.data.layout, self.data.units
        if warm_start is None:
            network = initial_parameters(self._sizes, self.settings.seed)
            wide_df = create_small_df(self._spark, [], "bucket long, weight double")
        elif (
            tuple(len(weights) for weights, _ in warm_start.layers) == self._sizes[:-1]
        ):
            network = as_parameters(units.into_training(warm_start.layers))
            weight = (col("weight") / units.label_unit).alias("weight")
            wide_df = layout.to_buckets(warm_start.tokens).select("bucket", weight)
        else:
            raise ValueError(
                "the starting weights have other layer sizes than the settings"
            )

        if self._wide_bytes > BROADCAST_BYTES.of(self._spark):
            self._wide_table = ScratchTable.of(wide_df)
            return TrainingState(network, self._wide_table.rows)
        collected = wide_df.toArrow()
        wide = np.zeros(layout.wide_size)
        wide[collected["bucket"].to_numpy()] = collected["weight"].to_numpy()
        return TrainingState(network, wide)

    def weights(self, state: TrainingState) -> ModelWeights:
        """Convert ``state`` to model weights in the data's original units."""
        if not np.isfinite(state.network).all():
            raise ArithmeticError("training diverged; try a lower learning rate")
        wide = state.wide
        if isinstance(wide, np.ndarray):
            wide = F.broadcast(_wide_weights_to_df(self._spark, wide))
        weight = (col("weight") * self.data.units.label_unit).cast("float")
        return ModelWeights(
            self.data.units.out_of_training(as_layers(state.network, self._sizes)),
            self.data.layout.to_tokens(wide.withColumn("weight", weight)),
        )

    def is_finished(self, state: TrainingState) -> bool:
        """Return whether the epoch or step limit has been reached."""
        max_steps = self.settings.max_steps or math.inf
        return state.epoch >= self.settings.epochs or state.steps >= max_steps

    def run_epoch(self, state: TrainingState) -> TrainingState:
        """Train on every row once, or on as many as the remaining step budget allows."""
        settings, wide = self.settings, state.wide
        shards = (
            self._budgeted.of_epoch(state.epoch)
            if settings.max_steps
            else self.data.train
        )
        train_fn = _ShardTask(self._sizes, settings, state.epoch).train

        def sum_updates(
            df: DataFrame, wide_bytes: int, finish: Finish | None = None
        ) -> pa.Table:
            shard_bytes = state.network.nbytes + wide_bytes
            chunk_bytes = state.network[:PARAMETERS_PER_CHUNK].nbytes + wide_bytes
            return tree_merge(
                df, _sum_partials, shards.parts, shard_bytes, chunk_bytes, finish
            )

        with self._on_shards(shards, state, train_fn, _UPDATE_SCHEMA) as updates_df:
            if isinstance(wide, DataFrame):
                with temporary_table(updates_df) as staged_df:
                    total = sum_updates(
                        staged_df.drop(*_WIDE_SUM_COLUMNS), wide_bytes=0
                    )
                    wide = self._replaced(
                        wide,
                        _update_wide_weights(wide, staged_df, settings.wide_inertia),
                    )
            else:
                to_deltas = Finish(
                    partial(_to_weight_deltas, settings.wide_inertia), _DELTA_SCHEMA
                )
                total = sum_updates(updates_df, self._wide_bytes, to_deltas)
                updated_mask = np.unpackbits(
                    np.frombuffer(total["moved"][0].as_py(), np.uint8)
                )
                wide = wide.copy()
                wide[np.flatnonzero(updated_mask)] += flatten_lists(total["moves"])

        rows = total["rows"][0].as_py()
        steps = total["steps"][0].as_py()
        network = np.concatenate(list(_decode_networks(total))) / np.float32(rows)
        return TrainingState(
            network, wide, state.epoch + 1, state.steps + steps, state.rows_seen + rows
        )

    def evaluate(
        self, state: TrainingState, *, whole: bool = False
    ) -> tuple[int, float | None]:
        """Return the number of eval rows scored and their RMSE (``None`` if not finite).

        If ``whole`` is set, every eval row is scored once, regardless of the step budget.
        """
        shards = self.data.held_out if whole else self._eval_shards
        if not shards.rows:
            return 0, None
        task = _ShardTask(self._sizes, self.settings, state.epoch)
        with self._on_shards(shards, state, task.evaluate, _ERROR_SCHEMA) as errors_df:
            [total] = tree_merge(
                errors_df, _sum_partials, shards.parts, 8 * len(errors_df.columns)
            ).to_pylist()
        rmse = math.sqrt(total["squares"] / total["rows"]) * self.data.units.label_unit
        return total["rows"], rmse if math.isfinite(rmse) else None

    def usage(self, state: TrainingState) -> tuple[BatchUsage, BatchUsage]:
        """Return the batch usage of training up to ``state``, and that of one evaluation."""
        if self.settings.max_steps:
            visits_df = count_visits(
                self._budgeted.table.where(col("epoch") < state.epoch)
            )
        else:
            epoch_visits_df = count_visits(self.data.train.table)
            visits_df = epoch_visits_df.withColumn(
                "visits", col("visits") * state.epoch
            )
        eval_df = self._eval_shards.table
        num_batches = ceil(col("rows") / self.settings.eval_batch_size)
        steps, rows = eval_df.agg(F.sum(num_batches), F.sum("rows")).first()
        train_usage = BatchUsage(state.steps, state.rows_seen, visits_df)
        return train_usage, BatchUsage(steps or 0, rows or 0, count_visits(eval_df))

    @cached_property
    def _budgeted(self) -> BudgetedBatches:
        return self._draw(
            self.data.train, self.settings.max_steps, self.settings.batch_size
        )

    @cached_property
    def _eval_shards(self) -> Shards:
        shards = self.data.held_out
        settings = self.settings
        if not settings.eval_steps:
            return shards
        return self._draw(
            shards, settings.eval_steps, settings.eval_batch_size
        ).of_all_epochs()

    def _draw(self, shards: Shards, steps: int, batch_size: int) -> BudgetedBatches:
        epochs = self.settings.epochs
        seed = self.settings.seed
        return BudgetedBatches.draw(
            shards, self.data.layout, steps, batch_size, epochs, seed
        )

    def _replaced(self, wide_df: DataFrame, updated_df: DataFrame) -> DataFrame:
        """Materialise ``updated_df``, and delete ``wide_df`` if this trainer owns it."""
        previous, self._wide_table = self._wide_table, ScratchTable.of(updated_df)
        if previous and previous.rows is wide_df:
            previous.free()
        return self._wide_table.rows

    @contextmanager
    def _on_shards(
        self,
        shards: Shards,
        state: TrainingState,
        shard_fn: Callable[[Shard, np.ndarray, np.ndarray], list[dict]],
        schema: str,
    ) -> Iterator[DataFrame]:
        """Map ``shard_fn`` over the shards, passing the network and each shard's wide weights."""
        shards_df, wide = shards.table, state.wide
        if isinstance(wide, DataFrame):
            shards_df = _join_shard_weights(shards, wide)
            wide = None
        broadcast = self._spark.sparkContext.broadcast((state.network, wide))

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            network, all_wide = broadcast.value
            for row in iter_single_row_batches(batches):
                shard = Shard.of(row)
                shard_wide = (
                    flatten_lists(row["own"])
                    if all_wide is None
                    else all_wide[shard.buckets]
                )
                with np.errstate(over="ignore", invalid="ignore"):
                    results = shard_fn(shard, network, np.append(shard_wide, 0.0))
                yield from map(pa.record_batch, results)

        try:
            yield shards_df.mapInArrow(process_partition, schema)
        finally:
            broadcast.destroy()


@dataclass(frozen=True)
class _ShardTask:
    """Per-shard training and evaluation. Results depend only on the inputs, so retries match."""

    sizes: Sequence[int]
    settings: TrainingSettings
    epoch: int

    def train(self, shard: Shard, network: np.ndarray, wide: np.ndarray) -> list[dict]:
        """Train on the shard and return the network, weighted by row count, in chunks.

        ``pulls`` holds each bucket's sum of the residuals its rows would have had under its initial
        weight. The weight is updated from that sum after each batch, using the same rule that is
        later applied across all shards.
        """
        settings = self.settings
        rng = np.random.default_rng([settings.seed, self.epoch, shard.part])
        order = rng.permutation(len(shard.labels))
        network = network.copy()
        adam = AdamTrainer(network, self.sizes, settings.dropout, rng)
        residual_sums, counts = np.zeros((2, len(wide)))

        def train_batch(start: int) -> None:
            batch = order[start : start + settings.batch_size]
            slots = shard.slots[batch]
            deltas = residual_sums[slots] / (counts[slots] + settings.wide_inertia)
            targets = (shard.labels[batch] - (wide[slots] + deltas).sum(axis=1)).astype(
                np.float32
            )
            residuals = adam.step(
                shard.deep[batch], targets, settings.rate_in(self.epoch)
            )
            np.add.at(residual_sums, slots, residuals[:, None] + deltas)
            np.add.at(counts, slots, 1.0)
            # The last slot is padding, so its weight must stay zero.
            residual_sums[-1] = 0.0

        starts = range(0, len(order), settings.batch_size)
        num_full_batches = len(order) // settings.batch_size
        with adam.skipping_closed_units(num_full_batches, settings.batch_size):
            for start in starts[:num_full_batches]:
                train_batch(start)
        if num_full_batches < len(starts):
            train_batch(starts[-1])

        network *= len(order)
        chunks = np.split(
            network, range(PARAMETERS_PER_CHUNK, len(network), PARAMETERS_PER_CHUNK)
        )
        wide_sums = dict(
            zip(_WIDE_SUM_COLUMNS, (shard.buckets, residual_sums[:-1], counts[:-1]))
        )
        return [
            {
                "part": [shard.part],
                "piece": [index],
                "rows": [len(order)],
                "steps": [len(starts)],
                "network": to_binary(chunk, np.array([chunk.nbytes])),
                **{
                    name: [values[:0] if index else values]
                    for name, values in wide_sums.items()
                },
            }
            for index, chunk in enumerate(chunks)
        ]

    def evaluate(
        self, shard: Shard, network: np.ndarray, wide: np.ndarray
    ) -> list[dict]:
        """Return the shard's sum of squared errors."""
        outputs = forward(as_layers(network, self.sizes), shard.deep)
        errors = shard.labels - wide[shard.slots].sum(axis=1) - outputs
        sse = errors @ errors
        return [
            {
                "part": [shard.part],
                "piece": [0],
                "rows": [len(errors)],
                "squares": [sse],
            }
        ]


def _decode_networks(updates: pa.Table) -> Iterator[np.ndarray]:
    return (
        np.frombuffer(value.as_buffer(), np.float32) for value in updates["network"]
    )


def _sum_partials(partials: pa.Table) -> pa.Table:
    """Sum the partial results of several shards: scalars, networks and per-bucket sums."""
    scalar_cols = (
        name
        for name in partials.column_names
        if name not in ("network", *_WIDE_SUM_COLUMNS)
    )
    total = {name: [partials[name].to_numpy().sum()] for name in scalar_cols}
    if "network" in partials.column_names:
        total["network"] = [sum(_decode_networks(partials)).tobytes()]
    if "buckets" in partials.column_names:
        buckets, slots = np.unique(
            flatten_lists(partials["buckets"]), return_inverse=True
        )
        total["buckets"] = [buckets]
        for name in ("pulls", "counts"):
            total[name] = [
                np.bincount(slots, flatten_lists(partials[name])).astype(float)
            ]
    return pa.table(total)


def _to_weight_deltas(inertia: float, total: pa.Table) -> pa.Table:
    """Replace the three per-bucket columns with weight deltas and a bitmap of updated buckets."""
    buckets, residual_sums, counts = (
        flatten_lists(total[name]) for name in _WIDE_SUM_COLUMNS
    )
    updated_bitmap = pa.array(
        [np.packbits(np.bincount(buckets) > 0).tobytes()], pa.binary()
    )
    deltas = pa.array([residual_sums / (counts + inertia)], pa.list_(pa.float64()))
    base_table = total.drop_columns(list(_WIDE_SUM_COLUMNS))
    return base_table.append_column("moved", updated_bitmap).append_column(
        "moves", deltas
    )


def _wide_weights_to_df(spark: SparkSession, wide: np.ndarray) -> DataFrame:
    """Convert the wide weights to a DataFrame of ``bucket`` and ``weight``.

    Tasks explode a few arrays into rows, because Spark traverses local rows at every planning step.
    """
    starts = np.arange(0, len(wide), _WEIGHTS_PER_LIST)
    weights = to_lists(wide, np.diff(starts, append=len(wide)))
    arrays_df = spark.createDataFrame(pa.table({"first": starts, "weights": weights}))
    exploded_df = arrays_df.select(
        "first", posexplode("weights").alias("offset", "weight")
    )
    return exploded_df.select((col("first") + col("offset")).alias("bucket"), "weight")


def _join_shard_weights(shards: Shards, wide_df: DataFrame) -> DataFrame:
    """Join each shard to the weights of its own buckets. A hot bucket is only one row per shard."""
    sorted_pairs = sort_array(collect_list(struct("bucket", "weight")))
    shard_weights_df = (
        shards.table.select("part", explode("buckets").alias("bucket"))
        .join(wide_df, "bucket", "left")
        .fillna(0.0)
        .groupBy("part")
        .agg(sorted_pairs["weight"].alias("own"))
    )
    return shards.table.repartition(shards.parts, "part").join(
        shard_weights_df, "part", "left"
    )


def _update_wide_weights(
    wide_df: DataFrame, updates_df: DataFrame, inertia: float
) -> DataFrame:
    deltas_df = (
        updates_df.select(inline(arrays_zip(*_WIDE_SUM_COLUMNS)))
        .groupBy(col("buckets").alias("bucket"))
        .agg((F.sum("pulls") / (F.sum("counts") + inertia)).alias("move"))
    )
    weight = coalesce("weight", lit(0.0)) + coalesce("move", lit(0.0))
    return wide_df.join(deltas_df, "bucket", "full").select(
        "bucket", weight.alias("weight")
    )
