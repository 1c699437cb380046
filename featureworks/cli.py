"""Preprocess data, tune and train a model, and deliver predictions.

The commands meet in a workspace folder, so each can start from what the one before has stored:
preprocess writes processed/, tune and train write jobs/ and exports/, predict writes predictions/.
Options can also be read from files, given as @name, with one or more options per line.
"""

from __future__ import annotations

import argparse
import logging
import shlex
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from featureworks.functions.hashing import DEFAULT_SEED
from featureworks.models.training_settings import (
    DEFAULT_DROPOUT,
    FIRST_LAYER,
    NUM_LAYERS,
    SCALE_FACTOR,
)
from featureworks.operators.batches import BATCH_SIZE, EPOCHS
from featureworks.operators.features import DEFAULT_DIVISOR_COL
from featureworks.operators.splits import TRAIN_FRACTION
from featureworks.operators.top_k import DEFAULT_TOP_K
from featureworks.plans.commands import MODELS
from featureworks.plans.preprocess_ratings import DEFAULT_ROLES, MAX_ROW_LENGTH
from featureworks.plans.search import TRIALS
from featureworks.runtime.session import build_session
from featureworks.sources.csv import CODECS
from featureworks.sources.datasets import CSV, FORMATS

COMMANDS = ("preprocess", "tune", "train", "predict")


class _Parser(argparse.ArgumentParser):
    def convert_arg_line_to_args(self, arg_line: str) -> list[str]:
        return shlex.split(arg_line, comments=True)


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. All commands share options, so a project needs one options file."""
    parser = _Parser(
        prog="featureworks", description=__doc__, fromfile_prefix_chars="@"
    )
    option = parser.add_argument
    option("command", choices=COMMANDS)
    option("--model", choices=list(MODELS), default="regressor")
    option("--workspace", required=True, help="the folder that the commands share")
    option(
        "--job-dir",
        help="where to train or resume; by default a folder in the workspace",
    )
    option("--verbosity", choices=["DEBUG", "INFO", "WARNING", "ERROR"], default="INFO")

    option = parser.add_argument_group("input").add_argument
    option(
        "--input", nargs="+", help="raw files or patterns; for predict, JSON instances"
    )
    option(
        "--train-files",
        nargs="+",
        help="train on these raw files instead of processed data",
    )
    option(
        "--eval-files",
        nargs="+",
        help="the raw files to evaluate on, with --train-files",
    )
    option(
        "--transformed",
        action="store_true",
        help="these are shards that need no transform",
    )
    option("--input-format", choices=[*FORMATS, "parquet"], default=CSV)
    option(
        "--schema",
        help="column types, such as 'id long, y double'; others are inferred",
    )
    option("--schema-dir", help="the folder with the stored schema of TFRecord shards")
    option("--delimiter", default=",")
    option("--quote", default='"', help="empty for no quoting")
    option("--header", action=argparse.BooleanOptionalAction, default=True)
    option("--missing", default="", help="a token that stands for a gap")
    option("--compression", choices=list(CODECS))

    option = parser.add_argument_group("columns").add_argument
    option("--label", default="y")
    option(
        "--key", help="the identifier that splits rows and is forwarded to predictions"
    )
    option(
        "--divisor",
        default=DEFAULT_DIVISOR_COL,
        help="the count by which *_sum columns are averaged",
    )
    option(
        "--cross",
        nargs="+",
        action="append",
        default=[],
        help="columns to hash together",
    )
    categorical_kwargs = {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("NAME", "MAX_VALUE"),
    }
    option(
        "--categorical",
        **categorical_kwargs,
        help="an integer column of ids from 0, with -1 for none",
    )
    option("--keys", default=DEFAULT_ROLES.keys, help="the user column of ratings")
    option(
        "--indices", default=DEFAULT_ROLES.indices, help="the item column of ratings"
    )
    option("--values", default=DEFAULT_ROLES.values, help="the value column of ratings")
    option("--train-share", type=float, default=TRAIN_FRACTION)
    option("--seed", type=int, default=DEFAULT_SEED)

    option = parser.add_argument_group("regressor").add_argument
    option(
        "--first-layer",
        type=int,
        default=FIRST_LAYER,
        help="units in the first hidden layer",
    )
    option("--num-layers", type=int, default=NUM_LAYERS)
    option(
        "--scale-factor",
        type=float,
        default=SCALE_FACTOR,
        help="how much each layer shrinks",
    )
    option("--dropout", type=float, default=DEFAULT_DROPOUT)
    option("--epochs", type=int, default=EPOCHS)
    option("--batch-size", type=int, default=BATCH_SIZE)
    option("--eval-batch-size", type=int, default=BATCH_SIZE)
    option("--train-steps", type=int, help="the most batches to train on")
    option("--eval-steps", type=int, help="the most batches to evaluate on")
    option("--export", help="predict with this export instead of the newest")

    option = parser.add_argument_group("recommender").add_argument
    option("--scale-values", action="store_true", help="map ratings to 0..1")
    option(
        "--max-row-length",
        type=int,
        default=MAX_ROW_LENGTH,
        help="split longer rows; 0: never",
    )
    option("--vector-length", type=int)
    option("--penalty", type=float)
    option("--unrated-weight", type=float)
    option("--sweeps", type=int)
    option("--top-items", type=int, default=DEFAULT_TOP_K)

    option = parser.add_argument_group("tuning").add_argument
    range_kwargs = {"nargs": 2, "metavar": ("LOW", "HIGH")}
    option("--trials", type=int, default=TRIALS)
    option("--parallel-trials", type=int, default=TRIALS)
    option("--first-layer-range", type=int, **range_kwargs)
    option("--num-layers-range", type=int, **range_kwargs)
    option("--scale-factor-range", type=float, **range_kwargs)
    option("--vector-length-range", type=int, **range_kwargs)
    option("--penalty-range", type=float, **range_kwargs)
    return parser


def run(spark: SparkSession, argv: Sequence[str]) -> str:
    """Run a CLI command in the given Spark session and return its output path."""
    return _dispatch(spark, build_parser().parse_args(argv))


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments, run the command and print its output path."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("featureworks").setLevel(options.verbosity)
    try:
        print(_dispatch(build_session(f"featureworks {options.command}"), options))
    except (ValueError, TypeError, LookupError, OSError, AnalysisException) as exc:
        if options.verbosity == "DEBUG":
            raise
        raise SystemExit(f"featureworks {options.command}: {exc}") from None


def _dispatch(spark: SparkSession, options: argparse.Namespace) -> str:
    return getattr(MODELS[options.model](spark, options), options.command)()
