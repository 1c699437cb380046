"""Shared fixtures for the Spark session and test data."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from featureworks.runtime.limits import Limit
from featureworks.runtime.session import build_session, create_small_df
from tests.odd_tables import (
    LOW_THRESHOLD_CONF,
    write_empty_tables,
    write_edge_case_tables,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a local session that allows two attempts per task so retries can be tested."""
    conf = {"spark.master": "local[*,2]", "spark.sql.shuffle.partitions": "8"}
    session = build_session("featureworks tests", conf)
    session.sparkContext.setLogLevel("OFF")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    """Return the path to the smallest sample dataset."""
    return _sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a sample dataset large enough for model training."""
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write small edge-case tables in which one hot key accounts for a third of the rows."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Write empty tables alongside complete exports."""
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def make(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_small_df(spark, rows, schema)


@pytest.fixture
def set_limit(spark) -> Iterator[Callable[[Limit, int], None]]:
    """Yield a per-test size threshold setter so small inputs can exercise large-data code paths."""
    yield lambda limit, value: spark.conf.set(limit.setting, str(value))
    for limit in LOW_THRESHOLD_CONF:
        spark.conf.unset(limit.setting)


@pytest.fixture
def as_if_huge(set_limit) -> None:
    """Lower all size thresholds for one test."""
    for limit, value in LOW_THRESHOLD_CONF.items():
        set_limit(limit, value)


@pytest.fixture(params=["small", "huge"])
def either_size(request) -> None:
    """Run a test with both default and lowered size thresholds."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


def _sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
