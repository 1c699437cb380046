"""Capture the physical plans of all queries a session runs, including intermediate writes."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plans of the block's actions."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_last_execution_id() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        # Use a single call, because Spark may evict old executions between calls.
        last_execution = status_store.executionsList().lastOption()
        return last_execution.get().executionId() if last_execution.isDefined() else -1

    plans, baseline_id = [], get_last_execution_id()
    yield plans
    executions = map(
        status_store.execution, range(baseline_id + 1, get_last_execution_id() + 1)
    )
    plans.extend(
        entry.get().physicalPlanDescription()
        for entry in executions
        if entry.isDefined()
    )
