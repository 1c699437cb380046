"""Making tasks fail on purpose."""

from __future__ import annotations

from pyspark import TaskContext
from pyspark.sql import DataFrame


def inject_task_failures(rows: DataFrame, attempts: int) -> DataFrame:
    """The same rows, but each task dies after giving them all, in its first ``attempts`` tries."""

    def give_then_die(batches):
        yield from batches
        if TaskContext.get().attemptNumber() < attempts:
            raise RuntimeError("executor lost")

    return rows.mapInArrow(give_then_die, rows.schema)
