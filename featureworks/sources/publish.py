"""Publish output directories atomically.

Existing output is never overwritten. Rerunning a job publishes a new version, and readers use the
latest complete version.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from featureworks.runtime.files import Location, OwnedPath

# Written after the final rename, because directory renames are not atomic on object stores.
COMPLETE_MARKER = "_COMPLETE"

# Format of the UTC timestamp in version names.
TIMESTAMP_FORMAT = "%Y%m%d_%H%M%S"


@contextmanager
def staged(target: Location) -> Iterator[Location]:
    """Yield a hidden staging directory and commit it to ``target`` if the block succeeds."""
    if target.exists():
        raise FileExistsError(f"{target.path} already exists")
    with _draft(target.parent) as staging_dir:
        yield staging_dir
        _commit_staging_dir(staging_dir, target)


class VersionedOutput:
    """Versions of an output, stored as ``<prefix><timestamp><suffix>`` under ``path``."""

    def __init__(
        self, spark: SparkSession, path: str, prefix: str = "", suffix: str = ""
    ):
        self.root = Location(spark, path)
        self.prefix = prefix
        self.suffix = suffix

    def __getitem__(self, timestamp: str) -> Location:
        return self.root / f"{self.prefix}{timestamp}{self.suffix}"

    def stamps(self) -> list[str]:
        """Return the timestamps of all complete versions, oldest first."""
        return [ts for ts in self._taken() if (self[ts] / COMPLETE_MARKER).exists()]

    def newest(self) -> Location:
        """Return the location of the latest complete version."""
        timestamps = self.stamps()
        if not timestamps:
            raise FileNotFoundError(
                f"nothing complete has been published in {self.root.path}"
            )
        return self[timestamps[-1]]

    def publish(
        self, write_fn: Callable[[Location], object], after: str = ""
    ) -> Location:
        """Run ``write_fn`` on a hidden staging directory, commit it and return the new version.

        The new timestamp sorts after all existing ones and ``after``, regardless of clock skew.
        """
        with _draft(self.root) as staging_dir:
            write_fn(staging_dir)
            target = self[_next_timestamp(max([after, *self._taken()]))]
            _commit_staging_dir(staging_dir, target)
        return target

    def _taken(self) -> list[str]:
        return sorted(
            name.removeprefix(self.prefix).removesuffix(self.suffix)
            for name in self.root.names()
            if name.startswith(self.prefix) and name.endswith(self.suffix)
        )


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Publish ``df`` as the latest version of a Parquet table and read it back."""
    spark = df.sparkSession
    version_dir = VersionedOutput(spark, path).publish(
        lambda staging_dir: df.write.parquet(staging_dir.path, "append")
    )
    return spark.read.schema(df.schema).parquet(version_dir.path)


def _draft(parent: Location) -> AbstractContextManager[OwnedPath]:
    return parent.new_folder("_draft").removed_on_error()


def _commit_staging_dir(staging_dir: OwnedPath, target: Location) -> None:
    staging_dir.rename(target)
    (target / COMPLETE_MARKER).write_bytes(b"")


def _next_timestamp(previous: str) -> str:
    now = datetime.now(timezone.utc).strftime(TIMESTAMP_FORMAT)
    if now > previous:
        return now
    stem, _, counter = previous.rpartition("-")
    if stem and len(counter) == 4 and counter.isdecimal() and counter < "9999":
        return f"{stem}-{int(counter) + 1:04d}"
    return f"{previous}-0001"
