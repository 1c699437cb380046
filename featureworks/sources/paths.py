"""Input path helpers for file readers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, replace, url_decode, when

# One or more file paths, directory paths or glob patterns.
Paths = str | Sequence[str]


def as_list(paths: Paths) -> list[str]:
    """Normalize one or more paths to a list."""
    return [paths] if isinstance(paths, str) else list(paths)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return "".join(f"\\{c}" if c in "\\*?[]{}" else c for c in path)


def source_file_name() -> Column:
    """Return the URL-decoded source file name for each row of a file scan."""
    encoded = col("_metadata.file_name")
    decoded = url_decode(replace(encoded, lit("+"), lit("%2B")))
    return when(encoded.contains("%"), decoded).otherwise(encoded).alias("file_name")
