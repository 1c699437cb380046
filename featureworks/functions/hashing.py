"""Hash-based randomness that is deterministic across retries, runs and partitionings."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, md5, pmod, xxhash64

DEFAULT_SEED = 42
CROSS_BUCKETS = 100


def hash_reaches_threshold(
    threshold: float, *keys: Column, seed: int = DEFAULT_SEED
) -> Column:
    """Return whether the hash of the keys, scaled to [0, 1), is at least ``threshold``.

    The hash is the first 32 bits of the MD5 of ``seed:key:...``. MD5 is used because any database
    or script can reproduce it.
    """
    cutoff = math.ceil(threshold * 2**32)
    hash_input = concat_ws(":", lit(str(seed)), *(key.cast("string") for key in keys))
    # Fixed-width hex strings sort in numeric order, so a string comparison is enough.
    return md5(hash_input) >= f"{cutoff:08x}" if cutoff < 2**32 else lit(False)


def shuffle_key(*keys: Column, seed: int = DEFAULT_SEED) -> Column:
    """Return a 64-bit sort key that orders rows pseudorandomly."""
    return xxhash64(lit(seed), *keys)


def crossed_bucket(*cols: Column, buckets: int = CROSS_BUCKETS) -> Column:
    """Hash an ordered feature cross into ``0..buckets-1``, treating nulls as empty strings."""
    # Each value's hash is seeded with the hash of the preceding values, so boundaries matter.
    filled_cols = (coalesce(col.cast("string"), lit("")) for col in cols)
    return pmod(xxhash64(*filled_cols), lit(buckets)).cast("int")
