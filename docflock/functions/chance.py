"""Deterministic pseudo-random numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def deterministic_uniform(seed: int, *key_columns: Column | str) -> Column:
    """Return a uniform value in [0, 1) that depends only on ``seed`` and ``key_columns``.

    Unlike ``rand``, the result is stable across partitionings and task retries.
    """
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_columns), 11) / float(
        2**53
    )
