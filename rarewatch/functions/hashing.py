"""Seeded, key-based randomness.

Every random step draws from a hash of (purpose, seed, row key) instead of a
per-partition generator, so the same seed and input give the same result under
any partitioning, after a retry, and on any cluster size. A distinct purpose
string per step keeps the draws independent (the rows kept by undersampling
are not also the rows put in the training part).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2**53)


def _xxhash(keys: list[str | Column], seed: int, purpose: str) -> Column:
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.xxhash64(F.lit(purpose), F.lit(int(seed)), *cols)


def hash_key(keys: list[str | Column], seed: int, purpose: str) -> Column:
    """A non-negative 63-bit pseudo-random integer per row."""
    return F.shiftrightunsigned(_xxhash(keys, seed, purpose), 1)


def uniform(keys: list[str | Column], seed: int, purpose: str) -> Column:
    """A pseudo-random double in [0, 1) per row: 53 hash bits, exactly representable."""
    return F.shiftrightunsigned(_xxhash(keys, seed, purpose), 11).cast("double") / F.lit(_TWO_POW_53)
