"""An exact, hash-aggregatable key for (year, day) pairs.

``min``/``max`` over a struct forces Spark into sort-based aggregation. The
pair is packed instead into a DECIMAL(38,0), ``year * 10**10 + (day + 2**31)``,
which orders exactly like (year, day) for every pair of 32-bit integers and is
a fixed-width aggregation buffer, so the aggregation stays hash-based.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = 10**10
_SHIFT = 2**31
_KEY = "decimal(38,0)"


def day_key(year: str | Column = "year", day: str | Column = "day") -> Column:
    """The packed key, null when either part is null."""
    y = (F.col(year) if isinstance(year, str) else year).cast(_KEY)
    d = (F.col(day) if isinstance(day, str) else day).cast(_KEY)
    return y * F.lit(_SCALE).cast(_KEY) + d + F.lit(_SHIFT).cast(_KEY)


def key_year(key: Column) -> Column:
    return F.floor(key / F.lit(_SCALE).cast(_KEY)).cast("int")


def key_day(key: Column) -> Column:
    return (key - F.floor(key / F.lit(_SCALE).cast(_KEY)) * F.lit(_SCALE).cast(_KEY) - F.lit(_SHIFT).cast(_KEY)).cast("int")
