"""Feature checks and packing.

A record is scorable when all eight features are present and not NaN. Models
never see other rows; jobs route them to a side output instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rarewatch.schema import DOUBLE_FEATURES, FEATURES


def is_bad(feature: str, prefix: str = "") -> Column:
    """True when the feature is null, or NaN for the two real-valued features."""
    c = F.col(prefix + feature)
    if feature in DOUBLE_FEATURES:
        return c.isNull() | F.isnan(c)
    return c.isNull()


def is_present(feature: str, prefix: str = "") -> Column:
    """Non-null and, for doubles, not NaN."""
    return ~is_bad(feature, prefix)


def scorable(features: list[str] = FEATURES, prefix: str = "") -> Column:
    cond = F.lit(True)
    for f in features:
        cond = cond & is_present(f, prefix)
    return cond


def first_bad(features: list[str] = FEATURES, prefix: str = "") -> Column:
    """Name of the first null or NaN feature in feature order, or null."""
    return F.coalesce(*[F.when(is_bad(f, prefix), F.lit(f)) for f in features])


def n_bad(features: list[str] = FEATURES, prefix: str = "") -> Column:
    total = F.lit(0)
    for f in features:
        total = total + F.when(is_bad(f, prefix), F.lit(1)).otherwise(F.lit(0))
    return total.cast("int")


def feature_array(features: list[str] = FEATURES, prefix: str = "") -> Column:
    """The features, in order, as an ARRAY<DOUBLE>; integers widen exactly."""
    return F.array(*[F.col(prefix + f).cast("double") for f in features])


def scaled_feature(feature: str, std: float, prefix: str = "") -> Column:
    """raw / std, without centring; 0 when the standard deviation is 0."""
    if std == 0.0:
        return F.lit(0.0)
    return F.col(prefix + feature).cast("double") / F.lit(float(std))
