"""Certainty and alert status.

The served certainty is the threat probability narrowed to a 32-bit float, and
the threshold test compares that float, widened back, with a double threshold.
So a probability of exactly 0.3 alerts at threshold 0.3 (its float is
0.30000001...), a null never alerts and NaN always does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rarewatch.schema import ALERT_STATUS, SAFE_STATUS, SERVED_THRESHOLD


def certainty(p_threat: Column) -> Column:
    return p_threat.cast("float")


def alerts(certainty_col: Column, threshold: float = SERVED_THRESHOLD) -> Column:
    """True when the widened certainty is strictly above the threshold; null gives false."""
    return F.coalesce(certainty_col.cast("double") > F.lit(float(threshold)), F.lit(False))


def status(certainty_col: Column, threshold: float = SERVED_THRESHOLD) -> Column:
    return F.when(alerts(certainty_col, threshold), F.lit(ALERT_STATUS)).otherwise(F.lit(SAFE_STATUS))
