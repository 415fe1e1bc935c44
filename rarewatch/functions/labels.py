"""Label predicates.

Label matching is exact: case, blanks and Unicode matter. Two readings of a
null label exist on purpose: for training and class counts it is a threat,
while the known-threat filter drops it (a record with no label names nothing).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rarewatch.schema import SAFE_LABEL


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_safe(label: str | Column = "label", safe: str = SAFE_LABEL) -> Column:
    """True only when the label equals the safe value exactly; null gives false."""
    return F.coalesce(_col(label) == F.lit(safe), F.lit(False))


def safe_filter(label: str | Column = "label", safe: str = SAFE_LABEL) -> Column:
    """Filter form of :func:`is_safe`; a plain equality, so Parquet scans push it down."""
    return _col(label) == F.lit(safe)


def threat_filter(label: str | Column = "label", safe: str = SAFE_LABEL) -> Column:
    """Complement of :func:`safe_filter`: null labels are threats. Pushes down as an OR."""
    lab = _col(label)
    return (lab != F.lit(safe)) | lab.isNull()


def binary_label(label: str | Column = "label", safe: str = SAFE_LABEL) -> Column:
    """0 for an exact safe label, 1 for everything else (null included)."""
    return F.when(is_safe(label, safe), F.lit(0)).otherwise(F.lit(1)).cast("int")


def side(label: str | Column = "label", safe: str = SAFE_LABEL) -> Column:
    """'safe' or 'threat', the two sides every record falls on."""
    return F.when(is_safe(label, safe), F.lit("safe")).otherwise(F.lit("threat"))


def names_threat(label: str | Column = "label", safe: str = SAFE_LABEL) -> Column:
    """A label that names a threat: present and not exactly the safe value."""
    lab = _col(label)
    return lab.isNotNull() & (lab != F.lit(safe))
