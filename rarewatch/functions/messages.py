"""Encoding records as topic messages and decoding them back.

Decoding is Spark's permissive JSON parser under the fixed record schema:
fields bind by case-sensitive name, unknown fields are ignored, and a field
that does not fit its type (a fraction, a quoted number or an overflow in an
integer field) becomes null on its own while the rest of the message is kept.
A payload that is not a JSON object decodes to all nulls. A bare ``NaN`` is
NaN in a double field, null in an integer field and the text ``"NaN"`` (with
its quotes) in a string field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rarewatch.schema import RECORD_COLUMNS, RECORD_SCHEMA

_PROBE_SCHEMA = "struct<_not_object:string>"


def payload_text(value: str | Column = "value") -> Column:
    """Message bytes read as UTF-8 text."""
    v = F.col(value) if isinstance(value, str) else value
    return v.cast("string")


def decode(value: str | Column = "value") -> Column:
    """The record struct decoded from a message value; null unless the value is one complete JSON object."""
    return F.when(~is_not_object(value), F.from_json(payload_text(value), RECORD_SCHEMA))


def is_blank(value: str | Column = "value") -> Column:
    """Null payload, or text of white space only."""
    text = payload_text(value)
    return text.isNull() | F.regexp_like(text, F.lit(r"(?U)^\s*$"))


def is_not_object(value: str | Column = "value") -> Column:
    """True when the text does not parse as one complete JSON object (bare NaN allowed as a value).

    The parser stops where its outermost value ends, so the text is parsed inside an array and inside
    an object. Whatever follows the first object breaks at least one of the two.
    """
    text = payload_text(value)
    element = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{_PROBE_SCHEMA}>")
    member = F.from_json(F.concat(F.lit('{"_value":'), text, F.lit("}")), _PROBE_SCHEMA, {"columnNameOfCorruptRecord": "_not_object"})
    one_object = (F.size(element) == 1) & F.get(element, F.lit(0)).isNotNull() & member["_not_object"].isNull()
    return ~F.coalesce(one_object & F.regexp_like(text, F.lit(r"^\s*\{")), F.lit(False))


def encode(columns: list[str] = RECORD_COLUMNS) -> Column:
    """One JSON object per row, fields by column name; nulls are left out and NaN is written as "NaN"."""
    return F.to_json(F.struct(*[F.col(c) for c in columns])).cast("binary")
