"""Validation of raw CSV export lines, one table row per physical line.

Each data line is split at commas outside double quotes, quoted cells are
unquoted, and each cell is checked against its column's type. Lines that would
not load cleanly are reported with the first reason that applies, so a team
can fix exports at the source instead of silently loading nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarewatch.schema import RECORD_FIELDS

# One cell with the comma before it (a line gets one in front of its first cell): a quoted cell ("" is an escaped quote)
# or an unquoted run without commas. Possessive quantifiers keep matching
# linear in the line length.
_CELL = r',("(?:[^"]++|"")*+"|[^,]*+)'
_INT = r"^-?[0-9]+$"
_DOUBLE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def _unquote(cell: Column) -> Column:
    quoted = F.regexp_like(cell, F.lit(r'^".*"$'))
    inner = F.regexp_replace(F.regexp_extract(cell, r'^"(.*)"$', 1), '""', '"')
    return F.when(quoted, inner).otherwise(cell)


def _int_ok(cell: Column) -> Column:
    """Optional minus and digits, within the 32-bit range, checked on the text itself."""
    digits = F.regexp_replace(cell, r"^-?0*", "")
    negative = F.startswith(cell, F.lit("-"))
    limit = F.when(negative, F.lit(str(-INT_MIN))).otherwise(F.lit(str(INT_MAX)))
    in_range = (F.length(digits) < 10) | ((F.length(digits) == 10) & (digits <= limit))
    return F.regexp_like(cell, F.lit(_INT)) & in_range


def _double_ok(cell: Column) -> Column:
    return F.regexp_like(cell, F.lit(_DOUBLE))


def line_cells(lines: DataFrame) -> DataFrame:
    """Data lines (header skipped, one trailing CR dropped) with their raw cells, quotes kept."""
    text = F.regexp_replace(F.col("line"), "\r$", "")
    return (
        lines.filter(F.col("line_no") > 1)
        .select("file", "line_no", "line", text.alias("text"))
        .withColumn("cells", F.regexp_extract_all(F.concat(F.lit(","), "text"), F.lit(_CELL), 1))
    )


def csv_rejects(lines: DataFrame) -> DataFrame:
    """file, line_no, reason ('blank', 'short', 'long', 'bad_value'), bad_column, and the raw line.

    Cells are unquoted once, each checked once, and the first failing column
    picked from the flags, in separate projections so no check runs twice.
    """
    typed = [(i, name, t.typeName()) for i, (name, t) in enumerate(RECORD_FIELDS) if t.typeName() in ("integer", "double")]
    cells = line_cells(lines).select(
        "file", "line_no", "line", "text", F.size("cells").alias("n_cells"),
        *[_unquote(F.get(F.col("cells"), i)).alias(f"_c{i}") for i, _, _ in typed],
    )
    checked = cells.select(
        "file", "line_no", "line", "text", "n_cells",
        *[
            ((F.length(f"_c{i}") > 0) & ~(_int_ok(F.col(f"_c{i}")) if kind == "integer" else _double_ok(F.col(f"_c{i}")))).alias(f"_bad{i}")
            for i, _, kind in typed
        ],
    )
    bad_col = F.coalesce(*[F.when(F.col(f"_bad{i}"), F.lit(name)) for i, name, _ in typed])
    reason = (
        F.when(F.length("text") == 0, F.lit("blank"))
        .when(F.col("n_cells") < 10, F.lit("short"))
        .when(F.col("n_cells") > 10, F.lit("long"))
        .when(bad_col.isNotNull(), F.lit("bad_value"))
    )
    # Rejected lines leave through a generator rather than a filter: a filter
    # on `reason` would be pushed below the projections and repeat the cell
    # parsing inside it.
    rejected = F.when(
        reason.isNotNull(),
        F.array(F.struct(
            reason.alias("reason"),
            F.when(reason == F.lit("bad_value"), bad_col).alias("bad_column"),
        )),
    )
    return checked.select("file", "line_no", "line", F.explode(rejected).alias("r")).select(
        "file", "line_no", "r.reason", "r.bad_column", "line"
    )
