"""CSV record files.

Columns bind by position under the fixed record schema; header names are
ignored. A cell that does not parse as its column's type becomes null while
the row's other cells are kept; missing trailing cells are null and cells past
the tenth are dropped. Quoting follows RFC 4180 (``""`` is one quote inside a
quoted cell), and blanks inside cells are kept on both read and write so that
written files read back to the same strings.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from rarewatch.schema import RECORD_COLUMNS, RECORD_SCHEMA

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8"}


def _missing_path(exc: AnalysisException, path: str) -> None:
    if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
        raise FileNotFoundError(f"input not found: {path}") from exc


def read_records_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Headered CSV files under the fixed ten-column schema, bound by position."""
    try:
        return _read_records_csv(spark, path, multi_line)
    except AnalysisException as exc:
        _missing_path(exc, path)
        raise


def _read_records_csv(spark: SparkSession, path: str, multi_line: bool) -> DataFrame:
    return (
        spark.read.schema(RECORD_SCHEMA)
        .options(**CSV_OPTIONS)
        .option("mode", "PERMISSIVE")
        .option("multiLine", str(multi_line).lower())
        .option("recursiveFileLookup", "true")
        .csv(path)
    )


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Headered CSV files with column types inferred from the data (one extra pass)."""
    try:
        return (
            spark.read.options(**CSV_OPTIONS)
            .option("inferSchema", "true")
            .option("recursiveFileLookup", "true")
            .csv(path)
        )
    except AnalysisException as exc:
        _missing_path(exc, path)
        raise


def write_records_csv(df: DataFrame, path: str, columns: list[str] = RECORD_COLUMNS) -> None:
    """Headered CSV, replacing earlier output. Nulls are empty cells; strings with
    commas, quotes, line breaks or edge blanks are quoted."""
    (
        df.select(*columns)
        .write.mode("overwrite")
        .options(**CSV_OPTIONS)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
