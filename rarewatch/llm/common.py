"""Helpers shared by the corpus operators: words, written intermediate tables, JSON files for tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarewatch.session import run_folder

# The ASCII white space that separates words: blank, tab, line feed, vertical tab, form feed, return.
WHITE = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE), "")


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z and leaves every other letter as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Writes the table to a fresh folder under the shared checkpoint folder and reads it back.

    This cuts the lineage, so a lost executor costs one task's work, and gives the planner
    the table's true size, so that a join broadcasts it only below Spark's own threshold.
    """
    path = run_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
