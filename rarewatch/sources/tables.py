"""Stored tables.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Paths may be any Hadoop-compatible URI.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet dataset; a missing path raises FileNotFoundError naming it."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise FileNotFoundError(f"input not found: {path}") from exc
        raise


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, name))


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored record table: record_id plus the ten record columns."""
    return read_table(spark, data_dir, "address_days")


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages landed from the record topic, in the topic-source layout."""
    return read_table(spark, data_dir, "topic_messages")


def model_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores logged by deployed models."""
    return read_table(spark, data_dir, "model_outputs")


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV export files, one row per physical line."""
    return read_table(spark, data_dir, "export_lines")


def forest_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The node table of the frozen binary forest."""
    return read_table(spark, data_dir, "forest_nodes")


def scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The frozen forest's feature scaler."""
    return read_table(spark, data_dir, "scaler_stats")


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace the dataset at ``path``."""
    df.write.mode("overwrite").parquet(path)
