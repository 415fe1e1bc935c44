"""CSV ingest, validation and export jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarewatch.operators.csv_lines import csv_rejects
from rarewatch.schema import RECORD_COLUMNS
from rarewatch.session import run_folder
from rarewatch.sources import tables
from rarewatch.sources.csv_files import read_csv_inferred, read_records_csv, write_records_csv


def ingest_csv(spark: SparkSession, csv_path: str, table_path: str, with_record_id: bool = False) -> DataFrame:
    """Load headered CSV files under the fixed schema (by position) and replace the
    typed Parquet table at ``table_path``; returns the stored table.

    with_record_id adds the unique row key that sampling and training need; it is
    written with the rows, so it stays the same for every later read.
    """
    records = read_records_csv(spark, csv_path)
    if with_record_id:
        records = records.select(F.monotonically_increasing_id().alias("record_id"), "*")
    tables.write_parquet(records, table_path)
    return spark.read.parquet(table_path)


def read_inferred(spark: SparkSession, csv_path: str) -> DataFrame:
    """Headered CSV files with types inferred from the data."""
    return read_csv_inferred(spark, csv_path)


def csv_ingest_rejects_to(spark: SparkSession, data_dir: str, quarantine_path: str) -> DataFrame:
    """Write rejected export lines with their text to ``quarantine_path``; return them without the text."""
    tables.write_parquet(csv_rejects(tables.export_lines(spark, data_dir)), quarantine_path)
    return spark.read.parquet(quarantine_path).select("file", "line_no", "reason", "bad_column")


def csv_ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_ingest_rejects_to(spark, data_dir, f"{run_folder(spark, 'csv_rejects')}/rejects")


def export_records_csv_to(spark: SparkSession, data_dir: str, csv_path: str) -> DataFrame:
    """Write the record table as headered CSV (replacing ``csv_path``) and read it back by position."""
    write_records_csv(tables.records(spark, data_dir), csv_path, RECORD_COLUMNS)
    return read_records_csv(spark, csv_path, multi_line=True)


def export_records_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_records_csv_to(spark, data_dir, f"{run_folder(spark, 'export_records')}/csv")
