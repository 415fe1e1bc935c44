"""Sampling jobs over the stored record table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rarewatch.operators import sampling as ops
from rarewatch.schema import DEFAULT_SEED, KEYED_RECORD_SCHEMA, RECORD_COLUMNS
from rarewatch.session import checkpoint_root, run_folder
from rarewatch.sources import tables
from rarewatch.sources.csv_files import read_records_csv, write_records_csv


def undersample_majority(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return ops.undersample_majority(tables.records(spark, data_dir), seed=seed)


def capped_class_sample(spark: SparkSession, data_dir: str, n: int = 50_000, seed: int = DEFAULT_SEED) -> DataFrame:
    return ops.capped_class_sample(tables.records(spark, data_dir), n=n, seed=seed).select("record_id", "side")


def train_test_split(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return ops.train_test_parts(tables.records(spark, data_dir), seed=seed).select("record_id", "part")


def shuffle_rows(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return ops.shuffle_rows(tables.records(spark, data_dir).select("record_id"), seed=seed)


def _write_mixed_sample(records: DataFrame, csv_path: str, n: int, seed: int, key: str) -> DataFrame:
    """Sample and shuffle; write the headered CSV in position order and return the sample with its positions."""
    checkpoint_root(records.sparkSession)
    mixed = ops.mix_capped_sample(records, n=n, seed=seed, key=key).checkpoint(eager=True)
    write_records_csv(mixed.orderBy("position"), csv_path)
    return mixed


def mix_capped_sample_to(spark: SparkSession, input_path: str, csv_path: str, n: int = 50_000,
                         seed: int = DEFAULT_SEED) -> DataFrame:
    """Sample, shuffle and write the headered CSV at ``csv_path`` in position order.

    A missing input path raises FileNotFoundError naming it. Returns the
    sample with its positions.
    """
    mixed = _write_mixed_sample(tables.read_parquet(spark, input_path), csv_path, n, seed, "record_id")
    return mixed.select("position", *[f.name for f in KEYED_RECORD_SCHEMA.fields])


def mix_csv_sample_to(spark: SparkSession, input_path: str, csv_path: str, n: int = 50_000, seed: int = DEFAULT_SEED) -> DataFrame:
    """As mix_capped_sample_to, from headered CSV files, whose rows have no key.

    Their keys come from their content, so neither the choice nor the order depends on how the files are split.
    """
    keyed = f"{run_folder(spark, 'mix_csv_sample')}/records"
    tables.write_parquet(ops.with_content_keys(read_records_csv(spark, input_path)), keyed)
    return _write_mixed_sample(spark.read.parquet(keyed), csv_path, n, seed, "row_key").select("position", *RECORD_COLUMNS)


def mix_capped_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return mix_capped_sample_to(spark, tables.table_path(data_dir, "address_days"),
                                f"{run_folder(spark, 'mix_capped_sample')}/csv")
