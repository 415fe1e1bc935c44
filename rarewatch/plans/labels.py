"""Label jobs over the stored record table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rarewatch.operators import labels as ops
from rarewatch.sources import tables


def binary_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """record_id and binary_label (0 only for an exact 'white')."""
    return ops.binary_labels(tables.records(spark, data_dir))


def class_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """record_id and side ('safe' / 'threat'); every record on exactly one side."""
    return ops.class_sides(tables.records(spark, data_dir))


def known_threat_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose label names a threat, all columns, null labels dropped."""
    return ops.known_threat_filter(tables.records(spark, data_dir))


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """n_threat and n_safe in one pass."""
    return ops.class_counts(tables.records(spark, data_dir))


def balance_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """n_threat, n_safe and the safe-row keep ratio; an empty class is an error."""
    return ops.balance_ratio(tables.records(spark, data_dir))


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per exact label value."""
    return ops.label_counts(tables.records(spark, data_dir))


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The multiclass label index: most frequent label first."""
    return ops.index_labels(tables.records(spark, data_dir))


def label_hygiene_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels that collide after trimming and lower-casing."""
    return ops.label_hygiene_report(tables.records(spark, data_dir))
