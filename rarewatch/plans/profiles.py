"""Profiles and data-quality reports over the stored record table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rarewatch.operators import profiles as ops
from rarewatch.operators.scoring import unscorable_report
from rarewatch.sources import tables


def address_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.address_activity_profile(tables.records(spark, data_dir))


def address_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.address_label_conflicts(tables.records(spark, data_dir))


def daily_label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.daily_label_summary(tables.records(spark, data_dir))


def family_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.family_year_counts(tables.records(spark, data_dir))


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.feature_summary(tables.records(spark, data_dir))


def feature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.feature_quantiles_approx(tables.records(spark, data_dir))


def distinct_addresses_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.distinct_addresses_approx(tables.records(spark, data_dir))


def duplicate_record_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.duplicate_record_groups(tables.records(spark, data_dir))


def unscorable_records_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return unscorable_report(tables.records(spark, data_dir))
