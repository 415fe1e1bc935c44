"""Shared steps of the table-level jobs."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from rarewatch.operators.forest import forest_from_tables
from rarewatch.sources import tables


def frozen_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The saved binary model: scaler and forest read from their tables."""
    return forest_from_tables(tables.forest_nodes(spark, data_dir), tables.scaler_stats(spark, data_dir))
