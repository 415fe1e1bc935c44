"""Feature preparation jobs: packing, fitting the scaler, scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rarewatch.operators import profiles
from rarewatch.operators.forest import scaler_stds
from rarewatch.operators.scoring import assemble_features as assemble, split_scorable
from rarewatch.sources import tables


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """record_id and the eight features as an array; rows set aside are on ``.set_aside`` of
    :func:`rarewatch.operators.scoring.assemble_features`."""
    return assemble(tables.records(spark, data_dir)).scorable


def fit_feature_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample standard deviation of each feature over the scorable rows."""
    return profiles.fit_feature_scaler(split_scorable(tables.records(spark, data_dir)).scorable)


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorable rows divided by the stored scaler's standard deviations."""
    stds = scaler_stds(tables.scaler_stats(spark, data_dir))
    return profiles.scale_with_stats(split_scorable(tables.records(spark, data_dir)).scorable, stds)
