"""Training jobs: the balanced binary forest and the multiclass forest, with their
saved models, scores and evaluations."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarewatch.functions import labels as L
from rarewatch.functions.alerts import certainty
from rarewatch.functions.features import scorable
from rarewatch.operators import training as ops
from rarewatch.operators import validation
from rarewatch.operators.evaluation import binary_evaluation
from rarewatch.operators.forest import tables_of_forest
from rarewatch.operators.history import PAST_COLUMNS, with_past
from rarewatch.operators.sampling import train_test_parts
from rarewatch.operators.scoring import with_alerts
from rarewatch.operators.validation import backtest_by_year, tune_binary
from rarewatch.plans.common import frozen_model
from rarewatch.plans.csv_jobs import ingest_csv
from rarewatch.schema import DEFAULT_SEED, FEATURES
from rarewatch.session import run_folder
from rarewatch.sources import tables

log = logging.getLogger(__name__)


def train_binary_forest_to(spark: SparkSession, data_dir: str, model_path: str, num_trees: int = 100,
                           seed: int = DEFAULT_SEED) -> tuple[PipelineModel, DataFrame]:
    """Balance, fit scaler and forest, save the model (replacing ``model_path``).

    Returns the model and a one-row table of the balanced class counts.
    """
    result = ops.train_binary(tables.records(spark, data_dir), num_trees=num_trees, seed=seed)
    log.info("binary training: %d rows set aside for missing or NaN features", result.n_set_aside)
    result.model.write().overwrite().save(model_path)
    counts = spark.createDataFrame([(result.n_threat, result.n_safe)], "n_threat BIGINT, n_safe BIGINT")
    return result.model, counts


def train_binary_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_binary_forest_to(spark, data_dir, f"{run_folder(spark, 'binary_model')}/model")[1]


def train_score_alerts_to(spark: SparkSession, data_dir: str, model_path: str) -> DataFrame:
    """Train and save the binary model, load it back, then list every scorable record's Status and Certainty."""
    train_binary_forest_to(spark, data_dir, model_path)
    model = PipelineModel.load(model_path)
    rows = tables.records(spark, data_dir).filter(scorable())
    return with_alerts(model.transform(rows)).select("record_id", "address", "label", "Status", "Certainty")


def train_score_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_score_alerts_to(spark, data_dir, f"{run_folder(spark, 'binary_model')}/model")


def train_then_evaluate_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the balanced model, then accuracy % and weighted F1 over every scorable record."""
    model, _ = train_binary_forest_to(spark, data_dir, f"{run_folder(spark, 'binary_model')}/model")
    rows = tables.records(spark, data_dir).filter(scorable()).withColumn("truth", L.binary_label())
    return binary_evaluation(model.transform(rows)).select("n_scored", "accuracy_pct", "f1")


def train_multiclass_forest_to(spark: SparkSession, data_dir: str, model_path: str) -> DataFrame:
    """Fit the multiclass forest, save label index, assembler and forest as one model; held-out accuracy."""
    result = ops.train_multiclass(tables.records(spark, data_dir))
    result.model.write().overwrite().save(model_path)
    return spark.createDataFrame(
        [(result.n_train, result.n_test, result.test_accuracy)], "n_train BIGINT, n_test BIGINT, test_accuracy DOUBLE"
    )


def train_multiclass_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_multiclass_forest_to(spark, data_dir, f"{run_folder(spark, 'multiclass_model')}/model")


def multiclass_score_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most likely label and class probabilities for every scorable record."""
    model = ops.train_multiclass(tables.records(spark, data_dir)).model
    labels = list(model.stages[0].labels)
    rows = tables.records(spark, data_dir).filter(scorable())
    scored = model.transform(rows)
    names = F.array(*[F.lit(x) for x in labels])
    return scored.select(
        "record_id",
        "label",
        F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted_label"),
        vector_to_array(F.col("probability")).alias("probability"),
    )


def backtest_binary_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the binary model, trained on the past, catches the threats of each following year."""
    return backtest_by_year(tables.records(spark, data_dir))


def tune_binary_forest_to(spark: SparkSession, data_dir: str, model_path: str) -> DataFrame:
    """Choose the forest's size and depth, save the winner (replacing ``model_path``) and return how the candidates did."""
    tuned = tune_binary(tables.records(spark, data_dir))
    tuned.model.write().overwrite().save(model_path)
    return tuned.report


def tune_binary_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return tune_binary_forest_to(spark, data_dir, f"{run_folder(spark, 'tuned_model')}/model")


def review_safe_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records labelled safe, ranked by how much they look like threats to a model that never saw their address."""
    return validation.review_safe_labels(tables.records(spark, data_dir))


def retrain_promote_model_to(spark: SparkSession, data_dir: str, served_dir: str) -> DataFrame:
    """Retrain the binary model and serve it if it is better: then its node and scaler tables replace those in served_dir."""
    promoted, report = validation.compare_and_promote(tables.records(spark, data_dir), frozen_model(spark, served_dir))
    if promoted is not None:
        nodes, scaler = tables_of_forest(promoted)
        tables.write_parquet(nodes, tables.table_path(served_dir, "forest_nodes"))
        tables.write_parquet(scaler, tables.table_path(served_dir, "scaler_stats"))
    return report


def retrain_promote_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comparison of the stored model with a retrained one; a copy of the stored model is what may be replaced."""
    served = run_folder(spark, "served_model")
    for name in ("forest_nodes", "scaler_stats"):
        tables.write_parquet(tables.read_table(spark, data_dir, name), tables.table_path(served, name))
    return retrain_promote_model_to(spark, data_dir, served)


def train_address_history_to(spark: SparkSession, data_dir: str, model_path: str, num_trees: int = 100) -> DataFrame:
    """Train the binary model with and without what each address did before, save the former (replacing ``model_path``), and score every record with both."""
    kept = ["record_id", "label", "part", *FEATURES, *PAST_COLUMNS]
    # A model needs a number where an address has no past.
    filled = {f"known_{c}": F.coalesce(c, F.lit(-1)).cast("double") for c in PAST_COLUMNS}
    path = f"{run_folder(spark, 'address_history')}/rows"
    tables.write_parquet(train_test_parts(with_past(tables.records(spark, data_dir)).where(scorable())).select(*kept).withColumns(filled), path)
    rows = spark.read.parquet(path)
    train = rows.where("part = 'train'")
    plain = ops.train_binary(train, num_trees).model
    with_history = ops.train_binary(train, num_trees, features=[*FEATURES, *filled]).model
    with_history.write().overwrite().save(model_path)
    for name, model in (("Certainty", plain), ("Certainty_past", with_history)):
        rows = model.transform(rows).select(*rows.columns, certainty(vector_to_array("probability")[1]).alias(name))
    return rows.select("record_id", "label", "part", *PAST_COLUMNS, "Certainty", "Certainty_past")


def train_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_address_history_to(spark, data_dir, f"{run_folder(spark, 'history_model')}/model")


def ingest_train_evaluate_to(spark: SparkSession, csv_path: str, table_path: str, binary_path: str, multiclass_path: str) -> DataFrame:
    """From CSV files to a typed table and two saved models, each replacing what is at its path; one row of how well they do."""
    records = ingest_csv(spark, csv_path, table_path, with_record_id=True)
    binary, families = ops.train_binary(records), ops.train_multiclass(records)
    binary.model.write().overwrite().save(binary_path)
    families.model.write().overwrite().save(multiclass_path)
    judged = binary_evaluation(binary.model.transform(records.where(scorable()).withColumn("truth", L.binary_label())), counts=True)
    return judged.select(
        (F.col("n_scored") + binary.n_set_aside).alias("n_loaded"), F.lit(binary.n_set_aside).cast("long").alias("n_unscorable"), "tp", "fp", "fn", "tn",
        "accuracy_pct", "f1", F.lit(families.test_accuracy).cast("double").alias("multiclass_accuracy"),
    )
