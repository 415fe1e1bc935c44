"""Training the binary and multiclass forests with Spark ML.

Both trainers are ``pyspark.ml`` pipelines, fitted on DataFrames and saved as
``PipelineModel``s, so fitting is distributed (per-node histograms aggregated
over executors) and the saved model loads anywhere Spark runs.

Forest settings are stated, not left to defaults: depth 5, 32 bins, Gini
impurity, bootstrap at rate 1.0, square-root feature subsets, seed 42.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarewatch.functions.features import scorable
from rarewatch.operators.sampling import train_test_parts, undersample_majority
from rarewatch.session import checkpoint_root
from rarewatch.schema import DEFAULT_SEED, FEATURES, SAFE_LABEL

FOREST_SETTINGS = dict(maxDepth=5, maxBins=32, impurity="gini", subsamplingRate=1.0, bootstrap=True, featureSubsetStrategy="sqrt")


def binary_pipeline(
    num_trees: int = 100, seed: int = DEFAULT_SEED, features: list[str] = FEATURES, max_depth: int = FOREST_SETTINGS["maxDepth"]
) -> Pipeline:
    """Assemble the features in order, scale by standard deviation (no centring), fit the forest."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(features), outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True),
            RandomForestClassifier(
                featuresCol="features", labelCol="binary_label", numTrees=num_trees, seed=seed, **{**FOREST_SETTINGS, "maxDepth": max_depth}
            ),
        ]
    )


@dataclass
class BinaryTraining:
    model: PipelineModel
    n_threat: int
    n_safe: int
    n_set_aside: int


def balanced_rows(
    usable: DataFrame, seed: int = DEFAULT_SEED, safe: str = SAFE_LABEL, checkpoint: bool = True, features: list[str] = FEATURES
) -> DataFrame:
    """Features and binary_label of the scorable rows to train on, with safe rows undersampled to the threat count.

    The rows are checkpointed to the shared checkpoint folder: a forest makes many passes over them, and a lost
    executor then recomputes from the checkpoint, not from the full table.
    """
    balanced = undersample_majority(usable, seed=seed, safe=safe).select(*features, "binary_label")
    if checkpoint:
        checkpoint_root(usable.sparkSession)
        balanced = balanced.checkpoint(eager=True)
    return balanced


def train_binary(
    records: DataFrame, num_trees: int = 100, seed: int = DEFAULT_SEED, safe: str = SAFE_LABEL, checkpoint: bool = True,
    max_depth: int = FOREST_SETTINGS["maxDepth"], features: list[str] = FEATURES,
) -> BinaryTraining:
    """Undersample safe rows to the threat count and fit scaler and forest on the kept rows.

    Rows with a missing or NaN feature are set aside (and counted) before balancing.
    """
    ok = scorable()
    n_set_aside = records.filter(~ok).count()
    balanced = balanced_rows(records.filter(ok), seed, safe, checkpoint, features)
    counts = balanced.agg(
        F.count_if(F.col("binary_label") == 1).alias("n_threat"), F.count_if(F.col("binary_label") == 0).alias("n_safe")
    ).collect()[0]
    model = binary_pipeline(num_trees, seed, features, max_depth).fit(balanced)
    return BinaryTraining(model, int(counts.n_threat), int(counts.n_safe), int(n_set_aside))


@dataclass
class MulticlassTraining:
    model: PipelineModel
    n_train: int
    n_test: int
    test_accuracy: float | None


def train_multiclass(records: DataFrame, num_trees: int = 20, seed: int = DEFAULT_SEED, checkpoint: bool = True) -> MulticlassTraining:
    """Seeded 80/20 split; fit label index, assembler and forest on the training part
    (no balancing, no scaling); held-out accuracy on the test part.

    The label index is fitted on training labels only (most frequent first,
    ties by code point) and then set to give unseen labels an extra index, so
    the forest has one class per training label and a test row with a new
    label always counts as an error. Rows with a missing feature or a null
    label are left out.
    """
    usable = records.filter(scorable() & F.col("label").isNotNull())
    parts = train_test_parts(usable, seed=seed).select("record_id", *FEATURES, "label", "part")
    if checkpoint:
        checkpoint_root(records.sparkSession)
        parts = parts.checkpoint(eager=True)
    train = parts.filter(F.col("part") == "train")
    test = parts.filter(F.col("part") == "test")
    indexer = StringIndexer(inputCol="label", outputCol="label_index", stringOrderType="frequencyDesc",
                            handleInvalid="error").fit(train)
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="label_index", numTrees=num_trees, seed=seed, **FOREST_SETTINGS
    ).fit(assembler.transform(indexer.transform(train)))
    indexer.setHandleInvalid("keep")
    model = PipelineModel(stages=[indexer, assembler, forest])
    stats = model.transform(test).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(F.col("prediction") == F.col("label_index")).alias("right"),
    ).collect()[0]
    n_train = train.count()
    accuracy = stats.right / stats.n_test if stats.n_test else None
    return MulticlassTraining(model, int(n_train), int(stats.n_test), accuracy)
