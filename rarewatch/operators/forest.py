"""A saved binary forest, given as tables, as an ordinary Spark ML model.

The forest arrives as a node table (one row per tree node) and its scaler as a table of standard
deviations per feature. The nodes are written in the layout that Spark stores its own forest models in,
and loaded from there. So the trees may have any size and depth, Spark broadcasts them once per job, and
the model saves, loads and scores like one that was trained here.

The stages of the pipeline are all Spark's own: scale the features (raw / deviation), assemble them,
score, and drop the helper columns.
"""

from __future__ import annotations

import json
import math
import time

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarewatch.schema import FEATURES
from rarewatch.session import run_folder

# What Spark stores of a tree's node. A split with -1 categories has a threshold.
NODE_DATA = (
    "struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, "
    "gain: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)
FOREST_CLASS = "org.apache.spark.ml.classification.RandomForestClassificationModel"
TREE_CLASS = "org.apache.spark.ml.classification.DecisionTreeClassificationModel"


def _numbered_from_the_root(nodes: pd.DataFrame) -> pd.DataFrame:
    """One tree's reachable nodes, numbered parents first and without gaps, as Spark expects them."""
    row_of = dict(zip(nodes["node_id"], range(len(nodes))))
    left, right = nodes["left_child"].to_numpy(), nodes["right_child"].to_numpy()
    order, links, open_nodes = [], [], [(0, -1, 0)]
    while open_nodes:
        node_id, parent, side = open_nodes.pop()
        if parent >= 0:
            links[parent][side] = len(order)
        row = row_of[node_id]
        if left[row] >= 0:
            open_nodes += [(right[row], len(order), 1), (left[row], len(order), 0)]
        order.append(row)
        links.append([-1, -1])
    out = nodes.iloc[order].assign(node_id=np.arange(len(order)))
    out[["left_child", "right_child"]] = links
    return out


def _metadata(spark: SparkSession, name: str, uid: str, params: dict, **more: int) -> str:
    stamp = {"class": name, "timestamp": int(time.time() * 1000), "sparkVersion": spark.version, "uid": uid}
    return json.dumps({**stamp, "paramMap": params, "defaultParamMap": {}, **more})


def write_forest(nodes: DataFrame, path: str, n_features: int) -> None:
    """Stores a node table as a Spark forest model at a new path.

    Node 0 is a tree's root, and left_child is negative on leaves. Repeated rows count once. A split without
    a feature or threshold sends every row right, as a comparison with null is never true.
    """
    spark = nodes.sparkSession
    columns = ["tree_id", "node_id", "prediction", "impurity", "gain", "left_child", "right_child", "feature_index", "threshold", "class_counts"]
    distinct = nodes.select(*columns).dropDuplicates(["tree_id", "node_id"])
    # A tree is numbered in one task: the model holds whole trees in memory anyway.
    ordered = distinct.groupBy("tree_id").applyInPandas(_numbered_from_the_root, distinct.schema)
    inner, blind = F.col("left_child") >= 0, F.col("feature_index").isNull() | F.col("threshold").isNull()
    split = F.struct(
        F.when(inner, F.coalesce("feature_index", F.lit(0))).otherwise(-1),
        F.when(inner, F.array(F.when(blind, F.lit(math.nan)).otherwise(F.col("threshold")))).otherwise(F.array().cast("array<double>")),
        F.lit(-1),
    )
    total = F.aggregate("class_counts", F.lit(0.0), lambda a, x: a + x)
    data = F.struct(
        "node_id", F.coalesce("prediction", F.lit(0.0)), F.coalesce("impurity", F.lit(0.0)), "class_counts", total.cast("long"),
        F.coalesce("gain", F.lit(-1.0)), "left_child", "right_child", split,
    )
    ordered.select(F.col("tree_id").cast("int").alias("treeID"), data.cast(NODE_DATA).alias("nodeData")).write.parquet(f"{path}/data")

    tree = F.lit(_metadata(spark, TREE_CLASS, "saved_tree", {"impurity": "gini"}))
    trees = nodes.select(F.col("tree_id").cast("int").alias("_1")).distinct()
    trees.select("_1", tree.alias("_2"), F.lit(1.0).alias("_3")).write.parquet(f"{path}/treesMetadata")
    size = nodes.agg(F.count_distinct("tree_id").alias("trees"), F.max(F.size("class_counts")).alias("classes")).first()
    about = _metadata(
        spark, FOREST_CLASS, "saved_forest", {"impurity": "gini", "featuresCol": "scaled", "rawPredictionCol": "raw_prediction"},
        numFeatures=n_features, numClasses=max(2, size.classes or 0), numTrees=size.trees,
    )
    spark.createDataFrame([(about,)], "value string").coalesce(1).write.text(f"{path}/metadata")


def sql_double(v: float) -> str:
    """A SQL literal that parses back to exactly this double."""
    if math.isnan(v) or math.isinf(v):
        return f"CAST('{v!r}' AS DOUBLE)"
    return f"{v!r}D"


def scaler_stds(scaler: DataFrame, n_features: int = len(FEATURES)) -> list[float]:
    """Standard deviation per feature index, for the first n_features."""
    rows = scaler.where(F.col("feature_index").between(0, n_features - 1)).groupBy("feature_index").agg(F.max("std").alias("std")).collect()
    by_index = {int(r.feature_index): float(r.std) for r in rows}
    missing = [i for i in range(n_features) if i not in by_index]
    if missing:
        raise ValueError(f"scaler table lacks feature indices {missing}")
    return [by_index[i] for i in range(n_features)]


def forest_from_tables(nodes: DataFrame, scaler: DataFrame, features: list[str] = FEATURES) -> PipelineModel:
    """The node and scaler tables as a pipeline that adds raw_prediction, probability and prediction."""
    path = f"{run_folder(nodes.sparkSession, 'saved_forest')}/forest"
    write_forest(nodes, path, len(features))
    names = [f"_scaled_{i}" for i in range(len(features))]
    scaled = ["0D" if std == 0 else f"CAST(`{f}` AS DOUBLE) / {sql_double(std)}" for f, std in zip(features, scaler_stds(scaler, len(features)))]
    return PipelineModel(stages=[
        SQLTransformer(statement=f"SELECT *, {', '.join(f'{x} AS {name}' for x, name in zip(scaled, names))} FROM __THIS__"),
        VectorAssembler(inputCols=names, outputCol="scaled", handleInvalid="keep"),
        RandomForestClassificationModel.load(path),
        SQLTransformer(statement=f"SELECT * EXCEPT ({', '.join(names)}, scaled) FROM __THIS__"),
    ])


def tables_of_forest(model: PipelineModel, features: list[str] = FEATURES) -> tuple[DataFrame, DataFrame]:
    """The node and scaler tables of a trained binary pipeline (assembler, scaler, forest), the reverse of forest_from_tables.

    Training multiplies a feature by 1 / deviation, scoring from tables divides it by the deviation. The results differ in
    the last bit, which matters for values that lie on a threshold. So the scaling is moved into the trees: each
    threshold becomes the largest unscaled value that the model lets pass, and the deviations become 1 (0 stays 0).
    """
    scaler, trees = model.stages[1:]
    spark = SparkSession.active()
    path = f"{run_folder(spark, 'trained_forest')}/forest"
    trees.write().save(path)
    inner, trained = F.col("nodeData.leftChild") >= 0, F.get("nodeData.split.leftCategoriesOrThreshold", F.lit(0))
    std = F.get(F.array(*[F.lit(float(s)) for s in scaler.std]), F.col("nodeData.split.featureIndex"))
    middle = trained * std
    near = F.array(*[middle + middle * F.lit(step * 2.0**-53) for step in range(-8, 9)])
    threshold = F.when(std > 0, F.array_max(F.filter(near, lambda x: x * (1 / std) <= trained))).otherwise(trained)
    nodes = spark.read.parquet(f"{path}/data").select(
        F.col("treeID").alias("tree_id"), F.col("nodeData.id").alias("node_id"), "nodeData.prediction", "nodeData.impurity", "nodeData.gain",
        F.col("nodeData.leftChild").alias("left_child"), F.col("nodeData.rightChild").alias("right_child"), F.when(inner, F.col("nodeData.split.featureIndex")).alias("feature_index"),
        F.when(inner, threshold).alias("threshold"), F.col("nodeData.impurityStats").alias("class_counts"),
    )
    return nodes, spark.createDataFrame([(i, f, float(s > 0)) for i, (f, s) in enumerate(zip(features, scaler.std))], "feature_index int, feature string, std double")


def save_model(model: PipelineModel, path: str) -> None:
    """Stores every stage, replacing an earlier model at ``path``."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def feature_importance(nodes: DataFrame, scaler: DataFrame) -> DataFrame:
    """Share of split gain per feature, averaged over trees.

    Per tree, a feature's raw importance is the sum over its split nodes of
    gain times the node's sample count; each tree's importances are scaled to
    sum 1 (trees without informative splits are skipped), summed over trees
    and scaled to sum 1 again. Features never split on get 0.
    """
    splits = nodes.filter((F.col("left_child") >= 0) & F.col("feature_index").isNotNull()).select(
        "tree_id",
        "feature_index",
        (F.col("gain") * F.aggregate("class_counts", F.lit(0.0), lambda acc, x: acc + x)).alias("raw"),
    )
    per_tree = splits.groupBy("tree_id", "feature_index").agg(F.sum("raw").alias("raw"))
    tree_total = Window.partitionBy("tree_id")
    normalised = (
        per_tree.withColumn("tree_total", F.sum("raw").over(tree_total))
        .filter(F.col("tree_total") > 0)
        .groupBy("feature_index")
        .agg(F.sum(F.col("raw") / F.col("tree_total")).alias("total"))
    )
    names = scaler.select(F.col("feature_index").cast("int").alias("feature_index"), "feature")
    joined = names.join(normalised, "feature_index", "left").fillna({"total": 0.0})
    grand = Window.partitionBy()
    return joined.select(
        "feature_index",
        "feature",
        F.coalesce(F.col("total") / F.sum("total").over(grand), F.lit(0.0)).alias("importance"),
    )
