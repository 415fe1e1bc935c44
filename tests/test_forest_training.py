"""The saved forest against a plain tree walk, model persistence, and training laws."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from rarewatch.functions.features import scorable
from rarewatch.operators import forest, profiles, training
from rarewatch.operators.scoring import score, split_scorable
from rarewatch.plans import frozen_model as plans_frozen
from rarewatch.plans import training as plans_training
from rarewatch.schema import FEATURES
from rarewatch.sources import tables


def walk(nodes, stds, row):
    """Reference scorer: a direct walk of every tree over one record."""
    x = [0.0 if stds[i] == 0 else float(row[f]) / stds[i] for i, f in enumerate(FEATURES)]
    safe = threat = 0.0
    for tree in sorted(nodes):
        n = nodes[tree][0]
        while n["left_child"] >= 0:
            f, t = n["feature_index"], n["threshold"]
            go_left = f is not None and t is not None and x[f] <= t
            n = nodes[tree][n["left_child"] if go_left else n["right_child"]]
        c = n["class_counts"]
        safe += c[0] / sum(c)
        threat += c[1] / sum(c)
    return safe, threat


@pytest.mark.parametrize("where", ["sf0.001", "odd"])
def test_saved_forest_equals_tree_walk(spark, sf0001, odd_dir, where):
    data_dir = sf0001 if where == "sf0.001" else odd_dir
    node_rows = pq.read_table(os.path.join(data_dir, "forest_nodes.parquet")).to_pylist()
    nodes = {}
    for r in node_rows:
        nodes.setdefault(r["tree_id"], {})[r["node_id"]] = r
    stds = {r["feature_index"]: r["std"] for r in pq.read_table(os.path.join(data_dir, "scaler_stats.parquet")).to_pylist()}
    model = forest.forest_from_tables(tables.forest_nodes(spark, data_dir), tables.scaler_stats(spark, data_dir))
    rows = split_scorable(tables.records(spark, data_dir)).scorable
    scored = {r.record_id: r for r in score(model, rows).collect()}
    raw = {r.record_id: r.asDict() for r in rows.collect()}
    assert scored
    for rid, r in scored.items():
        safe, threat = walk(nodes, stds, raw[rid])
        assert r.raw_prediction[0] == pytest.approx(safe, abs=1e-12)
        assert r.raw_prediction[1] == pytest.approx(threat, abs=1e-12)
        assert sum(r.probability) == pytest.approx(1.0)
        assert r.prediction == (1.0 if r.raw_prediction[1] > r.raw_prediction[0] else 0.0)


def test_saved_model_scores_identically(spark, sf0001, tmp_path):
    model = forest.forest_from_tables(tables.forest_nodes(spark, sf0001), tables.scaler_stats(spark, sf0001))
    forest.save_model(model, str(tmp_path / "m"))
    forest.save_model(model, str(tmp_path / "m"))  # replaces the earlier model
    loaded = forest.load_model(str(tmp_path / "m"))
    rows = split_scorable(tables.records(spark, sf0001)).scorable
    a = score(model, rows).select("record_id", F.col("probability").alias("a"))
    b = score(loaded, rows).select("record_id", F.col("probability").alias("b"))
    assert a.join(b, "record_id").filter(F.col("a") != F.col("b")).count() == 0
    assert a.count() == rows.count()


def search_trees(spark, depth: int, n_trees: int):
    """Full binary trees over feature ``day``, numbered level by level; leaf i holds the days from i to i + 1."""
    level = F.floor(F.log2(F.col("id") + 1)).cast("int")
    first, width = F.pow(2, level) - 1, F.pow(2, depth - level)
    inner = F.when(level < depth, F.lit(True))
    place = F.when(level == depth, F.col("id") - first)
    return spark.range(2 ** (depth + 1) - 1).join(spark.range(n_trees).select(F.col("id").alias("tree_id"))).select(
        F.col("tree_id").cast("int"), F.col("id").cast("int").alias("node_id"), F.lit(0.0).alias("prediction"), F.lit(0.0).alias("impurity"), F.lit(None).cast("double").alias("gain"),
        F.coalesce(F.when(inner, 2 * F.col("id") + 1), F.lit(-1)).cast("int").alias("left_child"),
        F.coalesce(F.when(inner, 2 * F.col("id") + 2), F.lit(-1)).cast("int").alias("right_child"),
        F.when(inner, F.lit(1)).alias("feature_index"), F.when(inner, (F.col("id") - first + 0.5) * width - 0.5).alias("threshold"),
        F.array(F.coalesce(place, F.lit(0.0)), F.lit(2.0**depth) - F.coalesce(place, F.lit(0.0))).alias("class_counts"),
    )


def test_forest_of_over_200_000_nodes(spark):
    nodes, scaler = search_trees(spark, 14, 8), spark.createDataFrame([(i, 1.0) for i in range(8)], "feature_index int, std double")
    assert nodes.count() > 200_000
    days = spark.range(0, 2**14, 37).select(*[F.col("id").cast("int").alias(f) for f in FEATURES])
    got = score(forest.forest_from_tables(nodes, scaler), days).select("day", vector_to_array("probability")[0].alias("p")).collect()
    assert len(got) == 443 and all(r.p == pytest.approx(r.day / 2**14) for r in got)


def test_tree_of_500_levels(spark):
    rows = []
    for level in range(500):
        rows.append((0, 2 * level, 0.0, 0.0, None, 2 * level + 1, 2 * level + 2, 1, float(level), [1.0, 1.0]))
        rows.append((0, 2 * level + 1, 0.0, 0.0, None, -1, -1, None, None, [float(level), 500.0 - level]))
    rows.append((0, 1000, 0.0, 0.0, None, -1, -1, None, None, [500.0, 0.0]))
    nodes = spark.createDataFrame(rows, search_trees(spark, 1, 1).schema)
    scaler = spark.createDataFrame([(i, 0.0 if i else 1.0) for i in range(1, 8)] + [(0, 1.0), (1, 1.0)], "feature_index int, std double")
    days = spark.range(0, 501, 20).select(*[F.col("id").cast("int").alias(f) for f in FEATURES])
    got = score(forest.forest_from_tables(nodes, scaler), days).select("day", vector_to_array("probability")[0].alias("p")).collect()
    assert len(got) == 26 and all(r.p == pytest.approx(r.day / 500) for r in got)


def test_feature_importance_sums_to_one(spark, sf0001):
    imp = plans_frozen.feature_importance(spark, sf0001).collect()
    assert len(imp) == 8 and sum(r.importance for r in imp) == pytest.approx(1.0)


def test_scaler_zero_for_constant_and_single_rows(spark):
    df = spark.createDataFrame([(1.0, 7.0), (2.0, 7.0), (3.0, 7.0)], "a double, b double")
    out = {r.feature: r.std for r in profiles.fit_feature_scaler(df, ["a", "b"]).collect()}
    assert out == {"a": pytest.approx(1.0), "b": 0.0}
    one = {r.feature: r.std for r in profiles.fit_feature_scaler(df.limit(1), ["a", "b"]).collect()}
    assert one == {"a": 0.0, "b": 0.0}


def test_binary_training_laws(spark, sf001, tmp_path):
    recs = tables.records(spark, sf001)
    model, counts = plans_training.train_binary_forest_to(spark, sf001, str(tmp_path / "bin"))
    c = counts.collect()[0]
    threats = recs.filter(scorable() & ((F.col("label") != "white") | F.col("label").isNull())).count()
    assert c.n_threat == threats
    assert abs(c.n_safe - c.n_threat) <= 4 * threats ** 0.5 + 4
    loaded = PipelineModel.load(str(tmp_path / "bin"))
    scored = loaded.transform(recs.filter(scorable())).select(
        vector_to_array("probability").alias("p"), "label", "prediction"
    )
    sums = scored.select(F.aggregate("p", F.lit(0.0), lambda a, x: a + x).alias("s")).agg(F.min("s"), F.max("s")).collect()[0]
    assert sums[0] == pytest.approx(1.0) and sums[1] == pytest.approx(1.0)
    threat = (F.col("label") != "white") | F.col("label").isNull()
    rates = scored.agg(
        (F.count_if(threat & (F.col("prediction") == 1)) / F.count_if(threat)).alias("recall"),
        (F.count_if(threat) / F.count(F.lit(1))).alias("share"),
    ).collect()[0]
    assert rates.recall > rates.share


def test_train_score_alerts_flags_threats_more_often(spark, sf001, tmp_path):
    out = plans_training.train_score_alerts_to(spark, sf001, str(tmp_path / "m"))
    threat = (F.col("label") != "white") | F.col("label").isNull()
    alert = F.col("Status") != "✅ SAFE"
    r = out.agg(
        (F.count_if(threat & alert) / F.count_if(threat)).alias("t"),
        (F.count_if(~threat & alert) / F.count_if(~threat)).alias("s"),
        F.count_if(alert != (F.col("Certainty").cast("double") > 0.3)).alias("disagree"),
    ).collect()[0]
    assert r.t > r.s and r.disagree == 0


def test_multiclass_training_laws(spark, sf001):
    recs = tables.records(spark, sf001)
    result = training.train_multiclass(recs)
    usable = recs.filter(scorable() & F.col("label").isNotNull()).count()
    assert result.n_train + result.n_test == usable
    top = recs.filter(scorable() & F.col("label").isNotNull()).groupBy("label").count().orderBy(F.desc("count")).first()
    assert result.test_accuracy >= top["count"] / usable - 0.05


def test_multiclass_unseen_label_is_an_error(spark, sf0001):
    recs = tables.records(spark, sf0001).filter(scorable())
    result = training.train_multiclass(recs)
    labels = list(result.model.stages[0].labels)
    odd = recs.limit(3).withColumn("label", F.lit("never-seen-family"))
    scored = result.model.transform(odd).collect()
    assert all(r.label_index == float(len(labels)) for r in scored)
    assert all(r.prediction != r.label_index for r in scored)


def test_multiclass_scores_laws(spark, sf0001):
    out = plans_training.multiclass_score_records(spark, sf0001).collect()
    labels = {r.label for r in out if r.label is not None}
    sizes = {len(r.probability) for r in out}
    assert len(sizes) == 1
    for r in out:
        assert sum(r.probability) == pytest.approx(1.0)
        assert r.predicted_label in labels


def test_evaluate_saved_model_matches_frozen_evaluation(spark, sf0001, tmp_path):
    model = forest.forest_from_tables(tables.forest_nodes(spark, sf0001), tables.scaler_stats(spark, sf0001))
    forest.save_model(model, str(tmp_path / "frozen"))
    by_path = plans_frozen.evaluate_saved_model(spark, tables.table_path(sf0001, "address_days"), str(tmp_path / "frozen"))
    direct = plans_frozen.evaluate_binary_model(spark, sf0001)
    assert by_path.collect() == direct.collect()


def test_forest_settings_are_explicit(spark):
    forest_stage = training.binary_pipeline().getStages()[-1]
    settings = {p.name: forest_stage.getOrDefault(p) for p in forest_stage.params if forest_stage.isSet(p)}
    assert settings["numTrees"] == 100 and settings["maxDepth"] == 5 and settings["maxBins"] == 32
    assert settings["impurity"] == "gini" and settings["featureSubsetStrategy"] == "sqrt"
    assert settings["subsamplingRate"] == 1.0 and settings["bootstrap"] is True and settings["seed"] == 42
    scaler = training.binary_pipeline().getStages()[1]
    assert scaler.getWithMean() is False and scaler.getWithStd() is True
