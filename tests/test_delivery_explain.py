"""Values in another form, delivery differences, effects of features, and the past of addresses; all rows are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from rarewatch.operators.explain import with_effects
from rarewatch.operators.history import with_past
from rarewatch.plans.frozen_model import explain_alerts, score_batch_frozen
from rarewatch.schema import KEYED_RECORD_SCHEMA

START = '"address": "a", "day": 3, "length": 1, "weight": 0.5, "count": 1, "looped": 0, "neighbors": 2, "label": "white", '


def topic(spark, payloads: list[str | None]):
    rows = [(i, None if p is None else p.encode()) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "offset long, value binary").withColumns({"partition": F.lit(0), "timestamp": F.lit(None).cast("timestamp")})


def test_effects_follow_the_path(spark):
    nodes = [(0, 0, 1, 2, 0, 1.0, [6.0, 2.0]), (0, 1, -1, -1, None, None, [4.0, 0.0]), (0, 2, 3, 4, 3, 5.0, [2.0, 2.0]), (0, 3, -1, -1, None, None, [2.0, 0.0]), (0, 4, -1, -1, None, None, [0.0, 2.0]),
             (1, 0, 1, 2, None, 1.0, [1.0, 1.0]), (1, 1, -1, -1, None, None, [1.0, 0.0]), (1, 2, -1, -1, None, None, [1.0, 3.0])]
    nodes = spark.createDataFrame(nodes, "tree_id int, node_id int, left_child int, right_child int, feature_index int, threshold double, class_counts array<double>")
    scaler = spark.createDataFrame([(i, 2.0) for i in range(8)], "feature_index int, std double")
    rows = spark.createDataFrame([(1, "a", 4, 1, 1, 12.0, 1, 0, 2, 1.0, None), (2, "b", 2, 1, 1, 12.0, 1, 0, 2, 1.0, None)], KEYED_RECORD_SCHEMA)
    got = {r.record_id: r for r in with_effects(rows, nodes, scaler).collect()}
    assert got[1].base == 0.375 and got[1].effects == [0.125, 0, 0, 0.25, 0, 0, 0, 0] and got[1].main_feature == "weight"
    assert got[2].effects == [-0.125, 0, 0, 0, 0, 0, 0, 0] and got[2].main_feature == "day"


def test_effects_add_up_to_the_probability(spark, sf0001):
    scores = score_batch_frozen(spark, sf0001).select("record_id", F.col("probability")[1].alias("p"))
    both = explain_alerts(spark, sf0001).join(scores, "record_id")
    gap = F.abs(F.col("base") + F.aggregate("effects", F.lit(0.0), lambda a, x: a + x) - F.col("p"))
    worst = both.agg(F.max(gap).alias("gap"), F.count("*").alias("n")).first()
    assert worst.n > 0 and worst.gap < 1e-9


def test_past_of_an_address(spark):
    row = lambda i, address, year, day, income: (i, address, year, day, 1, 0.5, 1, 0, 2, income, "white")
    rows = [row(1, "a", 2015, 365, 4.0), row(2, "a", 2016, 1, None), row(3, "a", 2016, 1, float("nan")), row(4, "a", 2016, 3, 1.0), row(5, "A", 2016, 9, 1.0), row(6, None, 2016, 9, 1.0), row(7, "a", None, 1, 1.0)]
    got = {r.record_id: (r.n_past, r.days_since_last, r.past_income) for r in with_past(spark.createDataFrame(rows, KEYED_RECORD_SCHEMA)).collect()}
    none = (0, None, None)
    assert got == {1: none, 2: (1, 1, 4.0), 3: (1, 1, 4.0), 4: (3, 2, pytest.approx(4.0)), 5: none, 6: none, 7: none}
