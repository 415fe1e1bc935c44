"""Backtests, tuning and family names on records made up for the tests, where the day tells the class."""

from __future__ import annotations

import random

import pytest
from pyspark.ml import PipelineModel

from rarewatch.operators import training
from rarewatch.operators.scoring import name_families
from rarewatch.operators.training import train_multiclass
from rarewatch.operators.validation import backtest_by_year, tune_binary
from rarewatch.schema import FEATURES, KEYED_RECORD_SCHEMA


def records(spark, rows):
    """Records of (year, day, label). The other features repeat the day, as each split sees only some features."""
    full = [(i, f"a{i}", year, day, day, float(day), day, day, day, float(day), label) for i, (year, day, label) in enumerate(rows)]
    return spark.createDataFrame(full, KEYED_RECORD_SCHEMA)


def year_of(year: int, late_is_threat: bool):
    """80 early and 40 late records on few days, so that the models don't depend on which safe records are drawn."""
    return [(year, d, "wolf" if (d > 200) == late_is_threat else "white") for d in [*range(8), *range(300, 304)] * 10]


def test_each_year_is_judged_by_its_past_only(spark):
    # In 2014, threats move to the early days. Models of the years before can't know that.
    rows = [(2011, 5, "white"), (2011, 9, "white"), *year_of(2012, True), *year_of(2013, True), *year_of(2014, False), (None, 5, "wolf")]
    got = [tuple(r) for r in backtest_by_year(records(spark, rows), num_trees=10).orderBy("year").collect()]
    assert got[0] == (2012, 0, 120, 40, None, None, None)
    assert got[1] == (2013, 40, 120, 40, 40, 40, 1.0)
    year, past_threats, n_scored, n_threat, n_alerts, n_caught, auc = got[2]
    assert (year, past_threats, n_scored, n_threat, n_caught, auc) == (2014, 80, 120, 80, 0, 0.0) and n_alerts == 40


def test_tuning_prefers_depth_where_classes_alternate(spark):
    rng = random.Random(1)
    # A single split can't tell the eight stripes apart.
    rows = [(2012, d, "wolf" if d // 40 % 2 else "white") for d in (rng.randrange(320) for _ in range(600))]
    tuned = tune_binary(records(spark, rows), candidates=((3, 1), (3, 8)))
    report = {(r.num_trees, r.max_depth): r for r in tuned.report.collect()}
    assert [k for k, r in report.items() if r.chosen] == [(3, 8)] and report[3, 8].mean_area > 0.95 > report[3, 1].mean_area
    assert tuned.model.stages[-1].getNumTrees == 3 and max(t.depth for t in tuned.model.stages[-1].trees) > 1


def test_candidates_of_a_fold_share_their_rows(spark, monkeypatch):
    balanced = []
    draw = training.undersample_majority
    monkeypatch.setattr(training, "undersample_majority", lambda *a, **k: balanced.append(1) or draw(*a, **k))
    tune_binary(records(spark, year_of(2012, True)), candidates=((1, 1), (1, 2), (2, 1)), folds=2)
    # Once a fold, and once for the winner.
    assert len(balanced) == 3


def test_families_are_named_without_the_safe_label(spark):
    labels = ["white"] * 6 + ["wolf"] * 3 + ["fox"]
    rows = [(2012, 10 * i + d, labels[i]) for i in range(10) for d in range(10)] * 2
    families = train_multiclass(records(spark, rows), num_trees=20).model
    asked = records(spark, [(2012, 75, "ignored"), (2012, 95, None), (2012, 95, "white")])
    got = name_families(asked, families, ["record_id"]).orderBy("record_id").collect()
    assert [r.family for r in got] == ["wolf", "fox", "fox"]
    assert got[1][1:] == got[2][1:] and all(0.5 < r.family_share <= 1 for r in got)
    only_safe = train_multiclass(records(spark, [(2012, d, "white") for d in range(60)] + [(2013, 300, "wolf")] * 3), num_trees=1).model
    unknown = name_families(asked.limit(1), only_safe, ["record_id"]).first()
    share = PipelineModel(stages=only_safe.stages[1:]).transform(asked.limit(1).select(*FEATURES)).first().probability
    assert (unknown.family is None) == (sum(share[1:]) == 0) and unknown.family_share in (None, pytest.approx(1.0))
