"""Jobs that retrain, compare and review: laws that hold for any forest, on small stored tables."""

from __future__ import annotations

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from rarewatch.functions.features import scorable
from rarewatch.operators.forest import forest_from_tables, tables_of_forest
from rarewatch.operators.training import train_binary
from rarewatch.operators.validation import compare_and_promote, review_safe_labels
from rarewatch.plans import training
from rarewatch.plans.common import frozen_model
from rarewatch.sources import tables


def probabilities(model, rows) -> dict[int, float]:
    return {r.record_id: r.p for r in model.transform(rows).select("record_id", vector_to_array("probability")[1].alias("p")).collect()}


def test_forest_survives_the_way_to_tables_and_back(spark, sf0001):
    records = tables.records(spark, sf0001)
    model, rows = train_binary(records, num_trees=7).model, records.where(scorable())
    assert probabilities(forest_from_tables(*tables_of_forest(model)), rows) == pytest.approx(probabilities(model, rows), abs=1e-12)


def test_only_a_better_model_is_promoted(spark, sf0001, tmp_path, monkeypatch):
    records, served = tables.records(spark, sf0001), frozen_model(spark, sf0001)
    promoted, report = compare_and_promote(records, served, num_trees=5)
    rows = {r.model: r for r in report.collect()}
    assert set(rows) == {"served", "new"} and rows["new"].promoted != rows["served"].promoted and (promoted is None) == rows["served"].promoted
    assert all(r.n_caught <= min(r.n_alerts, r.n_threat) for r in rows.values()) and rows["new"][1:3] == rows["served"][1:3]

    # With the comparison's outcome given, the served tables change only if the new model won.
    for name in ("forest_nodes", "scaler_stats"):
        tables.write_parquet(tables.read_table(spark, sf0001, name), tables.table_path(str(tmp_path), name))
    scored, before = records.where(scorable()), probabilities(served, records.where(scorable()))
    for winner in (None, train_binary(records, num_trees=5).model):
        monkeypatch.setattr(training.validation, "compare_and_promote", lambda *_: (winner, report))
        training.retrain_promote_model_to(spark, sf0001, str(tmp_path))
        want = before if winner is None else probabilities(winner, scored)
        assert probabilities(frozen_model(spark, str(tmp_path)), scored) == pytest.approx(want, abs=1e-12)


def test_safe_labels_are_ranked_by_a_model_that_never_saw_the_address(spark, sf001):
    records = tables.records(spark, sf001)
    rows = review_safe_labels(records, num_trees=5).collect()
    assert len(rows) == records.where(scorable()).count()
    folds: dict = {}
    for r in rows:
        assert r.address is None or folds.setdefault(r.address, r.fold) == r.fold
    first: dict = {}
    for place, score in enumerate(sorted((-r.Certainty for r in rows if r.label == "white")), 1):
        first.setdefault(-score, place)
    assert all(r.review_rank == (first[r.Certainty] if r.label == "white" else None) for r in rows)
    mean = lambda threat: (lambda x: sum(x) / len(x))([r.Certainty for r in rows if (r.label != "white") == threat])
    assert mean(True) > mean(False)


def test_history_model_scores_every_record(spark, sf0001, tmp_path):
    got = training.train_address_history_to(spark, sf0001, str(tmp_path / "model"), num_trees=5)
    sums = got.agg(F.count("Certainty").alias("a"), F.count("Certainty_past").alias("b"), F.count_if(F.col("n_past") > 0).alias("past")).first()
    assert sums.a == sums.b == tables.records(spark, sf0001).where(scorable()).count() and sums.past > 0


def test_from_csv_files_to_judged_models(spark, sf001, tmp_path):
    from rarewatch.schema import RECORD_COLUMNS
    from rarewatch.sources.csv_files import write_records_csv

    write_records_csv(tables.records(spark, sf001), str(tmp_path / "csv"), RECORD_COLUMNS)
    r = training.ingest_train_evaluate_to(spark, str(tmp_path / "csv"), str(tmp_path / "t"), str(tmp_path / "b"), str(tmp_path / "m")).first()
    assert r.tp + r.fp + r.fn + r.tn + r.n_unscorable == r.n_loaded == tables.records(spark, sf001).count()
    assert r.tp / (r.tp + r.fn) > r.fp / (r.fp + r.tn) and r.accuracy_pct == round(100 * (r.tp + r.tn) / (r.n_loaded - r.n_unscorable), 2)
    assert spark.read.parquet(str(tmp_path / "t")).select("record_id").distinct().count() == r.n_loaded and 0 < r.multiclass_accuracy <= 1
