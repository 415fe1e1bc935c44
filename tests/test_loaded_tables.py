"""From CSV files to models and samples, and metrics of models that lack one class; rows are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from rarewatch.operators import model_logs, training
from rarewatch.operators.csv_lines import csv_rejects
from rarewatch.operators.labels import fold_label
from rarewatch.plans.csv_jobs import ingest_csv
from rarewatch.plans.sampling import mix_csv_sample_to
from rarewatch.sources import tables
from rarewatch.sources.csv_files import write_records_csv


def test_csv_to_training_and_sample(spark, sf0001, tmp_path):
    write_records_csv(tables.records(spark, sf0001), str(tmp_path / "csv"))
    records = ingest_csv(spark, str(tmp_path / "csv"), str(tmp_path / "table"), with_record_id=True)
    assert records.select("record_id").distinct().count() == records.count()
    done = training.train_multiclass(records, num_trees=2)
    scored = done.model.transform(records.na.drop())
    labels = len(done.model.stages[0].labels)
    assert len(scored.select("probability").first()[0]) == labels
    mixed = mix_csv_sample_to(spark, str(tmp_path / "csv"), str(tmp_path / "mix"), n=5)
    assert mixed.count() == 10


def test_lines_with_an_empty_first_cell(spark):
    rest = "2015,3,1,0.5,1,0,2,100.0,white"
    lines = ["header", f",{rest}", f",{rest},more", ",2015,3,1,0.5,1,0,2,100.0", "," * 9, "", f'"a,b",{rest}']
    rows = spark.createDataFrame([("f", i + 1, x) for i, x in enumerate(lines)], "file string, line_no long, line string")
    assert {(r.line_no, r.reason) for r in csv_rejects(rows).collect()} == {(3, "long"), (4, "short"), (6, "blank")}


def test_unicode_blanks_are_trimmed(spark):
    row = spark.createDataFrame([(" White ",)], "label string").select(fold_label().alias("x")).first()
    assert row.x == "white"


def test_curve_of_a_model_without_threats(spark):
    schema = "model string, record_id long, label string, probability array<double>, prediction double, predicted_label string"
    rows = [("none", i, "white", [0.6, 0.4], 0.0, None) for i in range(4)]
    rows += [("both", 10, "white", [0.9, 0.1], 0.0, None), ("both", 11, "threat", [0.2, 0.8], 1.0, None)]
    prepared = spark.createDataFrame(rows, schema).withColumn("kind", F.lit("binary")).withColumn("truth", (F.col("label") != "white").cast("int"))
    got = {r.model: r for r in model_logs.pr_auc(prepared).collect()}
    assert got["none"].area is None and got["both"].area == 1.0
