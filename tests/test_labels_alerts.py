"""Label and alert semantics on hand-built rows, odd ones included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rarewatch.functions.alerts import certainty, status
from rarewatch.operators import labels as L
from rarewatch.operators.model_logs import weighted_f1_by_model, per_class_metrics
from rarewatch.schema import ALERT_STATUS, KEYED_RECORD_SCHEMA, SAFE_STATUS

# Label variants made up for the test: exact safe, case variants, blanks, empty, null and a Cyrillic look-alike.
LABELS = ["white", "White", "", None, " white", "whіte", "familyX", "familyX "]


def records(spark, labels):
    rows = [(i, f"a{i % 3}", 2015, 1 + i, 3, 1.0, 1, 0, 2, 100.0, lab) for i, lab in enumerate(labels)]
    return spark.createDataFrame(rows, KEYED_RECORD_SCHEMA)


def test_binary_label_only_exact_white_is_safe(spark):
    out = dict(L.binary_labels(records(spark, LABELS)).collect())
    assert [out[i] for i in range(len(LABELS))] == [0, 1, 1, 1, 1, 1, 1, 1]


def test_known_threat_filter_drops_null_and_safe_only(spark):
    kept = {r.label for r in L.known_threat_filter(records(spark, LABELS)).collect()}
    assert kept == {"White", "", " white", "whіte", "familyX", "familyX "}


def test_class_partition_sides_agree_with_binary_label(spark):
    recs = records(spark, LABELS)
    sides = dict(L.class_sides(recs).collect())
    labels = dict(L.binary_labels(recs).collect())
    assert all((sides[k] == "safe") == (labels[k] == 0) for k in sides)
    threat, safe = L.class_partition(recs)
    assert threat.count() + safe.count() == len(LABELS)
    assert threat.join(safe, "record_id").count() == 0


def test_union_of_sides_gives_back_every_record(spark):
    from rarewatch.operators.sampling import union_classes

    recs = L.with_binary_label(records(spark, LABELS))
    threat, safe = L.class_partition(recs)
    both = union_classes(threat, safe)
    assert both.count() == len(LABELS) and both.exceptAll(recs).count() == 0
    assert {r.binary_label for r in safe.collect()} == {0}


def test_class_counts_and_ratio(spark):
    row = L.class_counts(records(spark, LABELS)).collect()[0]
    assert (row.n_threat, row.n_safe) == (7, 1)
    ratio = L.balance_ratio(records(spark, LABELS)).collect()[0]
    assert ratio.ratio == 1.0  # more threats than safe rows: keep every safe row


def test_balance_ratio_names_the_empty_class(spark):
    with pytest.raises(L.EmptyClassError, match="safe class is empty"):
        L.balance_ratio(records(spark, ["x", "y"]))
    with pytest.raises(L.EmptyClassError, match="threat class is empty"):
        L.balance_ratio(records(spark, ["white", "white"]))


def test_index_labels_ties_by_code_point(spark):
    out = {r.label: r.label_index for r in L.index_labels(records(spark, ["w", "w", "b", "a"])).collect()}
    assert out == {"w": 0.0, "a": 1.0, "b": 2.0}


def test_label_hygiene_flags_variants_not_lookalikes(spark):
    out = {r.label: r for r in L.label_hygiene_report(records(spark, LABELS)).collect()}
    assert out["White"].has_variant and out["white"].has_variant and out[" white"].has_variant
    assert not out["whіte"].has_variant
    assert out["familyX"].has_variant and out["familyX "].has_variant
    assert out[None].has_variant is False and out[None].is_safe is False
    assert sum(1 for r in out.values() if r.is_safe) == 1


def test_certainty_narrows_to_float_before_the_threshold(spark):
    df = spark.createDataFrame([(0.3,), (0.29999,), (None,), (float("nan"),), (0.30000000000000004,)], "p double")
    got = [r.s for r in df.select(status(certainty(F.col("p"))).alias("s")).collect()]
    assert got == [ALERT_STATUS, SAFE_STATUS, SAFE_STATUS, ALERT_STATUS, ALERT_STATUS]
    plain = [r.s for r in df.select(F.when(F.col("p") > 0.3, "a").otherwise("s").alias("s")).collect()]
    assert plain[0] == "s"  # as a double, 0.3 would not alert


def test_weighted_f1_example(spark):
    # 6 true negatives, 2 false positives, 1 false negative, 1 true positive.
    rows = [(0, 0.0)] * 6 + [(0, 1.0)] * 2 + [(1, 0.0)] + [(1, 1.0)]
    prepared = spark.createDataFrame(
        [("m", "binary", t, p, None, None, [1 - p, p]) for t, p in rows],
        "model string, kind string, truth int, prediction double, label string, predicted_label string, probability array<double>",
    )
    f1 = weighted_f1_by_model(prepared).collect()[0]
    assert f1.n_rows == 10 and f1.f1 == pytest.approx(0.72)
    per = {r["class"]: r for r in per_class_metrics(prepared).collect()}
    assert per["1"].f1 == pytest.approx(0.4)


def test_day_key_orders_like_year_day_pairs(spark):
    from rarewatch.functions.dates import day_key, key_day, key_year

    pairs = [(2015, 1), (2015, 366), (2014, 366), (-5, 3), (-5, -2), (0, 0), (2**31 - 1, 2**31 - 1), (-(2**31), -(2**31)), (7, -(2**31))]
    df = spark.createDataFrame(pairs, "year int, day int").select("year", "day", day_key().alias("k"))
    rows = df.orderBy("k").collect()
    assert [(r.year, r.day) for r in rows] == sorted(pairs)
    back = df.select(key_year(F.col("k")).alias("y"), key_day(F.col("k")).alias("d")).collect()
    assert sorted((r.y, r.d) for r in back) == sorted(pairs)
