"""Calibrated scores and feature drift: known answers, and brute force over small tables made up for the test."""

from __future__ import annotations

import random

import pytest
from rarewatch.operators.drift import feature_drift

SCORES = "model string, kind string, probability array<double>, truth int"


def scores(spark, rows):
    return spark.createDataFrame([(m, "binary", None if s is None else [1 - s, s], t) for m, s, t in rows], SCORES)


def test_drift_of_known_columns(spark):
    nan = float("nan")
    stored = spark.createDataFrame([(1.0, 5, None), (2.0, 5, None), (3.0, 5, None), (nan, None, None)], "a double, b int, c int")
    live = spark.createDataFrame([(3.0, 5, 1), (-1e300, 5, 2)], "a double, b int, c int")
    got = [tuple(r) for r in feature_drift(stored, live, ["a", "b", "c"]).orderBy("feature_index").collect()]
    # Half of the live values of a lie below all stored ones; afterwards the stored share leads by a sixth.
    assert got == [(0, "a", 3, 2, 0.25, 0.0, 0.5), (1, "b", 3, 2, 0.25, 0.0, 0.0), (2, "c", 0, 2, 1.0, 0.0, None)]
    empty = feature_drift(stored, live.limit(0), ["a"]).first()
    assert tuple(empty) == (0, "a", 3, 0, 0.25, None, None)


def test_drift_equals_brute_force_and_ignores_scale(spark):
    rng = random.Random(8)
    a = [rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(300)] + [0.0] * 9
    b = [rng.choice([-1, 1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(200)] + rng.sample(a, 50)
    table = lambda values, by: spark.createDataFrame([(x * by,) for x in values], "x double")
    share = lambda values, v: sum(x <= v for x in values) / len(values)
    want = max(abs(share(a, v) - share(b, v)) for v in a + b)
    for by in (1.0, 2.0**-20):
        assert feature_drift(table(a, by), table(b, by), ["x"]).first().distance == pytest.approx(want, abs=1e-12)
