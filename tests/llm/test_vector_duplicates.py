"""Groups of similar vectors against all pairwise cosines, on vectors made up for the test."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from rarewatch.llm.common import stored
from rarewatch.llm.vector_duplicates import _colliding, _listed, similar_vectors

SCHEMA = "vec_id long, embedding array<double>, node string"


def made_up_vectors(spread: float, rng: np.random.Generator) -> np.ndarray:
    """Single vectors and three groups around a centre each, at lengths of their own."""
    single = rng.normal(size=(300, 32))
    groups = [rng.normal(size=32) + spread * rng.normal(size=(n, 32)) for n in (150, 30, 8)]
    return np.concatenate([single, *groups]) * rng.uniform(0.1, 50, size=(488, 1))


def expected(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links of each vector, and the smallest position that links reach from it."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    group = np.arange(len(unit))
    for _ in range(len(unit)):
        least = np.where(linked, group, len(unit)).min(1)
        if (least == group).all():
            break
        group = least
    return linked.sum(1) - 1, group


def test_close_groups_are_found_whole(spark):
    vectors = made_up_vectors(0.1, np.random.default_rng(1))
    links, group = expected(vectors)
    got = similar_vectors(spark.createDataFrame([(i, v.tolist(), "") for i, v in enumerate(vectors)], SCHEMA)).orderBy("vec_id").collect()
    assert [r.n_links for r in got] == links.tolist() and links.max() > 100
    assert [r.component_id for r in got] == group.tolist()
    assert [r.kept for r in got] == (group == np.arange(len(group))).tolist()


def test_pairs_around_the_threshold(spark):
    """In loose groups, hubs leave many pairs open, which are then compared one by one."""
    vectors = made_up_vectors(0.33, np.random.default_rng(2))
    links, _ = expected(vectors)
    assert 0.2 < links[300:450].mean() / 149 < 0.8
    got = similar_vectors(spark.createDataFrame([(i, v.tolist(), "") for i, v in enumerate(vectors)], SCHEMA)).orderBy("vec_id").collect()
    found = np.array([r.n_links for r in got])
    assert (found <= links).all() and found.sum() >= 0.97 * links.sum()


def test_odd_vectors(spark):
    nan = float("nan")
    rows = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [nan, 1.0]), (6, [float("inf"), 1.0])]
    rows += [(9, [3.0, 4.0]), (8, [30.0, 40.0]), (8, [30.0, 40.0]), (None, [3.0, 4.1]), (10, [4.0, -3.0]), (11, [1e200]), (12, [1e-200, 0.0]), (None, [-1.0, 0.0])]
    docs = spark.createDataFrame([(i, v, "clash") for i, v in rows], SCHEMA)
    got = sorted(((r.vec_id or 0, r.n_links, r.component_id, r.kept) for r in similar_vectors(docs).collect()), key=str)
    alone = [(i, 0, i, True) for i in (1, 2, 3, 4, 5, 6, 10)]
    together = [(0, 3, 8, False), (8, 3, 8, True), (8, 3, 8, True), (9, 3, 8, False), (11, 1, 11, True), (12, 1, 11, False), (0, 0, None, True)]
    assert got == sorted(alone + together, key=str)
    assert similar_vectors(docs.limit(0)).count() == 0
    assert similar_vectors(docs.where(F.col("vec_id") < 5)).count() == 4


def test_every_loose_pair_is_found(spark):
    """Pairs barely above the cosine, among vectors that have nothing to do with each other."""
    rng = np.random.default_rng(3)
    first, away = rng.normal(size=(2, 1500, 64))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    away -= (away * first).sum(1, keepdims=True) * first
    second = 0.901 * first + np.sqrt(1 - 0.901**2) * away / np.linalg.norm(away, axis=1, keepdims=True)
    rows = [(i, v.tolist(), "") for i, v in enumerate(np.concatenate([first, second]))]
    got = similar_vectors(spark.createDataFrame(rows, SCHEMA)).where("n_links > 0").count()
    assert got >= 0.998 * len(rows)


def test_unrelated_vectors_leave_no_pairs_to_store(spark):
    """Vectors that share lists by chance are told apart where they meet."""
    vectors = np.random.default_rng(4).normal(size=(4000, 64))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, v array<double>")
    listed = stored(_listed(rows, np.zeros(64), 500), "listed-vectors")
    alone = spark.createDataFrame([], "node long, ball long, away double")
    assert _colliding(listed, alone, np.arccos(0.9)).count() < 400
