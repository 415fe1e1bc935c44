"""Hard negatives against a plain ranking of all rows, on vectors made up for the test."""

from __future__ import annotations

import numpy as np

from rarewatch.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, rank string"


def ranked(rows: list[tuple], anchors: list[int]) -> list[tuple]:
    out = []
    whole = {i: ([int(np.floor(256 * x)) for x in v], label) for i, v, label, _ in rows}
    for a in anchors:
        score = {i: sum(x * y for x, y in zip(v, whole[a][0])) for i, (v, _) in whole.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if whole[i][1] == whole[a][1]][:5]:
            fits = [i for i in order if whole[i][1] != whole[a][1] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            out += [(a, p, r + 1, i, score[p], score[i]) for r, i in enumerate(fits[:3])]
    return sorted(out)


def test_negatives_equal_a_plain_ranking(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 12))
    # Few distinct values make ties; a third of the rows are equal.
    vectors = np.round(centres[rng.integers(0, 6, 2000)] + rng.normal(size=(2000, 12)), 1)
    vectors[::3] = vectors[0]
    # The larger scores lie beyond what a double holds exactly.
    for size in (1.0, 1e5 + 0.3):
        rows = [(i, (size * v).tolist(), int(rng.integers(0, 4)), "clash") for i, v in enumerate(vectors)]
        table = spark.createDataFrame(rows, SCHEMA)
        got = sorted(tuple(r) for r in hard_negatives(table, table.where("vec_id % 97 = 0")).collect())
        assert got == ranked(rows, list(range(0, 2000, 97))) and len(got) > 50


def test_odd_rows(spark):
    near, far = [1.0, 1.0], [0.8, 0.8]
    rows = [(1, near, 0, ""), (2, near, 0, ""), (3, far, 1, ""), (3, far, 1, ""), (4, [1.5], 2, "")]
    unusable = [(None, far, 1, ""), (5, None, 1, ""), (6, far, None, ""), (7, [None, 1.0], 1, ""), (8, [float("nan"), 1.0], 1, "")]
    table = spark.createDataFrame(rows + unusable, SCHEMA)
    ask = lambda *ids: sorted(tuple(r) for r in hard_negatives(table, table.where(table.vec_id.isin(*ids))).collect())
    best, third = 2 * 256 * 256, 2 * 256 * 204
    # A repeated row is found twice, a shorter vector counts as filled up with zeros.
    assert ask(1, 5, 6, 7, 8) == [(1, 2, 1, 3, best, third), (1, 2, 2, 3, best, third), (1, 2, 3, 4, best, 384 * 256)]
    assert ask(4) == [] and ask(99) == []
    assert hard_negatives(table.limit(0), table.limit(0)).count() == 0
