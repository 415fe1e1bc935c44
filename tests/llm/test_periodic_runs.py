"""Periodic runs against a search of every period, on words made up for the test."""

from __future__ import annotations

import random

from rarewatch.llm.periodic_runs import periodic_runs, run_digests

SCHEMA = "doc_id long, text string, runs int"


def every_run(words: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        same = [words[i] == words[i + period] for i in range(len(words) - period)] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            elif not equal and start is not None:
                length = i - start + period
                smaller = any(words[start : start + length - q] == words[start + q : start + length] for q in range(1, period))
                if length >= max(6, 4 * period) and not smaller:
                    found.append((start, length, period))
                start = None
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_a_search_of_every_period(spark):
    rng, rows = random.Random(5), []
    for doc_id in range(400):
        words = rng.choices("abcd"[: rng.randrange(1, 5)], k=rng.randrange(40))
        words[5:5] = (rng.choices("abéd", k=rng.randrange(1, 8)) * 9)[: rng.randrange(45)]
        rows.append((doc_id, rng.choice([" ", "\n\n", " \t"]).join(words), 0))
    got = {r.doc_id: r for r in periodic_runs(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert sum(len(r.runs) for r in got.values()) > 200
    for doc_id, text, _ in rows:
        words = text.split()
        want = every_run(words)
        assert [(r.start, r.length, r.period) for r in got[doc_id].runs] == want
        repeated = {i for s, n, p in want for i in range(s + p, s + n)}
        assert got[doc_id].text == " ".join(w for i, w in enumerate(words) if i not in repeated)


def test_odd_texts(spark):
    # \x1c is no white space here, and a very long text of one word is one run.
    rows = [(1, None, 0), (2, "", 0), (3, " \n ", 0), (4, "a\x1ca " * 6, 0), (4, "a\x1ca " * 6, 0), (None, "x " * 50_000, 0), (5, "a a a a a", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = sorted(((r.doc_id or 0, r.n_words, len(r.runs), r.text) for r in periodic_runs(docs).collect()))
    assert got == [(0, 50_000, 1, "x"), (1, 0, 0, ""), (2, 0, 0, ""), (3, 0, 0, ""), (4, 6, 1, "a\x1ca"), (4, 6, 1, "a\x1ca"), (5, 5, 0, "a a a a a")]
    assert periodic_runs(docs.limit(0)).count() == 0


def test_digests_name_the_longest_run(spark):
    rows = [(1, "a a a a a a x b b b b b b", 0), (2, "p q p q p q p q p a", 0), (3, "one two", 0)]
    got = {r.doc_id: r for r in run_digests(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert tuple(got[1])[1:6] == (2, 0, 6, 1, 6000)
    assert tuple(got[2])[1:6] == (1, 0, 9, 2, 4500)
    assert tuple(got[3])[1:6] == (0, None, None, None, None)
