"""Near-duplicate groups against a brute-force comparison of all pairs, on texts made up for the tests."""

from __future__ import annotations

import random
import re

from rarewatch.llm import graph, near_duplicates

SCHEMA = "doc_id long, text string, component_id string"


def shingles(text: str | None) -> set[tuple[str, ...]]:
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def brute_force(rows: list[tuple[int, str | None]]) -> dict[int, int]:
    sets = [(i, shingles(t)) for i, t in rows]
    group = {i: i for i, _ in rows}
    for x, (i, a) in enumerate(sets):
        for j, b in sets[:x]:
            if i == j or (a and b and 100 * len(a & b) >= 75 * len(a | b)):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if v == old else v for k, v in group.items()}
    return group


def made_up_texts() -> list[tuple[int, str | None]]:
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    passage = [word() for _ in range(70)]
    rows: list[tuple[int, str | None]] = [(1000, None), (1001, ""), (1002, " \n"), (1003, "One two"), (1004, "one TWO"), (1005, "one two three")]
    for n in (6, 30, 90, 400):
        base = [word() for _ in range(n)]
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randrange(0, max(2, n // 25))):
                copy[rng.randrange(n)] = word()
            rows.append((len(rows), " ".join(copy)))
    for n in (10, 30, 200):
        rows += [(len(rows) + k, " ".join([*passage, *(word() for _ in range(n))])) for k in range(30)]
    rows.append((5, "Another version of this document that shares nothing with it at all"))
    rows.append(rows[20])
    return rows


def test_groups_match_brute_force(spark):
    rows = made_up_texts()
    want = brute_force(rows)
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA)).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.component_id for r in got} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    sizes = {(i, len(shingles(t))) for i, t in rows}
    assert {(r.doc_id, r.n_shingles) for r in got} == sizes


def test_groups_after_a_round_of_hubs_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PAIRS_PER_ENTRY", 1e-6)
    monkeypatch.setattr(near_duplicates, "MORE_PAIRS", 1e12)
    rows = [r for r in made_up_texts() if r[1]]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA)).collect()
    assert {r.doc_id: r.component_id for r in got} == brute_force(rows)


def test_near_copies_are_not_all_compared_with_each_other(spark, monkeypatch):
    rng, rows = random.Random(3), []
    for group in range(20):
        base = [str(rng.random()) for _ in range(300)]
        for i in range(8):
            copy = list(base)
            for _ in range(3):
                copy[rng.randrange(300)] = str(rng.random())
            rows.append((8 * group + i, " ".join(copy), "x"))
    compared, confirmed = [], near_duplicates._confirmed

    def counted(pairs, classes, sets):
        compared.append(pairs.count())
        return confirmed(pairs, classes, sets)

    monkeypatch.setattr(near_duplicates, "_confirmed", counted)
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - i % 8 for i in range(len(rows))}
    assert sum(compared) < 2 * len(rows)


def test_near_copies_changed_in_other_places_are_not_compared(spark, monkeypatch):
    """Texts just too far from their hub, each changed in places of its own."""
    rng, base = random.Random(4), [f"w{i}" for i in range(150)]
    rows = []
    for i in range(120):
        copy = list(base)
        for place in rng.sample(range(5, 145, 10), 2 if i % 2 else 4):
            copy[place] = f"new{rng.random()}"
        rows.append((i, " ".join(copy)))
    compared, confirmed = [], near_duplicates._confirmed

    def counted(pairs, classes, sets):
        compared.append(pairs.count())
        return confirmed(pairs, classes, sets)

    monkeypatch.setattr(near_duplicates, "_confirmed", counted)
    monkeypatch.setattr(near_duplicates, "PAIRS_PER_ENTRY", 1e-6)
    monkeypatch.setattr(near_duplicates, "MORE_PAIRS", 1e12)
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA)).collect()
    assert {r.doc_id: r.component_id for r in got} == brute_force(rows)
    assert len(compared) == 2 and compared[1] < 2 * len(rows)


def test_empty_table_and_missing_ids(spark):
    assert near_duplicates.near_duplicate_groups(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(None, "a b c d e f", ""), (7, "a b c d e f", ""), (None, "other words", "")]
    got = {(r.doc_id, r.component_id, r.kept) for r in near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(None, 7, False), (7, 7, True), (None, None, True)}


def test_components_of_long_path(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in graph.components(edges).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}
