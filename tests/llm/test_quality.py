"""Quality rules against a plain Python count, on rows made up for the tests."""

from __future__ import annotations

import re

from rarewatch.llm import quality

SCHEMA = "doc_id long, text string, source string, n_words int"


def plain_counts(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows: dict[tuple[str, ...], list[int]] = {}
    for i in range(len(words) - 2):
        windows.setdefault(tuple(words[i : i + 3]), []).append(i)
    covered = {j for at in windows.values() if len(at) > 1 for i in at for j in range(i, i + 3)}
    symbols = sum(c in quality.SYMBOLS for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_signals_match_plain_count(spark):
    texts = [
        None, "", "   \n\t", "one", "a b", "a b c a b c a b c", "x y z\nx y z\n \nx y z", "é ü ö # $ % \U0001f600",
        "a a a a a", "the cat sat on the mat and the cat sat on the hat\r\nend", "w " * 5000, " ".join(f"w{i % 977}" for i in range(9000)),
    ]
    rows = [(i, t, "h", 7) for i, t in enumerate(texts)]
    got = {r.doc_id: tuple(r)[1:6] for r in quality.quality_verdicts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: plain_counts(t) for i, t in enumerate(texts)}


def test_host_record_decides_soft_failures(spark):
    clean = " ".join(f"word{i}" for i in range(60))
    noisy = " ".join(f"word{i}###" for i in range(60))
    rows = [(i, clean, "good", 0) for i in range(400)] + [(400, noisy, "good", 0)]
    rows += [(500 + i, noisy, "bad", 0) for i in range(100)] + [(600, clean, "bad", 0), (601, clean, None, 0), (602, "short", None, 0)]
    kept = {r.doc_id: r.kept for r in quality.quality_verdicts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(kept) == len(rows)
    assert kept[400] and all(kept[i] for i in range(400)), "a trusted host may break a soft rule"
    assert not any(kept[500 + i] for i in range(100))
    assert kept[600] and kept[601] and not kept[602], "a clean document stays whatever its host"


def test_empty_table(spark):
    assert quality.quality_verdicts(spark.createDataFrame([], SCHEMA)).collect() == []
