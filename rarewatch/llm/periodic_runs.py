"""Finds word sequences that repeat at once, four times or more, and keeps their first period.

A run is a stretch of words with smallest period q that neither neighbour extends. The words of a
text and their reversal each get a suffix tree (Ukkonen). An Euler tour of a tree answers how far two
places read alike: the lowest common ancestor of their leaves is the least deep node between them.
Every run contains its period as a Lyndon word that no longer one starts with, in one of the two orders
of the alphabet. So each place gives two candidates, which are extended to both sides.

Every pair of neighbouring words in a run of four periods occurs three times in the text. Trees are built
only over stretches of such pairs, of which normal prose has few.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_PERIODS, LEAST_WORDS = 4, 6
# Bytes of text that a task splits into words at once, and words that share a pair of trees, unless one text has more.
TEXT_BLOCK, TREE_WORDS = 8_000_000, 100_000

RUN_SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string"


def suffix_tree(s: list[int]) -> tuple[list[int], list[int], list[dict[int, int] | None]]:
    """Where each node's edge label starts and ends in s, and its children by their first symbol.

    Node 0 is the root; leaves have None for children. The last symbol of s must occur only there.
    """
    n = len(s)
    first, end, link = [0], [0], [0]
    kids: list[dict[int, int] | None] = [{}]
    # The longest suffix that isn't a leaf yet ends ``depth`` symbols down the edge of ``node`` that starts with s[edge].
    node = edge = depth = waiting = 0
    for i, c in enumerate(s):
        waiting += 1
        unlinked = 0
        while waiting:
            if not depth:
                edge = i
            child = kids[node].get(s[edge])
            if child is None:
                kids[node][s[edge]] = len(first)
                link[unlinked], unlinked = (node, 0) if unlinked else (0, 0)
            else:
                length = end[child] - first[child]
                if depth >= length:
                    node, edge, depth = child, edge + length, depth - length
                    continue
                at = first[child] + depth
                if s[at] == c:
                    depth += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                inner = len(first)
                kids[node][s[edge]] = inner
                first.append(first[child])
                end.append(at)
                link.append(0)
                kids.append({s[at]: child, c: inner + 1})
                first[child] = at
                if unlinked:
                    link[unlinked] = inner
                unlinked = inner
            first.append(i)
            end.append(n)
            link.append(0)
            kids.append(None)
            waiting -= 1
            if node:
                node = link[node]
            elif depth:
                depth -= 1
                edge = i - waiting + 1
    return first, end, kids


class CommonPrefixes:
    """Answers how many symbols two suffixes of s have in common, for many pairs at once."""

    def __init__(self, s: list[int]) -> None:
        first, end, kids = suffix_tree(s)
        depth, tour = [0] * len(first), []
        # A suffix's place in the tour also ranks it in alphabetical order.
        self.place = np.zeros(len(s), np.int64)
        stack = [0]
        while stack:
            node = stack.pop()
            if node < 0:
                tour.append(depth[~node])
                continue
            down, here = kids[node], depth[node]
            if down is None:
                self.place[len(s) - here] = len(tour)
            else:
                for _, child in sorted(down.items(), reverse=True):
                    depth[child] = here + end[child] - first[child]
                    stack += (~node, child)
            tour.append(here)
        self.tour = np.array(tour, np.int64)

    def lengths(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common symbols of the suffixes that start at a and b; a must differ from b."""
        low, high = np.minimum(self.place[a], self.place[b]), np.maximum(self.place[a], self.place[b])
        level = np.frexp((high - low + 1).astype(float))[1] - 1
        out, least = np.zeros(len(a), np.int64), self.tour
        # least[i] is the smallest depth among 2**k visits from i on; two such spans cover any range of their level.
        for k in range(level.max(initial=-1) + 1):
            at = np.nonzero(level == k)[0]
            out[at] = np.minimum(least[low[at]], least[high[at] - 2**k + 1])
            least = np.minimum(least[: -(2**k)], least[2**k :])
        return out


def _next_smaller(rank: list[int]) -> list[int]:
    """Per place the next one of smaller rank, or the number of places."""
    out, open_places = [len(rank)] * len(rank), []
    for i, r in enumerate(rank):
        while open_places and rank[open_places[-1]] > r:
            out[open_places.pop()] = i
        open_places.append(i)
    return out


def runs_between_ends(s: np.ndarray) -> np.ndarray:
    """(start, length, period) of every run of s, by start and period. Its first and last symbol must occur only there."""
    n = len(s)
    ahead, back = CommonPrefixes(s.tolist()), CommonPrefixes(s[::-1].tolist())
    found = []
    for rank in (ahead.place, -ahead.place):
        i, j = np.arange(n), np.array(_next_smaller(rank.tolist()))
        i, j = i[(i > 0) & (j < n)], j[(i > 0) & (j < n)]
        start = i - back.lengths(n - i, n - j)
        found.append(np.stack([start, j + ahead.lengths(i, j) - start, j - i], 1))
    runs = np.unique(np.concatenate(found), axis=0)
    runs = runs[runs[:, 1] >= np.maximum(LEAST_WORDS, LEAST_PERIODS * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _repetitive_stretches(words: list[bytes], text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of the words, and first and end of each stretch whose neighbouring words all occur three times as a pair in their text."""
    codes, distinct = pd.factorize(np.array(words, object))
    pairs = pd.factorize(codes[:-1] * len(distinct) + codes[1:])[0]
    pairs = pd.factorize(text_of[:-1] * (pairs.max(initial=0) + 1) + pairs)[0]
    often = (np.bincount(pairs)[pairs] >= LEAST_PERIODS - 1) & (text_of[:-1] == text_of[1:])
    edges = np.flatnonzero(np.diff(np.concatenate([[0], often, [0]])))
    first, end = edges[::2], edges[1::2] + 1
    long = end - first >= LEAST_WORDS
    return codes, first[long], end[long]


def runs_of_texts(texts: list[list[bytes]]) -> list[np.ndarray]:
    """Per text, given as words, its runs as rows of (start, length, period), by start and period."""
    begins = np.cumsum([0, *map(len, texts)])
    words = [w for t in texts for w in t]
    out = [np.zeros((0, 3), np.int64)] * len(texts)
    if len(words) < LEAST_WORDS:
        return out
    codes, first, end = _repetitive_stretches(words, np.repeat(np.arange(len(texts)), np.diff(begins)))
    found = []
    for part in np.split(np.arange(len(first)), np.flatnonzero(np.diff(np.cumsum(end - first) // TREE_WORDS)) + 1):
        if not len(part):
            continue
        # Stretches share a tree, parted by symbols that occur once.
        mark, symbols, origin = len(words), [[len(words)]], [[-1]]
        for f, e in zip(first[part], end[part]):
            mark += 1
            symbols += codes[f:e], [mark]
            origin += np.arange(f, e), [-1]
        runs = runs_between_ends(np.concatenate(symbols))
        runs[:, 0] = np.concatenate(origin)[runs[:, 0]]
        found.append(runs)
    if found:
        runs = np.concatenate(found)
        text = np.searchsorted(begins, runs[:, 0], "right") - 1
        runs[:, 0] -= begins[text]
        cuts = np.searchsorted(text, np.arange(len(texts) + 1))
        for t in np.unique(text):
            out[t] = runs[cuts[t] : cuts[t + 1]]
    return out


def without_repeats(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words that no run holds after its first period."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return [words[i] for i in np.flatnonzero(kept)]


def _blocks(texts: list[bytes | None]) -> Iterator[list[list[bytes]]]:
    block, size = [], 0
    for text in texts:
        # For bytes, split() parts words at the six ASCII white-space characters only.
        block.append((text or b"").split())
        size += len(text or b"")
        if size > TEXT_BLOCK:
            yield block
            block, size = [], 0
    yield block


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per input row: doc_id, n_words, runs (start, length and period in words) and the text without repeats.

    The remaining words are joined by single blanks. A null or wordless text has no runs and gives an
    empty text. Repeated rows and rows without a key are answered one by one; other columns are ignored.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in _blocks(batch.column("text").to_pylist()):
                runs = runs_of_texts(texts)
                flat = np.concatenate([*runs, np.zeros((0, 3), np.int64)])
                places = np.cumsum([0, *map(len, runs)]).astype(np.int32)
                items = pa.StructArray.from_arrays([pa.array(flat[:, c]) for c in range(3)], ["start", "length", "period"])
                left = [b" ".join(without_repeats(w, r) if len(r) else w).decode() for w, r in zip(texts, runs)]
                columns = [batch.column("doc_id").slice(at, len(texts)), pa.array([len(w) for w in texts], pa.int64()), pa.ListArray.from_arrays(places, items), pa.array(left, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "text"])
                at += len(texts)

    return docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text")).mapInArrow(find, RUN_SCHEMA)


def longest_run(runs: F.Column) -> F.Column:
    """The run of greatest length, on a tie the one with the smallest start, then period; null without runs."""
    order = F.array_max(F.transform(runs, lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    return F.when(order.isNotNull(), F.struct((-order["start"]).alias("start"), order["length"].alias("length"), (-order["period"]).alias("period")))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and checksums of all runs and of the text without repeats."""
    lines = F.transform("runs", lambda r: F.concat_ws("", F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = periodic_runs(docs).withColumn("top", longest_run(F.col("runs")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.floor(F.col("top.length") * 1000 / F.col("top.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    )
