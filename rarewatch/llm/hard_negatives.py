"""Mines hard negatives: vectors of another label that score close below an anchor's true neighbours.

All vectors are packed into an R-tree by sort-tile-recursive order: rows of one label are cut into slabs
along the coordinate that spreads most, and each slab into leaves along the next one. A node's bounding
box gives an interval for every coordinate's part of the inner product, so it bounds the scores inside
from both sides. Nodes wait in a best-first queue. One is passed over when no search can take anything
from it: its scores lie outside the wanted window, or strictly below the worst result that is still kept.

The table is never held as a whole. Each task searches the subtrees of its own rows and returns only
the best rows per search; a window over those picks the final ones.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarewatch.llm.common import stored
from rarewatch.session import run_folder

LEAF_ROWS, FAN_OUT = 256, 16
# Anchors that all tasks search for at once. Their vectors and results are all that the driver holds.
ANCHOR_BLOCK = 4096
UNBOUNDED = 2**62


@dataclass
class Searches:
    """Searches for the k best scores in [low, high] among the vectors of the anchor's label, or of all others.

    anchor_id, label and vector belong to anchors; anchor names the one of each search.
    """

    anchor_id: np.ndarray
    label: np.ndarray
    vector: np.ndarray
    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    k: int


def _matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """Rows filled up with zeros, which add nothing to an inner product."""
    sizes = lists.value_lengths().to_numpy()
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _tiles(vectors: np.ndarray) -> list[np.ndarray]:
    """Positions of the rows of each leaf, in sort-tile-recursive order over the two coordinates that spread most."""
    wide = np.argsort(-np.ptp(vectors.astype(float), axis=0))[:2]
    leaves = -(-len(vectors) // LEAF_ROWS)
    slabs = np.array_split(np.argsort(vectors[:, wide[0]], kind="stable"), int(np.ceil(np.sqrt(leaves))))
    return [tile for s in slabs for tile in np.array_split(s[np.argsort(vectors[s, wide[-1]], kind="stable")], -(-len(s) // LEAF_ROWS))]


def pack_tree(rows: DataFrame, width: int) -> DataFrame:
    """(vec_id, label, v, leaf): the rows in the order of the tree's leaves, stored.

    Ranges over label and first coordinate are the top level of the tree. The id parts ranges of equal vectors.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaf = 0
        for batch in batches:
            vectors, labels = _matrix(batch.column("v"), width), batch.column("label").to_numpy()
            cuts = np.flatnonzero(np.diff(labels)) + 1
            tiles = [part[tile] for part in np.split(np.arange(len(labels)), cuts) if len(part) for tile in _tiles(vectors[part])]
            if tiles:
                number = np.repeat(np.arange(leaf, leaf + len(tiles)), [len(t) for t in tiles])
                leaf += len(tiles)
                packed = batch.select(["vec_id", "label", "v"]).take(pa.array(np.concatenate(tiles)))
                yield pa.RecordBatch.from_arrays([*packed.columns, pa.array(number)], ["vec_id", "label", "v", "leaf"])

    order = ["label", F.get("v", F.lit(0)), "vec_id"]
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(ranged.mapInArrow(pack, "vec_id long, label long, v array<long>, leaf long"), "vector-tree")


def _best(search: np.ndarray, score: np.ndarray, vec_id: np.ndarray, k: int) -> np.ndarray:
    """Positions of each search's k best rows, ties to the smaller id, ordered by search and rank."""
    order = np.lexsort((vec_id, -score, search))
    first = np.searchsorted(search[order], search[order])
    return order[np.arange(len(order)) - first < k]


def search_trees(subtrees: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]], s: Searches) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Search, vec_id and score of the best rows in all subtrees, each given as vec_id, label, vectors and leaf per row."""
    found = (np.zeros(0, np.int64),) * 3
    least = s.low.copy()
    for vec_id, label, vectors, leaf in subtrees:
        if not len(vec_id):
            continue
        # Inner products of doubles are exact up to 2**53; beyond that, slower integers are.
        size = float(np.abs(s.vector).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * vectors.shape[1]
        kind = np.float64 if size < 2**53 else np.int64
        rows, queries = vectors.astype(kind), s.vector.astype(kind)
        plus, minus = np.maximum(queries, 0), np.minimum(queries, 0)
        starts = np.flatnonzero(np.diff(leaf, prepend=leaf[0] - 1) | np.diff(label, prepend=label[0]))
        ends = np.append(starts[1:], len(leaf))
        box_low, box_high = np.minimum.reduceat(rows, starts), np.maximum.reduceat(rows, starts)
        # Leaves of one label that follow each other share a parent node.
        parent = np.flatnonzero((np.arange(len(starts)) % FAN_OUT == 0) | (np.diff(label[starts], prepend=label[0]) != 0))
        levels = [(np.minimum.reduceat(box_low, parent), np.maximum.reduceat(box_high, parent), label[starts[parent]]), (box_low, box_high, label[starts])]
        bounds = []
        for low, high, own in levels:
            fits = (s.label[:, None] == own) == s.same_label
            bounds.append((np.where(fits, plus @ high.T + minus @ low.T, -UNBOUNDED), plus @ low.T + minus @ high.T))

        def wanting(level: int, node: int) -> np.ndarray:
            """The searches that may still take a row from this node."""
            upper, lower = (b[:, node][s.anchor] for b in bounds[level])
            return np.flatnonzero((upper >= least) & (lower <= s.high) & (upper > -UNBOUNDED))

        queue = [(-bounds[0][0][:, i].max(), 0, i) for i in range(len(parent))]
        heapq.heapify(queue)
        while queue:
            _, level, node = heapq.heappop(queue)
            open_searches = wanting(level, node)
            if not len(open_searches):
                continue
            if level == 0:
                for child in range(parent[node], parent[node + 1] if node + 1 < len(parent) else len(starts)):
                    heapq.heappush(queue, (-bounds[1][0][:, child].max(), 1, child))
                continue
            here = slice(starts[node], ends[node])
            asked, at = np.unique(s.anchor[open_searches], return_inverse=True)
            score = (queries[asked] @ rows[here].T).astype(np.int64)
            score = np.where(s.anchor_id[asked][:, None] == vec_id[here], -UNBOUNDED, score)[at]
            i, j = np.nonzero((score >= least[open_searches][:, None]) & (score <= s.high[open_searches][:, None]) & (score > -UNBOUNDED))
            if len(i):
                merged = [np.concatenate(x) for x in zip(found, (open_searches[i], vec_id[here][j], score[i, j]))]
                top = _best(merged[0], merged[2], merged[1], s.k)
                found = tuple(x[top] for x in merged)
                full = np.flatnonzero(np.bincount(found[0], minlength=len(least)) == s.k)
                last = np.searchsorted(found[0], full, "right") - 1
                least[full] = found[2][last]
    return found


def _search(tree: DataFrame, searches: Searches) -> DataFrame:
    """(search, rank, vec_id, score) of each search's best rows."""
    width = searches.vector.shape[1]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subtrees = ((b.column("vec_id").to_numpy(), b.column("label").to_numpy(), _matrix(b.column("v"), width), b.column("leaf").to_numpy()) for b in batches)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in search_trees(subtrees, searches)], ["search", "vec_id", "score"])

    best = Window.partitionBy("search").orderBy(F.desc("score"), "vec_id")
    found = tree.mapInArrow(find, "search long, vec_id long, score long")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= searches.k)


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, least_pct: int = 50, most_pct: int = 95, scale: int = 256
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every anchor and positive.

    Both tables hold vec_id, embedding and label. A component x counts as floor(scale * x), and a score is the
    integer inner product with the anchor. An anchor's positives are its best other rows of the same label.
    The negatives of a positive are the best rows of other labels that score between least_pct and most_pct
    percent of it; a positive without any has no rows. Ties go to the smaller vec_id. Rows without an id,
    label or vector, or with a null or non-finite component, take no part; shorter vectors count as filled up with
    zeros. A repeated row is a vector of its own; of several anchors under one id, that with the smallest
    label and vector is answered. An anchor never finds rows under its own id.
    Scores must stay below 2**62.
    """
    def usable(table: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
        ints = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
        rows = table.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
        return rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), ints.alias("v"))

    spark = vectors.sparkSession
    asked = stored(usable(anchors).groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("a")).select("vec_id", "a.*"), "anchors")
    rows = usable(vectors)
    width = max(t.agg(F.max(F.size("v"))).first()[0] or 1 for t in (asked, rows))
    tree = pack_tree(rows, width)
    out = run_folder(spark, "hard-negatives")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], schema).write.parquet(out)

    def answer(block: list) -> None:
        vector = _matrix(pa.array([r.v for r in block], pa.list_(pa.int64())), width)
        n = len(block)
        first = Searches(np.array([r.vec_id for r in block]), np.array([r.label for r in block]), vector, np.arange(n), np.full(n, -UNBOUNDED), np.full(n, UNBOUNDED), True, positives)
        near = _search(tree, first).orderBy("search", "rank").collect()
        if not near:
            return
        anchor, positive_id, score = (np.array([r[c] for r in near], np.int64) for c in ("search", "vec_id", "score"))
        # The window's ends, rounded inwards; Python's integers don't overflow on the way.
        low, high = np.array([(-(-int(x) * least_pct // 100), int(x) * most_pct // 100) for x in score], np.int64).T
        second = replace(first, anchor=anchor, low=low, high=high, same_label=False, k=negatives)
        pairs = [(i, int(first.anchor_id[a]), int(p), int(x)) for i, (a, p, x) in enumerate(zip(anchor, positive_id, score))]
        pairs = spark.createDataFrame(pairs, "search long, anchor_id long, positive_id long, positive_score long")
        found = _search(tree, second).join(pairs, "search")
        found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")).write.mode("append").parquet(out)

    # Each block is answered and written before the next one is read.
    block: list = []
    for row in asked.toLocalIterator():
        block.append(row)
        if len(block) == ANCHOR_BLOCK:
            answer(block)
            block = []
    if block:
        answer(block)
    return spark.read.schema(schema).parquet(out)
