"""Scores texts with a hashed maximum-entropy language model.

A word's probability is that of its class in its context, times that of the word in its class. The class
comes from a softmax over features of the two words before: each of them (the farther one skips a
word) and both together, hashed into a fixed number of rows. The share of a word in its class comes
from its count. With all weights at zero this is the unigram model, and training can only sharpen it.

Counts cover every training document. The most frequent words go to all tasks as a table of fixed
size; all other words form one class and meet their counts in a join. Training passes over the
documents in a few parts: each task sums the gradient over its share, Spark adds the sums up, and the
weights take one step.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, chain, repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rarewatch.llm.common import stored
from rarewatch.sources.tables import read_table

# Words known to every task, classes of them (the last one is for all other words), rows by kind of feature.
KNOWN_WORDS, CLASSES, ROWS = 200_000, 32, 8192
KINDS = 3
TOKENS_AT_ONCE, TEXTS_AT_ONCE = 50_000, 500
# Rows of weights whose gradient travels as one value.
BLOCK = 512
END = b""


def text_tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space with A-Z in lower case, then the end."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END]


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) of all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def emit() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column("text"):
                found.update(text_tokens(text.as_py()))
                if len(found) > 1_000_000:
                    yield emit()
                    found.clear()
        yield emit()

    return docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int = KNOWN_WORDS) -> list[Row]:
    """At most so many of the most frequent words; words of about equal frequency come in or stay out together.

    A histogram of the frequencies gives the limit first, so only the words above it reach the driver.
    """
    level = F.floor(F.ln("n") * 64)
    sizes = counts.groupBy(level.alias("level")).agg(F.count("*").alias("words")).orderBy(F.desc("level")).collect()
    fitting = [r.level for r, total in zip(sizes, accumulate(r.words for r in sizes)) if total <= most]
    return sorted(counts.where(level >= fitting[-1]).collect(), key=lambda r: (-r.n, r.word)) if fitting else []


class Vocabulary:
    """Ids of the known words, their classes and their log shares in them; the last id is any other word."""

    def __init__(self, words: list[bytes], counts: np.ndarray, tokens: int, distinct: int) -> None:
        self.ids = {w: i for i, w in enumerate(words)}
        self.other, self.end = len(words), self.ids[END]
        self.counts = np.append(counts, 0)
        mass = counts + 0.5
        rest = tokens - counts.sum() + 0.5 * (distinct - len(words) + 1)
        before = np.cumsum(mass) - mass
        self.classes = np.append((before / mass.sum() * (CLASSES - 1)).astype(np.int64), CLASSES - 1)
        by_class = np.bincount(self.classes, np.append(mass, rest), CLASSES)
        # Very frequent words can leave classes without a word; those get next to no probability.
        self.prior = np.log(np.maximum(by_class / by_class.sum(), 1e-12)).astype(np.float32)
        self.share = np.append(np.log(mass / by_class[self.classes[:-1]]), 0)
        self.total, self.rest = by_class.sum(), rest

    def encode(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all tokens in a row, and the lengths of the texts."""
        lengths = np.array(list(map(len, texts)))
        return np.fromiter(map(self.ids.get, chain.from_iterable(texts), repeat(self.other)), np.int64, lengths.sum()), lengths

    def features(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Rows of weights for each token; before a text stand ends."""
        near = np.concatenate([[self.end], ids[:-1]])
        far = np.concatenate([[self.end, self.end], ids])[: len(ids)]
        far[np.cumsum(lengths) - lengths] = self.end
        hashed = [(x.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(51)).astype(np.int64) for x in (near, far, near * (self.other + 1) + far)]
        return np.stack([h % ROWS + kind * ROWS for kind, h in enumerate(hashed)])


def class_probabilities(weights: np.ndarray, prior: np.ndarray, rows: np.ndarray) -> np.ndarray:
    odds = prior + weights[rows[0]]
    for row in rows[1:]:
        odds += weights[row]
    odds -= odds.max(1, keepdims=True)
    np.exp(odds, out=odds)
    odds /= odds.sum(1, keepdims=True)
    return odds


def gradient_sums(docs: DataFrame, words: Broadcast, weights: np.ndarray) -> np.ndarray:
    """By row of weights: the gradient of the log likelihood of all texts, and how often the row was used."""
    def slopes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v, total = words.value, np.zeros((KINDS * ROWS, CLASSES + 1), np.float32)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                ids, lengths = v.encode([text_tokens(t) for t in batch.column("text").slice(at, TEXTS_AT_ONCE).to_pylist()])
                rows = v.features(ids, lengths)
                for first in range(0, len(ids), TOKENS_AT_ONCE):
                    part, real = rows[:, first : first + TOKENS_AT_ONCE], v.classes[ids[first : first + TOKENS_AT_ONCE]]
                    slope = np.ones((len(real), CLASSES + 1), np.float32)
                    slope[:, :CLASSES] = -class_probabilities(weights, v.prior, part)
                    slope[np.arange(len(real)), real] += 1
                    for row in part:
                        order = np.argsort(row.astype(np.uint16), kind="stable")
                        used, starts = np.unique(row[order], return_index=True)
                        total[used] += np.add.reduceat(slope[order], starts, axis=0)
        for block in range(0, len(total), BLOCK):
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([total[block : block + BLOCK].tobytes()], pa.binary())], ["block", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, value in zip(batch.column("block").to_pylist(), batch.column("sums").to_pylist()):
                sums[block] = sums.get(block, 0) + np.frombuffer(value, np.float32)
        for block, value in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([value.tobytes()], pa.binary())], ["block", "sums"])

    schema = "block int, sums binary"
    total = np.zeros((KINDS * ROWS, CLASSES + 1), np.float32)
    for r in docs.select("text").mapInArrow(slopes, schema).repartition("block").mapInArrow(add, schema).collect():
        total[r.block : r.block + BLOCK] += np.frombuffer(r.sums, np.float32).reshape(-1, CLASSES + 1)
    return total


def _step(weights: np.ndarray, sums: np.ndarray, prior: np.ndarray, rate: float = 0.5, steady: float = 20.0) -> np.ndarray:
    """One gradient step, scaled by how often each weight would be used; steady keeps rare rows near zero."""
    return weights + np.clip(rate * sums[:, :CLASSES] / (sums[:, CLASSES:] * np.exp(prior) + steady), -1, 1).astype(np.float32)


def score_texts(docs: DataFrame, held_out: Column, parts: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per input row: doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.

    The model learns from the rows where held_out isn't true; each part of them gives one gradient step. base_score is
    the unigram model's log10 probability of the text, score the full model's. A null or empty
    text is scored as its end alone. Repeated rows are each scored. An empty table stays empty.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    train = rows.where("NOT held_out")
    counts = stored(word_counts(train), "word-counts")
    total = counts.agg(F.sum("n").alias("tokens"), F.count("*").alias("words")).first()
    known = frequent_words(counts.where(F.col("word") != F.lit(END)))
    ends = [r.n for r in counts.where(F.col("word") == F.lit(END)).collect()] or [0]
    vocabulary = Vocabulary([END, *(bytes(r.word) for r in known)], np.array([*ends, *(r.n for r in known)]), total.tokens or 0, total.words or 1)
    words = spark.sparkContext.broadcast(vocabulary)
    weights = np.zeros((KINDS * ROWS, CLASSES), np.float32)
    for part in range(parts):
        share = train.where(F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(parts)) == part)
        weights = _step(weights, gradient_sums(share, words, weights), vocabulary.prior)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v, row = words.value, TaskContext.get().partitionId() << 33
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(at, TEXTS_AT_ONCE)
                texts = [text_tokens(t) for t in some.column("text").to_pylist()]
                ids, lengths = v.encode(texts)
                features, logs = v.features(ids, lengths), v.share[ids]
                for first in range(0, len(ids), TOKENS_AT_ONCE):
                    part = slice(first, first + TOKENS_AT_ONCE)
                    p = class_probabilities(weights, v.prior, features[:, part])
                    logs[part] += np.log(p[np.arange(len(p)), v.classes[ids[part]]])
                starts, other = np.cumsum(lengths) - lengths, ids == v.other
                base = np.where(other, 0, np.log((v.counts[ids] + 0.5) / v.total))
                known_tokens = np.add.reduceat((v.counts[ids] > 0).astype(np.int64), starts)
                rare = [[t[i] for i in np.flatnonzero(other[s : s + n])] for t, s, n in zip(texts, starts, lengths)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row + np.arange(len(texts))), some.column("doc_id"), some.column("held_out"), pa.array(lengths, pa.int64()), pa.array(known_tokens),
                     pa.array(np.add.reduceat(base, starts)), pa.array(np.add.reduceat(logs, starts)), pa.array(rare, pa.list_(pa.binary()))],
                    ["row", "doc_id", "held_out", "n_tokens", "n_known", "base", "model", "rare"],
                )
                row += len(texts)

    schema = "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base double, model double, rare array<binary>"
    scored = stored(rows.mapInArrow(score, schema), "known-word-scores")
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").withColumn("mass", F.coalesce("n", F.lit(0)) + 0.5)
    rest = rare.groupBy("row").agg(
        F.count("n").alias("seen"), F.sum(F.ln(F.col("mass") / vocabulary.total)).alias("rest_base"), F.sum(F.ln(F.col("mass") / vocabulary.rest)).alias("rest_model")
    )
    whole = scored.drop("rare").join(rest, "row", "left").fillna(0, ["seen", "rest_base", "rest_model"])
    log10 = lambda a, b: (F.col(a) + F.col(b)) / float(np.log(10))
    return whole.select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.col("seen")).alias("n_known"), F.lit(total.tokens or 0).cast("long").alias("train_tokens"),
        log10("base", "rest_base").alias("base_score"), log10("model", "rest_model").alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores all stored documents, learning from about four fifths of them."""
    return score_texts(read_table(spark, data_dir, "documents"), F.crc32(F.col("doc_id").cast("string")) % 5 == 1)
