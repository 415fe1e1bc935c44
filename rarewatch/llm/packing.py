"""Packs documents into training sequences, next to documents that share their rare words.

Documents are put in order of the weightiest tokens they share with others, and the order is cut into
shards of about a million tokens. So similar documents meet in one shard however large the corpus is, and
a token that fills many shards is divided by the next ones. Each shard has its own BM25 index; the
document frequencies behind it cover the whole corpus. A seed document fills as many sequences as it
can. The index then returns the unused documents most like it, and they fill the rest of its last sequence,
best first; copies of a text go to different sequences. The last one is cut at the end of the sequence, and
its rest is the next seed. So only the last sequence of a shard needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarewatch.llm.common import stored
from rarewatch.llm.token_files import DOCS_AT_ONCE, encoded, token_counts, unpacked, unpacked_parts
from rarewatch.llm.tokens import binary_array, distinct_ids, vocabulary_path
from rarewatch.sources.tables import read_table

# BM25 settings, and how many of a seed's weightiest tokens are looked up.
K1, B, QUERY_TOKENS = 1.2, 0.75, 16
SHARD_TOKENS = 1_000_000
# Tokens that place a document in the order.
PLACE_TOKENS = 3


def token_scores(weight: np.ndarray, uses: np.ndarray, length: np.ndarray | int, mean_length: float) -> np.ndarray:
    return (weight * uses * (K1 + 1) / (uses + K1 * (1 - B + B * length / mean_length))).astype(np.float32)


def first_of_highest(score: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where the highest score of each document is, the first of equal ones."""
    starts = np.cumsum(sizes) - sizes
    highest = np.flatnonzero(score == np.repeat(np.maximum.reduceat(score, starts), sizes))
    return highest[np.searchsorted(highest, starts)]


def places(ids: np.ndarray, sizes: np.ndarray, weight: np.ndarray, documents: np.ndarray, shard_docs: float, mean_length: float) -> pa.BinaryArray:
    """Each document's place in the order: its weightiest token among those that can fill a shard, then its weightiest shared ones."""
    tokens, uses, distinct = distinct_ids(ids, sizes)
    score = token_scores(weight[tokens], uses, np.repeat(sizes, distinct), mean_length) * (documents[tokens] > 1)
    best = [first_of_highest(score * (documents[tokens] >= shard_docs), distinct)]
    while len(best) < PLACE_TOKENS:
        score[best[-1]] = -1
        best.append(first_of_highest(score, distinct))
    # A document with fewer distinct tokens has a shorter place.
    chosen = tokens[np.stack(best, axis=1)][np.arange(PLACE_TOKENS) < distinct[:, None]]
    return binary_array(chosen.astype(">u4").view(np.uint8), 4 * np.minimum(distinct, PLACE_TOKENS))


class Index:
    """BM25 index of one shard: postings by token, and the weightiest tokens of each document."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, weight: np.ndarray, mean_length: float) -> None:
        token, uses, distinct = distinct_ids(ids, sizes)
        docs = np.repeat(np.arange(len(sizes)), distinct)
        score = token_scores(weight[token], uses, sizes[docs], mean_length)
        ends = np.cumsum(distinct)
        self.queries = []
        for start, end in zip(ends - distinct, ends):
            top = np.argpartition(-score[start:end], QUERY_TOKENS)[:QUERY_TOKENS] if end - start > QUERY_TOKENS else slice(None)
            self.queries.append(token[start:end][top])
        # Numbers of two bytes are sorted fastest.
        order = np.argsort(token.astype(np.min_scalar_type(len(weight))), kind="stable")
        self.docs, self.score = docs[order], score[order]
        self.first = np.searchsorted(token[order], np.arange(len(weight) + 1))

    def like(self, seed: int, unused: np.ndarray) -> np.ndarray:
        """The unused documents that share a looked-up token with the seed, most alike first."""
        total = np.zeros(len(unused), np.float32)
        for t in self.queries[seed]:
            at = slice(self.first[t], self.first[t + 1])
            total[self.docs[at]] += self.score[at]
        total *= unused
        found = np.flatnonzero(total)
        return found[np.argsort(-total[found], kind="stable")]


def fill_sequences(ids: list[np.ndarray], index: Index, room: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that cover every id once."""
    unused, sequence, offset, following = np.ones(len(ids), bool), 0, 0, 0
    near: Iterator[int] = iter(())
    texts, together = [x.tobytes() for x in ids], set()
    while True:
        doc = next((d for d in near if unused[d] and texts[d] not in together), None)
        if doc is None:
            while following < len(ids) and not unused[following]:
                following += 1
            if following == len(ids):
                return
            doc, seeds = following, True
        else:
            seeds = offset == 0
        unused[doc], start = False, 0
        together.add(texts[doc])
        while start < len(ids[doc]):
            n = min(room - offset, len(ids[doc]) - start)
            yield doc, start, n, sequence, offset
            start, offset = start + n, offset + n
            if offset == room:
                sequence, offset, seeds = sequence + 1, 0, True
        if seeds:
            near, together = iter(index.like(doc, unused)) if offset else iter(()), {texts[doc]}


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, sequence_tokens: int = 2048, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per piece: doc_id, start, length, ids, doc_tokens, sequence_id and offset.

    ids are little-endian unsigned 32-bit integers. A null text is packed as an empty one, that is as
    its end id. Repeated rows are each packed. An empty table gives no pieces.
    """
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    coded = stored(encoded(rows, tokenizer, end_id), "packing-ids")
    total = coded.agg(F.count("*").alias("docs"), F.sum("n_tokens").alias("tokens")).first()
    # One row per id of the vocabulary, however large the corpus.
    used = token_counts(coded, per_document=True).toPandas()
    documents = np.zeros(int(used["id"].max()) + 1 if len(used) else 1, np.int64)
    documents[used["id"]] = used["n"]
    weight = np.log1p((total.docs - documents + 0.5) / (documents + 0.5)).astype(np.float32)
    mean_length = (total.tokens or 0) / max(total.docs, 1)
    shards = max(1, round((total.tokens or 0) / SHARD_TOKENS))
    most_tokens = 2 * SHARD_TOKENS

    @F.arrow_udf("binary")
    def placed(control: pa.Array, data: pa.Array, n_tokens: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([control, data, n_tokens], ["control", "data", "n_tokens"])
        found = [places(ids, sizes, weight, documents, total.docs / shards, mean_length) for ids, sizes in unpacked_parts(batch)]
        return pa.concat_arrays([pa.array([], pa.binary()), *found])

    def pack_shard(part: pa.Table, first: int) -> pa.Table:
        # In random order, so that the copies of a text are not seeds one after the other.
        part = part.take(pa.array(np.random.default_rng(7).permutation(len(part)))).combine_chunks()
        found, sizes = unpacked(part.to_batches()[0])
        ids = np.split(found, np.cumsum(sizes)[:-1])
        pieces = list(fill_sequences(ids, Index(found, sizes, weight, mean_length), sequence_tokens))
        doc, start, length, sequence, offset = (np.array(x, np.int64) for x in zip(*pieces))
        return pa.table({
            "doc_id": part.column("doc_id").take(pa.array(doc)), "start": start, "length": length,
            "ids": pa.array([ids[d][s : s + n].astype("<u4").tobytes() for d, s, n, _, _ in pieces], pa.binary()),
            "doc_tokens": part.column("n_tokens").take(pa.array(doc)), "sequence_id": first + sequence, "offset": offset,
        })

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, part, tokens = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, DOCS_AT_ONCE):
                part.append(batch.slice(at, DOCS_AT_ONCE))
                tokens += sum(part[-1].column("n_tokens").to_pylist())
                if tokens >= most_tokens:
                    packed = pack_shard(pa.Table.from_batches(part), first)
                    yield from packed.to_batches()
                    first, part, tokens = packed.column("sequence_id")[-1].as_py() + 1, [], 0
        if part:
            yield from pack_shard(pa.Table.from_batches(part), first).to_batches()

    # The row number divides equal places, so copies of one text never overfill a shard.
    ordered = coded.select("*", placed("control", "data", "n_tokens").alias("place"), F.monotonically_increasing_id().alias("row"))
    dealt = ordered.repartitionByRange(shards, "place", "row").sortWithinPartitions("place", "row").drop("place", "row")
    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return dealt.mapInArrow(pack, schema)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packs all stored documents and lists the pieces with their checksums."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), vocabulary_path("byte_bpe_50k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
