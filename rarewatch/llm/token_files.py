"""Token files: ids ranked by frequency, in a byte code, in ascending order of document id.

A token file set is a folder with two Parquet tables. ``ranks`` lists the tokenizer's ids by how
often the corpus uses them, so frequent ids take one byte. ``ids`` has one row per document with its
control bytes and data bytes, the file part it lies in and the number of ids before it in that part.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarewatch.llm.common import stored
from rarewatch.llm.tokens import binary_array, distinct_ids, encode_texts, pack_texts, unpack_texts, vocabulary_path
from rarewatch.session import run_folder
from rarewatch.sources.tables import read_table

# Bytes of text that a task encodes at once, give or take one text.
TEXT_BYTES_AT_ONCE = 4_000_000
# Documents whose ids a task sorts, places or packs at once.
DOCS_AT_ONCE = 100


def unpacked(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all documents of the batch, and the number of ids of each."""
    sizes = batch.column("n_tokens").to_numpy()
    return unpack_texts(batch.column("control"), batch.column("data"), sizes), sizes


def unpacked_parts(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The same for a few documents at a time, which takes less memory."""
    return (unpacked(batch.slice(at, DOCS_AT_ONCE)) for at in range(0, batch.num_rows, DOCS_AT_ONCE))


def encoded(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """(doc_id, n_tokens, control, data) of the columns doc_id and text, with the tokenizer's own ids."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            upto = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy(), dtype=np.int64)
            cuts = [0, *np.flatnonzero(np.diff(upto // TEXT_BYTES_AT_ONCE)) + 1, batch.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                part = batch.slice(start, end - start)
                ids, sizes = encode_texts(part.column("text"), tokenizer, end_id)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sizes, pa.int64()), *pack_texts(ids, sizes)], ["doc_id", "n_tokens", "control", "data"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, n_tokens long, control binary, data binary")


def token_counts(ids: DataFrame, per_document: bool = False) -> DataFrame:
    """(id, n): uses of each id in the encoded documents, or the documents that use it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for found, sizes in chain.from_iterable(map(unpacked_parts, batches)):
            if per_document:
                found, _, _ = distinct_ids(found, sizes)
            uses = np.bincount(found, minlength=len(total))
            uses[: len(total)] += total
            total = uses
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["id", "n"])

    return ids.select("control", "data", "n_tokens").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encodes every whole text, with end_id after it, and writes the token files to path.

    A null text is encoded as an empty one. Repeated rows are each written; a null key comes first.
    """
    ids = stored(encoded(docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")), tokenizer, end_id), "token-ids")
    # One row per id of the vocabulary, however large the corpus.
    by_use = [r.id for r in token_counts(ids).orderBy(F.desc("n"), "id").collect()]
    docs.sparkSession.createDataFrame(list(enumerate(by_use)), "rank long, id long").coalesce(1).write.parquet(f"{path}/ranks")
    rank = np.zeros(max(by_use, default=0) + 1, np.uint32)
    rank[by_use] = np.arange(len(by_use))

    def in_ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            ids, sizes = unpacked(batch)
            ends = before + np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([part] * len(sizes), pa.int32()), pa.array(ends - sizes), batch.column("n_tokens"), *pack_texts(rank[ids], sizes)],
                ["doc_id", "part", "before", "n_tokens", "control", "data"],
            )
            before = int(ends[-1]) if len(ends) else before

    ordered = ids.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(in_ranks, "doc_id long, part int, before long, n_tokens long, control binary, data binary").write.parquet(f"{path}/ids")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids): ids as little-endian unsigned 32-bit integers, start the ids of all documents before."""
    rows = spark.read.parquet(f"{path}/ids")
    id_of = np.array([r.id for r in spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()], np.uint32)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes = unpacked(batch)
            values = binary_array(id_of[ids].astype("<u4").view(np.uint8), 4 * sizes)
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in ("doc_id", "part", "before", "n_tokens")] + [values], ["doc_id", "part", "before", "n_tokens", "ids"])

    decoded = rows.mapInArrow(decode, "doc_id long, part int, before long, n_tokens long, ids binary")
    # One row per file part.
    earlier = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(earlier, F.lit(0)).alias("earlier"))
    return decoded.join(F.broadcast(parts), "part").select("doc_id", (F.col("earlier") + F.col("before")).alias("start"), "n_tokens", "ids")


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the token files of all stored documents and lists what they hold: place, length and checksum."""
    path = run_folder(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path, vocabulary_path("word_bpe_49k.json"), end_id=2)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
