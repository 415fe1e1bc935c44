"""A stream's output as a log of batches that can be compacted while it is written and read.

Every micro-batch writes one new folder, named after the batch, and every compaction one that covers a range of
batches. Folders are never changed. A folder counts from the moment that Spark marks it as complete, and a folder
that covers a range replaces those within the range. So a reader finds every batch exactly once at any moment: while
a compaction runs, after one that broke off, and after a batch was delivered again.

Compaction leaves folders alone that are larger than all newer ones together. A row is thus rewritten a few times at
most (in proportion to the logarithm of the log's size), and the number of files depends on the log's size alone.

Read a log with :func:`read_log`, not by its path. Only one job may write to a log, and one compact it, at a time. A log
belongs to one stream checkpoint: with a new checkpoint, batches are numbered from zero again and need a new log.
"""

from __future__ import annotations

import math
import re
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

FOLDER = re.compile(r"batches-(\d+)-(\d+)-[0-9a-f]{32}")
FILE_BYTES = 256 * 2**20
# How long a reader may go on reading files that have been replaced.
READER_SECONDS = 3600.0

# Folders that this process has written, and when those replaced since were.
_written: set[str] = set()
_replaced: dict[str, float] = {}


@dataclass(frozen=True)
class Part:
    """A complete folder and the batches that it covers."""

    first: int
    last: int
    path: str


def _files(spark: SparkSession, path: str):
    """The path as Hadoop sees it, and its file system."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where, where.getFileSystem(spark._jsc.hadoopConfiguration())


def _complete_parts(spark: SparkSession, path: str) -> list[Part]:
    where, files = _files(spark, path)
    if not files.exists(where):
        return []
    named = [(FOLDER.fullmatch(s.getPath().getName()), s.getPath()) for s in files.listStatus(where)]
    done = lambda p: files.exists(spark._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))
    return [Part(int(m[1]), int(m[2]), p.toString()) for m, p in named if m and done(p)]


def current_parts(spark: SparkSession, path: str) -> list[Part]:
    """The folders that hold the log's rows now, oldest first; replaced and unfinished ones are left out."""
    parts: list[Part] = []
    for part in sorted(_complete_parts(spark, path), key=lambda p: (p.first, -p.last, p.path)):
        if not parts or part.first > parts[-1].last:
            parts.append(part)
    return parts


def replaced_folders(spark: SparkSession, path: str) -> list[str]:
    """Complete folders that a larger one has replaced. Those of earlier processes stay until storage rules remove them."""
    return sorted({p.path for p in _complete_parts(spark, path)} - {p.path for p in current_parts(spark, path)})


def _write(rows: DataFrame, path: str, first: int, last: int) -> None:
    folder = f"{path.rstrip('/')}/batches-{first}-{last}-{uuid.uuid4().hex}"
    rows.write.parquet(folder)
    _written.add(_files(rows.sparkSession, folder)[0].getName())


def append_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Adds a micro-batch to the log, unless an earlier delivery of it is there already."""
    if not any(p.first <= batch_id <= p.last for p in current_parts(batch.sparkSession, path)):
        _write(batch, path, batch_id, batch_id)


def _latest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Each key's row from the latest batch; rows have a column ``batch_id``."""
    others = [c for c in rows.columns if c not in keys]
    latest = F.max_by(F.struct(*others), "batch_id").alias("_latest")
    return rows.groupBy(*keys).agg(latest).select(*[F.col(c) if c in keys else F.col(f"_latest.{c}") for c in rows.columns])


def read_log(spark: SparkSession, path: str, schema: StructType | None = None, keys: list[str] | None = None) -> DataFrame:
    """The log's rows; with keys, only each key's row from the latest batch. Empty (with schema) before the first batch."""
    parts = [p.path for p in current_parts(spark, path)]
    if not parts:
        if schema is None:
            raise FileNotFoundError(f"no complete batch in: {path}")
        return spark.createDataFrame([], schema)
    rows = (spark.read.schema(schema) if schema is not None else spark.read).parquet(*parts)
    return _latest(rows, keys) if keys else rows


def compact_log(spark: SparkSession, path: str, keys: list[str] | None = None, file_bytes: int = FILE_BYTES, reader_seconds: float = READER_SECONDS) -> int:
    """Merges the newest folders into one of few large files; returns how many folders it replaced.

    With keys, only each key's row from the latest batch goes on. Replaced folders that this process wrote are removed by
    a later compaction, once readers have had reader_seconds to finish.
    """
    where, files = _files(spark, path)
    as_path = spark._jvm.org.apache.hadoop.fs.Path
    for folder, since in list(_replaced.items()):
        if folder.startswith(f"{where.toString()}/") and time.monotonic() - since >= reader_seconds:
            files.delete(as_path(folder), True)
            del _replaced[folder]
    merged: list[Part] = []
    total = 0
    for part in reversed(current_parts(spark, path)):
        size = files.getContentSummary(as_path(part.path)).getLength()
        if size > max(file_bytes, total):
            break
        merged.insert(0, part)
        total += size
    if len(merged) < 2:
        return 0
    rows = spark.read.parquet(*[p.path for p in merged])
    rows = (_latest(rows, keys) if keys else rows).repartition(math.ceil(total / file_bytes))
    _write(rows, path, merged[0].first, merged[-1].last)
    for part in merged:
        name = as_path(part.path).getName()
        if name in _written:
            _replaced[f"{where.toString()}/{name}"] = time.monotonic()
            _written.discard(name)
    return len(merged)


def log_writer(path: str, keys: list[str] | None = None, compact_every: int = 50, reader_seconds: float = READER_SECONDS) -> Callable[[DataFrame, int], None]:
    """A foreachBatch writer that appends to a log, with a column ``batch_id``, and compacts it every so many batches."""

    def write(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id, path)
        if (batch_id + 1) % compact_every == 0:
            compact_log(batch.sparkSession, path, keys, reader_seconds=reader_seconds)

    return write
