"""Streaming sinks with exactly-once results.

* Append-only outputs use Spark's Parquet file sink: its commit log under
  ``_spark_metadata`` and the query checkpoint make a restart add nothing
  twice. Read such an archive from its root so the commit log is honoured.
* Running aggregates (update mode) write each micro-batch's changed rows to a
  log (see :mod:`rarewatch.streaming.batch_log`), which is compacted as it
  grows; :func:`read_upsert_log` keeps each key's row from the latest batch.
* :func:`compacted_archive` does the same for appended rows, where many small
  batches would leave too many small files.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from rarewatch.streaming.batch_log import log_writer, read_log


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def parquet_archive(
    stream: DataFrame, path: str, checkpoint: str, available_now: bool = False, processing_time: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Append the stream to a Parquet archive, resuming from ``checkpoint``."""
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, available_now, processing_time).start(path)


def console_view(
    stream: DataFrame, checkpoint: str, num_rows: int = 20, available_now: bool = False, processing_time: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Print each micro-batch (first ``num_rows`` rows) with its own progress checkpoint.

    Every task hands over its first rows only, so a large batch doesn't pass through Spark's driver.
    """
    def show(batch: DataFrame, batch_id: int) -> None:
        print(f"Batch: {batch_id}")
        # A sorted limit runs every task, which a stream with state needs to save that state.
        first = batch.select(F.struct(*[F.col(f"`{c}`") for c in batch.columns]).alias("row"), F.monotonically_increasing_id().alias("place"))
        first.orderBy("place").select("row.*").show(num_rows)

    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(show)
    return _trigger(writer, available_now, processing_time).start()


def running_aggregate(
    stream: DataFrame, path: str, checkpoint: str, available_now: bool = False, processing_time: str | None = None,
    name: str | None = None, keys: list[str] | None = None,
) -> StreamingQuery:
    """Run a streaming aggregation in update mode into a log at ``path``.

    With its grouping keys, compaction drops the values that later batches have replaced.
    """
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(log_writer(path, keys))
    )
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, available_now, processing_time).start()


def compacted_archive(stream: DataFrame, path: str, checkpoint: str, available_now: bool = False, processing_time: str | None = None, compact_every: int = 50) -> StreamingQuery:
    """Append the stream to a log at ``path`` whose small files are merged every so many batches; read it with read_log."""
    writer = stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(log_writer(path, compact_every=compact_every))
    return _trigger(writer, available_now, processing_time).start()


def _read_or_empty(spark: SparkSession, path: str, schema: StructType | None) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if schema is not None and ("PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc)):
            return None
        raise


def read_archive(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Rows committed to a Parquet archive; empty (with ``schema``) if no batch has run yet."""
    df = _read_or_empty(spark, path, schema)
    return df if df is not None else spark.createDataFrame([], schema)


def read_upsert_log(spark: SparkSession, path: str, keys: list[str], columns: list[str],
                    schema: StructType | None = None) -> DataFrame:
    """Current value of every key: its row from the latest batch that changed it.

    Empty (with ``schema``) if no batch has written yet.
    """
    numbered = StructType([*schema.fields, StructField("batch_id", LongType())]) if schema is not None else None
    return read_log(spark, path, numbered, keys).select(*columns)


def wait_all(queries: list[StreamingQuery]) -> None:
    """Block until every query has stopped (for bounded triggers), re-raising a failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name or q.id} failed: {q.exception()}")


def run_until_any_stops(spark: SparkSession, queries: list[StreamingQuery], poll_seconds: float = 1.0) -> None:
    """Block until one of ``queries`` stops, then stop the others, as a fan-out job does; a failed query re-raises.

    Watches only the given queries, so queries that stopped earlier in the
    same session do not end the wait.
    """
    while queries and all(q.isActive for q in queries):
        queries[0].awaitTermination(poll_seconds)
    for q in queries:
        if q.isActive:
            q.stop()
    for q in queries:
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name or q.id} failed: {q.exception()}")
