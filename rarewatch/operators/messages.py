"""Operators over topic messages (the streaming topic-source layout).

All are written for both batch and streaming DataFrames where the semantics
allow: decoding, quarantine and encoding are row-by-row projections; duplicate
removal and lateness are whole-history questions answered in batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarewatch.functions.features import first_bad, scorable
from rarewatch.functions.messages import decode, encode, is_blank, is_not_object
from rarewatch.operators.prefix import running_before
from rarewatch.schema import FEATURES, RECORD_COLUMNS

# Offsets per chunk when scanning a partition's history in offset order.
OFFSETS_PER_CHUNK = 1_000_000


def _decoded_once() -> F.Column:
    """The record struct of a message, from a generator. Filters on its fields stay behind that, so each payload is parsed once."""
    return F.explode(F.array(decode("value"))).alias("_r")


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """The kept message columns followed by the ten decoded record columns."""
    return messages.select(*keep, _decoded_once()).select(
        *keep, *[F.col(f"_r.{c}").alias(c) for c in RECORD_COLUMNS]
    )


def quarantine_reason() -> F.Column:
    """Why a message cannot be scored: 'empty', 'not_object' or 'bad_feature'."""
    return (
        F.when(is_blank("value"), F.lit("empty"))
        .when(is_not_object("value"), F.lit("not_object"))
        .otherwise(F.lit("bad_feature"))
    )


def split_messages(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset", "timestamp")) -> tuple[DataFrame, DataFrame]:
    """(scorable decoded messages, quarantined messages with reason, first_bad and raw value).

    The two outputs partition the input: a message is quarantined exactly when
    a feature decodes to null or NaN.
    """
    decoded = messages.select(*keep, "value", _decoded_once()).select(
        *keep, "value", *[F.col(f"_r.{c}").alias(c) for c in RECORD_COLUMNS]
    )
    ok = scorable()
    good = decoded.filter(ok).drop("value")
    bad = decoded.filter(~ok).select(
        *keep,
        quarantine_reason().alias("reason"),
        F.when(~is_blank("value"), first_bad(FEATURES)).alias("first_bad"),
        "value",
    )
    return good, bad


def dedupe_redelivered(messages: DataFrame) -> DataFrame:
    """One row per distinct non-null payload: its earliest delivery and the number of copies.

    Earliest is by timestamp, then partition, then offset. One aggregation
    with partial aggregation, so even a payload repeated across a third of
    the topic reduces to one row per task before the shuffle.
    """
    first = F.min(F.struct("timestamp", "partition", "offset"))
    return (
        messages.filter(F.col("value").isNotNull())
        .groupBy("value")
        .agg(first.alias("f"), F.count(F.lit(1)).alias("copies"))
        .select("f.partition", "f.offset", "f.timestamp", "value", "copies")
    )


def late_arrival_report(messages: DataFrame, offsets_per_chunk: int = OFFSETS_PER_CHUNK) -> DataFrame:
    """Per topic partition: messages, late messages and the largest lateness in seconds.

    A message is late when its timestamp is earlier than the latest timestamp
    of any lower offset in its partition. The running maximum is computed per
    offset chunk and carried across chunks, so a partition's history is spread
    over many tasks.
    """
    base = messages.select("partition", "offset", "timestamp")
    scanned = running_before(
        base,
        order=[F.col("offset")],
        chunk=F.floor(F.col("offset") / F.lit(offsets_per_chunk)).cast("long"),
        values={"ts": F.col("timestamp")},
        how="max",
        group=["partition"],
    )
    late = F.col("timestamp") < F.col("ts_before")
    lateness = (F.unix_micros(F.col("ts_before")) - F.unix_micros(F.col("timestamp"))) / F.lit(1e6)
    return scanned.groupBy("partition").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(late).alias("n_late"),
        F.max(F.when(late, lateness)).alias("max_lateness_seconds"),
        F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"),
    )


def record_messages(records: DataFrame, columns: list[str] = RECORD_COLUMNS) -> DataFrame:
    """One unkeyed message per record: key null, value the record as UTF-8 JSON."""
    return records.select(F.lit(None).cast("binary").alias("key"), encode(columns).alias("value"))
