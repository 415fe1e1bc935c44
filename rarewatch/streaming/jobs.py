"""Live jobs over the record topic.

Every job takes a message stream in the topic-source layout (from
:mod:`rarewatch.streaming.sources`), a loaded model where one is needed, and
output folders; it starts its queries and returns them. Each query has its own
checkpoint, so a restart resumes exactly where it stopped: archives never get
a row twice and running counts neither lose nor repeat a message.

Scoring is stateless and row by row. Messages that cannot be scored (a
feature decodes to null or NaN, or the payload is not a JSON object) go to a
quarantine archive with the reason, and the scoring query keeps running.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rarewatch.functions import labels as L
from rarewatch.functions.features import scorable
from rarewatch.operators.labels import known_threat_filter
from rarewatch.operators.messages import decode_messages, split_messages
from rarewatch.operators.scoring import name_families, with_alerts
from rarewatch.schema import RECORD_COLUMNS, SAFE_LABEL, SERVED_THRESHOLD
from rarewatch.streaming.sinks import compacted_archive, console_view, parquet_archive, running_aggregate


@dataclass
class Trigger:
    """How queries run: ``available_now`` processes what is there and stops."""

    available_now: bool = False
    processing_time: str | None = None


def scored_messages(messages: DataFrame, model: PipelineModel, threshold: float = SERVED_THRESHOLD) -> tuple[DataFrame, DataFrame]:
    """(scored messages with Certainty, Status and is_alert; quarantined messages with reason)."""
    good, bad = split_messages(messages)
    return with_alerts(model.transform(good), threshold), bad


def tolerant(model: PipelineModel) -> PipelineModel:
    """A copy of ``model`` whose feature assemblers pass missing values through instead of failing.

    Used where every message is scored and the output for unscorable ones is
    discarded.
    """
    stages = [
        st.copy({st.handleInvalid: "keep"}) if isinstance(st, VectorAssembler) else st for st in model.stages
    ]
    return PipelineModel(stages=stages)


def all_messages_scored(messages: DataFrame, model: PipelineModel, threshold: float = SERVED_THRESHOLD) -> DataFrame:
    """Every decoded message with ``is_scorable``; Certainty and Status are null and
    is_alert false when unscorable (the model's output for those rows is discarded)."""
    rows = decode_messages(messages, keep=("partition", "offset", "timestamp")).withColumn("is_scorable", scorable())
    scored = with_alerts(tolerant(model).transform(rows), threshold)
    return scored.select(
        "partition",
        "offset",
        "timestamp",
        *RECORD_COLUMNS,
        "is_scorable",
        F.when(F.col("is_scorable"), F.col("Certainty")).alias("Certainty"),
        F.when(F.col("is_scorable"), F.col("Status")).alias("Status"),
        (F.col("is_scorable") & F.col("is_alert")).alias("is_alert"),
    )


def _ckpt(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def start_score_messages(
    messages: DataFrame, model: PipelineModel, out: str, quarantine: str, checkpoints: str,
    trigger: Trigger = Trigger(), live_view: bool = True, threshold: float = SERVED_THRESHOLD,
) -> list[StreamingQuery]:
    """Score every message: partition, offset, address, label, Status, Certainty.

    Outputs: the scored archive, the quarantine archive and (optionally) a
    console live view of each micro-batch.
    """
    scored, bad = scored_messages(messages, model, threshold)
    view = scored.select("partition", "offset", "address", "label", "Status", "Certainty")
    queries = [
        parquet_archive(view, out, _ckpt(checkpoints, "scored"), trigger.available_now, trigger.processing_time),
        parquet_archive(bad, quarantine, _ckpt(checkpoints, "quarantine"), trigger.available_now, trigger.processing_time),
    ]
    if live_view:
        queries.append(console_view(view.select("address", "label", "Status", "Certainty"), _ckpt(checkpoints, "view"),
                                    available_now=trigger.available_now, processing_time=trigger.processing_time))
    return queries


def start_alert_archive(
    messages: DataFrame, model: PipelineModel, archive: str, quarantine: str, checkpoints: str,
    trigger: Trigger = Trigger(), threshold: float = SERVED_THRESHOLD,
) -> list[StreamingQuery]:
    """Archive only the messages the model flags: partition, offset, timestamp, address, label, Certainty."""
    scored, bad = scored_messages(messages, model, threshold)
    flagged = scored.filter(F.col("is_alert")).select("partition", "offset", "timestamp", "address", "label", "Certainty")
    return [
        parquet_archive(flagged, archive, _ckpt(checkpoints, "alerts"), trigger.available_now, trigger.processing_time),
        parquet_archive(bad, quarantine, _ckpt(checkpoints, "quarantine"), trigger.available_now, trigger.processing_time),
    ]


def start_named_alerts(
    messages: DataFrame, model: PipelineModel, families: PipelineModel, archive: str, checkpoints: str,
    trigger: Trigger = Trigger(), threshold: float = SERVED_THRESHOLD,
) -> StreamingQuery:
    """Archive the messages that the binary model flags, each with the most likely threat family.

    Only flagged messages reach the family model.
    """
    flagged = scored_messages(messages, model, threshold)[0].filter(F.col("is_alert"))
    named = name_families(flagged, families, ["partition", "offset", "timestamp", "address", "Certainty"])
    return parquet_archive(named, archive, _ckpt(checkpoints, "named"), trigger.available_now, trigger.processing_time)


def start_threat_archive(
    messages: DataFrame, archive: str, checkpoints: str, trigger: Trigger = Trigger(), live_view: bool = True,
    safe: str = SAFE_LABEL,
) -> list[StreamingQuery]:
    """Archive messages whose given label names a threat (no model), with the ten record columns.

    The live view is a second query with its own progress; wait on both with
    ``spark.streams.awaitAnyTermination()`` to run until either stops.
    """
    decoded = decode_messages(messages, keep=())
    threats = known_threat_filter(decoded, safe)
    queries = [parquet_archive(threats, archive, _ckpt(checkpoints, "archive"), trigger.available_now, trigger.processing_time)]
    if live_view:
        queries.append(console_view(threats, _ckpt(checkpoints, "view"), available_now=trigger.available_now,
                                    processing_time=trigger.processing_time))
    return queries


def start_compacted_threats(messages: DataFrame, archive: str, checkpoints: str, trigger: Trigger = Trigger(), compact_every: int = 50, safe: str = SAFE_LABEL) -> StreamingQuery:
    """Archive messages whose given label names a threat, with partition and offset, in a log that stays compact."""
    threats = known_threat_filter(decode_messages(messages), safe)
    return compacted_archive(threats, archive, _ckpt(checkpoints, "compacted"), trigger.available_now, trigger.processing_time, compact_every)


# Tasks that share the messages of one address when they are joined with a large watchlist.
ADDRESS_SPLITS = 8


def watchlist_alerts(messages: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Messages whose address is on the watchlist, with what the list says about it.

    The watchlist is a stored table of address, n_records and n_threat, one row per address. Spark broadcasts
    it if it is small. If not, both sides are shuffled by address and one of a few splits, so that the messages
    of a very busy address don't all go to one task. Addresses compare exactly.
    """
    decoded = decode_messages(messages, keep=("partition", "offset", "timestamp"))
    split = F.pmod(F.xxhash64("partition", "offset"), F.lit(ADDRESS_SPLITS))
    listed = watchlist.withColumn("split", F.explode(F.sequence(F.lit(0), F.lit(ADDRESS_SPLITS - 1)))).withColumn("split", F.col("split").cast("long"))
    joined = decoded.withColumn("split", split).join(listed, ["address", "split"])
    return joined.select("partition", "offset", "timestamp", "address", "label", "n_records", "n_threat")


def start_watchlist_alerts(messages: DataFrame, watchlist: DataFrame, archive: str, checkpoints: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Archive every message whose address is on the stored watchlist; no model is involved."""
    return parquet_archive(watchlist_alerts(messages, watchlist), archive, _ckpt(checkpoints, "watchlist"), trigger.available_now, trigger.processing_time)


# -- running aggregates (update mode into upsert logs) ----------------------

def alert_window_counts(messages: DataFrame, model: PipelineModel, window: str = "10 minutes",
                        threshold: float = SERVED_THRESHOLD) -> DataFrame:
    """Messages, scorable messages and alerts per event-time window.

    No watermark: a message counts in its window however late it arrives.
    State is one row per window, so it grows with the time span covered, not
    with the message count.
    """
    s = all_messages_scored(messages, model, threshold)
    return s.groupBy(F.window("timestamp", window).alias("w")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(F.col("is_scorable")).alias("n_scorable"),
        F.count_if(F.col("is_alert")).alias("n_alerts"),
    ).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_messages", "n_scorable", "n_alerts"
    )


def first_alert_per_address(messages: DataFrame, model: PipelineModel, threshold: float = SERVED_THRESHOLD) -> DataFrame:
    """Per address, the earliest flagged message (by timestamp, partition, offset) and its number of alerts.

    The minimum over (timestamp, partition, offset) is a struct, which Spark aggregates by sorting; it is
    still partially aggregated before the shuffle, so a hot address costs one row per task.
    """
    s = all_messages_scored(messages, model, threshold).filter(F.col("is_alert") & F.col("address").isNotNull())
    first = F.min(F.struct("timestamp", "partition", "offset", "Certainty"))
    return s.groupBy("address").agg(first.alias("f"), F.count(F.lit(1)).alias("n_alerts")).select(
        "address", "f.partition", "f.offset", "f.timestamp", "f.Certainty", "n_alerts"
    )


def address_rollup(messages: DataFrame, model: PipelineModel, threshold: float = SERVED_THRESHOLD) -> DataFrame:
    """Per address: messages, scored messages, alerts, peak certainty and latest message time."""
    s = all_messages_scored(messages, model, threshold).filter(F.col("address").isNotNull())
    return s.groupBy("address").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(F.col("is_scorable")).alias("n_scored"),
        F.count_if(F.col("is_alert")).alias("n_alerts"),
        F.max("Certainty").alias("max_certainty"),
        F.max("timestamp").alias("last_timestamp"),
    )


def label_counts(messages: DataFrame, safe: str = SAFE_LABEL) -> DataFrame:
    """Messages per decoded label (null its own group), and whether the label names a threat."""
    d = decode_messages(messages, keep=())
    return d.groupBy("label").agg(F.count(F.lit(1)).alias("n_messages")).select(
        "label", "n_messages", L.names_threat("label", safe).alias("is_threat")
    )


def label_status_agreement(messages: DataFrame, model: PipelineModel, threshold: float = SERVED_THRESHOLD,
                           safe: str = SAFE_LABEL) -> DataFrame:
    """Scorable messages per (given label side, model Status)."""
    s = all_messages_scored(messages, model, threshold).filter(F.col("is_scorable"))
    return s.groupBy(L.side("label", safe).alias("given"), "Status").agg(F.count(F.lit(1)).alias("n_messages"))


def start_running(aggregate: DataFrame, out: str, checkpoints: str, name: str, trigger: Trigger = Trigger(), keys: list[str] | None = None) -> StreamingQuery:
    """Run one running aggregate, grouped by keys, into a log of changed rows."""
    return running_aggregate(aggregate, out, _ckpt(checkpoints, name), trigger.available_now, trigger.processing_time, keys=keys)


def start_replay(records_stream: DataFrame, out: str, checkpoints: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Deliver a replayed table into an archive, each row once across restarts."""
    return parquet_archive(records_stream, out, _ckpt(checkpoints, "replay"), trigger.available_now, trigger.processing_time)
