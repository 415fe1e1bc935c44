"""Builds conversations from messages that quote each other.

A message is split into paragraphs by their level of quotation (one or more ``>`` in front of each line).
A hash of each normalised quoted paragraph finds the latest earlier message that wrote it; the
message whose paragraphs make up most of the quoted text is the one answered. Following the answers
back gives threads, and each message is formatted as a chat turn without the text it quotes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarewatch.llm.common import stored

MARKS = re.compile(r"[ \t]*(?:>[ \t]?)*")


def paragraphs(text: str) -> Iterator[tuple[int, str]]:
    """(level, paragraph) in order; a blank line or a change of level ends a paragraph."""
    level, lines = 0, []
    for line in text.split("\n"):
        marks = MARKS.match(line)[0]
        rest = line[len(marks) :] if ">" in marks else line
        if lines and (marks.count(">") != level or not rest.strip()):
            yield level, "\n".join(lines)
            lines = []
        level = marks.count(">")
        if rest.strip():
            lines.append(rest)
    if lines:
        yield level, "\n".join(lines)


def passage_key(paragraph: str) -> int:
    """Equal for paragraphs that differ only in case and white space, such as line breaks."""
    return int.from_bytes(blake2b(" ".join(paragraph.lower().split()).encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def _split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        own, keys = [], []
        for text in batch["text"]:
            parts = list(paragraphs(text or ""))
            own.append("\n\n".join(p for level, p in parts if not level))
            keys.append([{"level": level, "passage": passage_key(p), "size": len(p)} for level, p in parts])
        yield pd.DataFrame({"id": batch["id"], "own": own, "passages": keys})


def _threads(answers: DataFrame) -> DataFrame:
    """(id, thread_id, thread, depth): the first message that the answers lead back to, its position, and how many lead there.

    Each step doubles the distance looked back, so the number of joins is the logarithm of the longest thread.
    """
    state = stored(answers.select("id", F.coalesce("parent_id", "id").alias("thread_id"), F.coalesce("parent", "position").alias("thread"), F.col("parent_id").isNotNull().cast("long").alias("depth")), "threads")
    while True:
        above = state.select(F.col("id").alias("thread_id"), F.col("thread_id").alias("_thread_id"), F.col("thread").alias("_thread"), F.col("depth").alias("_depth"))
        further = state.select("id", "thread_id", "depth").join(above, "thread_id").select("id", F.col("_thread_id").alias("thread_id"), F.col("_thread").alias("thread"), (F.col("depth") + F.col("_depth")).alias("depth"), "_depth")
        state = stored(further, "threads")
        if not state.where("_depth > 0").limit(1).count():
            return state.drop("_depth")


def reply_threads(
    messages: DataFrame, conversation: str = "conv_id", position: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """Per message: conversation, thread, depth, position, parent, role, text without quotes, the formatted chat turn, and ids.

    thread and parent are the positions of the thread's first message and of the message answered. Several messages can
    share a position, so message_id, thread_id and parent_id tell them apart; they hold within one result.

    Sorted so that each thread stands together and each message follows the one it answers. A message
    without a quote that is found starts a thread. Only earlier messages of the same conversation can be
    answered. If no passage quoted directly is found, the message follows the writer of the least deeply
    quoted one that is. Rows equal in all four columns count as one message. A row without a conversation or
    position is a thread of its own, and each such row is returned. A null text is an empty one.
    """
    rows = messages.select(F.col(conversation).alias("conversation"), F.col(position).cast("long").alias("position"), F.col(role).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    has_place = F.col("conversation").isNotNull() & F.col("position").isNotNull()
    every = rows.where(has_place).distinct().unionByName(rows.where(~has_place))
    single = stored(every.select("*", F.monotonically_increasing_id().alias("id")), "messages")
    parts = single.select("id", "text").mapInPandas(_split, "id long, own string, passages array<struct<level int, passage long, size long>>")
    split = stored(single.drop("text").join(parts, "id"), "split-messages")

    # At one position, all quotes come before all own paragraphs, so no message answers itself or its neighbour.
    passages = split.where(has_place).select("conversation", "position", "id", F.inline("passages"))
    earlier = Window.partitionBy("conversation", "passage").orderBy("position", F.desc("level"), "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    writer = F.last(F.when(F.col("level") == 0, F.struct("position", "id")), ignorenulls=True).over(earlier)
    quoted = passages.withColumn("writer", writer).where("level > 0 AND writer IS NOT NULL")
    votes = quoted.groupBy("id", "level", "writer").agg(F.sum("size").alias("size"))
    parents = votes.groupBy("id").agg(F.max_by("writer", F.struct(-F.col("level"), "size", "writer")).alias("writer"))
    answers = stored(split.select("id", "position").join(parents.select("id", F.col("writer.position").alias("parent"), F.col("writer.id").alias("parent_id")), "id", "left"), "answers")

    placed = split.join(answers.drop("position"), "id").join(_threads(answers), "id")
    turn = F.concat(F.lit("<|"), F.coalesce("role", F.lit("user")), F.lit("|>\n"), F.col("own"), F.lit("\n"))
    return placed.select(
        F.col("conversation").alias(conversation), "thread", "depth", F.col("position").alias(position), "parent", "role", F.col("own").alias("text"), turn.alias("formatted"),
        F.col("id").alias("message_id"), "thread_id", "parent_id",
    ).orderBy(conversation, "thread", "thread_id", "depth", position, "message_id")
