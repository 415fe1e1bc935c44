"""Quality rules judged per document and per host.

Each document is measured once. Rule failures are then summed per host, and each host's
failure rate is pulled towards the rate of all hosts by a beta prior fitted to the hosts
themselves, so a host with three documents is not condemned by one of them. The verdict on the
host goes back to its documents: under a trusted host a document may break a soft rule, under
any other host it may not. A document that breaks no rule is always kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarewatch.llm.common import WHITE, stored, words
from rarewatch.sources.tables import read_table

SYMBOLS = "#*$%&|<>"


def _shift(name: str, value: Column, bits: Column) -> Column:
    return F.call_function(name, value, bits)


def with_signals(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words.

    Three-word windows are compared by hash. A window's hash and position share one long, so
    sorting the longs brings equal windows together; the position takes only as many bits as the
    text needs, which leaves over 40 bits of hash for texts below 8 million words.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    d = docs.withColumns({"_words": words(F.col(text)), "_lines": lines})
    d = d.withColumns({"n_words": F.size("_words").cast("long"), "_bits": F.length(F.bin(F.size("_words")))})

    def window(word: Column, i: Column) -> Column:
        key = F.xxhash64(word, F.get("_words", i + 1), F.get("_words", i + 2))
        return _shift("shiftleft", key, F.col("_bits")).bitwiseOR(i.cast("long"))

    starts = F.slice("_words", 1, F.greatest(F.size("_words") - 2, F.lit(0)))
    d = d.withColumn("_windows", F.sort_array(F.transform(starts, window)))

    def key_at(i: Column) -> Column:
        return _shift("shiftright", F.get("_windows", i), F.col("_bits"))

    def repeated(x: Column, i: Column) -> Column:
        key = _shift("shiftright", x, F.col("_bits"))
        return key.eqNullSafe(key_at(i + 1)) | key.eqNullSafe(key_at(i - 1))

    mask = _shift("shiftleft", F.lit(1).cast("long"), F.col("_bits")) - 1
    d = d.withColumn("_mask", mask).withColumn("_found", F.filter("_windows", repeated))
    d = d.withColumn("_at", F.sort_array(F.transform("_found", lambda x: x.bitwiseAND(F.col("_mask")))))
    fresh = F.transform("_at", lambda x, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get("_at", i + 1) - x, F.lit(3).cast("long"))))
    return d.withColumns({
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(body, F.lit(f"[{SYMBOLS}]")).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.aggregate(fresh, F.lit(0).cast("long"), lambda a, b: a + b),
    }).drop("_words", "_lines", "_bits", "_windows", "_mask", "_found", "_at")


def host_verdicts(judged: DataFrame, host: str, trusted_rate: float) -> DataFrame:
    """One row per host: documents, failures, failure rate shrunk by the beta prior, and trusted.

    The prior's mean is the failure rate of all documents. Its strength comes from how much the
    hosts' rates differ beyond what chance alone would give, between 1 and 1,000,000 documents.
    """
    hosts = stored(judged.groupBy(host).agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("failures")), "host-counts")
    total = hosts.agg(
        F.sum("n").alias("n"), F.sum("failures").alias("f"), F.count("*").alias("hosts"),
        F.sum(F.col("failures") * F.col("failures") / F.col("n")).alias("squares"),
    ).first()
    mean = (total.f + 0.5) / (total.n + 1) if total.n else 0.5
    spread = total.squares / total.n - (total.f / total.n) ** 2 - mean * (1 - mean) * total.hosts / total.n if total.n else 0.0
    strength = min(max(mean * (1 - mean) / spread - 1, 1.0), 1e6) if spread > 0 else 1e6
    rate = (F.col("failures") + mean * strength) / (F.col("n") + strength)
    return hosts.withColumn("host_rate", rate).withColumn("host_trusted", F.col("host_rate") <= trusted_rate)


def _judged(
    docs: DataFrame, min_words: int = 50, max_repeat_pct: int = 50, max_symbol_pct: int = 10, max_dup_line_pct: int = 30, trusted_rate: float = 0.05
) -> DataFrame:
    """Adds signals, base_failed, soft_failed, host_rate and kept to a table with the columns host and text; drops text."""
    base_failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_pct * F.col("n_words"))
    soft_failed = (100 * F.col("n_symbols") > max_symbol_pct * F.col("word_chars")) | (
        100 * F.col("n_dup_lines") > max_dup_line_pct * F.col("n_lines")
    )
    judged = with_signals(docs).drop("text").withColumns({"base_failed": base_failed, "soft_failed": soft_failed})
    judged = stored(judged.withColumn("failed", F.col("base_failed") | F.col("soft_failed")), "quality-signals")
    hosts = stored(host_verdicts(judged, "host", trusted_rate).select(F.col("host").alias("_host"), "host_rate", "host_trusted"), "host-verdicts")
    kept = ~F.col("base_failed") & (~F.col("soft_failed") | F.col("host_trusted"))
    return judged.join(hosts, F.col("host").eqNullSafe(F.col("_host"))).withColumn("kept", kept)


def quality_verdicts(docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source", **limits: float) -> DataFrame:
    """Per input row: its key, the signals, base_failed, soft_failed, host_rate and kept.

    A null or empty text has no words and fails. A null host counts as one host of its own.
    Repeated rows are judged alike and each returned. An empty table gives an empty result.
    limits are those of the rules: min_words, max_repeat_pct, max_symbol_pct, max_dup_line_pct, trusted_rate.
    """
    rows = docs.select(F.col(key).alias("doc_id"), F.col(host).alias("host"), F.col(text).alias("text"))
    return _judged(rows, **limits).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "soft_failed", "host_rate"
    )


def keep_good_documents(docs: DataFrame, text: str = "text", host: str = "source", **limits: float) -> DataFrame:
    """The rows of docs that quality_verdicts keeps, with the columns they came with."""
    rows = docs.select(F.struct("*").alias("row"), F.col(host).alias("host"), F.col(text).alias("text"))
    return _judged(rows, **limits).where("kept").select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality signals and verdict of every stored document."""
    return quality_verdicts(read_table(spark, data_dir, "documents"))
