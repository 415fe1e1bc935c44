"""Reproducible sampling: undersampling, class-capped samples, splits and shuffles.

Every draw is a hash of (purpose, seed, record key) (see
:mod:`rarewatch.functions.hashing`), so results depend only on the seed and the
data, not on partitioning, task retries or cluster size. Nothing here collects
rows to the driver or routes a whole class through one task: exact "first n
by random key" selections pre-filter with a key cut chosen from per-level
counts, and row positions come from chunked prefix counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarewatch.functions import labels as L
from rarewatch.functions.hashing import hash_key, uniform
from rarewatch.operators.labels import class_count_values, ratio_value
from rarewatch.operators.prefix import chunk_bits, hash_chunk, running_before
from rarewatch.schema import DEFAULT_SEED, SAFE_LABEL

KEY_BITS = 63
# Equal rows that one task numbers at a time.
COPIES_PER_BLOCK = 100_000


def undersample_majority(
    records: DataFrame, seed: int = DEFAULT_SEED, safe: str = SAFE_LABEL, key: str = "record_id"
) -> DataFrame:
    """Every threat row, and each safe row independently with probability min(1, n_threat / n_safe).

    Adds binary_label. Raises :class:`EmptyClassError` when a class is empty.
    """
    n_threat, n_safe = class_count_values(records, safe)
    r = ratio_value(n_threat, n_safe)
    keep = L.threat_filter("label", safe) | (
        L.safe_filter("label", safe) & (uniform([key], seed, "undersample") < F.lit(r))
    )
    return records.filter(keep).withColumn("binary_label", L.binary_label("label", safe))


def union_classes(first: DataFrame, second: DataFrame) -> DataFrame:
    """Concatenate two class subsets by column name, keeping duplicates (UNION ALL)."""
    return first.unionByName(second)


def train_test_parts(
    records: DataFrame, weights: tuple[float, float] = (0.8, 0.2), seed: int = DEFAULT_SEED, key: str = "record_id"
) -> DataFrame:
    """Adds ``part``: 'train' with probability weights[0] / sum(weights), else 'test'."""
    total = float(sum(weights))
    cut = weights[0] / total
    return records.withColumn(
        "part", F.when(uniform([key], seed, "split") < F.lit(cut), F.lit("train")).otherwise(F.lit("test"))
    )


def positions(df: DataFrame, seed: int, purpose: str, key: str = "record_id", group: list[str] | None = None,
              n_rows: int | None = None) -> DataFrame:
    """Adds ``position``: a seeded uniformly random 0-based order within each group.

    Rows are ordered by a 63-bit hash of their key (the key breaks ties); the
    rank comes from chunked prefix counts, so no task holds a whole group.
    """
    if n_rows is None:
        n_rows = df.count()
    bits = chunk_bits(n_rows)
    k = hash_key([key], seed, purpose)
    keyed = df.withColumn("_order", k)
    ranked = running_before(
        keyed,
        order=[F.col("_order"), F.col(key)],
        chunk=hash_chunk(F.col("_order"), KEY_BITS, bits),
        values={"_n": F.lit(1)},
        group=group,
    )
    return ranked.withColumnRenamed("_n_before", "position").drop("_order").withColumn(
        "position", F.col("position").cast("long")
    )


def shuffle_rows(records: DataFrame, seed: int = DEFAULT_SEED, key: str = "record_id") -> DataFrame:
    """Every row with a position 0..N-1 in a seeded random order."""
    return positions(records, seed, "shuffle", key)


def _level(key63: F.Column) -> F.Column:
    """Leading zero bits of a 63-bit key: key < 2**(63 - k) exactly when level >= k."""
    return F.lit(KEY_BITS) - F.length(F.bin(key63))


def capped_class_sample(
    records: DataFrame, n: int = 50_000, seed: int = DEFAULT_SEED, safe: str = SAFE_LABEL, key: str = "record_id"
) -> DataFrame:
    """Exactly min(n, class size) rows from each side; see :func:`capped_class_sample_sized`."""
    return capped_class_sample_sized(records, n, seed, safe, key)[0]


def capped_class_sample_sized(
    records: DataFrame, n: int = 50_000, seed: int = DEFAULT_SEED, safe: str = SAFE_LABEL, key: str = "record_id"
) -> tuple[DataFrame, int]:
    """Exactly min(n, class size) rows from each side, every subset of that size equally likely.

    Adds ``side``. Each row gets a random key; a side keeps its ``n`` smallest
    keys. To avoid ranking a whole class, one pass counts rows per (side, key
    level), where level k means key < 2**(63-k); the largest k that still
    leaves at least min(n, size) rows gives an exact pre-filter, which keeps
    at most about twice the wanted rows. Those are then ranked.
    """
    k = hash_key([key], seed, "capped_sample")
    keyed = records.withColumn("side", L.side("label", safe)).withColumn("_key", k)
    levels = keyed.groupBy("side", _level(F.col("_key")).alias("level")).agg(F.count(F.lit(1)).alias("n")).collect()
    sizes: dict[str, int] = {}
    by_side: dict[str, dict[int, int]] = {}
    for r in levels:
        sizes[r.side] = sizes.get(r.side, 0) + r.n
        by_side.setdefault(r.side, {})[int(r.level)] = int(r.n)
    cuts = {}
    for s, size in sizes.items():
        want = min(n, size)
        best = 0
        at_or_above = size
        for lvl in range(0, KEY_BITS + 1):
            if at_or_above >= want:
                best = lvl
            at_or_above -= by_side[s].get(lvl, 0)
        cuts[s] = best
    if not cuts:
        return keyed.limit(0).drop("_key"), 0
    keep = F.lit(False)
    for s, lvl in cuts.items():
        keep = keep | ((F.col("side") == F.lit(s)) & (_level(F.col("_key")) >= F.lit(lvl)))
    candidates = keyed.filter(keep)
    n_candidates = sum(sum(v for lv, v in by_side[s].items() if lv >= cuts[s]) for s in cuts)
    bits = chunk_bits(n_candidates)
    # Each side's kept keys fill a range of their own, which is cut evenly.
    chunk = F.coalesce(*[F.when(F.col("side") == F.lit(s), hash_chunk(F.col("_key"), KEY_BITS - lvl, bits)) for s, lvl in cuts.items()])
    ranked = running_before(
        candidates,
        order=[F.col("_key"), F.col(key)],
        chunk=chunk,
        values={"_n": F.lit(1)},
        group=["side"],
    )
    chosen = ranked.filter(F.col("_n_before") < F.lit(n)).drop("_n_before", "_key")
    return chosen, sum(min(n, size) for size in sizes.values())


def mix_capped_sample(
    records: DataFrame, n: int = 50_000, seed: int = DEFAULT_SEED, safe: str = SAFE_LABEL, key: str = "record_id"
) -> DataFrame:
    """A class-capped sample in seeded random order, with its 0-based ``position``."""
    chosen, size = capped_class_sample_sized(records, n, seed, safe, key)
    return positions(chosen.drop("side"), seed, "mix_order", key, n_rows=size)


def with_content_keys(rows: DataFrame, key: str = "row_key") -> DataFrame:
    """Adds a unique key that depends on the content alone: a digest of all columns and the number of the copy.

    For rows that come without a key, such as lines of CSV files. However the files are split or ordered,
    the same rows get the same keys. Equal rows are counted, then numbered in blocks, so many copies of one
    row don't meet in one task.
    """
    counts = rows.groupBy(*rows.columns).agg(F.count("*").alias("_copies"))
    digest = F.md5(F.to_json(F.struct(*[F.col(c) for c in rows.columns])))
    last = F.floor((F.col("_copies") - 1) / COPIES_PER_BLOCK)
    blocks = counts.select("*", digest.alias("_digest"), F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("_block"))
    first = F.col("_block") * COPIES_PER_BLOCK
    copies = F.sequence(first, F.least(first + COPIES_PER_BLOCK, F.col("_copies")) - 1)
    numbered = blocks.repartition("_digest", "_block").select(*rows.columns, "_digest", F.explode(copies).alias("_copy"))
    return numbered.select(F.concat_ws("-", "_digest", "_copy").alias(key), *rows.columns)
