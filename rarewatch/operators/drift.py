"""How far the values of each feature have moved between two tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarewatch.operators.prefix import running_before
from rarewatch.schema import FEATURES


def number_chunk(value: Column, per_doubling: int = 4096) -> Column:
    """Chunk id that grows with any double. Each doubling of its size, on either side of zero, has as many chunks."""
    size = F.least(F.log2(F.abs(value)), F.lit(1024.0))
    # The smallest double is 2 ** -1074.
    return F.when(value == 0, F.lit(0)).otherwise(F.signum(value) * (F.floor(size * per_doubling) + 1075 * per_doubling)).cast("long")


def _value_counts(rows: DataFrame, features: list[str], side: str) -> DataFrame:
    """(feature_index, value, n_<side>, n_other = 0): how often each value occurs; null stands for missing and NaN."""
    value = lambda f: F.nanvl(F.col(f).cast("double"), F.lit(None).cast("double"))
    entries = F.array(*[F.struct(F.lit(i).alias("feature_index"), value(f).alias("value")) for i, f in enumerate(features)])
    return rows.select(F.explode(entries).alias("e")).select("e.*").groupBy("feature_index", "value").agg(F.count("*").alias(side))


def feature_drift(stored: DataFrame, live: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Per feature: present values and the share of missing ones in both tables, and the distance of their distributions.

    The distance is the largest difference between the shares of present values up to any one value (the
    two-sample Kolmogorov-Smirnov statistic); null when a table has no present value. A share of missing
    values is null for a table without rows. Equal values are counted before they are ordered, and the running
    counts are taken in chunks, so no task holds a feature's values as a whole.
    """
    none = F.lit(0).cast("long")
    both = _value_counts(stored, features, "stored").withColumn("live", none).unionByName(_value_counts(live, features, "live").withColumn("stored", none))
    counts = both.groupBy("feature_index", "value").agg(F.sum("stored").alias("stored"), F.sum("live").alias("live"))
    present = F.col("value").isNotNull()
    sums = {}
    for side in ("stored", "live"):
        sums[f"n_{side}"] = F.coalesce(F.sum(F.when(present, F.col(side))), none)
        sums[f"missing_{side}"] = F.try_divide(F.coalesce(F.sum(F.when(~present, F.col(side))), none), F.sum(side))
    totals = counts.groupBy("feature_index").agg(*[c.alias(name) for name, c in sums.items()])
    running = running_before(
        counts.where(present), order=[F.col("value")], chunk=number_chunk(F.col("value")),
        values={"stored": F.col("stored"), "live": F.col("live")}, group=["feature_index"],
    ).join(totals, "feature_index")
    share = lambda side: F.try_divide(F.col(f"{side}_before") + F.col(side), F.col(f"n_{side}"))
    gaps = running.groupBy("feature_index").agg(F.max(F.abs(share("stored") - share("live"))).alias("distance"))
    names = stored.sparkSession.createDataFrame(list(enumerate(features)), "feature_index int, feature string")
    return names.join(totals, "feature_index", "left").join(gaps, "feature_index", "left").select(
        "feature_index", "feature", F.coalesce("n_stored", none).alias("n_stored"), F.coalesce("n_live", none).alias("n_live"),
        "missing_stored", "missing_live", "distance",
    )
