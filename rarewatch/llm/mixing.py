"""Mixes sources to target weights by repeating each document a random number of times.

A source's repetition rate is its target share of the corpus over its present share. Each document
gets a Poisson number of copies with that mean: a hash of the document, read as a uniform number,
is looked up in the distribution's running sums. So a run can be repeated, and a document's count
depends on no other document. The copies are then shuffled over the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarewatch.llm.common import stored
from rarewatch.sources.tables import read_table

# A larger mean is drawn as the sum of several draws of at most this mean.
MEAN_PER_DRAW = 8.0
# Beyond this count the distribution of one draw holds less than a double can tell from nothing.
MOST_PER_DRAW = 48


def source_rates(docs: DataFrame, source: str, target: DataFrame | None = None, flatten: float = 0.7) -> DataFrame:
    """(source, rate): mean number of copies of each document of a source.

    target holds (source, weight); a source that it doesn't list gets no copies. Without it, a source's
    weight is its number of documents to the power of flatten, which lifts small sources. The mixed
    corpus has about as many documents as docs.
    """
    sizes = stored(docs.groupBy(F.col(source).alias("source")).agg(F.count("*").alias("n")), "source-sizes")
    if target is None:
        weighed = sizes.withColumn("weight", F.pow("n", F.lit(flatten)))
    else:
        wanted = target.groupBy(F.col("source").alias("_source")).agg(F.sum("weight").alias("weight"))
        weighed = sizes.join(wanted, F.col("source").eqNullSafe(F.col("_source")), "left").fillna(0.0, ["weight"])
    total = weighed.agg(F.sum("n").alias("n"), F.sum("weight").alias("weight")).first()
    share = F.col("weight") / F.lit(total.weight or 1.0)
    return weighed.select("source", (F.greatest(share, F.lit(0.0)) * (total.n or 0) / F.col("n")).alias("rate"))


def _running_sums(mean: Column) -> Column:
    """P(count <= k) for k from 0 on."""
    first = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("sums"))

    def following(so_far: Column, k: Column) -> Column:
        p = so_far["p"] * mean / k
        return F.struct(p.alias("p"), F.concat(so_far["sums"], F.array(F.element_at(so_far["sums"], -1) + p)).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(MOST_PER_DRAW)), first, following)["sums"]


def mix_sources(
    docs: DataFrame, target: DataFrame | None = None, key: str = "doc_id", source: str = "source", text: str = "text", seed: int = 17, flatten: float = 0.7
) -> DataFrame:
    """The columns of docs and ``copy`` (from 1), each document repeated to reach the target weights, in random order.

    Null is a source like any other. Equal rows get equal numbers of copies. An empty table stays empty. If docs
    has a column ``copy``, that stays as it is and the number of the copy is called ``copy_number``.
    """
    rates = source_rates(docs, source, target, flatten)
    rates = rates.withColumn("_draws", F.greatest(F.ceil(F.col("rate") / MEAN_PER_DRAW), F.lit(1)))
    rates = stored(rates.select(F.col("source").alias("_source"), "_draws", _running_sums(F.col("rate") / F.col("_draws")).alias("_sums")), "source-rates")

    def drawn(draw: Column) -> Column:
        uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), draw, F.col("_doc")[key], F.col("_doc")[text]), 11) * F.lit(2.0**-53)
        return F.size(F.filter("_sums", lambda below: below <= uniform)).cast("long")

    copies = F.aggregate(F.sequence(F.lit(1).cast("long"), F.col("_draws")), F.lit(0).cast("long"), lambda n, draw: n + drawn(draw))
    # As one value, the documents' own columns can't clash with those added here.
    whole = docs.select(F.struct("*").alias("_doc"))
    met = whole.join(rates, F.col("_doc")[source].eqNullSafe(F.col("_source"))).withColumn("_copies", copies).where("_copies > 0")
    mixed = met.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))))
    place = F.xxhash64(F.lit(seed + 1), F.col("_doc")[key], F.col("_copy"), F.monotonically_increasing_id())
    number = "copy_number" if "copy" in docs.columns else "copy"
    return mixed.withColumn("_place", place).orderBy("_place").select("_doc.*", F.col("_copy").alias(number))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored documents, repeated so that small sources weigh more, in random order."""
    return mix_sources(read_table(spark, data_dir, "documents"))
