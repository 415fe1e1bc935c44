"""Label-level operators: binary labels, class sides, counts, the label index and label hygiene.

Every count here is one aggregation pass with map-side partial aggregation, so
a hot label (the safe class is about 98% of rows) costs one row per task
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarewatch.functions import labels as L
from rarewatch.schema import SAFE_LABEL


class EmptyClassError(ValueError):
    """Raised when balancing is asked for a table that lacks one of the two classes."""


def with_binary_label(records: DataFrame, safe: str = SAFE_LABEL, label: str = "label") -> DataFrame:
    return records.withColumn("binary_label", L.binary_label(label, safe))


def binary_labels(records: DataFrame, safe: str = SAFE_LABEL) -> DataFrame:
    """record_id and binary_label: 0 only for an exact safe label."""
    return records.select("record_id", L.binary_label("label", safe).alias("binary_label"))


def class_partition(records: DataFrame, safe: str = SAFE_LABEL) -> tuple[DataFrame, DataFrame]:
    """(threat rows, safe rows): two complementary filters; both push down to Parquet."""
    return records.filter(L.threat_filter("label", safe)), records.filter(L.safe_filter("label", safe))


def class_sides(records: DataFrame, safe: str = SAFE_LABEL) -> DataFrame:
    """record_id and side ('safe' or 'threat') for every record."""
    return records.select("record_id", L.side("label", safe).alias("side"))


def known_threat_filter(df: DataFrame, safe: str = SAFE_LABEL, label: str = "label") -> DataFrame:
    """Rows whose given label names a threat. A null label is dropped. No model involved."""
    return df.filter(L.names_threat(label, safe))


def threat_watchlist(records: DataFrame, safe: str = SAFE_LABEL) -> DataFrame:
    """address, n_records and n_threat of every address with at least one record whose label names a threat."""
    counts = records.where(F.col("address").isNotNull()).groupBy("address").agg(
        F.count("*").alias("n_records"), F.count_if(L.names_threat("label", safe)).alias("n_threat")
    )
    return counts.where("n_threat > 0")


def class_counts(records: DataFrame, safe: str = SAFE_LABEL) -> DataFrame:
    """One row: n_threat and n_safe, counted in a single pass."""
    safe_row = L.is_safe("label", safe)
    return records.agg(
        F.count_if(~safe_row).alias("n_threat"),
        F.count_if(safe_row).alias("n_safe"),
    )


def class_count_values(records: DataFrame, safe: str = SAFE_LABEL) -> tuple[int, int]:
    row = class_counts(records, safe).collect()[0]
    return int(row.n_threat), int(row.n_safe)


def require_both_classes(n_threat: int, n_safe: int) -> None:
    if n_threat == 0 and n_safe == 0:
        raise EmptyClassError("both classes are empty: the table has no rows")
    if n_threat == 0:
        raise EmptyClassError("the threat class is empty: no record has a non-safe label")
    if n_safe == 0:
        raise EmptyClassError("the safe class is empty: no record has the safe label")


def ratio_value(n_threat: int, n_safe: int) -> float:
    require_both_classes(n_threat, n_safe)
    return min(1.0, n_threat / n_safe)


def balance_ratio(records: DataFrame, safe: str = SAFE_LABEL) -> DataFrame:
    """One row: n_threat, n_safe and the share of safe rows to keep, min(1, n_threat / n_safe).

    Fails with :class:`EmptyClassError` naming the empty class.
    """
    n_threat, n_safe = class_count_values(records, safe)
    r = ratio_value(n_threat, n_safe)
    spark = records.sparkSession
    return spark.createDataFrame(
        [(n_threat, n_safe, r)], "n_threat BIGINT, n_safe BIGINT, ratio DOUBLE"
    )


def label_counts(records: DataFrame) -> DataFrame:
    """Rows per exact label value; null is a group of its own."""
    return records.groupBy("label").agg(F.count(F.lit(1)).alias("n_rows"))


def index_labels(records: DataFrame) -> DataFrame:
    """label, n_rows and label_index: 0.0 for the most frequent label, ties by code point.

    The window runs over the aggregated label table, one row per distinct
    label, which is the class set of the model.
    """
    counts = records.filter(F.col("label").isNotNull()).groupBy("label").agg(F.count(F.lit(1)).alias("n_rows"))
    order = Window.orderBy(F.col("n_rows").desc(), F.col("label").asc())
    return counts.select("label", "n_rows", (F.row_number().over(order) - 1).cast("double").alias("label_index"))


def fold_label(label: str = "label"):
    """Trimmed (any edge white space) and lower-cased; look-alike letters stay apart."""
    return F.lower(F.regexp_replace(F.col(label), r"(?U)^\s+|\s+$", ""))


def label_hygiene_report(records: DataFrame, safe: str = SAFE_LABEL) -> DataFrame:
    """Each exact label with its count, whether it is the safe label, its folded form,
    and whether another label folds to the same text."""
    counts = label_counts(records).withColumn("folded", fold_label())
    variants = (
        counts.filter(F.col("label").isNotNull())
        .groupBy("folded")
        .agg(F.count(F.lit(1)).alias("n_variants"))
    )
    return counts.join(variants, "folded", "left").select(
        "label",
        "n_rows",
        L.is_safe("label", safe).alias("is_safe"),
        "folded",
        F.coalesce((F.col("n_variants") > 1) & F.col("label").isNotNull(), F.lit(False)).alias("has_variant"),
    )
