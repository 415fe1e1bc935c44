"""Profiles and data-quality reports over the record table.

All are grouped aggregations with partial (map-side) aggregation, so a hot
address (one address may hold a large share of all rows) or the dominant safe
label reduces to one row per task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarewatch.functions import labels as L
from rarewatch.functions.dates import day_key, key_day, key_year
from rarewatch.functions.features import is_present
from rarewatch.schema import DOUBLE_FEATURES, FEATURES, RECORD_COLUMNS, SAFE_LABEL


def _present_double(c: str):
    col = F.col(c).cast("double")
    return F.when(is_present(c), col)


def address_activity_profile(records: DataFrame, safe: str = SAFE_LABEL) -> DataFrame:
    """Per exact address: rows, threat rows, first and last active (year, day), total income, labels."""
    dated = day_key()
    agg = (
        records.filter(F.col("address").isNotNull())
        .groupBy("address")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(~L.is_safe("label", safe)).alias("n_threat"),
            F.min(dated).alias("first"),
            F.max(dated).alias("last"),
            F.sum(_present_double("income")).alias("total_income"),
            F.countDistinct("label").alias("n_labels"),
        )
    )
    return agg.select(
        "address",
        "n_rows",
        "n_threat",
        key_year(F.col("first")).alias("first_year"),
        key_day(F.col("first")).alias("first_day"),
        key_year(F.col("last")).alias("last_year"),
        key_day(F.col("last")).alias("last_day"),
        "total_income",
        "n_labels",
    )


def address_label_conflicts(records: DataFrame, safe: str = SAFE_LABEL) -> DataFrame:
    """Addresses with both safe and threat labels, with how many threat families."""
    safe_row = F.col("label") == F.lit(safe)
    agg = (
        records.filter(F.col("address").isNotNull() & F.col("label").isNotNull())
        .groupBy("address")
        .agg(
            F.count_if(safe_row).alias("n_safe"),
            F.count_if(~safe_row).alias("n_threat"),
            F.countDistinct(F.when(~safe_row, F.col("label"))).alias("n_families"),
        )
    )
    return agg.filter((F.col("n_safe") > 0) & (F.col("n_threat") > 0))


def daily_label_summary(records: DataFrame, safe: str = SAFE_LABEL) -> DataFrame:
    """Per (year, day), nulls as their own groups: safe, threat and unlabelled rows, total income."""
    return records.groupBy("year", "day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("label") == F.lit(safe)).alias("n_safe"),
        F.count_if(L.names_threat("label", safe)).alias("n_threat"),
        F.count_if(F.col("label").isNull()).alias("n_unlabelled"),
        F.sum(_present_double("income")).alias("total_income"),
    )


def family_year_counts(records: DataFrame, safe: str = SAFE_LABEL) -> DataFrame:
    """Threat rows and distinct addresses per exact threat label and year."""
    return (
        records.filter(L.names_threat("label", safe))
        .groupBy("label", "year")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("address").alias("n_addresses"))
    )


def feature_summary(records: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """One row per feature: present, null and NaN counts; min, max, mean and sample stddev of present values.

    All eight features are summarised in one pass over the table.
    """
    aggs = []
    for f in features:
        present = _present_double(f)
        nan = F.count_if(F.isnan(F.col(f))) if f in DOUBLE_FEATURES else F.lit(0).cast("long")
        aggs.append(
            F.struct(
                F.count(present).alias("n_present"),
                F.count_if(F.col(f).isNull()).alias("n_null"),
                nan.alias("n_nan"),
                F.min(present).alias("min"),
                F.max(present).alias("max"),
                F.avg(present).alias("mean"),
                F.stddev_samp(present).alias("stddev"),
            ).alias(f)
        )
    wide = records.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(i).alias("feature_index"), F.lit(f).alias("feature"), F.col(f).alias("s"))
            for i, f in enumerate(features)
        ]
    )
    return wide.select(F.explode(rows).alias("r")).select(
        F.col("r.feature_index").cast("int").alias("feature_index"),
        F.col("r.feature").alias("feature"),
        *[F.col(f"r.s.{c}").alias(c) for c in ["n_present", "n_null", "n_nan", "min", "max", "mean", "stddev"]],
    )


def feature_quantiles_approx(
    records: DataFrame,
    probabilities: tuple[float, ...] = (0.01, 0.25, 0.5, 0.75, 0.99),
    accuracy: int = 10_000,
    features: list[str] = FEATURES,
) -> DataFrame:
    """Approximate quantiles of every feature in one pass (Greenwald-Khanna sketches).

    With ``accuracy`` A the returned value's rank is within n / A of the exact
    rank; the default 10,000 keeps it inside 0.001 * n. Values are actual
    present values of the feature; a feature with no present values gives null.
    """
    probs = F.array(*[F.lit(float(q)) for q in probabilities])
    wide = records.agg(
        *[F.percentile_approx(_present_double(f), probs, accuracy).alias(f) for f in features]
    )
    rows = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("v")) for f in features])
    per_feature = wide.select(F.explode(rows).alias("r"))
    return per_feature.select(
        F.col("r.feature").alias("feature"),
        F.posexplode(F.coalesce(F.col("r.v"), F.array_repeat(F.lit(None).cast("double"), len(probabilities)))).alias("i", "value"),
    ).select(
        "feature",
        F.element_at(probs, F.col("i") + 1).alias("q"),
        F.col("value").cast("double").alias("value"),
    )


def distinct_addresses_approx(records: DataFrame, safe: str = SAFE_LABEL, rsd: float = 0.01) -> DataFrame:
    """Per side: exact row count and a HyperLogLog++ estimate of distinct addresses.

    ``rsd`` is the relative standard deviation of the estimate; 0.01 keeps
    the error under 5% with a wide margin while each sketch stays a few KB.
    """
    return records.groupBy(L.side("label", safe).alias("side")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("address", rsd).alias("approx_addresses"),
    )


def duplicate_record_groups(records: DataFrame, columns: list[str] = RECORD_COLUMNS) -> DataFrame:
    """Groups of two or more records with equal content (nulls equal, NaN equal NaN)."""
    return (
        records.groupBy(*columns)
        .agg(F.min("record_id").alias("first_record_id"), F.count(F.lit(1)).alias("n_rows"))
        .filter(F.col("n_rows") >= 2)
        .select("first_record_id", "n_rows", "address", "label")
    )


def fit_feature_scaler(rows: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Per feature, the sample standard deviation over the given rows, without centring.

    0 when there are fewer than two rows or all values are equal. One pass.
    """
    wide = rows.agg(*[F.stddev_samp(F.col(f).cast("double")).alias(f) for f in features])
    entries = F.array(
        *[F.struct(F.lit(i).alias("feature_index"), F.lit(f).alias("feature"), F.col(f).alias("std")) for i, f in enumerate(features)]
    )
    return wide.select(F.explode(entries).alias("e")).select(
        F.col("e.feature_index").cast("int").alias("feature_index"),
        F.col("e.feature").alias("feature"),
        F.coalesce(F.when(~F.isnan(F.col("e.std")), F.col("e.std")), F.lit(0.0)).alias("std"),
    )


def scale_with_stats(rows: DataFrame, stds: list[float], features: list[str] = FEATURES) -> DataFrame:
    """record_id and the feature array divided by the given standard deviations (0 where std is 0)."""
    from rarewatch.functions.features import scaled_feature

    return rows.select("record_id", F.array(*[scaled_feature(f, s) for f, s in zip(features, stds)]).alias("scaled"))
