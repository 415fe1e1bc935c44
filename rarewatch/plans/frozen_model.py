"""Jobs that apply the saved binary model (the frozen forest and its scaler) to stored records.

Scoring works row by row with the broadcast model (see
:mod:`rarewatch.operators.forest`): it adds no shuffle, so each job's cost is
its scan plus, where it groups, one partially aggregated shuffle.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarewatch.functions import labels as L
from rarewatch.functions.dates import day_key, key_day, key_year
from rarewatch.functions.features import scorable
from rarewatch.operators import forest
from rarewatch.operators.evaluation import binary_evaluation
from rarewatch.operators.explain import with_effects
from rarewatch.operators.scoring import score, split_scorable, threat_probability, with_alerts
from rarewatch.plans.common import frozen_model
from rarewatch.session import run_folder
from rarewatch.sources import tables
from rarewatch.schema import SERVED_THRESHOLD


def score_batch_frozen(spark: SparkSession, data_dir: str) -> DataFrame:
    """record_id, raw_prediction, probability and prediction for every scorable record."""
    model = frozen_model(spark, data_dir)
    rows = split_scorable(tables.records(spark, data_dir)).scorable
    return score(model, rows).select(
        "record_id", vector_to_array("raw_prediction").alias("raw_prediction"), vector_to_array("probability").alias("probability"), "prediction"
    )


def scored_alerts(spark: SparkSession, data_dir: str, threshold: float = SERVED_THRESHOLD):
    """(scorable rows with Certainty/Status/is_alert, rows set aside)."""
    model = frozen_model(spark, data_dir)
    split = split_scorable(tables.records(spark, data_dir))
    return with_alerts(score(model, split.scorable), threshold), split.set_aside


def batch_score_alerts_to(spark: SparkSession, data_dir: str, alerts_path: str, set_aside_path: str,
                          threshold: float = SERVED_THRESHOLD) -> DataFrame:
    """Writes every scorable record's Status and Certainty to ``alerts_path`` and the
    unscorable records to ``set_aside_path``; returns the written alert table."""
    scored, set_aside = scored_alerts(spark, data_dir, threshold)
    tables.write_parquet(scored.select("record_id", "address", "label", "Status", "Certainty"), alerts_path)
    tables.write_parquet(set_aside, set_aside_path)
    return spark.read.parquet(alerts_path)


def batch_score_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the whole stored table; alerts and unscorable rows are written to a run folder."""
    run = run_folder(spark, "batch_score_alerts")
    return batch_score_alerts_to(spark, data_dir, f"{run}/alerts", f"{run}/unscorable")


def explain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each feature raised or lowered the threat probability of every record that the saved model flags."""
    flagged = scored_alerts(spark, data_dir)[0].where("is_alert")
    explained = with_effects(flagged, tables.forest_nodes(spark, data_dir), tables.scaler_stats(spark, data_dir))
    return explained.select("record_id", "address", "Certainty", "base", "effects", "main_feature")


def daily_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (year, day): scored rows, alerts, labelled threats and threats caught."""
    scored, _ = scored_alerts(spark, data_dir)
    threat = ~L.is_safe("label")
    return scored.groupBy("year", "day").agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.count_if(F.col("is_alert")).alias("n_alerts"),
        F.count_if(threat).alias("n_threat"),
        F.count_if(threat & F.col("is_alert")).alias("n_caught"),
    )


def top_risky_addresses(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k addresses with the highest threat probability on any record.

    Groups by address with partial aggregation (a hot address costs one row
    per task), then a top-k: each task keeps its best k and only those meet.
    """
    scored, _ = scored_alerts(spark, data_dir)
    per_address = (
        scored.filter(F.col("address").isNotNull())
        .withColumn("score", threat_probability(scored))
        .groupBy("address")
        .agg(
            F.max("score").alias("max_score"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("is_alert")).alias("n_alerts"),
        )
    )
    order = [F.col("max_score").desc(), F.col("n_alerts").desc(), F.col("address").asc()]
    top = per_address.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "address", "max_score", "n_rows", "n_alerts",
    )


def family_detection_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per labelled threat family: scorable records, how many the saved model alerts on,
    the alert rate and the mean threat probability. Shows which families the served
    threshold misses."""
    scored, _ = scored_alerts(spark, data_dir)
    return (
        scored.filter(L.names_threat("label"))
        .groupBy("label")
        .agg(
            F.count(F.lit(1)).alias("n_scored"),
            F.count_if(F.col("is_alert")).alias("n_alerts"),
            F.avg(threat_probability(scored)).alias("mean_probability"),
        )
        .select("label", "n_scored", "n_alerts", (F.col("n_alerts") / F.col("n_scored")).alias("alert_rate"), "mean_probability")
    )


def address_first_seen_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How early the saved model warns about an address.

    Per non-null address: the first (year, day) on which the saved binary
    model alerts on one of its scorable records, the first (year, day) on which
    one of its records carries a threat label, and ``lead_days``, the days from
    the first alert to the first threat label (positive when the model warned
    earlier; null when either is missing). Addresses with neither are left out.
    One hash aggregation per address: (year, day) pairs are packed into an
    exact decimal key.
    """
    model = frozen_model(spark, data_dir)
    rec = tables.records(spark, data_dir).filter(F.col("address").isNotNull()).withColumn("is_scorable", scorable())
    scored = with_alerts(score(model, rec))
    alert_key = F.when(F.col("is_scorable") & F.col("is_alert"), day_key())
    threat_key = F.when(L.names_threat("label"), day_key())
    per_address = scored.groupBy("address").agg(
        F.min(alert_key).alias("first_alert"), F.min(threat_key).alias("first_threat")
    ).filter(F.col("first_alert").isNotNull() | F.col("first_threat").isNotNull())

    def as_date(key: str):
        year, day = key_year(F.col(key)), key_day(F.col(key))
        return F.when(year.between(1, 9999), F.date_add(F.make_date(year, F.lit(1), F.lit(1)), day - 1))

    return per_address.select(
        "address",
        key_year(F.col("first_alert")).alias("first_alert_year"),
        key_day(F.col("first_alert")).alias("first_alert_day"),
        key_year(F.col("first_threat")).alias("first_threat_year"),
        key_day(F.col("first_threat")).alias("first_threat_day"),
        F.datediff(as_date("first_threat"), as_date("first_alert")).alias("lead_days"),
    )


def evaluate_binary_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """n_scored, n_unscorable, accuracy_pct and weighted f1 over every scorable record."""
    model = frozen_model(spark, data_dir)
    rec = tables.records(spark, data_dir).withColumn("is_scorable", scorable()).withColumn("truth", L.binary_label())
    scored = score(model, rec)
    return binary_evaluation(scored, scorable="is_scorable")


def evaluate_saved_model(spark: SparkSession, table_path: str, model_path: str) -> DataFrame:
    """n_scored, n_unscorable, accuracy % and weighted F1 of any saved binary model
    (frozen or trained) over a stored table; only scorable rows reach the model."""
    model = forest.load_model(model_path)
    split = split_scorable(tables.read_parquet(spark, table_path))
    n_unscorable = split.set_aside_count()
    scored = score(model, split.scorable.withColumn("truth", L.binary_label()))
    return binary_evaluation(scored).select(
        "n_scored", F.lit(n_unscorable).cast("long").alias("n_unscorable"), "accuracy_pct", "f1"
    )


def frozen_model_roundtrip_at(spark: SparkSession, data_dir: str, model_path: str) -> DataFrame:
    """Save the model to ``model_path`` (replacing it), load it once, score the scorable rows."""
    forest.save_model(frozen_model(spark, data_dir), model_path)
    loaded = forest.load_model(model_path)
    rows = split_scorable(tables.records(spark, data_dir)).scorable
    return score(loaded, rows).select("record_id", vector_to_array("probability").alias("probability"))


def frozen_model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    return frozen_model_roundtrip_at(spark, data_dir, f"{run_folder(spark, 'frozen_model')}/model")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised split-gain importance of each feature in the saved forest."""
    return forest.feature_importance(tables.forest_nodes(spark, data_dir), tables.scaler_stats(spark, data_dir))
