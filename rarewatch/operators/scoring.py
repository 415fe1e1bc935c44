"""Scoring record tables with a binary model, and the alert view on top.

Unscorable rows (a null or NaN feature) never reach a model: they are split
off first and returned as a side output, so one bad row cannot stop a job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarewatch.functions.alerts import alerts, certainty, status
from rarewatch.functions.features import feature_array, first_bad, n_bad, scorable
from rarewatch.schema import FEATURES, SAFE_LABEL, SERVED_THRESHOLD


@dataclass
class Split:
    """Rows a model can score, and the rows set aside with what is wrong."""

    scorable: DataFrame
    set_aside: DataFrame

    def set_aside_count(self) -> int:
        return self.set_aside.count()


def split_scorable(df: DataFrame, prefix: str = "") -> Split:
    ok = scorable(prefix=prefix)
    return Split(
        scorable=df.filter(ok),
        set_aside=df.filter(~ok).withColumn("n_bad", n_bad(prefix=prefix)).withColumn("first_bad", first_bad(prefix=prefix)),
    )


def unscorable_report(records: DataFrame) -> DataFrame:
    """record_id, how many features are null or NaN, and the first such feature."""
    return split_scorable(records).set_aside.select("record_id", "n_bad", "first_bad")


def assemble_features(records: DataFrame) -> Split:
    """Scorable rows as (record_id, features ARRAY<DOUBLE>), plus the rows set aside."""
    s = split_scorable(records)
    return Split(s.scorable.select("record_id", feature_array().alias("features")), s.set_aside)


def score(model: PipelineModel, scorable_rows: DataFrame) -> DataFrame:
    """Applies a fitted pipeline; adds raw_prediction, probability and prediction."""
    return model.transform(scorable_rows)


def threat_probability(scored: DataFrame) -> F.Column:
    """Probability slot 1 as a double, for array or ML vector probabilities."""
    dtype = scored.schema["probability"].dataType.typeName()
    if dtype == "array":
        return F.col("probability")[1]
    return vector_to_array(F.col("probability"))[1]


def with_alerts(scored: DataFrame, threshold: float = SERVED_THRESHOLD) -> DataFrame:
    """Adds Certainty (32-bit threat probability) and Status."""
    c = certainty(threat_probability(scored))
    return scored.withColumn("Certainty", c).withColumn("Status", status(F.col("Certainty"), threshold)).withColumn(
        "is_alert", alerts(F.col("Certainty"), threshold)
    )


def name_families(rows: DataFrame, families: PipelineModel, keep: list[str], safe: str = SAFE_LABEL) -> DataFrame:
    """The kept columns with the most likely threat family of each scorable row, and its share among all families.

    families is a fitted multiclass pipeline: label index, assembler and forest. The rows' own labels play no
    part. The safe label doesn't count; if the model sees nothing but that, family and share are null. Ties go to
    the more frequent label.
    """
    index, *scorers = families.stages
    scored = PipelineModel(stages=scorers).transform(rows.select(*dict.fromkeys([*keep, *FEATURES])))
    threats = F.array(*[F.struct(vector_to_array("probability")[i].alias("p"), F.lit(-i), F.lit(name).alias("family")) for i, name in enumerate(index.labels) if name != safe])
    total = F.aggregate("_threats", F.lit(0.0), lambda sum_, t: sum_ + t["p"])
    top = scored.select(*keep, threats.alias("_threats")).select(*keep, F.array_max("_threats").alias("_top"), total.alias("_total"))
    some = F.col("_total") > 0
    return top.select(*keep, F.when(some, F.col("_top.family")).alias("family"), F.when(some, F.col("_top.p") / F.col("_total")).alias("family_share"))


def alert_view(scored_with_alerts: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """address, label, Status, Certainty for every scored row, safe rows included."""
    keys = keys or []
    return scored_with_alerts.select(*keys, "address", "label", "Status", "Certainty")
