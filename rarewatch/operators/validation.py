"""Judging the binary forest before it is served: on years it hasn't seen, and in several sizes.

Each model scores its held-out rows into one stored table, marked with a name. The metrics of all models
then come from that table in one pass each, the same way as for scores logged in production.
"""

from __future__ import annotations

from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarewatch.functions import labels as L
from rarewatch.functions.features import scorable
from rarewatch.functions.hashing import uniform
from rarewatch.operators.labels import EmptyClassError
from rarewatch.operators.model_logs import BINARY, pr_auc, roc_auc
from rarewatch.operators.prefix import running_before
from rarewatch.operators.sampling import train_test_parts
from rarewatch.operators.scoring import with_alerts
from rarewatch.operators.training import balanced_rows, binary_pipeline, train_binary
from rarewatch.schema import DEFAULT_SEED, FEATURES, SAFE_LABEL, SERVED_THRESHOLD
from rarewatch.session import run_folder

HELD_OUT = "model string, kind string, truth int, is_alert boolean, probability array<double>"
# Trees and depth of each candidate.
CANDIDATES = ((20, 5), (20, 10), (100, 5), (100, 10))


def _usable(records: DataFrame) -> DataFrame:
    return records.where(scorable()).select("record_id", *FEATURES, "label", L.binary_label().alias("truth"))


class _HeldOutScores:
    """A stored table that collects the held-out scores of several models."""

    def __init__(self, records: DataFrame, purpose: str) -> None:
        self.spark, self.path = records.sparkSession, run_folder(records.sparkSession, purpose)
        self.spark.createDataFrame([], HELD_OUT).write.parquet(self.path)

    def add(self, name: str, model: PipelineModel, rows: DataFrame, threshold: float = SERVED_THRESHOLD) -> None:
        scored = with_alerts(model.transform(rows), threshold)
        columns = [F.lit(name).alias("model"), F.lit(BINARY).alias("kind"), "truth", "is_alert", vector_to_array("probability").alias("probability")]
        scored.select(*columns).write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(HELD_OUT).parquet(self.path)


def backtest_by_year(records: DataFrame, num_trees: int = 100, seed: int = DEFAULT_SEED, threshold: float = SERVED_THRESHOLD) -> DataFrame:
    """For each year but the first: the model of all earlier years, tried on the records of that year.

    Balancing, scaling and training see earlier years only. Counts alerts and caught threats at the
    threshold, and measures the ranking as the area under the ROC curve. A year whose past lacks a class has
    no model, and nulls for these. Records with a missing feature are left out.
    """
    usable = _usable(records)
    years = usable.groupBy("year").agg(F.count("*").alias("n_scored"), F.sum("truth").alias("n_threat")).orderBy("year").collect()
    scores, known_threats, modelled = _HeldOutScores(records, "backtest"), 0, []
    rows = []
    for before, now in zip(years, years[1:]):
        known_threats += before.n_threat
        rows.append((now.year, known_threats, now.n_scored, now.n_threat))
        try:
            model = train_binary(usable.where(F.col("year") < now.year), num_trees, seed).model
        except EmptyClassError:
            continue
        scores.add(str(now.year), model, usable.where(F.col("year") == now.year), threshold)
        modelled.append(now.year)
    held_out = scores.read()
    hits = held_out.groupBy("model").agg(F.count_if("is_alert").alias("n_alerts"), F.count_if(F.col("is_alert") & (F.col("truth") == 1)).alias("n_caught"))
    judged = hits.join(roc_auc(held_out).select("model", "auc"), "model").withColumn("year", F.col("model").cast("int"))
    table = records.sparkSession.createDataFrame(rows, "year int, n_train_threat long, n_scored long, n_threat long")
    return table.join(judged.drop("model"), "year", "left")


def compare_and_promote(records: DataFrame, served: PipelineModel, num_trees: int = 100, seed: int = DEFAULT_SEED, threshold: float = SERVED_THRESHOLD) -> tuple[PipelineModel | None, DataFrame]:
    """Retrains on four fifths of the records and compares the new model with the served one on the rest.

    Returns the new model if it ranks threats better, by the area under the precision-recall curve, else None; and one
    row per model with its alerts, the threats among them and its area. On a tie, or without threats to find, the
    served model stays.
    """
    spark = records.sparkSession
    parts = train_test_parts(_usable(records), seed=seed)
    new = train_binary(parts.where("part = 'train'"), num_trees, seed).model
    scores = _HeldOutScores(records, "promotion")
    for name, model in (("served", served), ("new", new)):
        scores.add(name, model, parts.where("part = 'test'").drop("part"), threshold)
    held_out = scores.read()
    threat = F.col("truth") == 1
    counts = held_out.groupBy("model").agg(
        F.count("*").alias("n_test"), F.count_if(threat).alias("n_threat"), F.count_if("is_alert").alias("n_alerts"), F.count_if(threat & F.col("is_alert")).alias("n_caught")
    )
    judged = {r.model: r for r in counts.join(pr_auc(held_out).select("model", "area"), "model", "left").collect()}
    area = lambda name: judged[name].area if name in judged else None
    better = area("new") is not None and (area("served") is None or area("new") > area("served"))
    rows = [(name, *(judged[name][1:] if name in judged else (0, 0, 0, 0, None)), better == (name == "new")) for name in ("served", "new")]
    return new if better else None, spark.createDataFrame(rows, "model string, n_test long, n_threat long, n_alerts long, n_caught long, area double, promoted boolean")


def review_safe_labels(records: DataFrame, folds: int = 3, num_trees: int = 100, seed: int = DEFAULT_SEED, safe: str = SAFE_LABEL) -> DataFrame:
    """Scores every scorable record with a model that never saw its address, and ranks those labelled safe.

    record_id, address, label, fold, Certainty and review_rank. All rows of an address fall into one fold, and each fold is
    scored by the model of the others. The safe-labelled record that looks most like a threat has rank 1; equal
    scores share a rank, and other labels have none. Each fold's training part must hold both classes.
    """
    spark, path = records.sparkSession, run_folder(records.sparkSession, "label_review")
    place = F.when(F.col("address").isNotNull(), uniform(["address"], seed, "review")).otherwise(uniform(["record_id"], seed, "review"))
    usable = records.where(scorable()).withColumn("fold", F.floor(place * folds).cast("int"))
    for fold in range(folds):
        model = train_binary(usable.where(F.col("fold") != fold), num_trees, seed, safe).model
        scored = with_alerts(model.transform(usable.where(F.col("fold") == fold)))
        scored.select("record_id", "address", "label", "fold", "Certainty").write.mode("append").parquet(path)
    scored = spark.read.parquet(path)
    # Ranks follow from the number of safe-labelled rows at each score, added up from the highest score on.
    sizes = scored.where(F.col("label") == safe).groupBy("Certainty").agg(F.count("*").alias("n"))
    above = running_before(sizes, [F.col("Certainty").desc()], F.floor((1 - F.col("Certainty")) * 1024), {"n": F.col("n")})
    ranks = above.select("Certainty", F.lit(safe).alias("label"), (F.col("n_before") + 1).alias("review_rank"))
    return scored.join(ranks, ["Certainty", "label"], "left").select(*scored.columns, "review_rank")


@dataclass
class Tuning:
    model: PipelineModel
    report: DataFrame


def tune_binary(
    records: DataFrame, candidates: tuple[tuple[int, int], ...] = CANDIDATES, folds: int = 3, seed: int = DEFAULT_SEED
) -> Tuning:
    """Picks the number and depth of trees by cross-validation, and trains the winner on all scorable records.

    Every record falls into one fold, the same for all candidates. A candidate is trained, balancing and
    scaling included, on the other folds and judged on the fold left out, whose mix of classes stays as it is:
    by the area under the precision-recall curve, which rewards ranking rare threats first. The best mean over
    the folds that hold threats wins; on a tie, fewer trees, then less depth.
    """
    usable = _usable(records).withColumn("fold", F.floor(uniform(["record_id"], seed, "fold") * folds))
    scores = _HeldOutScores(records, "tuning")
    for fold in range(folds):
        # Balancing is the same for all candidates. They are trained side by side, since the steps of one forest leave cores idle.
        balanced = balanced_rows(usable.where(F.col("fold") != fold), seed)
        with ThreadPool(len(candidates)) as pool:
            fit = inheritable_thread_target(records.sparkSession)(lambda c: binary_pipeline(c[0], seed, max_depth=c[1]).fit(balanced))
            models = pool.map(fit, candidates)
        for (num_trees, max_depth), model in zip(candidates, models):
            scores.add(f"{num_trees},{max_depth},{fold}", model, usable.where(F.col("fold") == fold))
    part = lambda i: F.split("model", ",")[i].cast("int")
    areas = pr_auc(scores.read()).groupBy(part(0).alias("num_trees"), part(1).alias("max_depth")).agg(F.avg("area").alias("mean_area")).collect()
    best = min(areas, key=lambda r: (-(r.mean_area or 0.0), r.num_trees, r.max_depth))
    report = [(r.num_trees, r.max_depth, r.mean_area, r == best) for r in sorted(areas)]
    model = train_binary(usable, best.num_trees, seed, max_depth=best.max_depth).model
    schema = "num_trees int, max_depth int, mean_area double, chosen boolean"
    return Tuning(model, records.sparkSession.createDataFrame(report, schema))
