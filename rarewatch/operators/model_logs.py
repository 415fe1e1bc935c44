"""Quality of logged model scores against the stored labels.

The log holds scores from several deployed models. Every metric starts from
the same prepared table: exact repeated log rows removed, each row matched to
its record's label by ``record_id``, and each model classed as binary (two
probability slots) or multiclass.

Plan shape: the log is hash-partitioned on ``record_id`` once; the duplicate
removal (keyed on all columns, record_id among them) reuses that partitioning
and the join with the record table shuffles only the record side. All metrics
then aggregate into tables whose size is set by models x classes (or models x
distinct scores for the curves), never by the row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarewatch.functions import labels as L
from rarewatch.functions.alerts import alerts, certainty, status
from rarewatch.operators.prefix import running_before
from rarewatch.schema import SAFE_LABEL, SERVED_THRESHOLD

BINARY = "binary"
MULTICLASS = "multiclass"
# Tasks that share the log. Left to itself, Spark merges small compressed partitions into as few tasks as there are
# cores, and each of them then sorts its whole share of the log in memory.
LOG_TASKS = 128


def deduplicated(logs: DataFrame) -> DataFrame:
    """Exact repeated log rows count once."""
    return logs.repartition(LOG_TASKS, "record_id").dropDuplicates()


def model_kinds(logs: DataFrame) -> DataFrame:
    """model -> 'binary' when its probabilities have two slots, else 'multiclass'.

    One row per model; AQE broadcasts it into the joins that use it.
    """
    return logs.groupBy("model").agg(F.max(F.size("probability")).alias("n_slots")).select(
        "model",
        F.when(F.col("n_slots") == 2, F.lit(BINARY)).when(F.col("n_slots") > 2, F.lit(MULTICLASS)).alias("kind"),
    )


def labelled(logs: DataFrame, records: DataFrame, safe: str = SAFE_LABEL) -> DataFrame:
    """Deduplicated log rows with the record's label, address, truth and model kind."""
    kinds = model_kinds(logs)
    rec = records.select("record_id", "address", "label")
    return (
        deduplicated(logs).join(rec, "record_id", "inner")
        .join(kinds, "model", "inner")
        .withColumn("truth", L.binary_label("label", safe))
    )


def _classes(df: DataFrame) -> DataFrame:
    """true_class / predicted_class strings for rows with a prediction."""
    is_bin = F.col("kind") == F.lit(BINARY)
    return df.filter(F.col("prediction").isNotNull()).select(
        "model",
        "kind",
        F.when(is_bin, F.col("truth").cast("string")).otherwise(F.col("label")).alias("true_class"),
        F.when(is_bin, F.col("prediction").cast("int").cast("string")).otherwise(F.col("predicted_label")).alias("predicted_class"),
        "label",
        "predicted_label",
        "prediction",
        "truth",
        "probability",
    )


def confusion_matrix(prepared: DataFrame) -> DataFrame:
    """model, true_class, predicted_class, n_rows."""
    return _classes(prepared).groupBy("model", "true_class", "predicted_class").agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def accuracy_by_model(prepared: DataFrame) -> DataFrame:
    """Share of rows predicted right. A multiclass row with a null label is never right."""
    c = _classes(prepared)
    correct = F.coalesce(F.col("true_class") == F.col("predicted_class"), F.lit(False))
    return c.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.count_if(correct) / F.count(F.lit(1))).alias("accuracy"),
    )


def _class_totals(conf: DataFrame) -> DataFrame:
    """Per model and class: support (true rows), predicted rows and true positives."""
    true_side = conf.groupBy("model", F.col("true_class").alias("class")).agg(F.sum("n_rows").alias("support"))
    pred_side = conf.groupBy("model", F.col("predicted_class").alias("class")).agg(F.sum("n_rows").alias("predicted"))
    tp = conf.filter(F.col("true_class").eqNullSafe(F.col("predicted_class"))).select(
        "model", F.col("true_class").alias("class"), F.col("n_rows").alias("tp")
    )
    keys = [F.col("a.model").eqNullSafe(F.col("b.model")), F.col("a.class").eqNullSafe(F.col("b.class"))]
    both = true_side.alias("a").join(pred_side.alias("b"), keys[0] & keys[1], "full_outer").select(
        F.coalesce("a.model", "b.model").alias("model"),
        F.when(F.col("a.model").isNotNull(), F.col("a.class")).otherwise(F.col("b.class")).alias("class"),
        F.coalesce("support", F.lit(0)).alias("support"),
        F.coalesce("predicted", F.lit(0)).alias("predicted"),
    )
    tkeys = F.col("x.model").eqNullSafe(F.col("t.model")) & F.col("x.class").eqNullSafe(F.col("t.class"))
    return both.alias("x").join(tp.alias("t"), tkeys, "left").select(
        F.col("x.model").alias("model"),
        F.col("x.class").alias("class"),
        F.col("support").cast("long").alias("support"),
        F.col("predicted").cast("long").alias("predicted"),
        F.coalesce(F.col("t.tp"), F.lit(0)).cast("long").alias("tp"),
    )


def per_class_metrics(prepared: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per model and class."""
    t = _class_totals(confusion_matrix(prepared))
    return t.select(
        "model",
        "class",
        "support",
        "predicted",
        "tp",
        F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).alias("precision"),
        F.when(F.col("support") > 0, F.col("tp") / F.col("support")).alias("recall"),
        F.when(F.col("support") + F.col("predicted") > 0, 2 * F.col("tp") / (F.col("support") + F.col("predicted"))).alias("f1"),
    )


def weighted_f1_by_model(prepared: DataFrame) -> DataFrame:
    """F1 per true class weighted by class size: sum_c (n_c / N) * 2 TP_c / (n_c + p_c)."""
    t = _class_totals(confusion_matrix(prepared)).filter(F.col("support") > 0)
    return t.groupBy("model").agg(
        F.sum("support").alias("n_rows"),
        (F.sum(F.col("support") * 2 * F.col("tp") / (F.col("support") + F.col("predicted"))) / F.sum("support")).alias("f1"),
    )


def threshold_alerts(logs: DataFrame, threshold: float = SERVED_THRESHOLD) -> DataFrame:
    """Every log row of the binary models, repeats included, with its 32-bit Certainty and Status.

    A row belongs to one if its probability has two slots, or if it is null and the model has other rows with two.
    """
    c = certainty(F.col("probability")[1])
    two_slots = F.size("probability") == 2
    binary = logs.where(two_slots).select("model").distinct()
    rows = logs.where(two_slots | F.col("probability").isNull()).join(binary, "model", "left_semi")
    return rows.select("record_id", "model", "scored_at", c.alias("Certainty"), status(c, threshold).alias("Status"))


def alert_view(prepared: DataFrame, model: str, threshold: float = SERVED_THRESHOLD) -> DataFrame:
    """Every row of one binary model with address, label, Status and Certainty."""
    c = certainty(F.col("probability")[1])
    return prepared.filter(F.col("model") == F.lit(model)).select(
        "record_id", "scored_at", "address", "label", status(c, threshold).alias("Status"), c.alias("Certainty")
    )


# -- binary score curves -------------------------------------------------------

def binary_scores(prepared: DataFrame) -> DataFrame:
    """model, score (slot 1 as a double) and truth for binary rows with a probability."""
    return prepared.filter((F.col("kind") == F.lit(BINARY)) & F.col("probability").isNotNull()).select(
        "model", F.col("probability")[1].alias("score"), "truth"
    )


def threshold_sweep(prepared: DataFrame, steps: int = 20) -> DataFrame:
    """Alert counts and quality per binary model at thresholds k / steps, k = 1..steps-1.

    One pass: each threshold is a pair of conditional counts.
    """
    s = binary_scores(prepared)
    widened = certainty(F.col("score")).cast("double")
    thresholds = [k / steps for k in range(1, steps)]
    aggs = [F.count_if(F.col("truth") == 1).alias("n_pos"), F.count(F.lit(1)).alias("n")]
    for i, t in enumerate(thresholds):
        hit = widened > F.lit(t)
        aggs.append(F.count_if(hit).alias(f"a{i}"))
        aggs.append(F.count_if(hit & (F.col("truth") == 1)).alias(f"tp{i}"))
    wide = s.groupBy("model").agg(*aggs)
    entries = F.array(
        *[
            F.struct(F.lit(t).alias("threshold"), F.col(f"a{i}").alias("alerts"), F.col(f"tp{i}").alias("tp"))
            for i, t in enumerate(thresholds)
        ]
    )
    long = wide.select("model", "n", "n_pos", F.explode(entries).alias("e")).select(
        "model", "n", "n_pos", "e.threshold", "e.alerts", "e.tp"
    )
    fp = F.col("alerts") - F.col("tp")
    fn = F.col("n_pos") - F.col("tp")
    return long.select(
        "model",
        "threshold",
        "alerts",
        "tp",
        fp.alias("fp"),
        fn.alias("fn"),
        (F.col("n") - F.col("alerts") - fn).alias("tn"),
        F.when(F.col("alerts") > 0, F.col("tp") / F.col("alerts")).alias("precision"),
        F.when(F.col("n_pos") > 0, F.col("tp") / F.col("n_pos")).alias("recall"),
    )


def score_histogram(prepared: DataFrame, bins: int = 20) -> DataFrame:
    """Rows and threats per equal-width score bin; bin = floor(score * bins), clipped to [0, bins-1]."""
    s = binary_scores(prepared)
    raw = F.floor(F.col("score") * F.lit(float(bins)))
    b = F.when(F.col("score") >= F.lit(1.0), F.lit(bins - 1)).when(F.col("score") < F.lit(0.0), F.lit(0)).otherwise(
        F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))
    )
    return (
        s.groupBy("model", b.cast("int").alias("bin"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("truth") == 1).alias("n_threat"))
        .withColumn("threat_share", F.col("n_threat") / F.col("n_rows"))
    )


def probability_chunk(score: F.Column, per_halving: int = 256, halvings: int = 40) -> F.Column:
    """Chunk id that grows with a probability in Spark's ordering.

    The bins narrow towards 0 and 1, with ``per_halving`` bins for each halving of the distance, so
    the crowded scores of a skewed class spread over many chunks. Scores outside [0, 1] fall into the
    outermost bins, NaN after all.
    """
    side = per_halving * halvings
    # log2 is null from 0 downwards, and least skips nulls.
    bins_out = lambda distance: F.least(F.lit(side), F.floor(-F.log2(distance) * F.lit(float(per_halving))))
    return (
        F.when(F.isnan(score), F.lit(2 * side + 1))
        .when(score <= F.lit(0.5), F.lit(side) - bins_out(score))
        .otherwise(F.lit(side) + bins_out(F.lit(1.0) - score))
        .cast("long")
    )


def score_curve(prepared: DataFrame) -> DataFrame:
    """One row per binary model and distinct score, highest score first, with
    ``pos``/``neg`` at that score and ``pos_above``/``neg_above`` at strictly higher scores,
    plus the model totals ``P`` and ``N``.

    Rows are first reduced to one per (model, distinct score); the running
    totals then use chunked prefix sums over probability bins, so no task
    holds a model's whole curve and no extra pass is needed to pick bins.
    The scores are shuffled once, by bin, for all of these steps.
    """
    binned = binary_scores(prepared).withColumn("bin", -probability_chunk(F.col("score"))).repartition(LOG_TASKS, "model", "bin")
    per_score = binned.groupBy("model", "bin", "score").agg(
        F.count_if(F.col("truth") == 1).alias("pos"),
        F.count_if(F.col("truth") == 0).alias("neg"),
    )
    curve = running_before(
        per_score,
        order=[F.col("score").desc()],
        chunk=F.col("bin"),
        values={"pos": F.col("pos"), "neg": F.col("neg")},
        group=["model"],
    ).withColumnRenamed("pos_before", "pos_above").withColumnRenamed("neg_before", "neg_above")
    totals = per_score.groupBy("model").agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return curve.drop("bin").join(F.broadcast(totals), "model")


def roc_auc(prepared: DataFrame) -> DataFrame:
    """Area under the ROC curve: the share of (threat, safe) pairs ranked right, ties half."""
    curve = score_curve(prepared)
    neg_below = F.col("N") - F.col("neg_above") - F.col("neg")
    wins = F.col("pos") * (neg_below + F.lit(0.5) * F.col("neg"))
    return curve.groupBy("model").agg(
        F.first("P").alias("n_threat"),
        F.first("N").alias("n_safe"),
        F.sum(wins).alias("wins"),
    ).select(
        "model",
        F.col("n_threat").cast("long").alias("n_threat"),
        F.col("n_safe").cast("long").alias("n_safe"),
        F.when((F.col("n_threat") > 0) & (F.col("n_safe") > 0), F.col("wins") / (F.col("n_threat") * F.col("n_safe"))).alias("auc"),
    )


def pr_auc(prepared: DataFrame) -> DataFrame:
    """Trapezoid area under the precision-recall curve over distinct score cuts.

    A cut at score s alerts on rows with score >= s. The previous point of
    each cut is known from the totals strictly above it, so every term is
    computed row by row and summed.
    """
    curve = score_curve(prepared)
    tp = F.col("pos_above") + F.col("pos")
    fp = F.col("neg_above") + F.col("neg")
    recall = F.try_divide(tp, F.col("P"))
    precision = tp / (tp + fp)
    prev_tp = F.col("pos_above")
    prev_all = F.col("pos_above") + F.col("neg_above")
    prev_recall = F.try_divide(prev_tp, F.col("P"))
    prev_precision = F.when(prev_all > 0, prev_tp / prev_all).otherwise(precision)
    term = (recall - prev_recall) * (precision + prev_precision) / F.lit(2.0)
    return curve.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.first("P").alias("P"),
        F.sum(term).alias("area"),
    ).select("model", "n_points", F.when(F.col("P") > 0, F.col("area")).alias("area"))


def recall_target_threshold(prepared: DataFrame, target: float = 0.9) -> DataFrame:
    """Per binary model, the highest score cut catching at least ``target`` of threats."""
    curve = score_curve(prepared)
    tp = F.col("pos_above") + F.col("pos")
    fp = F.col("neg_above") + F.col("neg")
    meets = (F.col("P") > 0) & (tp >= F.lit(float(target)) * F.col("P"))
    best = curve.filter(meets).groupBy("model").agg(
        F.max_by(F.struct(F.col("score").alias("threshold"), (tp + fp).alias("alerts"), (tp / F.col("P")).alias("recall"), (tp / (tp + fp)).alias("precision")), F.col("score")).alias("b")
    )
    models = curve.select("model").distinct()
    return models.join(best, "model", "left").select(
        "model",
        F.col("b.threshold").alias("threshold"),
        F.col("b.alerts").cast("long").alias("alerts"),
        F.col("b.recall").alias("recall"),
        F.col("b.precision").alias("precision"),
    )


def model_leaderboard(prepared: DataFrame, threshold: float = SERVED_THRESHOLD) -> DataFrame:
    """Accuracy, weighted F1 and, for binary models, alerts and recall at the served threshold."""
    acc = accuracy_by_model(prepared)
    f1 = weighted_f1_by_model(prepared).select("model", "f1")
    served = (
        prepared.filter((F.col("kind") == F.lit(BINARY)) & F.col("prediction").isNotNull())
        .withColumn("hit", alerts(certainty(F.col("probability")[1]), threshold))
        .groupBy("model")
        .agg(
            F.count_if(F.col("hit")).alias("alerts_at_served"),
            F.count_if(F.col("hit") & (F.col("truth") == 1)).alias("caught"),
            F.count_if(F.col("truth") == 1).alias("threats"),
        )
    )
    return acc.join(f1, "model", "left").join(served, "model", "left").select(
        "model",
        "n_rows",
        "accuracy",
        "f1",
        "alerts_at_served",
        F.when(F.col("threats") > 0, F.col("caught") / F.col("threats")).alias("recall_at_served"),
    )


def daily_score_drift(logs: DataFrame, threshold: float = SERVED_THRESHOLD) -> DataFrame:
    """Per binary model and UTC calendar day of scoring: rows, mean threat probability and
    alert rate at the served threshold, over deduplicated rows with a probability."""
    rows = deduplicated(logs).filter(F.size("probability") == 2)
    p = F.col("probability")[1]
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros("scored_at") / F.lit(86_400_000_000)).cast("int"))
    return rows.groupBy("model", utc_day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(p).alias("mean_probability"),
        (F.count_if(alerts(certainty(p), threshold)) / F.count(F.lit(1))).alias("alert_rate"),
    )
