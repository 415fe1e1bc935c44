"""The curve behind the ranking metrics is exact and spread over many tasks, on scores made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from rarewatch.operators.model_logs import LOG_TASKS, score_curve


def test_the_curve_keeps_its_tasks(spark, capsys):
    """Spark may merge the partitions of a shuffle without a stated number, and then a few tasks sort the whole curve."""
    score = (F.col("id") + 0.5) / 20_000
    rows = spark.range(20_000).select(
        F.lit("m").alias("model"), F.lit("binary").alias("kind"), (F.col("id") % 2).cast("int").alias("truth"), F.array(1 - score, score).alias("probability")
    )
    curve = score_curve(rows)
    assert sorted(r.pos_above + r.neg_above for r in curve.collect()) == list(range(20_000))
    curve.explain()
    assert f"{LOG_TASKS}), REPARTITION_BY_NUM" in capsys.readouterr().out
