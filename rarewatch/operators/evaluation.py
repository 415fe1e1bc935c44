"""Binary evaluation in one pass: accuracy and class-weighted F1.

Both metrics come from the four confusion counts, aggregated with partial
aggregation, so evaluation costs one scan whatever the table size. F1 is
weighted by true-class size, sum_c (n_c / N) * 2 TP_c / (n_c + predicted_c);
it is not the threat class's own F1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _f1_term(n_c: Column, p_c: Column, tp_c: Column, n: Column) -> Column:
    return F.when(n_c > 0, (n_c / n) * F.lit(2.0) * tp_c / (n_c + p_c)).otherwise(F.lit(0.0))


def binary_evaluation(scored: DataFrame, truth: str = "truth", prediction: str = "prediction",
                      scorable: str | None = None, counts: bool = False) -> DataFrame:
    """n_scored, (n_unscorable), accuracy_pct (2 decimals) and f1 (4 decimals); with counts, tp, fp, fn and tn as well.

    ``scorable`` names a boolean column; rows where it is false are only
    counted as unscorable.
    """
    ok = F.col(scorable) if scorable else F.lit(True)
    t = F.col(truth) == 1
    p = F.col(prediction) == 1.0
    aggs = [
        F.count_if(ok & t & p).alias("tp"),
        F.count_if(ok & ~t & ~p).alias("tn"),
        F.count_if(ok & ~t & p).alias("fp"),
        F.count_if(ok & t & ~p).alias("fn"),
    ]
    if scorable:
        aggs.append(F.count_if(~ok).alias("n_unscorable"))
    c = scored.agg(*aggs)
    n = F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn")
    n0, n1 = F.col("tn") + F.col("fp"), F.col("tp") + F.col("fn")
    p0, p1 = F.col("tn") + F.col("fn"), F.col("tp") + F.col("fp")
    f1 = _f1_term(n0, p0, F.col("tn"), n) + _f1_term(n1, p1, F.col("tp"), n)
    cols = [n.alias("n_scored")]
    if scorable:
        cols.append(F.col("n_unscorable"))
    cols += [
        F.when(n > 0, F.round(F.lit(100.0) * (F.col("tp") + F.col("tn")) / n, 2)).alias("accuracy_pct"),
        F.when(n > 0, F.round(f1, 4)).alias("f1"),
    ]
    return c.select(*cols, *(["tp", "fp", "fn", "tn"] if counts else []))
