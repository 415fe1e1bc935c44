"""Chunked running totals against brute force, and the laws of the seeded samplers."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from rarewatch.operators import sampling
from rarewatch.operators.model_logs import probability_chunk
from rarewatch.sources import tables


def test_probability_chunks_follow_the_order_and_split_crowded_scores(spark):
    crowded = [0.02 * i / 2000 for i in range(2000)] + [1 - 0.001 * i / 500 for i in range(500)]
    rows = [(x,) for x in [*crowded, *(i / 1000 for i in range(1001)), -1.0, 2.0, math.nan]]
    df = spark.createDataFrame(rows, "p double").select("p", probability_chunk(F.col("p")).alias("c"))
    out = df.orderBy("p").collect()
    assert [r.c for r in out] == sorted(r.c for r in out)
    low = [r.c for r in out if 0 <= r.p < 0.02]
    assert max(low.count(c) for c in set(low)) < len(low) / 100


def test_capped_sample_spreads_both_classes_over_chunks(spark, monkeypatch):
    chunks = []
    running = sampling.running_before
    monkeypatch.setattr(sampling, "running_before", lambda df, order, chunk, **k: chunks.append(df.groupBy("side").agg(F.count_distinct(chunk).alias("n"))) or running(df, order, chunk, **k))
    label = F.when(F.col("id") % 50 == 0, "locky").otherwise("white")
    sampling.capped_class_sample(spark.range(0, 20_000).select(F.col("id").alias("record_id"), label.alias("label")), n=200)
    assert {r.side: r.n >= 4 for r in chunks[0].collect()} == {"safe": True, "threat": True}


def test_shuffle_is_a_permutation_independent_of_partitioning(spark, sf0001):
    recs = tables.records(spark, sf0001)
    n = recs.count()
    a = {r.record_id: r.position for r in sampling.shuffle_rows(recs).collect()}
    b = {r.record_id: r.position for r in sampling.shuffle_rows(recs.repartition(7)).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(n))


def test_capped_sample_counts_are_exact(spark, sf0001):
    recs = tables.records(spark, sf0001)
    threat = recs.filter((F.col("label") != "white") | F.col("label").isNull()).count()
    safe = recs.count() - threat
    for n in (5, threat, threat + 3, 10_000):
        out = sampling.capped_class_sample(recs, n=n).collect()
        sides = [r.side for r in out]
        assert sides.count("threat") == min(n, threat) and sides.count("safe") == min(n, safe)
        assert len({r.record_id for r in out}) == len(out)
    again = {r.record_id for r in sampling.capped_class_sample(recs.repartition(5), n=17).collect()}
    assert again == {r.record_id for r in sampling.capped_class_sample(recs, n=17).collect()}


def test_capped_sample_is_uniform_over_seeds(spark):
    df = spark.range(0, 40).select(F.col("id").alias("record_id"), F.lit("white").alias("label"))
    hits = [0] * 40
    for seed in range(200):
        for r in sampling.capped_class_sample(df, n=10, seed=seed).collect():
            hits[r.record_id] += 1
    # each row is chosen with probability 1/4; 200 draws give mean 50, sd about 6.1
    assert all(20 < h < 80 for h in hits)


def test_undersample_keeps_threats_and_balances(spark, sf001):
    recs = tables.records(spark, sf001)
    out = sampling.undersample_majority(recs)
    threat = recs.filter((F.col("label") != "white") | F.col("label").isNull()).count()
    safe = recs.count() - threat
    kept_threat = out.filter(F.col("binary_label") == 1).count()
    kept_safe = out.filter(F.col("binary_label") == 0).count()
    assert kept_threat == threat
    assert abs(kept_safe - min(1.0, threat / safe) * safe) <= 4 * math.sqrt(threat) + 4
    assert out.join(recs, "record_id", "left_anti").count() == 0


def test_split_is_disjoint_complete_and_stable(spark, sf001):
    recs = tables.records(spark, sf001)
    n = recs.count()
    a = {r.record_id: r.part for r in sampling.train_test_parts(recs).collect()}
    b = {r.record_id: r.part for r in sampling.train_test_parts(recs.repartition(3)).collect()}
    assert a == b and len(a) == n
    test = sum(1 for p in a.values() if p == "test")
    assert abs(test - 0.2 * n) <= 4 * math.sqrt(0.16 * n) + 1


def test_mix_sample_positions_and_rows(spark, sf0001):
    recs = tables.records(spark, sf0001)
    out = sampling.mix_capped_sample(recs, n=30)
    rows = out.collect()
    assert sorted(r.position for r in rows) == list(range(len(rows)))
    assert out.drop("position").exceptAll(recs).count() == 0


def test_mix_reports_a_missing_input(spark, tmp_path):
    import pytest

    from rarewatch.plans.sampling import mix_capped_sample_to

    missing = str(tmp_path / "no_such_table.parquet")
    with pytest.raises(FileNotFoundError, match="no_such_table"):
        mix_capped_sample_to(spark, missing, str(tmp_path / "csv"))


def test_mix_writes_a_headered_csv_in_position_order(spark, sf0001, tmp_path):
    from rarewatch.plans.sampling import mix_capped_sample_to
    from rarewatch.sources.csv_files import read_records_csv

    out = mix_capped_sample_to(spark, tables.table_path(sf0001, "address_days"), str(tmp_path / "csv"), n=25)
    written = read_records_csv(spark, str(tmp_path / "csv"), multi_line=True)
    assert written.count() == out.count()
    first_file = sorted(p for p in (tmp_path / "csv").iterdir() if p.name.startswith("part-"))[0]
    assert first_file.read_text().splitlines()[0].startswith("address,year,day")
