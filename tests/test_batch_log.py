"""Logs of streamed batches: whole and free of repeats while they are written, compacted and read."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rarewatch.streaming import batch_log
from rarewatch.streaming.batch_log import append_batch, compact_log, current_parts, read_log, replaced_folders


def numbers(df) -> list[int]:
    return sorted(r.id for r in df.select("id").collect())


def test_compaction_changes_no_row_and_bounds_the_files(spark, tmp_path):
    path = str(tmp_path / "log")
    for i in range(12):
        append_batch(spark.range(10 * i, 10 * i + 10), i, path)
        if i == 5:
            assert compact_log(spark, path) == 6
    append_batch(spark.range(10, 20), 1, path)
    before = read_log(spark, path)
    assert numbers(before) == list(range(120)) and len(current_parts(spark, path)) == 7
    assert compact_log(spark, path) == 7 and compact_log(spark, path) == 0
    # A reader that started before the compaction still finds its files.
    assert numbers(before) == numbers(read_log(spark, path)) == list(range(120))
    files = [f for p in current_parts(spark, path) for f in os.listdir(p.path.removeprefix("file:")) if f.endswith(".parquet")]
    assert len(files) == 1 and len(replaced_folders(spark, path)) == 13
    compact_log(spark, path, reader_seconds=0)
    assert replaced_folders(spark, path) == [] and numbers(read_log(spark, path)) == list(range(120))


def test_unfinished_folders_and_large_ones_are_left_alone(spark, tmp_path):
    path = tmp_path / "log"
    append_batch(spark.range(20_000), 0, str(path))
    for i in (1, 2):
        append_batch(spark.range(2), i, str(path))
    # A compaction that broke off leaves a folder without a mark.
    (path / f"batches-0-2-{'0' * 32}").mkdir()
    assert compact_log(spark, str(path), file_bytes=5000) == 2
    assert [(p.first, p.last) for p in current_parts(spark, str(path))] == [(0, 0), (1, 2)]
    assert read_log(spark, str(path)).count() == 20_004


def test_keyed_logs_keep_the_latest_values(spark, tmp_path):
    path, write = str(tmp_path / "log"), batch_log.log_writer(str(tmp_path / "log"), ["k"], compact_every=3)
    for i in range(7):
        write(spark.createDataFrame([("hot", i), (None, -i), (f"k{i}", i)], "k string, n long"), i)
    want = {("hot", 6), (None, -6), *((f"k{i}", i) for i in range(7))}
    assert len(current_parts(spark, path)) == 2
    assert {(r.k, r.n) for r in read_log(spark, path, keys=["k"]).collect()} == want
    assert read_log(spark, path).groupBy("k").agg(F.count("*").alias("n")).where("k = 'hot'").first().n == 2
