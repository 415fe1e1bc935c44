"""Streaming jobs: stream equals batch, restarts add nothing twice, bad messages never stop a query."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rarewatch.operators import forest
from rarewatch.operators.messages import split_messages
from rarewatch.schema import KEYED_RECORD_SCHEMA, RECORD_COLUMNS
from rarewatch.sources import tables
from rarewatch.streaming import jobs
from rarewatch.streaming.sinks import console_view, read_upsert_log, wait_all
from rarewatch.streaming.sources import file_table_stream, landed_topic_stream

ONCE = jobs.Trigger(available_now=True)


@pytest.fixture(scope="module")
def model(spark, sf0001):
    return forest.forest_from_tables(tables.forest_nodes(spark, sf0001), tables.scaler_stats(spark, sf0001))


def land(spark, data_dir, folder, parts):
    """Writes the landed messages of the given topic partitions as files into ``folder``."""
    msgs = tables.messages(spark, data_dir).filter(F.col("partition").isin(parts))
    msgs.repartition(len(parts), "partition").write.mode("append").parquet(folder)


def test_scored_stream_equals_batch_and_survives_bad_messages(spark, sf0001, model, tmp_path):
    folder = str(tmp_path / "landing")
    land(spark, sf0001, folder, [0, 1, 2])
    stream = landed_topic_stream(spark, folder)
    out, quarantine = str(tmp_path / "scored"), str(tmp_path / "quarantine")
    wait_all(jobs.start_score_messages(stream, model, out, quarantine, str(tmp_path / "ckpt"), ONCE, live_view=True))
    got = spark.read.parquet(out)
    good, bad = split_messages(tables.messages(spark, sf0001))
    from rarewatch.operators.scoring import with_alerts

    batch = with_alerts(model.transform(good)).select("partition", "offset", "address", "label", "Status", "Certainty")
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0
    assert spark.read.parquet(quarantine).count() == bad.count() > 0
    assert got.count() + bad.count() == tables.messages(spark, sf0001).count()


def test_alert_archive_restart_adds_no_duplicates(spark, sf0001, model, tmp_path):
    folder, ckpt = str(tmp_path / "landing"), str(tmp_path / "ckpt")
    archive, quarantine = str(tmp_path / "alerts"), str(tmp_path / "q")
    land(spark, sf0001, folder, [0])
    wait_all(jobs.start_alert_archive(landed_topic_stream(spark, folder), model, archive, quarantine, ckpt, ONCE))
    first = spark.read.parquet(archive).count()
    land(spark, sf0001, folder, [1, 2])
    for _ in range(2):  # a restart with new files, then one with none
        wait_all(jobs.start_alert_archive(landed_topic_stream(spark, folder), model, archive, quarantine, ckpt, ONCE))
    after = spark.read.parquet(archive)
    assert after.count() > first
    assert after.count() == after.select("partition", "offset").distinct().count()
    one_run = str(tmp_path / "one")
    wait_all(jobs.start_alert_archive(landed_topic_stream(spark, folder), model, one_run, str(tmp_path / "q2"),
                                      str(tmp_path / "ckpt2"), ONCE))
    assert after.exceptAll(spark.read.parquet(one_run)).count() == 0
    assert spark.read.parquet(one_run).exceptAll(after).count() == 0


def test_threat_archive_keeps_named_threats(spark, sf0001, tmp_path):
    folder = str(tmp_path / "landing")
    land(spark, sf0001, folder, [0, 1, 2])
    wait_all(jobs.start_threat_archive(landed_topic_stream(spark, folder), str(tmp_path / "a"), str(tmp_path / "c"), ONCE))
    got = spark.read.parquet(str(tmp_path / "a"))
    from rarewatch.operators.messages import decode_messages

    decoded = decode_messages(tables.messages(spark, sf0001), keep=())
    expected = decoded.filter(F.col("label").isNotNull() & (F.col("label") != "white")).select(*RECORD_COLUMNS)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_running_counts_equal_batch_counts_across_restarts(spark, sf0001, model, tmp_path):
    folder, ckpt, out = str(tmp_path / "landing"), str(tmp_path / "ckpt"), str(tmp_path / "out")
    land(spark, sf0001, folder, [0])
    agg = jobs.alert_window_counts(landed_topic_stream(spark, folder), model)
    wait_all([jobs.start_running(agg, out, ckpt, "windows", ONCE)])
    land(spark, sf0001, folder, [1, 2])
    agg = jobs.alert_window_counts(landed_topic_stream(spark, folder), model)
    wait_all([jobs.start_running(agg, out, ckpt, "windows", ONCE)])
    got = read_upsert_log(spark, out, ["window_start"], agg.columns)
    batch = jobs.alert_window_counts(tables.messages(spark, sf0001), model)
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0
    assert got.agg(F.sum("n_messages")).first()[0] == tables.messages(spark, sf0001).count()


def test_label_counts_and_agreement_laws(spark, sf0001, model, tmp_path):
    folder = str(tmp_path / "landing")
    land(spark, sf0001, folder, [0, 1, 2])
    agg = jobs.label_counts(landed_topic_stream(spark, folder))
    wait_all([jobs.start_running(agg, str(tmp_path / "o1"), str(tmp_path / "c1"), "labels", ONCE)])
    counts = read_upsert_log(spark, str(tmp_path / "o1"), ["label"], agg.columns)
    assert counts.agg(F.sum("n_messages")).first()[0] == tables.messages(spark, sf0001).count()
    agree = jobs.label_status_agreement(landed_topic_stream(spark, folder), model)
    wait_all([jobs.start_running(agree, str(tmp_path / "o2"), str(tmp_path / "c2"), "agree", ONCE)])
    got = read_upsert_log(spark, str(tmp_path / "o2"), ["given", "Status"], agree.columns)
    good, _ = split_messages(tables.messages(spark, sf0001))
    assert got.agg(F.sum("n_messages")).first()[0] == good.count()


def test_replay_delivers_each_row_once_in_bounded_batches(spark, sf0001, tmp_path):
    folder, ckpt, out = str(tmp_path / "landing"), str(tmp_path / "ckpt"), str(tmp_path / "out")
    recs = tables.records(spark, sf0001)
    recs.repartition(4).write.parquet(folder)
    q = jobs.start_replay(file_table_stream(spark, folder, KEYED_RECORD_SCHEMA, 1), out, ckpt, ONCE)
    wait_all([q])
    batches = [p for p in q.recentProgress if p["numInputRows"] > 0]
    assert len(batches) == 4
    wait_all([jobs.start_replay(file_table_stream(spark, folder, KEYED_RECORD_SCHEMA, 1), out, ckpt, ONCE)])
    got = spark.read.parquet(out)
    assert got.count() == recs.count()
    assert got.exceptAll(recs).count() == 0


def test_readers_of_streams_that_never_ran_are_empty(spark, tmp_path):
    from rarewatch.schema import RECORD_SCHEMA
    from rarewatch.streaming.sinks import read_archive

    assert read_archive(spark, str(tmp_path / "none"), RECORD_SCHEMA).count() == 0
    empty = read_upsert_log(spark, str(tmp_path / "none2"), ["label"], ["label", "n"],
                            spark.createDataFrame([], "label string, n long").schema)
    assert empty.columns == ["label", "n"] and empty.count() == 0


def test_running_aggregates_work_with_a_trained_pipeline(spark, sf0001, tmp_path):
    from rarewatch.operators.training import train_binary

    trained = train_binary(tables.records(spark, sf0001), num_trees=5).model
    rows = jobs.all_messages_scored(tables.messages(spark, sf0001), trained)
    counts = rows.agg(F.count_if("is_scorable").alias("ok"), F.count_if(~F.col("is_scorable")).alias("bad")).first()
    assert counts.ok > 0 and counts.bad > 0
    assert rows.filter(~F.col("is_scorable") & F.col("Certainty").isNotNull()).count() == 0


def test_fan_out_waits_for_the_first_query_to_stop(spark, sf0001, tmp_path):
    from rarewatch.streaming.sinks import run_until_any_stops

    folder = str(tmp_path / "landing")
    land(spark, sf0001, folder, [0, 1, 2])
    queries = jobs.start_threat_archive(landed_topic_stream(spark, folder), str(tmp_path / "a"), str(tmp_path / "c"), ONCE)
    run_until_any_stops(spark, queries)
    assert any(not q.isActive for q in queries)
    wait_all(queries)


def test_watchlist_alerts_match_addresses_exactly_once(spark, tmp_path):
    from rarewatch.operators.labels import threat_watchlist
    from rarewatch.schema import MESSAGE_SCHEMA

    records = spark.createDataFrame(
        [("a", "white"), ("a", "wolf"), ("a", None), ("b", "white"), ("b", None), ("é ", "White"), (None, "wolf")], "address string, label string"
    )
    threat_watchlist(records).write.parquet(str(tmp_path / "list"))
    watchlist = spark.read.parquet(str(tmp_path / "list"))
    payloads = ['{"address":"a","label":"white"}', '{"address":"a"}', '{"address":"A"}', '{"address":"b"}', '{"address":"é "}', '{"address":"é"}', "{}", "junk", None]
    folder, archive, ckpt = (str(tmp_path / x) for x in ("landing", "archive", "ckpt"))
    for part in (0, 1):  # the second part redelivers the messages of the first one
        rows = [(None, None if p is None else bytearray(p.encode()), "t", part, i, None, 0) for i, p in enumerate(payloads)]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).write.mode("append").parquet(folder)
        for _ in range(2):
            wait_all([jobs.start_watchlist_alerts(landed_topic_stream(spark, folder), watchlist, archive, ckpt, ONCE)])
    got = sorted((r.partition, r.offset, r.address, r.label, r.n_records, r.n_threat) for r in spark.read.parquet(archive).collect())
    once = [(0, "a", "white", 3, 1), (1, "a", None, 3, 1), (4, "é ", None, 1, 1)]
    assert got == [(part, *row) for part in (0, 1) for row in once]


def test_compacted_archive_is_whole_across_restarts(spark, sf0001, tmp_path):
    from rarewatch.operators.messages import decode_messages
    from rarewatch.streaming.batch_log import compact_log, current_parts, read_log

    folder, ckpt, out = str(tmp_path / "landing"), str(tmp_path / "ckpt"), str(tmp_path / "out")
    for parts in ([0, 1], [2]):
        land(spark, sf0001, folder, parts)
        wait_all([jobs.start_compacted_threats(landed_topic_stream(spark, folder, 1), out, ckpt, ONCE, compact_every=2)])
    decoded = decode_messages(tables.messages(spark, sf0001))
    want = decoded.filter(F.col("label").isNotNull() & (F.col("label") != "white"))
    for _ in range(2):
        got = read_log(spark, out).select(*want.columns)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
        compact_log(spark, out)
    assert len(current_parts(spark, out)) == 1


def test_live_view_hands_over_first_rows_only(spark, tmp_path, capfd):
    """A batch larger than what Spark's driver accepts is printed all the same."""
    folder = str(tmp_path / "rows")
    spark.range(0, 400_000, 1, 4).select(F.sha2(F.col("id").cast("string"), 256).alias("text")).write.parquet(folder)
    stream = file_table_stream(spark, folder, spark.read.parquet(folder).schema, None)
    conf = spark.sparkContext._jsc.sc().conf()
    conf.set("spark.driver.maxResultSize", "1m")
    try:
        wait_all([console_view(stream, str(tmp_path / "ckpt"), num_rows=5, available_now=True)])
    finally:
        conf.remove("spark.driver.maxResultSize")
    assert "only showing top 5 rows" in capfd.readouterr().out
