"""Message decoding, quarantine and encoding; CSV ingest, validation and export."""

from __future__ import annotations

import csv
import io
import math
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from rarewatch.functions.messages import is_not_object
from rarewatch.operators import messages as M
from rarewatch.operators.csv_lines import csv_rejects
from rarewatch.plans import csv_jobs
from rarewatch.schema import RECORD_COLUMNS
from rarewatch.sources import tables
from rarewatch.sources.csv_files import read_records_csv

# Payloads made up for the test: clean, dirty fields, broken text and non-objects.
PAYLOADS = {
    0: '{"address": "a", "year": 2015, "day": 3, "length": 1, "weight": 0.5, "count": 1, "looped": 0, "neighbors": 2, "income": 10.0, "label": "white"}',
    1: '{"address": "b", "year": 12.0, "day": "1", "length": 3000000000, "weight": NaN, "count": 1, "looped": NaN, "neighbors": 2, "income": 10.0, "label": NaN}',
    2: '{"address": "c", "year": 2015, "da',
    3: "junk",
    4: "",
    5: "null",
    6: "{}",
    7: '[{"address": "z"}]',
    8: '{"Label": "x", "address": "d", "note": "' + "n" * 50 + '", "year": 2016}',
    9: "   ",
    10: None,
}


def messages_df(spark):
    rows = [(None, None if v is None else v.encode(), "t", 0, k, None, 0) for k, v in PAYLOADS.items()]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")


def test_decode_is_permissive_field_by_field(spark):
    out = {r.offset: r for r in M.decode_messages(messages_df(spark)).collect()}
    assert out[0].label == "white" and out[0].year == 2015
    b = out[1]
    assert (b.address, b.year, b.day, b.length) == ("b", None, None, None)
    assert math.isnan(b.weight) and b.label == '"NaN"' and b["count"] == 1 and b.looped is None
    for k in (2, 3, 4, 5, 6, 7, 9, 10):
        assert all(out[k][c] is None for c in RECORD_COLUMNS), k
    assert out[8].label is None and out[8].address == "d" and out[8].year == 2016


def test_quarantine_reasons_and_partition_law(spark):
    msgs = messages_df(spark)
    good, bad = M.split_messages(msgs)
    reasons = {r.offset: (r.reason, r.first_bad) for r in bad.collect()}
    assert reasons[1] == ("bad_feature", "year")
    assert reasons[2] == ("not_object", "year") and reasons[3][0] == "not_object"
    assert reasons[5][0] == "not_object" and reasons[7][0] == "not_object"
    assert reasons[4] == ("empty", None) and reasons[9] == ("empty", None) and reasons[10] == ("empty", None)
    assert reasons[6] == ("bad_feature", "year") and reasons[8] == ("bad_feature", "day")
    assert {r.offset for r in good.collect()} == {0}
    assert good.count() + bad.count() == msgs.count()


def test_only_one_complete_object_counts_as_an_object(spark):
    good = ["{}", ' {"year": 2015}\n', '{"label": NaN, "x": [1, {"y": "]}"}]}']
    # Payloads damaged on purpose.
    bad = ['{"a":1} junk', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1}]', '{"a":1}}', '{"a":1}] }', '{"a":1', "[1]", '[{"a":1}]', "null", "5", '"{}"', "", None]
    rows = spark.createDataFrame([(v,) for v in good + bad], "value string").select("value", is_not_object("value").alias("bad")).collect()
    assert {r.value: r.bad for r in rows} == {**dict.fromkeys(good, False), **dict.fromkeys(bad, True)}


def test_publish_round_trips_through_decode(spark, odd_dir):
    recs = tables.records(spark, odd_dir)
    msgs = M.record_messages(recs).withColumn("partition", F.lit(0)).withColumn("offset", F.monotonically_increasing_id())
    decoded = M.decode_messages(msgs).select(*RECORD_COLUMNS)
    assert decoded.exceptAll(recs.select(*RECORD_COLUMNS)).count() == 0
    assert recs.select(*RECORD_COLUMNS).exceptAll(decoded).count() == 0


def write_csv(path, text):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_ingest_binds_by_position_and_nulls_bad_cells(spark, tmp_path):
    # A made-up export with a non-canonical header, dirty cells, quoting, blank lines and CRs.
    text = (
        "Addr,Yr,Day,Len,W,Cnt,Loop,Nb,Inc,Lab\n"
        "a1,2015,3,1,0.5,1,0,2,10.0,white\r\n"
        "\n"
        'a2,12.0,n/a,1,n/a,1,0,2,10.0,"fam, ""x"""\n'
        '" a3 ",2015,3\n'
        "a4,2015,3,1,0.5,1,0,2,10.0,white,extra,more\n"
        "a4,2015,3,1,0.5,1,0,2,10.0,white,extra,more\n"
    )
    write_csv(str(tmp_path / "in"), text)
    out = csv_jobs.ingest_csv(spark, str(tmp_path / "in"), str(tmp_path / "table")).collect()
    rows = sorted(out, key=lambda r: (r.address, r.day or 0))
    assert len(rows) == 5
    assert rows[0].address == " a3 " and rows[0].day == 3 and rows[0].length is None
    a1 = next(r for r in rows if r.address == "a1")
    assert a1.label == "white" and a1.income == 10.0
    a2 = next(r for r in rows if r.address == "a2")
    assert a2.year is None and a2.day is None and a2.weight is None and a2.label == 'fam, "x"' and a2["count"] == 1
    assert sum(1 for r in rows if r.address == "a4") == 2


def brute_rejects(lines):
    ints = {"year", "day", "length", "count", "looped", "neighbors"}
    import re

    out = {}
    for file, line_no, line in lines:
        if line_no == 1:
            continue
        text = line[:-1] if line.endswith("\r") else line
        if text == "":
            out[(file, line_no)] = ("blank", None)
            continue
        cells = next(csv.reader(io.StringIO(text)))
        if len(cells) < 10:
            out[(file, line_no)] = ("short", None)
        elif len(cells) > 10:
            out[(file, line_no)] = ("long", None)
        else:
            for name, cell in zip(RECORD_COLUMNS, cells):
                if cell == "" or name in ("address", "label"):
                    continue
                if name in ints:
                    ok = re.fullmatch(r"-?[0-9]+", cell) is not None and -(2**31) <= int(cell) < 2**31
                else:
                    ok = re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", cell) is not None
                if not ok:
                    out[(file, line_no)] = ("bad_value", name)
                    break
    return out


def test_rejects_match_a_line_by_line_validator(spark, sf001):
    lines = pq.read_table(os.path.join(sf001, "export_lines.parquet")).to_pylist()
    expected = brute_rejects([(r["file"], r["line_no"], r["line"]) for r in lines])
    got = {(r.file, r.line_no): (r.reason, r.bad_column) for r in csv_rejects(tables.export_lines(spark, sf001)).collect()}
    assert got == expected


def test_export_reads_back_to_the_same_rows(spark, odd_dir, tmp_path):
    out = csv_jobs.export_records_csv_to(spark, odd_dir, str(tmp_path / "csv"))
    src = tables.records(spark, odd_dir).select(*RECORD_COLUMNS)
    norm = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if c in ("address", "label") else F.col(c) for c in RECORD_COLUMNS]
    assert out.select(*norm).exceptAll(src.select(*norm)).count() == 0
    assert src.select(*norm).exceptAll(out.select(*norm)).count() == 0
    assert read_records_csv(spark, str(tmp_path / "csv"), multi_line=True).count() == src.count()


def test_inferred_read_types_columns_from_the_data(spark, tmp_path):
    # A made-up export whose columns are plainly integer, real and text.
    write_csv(str(tmp_path / "in"), "a,n,x\nq,1,0.5\nr,2,1.5\n")
    df = csv_jobs.read_inferred(spark, str(tmp_path / "in"))
    types = dict(df.dtypes)
    assert types["n"] == "int" and types["x"] == "double" and types["a"] == "string"
