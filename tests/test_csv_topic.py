"""CSV files as samples and as topic messages, on rows made up for the tests."""

from __future__ import annotations

from rarewatch.functions.messages import decode
from rarewatch.operators.sampling import with_content_keys
from rarewatch.plans.sampling import mix_csv_sample_to
from rarewatch.sources.csv_files import read_records_csv
from rarewatch.streaming import sources


def write_files(folder, lines, n_files):
    folder.mkdir()
    for i in range(n_files):
        (folder / f"{i}.csv").write_text("\n".join(["a,b,c,d,e,f,g,h,i,j", *lines[i::n_files]]) + "\n")
    return str(folder)


def test_sample_does_not_depend_on_the_files(spark, tmp_path):
    lines = [f"x{i % 40},2015,{i % 7},1,0.5,1,0,2,100.0,{'white' if i % 3 else 'wolf'}" for i in range(300)] + ["x,,,,,,,,,"] * 5
    few, many = write_files(tmp_path / "few", lines, 1), write_files(tmp_path / "many", lines[::-1], 7)
    samples = [sorted(tuple(r) for r in mix_csv_sample_to(spark, f, str(tmp_path / f"out{i}"), n=60).collect()) for i, f in enumerate((few, many))]
    assert samples[0] == samples[1] and [r[0] for r in samples[0]] == list(range(120))
    assert sum(r[-1] == "white" for r in samples[0]) == 60
    written = [tuple(r) for r in read_records_csv(spark, str(tmp_path / "out0")).collect()]
    assert sorted(written, key=str) == sorted((r[1:] for r in samples[0]), key=str)
    keyed = with_content_keys(read_records_csv(spark, many))
    assert keyed.count() == keyed.select("row_key").distinct().count() == 305


def test_text_after_an_object_is_not_decoded(spark):
    texts = ['{"label":"wolf"}', ' {"label":"wolf"}\n', '{"label":"wolf"} junk', '{"label":"wolf"}{}', '[{"label":"wolf"}]']
    got = spark.createDataFrame([(bytearray(t.encode()),) for t in texts], "value binary").select(decode("value")["label"]).collect()
    assert [r[0] for r in got] == ["wolf", "wolf", None, None, None]


class Recorder:
    """Stands in for a stream reader or writer and keeps the options that it is given."""

    def __init__(self):
        self.options, self.read = {}, self
        self.readStream = self.write = self.writeStream = self

    def format(self, name):
        self.options["format"] = name
        return self

    def option(self, name, value):
        self.options[name] = value
        return self

    def select(self, *columns):
        self.options["columns"] = columns
        return self

    def load(self):
        return self.options

    start = save = load


def test_topic_options():
    read = sources.kafka_topic_stream(Recorder(), "host:1", "records", max_offsets_per_trigger=500, min_partitions=12)
    assert read == {
        "format": "kafka", "kafka.bootstrap.servers": "host:1", "subscribe": "records", "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500", "minPartitions": "12",
    }
    batch, stream = Recorder(), Recorder()
    sources.publish_to_kafka(batch, "host:1", "records")
    sources.publish_stream_to_kafka(stream, "host:1", "/shared/checkpoint", "records")
    sent = {"columns": ("key", "value"), "format": "kafka", "kafka.bootstrap.servers": "host:1", "topic": "records"}
    assert batch.options == sent and stream.options == {**sent, "checkpointLocation": "/shared/checkpoint"}
