"""Streaming sources and the topic writer.

In production the record topic is read with Spark's Kafka source (the
``spark-sql-kafka-0-10`` package must be on the classpath). Messages can also
be landed as Parquet files in the same column layout (key, value, topic,
partition, offset, timestamp, timestampType) and read as a file stream; every
job takes either, since both produce the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rarewatch.schema import MESSAGE_SCHEMA, RECORD_SCHEMA, RECORD_TOPIC
from rarewatch.sources.csv_files import CSV_OPTIONS


def kafka_topic_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = RECORD_TOPIC,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Subscribe to a topic. ``earliest`` replays the topic on first start; a
    checkpoint then resumes where the query stopped."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    return reader.load()


def landed_topic_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages landed as Parquet files in the topic-source layout, read as a stream."""
    return file_table_stream(spark, folder, MESSAGE_SCHEMA, max_files_per_trigger)


def file_table_stream(spark: SparkSession, folder: str, schema: StructType, max_files_per_trigger: int | None = 1) -> DataFrame:
    """A folder of Parquet files read as a stream of batches of at most
    ``max_files_per_trigger`` files (no bound when None); with a checkpoint
    each file is delivered once."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def csv_record_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Headered CSV record files read as a stream as they arrive, bound by position like read_records_csv."""
    reader = spark.readStream.schema(RECORD_SCHEMA).options(**CSV_OPTIONS).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(folder)


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str = RECORD_TOPIC) -> None:
    """Send a batch of (key, value) messages to a topic."""
    (
        messages.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


def publish_stream_to_kafka(messages: DataFrame, bootstrap_servers: str, checkpoint: str, topic: str = RECORD_TOPIC):
    """Send a stream of (key, value) messages to a topic; returns the running query."""
    return (
        messages.select("key", "value")
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .start()
    )
