"""Turns raw documents into packed training sequences.

Each stage reads what the one before it has written, so a lost executor costs a few tasks of one stage:

1. quality rules drop documents that are too short, repetitive or noisy for their host's record;
2. of each group of near-duplicates one document stays;
3. secrets are blanked out of the texts;
4. documents are repeated so that small sources gain weight;
5. documents are packed into sequences, next to documents that share their rare words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarewatch.llm import mixing, near_duplicates, packing, quality, secrets
from rarewatch.llm.common import stored
from rarewatch.llm.tokens import vocabulary_path
from rarewatch.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality.keep_good_documents(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return near_duplicates.keep_one_of_each_group(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    network = secrets.train_network(secrets.labelled_findings(docs, sample_docs=20_000))
    clean = secrets.redact_secrets(docs, network)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixing.mix_sources(docs).select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packing.pack_documents(docs, vocabulary_path("byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("secrets", without_secrets),
    ("source mix", mixed_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of all training sequences made from the stored documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
