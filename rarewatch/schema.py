"""The record every job reads and writes, and the constants the model jobs share.

A record is one day of activity of one blockchain address: eight numeric
features plus a label that is ``white`` for safe addresses and a threat
family name otherwise.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The ten record columns, in the order CSV files bind them by position.
RECORD_FIELDS: list[tuple[str, T.DataType]] = [
    ("address", T.StringType()),
    ("year", T.IntegerType()),
    ("day", T.IntegerType()),
    ("length", T.IntegerType()),
    ("weight", T.DoubleType()),
    ("count", T.IntegerType()),
    ("looped", T.IntegerType()),
    ("neighbors", T.IntegerType()),
    ("income", T.DoubleType()),
    ("label", T.StringType()),
]

RECORD_COLUMNS: list[str] = [name for name, _ in RECORD_FIELDS]

RECORD_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RECORD_FIELDS])

# Stored tables carry a unique row key in front of the record.
KEYED_RECORD_SCHEMA = T.StructType(
    [T.StructField("record_id", T.LongType(), True)] + list(RECORD_SCHEMA.fields)
)

# Model features, in the fixed order every model uses.
FEATURES: list[str] = ["year", "day", "length", "weight", "count", "looped", "neighbors", "income"]

DOUBLE_FEATURES: frozenset[str] = frozenset({"weight", "income"})

# Label of safe records; every other value, null included, is a threat.
SAFE_LABEL = "white"

# Alert statuses shown on the live view, and the served alert threshold.
ALERT_STATUS = "⚠️ RANSOMWARE"
SAFE_STATUS = "✅ SAFE"
SERVED_THRESHOLD = 0.3

# Default seed of every random step.
DEFAULT_SEED = 42

# Layout of a message read from a topic (the streaming topic-source columns).
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

RECORD_TOPIC = "btc-transactions"
