"""Declared schemas of the telemetry data.

Input schemas are fixed and fully nullable: a reading that lacks a field
decodes to NULL there instead of failing the batch.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The ten fields of a telemetry reading, in declared order.
READING_FIELDS = [
    ("DeviceID", T.StringType()),
    ("CustomerID", T.StringType()),
    ("Timestamp", T.StringType()),
    ("Region", T.StringType()),
    ("SignalStrength", T.DoubleType()),
    ("CallDropRate", T.DoubleType()),
    ("DataTransferSpeed", T.DoubleType()),
    ("ComplaintType", T.StringType()),
    ("CustomerSatisfaction", T.DoubleType()),
    ("ComplaintID", T.DoubleType()),
]

READING_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in READING_FIELDS])

# Older firmware sends the same object without ComplaintID.
LEGACY_READING_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in READING_FIELDS if n != "ComplaintID"]
)

READING_COLUMNS = [n for n, _ in READING_FIELDS]

# Silver keeps the reading columns, with Timestamp parsed to a timestamp.
SILVER_SCHEMA = T.StructType(
    [
        T.StructField(n, T.TimestampType() if n == "Timestamp" else t, True)
        for n, t in READING_FIELDS
    ]
)

GEO_SCHEMA = T.StructType(
    [
        T.StructField("DeviceID", T.StringType(), True),
        T.StructField("Latitude", T.DoubleType(), True),
        T.StructField("Longitude", T.DoubleType(), True),
        T.StructField("SignalStrength", T.DoubleType(), True),
        T.StructField("Region", T.StringType(), True),
        T.StructField("City", T.StringType(), True),
    ]
)

# Columns of a Kafka-style topic source (and of its file-backed stand-in).
TOPIC_SCHEMA = T.StructType(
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

# Columns of an event-hub style source (and of its file-backed stand-in).
HUB_SCHEMA = T.StructType(
    [
        T.StructField("body", T.BinaryType(), True),
        T.StructField("partition", T.StringType(), True),
        T.StructField("offset", T.StringType(), True),
        T.StructField("sequenceNumber", T.LongType(), True),
        T.StructField("enqueuedTime", T.TimestampType(), True),
        T.StructField("publisher", T.StringType(), True),
        T.StructField("partitionKey", T.StringType(), True),
    ]
)

# Columns that identify one message of each feed.
TOPIC_MESSAGE_KEY = ["topic", "partition", "offset"]
HUB_MESSAGE_KEY = ["partition", "sequenceNumber"]

# Default topic of the readings feed.
READINGS_TOPIC = "telemetry.readings"
