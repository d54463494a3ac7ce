"""Decoding feed messages into bronze rows.

Decoding is a pure projection: one output row per message, nothing
filtered, trimmed or cast beyond the declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellwatch.functions.codec import bytes_to_string, json_parse
from cellwatch.schemas import (
    GEO_SCHEMA,
    HUB_MESSAGE_KEY,
    READING_SCHEMA,
    TOPIC_MESSAGE_KEY,
)


def decode_payload(
    df: DataFrame,
    schema: T.StructType = READING_SCHEMA,
    payload: str = "value",
    keep: list[str] | None = None,
) -> DataFrame:
    """Parse a binary JSON payload column into the declared fields.

    ``keep`` names envelope columns to carry next to the fields (for
    example ``partition`` and ``offset``); all others are dropped. The fields
    are unfolded by a generator, so that filters on them come after it:
    pushed below, each condition would parse the payload again.
    """
    parsed = json_parse(bytes_to_string(F.col(payload)), schema)
    return df.select(*(keep or []), F.inline(F.array(parsed)))


def bronze_decode(df: DataFrame, schema: T.StructType = READING_SCHEMA) -> DataFrame:
    """Topic messages to bronze readings (ten fields, or nine for legacy)."""
    return decode_payload(df, schema, "value")


def geo_decode(df: DataFrame) -> DataFrame:
    """Hub messages to geo readings; the payload is ``body``."""
    return decode_payload(df, GEO_SCHEMA, "body")


def select_topic(df: DataFrame, topic: str | None) -> DataFrame:
    """Keep the messages of one topic (all when ``topic`` is None)."""
    return df if topic is None else df.filter(F.col("topic") == topic)


def distinct_messages(
    df: DataFrame,
    key: list[str] | None = None,
    watermark: str | None = None,
    arrival_time: str = "timestamp",
) -> DataFrame:
    """One row per message identity.

    A re-landed file repeats messages at the same position; the position
    columns identify a message, so copies collapse to one. Payloads resent
    at a new position are separate messages and stay. On a stream this
    keeps every identity in state, so no copy is ever emitted twice. With
    ``watermark`` (a delay on the broker arrival time) identities leave the
    state once the watermark passes them, which bounds state for feeds
    whose copies arrive within that delay.
    """
    cols = list(key or TOPIC_MESSAGE_KEY)
    if watermark is None or not df.isStreaming:
        return df.dropDuplicates(cols)
    return df.withWatermark(arrival_time, watermark).dropDuplicatesWithinWatermark(cols)


def distinct_hub_messages(df: DataFrame) -> DataFrame:
    """One row per (partition, sequenceNumber) of a hub feed."""
    return df.dropDuplicates(HUB_MESSAGE_KEY)
