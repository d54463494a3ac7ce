"""Publishing rows to a topic as UTF-8 JSON messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.functions.codec import encode_record


def publish_frame(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One message per row: no key, the row as a JSON object in ``value``.

    Fields keep the column names and table order; NULL and NaN are JSON
    null, so decoding the value with the same schema gives the row back.
    """
    return df.select(
        F.lit(None).cast("binary").alias("key"), encode_record(df, columns).alias("value")
    )


def publish(messages: DataFrame, servers: str, topic: str, extra: dict[str, str] | None = None) -> None:
    """Write a batch of messages to a Kafka topic (needs the Kafka connector)."""
    w = messages.write.format("kafka").option("kafka.bootstrap.servers", servers.strip())
    for k, v in (extra or {}).items():
        w = w.option(k, v)
    w.option("topic", topic.strip()).save()


def write_file_topic(messages: DataFrame, path: str) -> None:
    """Append messages to a file-backed topic (key and value as binary)."""
    messages.select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value")
    ).write.mode("append").parquet(path)
