"""How messages arrive: gaps and repeats of a topic, and readings that come late."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwatch.functions.codec import bytes_to_string, is_json_object
from cellwatch.functions.time import parse_timestamp
from cellwatch.operators.decode import decode_payload, select_topic
from cellwatch.schemas import TOPIC_MESSAGE_KEY


def topic_audit(messages: DataFrame) -> DataFrame:
    """Per topic and partition: messages, missing offsets, repeated rows, resent and unreadable messages.

    A payload is resent if a message with a smaller offset has the same bytes. Payloads
    are compared by their SHA-256, so only digests are shuffled. Each step aggregates
    before its shuffle, which keeps a busy partition from landing in one task.
    """
    readable = F.coalesce(is_json_object(bytes_to_string("value")), F.lit(False))
    rows = messages.select(
        *TOPIC_MESSAGE_KEY, F.sha2("value", 256).alias("digest"), (~readable).cast("long").alias("unreadable")
    )
    each = rows.groupBy(*TOPIC_MESSAGE_KEY).agg(
        F.count(F.lit(1)).alias("copies"), F.min("digest").alias("digest"), F.max("unreadable").alias("unreadable")
    )
    payloads = each.groupBy("topic", "partition", "digest").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("copies").alias("copies"),
        F.sum("unreadable").alias("unreadable"), F.min("offset").alias("first"), F.max("offset").alias("last"),
    )
    resent = F.when(F.col("digest").isNotNull(), F.col("messages") - 1).otherwise(0)
    count = F.sum("messages")
    return payloads.groupBy("topic", "partition").agg(
        count.alias("Messages"),
        (F.max("last") - F.min("first") + 1 - count).alias("MissingOffsets"),
        (F.sum("copies") - count).alias("RepeatedRows"),
        F.sum(resent).alias("ResentMessages"),
        F.sum("unreadable").alias("UnreadableMessages"),
    )


def late_arrivals(messages: DataFrame, topic: str | None) -> DataFrame:
    """Per event day: readings, those that arrived after the day closed, and by how many seconds.

    The 99th percentile is exact. It comes from the readings per day and second, so a
    day's window holds at most one row per second of lateness.
    """
    sent = select_topic(messages, topic).withColumnRenamed("timestamp", "arrival")
    readings = (
        decode_payload(sent, keep=["partition", "offset", "arrival"])
        .select("partition", "offset", "arrival", F.to_date(parse_timestamp("Timestamp")).alias("EventDay"))
        .where("EventDay IS NOT NULL")
        .dropDuplicates(["partition", "offset"])
    )
    closed = F.date_add("EventDay", 1).cast("timestamp")
    late = F.floor((F.unix_micros("arrival") - F.unix_micros(closed)) / 1_000_000)
    counts = readings.withColumn("late", F.when(late >= 0, late)).groupBy("EventDay", "late").agg(
        F.count(F.lit(1)).alias("readings")
    )
    late_readings = F.when(F.col("late").isNotNull(), F.col("readings")).otherwise(0)
    day = Window.partitionBy("EventDay")
    ranked = counts.withColumn("late_readings", late_readings).withColumns({
        "reached": F.sum("late_readings").over(day.orderBy("late")),
        "all_late": F.sum("late_readings").over(day),
    })
    return ranked.groupBy("EventDay").agg(
        F.sum("readings").alias("Readings"),
        F.sum("late_readings").alias("LateReadings"),
        F.min(F.when(F.col("reached") * 100 >= F.col("all_late") * 99, F.col("late"))).alias("P99LateSeconds"),
        F.max("late").alias("MaxLateSeconds"),
    )
