"""Placing readings on the map by the positions that their devices reported."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwatch.operators.anomaly import WEAK_SIGNAL_DBM
from cellwatch.operators.decode import decode_payload, distinct_hub_messages
from cellwatch.schemas import GEO_SCHEMA

# Time span of one device that is searched in one task.
SPAN = "hour"


def positions(hub_messages: DataFrame) -> DataFrame:
    """Usable positions of hub messages, each message once.

    A position is usable if both coordinates are in range and not both are zero.
    """
    keep = ["partition", "sequenceNumber", "enqueuedTime"]
    decoded = decode_payload(distinct_hub_messages(hub_messages), GEO_SCHEMA, "body", keep)
    return decoded.where(
        "Latitude BETWEEN -90 AND 90 AND Longitude BETWEEN -180 AND 180"
        " AND NOT (Latitude = 0 AND Longitude = 0) AND DeviceID IS NOT NULL"
    )


def last_positions(readings: DataFrame, located: DataFrame) -> DataFrame:
    """Add Latitude, Longitude, City and PositionTime: the device's last position up to the reading.

    Of positions at the same time the one with the larger sequenceNumber, then partition,
    counts. Each device's timeline is cut into spans. A span starts with the last position
    of the spans before, so a busy device is spread over many tasks.
    """
    place = F.struct("Latitude", "Longitude", "City", F.col("enqueuedTime").alias("PositionTime"))
    order = F.struct("enqueuedTime", "sequenceNumber", "partition")
    span = F.date_trunc(SPAN, "time").alias("span")
    known = located.select("DeviceID", F.col("enqueuedTime").alias("time"), order.alias("order"), place.alias("place"))
    asked = readings.select("DeviceID", F.col("Timestamp").alias("time"), F.struct(*readings.columns).alias("reading"))

    last = known.groupBy("DeviceID", span).agg(F.max_by("place", "order").alias("place"))
    spans = last.unionByName(asked.select("DeviceID", span).distinct(), allowMissingColumns=True)
    earlier = Window.partitionBy("DeviceID").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        spans.groupBy("DeviceID", "span").agg(F.first("place", ignorenulls=True).alias("place"))
        .select("DeviceID", "span", F.last("place", ignorenulls=True).over(earlier).alias("place"))
        .where("place IS NOT NULL")
    )
    events = (
        carried.withColumn("step", F.lit(0))
        .unionByName(known.select("*", span, F.lit(1).alias("step")), allowMissingColumns=True)
        .unionByName(asked.select("*", span, F.lit(2).alias("step")), allowMissingColumns=True)
    )
    # The carried position has no time of its own here and sorts first.
    so_far = Window.partitionBy("DeviceID", "span").orderBy("time", "step", "order").rowsBetween(
        Window.unboundedPreceding, 0
    )
    found = events.withColumn("place", F.last("place", ignorenulls=True).over(so_far))
    return found.where("step = 2").select("reading.*", "place.*")


def coverage_tiles(readings: DataFrame, coarsest: int = 4, finest: int = 12) -> DataFrame:
    """Readings, mean signal and share of weak signals per map tile, on every zoom level.

    Level z has 2^z by 2^z tiles in Mercator projection. Readings are summed up once, on
    the finest level; a coarser tile adds up the tiles that it covers. Readings without a
    signal or a place on that map are left out.
    """
    radians = F.radians("Latitude")
    across = (F.col("Longitude") + 180) / 360
    down = (1 - F.log(F.tan(radians) + 1 / F.cos(radians)) / math.pi) / 2
    placed = readings.where(
        "SignalStrength IS NOT NULL AND NOT isnan(SignalStrength) AND Latitude BETWEEN -85 AND 85"
        " AND Longitude >= -180 AND Longitude < 180 AND NOT (Latitude = 0 AND Longitude = 0)"
    )
    tiles = placed.groupBy(
        F.floor(across * 2**finest).cast("int").alias("x"), F.floor(down * 2**finest).cast("int").alias("y")
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("SignalStrength").alias("signal"),
        F.count_if(F.col("SignalStrength") < WEAK_SIGNAL_DBM).alias("weak"),
    )
    levels = F.explode(F.sequence(F.lit(coarsest), F.lit(finest))).alias("Zoom")
    covering = lambda c: F.expr(f"shiftright({c}, {finest} - Zoom)")
    return (
        tiles.select("*", levels)
        .groupBy("Zoom", covering("x").alias("TileX"), covering("y").alias("TileY"))
        .agg(
            F.sum("n").alias("Readings"),
            (F.sum("signal") / F.sum("n")).alias("AvgSignalStrength"),
            (F.sum("weak") / F.sum("n")).alias("WeakShare"),
        )
    )
