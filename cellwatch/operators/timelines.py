"""What changed when: the region of each device over time, and alarms per region."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# An alarm is raised when this many of the latest readings are anomalous, and cleared below the other.
LATEST = 20
RAISE_AT = 10
CLEAR_BELOW = 5

# Readings of one region that are searched in one task.
SPAN_READINGS = 100_000


def place_name(column: str) -> Column:
    """Region text in one spelling: lower case, single spaces inside, none at the ends.

    Any Unicode white space counts as a space, no-break spaces included.
    """
    return F.lower(F.trim(F.regexp_replace(column, r"(?U)\s+", " ")))


def changes(rows: DataFrame, key: str, order: str, value: str, part: str) -> DataFrame:
    """Rows whose ``value`` differs from that of the row before, per ``key``; the first row counts.

    ``part`` cuts a key's rows into pieces that follow each other in ``order``. Each piece
    is thinned out on its own, so that a busy key has few rows left to compare in one task.
    """
    for group in ([key, part], [key]):
        before = F.lag(value).over(Window.partitionBy(*group).orderBy(order))
        rows = rows.withColumn("before", before).where(f"before IS NULL OR before != {value}").drop("before")
    return rows


def device_regions(silver: DataFrame) -> DataFrame:
    """One region per device and time: the smallest in code-point order where readings disagree."""
    return silver.groupBy("DeviceID", "Timestamp").agg(F.min(place_name("Region")).alias("Region"))


def device_history(regions: DataFrame) -> DataFrame:
    """One row per stay of a device in a region, open-ended for its last, from ``device_regions``."""
    hours = regions.withColumn("hour", F.date_trunc("hour", "Timestamp"))
    next_stay = F.lead("Timestamp").over(Window.partitionBy("DeviceID").orderBy("Timestamp"))
    return changes(hours, "DeviceID", "Timestamp", "Region", "hour").select(
        "DeviceID", "Region", F.col("Timestamp").alias("ValidFrom"), next_stay.alias("ValidTo")
    )


def numbered(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Add ``place``, the position of each row among those of its ``key``, from 1.

    ``order`` starts with a timestamp. Rows are numbered minute by minute, on top of the
    number of rows in the minutes before, so no key is sorted in one task.
    """
    cut = rows.withColumn("minute", F.date_trunc("minute", order[0]))
    earlier = Window.partitionBy(key).orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    sizes = cut.groupBy(key, "minute").agg(F.count(F.lit(1)).alias("rows"))
    starts = sizes.select(key, "minute", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy(key, "minute").orderBy(*order))
    return cut.join(starts, [key, "minute"]).withColumn("place", F.col("start") + within).drop("minute", "start")


def outage_alarms(readings: DataFrame, span: int = SPAN_READINGS) -> DataFrame:
    """Alarms per region, from readings with Region, ArrivedAt, partition, offset and IsAnomaly.

    Between the two limits an alarm stays as it is. So only readings beyond either limit
    matter, and an alarm begins or ends where they change sides. A region's readings are cut
    into spans of ``span`` readings; the last ones of a span are also seen by the next.
    """
    placed = numbered(readings, "Region", ["ArrivedAt", "partition", "offset"])
    own = placed.withColumn("span", F.expr(f"(place - 1) DIV {span}"))
    shared = F.expr(f"(place - 1) % {span} >= {span - LATEST + 1}")
    seen_by = F.when(shared, F.array("span", F.col("span") + 1)).otherwise(F.array("span"))
    latest = Window.partitionBy("Region", "seen_by").orderBy("place").rowsBetween(1 - LATEST, 0)
    counted = (
        own.withColumn("seen_by", F.explode(seen_by))
        .withColumn("bad", F.count_if("IsAnomaly").over(latest))
        .where("seen_by = span")
    )
    raised = (F.col("place") >= LATEST) & (F.col("bad") >= RAISE_AT)
    sides = counted.withColumn("alarm", F.when(raised, True).when(F.col("bad") < CLEAR_BELOW, False))
    turns = changes(sides.where("alarm IS NOT NULL"), "Region", "place", "alarm", "span")
    region = Window.partitionBy("Region").orderBy("place")
    return turns.withColumn("ClearedAt", F.lead("ArrivedAt").over(region)).where("alarm").select(
        "Region",
        F.row_number().over(region).cast("long").alias("AlarmNumber"),
        F.col("ArrivedAt").alias("RaisedAt"),
        "ClearedAt",
    )
