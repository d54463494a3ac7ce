"""Network jobs: silent devices, the spread of signal strength, drops, and map tiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.operators import location, signals
from cellwatch.operators.decode import decode_payload, distinct_hub_messages
from cellwatch.operators.quality import with_parsed_time
from cellwatch.plans.common import PARSE_TIME_SQL, SILVER_SQL, bronze, silver
from cellwatch.plans.streams import decoded_sql
from cellwatch.schemas import GEO_SCHEMA
from cellwatch.session import apply_job_conf, job_dir
from cellwatch.sources.tables import sql_scan, table_path, table_scan

# A gap longer than the parameter can't lie inside a slot of that length. So the first and
# last signal of each slot are enough, and a busy device has few rows left to put in order.
SILENCES = """
WITH slots AS (
  SELECT DeviceID, unix_micros(At) DIV ({hours} * 3600000000) AS slot, MIN(At) AS earliest, MAX(At) AS latest
  FROM signals WHERE DeviceID IS NOT NULL AND At IS NOT NULL GROUP BY 1, 2
),
spans AS (
  SELECT DeviceID, latest AS SilentFrom, LEAD(earliest) OVER (PARTITION BY DeviceID ORDER BY slot) AS SilentUntil
  FROM slots
),
measured AS (
  SELECT *, unix_micros(COALESCE(SilentUntil, (SELECT MAX(latest) FROM slots))) - unix_micros(SilentFrom) AS micros
  FROM spans
)
SELECT DeviceID, SilentFrom, SilentUntil, micros / 3600000000D AS SilentHours
FROM measured WHERE micros > {hours} * 3600000000
"""


def hub_readings(spark: SparkSession, tables_dir: str, keep: list[str] | None = None) -> DataFrame:
    """Geo readings of the landed hub feed, each message once."""
    apply_job_conf(spark)
    messages = distinct_hub_messages(table_scan(spark, table_path(tables_dir, "geo_messages")))
    return decode_payload(messages, GEO_SCHEMA, "body", keep)


def silent_devices(spark: SparkSession, tables_dir: str, hours: int = 24) -> DataFrame:
    """Spans of more than ``hours`` in which a device sent nothing, those still going on included."""
    read = with_parsed_time(bronze(spark, tables_dir)).select("DeviceID", F.col("Timestamp").alias("At"))
    geo = hub_readings(spark, tables_dir, ["enqueuedTime"]).select("DeviceID", F.col("enqueuedTime").alias("At"))
    return sql_scan(spark, SILENCES.format(hours=int(hours)), {"signals": read.unionByName(geo)})


def signal_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentiles of signal strength per region, for days and months.

    The daily summaries are stored; months come from them without another look at the readings.
    """
    path = f"{job_dir(spark, 'signal_percentiles')}/daily_summaries"
    signals.daily_summaries(silver(spark, tables_dir)).write.parquet(path)
    daily = table_scan(spark, path)
    return signals.signal_percentiles(daily, "day").unionByName(signals.signal_percentiles(daily, "month"))


def signal_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings more than three deviations below the usual signal of their own device."""
    return signals.signal_drops(silver(spark, tables_dir))


def coverage_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The geo feed in map tiles, for zoom levels 4 to 12."""
    return location.coverage_tiles(hub_readings(spark, tables_dir))


_HUB_SQL = decoded_sql("geo_messages", "body", GEO_SCHEMA, keep='"partition", "sequenceNumber", "enqueuedTime"')

SILENT_DEVICES_SQL = f"""
WITH s AS (
  SELECT DeviceID, {PARSE_TIME_SQL} AS sent FROM bronze_readings
  UNION ALL SELECT DeviceID, enqueuedTime AT TIME ZONE 'UTC' FROM ({_HUB_SQL}) g
),
g AS (SELECT DeviceID, sent, LEAD(sent) OVER (PARTITION BY DeviceID ORDER BY sent) AS later,
             MAX(sent) OVER () AS latest
      FROM s WHERE DeviceID IS NOT NULL AND sent IS NOT NULL)
SELECT DeviceID, sent AS SilentFrom, later AS SilentUntil,
       (epoch_us(COALESCE(later, latest)) - epoch_us(sent)) / 3600000000.0 AS SilentHours
FROM g WHERE epoch_us(COALESCE(later, latest)) - epoch_us(sent) > 24 * 3600000000
"""

SIGNAL_DROPS_SQL = f"""
WITH s AS ({SILVER_SQL}),
b AS (SELECT *, COUNT(*) OVER w AS n, AVG(SignalStrength) OVER w AS usual, STDDEV_SAMP(SignalStrength) OVER w AS sd
      FROM s WINDOW w AS (PARTITION BY DeviceID ORDER BY CAST("Timestamp" AS DATE)
                          RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT DeviceID, "Timestamp", Region, SignalStrength, usual AS UsualSignal, GREATEST(sd, 1) AS SignalDeviation,
       n AS BaselineReadings
FROM b WHERE n >= 10 AND SignalStrength < usual - 3 * GREATEST(sd, 1)
"""

COVERAGE_TILES_SQL = f"""
WITH p AS (SELECT *, radians(Latitude) AS r FROM ({_HUB_SQL}) g
           WHERE NOT isnan(SignalStrength) AND Latitude BETWEEN -85 AND 85 AND Longitude >= -180
             AND Longitude < 180 AND NOT (Latitude = 0 AND Longitude = 0)),
z AS (SELECT *, UNNEST(range(4, 13)) AS z FROM p)
SELECT CAST(z AS INTEGER) AS Zoom, CAST(floor(pow(2, z) * (Longitude + 180) / 360) AS INTEGER) AS TileX,
       CAST(floor(pow(2, z) * (1 - ln(tan(r) + 1 / cos(r)) / pi()) / 2) AS INTEGER) AS TileY,
       COUNT(*) AS Readings, AVG(SignalStrength) AS AvgSignalStrength,
       AVG(CASE WHEN SignalStrength < -100 THEN 1.0 ELSE 0.0 END) AS WeakShare
FROM z GROUP BY ALL
"""
