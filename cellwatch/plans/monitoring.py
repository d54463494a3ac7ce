"""Monitoring jobs: how messages arrive, and where the network fails."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellwatch.operators import arrivals, location
from cellwatch.operators.anomaly import anomalies
from cellwatch.plans.common import PARSE_TIME_SQL, SILVER_SQL, silver
from cellwatch.plans.streams import decoded_sql
from cellwatch.schemas import GEO_SCHEMA, READING_SCHEMA, READINGS_TOPIC
from cellwatch.session import apply_job_conf
from cellwatch.sources.tables import table_path, table_scan


def ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lost, repeated, resent and unreadable messages per topic and partition."""
    apply_job_conf(spark)
    return arrivals.topic_audit(table_scan(spark, table_path(tables_dir, "telemetry_messages")))


def late_arrivals(spark: SparkSession, tables_dir: str, topic: str = READINGS_TOPIC) -> DataFrame:
    """Readings per event day that arrived after the day closed, to choose watermarks by."""
    apply_job_conf(spark)
    return arrivals.late_arrivals(table_scan(spark, table_path(tables_dir, "telemetry_messages")), topic)


def anomaly_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every anomalous reading with the last position that its device had reported by then."""
    found = anomalies(silver(spark, tables_dir)).select(
        "DeviceID", "Timestamp", "Region", "SignalStrength", "CallDropRate"
    )
    hub = table_scan(spark, table_path(tables_dir, "geo_messages"))
    return location.last_positions(found, location.positions(hub))


INGEST_AUDIT_SQL = """
WITH m AS (SELECT topic, "partition", "offset", ANY_VALUE("value") AS v, COUNT(*) AS copies
           FROM telemetry_messages GROUP BY ALL),
r AS (SELECT *, v IS NOT NULL AND ROW_NUMBER() OVER (PARTITION BY topic, "partition", v ORDER BY "offset") > 1
               AS resent,
             COALESCE(CASE WHEN json_valid(decode(v)) THEN json_type(decode(v)) = 'OBJECT' END, FALSE) AS readable FROM m)
SELECT topic, "partition", COUNT(*) AS Messages,
       MAX("offset") - MIN("offset") + 1 - COUNT(*) AS MissingOffsets,
       CAST(SUM(copies) - COUNT(*) AS BIGINT) AS RepeatedRows,
       COUNT(*) FILTER (resent) AS ResentMessages, COUNT(*) FILTER (NOT readable) AS UnreadableMessages
FROM r GROUP BY ALL
"""

_ARRIVED_SQL = decoded_sql(
    "telemetry_messages", "value", READING_SCHEMA, keep='m."timestamp" AS arrival',
    where=f"WHERE topic = '{READINGS_TOPIC}'",
)

LATE_ARRIVALS_SQL = f"""
WITH e AS (SELECT arrival, CAST({PARSE_TIME_SQL} AS DATE) AS d FROM ({_ARRIVED_SQL}) a),
l AS (SELECT d, (epoch_us(arrival) - epoch_us(CAST(d + 1 AS TIMESTAMP))) AS us FROM e WHERE d IS NOT NULL),
s AS (SELECT d, CASE WHEN us >= 0 THEN us // 1000000 END AS late FROM l),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY d ORDER BY late NULLS LAST) AS i,
             COUNT(late) OVER (PARTITION BY d) AS n FROM s)
SELECT d AS EventDay, COUNT(*) AS Readings, COUNT(late) AS LateReadings,
       MIN(late) FILTER (100 * i >= 99 * n) AS P99LateSeconds, MAX(late) AS MaxLateSeconds
FROM r GROUP BY d
"""

_POSITIONS_SQL = decoded_sql(
    "geo_messages", "body", GEO_SCHEMA, keep='"partition", "sequenceNumber", "enqueuedTime"'
)

ANOMALY_LOCATIONS_SQL = f"""
WITH p AS (
  SELECT DeviceID, Latitude, Longitude, City, enqueuedTime AT TIME ZONE 'UTC' AS PositionTime
  FROM ({_POSITIONS_SQL}) g
  WHERE Latitude BETWEEN -90 AND 90 AND Longitude BETWEEN -180 AND 180 AND NOT (Latitude = 0 AND Longitude = 0)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY DeviceID, enqueuedTime ORDER BY sequenceNumber DESC, "partition" DESC) = 1
)
SELECT s.DeviceID, s."Timestamp", s.Region, s.SignalStrength, s.CallDropRate,
       p.Latitude, p.Longitude, p.City, p.PositionTime
FROM (SELECT * FROM ({SILVER_SQL}) x WHERE SignalStrength < -100 OR CallDropRate > 0.7) s
ASOF LEFT JOIN p ON s.DeviceID = p.DeviceID AND s."Timestamp" >= p.PositionTime
"""
