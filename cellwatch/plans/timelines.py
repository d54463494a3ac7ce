"""Streaming jobs that keep histories current: stays of devices in regions, and outage alarms.

Late readings can change what was written, so both tables are replaced on every trigger,
from an aggregate in the stream's state that holds one small row per device and time, or
per message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellwatch.operators import timelines
from cellwatch.operators.anomaly import anomaly_flags
from cellwatch.operators.decode import decode_payload, select_topic
from cellwatch.operators.quality import silver_clean
from cellwatch.plans.common import SILVER_SQL, silver_sql
from cellwatch.plans.streams import decoded_sql, silver_stream
from cellwatch.schemas import READING_SCHEMA, READINGS_TOPIC
from cellwatch.session import apply_job_conf, job_dir
from cellwatch.sources.tables import table_path
from cellwatch.sources.topic import file_topic_stream
from cellwatch.streaming.flow import LayeredFlow
from cellwatch.streaming.tables import TableSpec

DEVICE_HISTORY = TableSpec("device_history", "gold", "Stays of each device in a region, without gaps or overlaps.")
OUTAGE_ALARMS = TableSpec("outage_alarms", "gold", "Alarms of each region, with the times raised and cleared.")


def start_device_history(flow: LayeredFlow, silver: DataFrame) -> StreamingQuery:
    """Keep the history of a silver stream current."""
    return flow.start_snapshot(DEVICE_HISTORY, timelines.device_regions(silver), shape=timelines.device_history)


def device_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per stay of a device in a region, so that a reading joins one row."""
    apply_job_conf(spark)
    flow = LayeredFlow(spark, job_dir(spark, "device_history"))
    start_device_history(flow, silver_stream(spark, tables_dir))
    return flow.read_snapshot(DEVICE_HISTORY)


def start_outage_alarms(flow: LayeredFlow, messages: DataFrame) -> StreamingQuery:
    """Keep the alarms of a topic's messages current; copies of a message count once."""
    sent = select_topic(messages, flow.topic).withColumnRenamed("timestamp", "ArrivedAt")
    clean = silver_clean(decode_payload(sent, keep=["partition", "offset", "ArrivedAt"]), flow.rules)
    flagged = anomaly_flags(clean).withColumn("Region", timelines.place_name("Region"))
    each = flagged.groupBy("Region", "ArrivedAt", "partition", "offset", "IsAnomaly").agg(F.count(F.lit(1)).alias("copies"))
    return flow.start_snapshot(OUTAGE_ALARMS, each, shape=timelines.outage_alarms)


def outage_alarms(spark: SparkSession, tables_dir: str, topic: str = READINGS_TOPIC) -> DataFrame:
    """Alarms raised when a region's latest readings turn bad, and cleared when they recover."""
    apply_job_conf(spark)
    flow = LayeredFlow(spark, job_dir(spark, "outage_alarms"), topic=topic)
    start_outage_alarms(flow, file_topic_stream(spark, table_path(tables_dir, "telemetry_messages"), landed_file=True))
    return flow.read_snapshot(OUTAGE_ALARMS)


_PLACE_SQL = r"lower(trim(regexp_replace(Region, '[\s\v\x{85}\p{Z}]+', ' ', 'g')))"

DEVICE_HISTORY_SQL = f"""
WITH r AS (SELECT DeviceID, "Timestamp" AS t, MIN({_PLACE_SQL}) AS place FROM ({SILVER_SQL}) s GROUP BY ALL),
c AS (SELECT *, LAG(place) OVER (PARTITION BY DeviceID ORDER BY t) AS before FROM r)
SELECT DeviceID, place AS Region, t AS ValidFrom, LEAD(t) OVER (PARTITION BY DeviceID ORDER BY t) AS ValidTo
FROM c WHERE before IS DISTINCT FROM place
"""

_MESSAGES_SQL = decoded_sql(
    "telemetry_messages", "value", READING_SCHEMA,
    keep='m."partition" AS part, m."offset" AS pos, epoch_us(m."timestamp") AS us',
    where=f"WHERE topic = '{READINGS_TOPIC}'",
)

OUTAGE_ALARMS_SQL = f"""
WITH s AS ({silver_sql(f"({_MESSAGES_SQL})").replace("SELECT DeviceID", "SELECT part, pos, us, DeviceID", 1)}),
n AS (SELECT {_PLACE_SQL} AS place, us, part, pos, ROW_NUMBER() OVER w AS i,
             COUNT(*) FILTER (SignalStrength < -100 OR CallDropRate > 0.7) OVER (w ROWS 19 PRECEDING) AS bad
      FROM s WINDOW w AS (PARTITION BY {_PLACE_SQL} ORDER BY us, part, pos)),
e AS (SELECT *, CASE WHEN i >= 20 AND bad >= 10 THEN 1 WHEN bad < 5 THEN 0 END AS alarm FROM n),
c AS (SELECT *, LAG(alarm) OVER (PARTITION BY place ORDER BY i) AS before FROM e WHERE alarm IS NOT NULL),
t AS (SELECT *, LEAD(us) OVER (PARTITION BY place ORDER BY i) AS cleared FROM c WHERE before IS DISTINCT FROM alarm)
SELECT place AS Region, ROW_NUMBER() OVER (PARTITION BY place ORDER BY i) AS AlarmNumber,
       make_timestamp(us) AS RaisedAt, make_timestamp(cleared) AS ClearedAt
FROM t WHERE alarm = 1
"""
