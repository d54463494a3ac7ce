"""Streaming jobs over the landed feeds.

Each job runs its queries with the ``available_now`` trigger in a fresh
folder under ``spark.checkpoint.dir``, then returns the table it built, so a
run drains the feed as it stands and stops. Deployed with a processing-time
trigger, the same flows run continuously.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellwatch.operators import anomaly, star
from cellwatch.operators.decode import (
    decode_payload,
    distinct_hub_messages,
    distinct_messages,
    geo_decode,
    select_topic,
)
from cellwatch.operators.quality import VARIANT_RULES, silver_clean
from cellwatch.plans.common import PARSE_TIME_SQL, SILVER_SQL, bronze, legacy_bronze, silver_sql
from cellwatch.plans.gold import NETWORK_HEALTH_SQL
from cellwatch.plans.star import fact_metrics_sql
from cellwatch.schemas import (
    GEO_SCHEMA,
    LEGACY_READING_SCHEMA,
    READING_COLUMNS,
    READING_SCHEMA,
    READINGS_TOPIC,
)
from cellwatch.session import apply_job_conf, job_dir
from cellwatch.sinks.stream import append_sink, run_to_end
from cellwatch.sinks.topic import publish_frame, write_file_topic
from cellwatch.sources.tables import read_if_exists, table_path, table_scan, table_stream
from cellwatch.sources.topic import file_hub_stream, file_topic_stream
from cellwatch.streaming import flow as layers
from cellwatch.streaming.tables import StreamTable, TableSpec

GEO = TableSpec("geo_readings", "bronze", "Geo-tagged signal readings decoded from the hub feed.")
BRONZE_VARIANT = TableSpec(
    "bronze_readings_variant", "bronze", "Readings decoded with the nine-field schema."
)
REPLAY = TableSpec("topic_replay", "bronze", "Decoded readings replayed from the topic, per run.")


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_topic_stream(spark, table_path(tables_dir, "telemetry_messages"), landed_file=True)


def _flow(spark: SparkSession, job: str, **kw) -> layers.LayeredFlow:
    apply_job_conf(spark)
    return layers.LayeredFlow(spark, job_dir(spark, job), **kw)


def bronze_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the readings topic into bronze: one decoded row per message."""
    f = _flow(spark, "bronze_ingest")
    f.start_bronze(_messages(spark, tables_dir))
    return f.read_append(layers.BRONZE, READING_SCHEMA)


def bronze_ingest_variant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the readings topic with the nine-field schema."""
    f = _flow(spark, "bronze_ingest_variant", reading_schema=LEGACY_READING_SCHEMA)
    f.start_bronze(_messages(spark, tables_dir), BRONZE_VARIANT)
    return f.read_append(BRONZE_VARIANT, LEGACY_READING_SCHEMA)


def geo_stream(messages: DataFrame) -> DataFrame:
    """Hub messages, each once, decoded into the six geo fields."""
    return geo_decode(distinct_hub_messages(messages))


def geo_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the geo hub feed into the geo table, without cleaning."""
    f = _flow(spark, "geo_ingest")
    hub = file_hub_stream(spark, table_path(tables_dir, "geo_messages"), landed_file=True)
    f.start_append(GEO, geo_stream(hub))
    return f.read_append(GEO, GEO_SCHEMA)


def replay_topic(
    spark: SparkSession,
    messages: DataFrame,
    root: str,
    topic: str | None = READINGS_TOPIC,
) -> DataFrame:
    """Replay a topic from where the last replay under ``root`` stopped.

    ``messages`` is a stream starting at the earliest offsets. The run
    drains what exists when it starts, records its progress in the
    checkpoint under ``root`` and returns the decoded messages of this run
    only; the union of all runs equals one full replay.
    """
    run_id = uuid.uuid4().hex
    table = StreamTable(spark, root, REPLAY)
    stream = bronze_decode_with_position(distinct_messages(select_topic(messages, topic)))
    q = append_sink(stream.withColumn("run_id", F.lit(run_id)), table.path, table.checkpoint)
    run_to_end(q)
    schema = "partition int, offset bigint, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in READING_SCHEMA
    ) + ", run_id string"
    out = read_if_exists(lambda: table_scan(spark, table.path, schema))
    if out is None:
        out = spark.createDataFrame([], schema)
    return out.filter(F.col("run_id") == run_id).drop("run_id")


def bronze_decode_with_position(messages: DataFrame) -> DataFrame:
    """Decoded readings with their partition and offset."""
    return decode_payload(messages, READING_SCHEMA, "value", keep=["partition", "offset"])


def topic_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the readings topic from its earliest message to its current end."""
    apply_job_conf(spark)
    return replay_topic(spark, _messages(spark, tables_dir), job_dir(spark, "topic_replay"))


def refresh_bronze(flow: layers.LayeredFlow, messages: DataFrame) -> DataFrame:
    """Drop bronze with its checkpoint and rebuild it from the first message."""
    flow.table(layers.BRONZE).drop()
    flow.start_bronze(messages)
    return flow.read_append(layers.BRONZE, READING_SCHEMA)


def full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the topic, then drop bronze with its checkpoint and rebuild it from the start."""
    flow = _flow(spark, "full_refresh")
    flow.start_bronze(_messages(spark, tables_dir))
    return refresh_bronze(flow, _messages(spark, tables_dir))


def layered_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic -> bronze -> silver -> three dimensions and the fact; returns the fact."""
    f = _flow(spark, "layered_refresh")
    f.run_star(_messages(spark, tables_dir))
    return f.read_snapshot(layers.FACT)


# Per gold table: its period as text, its member and its value.
GOLD_CONTENT = {
    "daily_signal_trend": ("date_format(window_start, 'yyyy-MM-dd')", "CustomerID", "AvgSignalStrength"),
    "drop_rate_by_customer": ("CAST(NULL AS STRING)", "CustomerID", "AvgCallDropRate"),
    "monthly_speed": ("Month", "CustomerID", "AvgDataTransferSpeed"),
    "signal_by_region": ("CAST(NULL AS STRING)", "Region", "AvgSignalStrength"),
    "complaint_distribution": ("CAST(NULL AS STRING)", "ComplaintType", "CAST(ComplaintCount AS DOUBLE)"),
}


def topic_to_gold(spark: SparkSession, tables_dir: str, topic: str = READINGS_TOPIC) -> DataFrame:
    """Topic -> bronze -> silver with missing fields kept -> five gold tables, for nine-field readings.

    Returns the content of all gold tables, one row per table, period and member.
    """
    f = _flow(
        spark, "topic_to_gold", topic=topic, reading_schema=LEGACY_READING_SCHEMA,
        rules=VARIANT_RULES, keep_nulls=True,
    )
    f.start_bronze(_messages(spark, tables_dir), BRONZE_VARIANT)
    f.start_silver(BRONZE_VARIANT)
    f.start_gold()
    content = None
    for spec, _ in layers.GOLD_TABLES:
        period, member, value = GOLD_CONTENT[spec.name]
        rows = f.read_snapshot(spec).selectExpr(
            f"'{spec.name}' AS gold_table", f"{period} AS period", f"{member} AS member", f"{value} AS value"
        )
        content = rows if content is None else content.unionByName(rows)
    return content


def silver_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver of bronze_readings, read as a stream."""
    apply_job_conf(spark)
    bronze = table_stream(spark, table_path(tables_dir, "bronze_readings"), READING_SCHEMA, landed_file=True)
    return silver_clean(bronze)


def keep_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append cleaned readings to the silver table, failures of each rule observed per batch."""
    f = _flow(spark, "silver")
    bronze = table_stream(spark, table_path(tables_dir, "bronze_readings"), READING_SCHEMA, landed_file=True)
    f.start_append(layers.SILVER, f.clean(bronze))
    return f.read_append(layers.SILVER, None)


def start_silver_variant(f: layers.LayeredFlow, tables_dir: str) -> StreamingQuery:
    """Append legacy readings that pass the flow's rules to silver, failures of each rule observed."""
    legacy = table_stream(
        f.spark, table_path(tables_dir, "legacy_readings"), LEGACY_READING_SCHEMA, landed_file=True
    )
    return f.start_append(layers.SILVER, f.clean(legacy))


def variant_flow(spark: SparkSession) -> layers.LayeredFlow:
    """A flow with the variant rules, whose silver keeps rows with missing fields."""
    return _flow(spark, "silver_variant", rules=VARIANT_RULES, keep_nulls=True)


def keep_silver_variant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append legacy readings that pass the variant rules to a silver table; NULLs stay.

    Each micro-batch reports how many rows failed each rule; ``flow.rule_failures`` reads it.
    """
    f = variant_flow(spark)
    start_silver_variant(f, tables_dir)
    return f.read_append(layers.SILVER, None)


def _keep_dimension(spark: SparkSession, tables_dir: str, spec: TableSpec, dimension) -> DataFrame:
    f = _flow(spark, spec.name)
    f.start_append(spec, dimension(silver_stream(spark, tables_dir)))
    return f.read_append(spec, None)


def keep_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append new (customer, satisfaction) pairs to the customer dimension."""
    return _keep_dimension(spark, tables_dir, layers.DIM_CUSTOMERS, star.dim_customers)


def keep_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append new (device, region) pairs to the device dimension."""
    return _keep_dimension(spark, tables_dir, layers.DIM_DEVICES, star.dim_devices)


def keep_complaints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append new (complaint, type, time) triples to the complaint dimension."""
    return _keep_dimension(spark, tables_dir, layers.DIM_COMPLAINTS, star.dim_complaints)


def keep_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the fact table on every trigger with the means over all silver readings."""
    f = _flow(spark, "fact_metrics")
    f.start_fact(silver_stream(spark, tables_dir))
    return f.read_snapshot(layers.FACT)


def _keep_gold(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Replace one gold table on every trigger and read it back."""
    tables = {spec.name: (spec, gold) for spec, gold in [*layers.GOLD_TABLES, layers.SATISFACTION_VS_DROP]}
    spec, aggregate = tables[name]
    f = _flow(spark, name)
    f.start_snapshot(spec, aggregate(silver_stream(spark, tables_dir)))
    return f.read_snapshot(spec)


def keep_signal_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold table of the mean signal per customer and day, in order of days."""
    return _keep_gold(spark, tables_dir, "daily_signal_trend").orderBy("window_start", "CustomerID")


def keep_drop_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold table of the mean call drop rate per customer."""
    return _keep_gold(spark, tables_dir, "drop_rate_by_customer")


def keep_monthly_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold table of the mean speed per customer and month."""
    return _keep_gold(spark, tables_dir, "monthly_speed")


def keep_region_signal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold table of the mean signal per region."""
    return _keep_gold(spark, tables_dir, "signal_by_region")


def keep_complaint_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold table of the readings per complaint type."""
    return _keep_gold(spark, tables_dir, "complaint_distribution")


def keep_satisfaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold table of mean drop rate beside mean satisfaction per customer."""
    return _keep_gold(spark, tables_dir, "satisfaction_vs_drop")


def anomaly_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append anomalous silver readings to the anomalies table, with checkpoint."""
    f = _flow(spark, "anomaly_stream")
    f.start_anomalies(silver_stream(spark, tables_dir))
    return f.read_append(layers.ANOMALIES, None)


def network_health_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the per-region daily health table current from the silver stream."""
    f = _flow(spark, "network_health_stream")
    f.start_network_health(silver_stream(spark, tables_dir))
    return f.read_snapshot(layers.NETWORK_HEALTH)


def gold_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the five gold tables and the optional sixth current from silver.

    Returns one row per gold table: name, tier, description and rows.
    """
    f = _flow(spark, "gold_refresh")
    silver = layers.SILVER
    f.start_append(silver, silver_stream(spark, tables_dir))
    f.start_gold(with_satisfaction=True)
    rows = []
    for spec, _ in layers.GOLD_TABLES + [layers.SATISFACTION_VS_DROP]:
        meta = f.table(spec).metadata()
        rows.append((spec.name, meta["tier"], meta["comment"], f.read_snapshot(spec).count()))
    return spark.createDataFrame(rows, "table string, tier string, comment string, rows bigint")


def stream_fact(
    spark: SparkSession,
    silver_path: str,
    root: str,
    max_files_per_trigger: int | None = 1,
) -> DataFrame:
    """Bring the fact table under ``root`` up to date with a silver folder.

    Each call drains the files landed since the last call, one file per
    micro-batch, and restores offsets and aggregation state from the
    checkpoint. Returns the current fact table.
    """
    apply_job_conf(spark)
    f = layers.LayeredFlow(
        spark, root, max_files_per_trigger=max_files_per_trigger
    )
    f.start_fact(f.silver_table_stream(silver_path))
    return f.read_snapshot(layers.FACT)


def merge_readings(spark: SparkSession, current: DataFrame, legacy: DataFrame, path: str) -> DataFrame:
    """Land legacy and current readings in one table and read it back.

    The nine-field rows are written first; the ten-field rows are appended
    to the same folder without rewriting them. The read merges the file
    schemas, so legacy rows read ComplaintID as NULL.
    """
    legacy.write.mode("append").parquet(path)
    current.write.mode("append").parquet(path)
    return spark.read.option("mergeSchema", "true").parquet(path).select(*READING_COLUMNS)


def schema_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-field and nine-field bronze readings read as one table."""
    path = f"{job_dir(spark, 'schema_merge')}/bronze"
    return merge_readings(spark, bronze(spark, tables_dir), legacy_bronze(spark, tables_dir), path)


def topic_publish(
    spark: SparkSession, tables_dir: str, topic: str = "telemetry.readings.out"
) -> DataFrame:
    """Publish every bronze reading to ``topic`` as a JSON message without a key.

    Without a broker the messages go to a file-backed topic; with one, use
    ``sinks.topic.publish`` with the broker and topic.
    """
    path = f"{job_dir(spark, 'topic_publish')}/{topic}"
    write_file_topic(publish_frame(bronze(spark, tables_dir)), path)
    return table_scan(spark, path).select("key", F.col("value").cast("string").alias("value"))


ANOMALY_STREAM_SQL = f"""
SELECT *, SignalStrength < -100 AS WeakSignal, CallDropRate > 0.7 AS HighDropRate
FROM ({SILVER_SQL}) s WHERE SignalStrength < -100 OR CallDropRate > 0.7
"""

NETWORK_HEALTH_STREAM_SQL = NETWORK_HEALTH_SQL

SCHEMA_MERGE_SQL = """
SELECT DeviceID, CustomerID, "Timestamp", Region, SignalStrength, CallDropRate,
       DataTransferSpeed, ComplaintType, CustomerSatisfaction, ComplaintID
FROM bronze_readings
UNION ALL
SELECT DeviceID, CustomerID, "Timestamp", Region, SignalStrength, CallDropRate,
       DataTransferSpeed, ComplaintType, CustomerSatisfaction, CAST(NULL AS DOUBLE)
FROM legacy_readings
"""


def _field_sql(json: str, name: str, kind: str) -> str:
    """DuckDB extraction of one declared field with the decoding rules of the jobs."""
    path = f"'$.\"{name}\"'"
    t = f"json_type({json}, {path})"
    if kind == "double":
        return (
            f"CASE WHEN {t} IN ('DOUBLE', 'UBIGINT', 'BIGINT') "
            f"THEN CAST(json_extract({json}, {path}) AS DOUBLE) END"
        )
    return (
        f"CASE WHEN {t} = 'VARCHAR' THEN json_extract_string({json}, {path}) "
        f"WHEN {t} IS NULL OR {t} = 'NULL' THEN NULL "
        f"ELSE CAST(json_extract({json}, {path}) AS VARCHAR) END"
    )


def decoded_sql(source: str, payload: str, fields, keep: str = "", where: str = "") -> str:
    cols = ", ".join(
        f"{_field_sql('j', f.name, 'double' if f.dataType.typeName() == 'double' else 'string')} AS \"{f.name}\""
        for f in fields
    )
    lead = f"{keep}, " if keep else ""
    return f"""
SELECT {lead}{cols} FROM (
  SELECT *, CASE WHEN {payload} IS NOT NULL AND json_valid(decode({payload}))
                 AND json_type(decode({payload})) = 'OBJECT' THEN decode({payload}) END AS j
  FROM (SELECT DISTINCT * FROM {source} {where}) d
) m
"""


BRONZE_INGEST_SQL = decoded_sql(
    "telemetry_messages", "value", READING_SCHEMA, where="WHERE topic = 'telemetry.readings'"
)
BRONZE_INGEST_VARIANT_SQL = decoded_sql(
    "telemetry_messages", "value", LEGACY_READING_SCHEMA, where="WHERE topic = 'telemetry.readings'"
)
FULL_REFRESH_SQL = BRONZE_INGEST_SQL
TOPIC_REPLAY_SQL = decoded_sql(
    "telemetry_messages", "value", READING_SCHEMA, keep='"partition", "offset"',
    where="WHERE topic = 'telemetry.readings'",
)
GEO_INGEST_SQL = decoded_sql("geo_messages", "body", GEO_SCHEMA)

TOPIC_TO_GOLD_SQL = f"""
WITH s AS (
  SELECT * EXCLUDE "Timestamp", {PARSE_TIME_SQL} AS ts FROM ({BRONZE_INGEST_VARIANT_SQL}) b
  WHERE SignalStrength BETWEEN 0 AND 100 AND CallDropRate BETWEEN 0 AND 10 AND DataTransferSpeed BETWEEN 5 AND 100
)
SELECT 'daily_signal_trend' AS gold_table, strftime(ts, '%Y-%m-%d') AS period, CustomerID AS member,
       AVG(SignalStrength) AS "value" FROM s WHERE ts IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'drop_rate_by_customer', NULL, CustomerID, AVG(CallDropRate) FROM s GROUP BY ALL
UNION ALL SELECT 'monthly_speed', strftime(ts, '%Y-%m'), CustomerID, AVG(DataTransferSpeed) FROM s GROUP BY ALL
UNION ALL SELECT 'signal_by_region', NULL, Region, AVG(SignalStrength) FROM s GROUP BY ALL
UNION ALL SELECT 'complaint_distribution', NULL, ComplaintType, CAST(COUNT(*) AS DOUBLE) FROM s GROUP BY ALL
"""

LAYERED_REFRESH_SQL = fact_metrics_sql(silver_sql(f"({BRONZE_INGEST_SQL})"))


def geo_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city of the ingested geo table: readings, located readings, mean signal, weak share."""
    return anomaly.geo_coverage(geo_ingest(spark, tables_dir))


GEO_COVERAGE_SQL = f"""
SELECT City, COUNT(*) AS Readings,
       CAST(SUM(CASE WHEN Latitude BETWEEN -90 AND 90 AND Longitude BETWEEN -180 AND 180
                      AND NOT (Latitude = 0 AND Longitude = 0) THEN 1 ELSE 0 END) AS BIGINT) AS Located,
       CAST(SUM(CAST(sig AS DECIMAL(18,2))) AS DOUBLE) / COUNT(sig) AS AvgSignalStrength,
       CAST(SUM(CASE WHEN sig < -100 THEN 1 ELSE 0 END) AS DOUBLE) / COUNT(sig) AS WeakShare
FROM (SELECT *, CASE WHEN isnan(SignalStrength) THEN NULL ELSE SignalStrength END AS sig
      FROM ({GEO_INGEST_SQL}) g) x
GROUP BY City
"""
