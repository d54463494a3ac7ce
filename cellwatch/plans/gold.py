"""Gold jobs over silver: trends, per-customer and per-region means, health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellwatch.operators import anomaly, gold, quality
from cellwatch.plans.common import SILVER_SQL, mean_sql, silver


def daily_signal_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean signal per customer per UTC day, ordered by day."""
    return gold.daily_signal_trend(silver(spark, tables_dir))


def drop_rate_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean call drop rate per customer."""
    return gold.drop_rate_by_customer(silver(spark, tables_dir))


def monthly_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean transfer speed per customer per month."""
    return gold.monthly_speed(silver(spark, tables_dir))


def signal_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean signal per region as stored."""
    return gold.signal_by_region(silver(spark, tables_dir))


def complaint_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows per complaint type."""
    return gold.complaint_distribution(silver(spark, tables_dir))


def satisfaction_vs_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: mean drop rate and mean satisfaction."""
    return gold.satisfaction_vs_drop(silver(spark, tables_dir))


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and columns of the fully non-NULL silver set."""
    return gold.table_shape(quality.drop_null_any(silver(spark, tables_dir)))


def preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First 20 silver rows in the fixed order."""
    return gold.preview(silver(spark, tables_dir), 20)


def anomaly_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every silver row with its three anomaly flags."""
    return anomaly.anomaly_flags(silver(spark, tables_dir))


def network_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region and UTC day: mean signal, mean drop rate, anomaly share."""
    return anomaly.network_health(silver(spark, tables_dir))


def device_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device: readings, mean signal, mean drop rate and anomaly share."""
    return anomaly.device_health(silver(spark, tables_dir))


def outage_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region, runs of consecutive days with at least half the readings anomalous."""
    return anomaly.outage_windows(silver(spark, tables_dir), 0.5)


DAILY_SIGNAL_TREND_SQL = f"""
SELECT date_trunc('day', "Timestamp") AS window_start,
       date_trunc('day', "Timestamp") + INTERVAL 1 DAY AS window_end,
       CustomerID, {mean_sql("SignalStrength")} AS AvgSignalStrength
FROM ({SILVER_SQL}) s GROUP BY 1, 2, 3 ORDER BY window_start
"""

DROP_RATE_BY_CUSTOMER_SQL = f"""
SELECT CustomerID, {mean_sql("CallDropRate")} AS AvgCallDropRate
FROM ({SILVER_SQL}) s GROUP BY CustomerID
"""

MONTHLY_SPEED_SQL = f"""
SELECT strftime("Timestamp", '%Y-%m') AS Month, CustomerID,
       {mean_sql("DataTransferSpeed")} AS AvgDataTransferSpeed
FROM ({SILVER_SQL}) s GROUP BY 1, 2
"""

SIGNAL_BY_REGION_SQL = f"""
SELECT Region, {mean_sql("SignalStrength")} AS AvgSignalStrength
FROM ({SILVER_SQL}) s GROUP BY Region
"""

COMPLAINT_DISTRIBUTION_SQL = f"""
SELECT ComplaintType, COUNT(*) AS ComplaintCount FROM ({SILVER_SQL}) s GROUP BY ComplaintType
"""

SATISFACTION_VS_DROP_SQL = f"""
SELECT CustomerID, {mean_sql("CallDropRate")} AS AvgCallDropRate,
       {mean_sql("CustomerSatisfaction")} AS AvgCustomerSatisfaction
FROM ({SILVER_SQL}) s GROUP BY CustomerID
"""

TABLE_SHAPE_SQL = f"""
SELECT COUNT(*) AS "rows", CAST(10 AS INTEGER) AS "columns"
FROM ({SILVER_SQL}) s WHERE ComplaintID IS NOT NULL AND NOT isnan(ComplaintID)
"""

PREVIEW_SQL = f"""
SELECT * FROM ({SILVER_SQL}) s
ORDER BY "Timestamp" NULLS FIRST, DeviceID NULLS FIRST, CustomerID NULLS FIRST,
         ComplaintID NULLS FIRST, SignalStrength NULLS FIRST, CallDropRate NULLS FIRST,
         DataTransferSpeed NULLS FIRST, Region NULLS FIRST, ComplaintType NULLS FIRST,
         CustomerSatisfaction NULLS FIRST
LIMIT 20
"""

ANOMALY_FLAGS_SQL = f"""
SELECT *, SignalStrength < -100 AS WeakSignal, CallDropRate > 0.7 AS HighDropRate,
       (SignalStrength < -100 OR CallDropRate > 0.7) AS IsAnomaly
FROM ({SILVER_SQL}) s
"""

NETWORK_HEALTH_SQL = f"""
SELECT date_trunc('day', "Timestamp") AS window_start,
       date_trunc('day', "Timestamp") + INTERVAL 1 DAY AS window_end, Region,
       {mean_sql("SignalStrength")} AS AvgSignalStrength,
       {mean_sql("CallDropRate")} AS AvgCallDropRate,
       CAST(SUM(CASE WHEN SignalStrength < -100 OR CallDropRate > 0.7 THEN 1 ELSE 0 END) AS DOUBLE)
         / COUNT(*) AS AnomalyShare
FROM ({SILVER_SQL}) s GROUP BY 1, 2, 3
"""

DEVICE_HEALTH_SQL = f"""
SELECT DeviceID, COUNT(*) AS Readings,
       {mean_sql("SignalStrength")} AS AvgSignalStrength,
       {mean_sql("CallDropRate")} AS AvgCallDropRate,
       CAST(SUM(CASE WHEN SignalStrength < -100 OR CallDropRate > 0.7 THEN 1 ELSE 0 END) AS DOUBLE)
         / COUNT(*) AS AnomalyShare
FROM ({SILVER_SQL}) s GROUP BY DeviceID
"""

OUTAGE_WINDOWS_SQL = f"""
WITH d AS (
  SELECT CAST("Timestamp" AS DATE) AS day, Region, COUNT(*) AS readings,
         SUM(CASE WHEN SignalStrength < -100 OR CallDropRate > 0.7 THEN 1 ELSE 0 END) AS anomalous
  FROM ({SILVER_SQL}) s GROUP BY 1, 2
), h AS (
  SELECT *, (day - DATE '1970-01-01') - ROW_NUMBER() OVER (PARTITION BY Region ORDER BY day) AS run
  FROM d WHERE CAST(anomalous AS DOUBLE) / readings >= 0.5
)
SELECT Region, CAST(MIN(day) AS TIMESTAMP) AS first_day, CAST(MAX(day) AS TIMESTAMP) AS last_day,
       COUNT(*) AS days,
       CAST(SUM(readings) AS BIGINT) AS readings,
       CAST(SUM(anomalous) AS DOUBLE) / SUM(readings) AS AnomalyShare
FROM h GROUP BY Region, run
"""
