"""Inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellwatch.operators.quality import silver_clean
from cellwatch.schemas import LEGACY_READING_SCHEMA, READING_SCHEMA
from cellwatch.session import apply_job_conf, job_dir
from cellwatch.sources.tables import table_path, table_scan


def bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed bronze readings."""
    apply_job_conf(spark)
    return table_scan(spark, table_path(tables_dir, "bronze_readings"), READING_SCHEMA)


def legacy_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine-field legacy readings."""
    apply_job_conf(spark)
    return table_scan(spark, table_path(tables_dir, "legacy_readings"), LEGACY_READING_SCHEMA)


def silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver: bronze readings cleaned by the main rules."""
    return silver_clean(bronze(spark, tables_dir))


def stored_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver written once to the shared folder, for jobs that read it several times."""
    rows = silver(spark, tables_dir)
    path = f"{job_dir(spark, 'silver')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


# DuckDB SQL shared by the statements below: strict event-time parsing and
# the silver rows of bronze_readings.
PARSE_TIME_SQL = (
    "CASE WHEN regexp_full_match(\"Timestamp\", "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN try_strptime(\"Timestamp\", '%Y-%m-%d %H:%M:%S') END"
)


def silver_sql(source: str) -> str:
    """DuckDB statement of silver over ``source`` (a table name or a parenthesised query)."""
    return f"""
SELECT DeviceID, CustomerID, ts AS "Timestamp", Region, SignalStrength, CallDropRate,
       DataTransferSpeed, ComplaintType, CustomerSatisfaction, ComplaintID
FROM (SELECT *, {PARSE_TIME_SQL} AS ts FROM {source}) b
WHERE CustomerID IS NOT NULL AND DeviceID IS NOT NULL
  AND Region IS NOT NULL AND ComplaintType IS NOT NULL AND ts IS NOT NULL
  AND CustomerSatisfaction IS NOT NULL AND NOT isnan(CustomerSatisfaction)
  AND SignalStrength BETWEEN -120 AND -60 AND NOT isnan(SignalStrength)
  AND CallDropRate BETWEEN 0 AND 10 AND NOT isnan(CallDropRate)
  AND DataTransferSpeed BETWEEN 20 AND 100 AND NOT isnan(DataTransferSpeed)
"""


SILVER_SQL = silver_sql("bronze_readings")


def mean_sql(column: str) -> str:
    """DuckDB form of the arithmetic mean."""
    return f"AVG({column})"
