"""Cleaning jobs: quality rules, NULL filters, bronze to silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession

from cellwatch.operators import quality
from cellwatch.plans.common import PARSE_TIME_SQL, SILVER_SQL, bronze, legacy_bronze, silver


def expect_or_drop(
    spark: SparkSession, tables_dir: str, failures: Observation | str = "rule_failures"
) -> DataFrame:
    """Raw bronze rows that pass the three range rules.

    Per-rule failure counts ride along as observed metrics. Pass an Observation as
    ``failures`` to read them with ``failures.get`` after an action on the result
    (``quality.rule_failure_counts`` gives them as a table).
    """
    raw = quality.observe_rule_failures(bronze(spark, tables_dir), failures)
    return quality.expect_or_drop(raw)


def rule_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failing-row count per named rule over raw bronze."""
    return quality.rule_failure_counts(bronze(spark, tables_dir))


def drop_null_subset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze with parsed time, minus rows missing a key or a required field."""
    return quality.drop_null_subset(quality.with_parsed_time(bronze(spark, tables_dir)))


def silver_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows of bronze_readings."""
    return silver(spark, tables_dir)


def drop_null_any(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows with no NULL or NaN anywhere: the training source."""
    return quality.drop_null_any(silver(spark, tables_dir))


def silver_clean_variant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy readings cleaned by the variant rules (no NULL checks)."""
    return quality.silver_clean_variant(legacy_bronze(spark, tables_dir))


READING_COLUMNS_SQL = (
    "DeviceID, CustomerID, \"Timestamp\", Region, SignalStrength, CallDropRate, "
    "DataTransferSpeed, ComplaintType, CustomerSatisfaction, ComplaintID"
)

EXPECT_OR_DROP_SQL = f"""
SELECT {READING_COLUMNS_SQL} FROM bronze_readings
WHERE SignalStrength BETWEEN -120 AND -60 AND NOT isnan(SignalStrength)
  AND CallDropRate BETWEEN 0 AND 10 AND NOT isnan(CallDropRate)
  AND DataTransferSpeed BETWEEN 20 AND 100 AND NOT isnan(DataTransferSpeed)
"""

DROP_NULL_SUBSET_SQL = f"""
SELECT DeviceID, CustomerID, ts AS "Timestamp", Region, SignalStrength, CallDropRate,
       DataTransferSpeed, ComplaintType, CustomerSatisfaction, ComplaintID
FROM (SELECT *, {PARSE_TIME_SQL} AS ts FROM bronze_readings) b
WHERE CustomerID IS NOT NULL AND DeviceID IS NOT NULL
  AND Region IS NOT NULL AND ComplaintType IS NOT NULL AND ts IS NOT NULL
  AND SignalStrength IS NOT NULL AND NOT isnan(SignalStrength)
  AND CallDropRate IS NOT NULL AND NOT isnan(CallDropRate)
  AND DataTransferSpeed IS NOT NULL AND NOT isnan(DataTransferSpeed)
  AND CustomerSatisfaction IS NOT NULL AND NOT isnan(CustomerSatisfaction)
"""

SILVER_CLEAN_SQL = SILVER_SQL

DROP_NULL_ANY_SQL = f"""
SELECT * FROM ({SILVER_SQL}) s
WHERE ComplaintID IS NOT NULL AND NOT isnan(ComplaintID)
"""

SILVER_CLEAN_VARIANT_SQL = f"""
SELECT DeviceID, CustomerID, ts AS "Timestamp", Region, SignalStrength, CallDropRate,
       DataTransferSpeed, ComplaintType, CustomerSatisfaction
FROM (SELECT *, {PARSE_TIME_SQL} AS ts FROM legacy_readings) b
WHERE SignalStrength BETWEEN 0 AND 100 AND NOT isnan(SignalStrength)
  AND CallDropRate BETWEEN 0 AND 10 AND NOT isnan(CallDropRate)
  AND DataTransferSpeed BETWEEN 5 AND 100 AND NOT isnan(DataTransferSpeed)
"""

RULE_FAILURES_SQL = """
SELECT * FROM (
  SELECT 'valid_signal_strength' AS rule,
         CAST(SUM(CASE WHEN SignalStrength BETWEEN -120 AND -60 AND NOT isnan(SignalStrength) THEN 0 ELSE 1 END) AS BIGINT)
           AS failed_rows FROM bronze_readings
  UNION ALL
  SELECT 'valid_call_drop_rate',
         CAST(SUM(CASE WHEN CallDropRate BETWEEN 0 AND 10 AND NOT isnan(CallDropRate) THEN 0 ELSE 1 END) AS BIGINT)
    FROM bronze_readings
  UNION ALL
  SELECT 'valid_data_transfer_speed',
         CAST(SUM(CASE WHEN DataTransferSpeed BETWEEN 20 AND 100 AND NOT isnan(DataTransferSpeed) THEN 0 ELSE 1 END) AS BIGINT)
    FROM bronze_readings
) r
"""
