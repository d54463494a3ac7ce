"""Erasing customers from stored tables, as if they had never sent a reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.operators import star
from cellwatch.operators.quality import silver_clean
from cellwatch.plans.common import bronze, legacy_bronze, silver_sql
from cellwatch.session import job_dir
from cellwatch.sources.tables import table_scan
from cellwatch.streaming.tables import StreamTable, TableSpec

CUSTOMERS = ("Customer_1", "Customer_2")

READINGS = TableSpec("bronze_readings", "bronze", "Readings as they arrived.")
LEGACY = TableSpec("legacy_readings", "bronze", "Readings of the nine-field feed as they arrived.")
SILVER = TableSpec("silver_clean", "silver", "Complete readings with measures in range.")

# Tables made from silver, and how.
FROM_SILVER = {
    TableSpec("dim_customers", "gold", "Each customer and satisfaction rating seen."): star.dim_customers,
    TableSpec("dim_devices", "gold", "Each device and region seen."): star.dim_devices,
    TableSpec("dim_complaints", "gold", "Each complaint number, type and time seen."): star.dim_complaints,
    TableSpec("fact_metrics", "gold", "Means per customer, device and complaint number."): star.fact_metrics,
}
TABLES = [READINGS, LEGACY, SILVER, *FROM_SILVER]


def rows_of(table: StreamTable) -> DataFrame:
    return table_scan(table.spark, table.path)


def store_tables(spark: SparkSession, tables_dir: str, root: str) -> dict[TableSpec, StreamTable]:
    """Write both feeds, silver and the star schema under ``root``."""
    tables = {spec: StreamTable(spark, root, spec) for spec in TABLES}
    tables[READINGS].replace(bronze(spark, tables_dir))
    tables[LEGACY].replace(legacy_bronze(spark, tables_dir))
    tables[SILVER].replace(silver_clean(rows_of(tables[READINGS])))
    for spec, make in FROM_SILVER.items():
        tables[spec].replace(make(rows_of(tables[SILVER])))
    return tables


def erase(tables: dict[TableSpec, StreamTable], customers: list[str]) -> dict[TableSpec, int]:
    """Rewrite the stored tables without these customers; returns the rows that each table lost.

    Rows that carry a CustomerID are dropped by it; readings without one stay. Devices and
    complaints don't say who reported them, so they are made anew from the readings that
    are left. Old files go as soon as a table is rewritten, stream state included. A run that
    is cut short can be repeated.
    """
    lost = {}
    for spec, table in tables.items():
        stored = rows_of(table)
        if "CustomerID" in stored.columns:
            kept = stored.where(~F.coalesce(F.col("CustomerID").isin(list(customers)), F.lit(False)))
        else:
            kept = FROM_SILVER[spec](rows_of(tables[SILVER]))
        before = stored.count()
        table.replace(kept)
        lost[spec] = before - rows_of(table).count()
    return lost


def erase_customers(spark: SparkSession, tables_dir: str, customers: tuple[str, ...] = CUSTOMERS) -> DataFrame:
    """Erase customers from stored copies of all tables; one row per table with its rows before and after."""
    tables = store_tables(spark, tables_dir, job_dir(spark, "erase_customers"))
    lost = erase(tables, list(customers))
    left = {spec: rows_of(table).count() for spec, table in tables.items()}
    counts = [(spec.name, left[spec] + lost[spec], lost[spec], left[spec]) for spec in TABLES]
    return spark.createDataFrame(counts, "TableName string, RowsBefore long, RowsErased long, RowsAfter long")


def _counts_sql(condition: str) -> str:
    """DuckDB statement of the rows in each table, made from the readings that meet ``condition``."""
    silver = silver_sql(f"(SELECT * FROM bronze_readings WHERE {condition})")
    distinct = {
        "dim_customers": star.CUSTOMER_COLUMNS, "dim_devices": star.DEVICE_COLUMNS,
        "dim_complaints": star.COMPLAINT_COLUMNS, "fact_metrics": star.FACT_KEY,
    }
    parts = [f"SELECT '{t}' AS TableName, COUNT(*) AS n FROM {t} WHERE {condition}" for t in (READINGS.name, LEGACY.name)]
    parts.append(f"SELECT 'silver_clean', COUNT(*) FROM ({silver}) s")
    for name, columns in distinct.items():
        listed = ", ".join(f'"{c}"' for c in columns)
        parts.append(f"SELECT '{name}', COUNT(*) FROM (SELECT DISTINCT {listed} FROM ({silver}) s) d")
    return " UNION ALL ".join(parts)


_KEPT = f"(CustomerID IS NULL OR CustomerID NOT IN {CUSTOMERS})"

ERASE_CUSTOMERS_SQL = f"""
SELECT TableName, b.n AS RowsBefore, b.n - a.n AS RowsErased, a.n AS RowsAfter
FROM ({_counts_sql("TRUE")}) b JOIN ({_counts_sql(_KEPT)}) a USING (TableName)
"""
