"""Gold aggregates over silver and quick-look helpers.

Each aggregate works on a batch or on a stream (complete mode). Means are
computed with the ``mean`` helper, which combines partially before the
shuffle, so a hot customer or region costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.functions.aggregates import mean
from cellwatch.functions.time import month_key

DAY = "1 day"

# Ascending order of the silver quick look; NULL ComplaintID first.
PREVIEW_ORDER = [
    "Timestamp",
    "DeviceID",
    "CustomerID",
    "ComplaintID",
    "SignalStrength",
    "CallDropRate",
    "DataTransferSpeed",
    "Region",
    "ComplaintType",
    "CustomerSatisfaction",
]


def flatten_window(df: DataFrame, column: str = "window") -> DataFrame:
    """Replace a window struct by ``window_start`` and ``window_end``."""
    rest = [c for c in df.columns if c != column]
    return df.select(
        F.col(f"{column}.start").alias("window_start"),
        F.col(f"{column}.end").alias("window_end"),
        *rest,
    )


def daily_signal_trend(
    silver: DataFrame, window: str = DAY
) -> DataFrame:
    """Mean signal per customer per UTC day, ordered by day on a batch.

    A stream cannot be sorted before a complete-mode sink; read the
    snapshot and sort it there. Complete mode keeps every window in state,
    so a reading of any age still updates its day.
    """
    agg = silver.groupBy(F.window("Timestamp", window).alias("window"), "CustomerID").agg(
        mean("SignalStrength").alias("AvgSignalStrength")
    )
    out = flatten_window(agg)
    return out if silver.isStreaming else out.orderBy("window_start")


def drop_rate_by_customer(silver: DataFrame) -> DataFrame:
    """Mean call drop rate per customer."""
    return silver.groupBy("CustomerID").agg(
        mean("CallDropRate").alias("AvgCallDropRate")
    )


def monthly_speed(silver: DataFrame) -> DataFrame:
    """Mean transfer speed per calendar month (``yyyy-MM``) and customer."""
    return (
        silver.withColumn("Month", month_key("Timestamp"))
        .groupBy("Month", "CustomerID")
        .agg(mean("DataTransferSpeed").alias("AvgDataTransferSpeed"))
    )


def signal_by_region(silver: DataFrame) -> DataFrame:
    """Mean signal per region as stored; coordinates are not used."""
    return silver.groupBy("Region").agg(
        mean("SignalStrength").alias("AvgSignalStrength")
    )


def complaint_distribution(silver: DataFrame) -> DataFrame:
    """Rows per complaint type; a NULL type is a group of its own."""
    return silver.groupBy("ComplaintType").agg(F.count(F.lit(1)).alias("ComplaintCount"))


def satisfaction_vs_drop(silver: DataFrame) -> DataFrame:
    """Per customer, mean drop rate beside mean satisfaction (no correlation)."""
    return silver.groupBy("CustomerID").agg(
        mean("CallDropRate").alias("AvgCallDropRate"),
        mean("CustomerSatisfaction").alias("AvgCustomerSatisfaction"),
    )


def table_shape(df: DataFrame) -> DataFrame:
    """One row: the number of rows and of columns."""
    return df.agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "columns", F.lit(len(df.columns)).cast("int")
    )


def preview(silver: DataFrame, n: int = 20, order: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a fixed ascending order.

    Runs as a per-task top-n followed by a merge of those candidates, so
    it never sorts or gathers the whole table.
    """
    keys = [F.col(c).asc_nulls_first() for c in (order or PREVIEW_ORDER)]
    return silver.orderBy(*keys).limit(n)
