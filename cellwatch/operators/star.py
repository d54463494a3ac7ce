"""Star schema over silver: three dimensions, one fact, and their join.

The dimensions are distinct tuples, not one row per key: a customer has one
row per satisfaction rating seen, a device one row per region spelling, a
complaint number one row per (type, time). The star join therefore fans
out, and that fan-out is part of what the dashboard receives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.functions.aggregates import mean

CUSTOMER_COLUMNS = ["CustomerID", "CustomerSatisfaction"]
DEVICE_COLUMNS = ["DeviceID", "Region"]
COMPLAINT_COLUMNS = ["ComplaintID", "ComplaintType", "Timestamp"]
FACT_KEY = ["CustomerID", "DeviceID", "ComplaintID"]


def distinct_tuples(
    df: DataFrame, columns: list[str], watermark: str | None = None, event_time: str = "Timestamp"
) -> DataFrame:
    """Distinct tuples of ``columns``; NULL equals NULL.

    ``dropDuplicates`` serves batches and streams alike: on a stream each
    tuple is emitted once, in the batch where it first appears, and every
    tuple seen stays in state. With ``watermark`` (a delay such as
    ``"10 days"``) a stream keeps a tuple only until the event-time
    watermark passes it, bounding state; a repeat arriving later than the
    delay is emitted again. Readings can be more than a day late, so the
    delay must exceed the lateness the feed allows.
    """
    if watermark is None or not df.isStreaming:
        return df.select(*columns).dropDuplicates()
    return (
        df.withWatermark(event_time, watermark)
        .select(*columns, *([] if event_time in columns else [event_time]))
        .dropDuplicatesWithinWatermark(columns)
        .select(*columns)
    )


def dim_customers(silver: DataFrame, watermark: str | None = None) -> DataFrame:
    """Each distinct (CustomerID, CustomerSatisfaction) pair."""
    return distinct_tuples(silver, CUSTOMER_COLUMNS, watermark)


def dim_devices(silver: DataFrame, watermark: str | None = None) -> DataFrame:
    """Each distinct (DeviceID, Region) pair."""
    return distinct_tuples(silver, DEVICE_COLUMNS, watermark)


def dim_complaints(silver: DataFrame, watermark: str | None = None) -> DataFrame:
    """Each distinct (ComplaintID, ComplaintType, Timestamp) triple."""
    return distinct_tuples(silver, COMPLAINT_COLUMNS, watermark)


def fact_metrics(
    silver: DataFrame,
    repartition_by: list[str] | None = None,
) -> DataFrame:
    """Per (CustomerID, DeviceID, ComplaintID): three means and a row count.

    A NULL ComplaintID is a group of its own. TotalComplaints counts rows
    with a non-NULL ComplaintType. ``repartition_by`` adds an explicit hash
    shuffle first; it is off by default because the aggregate already
    combines map-side and shuffles on its full key, which spreads a hot
    device better than hashing on a subset of the key.
    """
    df = silver.repartition(*repartition_by) if repartition_by else silver
    return df.groupBy(*FACT_KEY).agg(
        mean("SignalStrength").alias("AvgSignalStrength"),
        mean("CallDropRate").alias("AvgCallDropRate"),
        mean("DataTransferSpeed").alias("AvgDataTransferSpeed"),
        F.count("ComplaintType").alias("TotalComplaints"),
    )


def _listed(dimension: DataFrame, key: str, value: str) -> DataFrame:
    """One row per key with the list ``values`` of its dimension rows; NULL values count too."""
    return dimension.groupBy(key).agg(F.collect_list(F.struct(F.col(value).alias("value"))).alias("values"))


def star_join(
    fact: DataFrame,
    customers: DataFrame,
    devices: DataFrame,
    complaints: DataFrame,
) -> DataFrame:
    """Inner equi-join of the fact to the three dimensions.

    A customer's ratings and a device's regions are first gathered into one list per key.
    Fact rows meet the complaints, then these lists, and fan out over ratings and regions
    only after the last join, so no join has to move, sort or match the widest rows.
    No side is forced to broadcast: every dimension grows with the data, so adaptive
    execution picks broadcast or sort-merge from measured sizes, and splits the partition
    of a hot device. NULL keys never match. ComplaintID is rendered as Spark prints a double.
    """
    f = fact.alias("f")
    co = complaints.alias("co")
    d = _listed(devices, "DeviceID", "Region").alias("d")
    c = _listed(customers, "CustomerID", "CustomerSatisfaction").alias("c")
    joined = (
        f.join(co, F.col("f.ComplaintID") == F.col("co.ComplaintID"), "inner")
        .join(d, F.col("f.DeviceID") == F.col("d.DeviceID"), "inner")
        .join(c, F.col("f.CustomerID") == F.col("c.CustomerID"), "inner")
        .withColumn("region", F.explode("d.values"))
        .withColumn("rating", F.explode("c.values"))
    )
    return joined.select(
        F.col("f.CustomerID").alias("CustomerID"),
        F.col("f.DeviceID").alias("DeviceID"),
        F.col("f.AvgSignalStrength").alias("AvgSignalStrength"),
        F.col("f.AvgCallDropRate").alias("AvgCallDropRate"),
        F.col("f.AvgDataTransferSpeed").alias("AvgDataTransferSpeed"),
        F.col("f.TotalComplaints").alias("TotalComplaints"),
        F.col("rating.value").alias("CustomerSatisfaction"),
        F.col("region.value").alias("Region"),
        F.col("co.ComplaintType").alias("ComplaintType"),
        F.col("co.ComplaintID").cast("string").alias("ComplaintID"),
        F.col("co.Timestamp").alias("Timestamp"),
    )
