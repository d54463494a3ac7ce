"""Anomaly flags and per-region network health.

A reading is anomalous when its signal is weak or its drop rate is high;
both thresholds are parameters. Flags are stateless, so they work the same
on a stream; network health aggregates them per region and time window to
show possible outages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwatch.functions.aggregates import mean, share
from cellwatch.operators.gold import DAY, flatten_window

# Default thresholds: signal below -100 dBm is weak, a drop rate above 0.7 is high.
WEAK_SIGNAL_DBM = -100.0
HIGH_DROP_RATE = 0.7


def anomaly_flags(
    silver: DataFrame,
    signal_threshold: float = WEAK_SIGNAL_DBM,
    drop_threshold: float = HIGH_DROP_RATE,
) -> DataFrame:
    """Add WeakSignal, HighDropRate and IsAnomaly to every row.

    Run it on silver: a NaN measure would compare as greater than any
    threshold, and silver has none.
    """
    weak = F.col("SignalStrength") < F.lit(signal_threshold)
    high = F.col("CallDropRate") > F.lit(drop_threshold)
    return silver.withColumns({"WeakSignal": weak, "HighDropRate": high}).withColumn(
        "IsAnomaly", F.col("WeakSignal") | F.col("HighDropRate")
    )


def anomalies(
    silver: DataFrame,
    signal_threshold: float = WEAK_SIGNAL_DBM,
    drop_threshold: float = HIGH_DROP_RATE,
) -> DataFrame:
    """The anomalous rows, with every silver column and the two cause flags."""
    flagged = anomaly_flags(silver, signal_threshold, drop_threshold)
    return flagged.filter(F.col("IsAnomaly")).drop("IsAnomaly")


def network_health(
    silver: DataFrame,
    window: str = DAY,
    signal_threshold: float = WEAK_SIGNAL_DBM,
    drop_threshold: float = HIGH_DROP_RATE,
) -> DataFrame:
    """Per region and window: mean signal, mean drop rate, anomaly share."""
    flagged = anomaly_flags(silver, signal_threshold, drop_threshold)
    agg = flagged.groupBy(F.window("Timestamp", window).alias("window"), "Region").agg(
        mean("SignalStrength").alias("AvgSignalStrength"),
        mean("CallDropRate").alias("AvgCallDropRate"),
        share("IsAnomaly").alias("AnomalyShare"),
    )
    return flatten_window(agg)


def device_health(
    silver: DataFrame,
    signal_threshold: float = WEAK_SIGNAL_DBM,
    drop_threshold: float = HIGH_DROP_RATE,
) -> DataFrame:
    """Per device: readings, mean signal, mean drop rate and anomaly share.

    Ranks devices for field checks; a device that roams many regions is
    judged on all its readings.
    """
    flagged = anomaly_flags(silver, signal_threshold, drop_threshold)
    return flagged.groupBy("DeviceID").agg(
        F.count(F.lit(1)).alias("Readings"),
        mean("SignalStrength").alias("AvgSignalStrength"),
        mean("CallDropRate").alias("AvgCallDropRate"),
        share("IsAnomaly").alias("AnomalyShare"),
    )


def outage_windows(
    silver: DataFrame,
    min_share: float = 0.5,
    signal_threshold: float = WEAK_SIGNAL_DBM,
    drop_threshold: float = HIGH_DROP_RATE,
) -> DataFrame:
    """Runs of consecutive UTC days whose anomaly share reaches ``min_share``, per region.

    Days are aggregated first (partially, before the shuffle), so the
    run detection works on one row per region and day: a day's offset
    from the epoch minus its rank among the region's flagged days is
    constant along a run. first_day and last_day are the runs' first and
    last days as UTC midnight timestamps.
    """
    flagged = anomaly_flags(silver, signal_threshold, drop_threshold)
    days = flagged.groupBy(F.to_date("Timestamp").alias("day"), "Region").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum(F.col("IsAnomaly").cast("long")).alias("anomalous"),
    )
    hot = days.filter(F.col("anomalous") / F.col("readings") >= F.lit(min_share))
    order = Window.partitionBy("Region").orderBy("day")
    runs = hot.withColumn(
        "run", F.datediff("day", F.lit("1970-01-01")) - F.row_number().over(order)
    )
    return runs.groupBy("Region", "run").agg(
        F.min("day").cast("timestamp").alias("first_day"),
        F.max("day").cast("timestamp").alias("last_day"),
        F.count(F.lit(1)).alias("days"),
        F.sum("readings").alias("readings"),
        (F.sum("anomalous") / F.sum("readings")).alias("AnomalyShare"),
    ).drop("run")


def geo_coverage(
    geo: DataFrame, signal_threshold: float = WEAK_SIGNAL_DBM
) -> DataFrame:
    """Per city of the geo table: readings, readings with usable coordinates,
    mean signal and share of weak-signal readings.

    Coordinates are usable when both are present, within [-90, 90] and
    [-180, 180], and not both zero. A NULL city is a group of its own.
    """
    lat, lon = F.col("Latitude"), F.col("Longitude")
    usable = (
        lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0) & ~((lat == 0.0) & (lon == 0.0))
    )
    signal = F.nanvl(F.col("SignalStrength"), F.lit(None).cast("double"))
    return geo.withColumn("_sig", signal).groupBy("City").agg(
        F.count(F.lit(1)).alias("Readings"),
        F.sum(F.coalesce(usable, F.lit(False)).cast("long")).alias("Located"),
        mean("_sig").alias("AvgSignalStrength"),
        (F.sum((F.col("_sig") < F.lit(signal_threshold)).cast("long")) / F.count("_sig")).alias("WeakShare"),
    )
