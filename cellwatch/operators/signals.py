"""How signal strength spreads: mergeable summaries, and drops below a device's own level."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Size of a quantile summary. Ranks are off by about 0.2 %, also after merging.
SUMMARY_SIZE = 1600
PERCENTILES = {"P05": 0.05, "P50": 0.5, "P95": 0.95}

BASELINE_DAYS = 28
LEAST_BASELINE = 10
DEVIATIONS = 3
LEAST_DEVIATION_DB = 1.0
# Deviations are summed from this level, which keeps the digits of small differences.
MIDDLE_DBM = -90.0


def daily_summaries(silver: DataFrame) -> DataFrame:
    """One quantile summary of signal strength per region and UTC day, with its readings."""
    return silver.groupBy("Region", F.to_date("Timestamp").alias("Day")).agg(
        F.count(F.lit(1)).alias("Readings"),
        F.kll_sketch_agg_double("SignalStrength", SUMMARY_SIZE).alias("Summary"),
    )


def signal_percentiles(summaries: DataFrame, period: str) -> DataFrame:
    """Percentiles per region and ``period`` (day, month, ...), merged from daily summaries."""
    merged = summaries.groupBy(F.to_date(F.date_trunc(period, "Day")).alias("PeriodStart"), "Region").agg(
        F.sum("Readings").alias("Readings"),
        F.kll_merge_agg_double("Summary", SUMMARY_SIZE).alias("Summary"),
    )
    values = [
        F.kll_sketch_get_quantile_double("Summary", F.lit(rank)).alias(name) for name, rank in PERCENTILES.items()
    ]
    return merged.select(F.lit(period).alias("Period"), "PeriodStart", "Region", "Readings", *values)


def signal_drops(silver: DataFrame) -> DataFrame:
    """Readings far below the usual signal of their device over the 28 days before.

    A device's days are summed up first, so that the baseline moves over days instead of
    readings, and a busy device costs one row per day.
    """
    day = F.unix_date(F.to_date("Timestamp")).alias("day")
    above = F.col("SignalStrength") - F.lit(MIDDLE_DBM)
    days = silver.groupBy("DeviceID", day).agg(
        F.count(F.lit(1)).alias("n"), F.sum(above).alias("total"), F.sum(above * above).alias("squares")
    )
    before = Window.partitionBy("DeviceID").orderBy("day").rangeBetween(-BASELINE_DAYS, -1)
    sums = days.select("DeviceID", "day", *[F.sum(c).over(before).alias(c) for c in ("n", "total", "squares")])
    variance = (F.col("squares") - F.col("total") * F.col("total") / F.col("n")) / (F.col("n") - 1)
    usual = sums.where(F.col("n") >= LEAST_BASELINE).select(
        "DeviceID",
        "day",
        (F.col("total") / F.col("n") + MIDDLE_DBM).alias("UsualSignal"),
        F.greatest(F.sqrt(F.greatest(variance, F.lit(0.0))), F.lit(LEAST_DEVIATION_DB)).alias("SignalDeviation"),
        F.col("n").alias("BaselineReadings"),
    )
    readings = silver.select("DeviceID", "Timestamp", "Region", "SignalStrength", day)
    limit = F.col("UsualSignal") - DEVIATIONS * F.col("SignalDeviation")
    return readings.join(usual, ["DeviceID", "day"]).where(F.col("SignalStrength") < limit).drop("day")
