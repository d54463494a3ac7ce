"""How far arriving readings have moved from those that the classifier was trained on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellwatch.ml.features import PREDICTORS
from cellwatch.session import job_dir

BINS = 10
MEASURES = [name for name in PREDICTORS if name != "Region"]
# Bin of regions that the training rows don't have; those that they have begin with "=".
OTHER_REGIONS = ""


def cut_points(training: DataFrame) -> dict[str, list[float]]:
    """Per measure, the exact values that split the training rows into ten equal shares.

    Equal values are counted first. The distinct ones are then dealt out in order, so each
    task adds up its own slice, on top of the rows in the slices before.
    """
    spark = training.sparkSession
    values = training.unpivot([], MEASURES, "Feature", "value").groupBy("Feature", "value").agg(
        F.count(F.lit(1)).alias("rows")
    )
    path = job_dir(spark, "training_values")
    values.repartitionByRange("Feature", "value").withColumn("slice", F.spark_partition_id()).write.parquet(path)
    counted = spark.read.schema("Feature string, value double, rows long, slice int").parquet(path)
    feature = Window.partitionBy("Feature")
    earlier = feature.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = counted.groupBy("Feature", "slice").agg(F.sum("rows").alias("held")).select(
        "Feature", "slice",
        F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("start"), F.sum("held").over(feature).alias("all"),
    )
    so_far = F.sum("rows").over(Window.partitionBy("Feature", "slice").orderBy("value"))
    reached = counted.withColumn("so_far", so_far).join(slices, ["Feature", "slice"])
    cuts = [
        F.min(F.when((F.col("start") + F.col("so_far")) * BINS >= F.col("all") * k, F.col("value"))) for k in range(1, BINS)
    ]
    return {r.Feature: r.cuts for r in reached.groupBy("Feature").agg(F.array(*cuts).alias("cuts")).collect()}


def _bin(name: str, cuts: dict[str, list[float]]) -> Column:
    if name not in MEASURES:
        return F.concat(F.lit("="), name)
    below = [(F.lit(cut) < F.col(name)).cast("int") for cut in cuts.get(name, [])]
    return sum(below, F.lit(0)).cast("string")


def _binned(rows: DataFrame, cuts: dict[str, list[float]], keep: list[str]) -> DataFrame:
    """Rows per bin of each predictor, for each value of the ``keep`` columns."""
    bins = F.array(*[F.struct(F.lit(p).alias("Feature"), _bin(p, cuts).alias("bin")) for p in PREDICTORS])
    return rows.select(*keep, F.explode(bins).alias("b")).groupBy(*keep, "b.Feature", "b.bin").agg(
        F.count(F.lit(1)).alias("rows")
    )


def feature_drift(training: DataFrame, arriving: DataFrame) -> DataFrame:
    """Population stability of each predictor per Week of ``arriving``: 0 if spread as in ``training``.

    Measures have ten bins of equal training shares. Region has one bin per region of the
    training rows, and one for all others. Half a row is added to each bin, so that empty
    ones count too.
    """
    spark = training.sparkSession
    cuts = cut_points(training)
    every = [(name, str(i), 0) for name in MEASURES for i in range(BINS)] + [("Region", OTHER_REGIONS, 0)]
    trained = (
        _binned(training, cuts, [])
        .unionByName(spark.createDataFrame(every, "Feature string, bin string, rows long"))
        .groupBy("Feature", "bin").agg(F.sum("rows").alias("trained"))
        .withColumns({
            "bins": F.count(F.lit(1)).over(Window.partitionBy("Feature")),
            "all_trained": F.sum("trained").over(Window.partitionBy("Feature")),
        })
    )
    known = trained.select("Feature", "bin", F.lit(True).alias("known"))
    weeks = (
        _binned(arriving, cuts, ["Week"]).join(known, ["Feature", "bin"], "left")
        .groupBy("Week", "Feature", F.when(F.col("known"), F.col("bin")).otherwise(OTHER_REGIONS).alias("bin"))
        .agg(F.sum("rows").alias("rows"))
    )
    readings = weeks.groupBy("Week", "Feature").agg(F.sum("rows").alias("Readings"))
    share = lambda rows, total: (F.col(rows) + 0.5) / (F.col(total) + 0.5 * F.col("bins"))
    shares = (
        readings.join(trained, "Feature").join(weeks, ["Week", "Feature", "bin"], "left").fillna(0, ["rows"])
        .select("Week", "Feature", "Readings", share("rows", "Readings").alias("a"), share("trained", "all_trained").alias("t"))
    )
    moved = (F.col("a") - F.col("t")) * F.log(F.col("a") / F.col("t"))
    return shares.groupBy("Week", "Feature", "Readings").agg(F.sum(moved).alias("Drift"))
