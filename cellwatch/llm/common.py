"""Inputs and work tables shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.session import job_dir

# ASCII white space: what separates words in every word-based operator here.
SPACE_CLASS = r"[\x20\x09-\x0D]+"

# Rows per Arrow batch. Texts run to megabytes, so batches stay short.
ARROW_ROWS = "500"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of the folder, with batches short enough for long texts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ARROW_ROWS)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Cuts the lineage: later stages, and tasks repeated after a lost executor,
    read the written table instead of computing it again.
    """
    spark = df.sparkSession
    path = job_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def counted(groups: DataFrame, name: str) -> DataFrame:
    """An aggregate that rows are joined with by its own key, written first.

    Joined in place it would share the shuffle of its key, and Spark splits an overlarge
    partition only where nothing but the join depends on it.
    """
    return materialise(groups, name)


def words(text: Column) -> Column:
    """Words of a text column: maximal runs without ASCII white space (NULL: none)."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE_CLASS), "")


# Items that one inner pass of ``scan`` handles.
SCAN_BLOCK = 256


def scan(items: Column, state: Column, step: Callable[[Column, Column], Column], kind: str) -> Column:
    """What ``step`` makes of each item, as an array, with a state handed on between them.

    ``step`` takes state and item and returns a struct of ``state`` and ``out``; ``kind`` is
    the type of ``out``. Arrays can't be appended to in place, so results are gathered in
    blocks: the time for n items grows with n rather than its square, up to many thousands.
    """
    none = F.array().cast(f"array<{kind}>")

    def add(held: Column, item: Column) -> Column:
        done = step(held["state"], item)
        return bind(
            done, lambda d: F.struct(d["state"].alias("state"), F.concat(held["out"], F.array(d["out"])).alias("out"))
        )

    def add_block(held: Column, block: Column) -> Column:
        own = F.slice(items, block * SCAN_BLOCK + 1, F.lit(SCAN_BLOCK))
        first = F.struct(held["state"].alias("state"), none.alias("out"))
        join = lambda d: F.struct(d["state"].alias("state"), F.concat(held["out"], d["out"]).alias("out"))
        return F.aggregate(own, first, add, join)

    last = F.floor((F.size(items) - 1) / SCAN_BLOCK).cast("int")
    blocks = F.when(F.size(items) > 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    return F.aggregate(blocks, F.struct(state.alias("state"), none.alias("out")), add_block, lambda d: d["out"])


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it.

    A named column would do as well until the optimiser moves a filter below it and
    puts the column's expression in place of every use, inside loops too.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))
