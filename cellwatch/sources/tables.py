"""Reading tables as batches, as streams, or through SQL."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_path(path: str) -> str:
    """A path a file stream source accepts.

    File stream sources need a folder or a glob. A table landed as one file
    is addressed through a glob that matches exactly that file (its last
    character as a one-letter class); folders and globs pass unchanged.
    """
    if any(ch in path for ch in "*?[{"):
        return path
    p = path.rstrip("/")
    return f"{p[:-1]}[{p[-1]}]"


def table_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A snapshot of a Parquet table (file or folder)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def table_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
    merge_schema: bool = False,
    landed_file: bool = False,
) -> DataFrame:
    """Read a Parquet table incrementally: each new file is read once.

    The schema is declared (a stream never infers one), so files written
    with fewer columns read the missing ones as NULL. A folder written by a
    streaming sink is read through the sink's commit log, so files of a
    failed batch are never seen; pass such folders as they are. Set
    ``landed_file`` for a table landed as one file.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    return reader.parquet(stream_path(path) if landed_file else path)


def sql_scan(spark: SparkSession, sql: str, views: dict[str, DataFrame]) -> DataFrame:
    """Run SQL over DataFrames registered as temporary views under the given names."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def read_if_exists(load: Callable[[], DataFrame]) -> DataFrame | None:
    """The table that ``load`` reads, or None if its path doesn't exist.

    Any other error is raised: a table that cannot be read is not an empty one.
    """
    try:
        return load()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
