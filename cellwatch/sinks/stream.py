"""Streaming sinks: append to a table, or replace an aggregate on every trigger."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cellwatch.session import remove_dir
from cellwatch.sources.tables import read_if_exists

AVAILABLE_NOW = "available_now"


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """Apply a trigger: ``available_now`` (drain what exists, then stop),
    a processing-time interval such as ``"30 seconds"``, or None (as fast
    as data arrives)."""
    if trigger is None:
        return writer
    if trigger == AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def append_sink(
    df: DataFrame,
    path: str,
    checkpoint: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    trigger: str | None = AVAILABLE_NOW,
    query_name: str | None = None,
    merge_schema: bool = True,
) -> StreamingQuery:
    """Append a stream to a table, with its own checkpoint.

    The checkpoint holds the source offsets and any operator state, so a
    restart resumes exactly where the last committed batch ended. Parquet
    files written later may carry more columns; readers merge them.
    """
    writer = (
        df.writeStream.format(fmt)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", path)
    )
    if merge_schema and fmt == "delta":
        writer = writer.option("mergeSchema", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    return with_trigger(writer, trigger).start()


def _commit_log(path: str) -> str:
    return f"{path}/_commits"


def committed_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """The commit log of a snapshot table, or None before its first batch."""
    return read_if_exists(
        lambda: spark.read.schema("batch_id long, folder string").json(_commit_log(path))
    )


def snapshot_sink(
    df: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str | None = AVAILABLE_NOW,
    fmt: str = "parquet",
    query_name: str | None = None,
    on_snapshot: Callable[[DataFrame, int], None] | None = None,
    shape: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Replace the table with the whole aggregate on every trigger.

    With Delta the sink is the native complete mode. With plain Parquet
    each batch writes a new snapshot folder and then appends its batch id
    to a small commit log; readers take the newest committed snapshot. A
    batch replayed after a failure finds its id committed and writes
    nothing, so each batch id is published once. ``on_snapshot`` runs on
    each new snapshot before it is committed (for example to push it to a
    dashboard), so a failure in between repeats the push rather than
    losing it. ``shape`` turns the aggregate into the rows of the table by
    steps that a stream can't take, such as windows over ordered rows; the
    aggregate is written first, as reading it twice would update its state
    twice. Such tables are plain Parquet in either format.
    """
    if fmt == "delta" and shape is None:
        writer = (
            df.writeStream.format("delta")
            .outputMode("complete")
            .option("checkpointLocation", checkpoint)
            .option("path", path)
        )
        return with_trigger(writer, trigger).start()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        log = committed_batches(spark, path)
        if log is not None and log.filter(F.col("batch_id") == batch_id).limit(1).count() > 0:
            return
        folder = f"snapshot-{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        if shape is None:
            batch.write.parquet(f"{path}/{folder}")
        else:
            held = f"{path}/aggregate-{batch_id:012d}-{uuid.uuid4().hex[:8]}"
            batch.write.parquet(held)
            shape(spark.read.schema(batch.schema).parquet(held)).write.parquet(f"{path}/{folder}")
            remove_dir(spark, held)
        if on_snapshot is not None:
            on_snapshot(spark.read.parquet(f"{path}/{folder}"), batch_id)
        spark.createDataFrame([(batch_id, folder)], "batch_id long, folder string").coalesce(
            1
        ).write.mode("append").json(_commit_log(path))

    writer = (
        df.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    if query_name:
        writer = writer.queryName(query_name)
    return with_trigger(writer, trigger).start()


def read_snapshot(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """The newest committed snapshot of a table written by ``snapshot_sink``."""
    log = committed_batches(spark, path)
    latest = None if log is None else log.orderBy(F.col("batch_id").desc()).limit(1).collect()
    if not latest:
        if schema is None:
            raise FileNotFoundError(f"no committed snapshot under {path}")
        return spark.createDataFrame([], schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{path}/{latest[0]['folder']}")


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``available_now`` query to drain its input and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
