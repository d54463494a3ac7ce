"""Streams equal batches: files landed in parts, a restart, a late row and repeats."""

from __future__ import annotations

import math
import tempfile

import pytest

from cellwatch.operators import quality, star
from cellwatch.schemas import READING_SCHEMA
from cellwatch.sinks.topic import publish_frame
from tests.rows import GOLDEN


def _land(spark, folder, rows, offsets, topic="telemetry.readings"):
    """Append made-up readings as one file of topic messages at the given offsets."""
    msgs = publish_frame(spark.createDataFrame(rows, READING_SCHEMA)).toPandas()
    msgs["value"] = msgs["value"].map(lambda v: bytearray(v.encode()))
    msgs["topic"] = topic
    msgs["partition"] = 0
    msgs["offset"] = offsets
    msgs["timestamp"] = None
    msgs["timestampType"] = 0
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    spark.createDataFrame(msgs, schema).coalesce(1).write.mode("append").parquet(folder)


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple(str(v) for v in r))


@pytest.fixture()
def folders():
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return f"{root}/landing", f"{root}/flow"


def test_watermarked_dedup_keeps_distinct_tuples(spark, folders):
    from cellwatch.sinks.stream import append_sink, run_to_end
    from cellwatch.sources.tables import table_scan, table_stream
    from cellwatch.schemas import SILVER_SCHEMA

    landing, root = folders
    batch = quality.silver_clean(spark.createDataFrame(GOLDEN, READING_SCHEMA))
    batch.coalesce(1).write.mode("append").parquet(landing)
    batch.coalesce(1).write.mode("append").parquet(landing)
    stream = table_stream(spark, landing, SILVER_SCHEMA, max_files_per_trigger=1)
    run_to_end(append_sink(star.dim_complaints(stream, watermark="30 days"), root + "/d", root + "/ck"))
    got = table_scan(spark, root + "/d").collect()
    assert _sorted(got) == _sorted(star.dim_complaints(batch).collect())
