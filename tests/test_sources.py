"""Source helpers: connector options, stream paths, SQL over named views, schema merge."""

from __future__ import annotations

import tempfile

import pytest

from pyspark.sql import functions as F

from cellwatch.plans.streams import merge_readings
from cellwatch.schemas import LEGACY_READING_SCHEMA, READING_COLUMNS, READING_SCHEMA
from cellwatch.sources.tables import sql_scan, stream_path, table_path
from tests.rows import GOLDEN


def test_stream_path_accepts_files_and_folders():
    assert stream_path("/data/t.parquet") == "/data/t.parque[t]"
    assert stream_path("/data/folder/") == "/data/folde[r]"
    assert stream_path("/data/*.parquet") == "/data/*.parquet"
    assert table_path("/data/", "bronze_readings") == "/data/bronze_readings.parquet"


def test_sql_scan_over_views(spark):
    df = spark.createDataFrame(GOLDEN, READING_SCHEMA)
    out = sql_scan(spark, "SELECT Region, COUNT(*) AS n FROM readings GROUP BY Region", {"readings": df})
    assert {r.Region: r.n for r in out.collect()}["South"] == 6


def test_merge_keeps_old_files_and_nulls_the_new_column(spark):
    current = spark.createDataFrame(GOLDEN[:3], READING_SCHEMA)
    legacy = spark.createDataFrame([g[:-1] for g in GOLDEN[3:7]], LEGACY_READING_SCHEMA)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/bronze"
    merged = merge_readings(spark, current, legacy, path)
    assert merged.columns == READING_COLUMNS
    assert merged.count() == 7
    assert merged.filter(F.col("ComplaintID").isNull()).count() == 4
