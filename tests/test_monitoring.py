"""Monitoring jobs and the nine-field flow against DuckDB statements of what they return."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cellwatch.functions.codec import is_json_object
from cellwatch.plans import monitoring, streams
from tests.compare import assert_same_rows

CASES = [
    (monitoring.ingest_audit, monitoring.INGEST_AUDIT_SQL),
    (monitoring.late_arrivals, monitoring.LATE_ARRIVALS_SQL),
    (monitoring.anomaly_locations, monitoring.ANOMALY_LOCATIONS_SQL),
    (streams.topic_to_gold, streams.TOPIC_TO_GOLD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_statement(spark, tables, job, sql):
    assert_same_rows(job(spark, tables), tables, sql)


def test_json_objects(spark):
    """Texts are made up for the test."""
    good = ["{}", ' {"a": NaN} ', '{"a": {"b": [1]}}\n']
    bad = ["", "[]", "null", '{"a": 1} x', '{"a": 1} {}', '{"a": 1}, {}', '{"a": 1', "{'a': 1}", None]
    rows = spark.createDataFrame([(t,) for t in good + bad], "text string")
    got = [r[0] for r in rows.select(F.coalesce(is_json_object(F.col("text")), F.lit(False))).collect()]
    assert got == [True] * len(good) + [False] * len(bad)
