"""Network jobs against DuckDB statements, and the laws of the percentiles."""

from __future__ import annotations

import bisect

import pytest
from pyspark.sql import functions as F

from cellwatch.operators import signals
from cellwatch.plans import network
from cellwatch.plans.common import SILVER_SQL
from tests.compare import assert_same_rows, duckdb_frame

CASES = [
    (network.silent_devices, network.SILENT_DEVICES_SQL),
    (network.signal_drops, network.SIGNAL_DROPS_SQL),
    (network.coverage_tiles, network.COVERAGE_TILES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_statement(spark, tables, job, sql):
    assert_same_rows(job(spark, tables), tables, sql)


def test_percentiles_stay_within_their_error(spark, tables):
    silver = duckdb_frame(tables, f'SELECT CAST("Timestamp" AS DATE) AS day, Region, SignalStrength AS s FROM ({SILVER_SQL}) x')
    silver["month"] = silver["day"].dt.to_period("M").dt.start_time
    want = {(p, k[0].date(), k[1]): sorted(g) for p in ("day", "month") for k, g in silver.groupby([p, "Region"])["s"]}
    got = network.signal_percentiles(spark, tables).collect()
    assert {(r.Period, r.PeriodStart, r.Region): r.Readings for r in got} == {k: len(v) for k, v in want.items()}
    for r in got:
        values = want[r.Period, r.PeriodStart, r.Region]
        assert values[0] <= r.P05 <= r.P50 <= r.P95 <= values[-1]
        for name, rank in signals.PERCENTILES.items():
            assert bisect.bisect_left(values, r[name]) <= (rank + 0.01) * len(values)
            assert bisect.bisect_right(values, r[name]) >= (rank - 0.01) * len(values)


def test_silence_of_one_hour(spark, tables):
    spans = network.silent_devices(spark, tables, hours=1)
    assert spans.where(F.col("SilentHours") <= 1).isEmpty()
    assert spans.where("SilentUntil IS NULL").groupBy("DeviceID").count().where("count > 1").isEmpty()
