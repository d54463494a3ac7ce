"""Device histories and outage alarms: statements over whole tables, and rows landed out of order."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

from cellwatch.operators import timelines
from cellwatch.plans import timelines as jobs
from cellwatch.schemas import SILVER_SCHEMA
from cellwatch.sources.tables import table_stream
from cellwatch.streaming.flow import LayeredFlow
from tests.compare import assert_same_rows

START = dt.datetime(2025, 3, 1, 12)


def test_history_matches_statement(spark, tables):
    assert_same_rows(jobs.device_history(spark, tables), tables, jobs.DEVICE_HISTORY_SQL)


def test_alarms_match_statement(spark, tables):
    assert_same_rows(jobs.outage_alarms(spark, tables), tables, jobs.OUTAGE_ALARMS_SQL)


def _alarms(flags: list[bool]) -> list[tuple[int, int | None]]:
    """Positions at which alarms are raised and cleared, by going through the readings."""
    found, is_open = [], False
    for i in range(len(flags)):
        bad = sum(flags[max(0, i - 19) : i + 1])
        if not is_open and i >= 19 and bad >= 10:
            found.append((i, None))
            is_open = True
        elif is_open and bad < 5:
            found[-1] = (found[-1][0], i)
            is_open = False
    return found


def _flags(count: int, seed: int) -> list[bool]:
    """Made-up readings that are good and bad in turns."""
    draw = random.Random(seed)
    return [draw.random() < (0.75 if i // 60 % 2 else 0.1) for i in range(count)]


def test_alarms_across_spans(spark):
    flags = {"north": _flags(700, 1), "south": _flags(15, 2), "east": [True] * 40}
    rows = [
        (region, START + dt.timedelta(seconds=i // 3), 0, i, bad)
        for region, all_flags in flags.items() for i, bad in enumerate(all_flags)
    ]
    random.Random(3).shuffle(rows)
    readings = spark.createDataFrame(
        rows, "Region string, ArrivedAt timestamp, partition int, offset long, IsAnomaly boolean"
    )
    at = lambda i: None if i is None else START + dt.timedelta(seconds=i // 3)
    want = {(r, n + 1, at(a), at(b)) for r, f in flags.items() for n, (a, b) in enumerate(_alarms(f))}
    assert len(want) > 5
    for span in (25, 100_000):
        assert {tuple(r) for r in timelines.outage_alarms(readings, span).collect()} == want


def test_late_readings_split_and_join_stays(spark):
    def reading(hour: int, region: str):
        return ("Device_1", "Customer_1", START + dt.timedelta(hours=hour), region, -80.0, 0.1, 50.0, "Other", 5.0, None)

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stays = []
    for part in ([reading(0, "East"), reading(4, " east ")], [reading(2, "West"), reading(2, "Zoo")], [reading(4, "a")]):
        spark.createDataFrame(part, SILVER_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/silver")
        flow = LayeredFlow(spark, f"{root}/flow")
        jobs.start_device_history(flow, table_stream(spark, f"{root}/silver", SILVER_SCHEMA))
        rows = flow.read_snapshot(jobs.DEVICE_HISTORY).orderBy("ValidFrom").collect()
        assert [r.ValidTo for r in rows] == [r.ValidFrom for r in rows[1:]] + [None]
        stays.append([(r.Region, (r.ValidFrom - START).seconds // 3600) for r in rows])
    assert stays == [[("east", 0)], [("east", 0), ("west", 2), ("east", 4)], [("east", 0), ("west", 2), ("a", 4)]]
