"""Cleaning, star schema and gold aggregates on hand-built rows with known answers."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from cellwatch.operators import anomaly, gold, quality, star
from tests.rows import GOLDEN, ODD, frame


@pytest.fixture(scope="module")
def silver(spark):
    return quality.silver_clean(frame(spark, GOLDEN)).cache()


def test_silver_keeps_rows_one_to_five(silver):
    ids = sorted((r.DeviceID, r.CustomerID, r.ComplaintID or 0.0) for r in silver.collect())
    assert ids == [("Device_1", "Customer_1", 1.0)] * 2 + [("Device_2", "Customer_2", 0.0)] + [("Device_2", "Customer_2", 2.0)] * 2
    assert [r.Timestamp for r in silver.orderBy("Timestamp").collect()][0] == dt.datetime(2024, 1, 31, 23, 59, 59)


def test_variant_rules_keep_only_the_zero_to_hundred_row(spark):
    out = quality.silver_clean_variant(frame(spark, GOLDEN)).collect()
    assert len(out) == 1 and out[0].SignalStrength == 50.0 and out[0].ComplaintType is None


def test_drop_null_any_removes_null_complaint(silver):
    assert quality.drop_null_any(silver).count() == 4


def test_rule_failure_counts(spark):
    counts = {r.rule: r.failed_rows for r in quality.rule_failure_counts(frame(spark, GOLDEN)).collect()}
    assert counts == {
        "valid_signal_strength": 2,
        "valid_call_drop_rate": 1,
        "valid_data_transfer_speed": 2,
    }


def test_dimensions_and_fact(silver):
    assert star.dim_customers(silver).count() == 4
    assert star.dim_devices(silver).count() == 4
    assert star.dim_complaints(silver).count() == 4
    fact = {(r.CustomerID, r.DeviceID, r.ComplaintID): r for r in star.fact_metrics(silver).collect()}
    assert len(fact) == 3
    a = fact[("Customer_1", "Device_1", 1.0)]
    assert (a.AvgSignalStrength, a.AvgCallDropRate, a.AvgDataTransferSpeed, a.TotalComplaints) == (-90.0, 0.5, 60.0, 2)
    b = fact[("Customer_2", "Device_2", 2.0)]
    assert (b.AvgSignalStrength, b.AvgCallDropRate, b.TotalComplaints) == (-100.0, 10.0, 2)
    c = fact[("Customer_2", "Device_2", None)]
    assert (c.AvgSignalStrength, c.TotalComplaints) == (-80.0, 1)


def test_means_keep_digits_and_large_values(spark):
    def mean_signal(*values):
        rows = [("d", "c", None, "East", v, 0.0, 0.0, "Other", 0.0, None) for v in values]
        return gold.signal_by_region(frame(spark, rows)).first().AvgSignalStrength

    assert mean_signal(-70.004) == -70.004
    assert mean_signal(5.0, math.inf) == math.inf
    assert mean_signal(1e17, 3e17) == 2e17


def test_star_join_fans_out(silver):
    rows = star.star_join(
        star.fact_metrics(silver), star.dim_customers(silver), star.dim_devices(silver), star.dim_complaints(silver)
    ).collect()
    by_id = {}
    for r in rows:
        by_id[r.ComplaintID] = by_id.get(r.ComplaintID, 0) + 1
    assert by_id == {"1.0": 8, "2.0": 4}


def test_star_join_fans_out_after_the_joins(silver, capsys):
    star.star_join(
        star.fact_metrics(silver), star.dim_customers(silver), star.dim_devices(silver), star.dim_complaints(silver)
    ).explain()
    plan = capsys.readouterr().out
    assert 0 < plan.find("Generate explode") < plan.find("Join")


def test_gold_values(silver):
    trend = {(r.CustomerID, r.window_start.day): r.AvgSignalStrength for r in gold.daily_signal_trend(silver).collect()}
    assert trend[("Customer_1", 31)] == -120.0 and trend[("Customer_1", 1)] == -60.0
    assert math.isclose(trend[("Customer_2", 1)], -280 / 3)
    months = {(r.CustomerID, r.Month): r.AvgDataTransferSpeed for r in gold.monthly_speed(silver).collect()}
    assert months[("Customer_1", "2024-01")] == 20.0 and months[("Customer_1", "2024-02")] == 100.0
    sat = {r.CustomerID: (r.AvgCallDropRate, r.AvgCustomerSatisfaction) for r in gold.satisfaction_vs_drop(silver).collect()}
    assert sat["Customer_1"] == (0.5, 5.0)
    assert math.isclose(sat["Customer_2"][0], 20.2 / 3) and sat["Customer_2"][1] == 5.0
    dist = {r.ComplaintType: r.ComplaintCount for r in gold.complaint_distribution(silver).collect()}
    assert dist == {"Network Issue": 3, "Billing Issue": 1, "Other": 1}


def test_anomaly_flags_bounds(silver):
    flags = {(r.Timestamp.day, r.SignalStrength): (r.WeakSignal, r.HighDropRate, r.IsAnomaly)
             for r in anomaly.anomaly_flags(silver).collect()}
    assert flags[(31, -120.0)] == (True, True, True)
    assert flags[(1, -100.0)] == (False, True, True)
    assert flags[(1, -60.0)] == (False, False, False)


def test_odd_rows(spark):
    s = quality.silver_clean(frame(spark, ODD)).collect()
    kept = sorted(((r.Region, r.ComplaintType, r.CustomerID, r.ComplaintID) for r in s), key=str)
    # NaN signal, bad times and NaN satisfaction drop; padded text and empty IDs stay as sent.
    assert kept == [(" East ", "other", "Customer_4", None), ("East ", "Other", "", 5.0e7)]


def test_preview_orders_and_limits(spark):
    rows = gold.preview(quality.silver_clean(frame(spark, GOLDEN + ODD)), 3).collect()
    assert [r.Timestamp for r in rows] == sorted(r.Timestamp for r in rows)
    assert len(rows) == 3
    assert gold.table_shape(frame(spark, GOLDEN)).first().asDict() == {"rows": 11, "columns": 10}


def test_observed_rule_failures_match_the_table(spark):
    from pyspark.sql import Observation

    obs = Observation("rules")
    df = quality.observe_rule_failures(frame(spark, GOLDEN + ODD), obs)
    kept = quality.expect_or_drop(df).count()
    table = {r.rule: r.failed_rows for r in quality.rule_failure_counts(frame(spark, GOLDEN + ODD)).collect()}
    got = obs.get
    assert got["rows"] == len(GOLDEN + ODD)
    assert {k: got[k] for k in table} == table
    assert kept == quality.expect_or_drop(frame(spark, GOLDEN + ODD)).count()


def test_stream_progress_reports_rule_failures(spark):
    import tempfile

    from cellwatch.streaming import flow as layers

    flow = layers.LayeredFlow(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    t = flow.table(layers.BRONZE)
    frame(spark, GOLDEN).coalesce(1).write.parquet(t.path)
    q = flow.start_silver()
    metrics = [p["observedMetrics"].get("silver_rule_failures") for p in q.recentProgress if p.get("observedMetrics")]
    assert metrics and metrics[0]["valid_signal_strength"] == 2


def test_outage_windows_merge_consecutive_days(silver):
    rows = anomaly.outage_windows(silver, 0.5).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.Region, r.first_day, r.last_day, r.days, r.readings, r.AnomalyShare) == (
        "East", dt.datetime(2024, 1, 31), dt.datetime(2024, 2, 1), 2, 3, 1.0)


def test_geo_coverage_counts_usable_points(spark):
    from cellwatch.schemas import GEO_SCHEMA

    # made-up geo points: good, both zero, latitude scaled by ten, NaN signal, no city
    rows = [
        ("D1", 48.1, 11.5, -105.0, "South", "Zürich"),
        ("D1", 0.0, 0.0, -70.0, "South", "Zürich"),
        ("D2", 481.0, 11.5, -80.0, "South", "Zürich"),
        ("D2", 48.1, -11.5, float("nan"), "South", "Zürich"),
        ("D3", None, 11.5, -90.0, "East", None),
    ]
    got = {r.City: r for r in anomaly.geo_coverage(spark.createDataFrame(rows, GEO_SCHEMA)).collect()}
    z = got["Zürich"]
    assert (z.Readings, z.Located) == (4, 2)
    assert math.isclose(z.AvgSignalStrength, -85.0) and math.isclose(z.WeakShare, 1 / 3)
    assert (got[None].Readings, got[None].Located) == (1, 0)
