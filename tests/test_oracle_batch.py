"""Batch jobs against DuckDB statements of what they return, on the sf0.01 tables."""

from __future__ import annotations

import pytest

from cellwatch.plans import gold


def test_trend_is_ordered_by_day(spark, tables):
    rows = gold.daily_signal_trend(spark, tables).select("window_start").collect()
    starts = [r[0] for r in rows]
    assert starts == sorted(starts)
