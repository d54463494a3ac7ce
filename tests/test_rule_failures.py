"""Failure counts of the range rules reach a Python caller, from batches and from streams."""

from __future__ import annotations

from pyspark.sql import Observation

from cellwatch.operators import quality, star
from cellwatch.plans import cleaning, common, streams
from cellwatch.streaming.flow import rule_failures


def _counts(df, rules):
    return {r.rule: r.failed_rows for r in quality.rule_failure_counts(df, rules).collect()}


def test_batch_counts(spark, tables):
    failures = Observation("failures")
    kept = cleaning.expect_or_drop(spark, tables, failures).count()
    bronze = common.bronze(spark, tables)
    assert failures.get == {"rows": bronze.count(), **_counts(bronze, quality.MAIN_RULES)}
    assert 0 < kept < failures.get["rows"]


def test_variant_stream_counts(spark, tables):
    query = streams.start_silver_variant(streams.variant_flow(spark), tables)
    legacy = common.legacy_bronze(spark, tables)
    assert rule_failures(query) == {"rows": legacy.count(), **_counts(legacy, quality.VARIANT_RULES)}


def test_fact_is_the_same_after_an_explicit_shuffle(spark, small_tables):
    silver = common.silver(spark, small_tables)
    rows = lambda fact: sorted(
        tuple(f"{v:.9e}" if isinstance(v, float) else str(v) for v in r) for r in fact.collect()
    )
    assert rows(star.fact_metrics(silver, repartition_by=["DeviceID"])) == rows(star.fact_metrics(silver))
