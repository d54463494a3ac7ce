"""Erased customers leave no trace in any stored table."""

from __future__ import annotations

import tempfile

from cellwatch.plans import erasure
from tests.compare import assert_same_rows


def test_counts_match_statement(spark, tables):
    assert_same_rows(erasure.erase_customers(spark, tables), tables, erasure.ERASE_CUSTOMERS_SQL)


def test_no_file_keeps_an_erased_customer(spark, small_tables):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = erasure.store_tables(spark, small_tables, root)
    silver = erasure.rows_of(tables[erasure.SILVER])
    gone = [r.CustomerID for r in silver.select("CustomerID").distinct().orderBy("CustomerID").limit(5).collect()]
    want = {
        spec: {tuple(r) for r in make(silver.where(~silver.CustomerID.isin(gone))).collect()}
        for spec, make in erasure.FROM_SILVER.items()
    }
    assert sum(erasure.erase(tables, gone).values()) > 0

    for spec in erasure.TABLES:
        files = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").parquet(f"{root}/{spec.name}")
        assert files.count() == erasure.rows_of(tables[spec]).count(), spec.name  # nothing but the live rows
        if "CustomerID" in files.columns:
            assert files.where(files.CustomerID.isin(gone)).isEmpty(), spec.name
    for spec, rows in want.items():
        got = {tuple(r) for r in erasure.rows_of(tables[spec]).collect()}
        assert {r[:3] for r in got} == {r[:3] for r in rows}, spec.name
    assert not erasure.rows_of(tables[erasure.READINGS]).where("CustomerID IS NULL").isEmpty()
    assert set(erasure.erase(tables, gone).values()) == {0}
    assert set(erasure.erase(tables, ["nobody"]).values()) == {0}
