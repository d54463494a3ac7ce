"""Aggregate expressions shared by the star schema and the gold tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean(col: str) -> Column:
    """Arithmetic mean of the stored values, NULLs ignored."""
    return F.avg(col)


def share(flag: str) -> Column:
    """Fraction of rows whose boolean ``flag`` is true, between 0 and 1."""
    return F.sum(F.col(flag).cast("long")) / F.count(F.lit(1))
