"""Predicates used by quality rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rule_failed(predicate: Column) -> Column:
    """True when a rule does not hold, a NULL outcome counting as failure."""
    return ~F.coalesce(predicate, F.lit(False))
