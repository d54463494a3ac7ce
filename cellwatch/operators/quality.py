"""Data-quality rules and the bronze-to-silver cleaning step.

Rules are data: a rule is a name and a SQL predicate. A row that breaks any
rule is dropped, and a NULL outcome counts as a failure. Failure counts per
rule come from one aggregation pass (batch) or from ``observe`` metrics
(stream).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellwatch.functions.predicates import rule_failed
from cellwatch.functions.time import EVENT_TIME_PATTERN, parse_timestamp


@dataclass(frozen=True)
class Rule:
    """A named expectation over one row."""

    name: str
    predicate: str

    def column(self) -> Column:
        return F.expr(self.predicate)


# Range rules of the main pipeline; bounds are inclusive.
MAIN_RULES = (
    Rule("valid_signal_strength", "SignalStrength BETWEEN -120 AND -60"),
    Rule("valid_call_drop_rate", "CallDropRate BETWEEN 0 AND 10"),
    Rule("valid_data_transfer_speed", "DataTransferSpeed BETWEEN 20 AND 100"),
)

# Range rules of the variant pipeline, written for a 0-100 signal scale.
VARIANT_RULES = (
    Rule("valid_signal_strength", "SignalStrength BETWEEN 0 AND 100"),
    Rule("valid_call_drop_rate", "CallDropRate BETWEEN 0 AND 10"),
    Rule("valid_data_transfer_speed", "DataTransferSpeed BETWEEN 5 AND 100"),
)

# Silver's NULL checks: first the two keys, then every other field but
# ComplaintID. NaN counts as NULL in numeric columns.
KEY_COLUMNS = ["CustomerID", "DeviceID"]
REQUIRED_COLUMNS = [
    "SignalStrength",
    "CallDropRate",
    "DataTransferSpeed",
    "CustomerSatisfaction",
    "Region",
    "Timestamp",
    "ComplaintType",
]


def expect_or_drop(df: DataFrame, rules=MAIN_RULES) -> DataFrame:
    """Keep the rows that satisfy every rule.

    A filter drops rows whose condition is NULL, so the rules go in as
    written; range rules then reach the Parquet scan as pushed filters.
    """
    cond = None
    for r in rules:
        cond = r.column() if cond is None else cond & r.column()
    return df if cond is None else df.filter(cond)


def rule_failure_counts(df: DataFrame, rules=MAIN_RULES) -> DataFrame:
    """Rows failing each rule, as (rule, failed_rows) — one scan, one row per rule.

    A row can fail several rules and is counted once for each.
    """
    aggs = [
        F.sum(rule_failed(r.column()).cast("long")).alias(f"_f{i}") for i, r in enumerate(rules)
    ]
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{r.name}', coalesce(_f{i}, 0L)" for i, r in enumerate(rules))
    return wide.selectExpr(f"stack({len(rules)}, {pairs}) AS (rule, failed_rows)")


def observe_rule_failures(df: DataFrame, name, rules=MAIN_RULES) -> DataFrame:
    """Attach per-rule failure counts as observed metrics.

    ``name`` is a metric name or a ``pyspark.sql.Observation``. On a stream
    each micro-batch reports its counts in the query progress under the
    name; on a batch an Observation holds them once an action has run.
    Nothing extra is scanned.
    """
    metrics = [
        F.sum(rule_failed(r.column()).cast("long")).alias(r.name) for r in rules
    ]
    return df.observe(name, F.count(F.lit(1)).alias("rows"), *metrics)


def with_parsed_time(
    df: DataFrame, column: str = "Timestamp", pattern: str = EVENT_TIME_PATTERN
) -> DataFrame:
    """Replace the event-time text by the parsed timestamp (NULL if invalid)."""
    return df.withColumn(column, parse_timestamp(column, pattern))


def present(df: DataFrame, columns: list[str]) -> Column:
    """True when none of ``columns`` is NULL, or NaN for floating-point ones.

    The same test as ``dropna``, written as plain predicates so the NULL
    checks are pushed to the scan.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    cond = F.lit(True)
    for c in columns:
        part = F.col(c).isNotNull()
        if isinstance(types[c], (T.DoubleType, T.FloatType)):
            part = part & ~F.isnan(c)
        cond = cond & part
    return cond


def drop_null_subset(df: DataFrame, required: list[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Drop rows missing a key, then rows missing a required field (all but ComplaintID)."""
    return df.filter(present(df, KEY_COLUMNS)).filter(present(df, required))


def drop_null_any(df: DataFrame) -> DataFrame:
    """Drop rows with a NULL (or NaN) in any column."""
    return df.filter(present(df, df.columns))


def silver_clean(df: DataFrame, rules=MAIN_RULES, pattern: str = EVENT_TIME_PATTERN) -> DataFrame:
    """Bronze to silver: parse time, drop incomplete rows, apply the range rules.

    Values are kept as sent except Timestamp; ComplaintID may be NULL and
    repeated rows stay repeated.
    """
    return expect_or_drop(drop_null_subset(with_parsed_time(df, pattern=pattern)), rules)


def silver_clean_variant(
    df: DataFrame, rules=VARIANT_RULES, pattern: str = EVENT_TIME_PATTERN
) -> DataFrame:
    """The variant cleaning: parse time and apply its range rules, no NULL checks."""
    return expect_or_drop(with_parsed_time(df, pattern=pattern), rules)
