"""The layered telemetry flow: topic -> bronze -> silver -> star and gold tables.

Each layer is one streaming query with its own checkpoint, reading the
previous layer's table incrementally. With the ``available_now`` trigger the
layers run one after another and stop once they have drained their input,
which suits scheduled refreshes; with a processing-time trigger they all
run side by side. Either way a restart resumes from the checkpoints, so no
message is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cellwatch.operators import gold, star
from cellwatch.operators.anomaly import anomalies, network_health
from cellwatch.operators.decode import bronze_decode, distinct_messages, select_topic
from cellwatch.operators.quality import (
    MAIN_RULES,
    drop_null_subset,
    expect_or_drop,
    observe_rule_failures,
    with_parsed_time,
)
from cellwatch.schemas import READING_SCHEMA, READINGS_TOPIC, SILVER_SCHEMA
from cellwatch.sinks.stream import (
    AVAILABLE_NOW,
    append_sink,
    read_snapshot,
    run_to_end,
    snapshot_sink,
)
from cellwatch.sources.tables import table_scan, table_stream
from cellwatch.streaming.tables import StreamTable, TableSpec

BRONZE = TableSpec(
    "bronze_readings", "bronze", "Raw readings decoded from the telemetry topic, one row per message."
)
SILVER = TableSpec(
    "silver_readings",
    "silver",
    "Readings with parsed event time, no missing keys or measures, and in-range measures.",
)
DIM_CUSTOMERS = TableSpec(
    "dim_customers", "gold", "Customer dimension: each customer and satisfaction rating seen."
)
DIM_DEVICES = TableSpec("dim_devices", "gold", "Device dimension: each device and region seen.")
DIM_COMPLAINTS = TableSpec(
    "dim_complaints", "gold", "Complaint dimension: each complaint number, type and time seen."
)
FACT = TableSpec(
    "fact_metrics",
    "gold",
    "Per customer, device and complaint number: mean signal, drop rate, speed and readings.",
)
ANOMALIES = TableSpec(
    "anomalies", "gold", "Readings with a weak signal or a high drop rate, with the cause flags."
)
NETWORK_HEALTH = TableSpec(
    "network_health",
    "gold",
    "Per region and day: mean signal, mean drop rate and share of anomalous readings.",
)

# The gold layer: table and aggregate over silver.
GOLD_TABLES = [
    (TableSpec("daily_signal_trend", "gold", "Signal strength trend per customer and day."),
     gold.daily_signal_trend),
    (TableSpec("drop_rate_by_customer", "gold", "Average call drop rate per customer."),
     gold.drop_rate_by_customer),
    (TableSpec("monthly_speed", "gold", "Average data transfer speed per customer and month."),
     gold.monthly_speed),
    (TableSpec("signal_by_region", "gold", "Average signal strength per region, for the heat map."),
     gold.signal_by_region),
    (TableSpec("complaint_distribution", "gold", "Number of readings per complaint type."),
     gold.complaint_distribution),
]
SATISFACTION_VS_DROP = (
    TableSpec("satisfaction_vs_drop", "gold", "Average drop rate beside average satisfaction per customer."),
    gold.satisfaction_vs_drop,
)


# Name of the observed failure counts of a silver query.
RULE_FAILURES = "silver_rule_failures"


def rule_failures(query: StreamingQuery) -> dict[str, int]:
    """Rows seen by a silver query, and rows that failed each rule, over its recent micro-batches."""
    total: dict[str, int] = {}
    for progress in query.recentProgress:
        seen = progress.observedMetrics.get(RULE_FAILURES)
        for name, count in (seen.asDict() if seen else {}).items():
            total[name] = total.get(name, 0) + (count or 0)
    return total


class LayeredFlow:
    """Tables of one deployment under ``root``, and the queries that fill them."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        trigger: str | None = AVAILABLE_NOW,
        rules=MAIN_RULES,
        topic: str | None = READINGS_TOPIC,
        reading_schema=READING_SCHEMA,
        max_files_per_trigger: int | None = None,
        dedup_watermark: str | None = None,
        keep_nulls: bool = False,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.trigger = trigger
        self.rules = rules
        self.topic = topic
        self.reading_schema = reading_schema
        self.max_files = max_files_per_trigger
        # Optional delay bounding the state that recognises repeated messages
        # and dimension tuples; None keeps every identity (exact, unbounded).
        self.dedup_watermark = dedup_watermark
        # Whether silver keeps rows with missing fields.
        self.keep_nulls = keep_nulls
        self._tables: dict[str, StreamTable] = {}

    def table(self, spec: TableSpec) -> StreamTable:
        if spec.name not in self._tables:
            self._tables[spec.name] = StreamTable(self.spark, self.root, spec)
        return self._tables[spec.name]

    def _finish(self, query: StreamingQuery) -> StreamingQuery:
        return run_to_end(query) if self.trigger == AVAILABLE_NOW else query

    # bronze -----------------------------------------------------------------
    def bronze_stream(self, messages: DataFrame) -> DataFrame:
        """Topic messages of one topic, each message once, decoded."""
        unique = distinct_messages(select_topic(messages, self.topic), watermark=self.dedup_watermark)
        return bronze_decode(unique, self.reading_schema)

    def start_bronze(self, messages: DataFrame, spec: TableSpec = BRONZE) -> StreamingQuery:
        t = self.table(spec)
        q = append_sink(self.bronze_stream(messages), t.path, t.checkpoint, trigger=self.trigger,
                        query_name=None)
        return self._finish(q)

    # silver -----------------------------------------------------------------
    def silver_stream(self, bronze_spec: TableSpec = BRONZE) -> DataFrame:
        """Bronze read incrementally and cleaned; rule failures are observed per batch."""
        bronze = table_stream(self.spark, self.table(bronze_spec).path, self.reading_schema,
                              self.max_files)
        return self.clean(bronze)

    def clean(self, bronze: DataFrame) -> DataFrame:
        """Silver rows of a bronze stream, failures of each rule observed per batch."""
        parsed = observe_rule_failures(with_parsed_time(bronze), RULE_FAILURES, self.rules)
        return expect_or_drop(parsed if self.keep_nulls else drop_null_subset(parsed), self.rules)

    def start_silver(self, bronze_spec: TableSpec = BRONZE) -> StreamingQuery:
        t = self.table(SILVER)
        return self._finish(append_sink(self.silver_stream(bronze_spec), t.path, t.checkpoint, trigger=self.trigger))

    def silver_table_stream(self, path: str | None = None) -> DataFrame:
        """Silver read incrementally (from the flow's table, or from ``path``)."""
        return table_stream(self.spark, path or self.table(SILVER).path, SILVER_SCHEMA, self.max_files)

    # gold -------------------------------------------------------------------
    def start_append(self, spec: TableSpec, stream: DataFrame) -> StreamingQuery:
        t = self.table(spec)
        return self._finish(append_sink(stream, t.path, t.checkpoint, trigger=self.trigger))

    def start_snapshot(
        self,
        spec: TableSpec,
        aggregate: DataFrame,
        on_snapshot: Callable[[DataFrame, int], None] | None = None,
        shape: Callable[[DataFrame], DataFrame] | None = None,
    ) -> StreamingQuery:
        t = self.table(spec)
        q = snapshot_sink(
            aggregate, t.path, t.checkpoint, trigger=self.trigger, on_snapshot=on_snapshot, shape=shape
        )
        return self._finish(q)

    def start_dimensions(self, silver: DataFrame | None = None) -> list[StreamingQuery]:
        out = []
        for spec, fn in ((DIM_CUSTOMERS, star.dim_customers), (DIM_DEVICES, star.dim_devices),
                         (DIM_COMPLAINTS, star.dim_complaints)):
            s = silver if silver is not None else self.silver_table_stream()
            out.append(self.start_append(spec, fn(s, self.dedup_watermark)))
        return out

    def start_fact(self, silver: DataFrame | None = None) -> StreamingQuery:
        s = silver if silver is not None else self.silver_table_stream()
        return self.start_snapshot(FACT, star.fact_metrics(s))

    def start_gold(self, with_satisfaction: bool = False) -> list[StreamingQuery]:
        tables = GOLD_TABLES + ([SATISFACTION_VS_DROP] if with_satisfaction else [])
        out = []
        for spec, fn in tables:
            s = self.silver_table_stream()
            out.append(self.start_snapshot(spec, fn(s)))
        return out

    def start_anomalies(self, silver: DataFrame | None = None) -> StreamingQuery:
        s = silver if silver is not None else self.silver_table_stream()
        return self.start_append(ANOMALIES, anomalies(s))

    def start_network_health(
        self,
        silver: DataFrame | None = None,
        on_snapshot: Callable[[DataFrame, int], None] | None = None,
    ) -> StreamingQuery:
        s = silver if silver is not None else self.silver_table_stream()
        return self.start_snapshot(
            NETWORK_HEALTH, network_health(s), on_snapshot
        )

    # whole flows ------------------------------------------------------------
    def run_star(self, messages: DataFrame) -> list[StreamingQuery]:
        """Bronze, silver, the three dimensions and the fact, in that order."""
        queries = [self.start_bronze(messages), self.start_silver()]
        queries += self.start_dimensions()
        queries.append(self.start_fact())
        return queries

    # reading ----------------------------------------------------------------
    def read_append(self, spec: TableSpec, schema) -> DataFrame:
        return table_scan(self.spark, self.table(spec).path, schema)

    def read_snapshot(self, spec: TableSpec, schema=None) -> DataFrame:
        return read_snapshot(self.spark, self.table(spec).path, schema)
