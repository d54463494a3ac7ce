"""Named streaming tables: location, checkpoint, tier, description, generation.

A table lives under ``<root>/<name>``. Its data and checkpoint belong to a
generation; dropping the table retires the generation, and the next run
starts a fresh one with an empty checkpoint, so data and progress are
always reset together. Dropping deletes a generation that the same process
created; older ones stay on storage until an operator purges them.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.session import remove_dir
from cellwatch.sources.tables import read_if_exists


@dataclass(frozen=True)
class TableSpec:
    """A table of the layered flow with its tier and description."""

    name: str
    tier: str
    comment: str


# Generation folders created by this process; only these are ever deleted.
_CREATED: set[str] = set()

_GEN_SCHEMA = "seq long, generation string, state string"


class StreamTable:
    """One named table under a root folder."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.root = root.rstrip("/")
        self.spec = spec
        self._live: str | None = None

    @property
    def base(self) -> str:
        return f"{self.root}/{self.spec.name}"

    def _log(self) -> DataFrame | None:
        return read_if_exists(
            lambda: self.spark.read.schema(_GEN_SCHEMA).json(f"{self.base}/_generations")
        )

    def _append_log(self, generation: str, state: str) -> None:
        log = self._log()
        seq = 0 if log is None else log.count()
        self.spark.createDataFrame(
            [(seq, generation, state)], _GEN_SCHEMA
        ).coalesce(1).write.mode("append").json(f"{self.base}/_generations")

    def current_generation(self) -> str | None:
        """The live generation, or None when the table does not exist."""
        log = self._log()
        if log is None:
            return None
        last = log.orderBy(F.col("seq").desc()).limit(1).collect()
        if not last or last[0]["state"] != "live":
            return None
        return last[0]["generation"]

    def ensure(self) -> str:
        """The live generation, creating one (and its metadata) if needed.

        The answer is remembered by this handle; one writer owns a table.
        """
        if self._live is not None:
            return self._live
        gen = self.current_generation()
        if gen is None:
            gen = self._create()
        self._live = gen
        return gen

    def _create(self, rows: DataFrame | None = None) -> str:
        """A new live generation with its metadata, holding ``rows`` from the start if given."""
        gen = f"gen-{uuid.uuid4().hex[:12]}"
        _CREATED.add(f"{self.base}/{gen}")
        if rows is not None:
            rows.write.parquet(f"{self.base}/{gen}/data")
        self._append_log(gen, "live")
        meta = {"name": self.spec.name, "tier": self.spec.tier, "comment": self.spec.comment}
        self.spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(
            1
        ).write.mode("ignore").text(f"{self.base}/{gen}/_table")
        return gen

    def replace(self, rows: DataFrame) -> None:
        """Put ``rows``, which may be read from the table itself, in place of what it holds.

        Readers see the old rows until the new ones are complete. The old generation then
        goes with its checkpoint, so a stream that fills the table starts from the beginning.
        """
        old = self.current_generation()
        self._live = self._create(rows)
        if old is not None:
            self._delete(f"{self.base}/{old}")

    def exists(self) -> bool:
        return self.current_generation() is not None

    def drop(self) -> None:
        """Drop the table together with its checkpoint (DROP TABLE IF EXISTS)."""
        gen = self.current_generation()
        if gen is not None:
            self._append_log(gen, "dropped")
            self._delete(f"{self.base}/{gen}")
        self._live = None

    def _delete(self, folder: str) -> None:
        """Delete a generation's data and checkpoint if this process created it."""
        if folder in _CREATED:
            remove_dir(self.spark, folder)
            _CREATED.discard(folder)

    @property
    def path(self) -> str:
        return f"{self.base}/{self.ensure()}/data"

    @property
    def checkpoint(self) -> str:
        return f"{self.base}/{self.ensure()}/checkpoint"

    def metadata(self) -> dict:
        gen = self.ensure()
        return json.loads(self.spark.read.text(f"{self.base}/{gen}/_table").first()[0])
