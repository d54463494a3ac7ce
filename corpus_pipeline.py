"""Training corpus pipeline: from raw documents to packed token sequences.

Every stage takes the documents that the one before kept. Results are written to the
shared folder between stages, so a lost executor never reaches back across one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.llm import contamination, jobs, packing, quality, secrets, simhash
from cellwatch.llm.common import materialise, read_table


def _restore(judged: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from rows that were judged beside their text."""
    return judged.select(*[F.col(f"row.`{c}`") for c in docs.columns])


def _rows(docs: DataFrame) -> DataFrame:
    """Whole rows packed away, so that an operator's columns can't clash with theirs."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text")


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; texts without words are judged too.

    The classifier learns from every labelled document: none is held out, as nothing is measured here.
    """
    model = quality.train(docs, read_table(spark, tables_dir, "labels"))
    return _restore(quality.score(_rows(docs), model).where("predicted = 1"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the least id.

    Documents are told apart by id and text, so others with the same id stay. Those
    without an id come last, and equal rows count as one.
    """
    row = F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("hash"),
        F.length("text").alias("length"),
    )
    told = docs.withColumn("__row", row)
    groups = simhash.near_duplicates(told, shingle=3, distance=3, key="__row")
    copies = groups.where("__row != component_id").select("__row")
    kept = told.join(copies, "__row", "left_anti").dropDuplicates(["__row"])
    return kept.select(*[F.col(f"`{c}`") for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat a benchmark item."""
    benchmark = read_table(spark, tables_dir, "benchmark")
    return _restore(contamination.find_leaks(_rows(docs), benchmark).where("size(leaks) = 0"), docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask secrets inside the texts; every document stays."""
    return secrets.redact(docs, secrets.train(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences of at most 1024 ids, without padding, one document each."""
    return packing.pack(docs, jobs.tokenizer(jobs.BYTE_VOCABULARY))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_quality),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir`` and return the packed sequences."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, tables_dir), name)
    return docs
