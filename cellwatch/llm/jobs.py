"""Jobs over a folder of Parquet tables: each takes a session and the folder and returns a DataFrame."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.llm import (
    contamination,
    filter_audit,
    packing,
    personal_data,
    quality,
    repeats,
    rules,
    secrets,
    simhash,
    token_counts,
    warc,
)
from cellwatch.llm.common import bind, read_table

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"


def tokenizer(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def training_part(key: str = "doc_id") -> Column:
    """True for the four fifths of the rows that a model may learn from."""
    return F.crc32(F.col(key).cast("string")) % 5 != 0


def token_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2048."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, tokenizer(WORD_VOCABULARY)).drop("text")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document cut into unpadded sequences of at most 1024 tokens, with a checksum of their ids."""
    docs = read_table(spark, tables_dir, "documents")
    packed = packing.pack(docs, tokenizer(BYTE_VOCABULARY))
    return packed.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def quality_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> quality.QualityModel:
    """The quality model learned from the labelled documents outside the held-out fifth."""
    labels = read_table(spark, tables_dir, "labels").where(training_part())
    return quality.train(docs, labels)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = quality.score(docs, quality_model(spark, docs, tables_dir))
    return scored.select("doc_id", (~training_part()).alias("held_out"), "score", "predicted")


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule metrics and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    judged = rules.apply_rules(docs).select("doc_id", "rule_report.*").select("*", "metrics.*")
    further = ["n_lines", "n_stop_words", "failed_rules"]
    return judged.drop("metrics").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", *further
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents repeat: one row per document and item."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = contamination.find_leaks(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))


def span_report(spans: Column, base: Column, kinds: Iterable[str]) -> Column:
    """Counts of the ``base`` spans by kind, a digest of them, and all ``spans``, as a struct.

    Spans are written as kind:start:end, joined by commas.
    """
    written = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )

    def report(base: Column) -> Column:
        found = F.transform(base, lambda s: s["kind"])
        counts = [
            (F.size(found) - F.size(F.array_remove(found, kind))).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ]
        return F.struct(
            *counts, F.sha2(written(base), 256).alias("base_sha256"), written(spans).alias("spans")
        )

    return bind(base, report)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts per pattern, a digest of their spans, and all spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs, secrets.train(docs)).select("doc_id", "secrets")

    def report(spans: Column) -> Column:
        base = F.filter(spans, lambda s: s["kind"] != secrets.RANDOM)
        return span_report(spans, base, secrets.PATTERNS)

    return found.select("doc_id", bind(F.col("secrets"), report).alias("report")).select(
        "doc_id", "report.*"
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts per pattern, a digest of their spans, and all spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.train(spark))

    def report(spans: Column) -> Column:
        return span_report(spans, F.filter(spans, lambda s: s["score"].isNull()), personal_data.KINDS)

    return found.select("doc_id", bind(F.col("personal_data"), report).alias("report")).select(
        "doc_id", "report.*"
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    groups = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to normalised WARC archives and read back by its offset."""
    archives = warc.archive_pages(read_table(spark, tables_dir, "pages"))
    return warc.read_archives(archives).drop("url")


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is left without its repeated 200-byte strings."""
    kept = repeats.drop_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five corpus filters remove in every order, for each language."""
    docs = read_table(spark, tables_dir, "documents")
    return filter_audit.audit_filters(docs, read_table(spark, tables_dir, "labels"))
