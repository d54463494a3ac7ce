"""Filter interaction audit: what each corpus filter removes, alone and behind the others.

Word counts come from a sparse document-term matrix. Every task writes its documents as
shards in compressed sparse row form, and the words of all shards make one dictionary of
the whole corpus. Only the words of a shard travel, not those of each document. Row sums
and nonzero counts of the matrix then decide the length and variety filters.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from cellwatch.llm.common import counted, materialise

# Text of a shard, about; a batch of long texts may exceed it.
SHARD_BYTES = 16 << 20

# Filters in reporting order: A short, B monotonous, C shouting, D symbols, E copy.
FILTERS = "ABCDE"
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 3
SYMBOLS = r"[#$%&*|]"


def shard(batches: list[pa.RecordBatch], names: list[str]) -> pa.RecordBatch:
    """One row of the matrix from batches of (row, text)."""
    split = [pc.ascii_split_whitespace(pc.fill_null(b.column(1), "")) for b in batches]
    words = pa.chunked_array([pc.list_flatten(s) for s in split], pa.string())
    lengths = np.concatenate([pc.list_value_length(s).to_numpy() for s in split])
    codes = words.dictionary_encode().combine_chunks()
    # Texts that start or end with white space have an empty word there.
    listed, places = codes.dictionary, codes.indices.to_numpy().astype(np.int64)
    full = pc.binary_length(listed).to_numpy() > 0
    kept = full[places]
    numbers = np.cumsum(full) - 1
    owners = np.repeat(np.arange(len(lengths)), lengths)[kept]
    entries, counts = np.unique(owners << 32 | numbers[places[kept]], return_counts=True)
    ends = np.searchsorted(entries >> 32, np.arange(len(lengths) + 1))
    columns = [
        pa.concat_arrays([b.column(0) for b in batches]),
        *[pa.array(c.astype(np.int32)) for c in (ends, entries & 0xFFFFFFFF, counts)],
        listed.filter(pa.array(full)),
    ]
    lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns]
    return pa.RecordBatch.from_arrays(lists, names=names)


def cut_shards(docs: DataFrame, text: str, shard_bytes: int) -> DataFrame:
    """The matrix in shards of about ``shard_bytes`` of text, each with its own ``words``."""
    columns = [F.col(f"`{c}`") for c in docs.columns if c != text]
    source = docs.select(F.struct(*columns).alias("row"), F.col(f"`{text}`").alias("text"))
    schema = StructType().add("rows", ArrayType(source.schema["row"].dataType))
    for name in ("ends", "places", "counts"):
        schema = schema.add(name, ArrayType(IntegerType()))
    schema = schema.add("words", ArrayType(StringType()))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.column(1).nbytes
            if size >= shard_bytes:
                yield shard(held, schema.names)
                held, size = [], 0
        if held:
            yield shard(held, schema.names)

    return source.mapInArrow(cut, schema)


def term_matrix(
    docs: DataFrame, text: str = "text", shard_bytes: int = SHARD_BYTES
) -> tuple[DataFrame, DataFrame]:
    """(matrix, dictionary): the document-term matrix in shards, and its terms.

    Each row of the matrix is one shard: ``rows`` holds the documents' other columns and
    ``ends`` where the entries of each start and end. Entry i stands for the term
    ``terms[places[i]]``, which the document has ``counts[i]`` times. The dictionary has
    each ``word`` of the corpus once, with its ``term``. Words end at ASCII white space
    and keep their case. NULL, empty and blank texts are rows without entries; repeated
    rows get a row each.
    """
    shards = materialise(cut_shards(docs, text, shard_bytes), "term_shards")
    words = materialise(shards.select(F.explode("words").alias("word")).distinct(), "words")
    for seed in itertools.count():
        # Terms are hashes. Should two words ever share one, all are numbered anew.
        number = lambda word: F.xxhash64(word, F.lit(seed))
        dictionary = words.withColumn("term", number("word"))
        if dictionary.groupBy("term").count().where("count > 1").isEmpty():
            terms = F.transform("words", number).alias("terms")
            return shards.select("rows", "ends", "places", "counts", terms), dictionary


def row_totals(matrix: DataFrame) -> DataFrame:
    """The documents' columns with ``n_words`` (row sum) and ``n_distinct`` (nonzero entries)."""

    def totals(row: Column, i: Column) -> Column:
        start, size = F.get("ends", i), F.get("ends", i + 1) - F.get("ends", i)
        own = F.slice("counts", start + 1, size)
        return F.struct(
            row.alias("row"),
            F.aggregate(own, F.lit(0).cast("long"), lambda total, n: total + n).alias("n_words"),
            size.alias("n_distinct"),
        )

    rows = matrix.select(F.explode(F.transform("rows", totals)).alias("total"))
    return rows.select("total.row.*", "total.n_words", "total.n_distinct")


def failed_filters(
    docs: DataFrame, key: str = "doc_id", part: str = "lang", text: str = "text"
) -> DataFrame:
    """(key, part, failed): the letters of the filters that each document fails.

    A: under 200 words. B: fewer than half of the words distinct. C: over 3 % capitals
    A-Z. D: any of ``#$%&*|``. E: the text equals that of a smaller key. Missing texts
    count as empty, and a missing ``part`` as the empty string. A missing key is never
    larger than another, and of rows with equal text and key none is a copy.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    capitals = 100 * F.regexp_count(content, F.lit("[A-Z]"))
    flagged = docs.select(
        F.col(key).alias("key"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        (capitals > MOST_CAPITALS_PERCENT * F.length(content)).alias("shouting"),
        content.rlike(SYMBOLS).alias("symbols"),
        F.unhex(F.sha2(content, 256)).alias("digest"),
        F.col(text).alias("text"),
    )
    matrix, _ = term_matrix(flagged)
    rows = row_totals(matrix)
    first = counted(rows.groupBy("digest").agg(F.min("key").alias("first")), "first_copies")
    failures = {
        "A": F.col("n_words") < LEAST_WORDS,
        "B": 100 * F.col("n_distinct") < LEAST_DISTINCT_PERCENT * F.col("n_words"),
        "C": F.col("shouting"),
        "D": F.col("symbols"),
        "E": F.col("key") > F.col("first"),
    }
    letters = [F.when(fails, F.lit(letter)) for letter, fails in failures.items()]
    failed = F.array_compact(F.array(*letters))
    return rows.join(first, "digest").select("key", "part", failed.alias("failed"))


def interactions(judged: DataFrame) -> DataFrame:
    """Every order of the filters, step by step, for each ``part``.

    ``judged`` has ``part``, ``failed`` (letters), ``good`` and ``toxic`` (booleans).
    Documents are first counted by what they fail, so the orders are tried on at most
    32 x 4 counts for each part. ``shapley`` is what a filter removes in all orders
    together: a document that fails n filters is removed by each in one n-th of them.
    """
    counts = judged.groupBy("part", "failed", "good", "toxic").agg(F.count("*").alias("n"))
    orders = [F.lit(list(order)) for order in itertools.permutations(FILTERS)]
    steps = counts.withColumn("order", F.explode(F.array(*orders))).select(
        "*", F.posexplode("order").alias("place", "filter")
    )
    fails = F.array_contains("failed", F.col("filter"))
    gone = F.arrays_overlap("failed", F.slice("order", F.lit(1), F.col("place")))
    total = lambda condition, n="n": F.sum(F.when(condition, F.col(n)).otherwise(0)).alias
    return (
        steps.withColumn("shares", F.expr(f"n * {len(orders)} div greatest(size(failed), 1)"))
        .groupBy("part", F.array_join("order", "").alias("filter_order"), (F.col("place") + 1).alias("step"))
        .agg(
            total(~gone & ~fails)("kept"),
            total(~gone & fails)("removed"),
            total(gone & fails)("redundant"),
            total(fails & (F.size("failed") == 1))("unique_fails"),
            total(~gone & fails & F.col("good"))("good_lost"),
            total(~gone & fails & F.col("toxic"))("toxic_lost"),
            total(fails, "shares")("shapley"),
        )
    )


def audit_filters(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", part: str = "lang", text: str = "text"
) -> DataFrame:
    """How the filters interact on ``docs``: one row per part, filter order and step.

    ``labels`` (key, quality, toxic) says which documents are good or toxic; those
    without a label are neither, and of repeated labels one that says so is enough.
    Without documents there are no rows.
    """
    marks = labels.groupBy(F.col(key).alias("key")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    judged = failed_filters(docs, key, part, text).join(marks, "key", "left")
    return interactions(judged.fillna(False, ["good", "toxic"]))
