"""Repeated byte strings across documents, by merging Burrows-Wheeler orders.

A string of 200 bytes always contains the smallest hash of its 32-byte substrings, its
anchor. Equal strings have equal anchors at equal places, so only the surroundings of
anchors that occur twice can hold a repeat. These surroundings, aligned at their anchor,
are merged like the Burrows-Wheeler transforms of shards: the order starts shard after
shard, each round refines the interleave by one more byte to the left, and the lengths of
common prefixes follow from those of the round before. No suffix is sorted again, and
neighbours with 200 bytes in common are the repeated intervals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.llm.common import counted, materialise

LENGTH = 200  # bytes of a repeated string
GRAM = 32  # bytes of an anchor
BEFORE = LENGTH - GRAM  # bytes of surroundings before the anchor
WIDTH = BEFORE + LENGTH
STARTS = BEFORE + 1  # strings around an anchor, by their first byte
PAD = b"\xff"  # never occurs in UTF-8, so padded strings never match whole ones
# Strings whose anchors are looked for at once, which bounds the memory for a long text.
BLOCK = 1 << 20
# Surroundings merged by one task at a time.
TASK_ROWS = 20_000
# An anchor with more surroundings than this is split over tasks, by bands of string starts:
# first of 13 neighbouring starts, then of one.
CROWD = 100_000
BANDS = (13, 1)

FACTORS = [
    np.uint64(f)
    for f in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)
]


def sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (np.minimum or np.maximum) over every window of ``width`` values."""
    out, size = values, 1
    while 2 * size <= width:
        out = pick(out[:-size], out[size:])
        size *= 2
    count = len(values) - width + 1
    return pick(out[:count], out[width - size : width - size + count])


def anchors(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Position and hash of the anchors of all 200-byte strings in ``data``."""
    parts = [(np.empty(0, np.int64), np.empty(0, np.uint64))]
    for start in range(0, len(data) - LENGTH + 1, BLOCK):
        at, hashes = _block_anchors(data[start : start + BLOCK + LENGTH - 1])
        parts.append((at + start, hashes))
    at, hashes = (np.concatenate(p) for p in zip(*parts))
    # Neighbouring blocks may name the same anchor.
    at, first = np.unique(at, return_index=True)
    return at, hashes[first]


def _block_anchors(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    count = len(data) - GRAM + 1
    eights = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,)).astype(np.uint64)
    hashes = np.zeros(count, np.uint64)
    for i, factor in enumerate(FACTORS):
        hashes ^= eights[8 * i : 8 * i + count]
        hashes *= factor
        hashes ^= hashes >> np.uint64(32)
    least = sliding(hashes, STARTS, np.minimum)
    edge = np.zeros(BEFORE, np.uint64)
    at = np.flatnonzero(sliding(np.concatenate([edge, least, edge]), STARTS, np.maximum) == hashes)
    return at, hashes[at]


def surroundings(data: bytes, at: list[int]) -> Iterator[bytes]:
    """The bytes around each anchor that its strings can reach, padded at the text's ends."""
    padded = PAD * BEFORE + data + PAD * LENGTH
    return (padded[p : p + WIDTH] for p in at)


def joined_runs(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping and touching runs, in ascending order, as one each."""
    new = np.r_[True, first[1:] > last[:-1] + 1][: len(first)]
    return first[new], last[np.r_[new[1:], True][: len(last)]]


def merge_orders(rows: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """For aligned ``rows`` of bytes, whether the string at each start occurs in another row.

    ``groups`` numbers the anchor of each row in ascending order; only rows of one
    group are compared.
    """
    count = len(rows)
    columns = np.ascontiguousarray(rows.T)
    order = np.arange(count)
    common = np.zeros(count + 1, np.int32)  # bytes shared with the row before in the order
    base = groups.astype(np.int64) << 8
    repeated = np.zeros((count, STARTS), bool)
    for column in range(WIDTH - 1, -1, -1):
        keys = base + columns[column][order]
        moved = np.argsort(keys, kind="stable")
        keys = keys[moved]
        same = np.flatnonzero(keys[1:] == keys[:-1]) + 1
        low, high = moved[same - 1] + 1, moved[same]
        shared = common[high]
        far = np.flatnonzero(low < high)
        if len(far):
            spans = np.stack([low[far], high[far] + 1], axis=1).ravel()
            shared[far] = np.minimum.reduceat(common, spans)[::2]
        common = np.zeros(count + 1, np.int32)
        common[same] = shared + 1
        order = order[moved]
        if column < STARTS:
            hits = np.flatnonzero(common[:count] >= LENGTH)
            repeated[order[hits], column] = True
            repeated[order[hits - 1], column] = True
    return repeated


AROUND = "doc binary, at long, anchor long, lone boolean, bytes binary"
MARKS = "doc binary, first long, last long"


def _find_anchors(docs: DataFrame) -> DataFrame:
    """(doc, at, last, anchor, around, times): every anchor with a digest of its surroundings.

    Surroundings that a text holds several times are listed once, with their number. All
    strings around them are repeats, which follow as runs (``at`` to ``last``) without an
    anchor: a text that repeats one character gives two rows instead of one per byte.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for batch in batches:
            for i, data in enumerate(batch.column(1).to_pylist()):
                at, anchor = anchors(data)
                digests = map(xxhash.xxh64_intdigest, surroundings(data, at.tolist()))
                around = np.fromiter(digests, np.uint64, len(at))
                _, one, kind, times = np.unique(around, return_index=True, return_inverse=True, return_counts=True)
                copies = at[times[kind] > 1]
                first, last = joined_runs(copies - BEFORE, copies)
                rest = len(first)
                nothing = pa.nulls(rest, pa.int64())
                whole = lambda values: pa.array(values.astype(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(np.full(len(one) + rest, i))),
                        whole(np.r_[at[one], first]),
                        pa.concat_arrays([pa.nulls(len(one), pa.int64()), whole(last)]),
                        pa.concat_arrays([whole(anchor[one].view(np.int64)), nothing]),
                        pa.concat_arrays([whole(around[one].view(np.int64)), nothing]),
                        pa.concat_arrays([whole(times), nothing]),
                    ],
                    names=["doc", "at", "last", "anchor", "around", "times"],
                )

    return docs.mapInArrow(find, "doc binary, at long, last long, anchor long, around long, times long")


def _fetch(wanted: DataFrame) -> DataFrame:
    """Surroundings of the wanted anchors, from (doc, data, places)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, at, anchor, lone, text = [], [], [], [], []
            for i, (data, places) in enumerate(
                zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())
            ):
                positions = [p["at"] for p in places]
                row.extend([i] * len(places))
                at.extend(positions)
                anchor.extend(p["anchor"] for p in places)
                lone.extend(p["lone"] for p in places)
                text.extend(surroundings(data, positions))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(row, pa.int64())),
                    pa.array(at, pa.int64()),
                    pa.array(anchor, pa.int64()),
                    pa.array(lone, pa.bool_()),
                    pa.array(text, pa.binary()),
                ],
                names=["doc", "at", "anchor", "lone", "bytes"],
            )

    return wanted.mapInArrow(cut, AROUND)


def _merge(rows: pd.DataFrame) -> pd.DataFrame:
    """Runs of repeated strings around the anchors whose surroundings are unique."""
    rows = rows.sort_values("anchor", kind="stable")
    table = np.frombuffer(b"".join(rows["bytes"]), np.uint8).reshape(-1, WIDTH)
    groups = np.cumsum(np.r_[0, np.diff(rows["anchor"].to_numpy()) != 0])
    repeated = merge_orders(table, groups) & rows["lone"].to_numpy()[:, None]
    edges = np.diff(np.pad(repeated, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, first = np.nonzero(edges == 1)
    end = np.nonzero(edges == -1)[1]
    start = rows["at"].to_numpy()[row] - BEFORE
    return pd.DataFrame(
        {"doc": rows["doc"].to_numpy()[row], "first": start + first, "last": start + end - 1}
    )


def _split_crowds(around: DataFrame) -> DataFrame:
    """Runs of repeated strings around anchors with too many surroundings for one task.

    Neighbouring strings form a band. Bands that occur as a whole more than once repeat all
    their strings, those whose common core is unique repeat none, and only the others are
    cut into narrower bands. Every step counts by hash, so no group meets in one task.
    """
    found = []
    rows, size = around.withColumn("low", F.lit(0)), STARTS
    for width in BANDS:
        low = F.explode(F.sequence(F.col("low"), F.col("low") + (size - width), F.lit(width)))
        core = F.substring("bytes", F.col("low") + width, F.lit(LENGTH - width + 1))
        whole = F.substring("bytes", F.col("low") + 1, F.lit(LENGTH + width - 1))
        bands = materialise(
            rows.select("doc", "at", "anchor", "lone", "bytes", low.alias("low")).select(
                "doc", "at", "anchor", "lone", "low",
                F.xxhash64(core).alias("core"), F.xxhash64(whole).alias("whole"),
            ),
            "bands",
        )
        group = ["anchor", "low", "core"]
        kinds = counted(
            bands.groupBy(*group, "whole").agg(
                F.count("*").alias("n"), F.min(F.struct("doc", "at", "lone")).alias("one")
            ),
            "band_kinds",
        )
        copies = bands.where("lone").join(kinds.where("n > 1").select(*group, "whole"), [*group, "whole"])
        start = F.col("at") - BEFORE + F.col("low")
        found.append(copies.select("doc", start.alias("first"), (start + width - 1).alias("last")))
        mixed = counted(
            kinds.groupBy(*group).agg(F.count("*").alias("kinds")).where("kinds > 1"), "mixed_bands"
        )
        unsure = kinds.join(mixed, group).select(
            "one.doc", "one.at", "anchor", "low", (F.col("one.lone") & (F.col("n") == 1)).alias("lone")
        )
        rows = unsure.join(
            around.select("doc", "at", "bytes").dropDuplicates(["doc", "at"]), ["doc", "at"]
        )
        size = width
    return found[0].unionByName(found[1])


def remove(data: bytes, marks: list[dict]) -> tuple[bytes, int]:
    """``data`` without its repeated strings, and the number of runs removed."""
    end = len(data) - LENGTH
    kept, reached, runs = [], 0, 0
    for first, last in sorted((mark["first"], mark["last"]) for mark in marks):
        # Strings beyond the text's ends are padded and match each other only.
        low, high = max(0, first), min(last, end)
        if low > high:
            continue
        if low > reached or not runs:
            kept.append(data[reached:low])
            runs += 1
        reached = max(reached, high + LENGTH)
    return b"".join([*kept, data[reached:]]), runs


def find_repeats(texts: DataFrame, crowd: int = CROWD) -> DataFrame:
    """(doc, marks): per document, where 200-byte strings start that occur elsewhere too.

    ``texts`` has ``doc`` (binary, naming one text) and ``data`` (binary). A mark is a run
    of string starts, ``first`` to ``last``. Surroundings that occur as a whole more than
    once need no comparison and stand in for each other, so copies collapse before the
    merge. Anchors with more than ``crowd`` different surroundings are split over tasks.
    """
    source = texts.where(F.octet_length("data") >= LENGTH)
    everything = materialise(_find_anchors(source), "anchors")
    within = everything.where("anchor IS NULL").select("doc", F.col("at").alias("first"), "last")
    found = everything.where("anchor IS NOT NULL").drop("last")
    again = counted(
        found.groupBy("anchor").agg(F.sum("times").alias("n")).where("n > 1").select("anchor"),
        "repeated_anchors",
    )
    shared = materialise(found.join(again, "anchor"), "shared_anchors")

    kinds = counted(
        shared.groupBy("anchor", "around").agg(
            F.sum("times").alias("n"), F.min(F.struct("doc", "at")).alias("one")
        ),
        "anchor_kinds",
    )
    copies = shared.join(kinds.where("n > 1").select("anchor", "around"), ["anchor", "around"])
    whole = copies.select("doc", (F.col("at") - BEFORE).alias("first"), F.col("at").alias("last"))

    mixed = counted(
        kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1"), "mixed_anchors"
    )
    wanted = (
        kinds.join(mixed.select("anchor"), "anchor")
        .select("one.doc", F.struct("one.at", "anchor", (F.col("n") == 1).alias("lone")).alias("place"))
        .groupBy("doc")
        .agg(F.collect_list("place").alias("places"))
    )
    around = materialise(_fetch(source.join(wanted, "doc")), "surroundings")
    crowded = mixed.where(F.col("kinds") > crowd).select("anchor")
    marks = whole.unionByName(within)
    if not crowded.isEmpty():
        marks = marks.unionByName(_split_crowds(around.join(crowded, "anchor", "left_semi")))
        around = around.join(crowded, "anchor", "left_anti")
    tasks = around.count() // TASK_ROWS + 1
    merged = (
        around.withColumn("task", F.pmod(F.xxhash64("anchor"), F.lit(tasks)))
        .repartition(tasks, "task")
        .groupBy("task")
        .applyInPandas(_merge, MARKS)
    )
    listed = marks.unionByName(merged).groupBy("doc").agg(
        F.collect_list(F.struct("first", "last")).alias("marks")
    )
    return materialise(listed, "repeats")


def drop_repeats(
    docs: DataFrame, key: str = "doc_id", text: str = "text", crowd: int = CROWD
) -> DataFrame:
    """Every row's bytes without strings of 200 bytes that also start anywhere else.

    Returns ``key``, n_bytes, kept (binary), n_spans (maximal removed runs). Strings never
    cross documents and are judged on the input. Every row is a document of its own, with
    or without a key, so repeated rows lose all that they repeat. NULL counts as empty, and
    texts under 200 bytes stay whole.
    """
    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    name = F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")
    texts = docs.select(F.col(key).alias("key"), data.alias("data"), name.alias("name"))
    doc = F.unhex(F.md5(F.concat("name", F.lit(b"\x00"), "data")))
    texts = texts.select("key", "data", doc.alias("doc"))
    marks = find_repeats(texts.select("doc", "data"), crowd)
    rows = texts.join(marks, "doc", "left").select("key", "data", "marks")
    key_type = rows.schema["key"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            done = [
                remove(t, m) if m else (t, 0) for t, m in zip(texts, batch.column(2).to_pylist())
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(t) for t in texts], pa.int64()),
                    pa.array([kept for kept, _ in done], pa.binary()),
                    pa.array([runs for _, runs in done], pa.int64()),
                ],
                names=[key, "n_bytes", "kept", "n_spans"],
            )

    return rows.mapInArrow(cut, f"`{key}` {key_type}, n_bytes long, kept binary, n_spans long")
