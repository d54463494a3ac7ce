"""Hard-negative mining in an inverted multi-index.

For an anchor and one of its positives, hard negatives are rows of other labels that score
high, but clearly below the positive. Two codebooks, one for each half of the vectors,
cut the space into cells. An anchor visits cells from the highest bound on their scores
down and stops once every window of scores it looks for is certified: full, with nothing
better left to come. The search is exact whatever the codebooks are; good ones only make
it stop sooner.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellwatch.llm.common import materialise

# Rows that the codebooks are fitted on, at most; every row is indexed.
SAMPLE_ROWS = 10_000
# Rows of a cell that the number of codewords aims at, and most codewords of one half.
CELL_ROWS = 1_000
MOST_CODEWORDS = 64
# Rows of a shard, about: what one task holds in memory, beside a block of anchors.
SHARD_ROWS = 16_384
ANCHORS_PER_BLOCK = 256

ALL_SCORES = (-(2**63) + 1, 2**63 - 1)
WINDOWS = "array<struct<positive_id:bigint,positive_score:bigint,low:bigint,high:bigint>>"
FOUND = "anchor bigint, anchor_id bigint, positive_id bigint, positive_score bigint, id bigint, score bigint"


def integer_vectors(
    rows: DataFrame, anchor: Column, key: str, vector: str, label: str, scale: int
) -> DataFrame:
    """(id, label, asked, codes) of the rows that take part; components as floor(scale * x)."""
    unfit = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf)
    values = F.col(vector).cast("array<double>")
    fit = F.col(key).isNotNull() & F.col(label).isNotNull() & values.isNotNull() & ~F.exists(values, unfit)
    return rows.where(fit).select(
        F.col(key).cast("long").alias("id"),
        F.col(label).cast("long").alias("label"),
        anchor.alias("asked"),
        F.transform(values, lambda x: F.floor(x * scale)).alias("codes"),
    )


def with_cells(points: DataFrame, rows: int, size: int) -> DataFrame:
    """Add ``first`` and ``second``: the nearest codeword of each half of the vector."""
    count = min(max(round(math.sqrt(rows / CELL_ROWS)), 2), MOST_CODEWORDS)
    cut = (size + 1) // 2
    halves = {"first": F.slice("codes", 1, cut), "second": F.slice("codes", cut + 1, max(size - cut, 1))}
    sample = points.orderBy(F.xxhash64("id", "row"), "row").limit(SAMPLE_ROWS).persist()
    try:
        for name, half in halves.items():
            vectors = array_to_vector(half.cast("array<double>"))
            search = KMeans(k=count, maxIter=10, seed=1, featuresCol=f"{name}_half", predictionCol=name)
            model = search.fit(sample.select(vectors.alias(f"{name}_half")))
            points = model.transform(points.withColumn(f"{name}_half", vectors)).drop(f"{name}_half")
    finally:
        sample.unpersist()
    return points


def build_shards(points: DataFrame, rows: int, size: int) -> DataFrame:
    """The index: one row per shard, with its rows sorted by cell, as packed 64-bit integers.

    Shards are ranges of cells of about equal size, so neighbouring cells stay together
    and a crowded cell is split.
    """
    tasks = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = max(math.ceil(rows / SHARD_ROWS), min(2 * tasks, math.ceil(rows / CELL_ROWS)))
    columns = ("first", "second", "id", "label")
    ranged = with_cells(points, rows, size).repartitionByRange(
        shards, "first", "second", F.xxhash64("row")
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not sum(b.num_rows for b in batches):
            return
        table = pa.Table.from_batches(batches)
        values = {c: table[c].to_numpy().astype(np.int64) for c in columns}
        codes = table["codes"].combine_chunks().flatten().to_numpy().reshape(len(table), size)
        order = np.lexsort((values["second"], values["first"]))
        packed = [values[c][order].tobytes() for c in columns] + [codes[order].tobytes()]
        yield pa.RecordBatch.from_arrays([pa.array([p], pa.binary()) for p in packed], [*columns, "codes"])

    schema = ", ".join(f"{c} binary" for c in (*columns, "codes"))
    packed = ranged.select(*columns, "codes").mapInArrow(pack, schema)
    return materialise(packed.withColumn("shard", F.spark_partition_id()), "index_shards")


class Shard:
    """Cells of one shard, with the centre and radius of every codeword in each half."""

    def __init__(self, packed: dict[str, bytes]):
        read = lambda name: np.frombuffer(packed[name], np.int64)
        self.ids, self.labels = read("id"), read("label")
        codes = read("codes").reshape(len(self.ids), -1)
        self.codes, self.values = codes, codes.astype(np.float64)
        self.largest = np.abs(self.values).max()
        cut = (codes.shape[1] + 1) // 2
        self.halves = []
        for name, part in (("first", codes[:, :cut]), ("second", codes[:, cut:])):
            words, member = np.unique(read(name), return_inverse=True)
            part = part.astype(np.float64)
            centres = np.stack([part[member == i].mean(axis=0) for i in range(len(words))])
            away = np.linalg.norm(part - centres[member], axis=1)
            radii = np.array([away[member == i].max() for i in range(len(words))])
            self.halves.append((centres, radii, member))
        pairs = self.halves[0][2] * len(self.halves[1][1]) + self.halves[1][2]
        cells, starts = np.unique(pairs, return_index=True)
        ends = np.append(starts[1:], len(pairs))
        self.cells = {c: slice(a, b) for c, a, b in zip(cells.tolist(), starts.tolist(), ends.tolist())}

    def visit(self, anchor: np.ndarray) -> Iterator[tuple[float, slice]]:
        """(bound, rows) of every cell, highest bound on its scores first."""
        cut = self.halves[0][0].shape[1]
        bounds = [
            centres @ half + np.linalg.norm(half) * radii
            for half, (centres, radii, _) in zip((anchor[:cut], anchor[cut:]), self.halves)
        ]
        order = [np.argsort(-b) for b in bounds]
        left, right = (b[o].tolist() for b, o in zip(bounds, order))
        heap = [(-left[0] - right[0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            if j + 1 < len(right):
                heapq.heappush(heap, (-left[i] - right[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(left):
                heapq.heappush(heap, (-left[i + 1] - right[0], i + 1, 0))
            rows = self.cells.get(int(order[0][i]) * len(right) + int(order[1][j]))
            if rows:
                yield -bound * (1 + 1e-9) + 1 if bound < 0 else -bound * (1 - 1e-9) + 1, rows

    def search(self, anchor: dict, same: bool, want: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(window, ids, scores): the ``want`` best rows of the shard inside each window.

        Only rows with the anchor's label count if ``same``, else only those with another.
        """
        whole = np.array(anchor["codes"], np.int64)
        own = whole.astype(np.float64)
        # Sums of doubles are exact below 2^53, and much faster than those of integers.
        exact = self.largest * np.abs(own).max() * len(own) < 2**53
        windows = anchor["windows"]
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in windows]
        floors = [w["low"] for w in windows]
        for bound, rows in self.visit(own):
            if exact and all(bound < floor for floor in floors):
                break
            scores = self.values[rows] @ own if exact else self.codes[rows] @ whole
            asked = (self.labels[rows] == anchor["label"]) == same
            asked &= self.ids[rows] != anchor["id"]
            likely = np.flatnonzero(asked & (scores >= min(floors)))
            scores, ids = scores[likely].astype(np.int64), self.ids[rows][likely]
            for w, window in enumerate(windows):
                inside = (scores >= floors[w]) & (scores <= window["high"])
                if not inside.any():
                    continue
                found = np.r_[best[w][0], ids[inside]], np.r_[best[w][1], scores[inside]]
                top = np.lexsort((found[0], -found[1]))[:want]
                best[w] = found[0][top], found[1][top]
                if len(top) == want:
                    floors[w] = int(best[w][1][-1])
        for w, (ids, scores) in enumerate(best):
            yield w, ids, scores


def search_index(anchors: DataFrame, shards: DataFrame, same: bool, want: int) -> DataFrame:
    """The ``want`` best rows for every window of every anchor, ranked from 1.

    Anchors travel in blocks, one copy per shard; shards move once. Every shard names its
    own best rows, and the ranks of all shards together decide.
    """
    spark = anchors.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(math.ceil(anchors.count() / ANCHORS_PER_BLOCK), 1)
    blocked = anchors.groupBy(F.pmod(F.xxhash64("row"), F.lit(blocks)).alias("block")).agg(
        F.collect_list(F.struct("row", "id", "label", "codes", "windows")).alias("anchors")
    )
    last = shards.agg(F.max("shard")).first()[0]
    copies = blocked.select("anchors", F.explode(F.sequence(F.lit(0), F.lit(last))).alias("shard"))
    pairs = copies.repartition(tasks, "shard").join(shards.repartition(tasks, "shard"), "shard")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, shard = None, None
        for batch in batches:
            for i in range(batch.num_rows):
                pair = batch.slice(i, 1)
                if pair.column("shard")[0].as_py() != number:
                    number = pair.column("shard")[0].as_py()
                    shard = Shard({c: pair.column(c)[0].as_py() for c in ("first", "second", "id", "label", "codes")})
                out = []
                for anchor in pair.column("anchors")[0].as_py():
                    for w, ids, scores in shard.search(anchor, same, want):
                        window = anchor["windows"][w]
                        head = (anchor["row"], anchor["id"], window["positive_id"], window["positive_score"])
                        out += [(*head, *row) for row in zip(ids.tolist(), scores.tolist())]
                columns = zip(*out) if out else [[]] * 6
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    names = [field.split()[0] for field in FOUND.split(", ")]
    order = Window.partitionBy("anchor", "positive_id", "positive_score").orderBy(F.desc("score"), "id")
    found = pairs.select("shard", "anchors", "first", "second", "id", "label", "codes").mapInArrow(search, FOUND)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= want)


def mine_hard_negatives(
    vectors: DataFrame,
    anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    low_percent: int = 30,
    high_percent: int = 90,
    scale: int = 256,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """Hard negatives of every row for which ``anchor`` holds, for each of its positives.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.
    A score is the inner product of integer vectors, floor(``scale`` * x); equal scores
    go by the smaller key. Positives are the best ``positives`` other rows of the
    anchor's label. Negatives are the best ``negatives`` rows of other labels that score
    between ``low_percent`` and ``high_percent`` of the positive. Anchors without a
    positive or a row in that window have no result.

    ``key`` and ``label`` are integers. Rows without a key, label or vector, or with a
    NULL or non-finite component, take no part; shorter vectors are filled up with zeros.
    Rows that repeat a key are candidates of their own, but never for that key. Scores
    are 64-bit integers and wrap beyond them.
    """
    spark = vectors.sparkSession
    known = integer_vectors(vectors, anchor, key, vector, label, scale)
    points = materialise(known.withColumn("row", F.monotonically_increasing_id()), "vectors")
    rows, size = points.agg(F.count("*"), F.greatest(F.max(F.size("codes")), F.lit(2))).first()
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not rows:
        return spark.createDataFrame([], result)
    filled = F.concat("codes", F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("codes")))
    shards = build_shards(points.withColumn("codes", filled), rows, size)
    everything = F.array(F.struct(F.lit(None), F.lit(None), *map(F.lit, ALL_SCORES))).cast(WINDOWS)
    anchors = points.where("asked").withColumn("codes", filled)
    best = search_index(anchors.withColumn("windows", everything), shards, True, positives)
    window = F.struct(
        F.col("id").alias("positive_id"),
        F.col("score").alias("positive_score"),
        F.ceil(F.col("score") * low_percent / 100).alias("low"),
        F.floor(F.col("score") * high_percent / 100).alias("high"),
    )
    windows = best.groupBy(F.col("anchor").alias("row")).agg(F.collect_list(window).alias("windows"))
    asked = materialise(anchors.join(windows, "row"), "score_windows")
    hard = search_index(asked, shards, False, negatives)
    return hard.select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
