"""Hard negatives against brute force over small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellwatch.llm import hard_negatives

ROWS = "vec_id long, embedding array<float>, label int, rank string, id string"


def brute_force(rows, anchors, positives=5, negatives=10):
    known = [
        (k, np.floor(256 * np.array(v, np.float32).astype(np.float64)).astype(np.int64), label)
        for k, v, label, *_ in rows
        if k is not None and v is not None and label is not None and None not in v and np.isfinite(v).all()
    ]
    size = max(len(v) for _, v, _ in known)
    known = [(k, np.pad(v, (0, size - len(v))), label) for k, v, label in known]
    out = []
    for anchor, own, label in known:
        if anchor % anchors:
            continue
        scores = sorted((-int(v @ own), k, other) for k, v, other in known if k != anchor)
        best = [(-s, k) for s, k, other in scores if other == label][:positives]
        for high, positive in best:
            hard = [(-s, k) for s, k, other in scores if other != label and 30 * high <= -100 * s <= 90 * high]
            out += [(anchor, positive, i, k, high, s) for i, (s, k) in enumerate(hard[:negatives], 1)]
    return sorted(out)


def random_rows(seed: int, count: int, size: int, groups: int):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(groups, size))
    vectors = centres[rng.integers(0, groups, count)] + 0.4 * rng.normal(size=(count, size))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return [(i, v.tolist(), int(rng.integers(0, 4)), "x", "y") for i, v in enumerate(vectors)]


@pytest.mark.parametrize("shard_rows", [hard_negatives.SHARD_ROWS, 100])
def test_negatives_equal_brute_force(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(hard_negatives, "CELL_ROWS", 20)
    rows = random_rows(1, 900, 7, 12)
    rows += [(900 + i, rows[i % 30][1], i % 4, "copy", "y") for i in range(90)]
    rows += [
        (1000, None, 1, "x", "y"), (1010, [float("nan")] * 7, 1, "x", "y"), (1020, [None, 1.0], 1, "x", "y"),
        (1030, [float("inf")] * 7, 1, "x", "y"), (1040, rows[0][1], None, "x", "y"), (None, rows[0][1], 1, "x", "y"),
        (1050, rows[0][1][:3], 1, "x", "y"), (1060, [], 2, "x", "y"), (1070, [0.0] * 7, 3, "x", "y"),
    ]
    table = spark.createDataFrame(rows, ROWS).repartition(3)
    got = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    want = brute_force(rows, 10)
    assert len(want) > 1000
    assert sorted(map(tuple, got.collect())) == want


def test_large_components_are_exact(spark):
    rows = [(i, [float(2**20 + i), float(i % 3)], i % 2, "x", "y") for i in range(40)]
    got = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, ROWS), F.col("vec_id") % 10 == 0, high_percent=100)
    scores = {(r.anchor_id, r.negative_id): r.negative_score for r in got.collect()}
    codes = {k: [int(256 * x) for x in v] for k, v, *_ in rows}
    assert scores
    assert all(s == sum(a * b for a, b in zip(codes[k], codes[n])) for (k, n), s in scores.items())


def test_nothing_to_mine(spark):
    table = spark.createDataFrame([], ROWS)
    assert hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).count() == 0
    empty = spark.createDataFrame([(i, [], i % 2, "x", "y") for i in range(3)], ROWS)
    assert hard_negatives.mine_hard_negatives(empty, F.col("vec_id") == 0).count() == 1
    alone = spark.createDataFrame([(0, [1.0], 1, "x", "y"), (1, None, 2, "x", "y")], ROWS)
    assert hard_negatives.mine_hard_negatives(alone, F.col("vec_id") % 10 == 0).count() == 0
    assert hard_negatives.mine_hard_negatives(alone, F.col("vec_id") == 1).count() == 0
