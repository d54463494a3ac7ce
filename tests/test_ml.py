"""Classifier building blocks: SMOTE invariants, split and cap laws, metrics, indexing."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from cellwatch.ml import features


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up feature rows: three classes of 300, 40 and 1 rows, plus repeats."""
    rng = random.Random(7)
    rows = []
    for label, n, centre in ((0.0, 300, -70.0), (1.0, 40, -100.0), (2.0, 1, -90.0)):
        for _ in range(n):
            rows.append((label, [centre + rng.uniform(-10, 10), rng.uniform(0, 1), rng.uniform(20, 100),
                                 float(rng.randint(0, 4)), rng.uniform(1, 10)]))
    rows += rows[:5]
    return spark.createDataFrame(rows, "label double, features array<double>")


def _brute_knn(points, i, k):
    d = np.sqrt(((points - points[i]) ** 2).sum(axis=1))
    d[i] = np.inf
    order = np.lexsort((np.arange(len(points)), d))
    return d[order[k - 1]]


def test_indexing_by_frequency_then_value(spark):
    rows = [("b",), ("a",), ("c",), ("c",), ("a",), ("d",)]
    df = spark.createDataFrame(rows, "Region string")
    model = features.indexer(["Region"], ["RegionIndex"]).fit(df)
    labels = list(model.labelsArray[0])
    assert labels == ["a", "c", "b", "d"]
    freq = {r.value: (r.frequency, r["index"]) for r in features.index_frequencies(df, labels, "Region").collect()}
    assert freq == {"a": (2, 0.0), "c": (2, 1.0), "b": (1, 2.0), "d": (1, 3.0)}
