"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.llm.common import counted, materialise


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    return counted(edges.groupBy("a").agg(F.min("b").alias("least")), "least")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); component is the least node.

    Alternates two steps until nothing changes: link each node's larger neighbours to
    its least neighbour, then link its smaller neighbours to the least of them. Both
    group by partial minimum and join, so a node with many neighbours never gathers
    them in one task. Every round is written to the shared folder. Loops, repeated
    edges and either direction are allowed; NULL nodes are dropped.
    """
    current = materialise(
        edges.where("a != b").select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
        ).distinct(),
        "edges",
    )
    before = None
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = _smallest_neighbour(both).withColumn("least", F.least("a", "least"))
        large = (
            both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        ).distinct()
        small = _smallest_neighbour(large)
        linked = large.join(small, "a").select(
            F.explode(
                F.array(
                    F.struct(F.col("a"), F.col("least").alias("b")),
                    F.struct(F.col("b").alias("a"), F.col("least").alias("b")),
                )
            ).alias("edge")
        )
        current = materialise(linked.select("edge.*").where("a != b").distinct(), "edges")
        state = current.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if state == before:
            break
        before = state
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
