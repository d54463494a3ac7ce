"""Near-duplicate documents by SimHash, searched in a Gray-order hierarchical index.

Fingerprints that differ in few bits agree on most of their bytes. Cutting the 64 bits
into five blocks, two fingerprints within three bits agree on at least two blocks, so
each fingerprint is filed under all ten pairs of blocks. Within such a file the
fingerprints are sorted by Gray rank, which keeps equal leading bit patterns together.
Each shared pattern becomes an upper node; pairs of nodes add up their differences
from the top, and a pair beyond the limit drops out with everything below it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.llm.common import counted, materialise
from cellwatch.llm.components import connected_components

BITS = 64
SEED = 42
# Lowest bit of the pattern that the nodes of each level share, from the top.
SHIFTS_PER_LEVEL = (48, 32, 16, 0)
# Fingerprints that share a pattern, above which their group is split by further bits.
CROWD = 50_000
# Node pairs compared at once.
CHUNK = 1 << 20


def fingerprint(text: str | None, shingle: int, hash64) -> int:
    """Majority of the bits of all shingle hashes; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) > shingle:
        parts = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    else:
        parts = [b" ".join(words)]
    hashes = np.fromiter((hash64(p, SEED) for p in parts), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), CHUNK):
        chunk = hashes[at : at + CHUNK].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(chunk, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def with_fingerprint(docs: DataFrame, shingle: int = 3, text: str = "text") -> DataFrame:
    """Add ``fingerprint``, a signed long, from the word shingles of every whole text.

    A-Z are lower-cased, words end at ASCII white space, repeated shingles count each
    time. A text with fewer words is one shingle; NULL, empty and blank texts give 0.
    """

    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        import xxhash

        values = [fingerprint(t, shingle, xxhash.xxh64_intdigest) for t in texts]
        return pd.Series(np.array(values, np.uint64).view(np.int64))

    return docs.withColumn("fingerprint", of_texts(F.col(text)))


def block_masks(distance: int) -> list[int]:
    """Masks of the block pairs on which fingerprints within ``distance`` bits agree."""
    count = distance + 2
    edges = [round(i * BITS / count) for i in range(count + 1)]
    blocks = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def finer_masks(mask: int, distance: int) -> list[int]:
    """``mask`` with one of ``distance`` + 1 blocks of the other bits each.

    Fingerprints within ``distance`` bits that agree on ``mask`` agree on one of them too.
    """
    free = [b for b in range(BITS) if not mask >> b & 1]
    return [mask | sum(1 << b for b in free[i :: distance + 1]) for i in range(distance + 1)]


def signed(mask: int) -> int:
    """A 64-bit mask as Spark's signed long."""
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def close_pairs(codes: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of distinct ``codes``, in Gray order, that differ in 1 to ``distance`` bits."""
    levels = []  # per level: the pattern of each node, and where its children start
    nodes = codes
    for shift in SHIFTS_PER_LEVEL[::-1]:
        patterns = nodes >> np.uint64(shift)
        starts = np.flatnonzero(np.r_[True, patterns[1:] != patterns[:-1]])
        levels.append((patterns[starts] & np.uint64(0xFFFF), np.r_[starts, len(nodes)]))
        nodes = nodes[starts]
    levels.reverse()

    def descend(left, right, spent, level):
        patterns, children = levels[level]
        spent = spent + np.bitwise_count(patterns[left] ^ patterns[right])
        near = spent <= distance
        left, right, spent = left[near], right[near], spent[near]
        if not len(left):
            return
        if level == len(levels) - 1:
            apart = spent > 0
            yield left[apart], right[apart]
            return
        # All pairs of children below each surviving pair of nodes, some at a time.
        wide = children[right + 1] - children[right]
        sizes = (children[left + 1] - children[left]) * wide
        ends = np.cumsum(sizes)
        first = 0
        while first < len(left):
            last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + CHUNK)))
            of = np.repeat(np.arange(first, last), sizes[first:last])
            at = np.arange(len(of)) - np.repeat(
                ends[first:last] - sizes[first:last] - (ends[first - 1] if first else 0),
                sizes[first:last],
            )
            below_left = children[left[of]] + at // wide[of]
            below_right = children[right[of]] + at % wide[of]
            once = below_left <= below_right
            yield from descend(below_left[once], below_right[once], spent[of][once], level + 1)
            first = last

    top = len(levels[0][0])
    for i in range(top):
        right = np.arange(i, top)
        yield from descend(np.full(len(right), i), right, np.zeros(len(right), np.int64), 0)


def spanning_links(codes: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """(member, root) for every code that links to a smaller index, directly or by others."""
    root = np.arange(len(codes))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for left, right in close_pairs(codes, distance):
        joined = root[left] != root[right]
        for a, b in zip(left[joined].tolist(), right[joined].tolist()):
            a, b = find(a), find(b)
            if a != b:
                root[max(a, b)] = min(a, b)
    members = np.array([i for i in range(len(codes)) if find(i) != i], np.int64)
    return members, np.array([find(i) for i in members.tolist()], np.int64)


def link_fingerprints(prints: DataFrame, distance: int = 3) -> DataFrame:
    """(a, b): links that connect all distinct fingerprints within ``distance`` bits.

    ``prints`` holds distinct values of ``fingerprint``. Chains keep their connection,
    but a group returns one link per member, not all its pairs. A crowded group is filed
    again by further bits, so that it spreads over tasks without losing a link.
    """
    files = block_masks(distance)
    masks = F.lit([signed(m) for m in files])
    finer = F.array(*[F.lit([signed(f) for f in finer_masks(m, distance)]) for m in files])
    filed = prints.select(
        "fingerprint", F.posexplode(masks).alias("file", "mask")
    ).withColumn("pattern", F.col("fingerprint").bitwiseAND(F.col("mask")))
    again = filed.groupBy("file", "pattern").agg(F.count("*").alias("n")).where("n > 1")
    joined = filed.join(counted(again, "shared_patterns"), ["file", "pattern"])
    parts = F.when(F.col("n") > CROWD, F.get(finer, F.col("file"))).otherwise(F.array("mask"))
    shared = joined.select("file", "fingerprint", F.posexplode(parts).alias("part", "mask")).select(
        "file", "part", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("pattern"), "fingerprint"
    )

    def search(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        codes = rows["fingerprint"].to_numpy(np.int64).view(np.uint64)
        codes = codes[np.argsort(gray_rank(codes))]
        members, roots = spanning_links(codes, distance)
        values = codes.view(np.int64)
        return pd.DataFrame({"a": values[members], "b": values[roots]})

    # The rows are few bytes but much work, so their number of tasks is set here.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    group = ["file", "part", "pattern"]
    return shared.repartition(tasks, *group).groupBy(*group).applyInPandas(search, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    shingle: int = 3,
    distance: int = 3,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """(key, fingerprint, component_id) for every row of ``docs``.

    Documents link if their fingerprints differ in at most ``distance`` bits, and
    ``component_id`` is the least key reachable over links. Texts without words share
    fingerprint 0 and link like any other. Equal fingerprints collapse before the
    search, so copies cost nothing there. Repeated rows stay.
    """
    prints = materialise(
        with_fingerprint(docs.select(key, text), shingle, text).drop(text), "fingerprints"
    )
    distinct = prints.groupBy("fingerprint").agg(F.min(key).alias("least"))
    linked = connected_components(link_fingerprints(distinct.select("fingerprint"), distance))
    grouped = distinct.join(
        linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    ).withColumn("component", F.coalesce("component", "fingerprint"))
    least = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    ids = grouped.join(least, "component").select("fingerprint", "component_id")
    return prints.join(ids, "fingerprint").select(key, "fingerprint", "component_id")
