"""Benchmark decontamination by spaced seeds.

Fixed masks look at some positions of a short window and ignore the others, so a
replaced word at an ignored position doesn't hide a match. Hashes of masked windows in
the documents are joined with those of the benchmark, and around every hit the aligned
words are compared.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Word positions that each mask reads.
MASKS = ((0, 1, 2, 3), (0, 1, 3, 6), (0, 2, 5, 7), (0, 3, 4, 8))
# Words compared around a hit (fewer if the item is shorter), and the share that must agree.
OVERLAP = 25
SIMILARITY = 0.8
# Words of benchmark text that are sent to the executors at once; more go in further blocks.
BLOCK_WORDS = 2_000_000

MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64
)
FILTER_BITS = 22
PUNCTUATION = ".,;:!?\"'()[]"

LEAKS = "array<struct<item_id:bigint,start:int,words:int,matches:int>>"


def normal_words(text: str | None) -> list[str]:
    return [w for w in (x.strip(PUNCTUATION) for x in (text or "").lower().split()) if w]


class SeedIndex(dict):
    """Seeds of a block of benchmark items; as a dictionary, it numbers their words."""

    def __init__(self, items: list[tuple[int | None, str]]):
        # Items are told apart by their place, as ids may be missing or repeat.
        self.names = [name for name, _ in items]
        texts = {item: normal_words(text) for item, (_, text) in enumerate(items)}
        texts = {item: own for item, own in texts.items() if own}
        vocabulary = {w for own in texts.values() for w in own}
        self.ids = {w: i for i, w in enumerate(sorted(vocabulary), 1)}
        self.items = {
            item: np.array([self.ids[w] for w in own], np.uint64) for item, own in texts.items()
        }
        seeds: dict[tuple[int, ...], list[tuple[int, int, int]]] = {}
        for item, own in self.items.items():
            for mask in {tuple(p for p in m if p < len(own)) for m in MASKS}:
                at, hashes = self.hashes(own, mask)
                seeds.setdefault(mask, []).extend(
                    zip(hashes.tolist(), [item] * len(at), at.tolist())
                )
        self.seeds = {}
        for mask, rows in seeds.items():
            rows.sort()
            hashes = np.array([r[0] for r in rows], np.uint64)
            present = np.zeros(1 << FILTER_BITS, bool)
            present[hashes >> np.uint64(64 - FILTER_BITS)] = True
            self.seeds[mask] = (hashes, [r[1:] for r in rows], present)

    def __missing__(self, word: str) -> int:
        """Number of a word as written in a document; 0 outside the benchmark, -1 if only signs."""
        if len(self) > 1_000_000:
            self.clear()
        plain = word.strip(PUNCTUATION)
        self[word] = number = self.ids.get(plain, 0) if plain else -1
        return number

    @staticmethod
    def hashes(ids: np.ndarray, mask: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of the windows whose masked words all occur in the benchmark."""
        count = max(len(ids) - mask[-1], 0)
        parts = [ids[p : p + count] for p in mask]
        at = np.flatnonzero(np.logical_and.reduce([p > 0 for p in parts]))
        total = np.zeros(len(at), np.uint64)
        for part, factor in zip(parts, MULTIPLIERS):
            total = (total ^ part[at]) * factor
            total ^= total >> np.uint64(29)
        return at, total * MULTIPLIERS[0]

    def candidates(self, ids: np.ndarray) -> set[tuple[int, int]]:
        """(item, where its first word would lie) for every seed that the document shares."""
        out = set()
        for mask, (seeds, places, present) in self.seeds.items():
            at, found = self.hashes(ids, mask)
            likely = np.flatnonzero(present[found >> np.uint64(64 - FILTER_BITS)])
            low = np.searchsorted(seeds, found[likely], "left")
            high = np.searchsorted(seeds, found[likely], "right")
            for i in np.flatnonzero(high > low):
                start = int(at[likely[i]])
                out.update(
                    (item, start - offset) for item, offset in places[low[i] : high[i]]
                )
        return out

    def leaks(self, text: str | None) -> list[dict]:
        """Best overlap with each item that the text repeats."""
        if not text:
            return []
        numbers = np.fromiter(map(self.__getitem__, text.lower().split()), np.int64)
        ids = numbers[numbers >= 0].astype(np.uint64)
        best: dict[int, tuple[int, int, int]] = {}
        for item, shift in self.candidates(ids):
            own = self.items[item]
            need = min(len(own), OVERLAP)
            low, high = max(0, -shift), min(len(own), len(ids) - shift)
            if high - low < need:
                continue
            same = np.cumsum(np.r_[0, own[low:high] == ids[low + shift : high + shift]])
            window = same[need:] - same[:-need]
            i = int(window.argmax())
            if window[i] >= SIMILARITY * need:
                best[item] = max(best.get(item, (0, 0, 0)), (int(window[i]), -(low + shift + i), need))
        return [
            {"item_id": self.names[item], "start": -start, "words": need, "matches": matches}
            for item, (matches, start, need) in sorted(best.items())
        ]


def blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[list[tuple[int | None, str]]]:
    """The benchmark in blocks of at most ``BLOCK_WORDS`` words (or one longer item)."""
    block, size = [], 0
    for row in benchmark.where(F.col(text).isNotNull()).select(item, text).toLocalIterator():
        count = len(row[1].split())
        if block and size + count > BLOCK_WORDS:
            yield block
            block, size = [], 0
        block.append((row[0], row[1]))
        size += count
    if block:
        yield block


@functools.lru_cache(maxsize=4)
def _index(broadcast) -> SeedIndex:
    return SeedIndex(broadcast.value)


def _leak_finder(shared):
    @F.pandas_udf(LEAKS)
    def leaks(texts: pd.Series) -> pd.Series:
        index = _index(shared)
        return pd.Series([index.leaks(t) for t in texts], dtype=object)

    return leaks


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id"
) -> DataFrame:
    """Add ``leaks``: for each benchmark item that a text repeats, its best overlap.

    An overlap is a window of 25 words (the whole item if shorter) of which at least
    80 % agree at the same positions, ignoring case and punctuation. Documents pass
    through once for all blocks and are never shuffled. NULL and empty texts or items
    match nothing. Items are searched one by one, also those without an id or with that of
    another, and so are repeated documents. ``leaks`` is replaced if it exists.
    """
    context = docs.sparkSession.sparkContext
    found = [
        _leak_finder(context.broadcast(block))(F.col(text))
        for block in blocks(benchmark, item, "text")
    ]
    return docs.withColumn("leaks", F.concat(*found) if found else F.array().cast(LEAKS))
