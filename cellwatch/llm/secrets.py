"""Secret scans: credential patterns, and a character model for secrets without a pattern.

Two first-order Markov models over characters are compared: one of random strings, learned
from made-up keys of many kinds, and one of ordinary words, learned from the long words
outside the patterns' values. A string that is likelier as a random one is a secret too.
Everything is built from column expressions; no user function runs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwatch.llm.common import SCAN_BLOCK, bind, scan

# Credential patterns in reporting order. Runs shorter than the least length can't match.
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    ),
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
ASSIGNED_LENGTH = 6
RANDOM = "random"

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
SAMPLE_PATTERN = r"[A-Za-z0-9+/_-]{12,}"
SUSPECT_PATTERN = r"[A-Za-z0-9+/_-]{20,}"
# Every pair of neighbouring characters, each character being in two pairs.
PAIR_PATTERN = r"(?=([A-Za-z0-9+/_-]{2}))"
# Alphabets of random keys: base 62, both forms of base 64, and capitals or small letters
# with digits, as whole alphabets and as hexadecimal digits.
LETTERS, DIGITS = ALPHABET[:52], ALPHABET[52:62]
KEY_ALPHABETS = (
    LETTERS + DIGITS, LETTERS + DIGITS + "+/", LETTERS + DIGITS + "_-",
    LETTERS[:26] + DIGITS, LETTERS[26:] + DIGITS, "ABCDEF" + DIGITS, "abcdef" + DIGITS,
)
KEYS_PER_KIND = 500
KEY_LENGTH = 40
MASK = "[SECRET]"

SPAN = "struct<start:int,rank:int,end:int,kind:string,value:string>"


def locate(text: Column, pattern: str, kind: str, rank: int) -> Column:
    """Leftmost matches of ``pattern`` as spans in code points, end exclusive."""

    def step(at: Column, part: Column) -> Column:
        start = at + F.length(part["gap"])
        end = start + F.length(part["value"])
        span = F.struct(
            start.alias("start"),
            F.lit(rank).alias("rank"),
            end.alias("end"),
            F.lit(kind).alias("kind"),
            part["value"].alias("value"),
        )
        return F.struct(end.alias("state"), span.alias("out"))

    def found(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), F.lit(1), F.size(values))
        parts = F.arrays_zip(values.alias("value"), gaps.alias("gap"))
        none = F.array().cast(f"array<{SPAN}>")
        return F.when(F.size(values) == 0, none).otherwise(
            bind(parts, lambda zipped: scan(zipped, F.lit(0), step, SPAN))
        )

    return bind(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), found)


def pattern_spans(text: Column) -> Column:
    """Spans of all credential patterns, by start and then by kind."""
    kinds = [locate(text, p, kind, rank) for rank, (kind, p) in enumerate(PATTERNS.items())]
    assigned = F.regexp_extract
    kinds[0] = F.filter(
        kinds[0],
        lambda s: F.length(assigned(s["value"], PATTERNS["assign"], 1)) >= ASSIGNED_LENGTH,
    )
    return F.array_sort(F.concat(*kinds))


def outside(spans: Column, known: Column) -> Column:
    """Those ``spans`` that touch no span of ``known``; ``spans`` don't overlap each other.

    In order of their starts, a known span that touches one from the right comes next, and
    one that touches it from the left is told by the furthest end so far.
    """
    marked = lambda items, new: F.transform(
        items, lambda s: F.struct(s["start"].alias("start"), F.lit(new).alias("new"), s.alias("span"))
    )

    def step(furthest: Column, item: Column) -> Column:
        span, new = item["span"], item["new"]
        free = new & (furthest <= span["start"]) & (F.coalesce(item["next"], span["end"]) >= span["end"])
        end = F.when(new, furthest).otherwise(F.greatest(furthest, span["end"]))
        return F.struct(end.alias("state"), F.when(free, span).alias("out"))

    def kept(order: Column) -> Column:
        followed = F.transform(
            order, lambda s, i: F.struct(s["new"], s["span"], F.get(order, i + 1)["start"].alias("next"))
        )
        return F.array_compact(bind(followed, lambda items: scan(items, F.lit(0), step, SPAN)))

    merged = F.array_sort(F.concat(marked(known, False), marked(spans, True)))
    return F.when((F.size(known) == 0) | (F.size(spans) == 0), spans).otherwise(bind(merged, kept))


def transitions(value: Column) -> Column:
    """Index of every pair of neighbouring characters in the transition table."""
    place = lambda i: F.instr(F.lit(ALPHABET), F.substring(value, i, F.lit(1))) - 1
    pairs = F.transform(
        F.sequence(F.lit(1), F.length(value) - 1),
        lambda i: F.when(
            (place(i) >= 0) & (place(i + 1) >= 0), place(i) * len(ALPHABET) + place(i + 1)
        ),
    )
    return F.array_compact(
        F.when(F.length(value) > 1, pairs).otherwise(F.array().cast("array<int>"))
    )


def random_keys(seed: int = 1) -> list[str]:
    """Made-up random strings of every kind, the labelled samples of the random model."""
    rng = np.random.default_rng(seed)
    return ["".join(rng.choice(list(own), KEY_LENGTH)) for own in KEY_ALPHABETS for _ in range(KEYS_PER_KIND)]


def log_chances(table: np.ndarray) -> np.ndarray:
    """Log-probability of each transition, from counts by first and second character."""
    return np.log(table / table.sum(axis=1, keepdims=True)).ravel()


def train(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Log-likelihood ratio of every character transition, random against ordinary.

    The random model is counted from made-up keys, so it doesn't depend on the corpus. The
    ordinary one counts the transitions of long words over every text; only the table of
    counts reaches the driver. Pairs of small letters count in capitals and after a capital
    too, as words are also written so, and a repeated character is never a ratios: rules
    and rows of zeros are ordinary. Each transition starts with one count. NULL and empty
    texts add nothing and repeated rows count each time. A corpus without long words gives
    zeros, by which nothing is random.
    """

    def ordinary(known: Column) -> Column:
        words = outside(locate(F.col(text), SAMPLE_PATTERN, RANDOM, 0), known)
        # Places matter only beside credentials, which few texts hold.
        return F.when(F.size(known) == 0, F.regexp_extract_all(text, F.lit(SAMPLE_PATTERN), F.lit(0))).otherwise(
            F.transform(words, lambda s: s["value"])
        )

    counts = (
        docs.select(F.explode(bind(pattern_spans(F.col(text)), ordinary)).alias("word"))
        .select(F.explode(F.regexp_extract_all("word", F.lit(PAIR_PATTERN), F.lit(1))).alias("pair"))
        .groupBy("pair")
        .count()
        .collect()
    )
    size = len(ALPHABET)
    if not counts:
        return np.zeros(size * size)
    table = np.zeros((size, size))
    for row in counts:
        table[ALPHABET.index(row["pair"][0]), ALPHABET.index(row["pair"][1])] = row["count"]
    small = table[26:52, 26:52].copy()
    table[:26, :26] += small
    table[:26, 26:52] += small
    table += 1
    np.fill_diagonal(table, np.maximum(table.diagonal(), table.sum(axis=1) / 8))
    keys = np.ones((size, size))
    for key in random_keys():
        places = [ALPHABET.index(c) for c in key]
        np.add.at(keys, (places[:-1], places[1:]), 1)
    return log_chances(keys) - log_chances(table)


def randomness(value: Column, ratios: np.ndarray) -> Column:
    """Mean log-likelihood ratio per transition, random against ordinary; above 0 is random."""
    table = F.lit(ratios)
    mean = lambda pairs: F.when(F.size(pairs) == 0, 0.0).otherwise(
        F.aggregate(pairs, F.lit(0.0), lambda total, pair: total + F.get(table, pair)) / F.size(pairs)
    )
    return bind(transitions(value), mean)


def find_secrets(docs: DataFrame, ratios: np.ndarray, text: str = "text") -> DataFrame:
    """Add ``secrets``: all spans of every text, by start and then by kind.

    Each span has start, end (exclusive, in code points), kind and value. Kind
    ``random`` comes from the character model and never overlaps a pattern's span.
    NULL and empty texts have none. Rows are scanned one by one; a column named
    ``secrets`` is replaced.
    """
    content = F.coalesce(F.col(text), F.lit(""))

    def with_random(known: Column) -> Column:
        suspects = outside(locate(content, SUSPECT_PATTERN, RANDOM, len(PATTERNS)), known)
        random = F.filter(suspects, lambda s: randomness(s["value"], ratios) > 0)
        return F.array_sort(F.concat(known, random))

    return docs.withColumn("secrets", bind(pattern_spans(content), with_random))


def redact(docs: DataFrame, ratios: np.ndarray, text: str = "text") -> DataFrame:
    """Replace every secret in the text by a mask; overlapping secrets share one.

    Texts without secrets, NULL and empty ones included, stay as they are, and so do all
    other columns. Repeated rows are masked alike.
    """
    column = F.col(text)

    def masked(spans: Column) -> Column:
        # Blocks of spans cut their own stretch of the text first, so that reaching a
        # span never means to read the text from its start.
        def block(held: Column, i: Column) -> Column:
            own = F.slice(spans, i * SCAN_BLOCK + 1, F.lit(SCAN_BLOCK))
            end = F.greatest(F.array_max(F.transform(own, lambda s: s["end"])), held["at"])
            stretch = F.substring(column, held["at"] + 1, end - held["at"])

            def step(state: Column, s: Column) -> Column:
                gap = F.substring(state["stretch"], state["at"] - held["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
                mask = F.when(s["start"] >= state["at"], F.lit(MASK)).otherwise(F.lit(""))
                return F.struct(
                    F.greatest(state["at"], s["end"]).alias("at"),
                    F.concat(state["out"], gap, mask).alias("out"),
                    state["stretch"].alias("stretch"),
                )

            first = F.struct(held["at"].alias("at"), F.lit("").alias("out"), stretch.alias("stretch"))
            join = lambda state: F.struct(state["at"].alias("at"), F.concat(held["out"], state["out"]).alias("out"))
            return F.aggregate(own, first, step, join)

        last = F.floor((F.size(spans) - 1) / SCAN_BLOCK).cast("int")
        rest = lambda held: F.concat(held["out"], F.substring(column, held["at"] + 1, F.length(column)))
        first = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
        return F.when(F.size(spans) == 0, column).otherwise(
            F.aggregate(F.sequence(F.lit(0), last), first, block, rest)
        )

    columns = [F.col(f"`{c}`") for c in docs.columns]
    found = find_secrets(docs.select(F.struct(*columns).alias("row"), column), ratios, text)
    return found.withColumn("clean", bind(F.col("secrets"), masked)).select(
        *[F.col("clean").alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns]
    )
