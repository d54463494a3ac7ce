"""Personal data: patterns, and boosted trees that judge what the patterns miss.

The patterns take the leftmost match and give up on it if it fails a check, so a phone
number right before a card number hides both. Generators with high recall therefore
propose overlapping spans: every plausible cut of a stretch of digits, spelled-out e-mail
addresses, addresses of IP version 6. Gradient-boosted trees score each candidate by its
format and the words around it, and a threshold per kind, calibrated on held-out
examples, selects the spans to redact.

The trees learn from generated sentences, in which the true spans are known. The model
therefore doesn't depend on the corpus, and judges a text alike wherever it stands.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<start:int,rank:int,end:int,kind:string,score:double>>"

# Generated sentences to learn from, and the precision that thresholds keep on every third.
SENTENCES = 6_000
PRECISION = 0.995

LOCAL_SIGNS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9]++(?:[\x20-][0-9]++)*+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Stretches of digits that may hold several numbers, and their groups.
DIGITS = re.compile(r"[0-9]++(?:[\x20()./+-]{1,3}+[0-9]++)*+")
GROUP = re.compile(r"[0-9]+")
MOST_GROUPS = 6
SPELLED_AT = re.compile(r"\x20?[\[({]\x20?at\x20?[\])}]\x20?|\x20at\x20", re.IGNORECASE)
SPELLED_HOST = re.compile(
    r"[A-Za-z0-9-]{1,63}(?:(?:\.|\x20?[\[({]\x20?dot\x20?[\])}]\x20?|\x20dot\x20)[A-Za-z0-9-]{1,63}){1,4}",
    re.IGNORECASE,
)
SPELLED_NAME = re.compile(r"[A-Za-z0-9._%+-]{1,64}\Z")
COLONS = re.compile(r"(?<![0-9A-Za-z:])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![0-9A-Za-z:])")

# Words before a span that speak for a kind, or for an ordinary number (last).
CUES = (
    "mail contact write address reach",
    "ip host server login address client",
    "card visa credit payment pay mastercard",
    "phone tel call mobile fax cell dial whatsapp telefon",
    "order invoice isbn ref id version page date no total item part serial tracking room",
)
CUE_WORDS = [frozenset(words.split()) for words in CUES]
WORD = re.compile(r"[a-z]+")
CONTEXT = 30


def luhn(digits: str) -> bool:
    """Checksum of payment card numbers."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, rank of the kind, end) of all pattern matches that pass their checks."""
    spans, last = [], 0
    for host in DOMAIN.finditer(text):
        before = text[last : host.start()]
        name = len(before) - len(before.rstrip(LOCAL_SIGNS))
        last = host.end() if name else host.start() + 1
        if name:
            spans.append((host.start() - name, 0, host.end()))
    for m in IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (x.lstrip("0") for x in m.group().split("."))):
            spans.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m.group().replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                spans.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(map(str.isdigit, m.group())) <= 15:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def candidates(text: str) -> Iterator[tuple[int, int, int]]:
    """Overlapping spans that might be personal data, as (start, rank of the kind, end)."""
    for m in DIGITS.finditer(text):
        if m.end() - m.start() < 9:
            continue
        groups = [(g.start(), g.end()) for g in GROUP.finditer(text, m.start(), m.end())]
        for i, (start, _) in enumerate(groups):
            count = 0
            opened = text[start - 1] if start else ""
            if opened == "(":
                start -= 1
            if start and text[start - 1] == "+":
                start -= 1
            for a, b in groups[i : i + MOST_GROUPS]:
                count += b - a
                if count > 19:
                    break
                if 9 <= count <= 15:
                    yield start, 3, b
                if count >= 12:
                    yield groups[i][0], 2, b
    for at in SPELLED_AT.finditer(text):
        name = SPELLED_NAME.search(text[max(at.start() - 64, 0) : at.start()])
        host = SPELLED_HOST.match(text, at.end())
        if name and host:
            yield at.start() - len(name.group()), 0, host.end()
    for m in COLONS.finditer(text):
        yield m.start(), 1, m.end()


def features(text: str, start: int, rank: int, end: int) -> list[float]:
    """Format of a candidate and the cues before it."""
    span = text[start:end]
    groups = [len(g) for g in GROUP.findall(span)] or [0]
    digits = "".join(GROUP.findall(span))
    before, after = text[max(start - 2, 0) : start], text[end : end + 2]
    words = WORD.findall(text[max(start - CONTEXT, 0) : start].lower())[-3:]
    touches = lambda side: float(any(c.isdigit() for c in side))
    return [
        float(rank), float(len(digits)), float(len(groups)), float(max(groups)), float(min(groups)),
        float(groups[-1]), float(rank == 2 and luhn(digits)), float(digits[:1] or -1),
        float(span[:1] == "+"), float("(" in span), float(span.count("-")), float(span.count(" ")),
        float(span.count(".") + span.count("/")), float(span.count(":")), float("::" in span),
        float(any(c.isalpha() for c in span)), touches(before), touches(after),
        float(before[-1:].isalnum() or after[:1].isalnum() or before[-1:] in ("+", "-", "#", "$")),
        float(any(c in span for c in "[{")),
        *[float(any(w in cues for w in words)) for cues in CUE_WORDS],
    ]


def generated_sentence(rng: random.Random) -> tuple[str, set[tuple[int, int, int]]]:
    """A made-up sentence with its true spans: some personal data among ordinary numbers."""
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    word = lambda: "".join(rng.choices("aeiounrstlmdhk", k=rng.randint(2, 9)))

    def number(n: int) -> str:
        """Digits that are no card number."""
        body = digits(n - 1)
        return body + next(d for d in digits(1) + "05" if n < 12 or not luhn(body + d))

    def card() -> str:
        body = rng.choice("34555622") + digits(rng.choice([14, 14, 14, 13]))
        body += next(d for d in "0123456789" if luhn(body + d))
        sign = rng.choice(["", "", " ", "-"])
        return sign.join(body[i : i + 4] for i in range(0, len(body), 4))

    def phone() -> tuple[str, bool]:
        sign = rng.choice(" -.")
        forms = [
            (f"+{rng.randint(1, 99)} ({number(3)}) {number(3)}-{number(4)}", False),
            (f"+{rng.randint(1, 99)}{sign}{number(3)}{sign}{number(3)}{sign}{number(4)}", False),
            (f"+{rng.randint(10, 99)}{number(rng.randint(8, 11))}", False),
            (f"({number(3)}) {number(3)}-{number(4)}", False),
            (f"{number(3)}{sign}{number(3)}{sign}{number(4)}", True),
            (f"0{number(rng.randint(8, 11))}", True),
        ]
        return rng.choice(forms)

    def spelled() -> str:
        at, dot = rng.choice([(" at ", " dot "), ("(at)", "(dot)"), (" [at] ", " [dot] "), ("[at]", ".")])
        return f"{word()}.{word()}{at}{word()}{dot}{rng.choice(['com', 'org', 'de', 'fr'])}"

    def colons() -> str:
        parts = ["%x" % rng.randrange(65536) for _ in range(8)]
        return ":".join(parts) if rng.random() < 0.5 else ":".join(parts[:3]) + "::" + parts[4]

    def ordinary() -> str:
        return rng.choice([
            number(rng.randint(1, 20)), f"{number(rng.randint(9, 19))} {number(rng.randint(1, 19))}",
            f"20{number(2)}-0{rng.randint(1, 9)}-1{number(1)} 1{number(1)}:{number(2)}:{number(2)}",
            f"{number(1)}.{number(rng.randint(3, 12))}", f"978-{number(1)}-{number(2)}-{number(6)}-{number(1)}",
            " ".join(number(rng.randint(1, 4)) for _ in range(rng.randint(3, 9))), f"1{number(1)}:{number(2)}:{number(2)}",
            f"{number(4)}-{number(4)}", f"{number(2)}/{number(2)}/{number(4)} {number(5)}", f"{word()} at {word()}.",
            f"{number(3)}.{number(3)}.{number(3)},{number(2)}", f"{number(3)}-{number(6)}-{number(3)}",
        ])

    parts, spans, size = [], set(), 0
    for _ in range(rng.randint(2, 6)):
        kind = rng.choice(["words", "words", "email", "ip", "card", "phone", "other", "other", "other"])
        rank = KINDS.index(kind) if kind in KINDS else None
        needs_cue = False
        if kind == "phone":
            value, needs_cue = phone()
        else:
            value = {"words": word, "email": spelled, "ip": colons, "card": card, "other": ordinary}[kind]()
        if kind != "words" and (needs_cue or rng.random() < 0.3):
            parts.append(rng.choice(CUES[4 if rank is None else rank].split()))
            size += len(parts[-1]) + 1
        if rank is not None:
            spans.add((size, rank, size + len(value)))
        parts.append(value)
        size += len(value) + 1
    return " ".join(parts), spans


@dataclass(frozen=True)
class Trees:
    """Boosted regression trees as arrays of nodes, and the least score of each kind."""

    feature: np.ndarray
    threshold: np.ndarray
    below: np.ndarray
    above: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    least: tuple[float, ...] = (1.0,) * len(KINDS)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Chance that each row is personal data."""
        total = np.zeros(len(rows))
        index = np.arange(len(rows))
        for root in self.roots:
            at = np.full(len(rows), root)
            while (self.below[at] >= 0).any():
                inner = self.below[at] >= 0
                low = rows[index, self.feature[at]] <= self.threshold[at]
                at = np.where(inner, np.where(low, self.below[at], self.above[at]), at)
            total += self.value[at]
        return 1 / (1 + np.exp(-2 * total))


NODE = re.compile(r"(If|Else|Predict:) ?(?:\(feature (\d+) [<>]=? ?(\S+)\)|(\S+))")


def read_trees(model) -> Trees:
    """The nodes of a fitted ensemble, from the description of its trees."""
    nodes: list[list[float]] = []
    roots = []

    def read(lines: Iterator[tuple[str, ...]], weight: float) -> int:
        word, feature, threshold, value = next(lines)
        at = len(nodes)
        if word == "Predict:":
            nodes.append([0, 0.0, -1, -1, weight * float(value)])
            return at
        nodes.append([int(feature), float(threshold), -1, -1, 0.0])
        nodes[at][2] = read(lines, weight)
        next(lines)
        nodes[at][3] = read(lines, weight)
        return at

    for tree, weight in zip(model.trees, model.treeWeights):
        roots.append(read(iter(NODE.findall(tree.toDebugString)), weight))
    columns = [np.array(c) for c in zip(*nodes)]
    whole = lambda i: columns[i].astype(np.int64)
    return Trees(whole(0), columns[1], whole(2), whole(3), columns[4], np.array(roots))


def train(spark: SparkSession, sentences: int = SENTENCES, seed: int = 1) -> Trees:
    """Fit the trees on generated sentences and set the least score of each kind.

    The threshold of a kind is the least score, 0.5 at least, from which on ``PRECISION``
    of the candidates in the held-out third are true spans.
    """
    rng = random.Random(seed)
    rows = []
    for i in range(sentences):
        text, spans = generated_sentence(rng)
        known = pattern_spans(text)
        for start, rank, end in candidates(text):
            if not any(a < end and start < b for a, _, b in known):
                rows.append((i % 3 == 0, float((start, rank, end) in spans), features(text, start, rank, end)))
    columns = "held_out boolean, label double, features array<double>"
    examples = spark.createDataFrame(rows, columns).withColumn("features", array_to_vector("features"))
    booster = GBTClassifier(maxDepth=5, maxIter=12, stepSize=0.4, seed=seed)
    trees = read_trees(booster.fit(examples.where("not held_out").coalesce(1)))
    held = [r for r in rows if r[0]]
    matrix = np.array([r[2] for r in held])
    scores, truth = trees.scores(matrix), np.array([r[1] for r in held])
    least = []
    for rank in range(len(KINDS)):
        own = matrix[:, 0] == rank
        order = np.argsort(-scores[own], kind="stable")
        precise = np.cumsum(truth[own][order]) / np.arange(1, len(order) + 1) >= PRECISION
        least.append(max(float(scores[own][order][precise][-1]), 0.5) if precise.any() else 1.1)
    return Trees(trees.feature, trees.threshold, trees.below, trees.above, trees.value, trees.roots, tuple(least))


def cover(spans: list[tuple[int, int, int]], length: int) -> bytearray:
    """One byte per character, set where a span covers it."""
    covered = bytearray(length)
    for start, _, end in spans:
        covered[start:end] = b"\1" * (end - start)
    return covered


def find_spans(texts: list[str], trees: Trees) -> list[list[tuple]]:
    """(start, rank, end, score) of all spans of each text; pattern matches have no score.

    Candidates never overlap a pattern match. Among themselves the best score wins.
    """
    found, covered, places, rows = [], [], [], []
    for i, text in enumerate(texts):
        known = pattern_spans(text)
        found.append([(*span, None) for span in known])
        proposed = list(candidates(text))
        covered.append(cover(known, len(text)) if proposed else None)
        for start, rank, end in proposed:
            if covered[i].find(1, start, end) < 0:
                places.append((i, start, rank, end))
                rows.append(features(text, start, rank, end))
    if rows:
        scores = trees.scores(np.array(rows)).tolist()
        for r in sorted(range(len(rows)), key=lambda r: (-scores[r], places[r])):
            i, start, rank, end = places[r]
            if scores[r] >= trees.least[rank] and covered[i].find(1, start, end) < 0:
                covered[i][start:end] = b"\1" * (end - start)
                found[i].append((start, rank, end, scores[r]))
    return [sorted(spans, key=lambda span: span[:3]) for spans in found]


def find_personal_data(docs: DataFrame, trees: Trees, text: str = "text") -> DataFrame:
    """Add ``personal_data``: all spans of every text, by start and then by kind.

    Each span has start, end (exclusive, in code points), kind and score; the score is
    NULL for pattern matches, which always stay. NULL and empty texts have none. Rows are
    scanned one by one; a column of the same name is replaced.
    """

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        names = ("start", "rank", "end", "score")
        rows = find_spans(["" if t is None else t for t in texts], trees)
        named = [[{**dict(zip(names, s)), "kind": KINDS[s[1]]} for s in row] for row in rows]
        return pd.Series(named, dtype=object)

    return docs.withColumn("personal_data", spans(F.col(text)))


def redact(docs: DataFrame, trees: Trees, text: str = "text") -> DataFrame:
    """Replace every span in the text by its kind, such as ``[EMAIL]``.

    Overlapping spans become one mask, named for the first. NULL texts stay NULL.
    """

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        out = []
        for content, spans in zip(texts, find_spans(["" if t is None else t for t in texts], trees)):
            parts, at = [], 0
            for start, rank, end, _ in spans:
                if start >= at:
                    parts += [content[at:start], f"[{KINDS[rank].upper()}]"]
                at = max(at, end)
            out.append("".join([*parts, content[at:]]) if parts else content)
        return pd.Series(out, dtype=object)

    return docs.withColumn(text, masked(F.col(text)))
