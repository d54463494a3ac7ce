"""Text quality rules: a threshold table compiled into one Spark projection.

Every metric and every verdict is a built-in column expression, so the rules run
inside the scan's own stage: no shuffle, no user function.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwatch.llm.common import bind, words

SYMBOLS = r"[#*$%&|<>]"
HAS_WORD = r"[^\x20\x09-\x0D]"
WINDOW = 8

# Frequent function words of English, French, German and Spanish prose.
STOP_WORDS = (
    "the of and to in is that it for with was are this be "
    "le la les de des et un une que qui en est pour dans "
    "der die das und ein eine nicht mit den von zu ist "
    "el los las una y del por con para se"
).split()


@dataclass(frozen=True)
class Rule:
    """Keep a text only if ``low <= value(metrics) <= high``; a missing bound is open."""

    name: str
    value: Callable[[Column], Column]
    low: float | None = None
    high: float | None = None

    def fails(self, metrics: Column) -> Column:
        value = self.value(metrics)
        too_low = F.lit(False) if self.low is None else value < self.low
        return too_low if self.high is None else too_low | (value > self.high)


def per_word(metric: str) -> Callable[[Column], Column]:
    return lambda m: m[metric] / F.greatest(m["n_words"], F.lit(1))


# Too few words, or more than 30 % of the words in repeated passages.
BASE_RULES = (
    Rule("min_words", lambda m: m["n_words"], low=20),
    Rule("max_repeats", lambda m: 100 * m["n_repeat_words"] - 30 * m["n_words"], high=0),
)

# Bounds that running prose keeps with room to spare. Word length and symbol density
# catch code dumps and separators, the stop-word share catches tables, lists and
# shouted text, the line ratio catches boilerplate.
PROSE_RULES = (
    Rule("mean_word_length", per_word("word_chars"), low=2, high=15),
    Rule("symbol_ratio", per_word("n_symbols"), high=0.25),
    Rule("stop_word_ratio", per_word("n_stop_words"), low=0.02),
    Rule(
        "duplicate_lines",
        lambda m: m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1)),
        high=0.5,
    ),
)


def repeated_words(hashes: Column) -> Column:
    """Words inside windows that occur twice or more, from the hashes of all windows."""

    def covered(starts: Column) -> Column:
        steps = F.transform(
            starts,
            lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW))),
        )
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeated(ordered: Column) -> Column:
        same = lambda window, i: F.coalesce(
            F.get(ordered, i)["hash"] == window["hash"], F.lit(False)
        )
        hits = F.filter(ordered, lambda w, i: ((i > 0) & same(w, i - 1)) | same(w, i + 1))
        return bind(F.array_sort(F.transform(hits, lambda w: w["at"])), covered)

    def counted(hashes: Column) -> Column:
        ordered = F.array_sort(
            F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        )
        unique = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(unique, F.lit(0)).otherwise(bind(ordered, repeated))

    return bind(hashes, counted)


def text_metrics(text: Column) -> Column:
    """The counts that the rules compare, as one struct of longs.

    n_words, word_chars (code points in words), n_symbols, n_lines (with a word),
    n_dup_lines (equal to an earlier line), n_repeat_words (in windows of eight words
    found twice or more) and n_stop_words. NULL counts as the empty text.
    """
    content = F.coalesce(text, F.lit(""))

    def measured(parts: Column) -> Column:
        own, lines = parts["words"], parts["lines"]
        size = F.size(own)
        windows = F.transform(
            F.sequence(F.lit(1), size - (WINDOW - 1)),
            lambda i: F.xxhash64(F.slice(own, i, F.lit(WINDOW))),
        )
        repeats = F.when(size >= WINDOW, repeated_words(windows)).otherwise(F.lit(0))
        counts = {
            "n_words": size,
            "word_chars": F.length(F.array_join(own, "")),
            "n_symbols": parts["n_symbols"],
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": repeats,
            "n_stop_words": F.size(F.filter(own, lambda word: word.isin(STOP_WORDS))),
        }
        return F.struct(*[count.cast("long").alias(name) for name, count in counts.items()])

    parts = F.struct(
        words(text).alias("words"),
        F.filter(F.split(content, "\n"), lambda line: line.rlike(HAS_WORD)).alias("lines"),
        F.regexp_count(content, F.lit(SYMBOLS)).alias("n_symbols"),
    )
    return bind(parts, measured)


def apply_rules(
    docs: DataFrame, rules: Sequence[Rule] = PROSE_RULES, text: str = "text"
) -> DataFrame:
    """Add ``rule_report``: metrics, ``base_failed``, ``failed_rules`` (names) and ``kept``.

    The base rules always count. Rows are judged one by one, so repeated rows get
    equal verdicts. NULL and empty texts fail for lack of words. A column of the
    same name is replaced; no other column is touched.
    """

    def judged(metrics: Column) -> Column:
        base = BASE_RULES[0].fails(metrics) | BASE_RULES[1].fails(metrics)
        failed = [F.when(r.fails(metrics), F.lit(r.name)) for r in (*BASE_RULES, *rules)]
        return F.struct(
            metrics.alias("metrics"),
            base.alias("base_failed"),
            F.array_compact(F.array(*failed)).alias("failed_rules"),
            F.coalesce(*failed).isNull().alias("kept"),
        )

    return docs.withColumn("rule_report", bind(text_metrics(F.col(text)), judged))
