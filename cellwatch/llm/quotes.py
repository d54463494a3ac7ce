"""Conversations from quoted replies.

Replies repeat what they answer behind ``>`` marks, once more for every level. Quoted
passages are normalised and hashed, looked up among the messages before the reply, and
the links give each message its parent and its conversation. Built-in functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellwatch.llm.common import bind, materialise

MARKS = r"^(?:>[ \t]?)+"
# Positions, as a power of two, that one task searches for the author of a passage.
STRETCH = 8


def passages(text: Column) -> Column:
    """Passages of a message as (level, body): neighbouring lines of one quote level.

    Blank lines separate passages. Level 0 is the author's own text.
    """

    def parsed(line: Column) -> Column:
        marks = F.regexp_extract(line, MARKS, 0)
        return F.struct(
            F.length(F.regexp_replace(marks, "[^>]", "")).alias("level"),
            F.regexp_replace(line, MARKS, "").alias("body"),
        )

    def blank(line: Column) -> Column:
        return F.trim(F.regexp_replace(line["body"], r"\s+", " ")) == ""

    def grouped(lines: Column) -> Column:
        def opens(i: Column) -> Column:
            line, before = F.get(lines, i), F.get(lines, i - 1)
            return (i == 0) | (line["level"] != before["level"]) | blank(line) | blank(before)

        def cut(starts: Column) -> Column:
            return F.transform(
                starts,
                lambda start, k: F.struct(
                    F.get(lines, start)["level"].alias("level"),
                    F.array_join(
                        F.transform(
                            F.slice(
                                lines,
                                start + 1,
                                F.coalesce(F.get(starts, k + 1), F.size(lines)) - start,
                            ),
                            lambda line: line["body"],
                        ),
                        "\n",
                    ).alias("body"),
                ),
            )

        return bind(F.filter(F.sequence(F.lit(0), F.size(lines) - 1), opens), cut)

    lines = F.transform(F.split(F.coalesce(text, F.lit("")), r"\r?\n"), parsed)
    return F.filter(bind(lines, grouped), lambda p: ~blank(p))


def passage_hash(body: Column) -> Column:
    """Digest of a passage without regard to case and white space."""
    return F.unhex(F.md5(F.lower(F.trim(F.regexp_replace(body, r"\s+", " ")))))


def parts(body: Column) -> Column:
    """A passage and each of its lines, as replies may quote single lines."""
    return F.array_distinct(F.concat(F.array(body), F.split(body, "\n")))


def earlier_authors(parsed: DataFrame) -> DataFrame:
    """For every quoted part, its latest ``author`` before the reply and how many there were.

    ``parsed`` has thread, position, level, whole and hash. ``nearness`` is the quote's
    level below zero. A thread is searched in stretches of positions, and the last author
    of each stretch is handed on to the later ones, so a frequent passage of a long
    thread is spread over tasks. Parts without an earlier author are left out.
    """
    quote = F.when(F.col("level") > 0, F.struct((-F.col("level")).alias("nearness"), "whole"))
    seen = materialise(
        parsed.groupBy("thread", "hash", "position")
        .agg(F.max(F.col("level") == 0).alias("own"), F.max(quote).alias("quote"))
        .withColumn("stretch", F.shiftright(F.col("position").cast("long"), STRETCH)),
        "passages",
    )
    before = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    author = F.when(F.col("own"), F.col("position"))
    near = before("thread", "hash", "stretch").orderBy("position")
    far = before("thread", "hash").orderBy("stretch")
    handed = materialise(
        seen.groupBy("thread", "hash", "stretch")
        .agg(F.max(author).alias("last"), F.count(author).alias("n"))
        .select(
            "thread", "hash", "stretch",
            F.max("last").over(far).alias("last"), F.sum("n").over(far).alias("n"),
        )
        .where("last IS NOT NULL"),
        "earlier_stretches",
    )
    return (
        seen.select(
            "thread", "hash", "position", "stretch", "quote",
            F.max(author).over(near).alias("latest"), F.count(author).over(near).alias("authors"),
        )
        .where("quote IS NOT NULL")
        .join(handed, ["thread", "hash", "stretch"], "left")
        .select(
            "thread", "position", "quote.*",
            F.coalesce("latest", "last").alias("author"),
            (F.col("authors") + F.coalesce("n", F.lit(0))).alias("authors"),
        )
        .where("author IS NOT NULL")
    )


def roots(links: DataFrame) -> DataFrame:
    """(thread, position, root, depth) of every link (thread, position, parent).

    Every round doubles the distance that a pointer spans, so long chains take few
    rounds, and pointers that have arrived take part as targets only.
    """
    start = [F.col("parent").alias("root"), F.lit(1).alias("depth"), F.lit(True).alias("moving")]
    state = materialise(links.select("thread", "position", *start), "roots")
    while not state.where("moving").isEmpty():
        above = state.select(
            "thread",
            F.col("position").alias("root"),
            F.col("root").alias("above"),
            F.col("depth").alias("more"),
        )
        moved = state.where("moving").join(above, ["thread", "root"], "left").select(
            "thread",
            "position",
            F.coalesce("above", "root").alias("root"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("above").isNotNull().alias("moving"),
        )
        state = materialise(state.where("NOT moving").unionByName(moved), "roots")
    return state.drop("moving")


def link_quotes(
    messages: DataFrame, thread: str = "conv_id", position: str = "turn", text: str = "text"
) -> DataFrame:
    """Messages without their quotes, linked to what they answer.

    Adds ``reply_to`` (position of the latest message whose own words the reply quotes, at
    the first level that has an author; NULL: none), ``root`` (position of the conversation's first
    message) and ``depth``; sorting by thread, root, depth and position gives reply
    order. ``text`` keeps the author's own passages, a blank line between them.
    Passages and their lines are looked up within ``thread``, among earlier messages; the
    latest author counts. What only one message wrote decides before what recurs, such as
    greetings. ``position`` is a whole number. Every row stays: NULL and
    empty texts answer nothing, rows without thread or position link to nothing, and
    repeated rows get equal links.
    """
    parsed = (
        messages.where(F.col(thread).isNotNull() & F.col(position).isNotNull())
        .select(
            F.col(thread).alias("thread"),
            F.col(position).alias("position"),
            F.explode(passages(F.col(text))).alias("passage"),
        )
        .select("*", F.explode(parts(F.col("passage.body"))).alias("part"))
        .select(
            "thread",
            "position",
            "passage.level",
            (F.col("part") == F.col("passage.body")).alias("whole"),
            passage_hash(F.col("part")).alias("hash"),
        )
    )
    links = (
        earlier_authors(parsed)
        .groupBy("thread", "position")
        .agg(F.max(F.struct("nearness", F.col("authors") == 1, "whole", "author")).alias("best"))
        .select("thread", "position", F.col("best.author").alias("parent"))
    )
    links = materialise(links, "replies")
    placed = roots(links).join(links, ["thread", "position"]).select(
        F.col("thread").alias("__thread"), F.col("position").alias("__position"),
        F.col("parent").alias("reply_to"), "root", "depth",
    )
    own = F.array_join(
        F.transform(
            F.filter(passages(F.col(text)), lambda p: p["level"] == 0), lambda p: p["body"]
        ),
        "\n\n",
    )
    kept = [c for c in messages.columns if c not in ("reply_to", "root", "depth")]
    joined = messages.select(*[own.alias(c) if c == text else F.col(f"`{c}`") for c in kept]).join(
        placed,
        (F.col(thread) == F.col("__thread")) & (F.col(position) == F.col("__position")),
        "left",
    )
    return joined.drop("__thread", "__position").withColumns(
        {"root": F.coalesce("root", F.col(position)), "depth": F.coalesce("depth", F.lit(0))}
    )
