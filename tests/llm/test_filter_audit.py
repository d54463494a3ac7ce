"""Filter interactions against plain Python on small made-up documents."""

from __future__ import annotations

import re
from itertools import permutations

import pytest

from cellwatch.llm import filter_audit, jobs

DOCS = "doc_id long, text string, lang string, row string, words string"


def many(count: int, distinct: int) -> str:
    return " ".join(f"w{i % distinct}" for i in range(count))


TEXTS = [
    None, "", " \n\t", many(199, 199), many(200, 100), many(200, 99), many(250, 250), many(250, 250),
    many(250, 250) + " #", many(300, 300) + " SHOUTING" * 20, "A" * 3 + "b" * 97, "A" * 4 + "b" * 96,
    "a b \x1c é\x85漢字 | X", many(201, 201) + " end", "x" * 50_000, many(60_000, 40_000),
]


def rows():
    out = [(i, t, ["en", "fr", None][i % 3], "r", "w") for i, t in enumerate(TEXTS)]
    return out + [(100 + i, t, "en", "r", "w") for i, t in enumerate(TEXTS)] + [(200, "a B", "", None, None)]


def failures(docs):
    first = {}
    for key, text, *_ in docs:
        first[text or ""] = min(key, first.get(text or "", key))
    for key, text, lang, *_ in docs:
        text = text or ""
        own = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        fails = {
            "A": len(own) < 200,
            "B": 100 * len(set(own)) < 50 * len(own),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": first[text] < key,
        }
        yield key, lang or "", {f for f, failed in fails.items() if failed}


def expected(docs, good, toxic):
    judged = list(failures(docs))
    out, removed_by = {}, {}
    for part in {p for _, p, _ in judged}:
        for order in permutations("ABCDE"):
            left = [(k, f) for k, p, f in judged if p == part]
            for step, name in enumerate(order, 1):
                removed = [k for k, f in left if name in f]
                failing = [f for _, p, f in judged if p == part and name in f]
                left = [(k, f) for k, f in left if name not in f]
                out[part, "".join(order), step] = [
                    len(left), len(removed), len(failing) - len(removed), failing.count({name}),
                    len(good.intersection(removed)), len(toxic.intersection(removed)),
                ]
                removed_by[part, name] = removed_by.get((part, name), 0) + len(removed)
    return {k: (*v, removed_by[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_interactions_equal_plain_python(spark, tmp_path):
    docs = rows()
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 120, 3)] + [(1, None, None)]
    spark.createDataFrame(docs, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = jobs.filter_interactions(spark, str(tmp_path)).collect()
    good = {k for k, quality, _ in labels if quality == 1}
    toxic = {k for k, _, mark in labels if mark == 1}
    assert len(got) == 3 * 600
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == expected(docs, good, toxic)


@pytest.mark.parametrize("size", [1, 10**9])
def test_matrix_restores_word_counts(spark, size):
    docs = spark.createDataFrame(rows(), DOCS).where("doc_id < 100")
    matrix, dictionary = filter_audit.term_matrix(docs, shard_bytes=size)
    words = {r.term: r.word for r in dictionary.collect()}
    assert len(set(words.values())) == len(words)
    seen = {}
    for shard in matrix.collect():
        for i, row in enumerate(shard.rows):
            own = slice(shard.ends[i], shard.ends[i + 1])
            seen[row.doc_id] = {words[shard.terms[p]]: n for p, n in zip(shard.places[own], shard.counts[own])}
    for key, text in enumerate(TEXTS):
        own = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
        assert seen[key] == {w: own.count(w) for w in set(own)} if len(own) < 1000 else len(seen[key]) == 40_000


def test_no_documents_no_rows(spark):
    docs = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(docs, labels).count() == 0


def test_documents_without_or_with_equal_keys(spark):
    docs = spark.createDataFrame([(None, "a", "en"), (4, "a", "en"), (4, "a", "en"), (5, "a", "en")], "doc_id long, text string, lang string")
    got = filter_audit.failed_filters(docs).collect()
    assert sorted((r.key or 0, "".join(r.failed)) for r in got) == [(0, "A"), (4, "A"), (4, "A"), (5, "AE")]
