"""Near copies, repeats, benchmark leaks, archives and quotes against brute force on made-up rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from cellwatch.llm import contamination, quality, quotes, repeats, simhash, warc
from cellwatch.llm.components import connected_components

DOCS = "doc_id long, text string, leaks string"


def prose(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(count)]


def test_close_pairs_equal_all_pairs():
    rng = np.random.default_rng(3)
    codes = rng.integers(0, 2**64, 40, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (12, 40), dtype=np.uint64)
    codes = np.unique(np.concatenate([codes, *(codes ^ f for f in flips), codes ^ flips[0] ^ flips[1]]))
    codes = codes[np.argsort(simhash.gray_rank(codes))]
    found = {
        (min(a, b), max(a, b))
        for left, right in simhash.close_pairs(codes, 3)
        for a, b in zip(left.tolist(), right.tolist())
    }
    apart = np.bitwise_count(codes[:, None] ^ codes[None, :])
    assert found == {(a, b) for a, b in zip(*np.nonzero((apart > 0) & (apart <= 3))) if a < b}


@pytest.mark.parametrize("crowd", [simhash.CROWD, 1])
def test_links_connect_all_close_fingerprints(spark, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    rng = np.random.default_rng(4)
    codes = rng.integers(0, 2**64, 30, dtype=np.uint64)
    for _ in range(6):
        codes = np.unique(np.concatenate([codes, codes ^ (np.uint64(1) << rng.integers(0, 64, len(codes), dtype=np.uint64))]))[:900]
    prints = spark.createDataFrame([(int(c),) for c in codes.view(np.int64)], "fingerprint long")
    root = list(range(len(codes)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    near = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 3
    for a, b in zip(*np.nonzero(np.triu(near, 1))):
        root[find(int(a))] = find(int(b))
    got = connected_components(simhash.link_fingerprints(prints)).collect()
    group = {r.node: r.component for r in got}
    values = codes.view(np.int64).tolist()
    label = [group.get(v, v) for v in values]
    same = lambda keys: {frozenset(v for v, k in zip(values, keys) if k == key) for key in set(keys)}
    assert same(label) == same([find(i) for i in range(len(codes))])


def test_near_duplicate_groups(spark):
    long = prose(1, 400)
    near = [*long[:200], "changed", *long[201:]]
    rows = [(5, " ".join(long), "x"), (7, " ".join(near).upper(), "x"), (9, " ".join(prose(2, 300)), "x"),
            (11, None, "x"), (12, " \n", "x"), (12, " \n", "x")]
    got = simhash.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    groups = sorted((r.doc_id, r.component_id) for r in got)
    assert groups == [(5, 5), (7, 5), (9, 9), (11, 11), (12, 11), (12, 11)]
    want = simhash.fingerprint(" ".join(long), 3, xxhash.xxh64_intdigest)
    assert {r.fingerprint % 2**64 for r in got if r.doc_id == 5} == {want}
    assert simhash.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_each_group_of_near_copies_keeps_one_document(spark):
    texts = [" ".join(prose(20 + i, 400)) for i in range(4)]
    first, second, third, other = texts
    near = [t.upper() for t in texts]
    rows = [(5, first), (7, near[0]), (7, second), (8, near[1]), (None, third), (None, near[2]), (9, other), (9, other)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], DOCS)
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert len(kept) == 4 and {(5, first), (7, second), (9, other)} < set(kept)
    assert {text for key, text in kept if key is None} < {third, near[2]}


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 150)] + [(7, 7), (101, 100)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {
        **{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 150)}
    }


@pytest.mark.parametrize("crowd", [repeats.CROWD, 1])
def test_repeats_equal_brute_force(spark, crowd):
    shared = " ".join(prose(4, 80))
    texts = [
        None, "", "short", "ab" * 300, shared, shared, "é" + shared[:250] + "Ω", "x" + shared[40:],
        " ".join(prose(5, 100)), shared[:199], "y" * 199, "\x00" * 201,
        *[" ".join(prose(60 + i, 30)) + shared[90 - i : 310 + 7 * i] + "".join(prose(80 + i, 30)) for i in range(12)],
    ]
    counts = Counter(
        t.encode()[i : i + 200] for t in texts if t for i in range(len(t.encode()) - 199)
    )
    got = repeats.drop_repeats(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), crowd=crowd
    )
    for row in got.collect():
        data = (texts[row.doc_id] or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - 199):
            if counts[data[i : i + 200]] > 1:
                gone[i : i + 200] = True
        assert row.kept == bytes(b for b, g in zip(data, gone) if not g)
        assert row.n_spans == np.count_nonzero(gone[:-1] & ~np.r_[False, gone[:-2]][: len(data)])


def test_repeats_inside_long_repetitive_texts(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK", 5000)
    random_text = " ".join(prose(70, 400))
    texts = ["a" * 3_000_000, "ab" * 200_000 + "end", "a" * 150 + "b", random_text * 9, random_text[:2000] + "!" + random_text[100:900]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.kept.decode(), r.n_spans) for r in repeats.drop_repeats(docs).collect()}
    # The last text shares all but the strings across its own joint.
    assert got == {0: ("", 1), 1: ("end", 1), 2: (texts[2], 0), 3: ("", 1), 4: ("!", 2)}


def test_repeats_with_shared_and_missing_keys(spark):
    once, twice = " ".join(prose(6, 90)), " ".join(prose(7, 90))
    rows = [(1, once), (1, twice), (None, twice), (None, "short"), (2, None)]
    got = repeats.drop_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.kept.decode(), r.n_spans) for r in got) == sorted(
        [(1, once, 0), (1, "", 1), (0, "", 1), (0, "short", 0), (2, "", 0)]
    )


def test_leaks_tolerate_substitutions(spark):
    items = [(i, " ".join(prose(50 + i, 40))) for i in range(20)] + [(90, None), (91, " "), (92, "tiny item")]
    rng, docs = random.Random(8), []
    for i, text in items[:20]:
        own = text.split()
        for at in rng.sample(range(40), 4):
            own[at] = "replaced"
        docs.append((i, " ".join(prose(200 + i, 60) + own + prose(300 + i, 60)).title(), "x"))
    docs += [(100, " ".join(prose(999, 500)), "x"), (101, None, "x"), (102, "", "x"), (103, "a Tiny, item!", "x")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contamination.find_leaks(spark.createDataFrame(docs, DOCS), benchmark).collect()
    got = {r.doc_id: [x.item_id for x in r.leaks] for r in found}
    assert got == {**{i: [i] for i in range(20)}, 100: [], 101: [], 102: [], 103: [92]}
    assert contamination.find_leaks(spark.createDataFrame(docs, DOCS), benchmark.limit(0)).count() == 24


@pytest.mark.parametrize("block", [contamination.BLOCK_WORDS, 50])
def test_items_with_equal_or_missing_ids_are_all_searched(spark, monkeypatch, block):
    monkeypatch.setattr(contamination, "BLOCK_WORDS", block)
    texts = [" ".join(prose(400 + i, 40)) for i in range(4)]
    benchmark = spark.createDataFrame(list(zip([7, 7, None, None], texts)), "item_id long, text string")
    docs = spark.createDataFrame([(i, f"before {t} after", "x") for i, t in enumerate(texts)], DOCS)
    found = {r.doc_id: [x.item_id for x in r.leaks] for r in contamination.find_leaks(docs, benchmark).collect()}
    assert found == {0: [7], 1: [7], 2: [None], 3: [None]}


def test_archives_round_trip(spark):
    pages = [(9, "u", "same " * 40), (4, None, "same " * 40), (6, "a\r\nb", "same " * 40),
             (1, "u", None), (2, "u", "x"), (3, "u", "x"), (5, "u", "é" * 60 + "\r\n\r\n")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r for r in warc.read_archives(warc.archive_pages(table)).collect()}
    assert len(got) == len(pages)
    for page, _, html in pages:
        data = (html or "").encode()
        row = got[page]
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        copy = page in (6, 9)
        assert (row.record_type, row.refers_to) == (("revisit", 4) if copy else ("response", None))
    assert warc.read_archives(warc.archive_pages(table.limit(0))).count() == 0


def test_archives_keep_pages_that_share_an_id(spark):
    big, copy = 2**60 + 1, "copied " * 40
    pages = [(big, copy), (None, copy), (None, "other " * 40), (None, "x"), (big + 4, copy), (big + 4, "own " * 40)]
    table = spark.createDataFrame([(p, "u", h) for p, h in pages], "page_id long, url string, html string")
    got = warc.read_archives(warc.archive_pages(table.coalesce(1))).collect()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = {(p, digest(h), big if h == copy and p != big else None) for p, h in pages}
    assert len(got) == len(pages)
    assert {(r.page_id, r.payload_digest, r.refers_to) for r in got} == want
    assert all((r.record_type == "revisit") == (r.refers_to is not None) for r in got)


def test_replies_follow_quotes(spark):
    # Made-up mail thread with nested quotes.
    mails = [
        (1, 0, "Shall we meet?\n\nBring the maps."),
        (1, 1, "> Shall we  MEET?\nYes."),
        (1, 2, ">> Shall we meet?\n> Yes.\n\nGood."),
        (1, 3, "> Bring the maps.\nWhich maps?"),
        (1, 4, "> never written\nWhat?"),
        (2, 1, "> Shall we meet?\nOther thread."),
        (2, None, None),
    ]
    got = quotes.link_quotes(spark.createDataFrame(mails, "conv_id long, turn long, text string"))
    links = {(r.conv_id, r.turn): (r.reply_to, r.root, r.depth, r.text) for r in got.collect()}
    assert links == {
        (1, 0): (None, 0, 0, "Shall we meet?\n\nBring the maps."),
        (1, 1): (0, 0, 1, "Yes."),
        (1, 2): (1, 0, 2, "Good."),
        (1, 3): (0, 0, 1, "Which maps?"),
        (1, 4): (None, 4, 0, "What?"),
        (2, 1): (None, 1, 0, "Other thread."),
        (2, None): (None, None, 0, ""),
    }


def test_replies_to_recurring_trimmed_and_missing_messages(spark):
    # Made-up mail thread.
    mails = [
        (1, "Thanks."),
        (2, "The first line.\nThe second line.\nThe third line."),
        (8, "Here is the plan.\n\nThanks."),
        (9, "> Thanks.\nWelcome."),
        (10, "Noted.\n\nThanks."),
        (11, "> Here is the plan.\n>\n> Thanks.\nI agree."),
        (12, "> The second line.\nWhy?"),
        (13, ">> Welcome.\n> A lost message.\nWhere is it?"),
        (900, "> Thanks.\nLate."),
        (901, "> The first line.\n> The second line.\nLate too."),
    ]
    rows = spark.createDataFrame([(1, *m) for m in mails], "conv_id long, turn long, text string")
    got = {r.turn: r.reply_to for r in quotes.link_quotes(rows).collect()}
    assert got == {1: None, 2: None, 8: None, 9: 8, 10: None, 11: 8, 12: 2, 13: 9, 900: 10, 901: 2}


def test_quality_stage_learns_from_every_label(spark, tmp_path):
    """Made-up texts, 22,500 labelled: the stage keeps those above the cut that all of them give."""
    text = F.expr("concat_ws(' ', 'Word', doc_id, repeat('x9 ', int(doc_id % 97) + 40 * int(doc_id % 2)))")
    docs = spark.range(22_500).selectExpr("id AS doc_id").withColumn("text", text)
    docs.selectExpr("doc_id", "int(doc_id % 2) AS quality").write.parquet(f"{tmp_path}/labels.parquet")
    model = quality.train(docs, spark.read.parquet(f"{tmp_path}/labels.parquet"))
    raw = model.raw(quality.text_features(F.col("text"))).alias("raw")
    rows = docs.select("doc_id", raw).collect()
    low, high = (
        np.quantile([r.raw for r in rows if r.doc_id % 2 == label], share) for label, share in ((1, 0.01), (0, 0.99))
    )
    kept = {r.doc_id for r in corpus_pipeline.keep_quality(spark, docs, str(tmp_path)).collect()}
    cut = (low + high) / 2
    assert all((r.doc_id in kept) == (r.raw > cut) for r in rows if abs(r.raw - cut) > 1e-9)
