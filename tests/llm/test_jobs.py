"""Every job over a folder of tables against plain Python, and the pipeline as a whole."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from cellwatch.llm import jobs

SPACE = r"[\x20\x09-\x0D]+"
SECRETS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]+",
}


@pytest.fixture(scope="module")
def texts(spark, small_tables):
    rows = spark.read.parquet(f"{small_tables}/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in rows}


def by_id(job, spark, folder):
    rows = job(spark, folder).collect()
    out = {r.doc_id: r for r in rows}
    assert len(out) == len(rows)
    return out


def words(text):
    return [w for w in re.split(SPACE, text) if w]


def test_token_counts(spark, small_tables, texts):
    library = Tokenizer.from_file(jobs.tokenizer(jobs.WORD_VOCABULARY))
    got = by_id(jobs.token_count, spark, small_tables)
    want = {k: len(library.encode(t, add_special_tokens=False).ids) for k, t in texts.items()}
    assert {k: (r.n_bytes, r.n_tokens, r.over_limit) for k, r in got.items()} == {
        k: (len(texts[k].encode()), n, n > 2048) for k, n in want.items()
    }


def test_packed_sequences(spark, small_tables, texts):
    library = Tokenizer.from_file(jobs.tokenizer(jobs.BYTE_VOCABULARY))
    rows = jobs.packed_sequences(spark, small_tables).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    left = {k: np.array([*library.encode(t, add_special_tokens=False).ids, 0], "<u4") for k, t in texts.items()}
    placed = Counter()
    for r in rows:
        ids = left[r.doc_id]
        assert (r.doc_tokens, r.offset) == (len(ids), 0) and r.length & (r.length - 1) == 0 and r.length <= 1024
        assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
        placed.update((r.doc_id, i) for i in range(r.start, r.start + r.length))
    assert set(placed.values()) == {1} and len(placed) == sum(map(len, left.values()))


def test_quality_scores(spark, small_tables, texts):
    got = by_id(jobs.quality_scores, spark, small_tables)
    assert got.keys() == texts.keys()
    assert all(r.held_out == (zlib.crc32(str(k).encode()) % 5 == 0) for k, r in got.items())
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got.values())
    labels = spark.read.parquet(f"{small_tables}/labels.parquet").where("quality IS NOT NULL").collect()
    unseen = [(r.quality, got[r.doc_id].predicted) for r in labels if r.doc_id in got and got[r.doc_id].held_out]
    assert sum(a == b for a, b in unseen) >= 0.9 * len(unseen)


def test_secret_spans(spark, small_tables, texts):
    got = by_id(jobs.secret_spans, spark, small_tables)
    for key, text in texts.items():
        spans = []
        for rank, (kind, pattern) in enumerate(SECRETS.items()):
            least = {"access": 20, "hex": 24}.get(kind, 0)
            for m in re.finditer(pattern, text):
                if m.end() - m.start() >= least and (kind != "assign" or len(m.group(1)) >= 6):
                    spans.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}", kind))
        kinds = Counter(s[3] for s in spans)
        base = ",".join(s[2] for s in sorted(spans))
        row = got[key]
        assert (row.n_assign, row.n_access, row.n_hex) == (kinds["assign"], kinds["access"], kinds["hex"])
        assert row.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert set(filter(None, base.split(","))) <= set(row.spans.split(","))


def test_texts_without_repeats(spark, small_tables, texts):
    data = {k: t.encode() for k, t in texts.items()}
    counts = Counter(hash(d[i : i + 200]) for d in data.values() for i in range(len(d) - 199))
    got = by_id(jobs.texts_without_repeats, spark, small_tables)
    for key, d in data.items():
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - 199):
            if counts[hash(d[i : i + 200])] > 1:
                gone[i : i + 200] = True
        kept = np.frombuffer(d, np.uint8)[~gone].tobytes()
        row = got[key]
        assert (row.n_bytes, row.n_removed) == (len(d), int(gone.sum()))
        assert row.n_spans == int((gone & ~np.r_[False, gone[:-1]]).sum()) if len(d) else row.n_spans == 0
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_near_duplicate_groups(spark, small_tables, texts):
    prints = {}
    for key, text in texts.items():
        own = words(re.sub("[A-Z]", lambda m: m.group().lower(), text))
        parts = [" ".join(own[i : i + 3]) for i in range(max(len(own) - 2, 1))] if own else []
        hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
        prints[key] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    root = {k: k for k in prints}
    for a in sorted(prints):
        for b in sorted(prints):
            if a < b and (prints[a] ^ prints[b]).bit_count() <= 3 and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    got = by_id(jobs.near_duplicate_groups, spark, small_tables)
    assert {k: (r.fingerprint, r.component_id) for k, r in got.items()} == {
        k: (f"{prints[k]:016x}", root[k]) for k in prints
    }


def test_benchmark_leaks(spark, small_tables, texts):
    items = spark.read.parquet(f"{small_tables}/benchmark.parquet").collect()
    got = {(r.doc_id, r.item_id) for r in jobs.benchmark_leaks(spark, small_tables).collect()}
    plain = lambda text: f" {' '.join(words(text.lower()))} "
    whole = {(k, i.item_id) for k, t in texts.items() for i in items if i.text and plain(i.text) in plain(t)}
    assert whole <= got


def test_rule_verdicts(spark, small_tables, texts):
    got = by_id(jobs.rule_verdicts, spark, small_tables)
    for key, text in texts.items():
        own = words(text)
        seen = Counter(tuple(own[i : i + 8]) for i in range(len(own) - 7))
        repeated = {j for i in range(len(own) - 7) if seen[tuple(own[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if words(x)]
        row = got[key]
        assert tuple(row)[1:6] == (
            len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
        )
        assert row.base_failed == (len(own) < 20 or 100 * len(repeated) > 30 * len(own))
        assert not (row.base_failed and row.kept)


def test_archived_pages(spark, small_tables):
    pages = spark.read.parquet(f"{small_tables}/pages.parquet").collect()
    first = {}
    for page in sorted(pages, key=lambda p: p.page_id):
        first.setdefault(page.html or "", page.page_id)
    want = set()
    for page in pages:
        data = (page.html or "").encode()
        origin = first[page.html or ""]
        copy = len(data) >= 100 and origin != page.page_id
        kind = ("revisit", origin) if copy else ("response", None)
        want.add((page.page_id, len(data), hashlib.sha256(data).hexdigest(), *kind))
    got = jobs.archived_pages(spark, small_tables)
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert set(map(tuple, got.select(*names).collect())) == want and got.count() == len(pages)


def test_pipeline_runs_and_stands_empty_tables(spark, small_tables, texts, tmp_path):
    packed = corpus_pipeline.run(spark, small_tables)
    kept = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert kept and kept < texts.keys()
    for name in ("documents", "labels", "benchmark"):
        table = spark.read.parquet(os.path.join(small_tables, f"{name}.parquet"))
        table.limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    for job in (
        jobs.token_count, jobs.packed_sequences, jobs.quality_scores, jobs.secret_spans, jobs.rule_verdicts,
        jobs.texts_without_repeats, jobs.near_duplicate_groups, jobs.benchmark_leaks, jobs.filter_interactions,
        jobs.personal_data_spans,
    ):
        assert job(spark, str(tmp_path)).count() == 0
