"""Personal data spans against the plain patterns, and the model on held-out sentences.

All names, numbers and addresses are made up for the tests.
"""

from __future__ import annotations

import random
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellwatch.llm import jobs, personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [sum(map(int, str(int(d) * (1 + i % 2)))) for i, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def plain_spans(text):
    spans = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            keep = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m.group().split(".")) if kind == "ip" else None,
                "card": 12 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }
            if keep[kind]:
                spans.append((m.start(), rank, m.end()))
    return sorted(spans)


@settings(max_examples=600, deadline=None)
@given(st.lists(st.sampled_from(["@", ".", "a", "b-", "+", "1", "25", "0", " ", "(", ")", "-", "4111111111111111", "é", "1.2.3.4", "+1 2345678"]), max_size=24))
def test_pattern_spans_equal_the_plain_patterns(parts):
    text = "".join(parts)
    assert personal_data.pattern_spans(text) == plain_spans(text)


@pytest.fixture(scope="module")
def trees(spark):
    return personal_data.train(spark)


def test_held_out_sentences(trees):
    rng = random.Random(99)
    sentences = [personal_data.generated_sentence(rng) for _ in range(2000)]
    found = personal_data.find_spans([text for text, _ in sentences], trees)
    added = [(i, *s[:3]) for i, spans in enumerate(found) for s in spans if s[3] is not None]
    hidden = {
        (i, *s) for i, (text, spans) in enumerate(sentences)
        for s in spans if not any(a < s[2] and s[0] < b for a, _, b in personal_data.pattern_spans(text))
    }
    assert len(hidden.intersection(added)) >= 0.9 * len(hidden)
    assert len(hidden.intersection(added)) >= 0.97 * len(added)


def test_neighbours_and_ordinary_numbers(trees):
    texts = [
        "so 4111 1111 1111 1111 5500005555555559 then", "his +1 (487) 555-7209 4111111111111111 of",
        "mail jane.roe (at) example (dot) org now", "on 2024-05-17 12:30:45 we sold 1234567 of 98.765432109",
        "9807915762804491 lesen", "order 1234567890 and 3.14159265358979",
    ]
    found = personal_data.find_spans(texts, trees)
    assert [[t[s[0] : s[2]] for s in spans] for t, spans in zip(texts, found)] == [
        ["4111 1111 1111 1111", "5500005555555559"], ["+1 (487) 555-7209", "4111111111111111"],
        ["jane.roe (at) example (dot) org"], [], [], [],
    ]


@pytest.mark.parametrize("unit", ["1", "1 ", "a", "a@", "@b.c", "1.", "+1", "+1 (", "1:", " at ", "4111111111111111 ", "(1)-"])
def test_long_texts_take_linear_time(trees, unit):
    start = time.perf_counter()
    personal_data.find_spans([unit * (300_000 // len(unit))], trees)
    assert time.perf_counter() - start < 30


def test_reports_and_masks(spark, trees, tmp_path):
    texts = [None, "", "é jo@example.org or +49 30 1234567!", "ip 10.0.0.1", "jo@example.org", "4111 1111 1111 1111 5500005555555559"]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)] + [(4, texts[4], "x", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, personal_data string, spans string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = jobs.personal_data_spans(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    spans = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone, r.spans) for r in got}
    assert spans == {
        0: (0, 0, 0, 0, ""), 1: (0, 0, 0, 0, ""), 2: (1, 0, 0, 1, "email:2:16,phone:20:34"),
        3: (0, 1, 0, 0, "ip:3:11"), 4: (1, 0, 0, 0, "email:0:14"), 5: (0, 0, 0, 0, "card:0:19,card:20:36"),
    }
    masked = {r.doc_id: r.text for r in personal_data.redact(docs, trees).collect()}
    assert masked[0] is None and masked[2] == "é [EMAIL] or [PHONE]!" and masked[5] == "[CARD] [CARD]"
    assert personal_data.find_personal_data(docs.limit(0), trees).count() == 0
