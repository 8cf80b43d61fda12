"""Pattern spans against plain patterns, and harmless values that look like personal data."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from forumlens.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def plain_spans(text):
    spans = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m.group() if c.isdigit()]
            luhn = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m.group().split("."))
                    or kind == "card" and 14 <= len(digits) <= 19 and luhn or kind == "phone" and 10 <= len(digits) <= 15):
                spans.append((kind, *m.span()))
    return sorted(spans, key=lambda s: (s[1], list(PATTERNS).index(s[0])))


def test_pattern_spans_of_random_texts():
    rng = random.Random(6)
    parts = ["a", "b.c", "@", "x@y.de", ".", "1", "23", "255", "256", "1.2.3.4", "+", "+49 30 ", "-", " ", "(", ")", "4111 1111 1111 1111",
             "0", "ü", "%", "@z", "00", "\n"]
    for _ in range(30_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        assert personal_data.pattern_spans(text) == plain_spans(text), text


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("documents"))
    rng = random.Random(4)
    words = "the of and to in is that for with as on are this be at by from have or one had not but what all were".split()
    texts = [" ".join(rng.choices(words, k=rng.randint(20, 400))) for _ in range(300)]
    # Invented personal data.
    texts += [None, "", "write to ann@example.org or call +1 (555) 010-9999 today", "4111 1111 1111 1111 and 10.0.0.1"]
    spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(1, texts[1], 0)],
                          "doc_id long, text string, found int").write.parquet(f"{folder}/documents.parquet")
    return folder, texts


def test_report_of_every_document(spark, stored):
    folder, texts = stored
    rows = personal_data.personal_data_report(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted([*range(len(texts)), 1])
    for r in rows:
        spans = plain_spans(texts[r.doc_id] or "")
        line = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert r.base_sha256 == hashlib.sha256(line.encode()).hexdigest() and set(line.split(",")) <= set(r.spans.split(","))
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(k == kind for k, *_ in spans) for kind in PATTERNS)


def test_long_numbers_dates_and_hashes_are_left_alone(spark, stored):
    folder, texts = stored
    tagger = personal_data.fit_tagger(spark.read.parquet(f"{folder}/documents.parquet"))
    rng = np.random.default_rng(12)
    digits = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    harmless = []
    for i in range(100):  # all invented
        number = digits(16)
        harmless += [f"order {number} was sent", f"isbn 978-3-{digits(4)}-{digits(4)}-{digits(1)} is out", f"at 17{digits(11)} ms",
                     f"on 2024-0{1 + i % 9}-1{i % 10} 1{i % 10}:2{i % 10}:3{i % 10} we met", f"commit {rng.bytes(20).hex()} broke it"]
    found = [(text, added) for text, (_, added) in zip(harmless, personal_data.find_spans(harmless, tagger)) if added]
    assert len(found) <= 5, found
