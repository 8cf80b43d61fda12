"""Near-duplicate documents among many that share a part of their text, made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from forumlens.llm import near_duplicates, sketches


def test_copies_are_found_among_many_alike_forms(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BUCKET_DOCUMENTS", 8)  # crowded buckets meet in blocks
    rng = random.Random(12)
    form = [f"form{i}" for i in range(28)]  # gives any two documents a similarity of about 0.3
    texts = [form + [f"w{rng.randrange(10**9)}" for _ in range(32)] for _ in range(2500)]
    copies = [text[:-1] + ["changed"] for text in texts[:150]]
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts + copies)], "doc_id long, text string")
    found = near_duplicates.near_duplicates(df, 2).where("doc_id <> component_id").collect()
    assert {r.doc_id: r.component_id for r in found} == {2500 + i: i for i in range(150)}


def test_agreements_count_equal_registers():
    rng = np.random.default_rng(3)
    left, right = rng.integers(0, 3, (2, 50, sketches.REGISTERS), dtype=np.uint16)
    assert (sketches.agreements(left, right) == (left == right).sum(1)).all()
    assert sketches.agreements(left, left).tolist() == [sketches.REGISTERS] * 50


def test_large_clusters_in_several_pieces_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BUCKET_DOCUMENTS", 10)
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 10)
    rng = random.Random(5)
    text, texts = [f"w{i}" for i in range(80)], []
    for i in range(240):  # one text drifts on in small steps, with some larger ones in between
        for _ in range(9 if i % 40 == 39 else 2):
            text[rng.randrange(80)] = f"n{rng.randrange(10**9)}"
        texts.append(list(text))
    texts += [texts[0][:-1] + [f"copy{i}"] for i in range(200)]
    sets = [set(zip(t, t[1:])) for t in texts]
    want = list(range(len(sets)))
    for i, one in enumerate(sets):
        for j in range(i):
            if want[i] != want[j] and 100 * len(one & sets[j]) >= 80 * len(one | sets[j]):
                low, high = sorted((want[i], want[j]))
                want = [low if w == high else w for w in want]
    assert 3 < len(set(want)) < 60
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(df, 2).collect()}
    assert [found[i] for i in range(len(texts))] == want


def test_every_text_of_a_repeated_id_links(spark):
    rng = random.Random(8)
    texts = [" ".join(f"w{rng.randrange(10**9)}" for _ in range(60)) for _ in range(40)]
    rows = [(i // 2 + 100, text) for i, text in enumerate(texts)]  # ids 100 to 119 have two texts each
    rows += [(i, text + " more") for i, text in enumerate(texts)] + [(200, texts[0]), (100, " "), (100, None)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect()
    assert len(found) == len(rows)
    want = {i: i // 2 * 2 for i in range(40)} | {i + 100: i * 2 for i in range(20)} | {200: 0}
    assert {(r.doc_id, r.component_id) for r in found if r.n_shingles} == set(want.items())


def test_a_large_group_moves_little_more_than_its_rows(spark):
    for rows in (20_000, 80_000):
        members = spark.range(rows).selectExpr("1L AS group", "id AS doc_id", f"{rows // 1000} AS blocks")
        moved = near_duplicates._first_meetings(members).selectExpr("SUM(SIZE(meets)) AS n").first().n
        assert rows < moved < 1.1 * rows
