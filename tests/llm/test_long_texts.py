"""Repeated strings in texts that repeat themselves, longer than one segment."""

from __future__ import annotations

import numpy as np

from forumlens.llm import substrings


def covered(texts, length):
    """Marks each byte that a string of ``length`` bytes covers which also starts anywhere else."""
    places = {}
    for row, text in enumerate(texts):
        for start in range(len(text) - length + 1):
            places.setdefault(text[start:start + length], []).append((row, start))
    marks = [np.zeros(len(text), bool) for text in texts]
    for found in places.values():
        if len(found) > 1:
            for row, start in found:
                marks[row][start:start + length] = True
    return marks


def test_runs_and_periods_over_segment_borders(spark, monkeypatch):
    monkeypatch.setattr(substrings, "SEGMENT", 500)
    monkeypatch.setattr(substrings, "SHARD_PASSAGES", 5)
    rng = np.random.default_rng(2)
    noise = "".join(map(chr, rng.integers(97, 123, 4000)))
    texts = ["a" * 1700, "xyz" * 400 + noise[:700] + "b" * 300, noise[200:1900] + "xyz" * 90, "a" * 59 + noise[2000:2900],
             noise[2500:2560] + "a" * 61, "b" * 60, noise[3000:], ""]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in substrings.remove_repeated_strings(frame, length=60).collect()}
    for row, (text, marks) in enumerate(zip(texts, covered([t.encode() for t in texts], 60))):
        kept = bytes(np.frombuffer(text.encode(), np.uint8)[~marks])
        assert bytes(found[row].kept) == kept and found[row].n_bytes == len(text), row


def test_one_byte_repeated_sixteen_million_times(spark):
    frame = spark.range(1).selectExpr("id AS doc_id", "repeat(char(97 + id), 16000000) AS text")
    row = substrings.remove_repeated_strings(frame).selectExpr("n_bytes", "length(kept) AS left", "ranges").first()
    assert (row.n_bytes, row["left"], len(row.ranges)) == (16_000_000, 0, 1)
