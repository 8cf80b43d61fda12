"""The stored question index against a plain scan of all questions."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

from forumlens.plans.search import build_question_index, search_questions

# Made up for the tests: markup between words, words in several scripts, empty and missing texts.
QUESTIONS = [
    (1, 1, "Sort a LIST", "<p>How to sort<b>a</b>list of lists?</p>"),
    (2, 1, "Über café", "über <code>list</code> <unclosed list"),
    (3, 1, None, None), (4, 1, "", ""), (5, 1, "42 lists", "a a a a sort"),
    (6, 2, "sort sort sort", "an answer"), (7, 1, "Sort a LIST", "<p>How to sort<b>a</b>list of lists?</p>"),
] + [(i, 1, "a common title", "a " * (i % 7)) for i in range(100, 160)]
PHRASES = [(1, "sort the list list"), (2, "ÜBER"), (3, None), (4, "?!"), (5, "unknown"), (6, "a"), (7, "42-sort")]


def words(text):
    return [w.lower() for w in re.findall(r"[^\W_]+", text or "")]


def scan(phrase, k):
    docs = {i: words(t) + words(re.sub("<[^>]*>", " ", b or "")) for i, kind, t, b in QUESTIONS if kind == 1}
    mean, found = sum(map(len, docs.values())) / len(docs), {}
    for word in set(words(phrase)):
        n = sum(word in d for d in docs.values())
        for i, d in docs.items():
            if f := Counter(d)[word]:
                gain = 2.2 * f / (f + 0.3 + 0.9 * len(d) / mean)
                found[i] = found.get(i, 0) + math.log(1 + (len(docs) - n + 0.5) / (n + 0.5)) * gain
    return sorted((-round(s, 6), i) for i, s in found.items())[:k]


def test_the_index_finds_what_a_scan_finds(spark, scratch):
    index = os.path.join(scratch, "index")
    build_question_index(spark.createDataFrame(QUESTIONS, "Id bigint, PostTypeId int, Title string, Body string"), index)
    found = search_questions(spark, index, spark.createDataFrame(PHRASES, "PhraseId bigint, Phrase string"), k=5).collect()
    for phrase_id, phrase in PHRASES:
        ranked = sorted((r.Rank, r.QuestionId, r.Score) for r in found if r.PhraseId == phrase_id)
        expected = scan(phrase, 5)
        assert [r[:2] for r in ranked] == [(place, i) for place, (_, i) in enumerate(expected, 1)]
        assert all(abs(r[2] + s) < 2e-6 for r, (s, _) in zip(ranked, expected))


def test_an_index_of_no_questions(spark, scratch):
    index = os.path.join(scratch, "index")
    build_question_index(spark.createDataFrame([], "Id bigint, PostTypeId int, Title string, Body string"), index)
    assert search_questions(spark, index, spark.createDataFrame(PHRASES, "PhraseId bigint, Phrase string")).isEmpty()
