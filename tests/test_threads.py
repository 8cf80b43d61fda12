"""Nested question documents against plain Python over the same rows."""

from __future__ import annotations

import pytest

from forumlens import jobs
from forumlens.sources.tables import Forum

from .conftest import ODD, SMALL


@pytest.mark.parametrize("base", [SMALL, ODD], ids=["clean", "odd"])
def test_documents_hold_all_answers_and_comments_in_order(spark, base):
    forum = Forum(spark, base)
    posts = list({row for row in forum.posts.collect()})
    comments = {row.Id: row for row in forum.comments.collect()}.values()
    said = {}
    for c in sorted(comments, key=lambda c: (c.CreationDate, c.Id)):
        said.setdefault(c.PostId, []).append((c.Id, c.UserId, c.Text))
    answers = {}
    for p in posts:
        if p.PostTypeId == 2:
            answers.setdefault(p.ParentId, []).append(p)
    want = {}
    for q in posts:
        if q.PostTypeId == 1:
            ordered = sorted(answers.get(q.Id, []), key=lambda a: (a.Id != q.AcceptedAnswerId, -a.Score, a.Id))
            want[q.Id] = (q.Title, q.Body, said.get(q.Id, []),
                          [(a.Id, a.Score, a.Body, a.Id == q.AcceptedAnswerId, said.get(a.Id, [])) for a in ordered])
    found = jobs.question_threads(spark, base).collect()
    assert len(found) == len(want)
    for row in found:
        got = (row.Title, row.Body, [tuple(c) for c in row.Comments],
               [(a.AnswerId, a.Score, a.Body, a.Accepted, [tuple(c) for c in a.Comments]) for a in row.Answers])
        assert got == want[row.QuestionId]
