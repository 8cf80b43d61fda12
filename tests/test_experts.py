"""Suggested answerers: own questions, ties, unknown users and points without a positive sum."""

from __future__ import annotations

from forumlens.plans.experts import ANSWERER_SUGGESTIONS_REFERENCE_SQL, answerer_suggestions
from forumlens.sources.tables import Forum

from .conftest import ODD, as_multiset, duck


def test_suggestions_on_a_small_forum(spark):
    columns = "Id bigint, PostTypeId int, ParentId bigint, OwnerUserId bigint, Score int, Tags string"
    posts = spark.createDataFrame([
        (1, 1, None, 10, 0, "<a><b><a>"), (2, 2, 1, 11, 5, None), (3, 2, 1, 12, 5, None), (4, 2, 1, 13, 0, None),
        (5, 2, 1, 99, 50, None), (6, 2, 1, None, 50, None), (7, 2, 404, 13, 50, None),
        (20, 1, None, 11, 0, "<a><b>"), (21, 1, None, None, 0, "<b><c>"), (22, 1, None, 10, 0, None), (23, 1, None, 10, 0, "<c>")], columns)
    users = spark.createDataFrame([(i,) for i in (10, 11, 12, 13)], "Id bigint")
    found = {tuple(r) for r in answerer_suggestions(posts, users).collect()}
    assert found == {(20, 1, 12, 10), (21, 1, 11, 5), (21, 2, 12, 5)}
    assert {tuple(r) for r in answerer_suggestions(posts, users, per_tag=1).collect()} == {(21, 1, 11, 5)}


def test_suggestions_agree_with_sql_on_odd_tables(spark):
    forum = Forum(spark, ODD)
    found = answerer_suggestions(forum.posts, forum.users).collect()
    assert as_multiset(found) == as_multiset(duck(ODD).execute(ANSWERER_SUGGESTIONS_REFERENCE_SQL).fetchall())
