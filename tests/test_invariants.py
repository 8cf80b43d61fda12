"""Laws that must hold between jobs on the stored tables, clean and dirty."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from forumlens import jobs
from forumlens.sources.tables import Forum

from .conftest import MEDIUM, ODD


@pytest.mark.parametrize("base", [MEDIUM, ODD], ids=["medium", "odd"])
def test_counts_add_up(spark, base):
    forum = Forum(spark, base)
    posts = forum.posts.count()
    assert sum(r.TotalNumber for r in jobs.posts_per_year(spark, base).collect()) == posts
    by_type = {r.Year: r for r in jobs.posts_per_year_by_type(spark, base).collect()}
    for r in jobs.posts_per_year(spark, base).collect():
        t = by_type[r.Year]
        assert t.Total == r.TotalNumber == t.Questions + t.Answers + t.Other
    selected = forum.votes.where(F.col("VoteTypeId").isin(3, 4, 12)).count()
    periods = jobs.votes_by_period_per_post(spark, base).collect()
    assert sum(r.Votes for r in periods) == selected
    assert all(r.Votes >= 1 and r.BeforeCOVIDVotes + r.DuringCOVIDVotes + r.AfterCOVIDVotes == r.Votes
               for r in periods)
    pivot = jobs.vote_type_counts_per_post(spark, base).collect()
    assert sum(r.Total for r in pivot) == forum.votes.count()
    assert all(r.UpVotes + r.DownVotes + r.Accepts + r.Favorites + r.OtherVotes == r.Total for r in pivot)
    assert jobs.votes_with_period(spark, base).count() == forum.votes.count()
    assert jobs.activity_union(spark, base).count() == posts + forum.comments.count() + forum.votes.count()


@pytest.mark.parametrize("base", [MEDIUM, ODD], ids=["medium", "odd"])
def test_shares_sum_to_one(spark, base):
    totals = defaultdict(float)
    for r in jobs.badge_share_per_year(spark, base).collect():
        totals[r.Year] += r.Share
    assert all(v == pytest.approx(1.0) for v in totals.values())
    totals = defaultdict(float)
    for r in jobs.vote_type_share_per_year(spark, base).collect():
        totals[r.Year] += r.Share
    assert all(v == pytest.approx(1.0) for v in totals.values())


def test_headline_results_agree_with_unlimited_tables(spark):
    top = jobs.top_users_by_views(spark, MEDIUM).collect()
    every = {r.Id: r.TotalViews for r in jobs.question_views_per_user(spark, MEDIUM).collect()}
    assert all(every[r.Id] == r.TotalViews for r in top)
    ranked = sorted(every.items(), key=lambda kv: (kv[1] is None, -(kv[1] or 0), kv[0]))[:10]
    assert [r.Id for r in top] == [k for k, _ in ranked]
    ties = jobs.top_badge_per_year_all_ties(spark, MEDIUM).collect()
    first = {r.Year: r for r in jobs.top_badge_per_year(spark, MEDIUM).collect()}
    assert {r.Year for r in ties} == set(first)
    for year, row in first.items():
        names = [r.Name for r in ties if r.Year == year]
        assert row.Name in names and row.Name == min(names, key=lambda n: (n is None, n or ""))


def test_yearly_summary_matches_per_table_counts(spark):
    forum = Forum(spark, ODD)
    summary = {r.Year: r for r in jobs.yearly_forum_summary(spark, ODD).collect()}
    votes_per_year = {r.y: r.n for r in forum.votes.where(F.col("CreationDate").isNotNull())
                      .groupBy(F.year("CreationDate").alias("y")).agg(F.count(F.lit(1)).alias("n")).collect()}
    assert {y: r.Votes for y, r in summary.items() if r.Votes} == votes_per_year
    assert sum(r.Posts for r in summary.values()) == forum.posts.where(F.col("CreationDate").isNotNull()).count()
