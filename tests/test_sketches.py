"""Approximate jobs against exact brute-force answers."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from forumlens.plans import approx
from forumlens.sources.tables import Forum

from .conftest import LARGE, MEDIUM, ODD


def test_heavy_hitters_guarantees_on_skewed_keys(spark):
    rng = random.Random(7)
    keys = [11] * 30000 + [5] * 1500 + [6] * 520 + [7] * 380 + [rng.randrange(100, 50000) for _ in range(68000)]
    rng.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "PostId bigint").repartition(13)
    exact = Counter(keys)
    n = len(keys)
    got = {r.PostId: r for r in approx.approx_heavy_voted_posts(df).collect()}
    for key, count in exact.items():
        if count >= 0.005 * n:
            assert key in got
        if count < 0.004 * n:
            assert key not in got
    for key, row in got.items():
        assert abs(exact[key] - row.Votes) <= 0.001 * n
        assert row.Share == row.Votes / n
    assert 11 in got


def test_heavy_voted_posts_on_tables(spark):
    votes = Forum(spark, ODD).votes
    exact = {r.PostId: r["count"] for r in votes.groupBy("PostId").count().collect()}
    n = sum(exact.values())
    got = {r.PostId: r.Votes for r in approx.approx_heavy_voted_posts(votes).collect()}
    assert {k for k, c in exact.items() if c >= 0.005 * n} <= set(got)
    assert all(exact[k] >= 0.004 * n and abs(exact[k] - v) <= 0.001 * n for k, v in got.items())


def test_distinct_estimates_within_five_percent(spark):
    comments = Forum(spark, MEDIUM).comments
    exact = {r.Year: r.n for r in comments.where(F.col("CreationDate").isNotNull() & F.col("UserId").isNotNull())
             .groupBy(F.year("CreationDate").alias("Year")).agg(F.countDistinct("UserId").alias("n")).collect()}
    got = {r.Year: r.Commenters for r in approx.approx_distinct_commenters_per_year(comments).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[y] - exact[y]) <= 0.05 * exact[y] for y in exact)
    votes = Forum(spark, LARGE).votes
    exact = {r.Day: r.n for r in votes.where(F.col("CreationDate").isNotNull())
             .groupBy(F.to_date("CreationDate").alias("Day")).agg(F.countDistinct("PostId").alias("n")).collect()}
    got = {r.Day: r.Posts for r in approx.approx_distinct_voted_posts_per_day(votes).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_view_quantiles_within_rank_error(spark):
    posts = Forum(spark, MEDIUM).posts
    rows = approx.approx_view_quantiles_per_year(posts).collect()
    questions = (posts.where((F.col("PostTypeId") == 1) & F.col("CreationDate").isNotNull()
                             & F.col("ViewCount").isNotNull())
                 .select(F.year("CreationDate").alias("Year"), "ViewCount").collect())
    by_year = {}
    for q in questions:
        by_year.setdefault(q.Year, []).append(q.ViewCount)
    assert {r.Year for r in rows} == set(by_year)
    for r in rows:
        values = by_year[r.Year]
        assert r.Questions == len(values)
        assert r.P50 <= r.P90 <= r.P99
        for target, value in ((0.5, r.P50), (0.9, r.P90), (0.99, r.P99)):
            assert value in values
            below = sum(v <= value for v in values) / len(values)
            strictly = sum(v < value for v in values) / len(values)
            assert strictly - 0.01 <= target <= below + 0.01
