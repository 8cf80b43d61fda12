"""The five headline analyses on a hand-made table set covering their corner cases:
NULL years, year boundaries, ties, all-NULL sums, ownerless questions, unnamed badges,
posts with votes in several periods and empty titles.  The rows are made up for the test."""

from __future__ import annotations

from datetime import datetime

import pytest

from pyspark.sql import functions as F
from forumlens.functions import dates
from forumlens.plans import operations
from forumlens.plans import analyses
from forumlens.plans.equivalence import dataframe_forms
from forumlens.plans.sql_forms import ANALYSES, run_sql
from forumlens.operators.compare import equals
from forumlens.sources.tables import register_views


def ts(text):
    return None if text is None else datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def tables(spark):
    posts = spark.createDataFrame([
        (10, 1, ts("2018-03-01T10:00:00.123"), 1, 100, "alpha", 2),
        (11, 1, ts("2019-12-31T23:59:59.999"), 1, 50, "beta", 1),
        (12, 1, ts("2020-01-01T00:00:00"), 2, 150, "gamma", 1),
        (13, 2, ts("2020-06-15T12:00:00"), 2, 500, None, 1),
        (14, 1, ts("2021-02-02T08:00:00"), None, 999, "orphan", 1),
        (15, 1, ts("2022-07-04T09:30:00"), 3, None, "", 1),
        (16, 1, None, 99, 7, "undated", 0),
    ], "Id bigint, PostTypeId int, CreationDate timestamp_ntz, OwnerUserId bigint, "
       "ViewCount bigint, Title string, CommentCount int")
    users = spark.createDataFrame([
        (1, "ann", 100, "Lisbon"), (2, "bob", 50, None), (3, "cy", 10, "Oslo"),
        (4, "dee", 1, "Lima"), (None, "ghost", 0, None),
    ], "Id bigint, DisplayName string, Reputation bigint, Location string")
    comments = spark.createDataFrame([
        (10, 3), (10, 4), (11, 7), (12, 1), (13, 50), (14, 40), (15, None), (77, 9),
    ], "PostId bigint, Score bigint")
    badges = spark.createDataFrame([
        ("Teacher", ts("2019-01-01")), ("Teacher", ts("2019-06-01")), ("Student", ts("2019-07-01")),
        ("Editor", ts("2019-12-31")), ("Scholar", ts("2020-01-01")), ("Editor", ts("2020-05-05")),
        (None, ts("2021-01-01")), (None, ts("2021-02-01")), ("Critic", ts("2021-03-01")),
        ("Teacher", None),
    ], "Name string, Date timestamp_ntz")
    votes = spark.createDataFrame([
        (10, 3, ts("2018-05-01")), (10, 3, ts("2019-01-01")), (10, 4, ts("2021-12-31")),
        (10, 12, ts("2022-01-01")), (10, 2, ts("2020-05-05")), (11, 3, ts("2020-01-01")),
        (11, 3, ts("2020-02-01")), (11, 3, ts("2023-01-01")), (12, 3, ts("2022-03-03")),
        (13, 3, ts("2020-07-07")), (14, 12, ts("2021-03-03")), (14, 3, None),
        (15, 4, ts("2021-08-08")),
    ], "PostId bigint, VoteTypeId int, CreationDate timestamp_ntz")
    return {"posts": posts, "users": users, "comments": comments, "badges": badges, "votes": votes}


def test_posts_per_year(tables):
    got = [tuple(r) for r in analyses.posts_per_year(tables["posts"]).collect()]
    assert got == [(None, 1), ("2018", 1), ("2019", 1), ("2020", 2), ("2021", 1), ("2022", 1)]


def test_top_users_by_views(tables):
    got = [tuple(r) for r in analyses.top_users_by_views(tables["users"], tables["posts"]).collect()]
    assert got == [(1, "ann", 150), (2, "bob", 150), (3, "cy", None)]


def test_top_badge_per_year(tables):
    got = [tuple(r) for r in analyses.top_badge_per_year(tables["badges"]).collect()]
    assert got == [("2019", "Teacher", 0.5), ("2020", "Editor", 0.5),
                   ("2021", None, pytest.approx(2 / 3))]


def test_top_badge_per_year_all_ties(tables):
    got = [tuple(r) for r in analyses.top_badge_per_year_all_ties(tables["badges"]).collect()]
    assert got == [("2019", "Teacher", 0.5), ("2020", "Editor", 0.5), ("2020", "Scholar", 0.5),
                   ("2021", None, pytest.approx(2 / 3))]


def test_top_questions_by_comment_score(tables):
    got = [tuple(r) for r in analyses.top_questions_by_comment_score(
        tables["comments"], tables["posts"], tables["users"]).collect()]
    assert got == [("alpha", 2, 100, 7, "ann", 100, "Lisbon"), ("beta", 1, 50, 7, "ann", 100, "Lisbon"),
                   ("gamma", 1, 150, 1, "bob", 50, None), ("", 1, None, None, "cy", 10, "Oslo")]
    first = analyses.top_questions_by_comment_score(tables["comments"], tables["posts"],
                                                    tables["users"], k=1).collect()
    assert [r.Title for r in first] == ["alpha"]


def test_top_posts_by_period_votes(tables):
    got = [tuple(r) for r in analyses.top_posts_by_period_votes(tables["posts"], tables["votes"]).collect()]
    assert got == [("alpha", "2018-03-01", 10, 1, 2, 1, 4), ("beta", "2019-12-31", 11, 1, 2, 0, 3),
                   ("orphan", "2021-02-02", 14, 1, 1, 0, 2)]


def test_period_counts_add_up(tables):
    rows = analyses.votes_by_period_per_post(tables["votes"]).collect()
    assert all(r.BeforeCOVIDVotes + r.DuringCOVIDVotes + r.AfterCOVIDVotes == r.Votes for r in rows)
    assert sum(r.Votes for r in rows) == 12


def test_sql_forms_agree(spark, tables):
    register_views(tables)
    frames = dataframe_forms(tables)
    for name in ANALYSES:
        assert equals(frames[name], run_sql(spark, name), ordered=True), name


def test_years_do_not_depend_on_session_zone(spark, tables):
    before = [tuple(r) for r in analyses.posts_per_year(tables["posts"]).collect()]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        after = [tuple(r) for r in analyses.posts_per_year(tables["posts"]).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after


def test_results_survive_repartitioning(tables):
    spread = {name: frame.repartition(7) for name, frame in tables.items()}
    for name, frame in dataframe_forms(spread).items():
        assert equals(frame, dataframe_forms(tables)[name], ordered=True), name


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Apia"])
def test_dates_and_delays_do_not_depend_on_session_zone(spark, zone):
    # Wall-clock times that some zones skip: an hour in New York, a whole day in Apia.
    df = spark.createDataFrame([("2019-03-10 01:50:00", "2019-03-10 02:30:00.5"),
                                ("2011-12-29 23:00:00", "2011-12-30 12:00:00")], "a string, b string").select(
        F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("CreationDate"),
        F.lit(1).alias("Id"))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = df.select(dates.year_text("CreationDate"), dates.day_text("CreationDate"),
                        dates.seconds_between("a", "CreationDate")).collect()
        texts = [row.Text for row in operations.parse_timestamp_text(df).collect()]
        assert operations.parse_timestamp_text(df).where(F.col("Parsed").isNull()).isEmpty()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert [tuple(row) for row in got] == [("2019", "2019-03-10", 2400.5), ("2011", "2011-12-30", 46800.0)]
    assert texts == ["2019-03-10T02:30:00.500", "2011-12-30T12:00:00.000"]
