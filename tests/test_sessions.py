"""Session limits and as-of badges at equal times."""

from __future__ import annotations

from datetime import datetime, timedelta

from forumlens.plans.graphs import answerer_triangles
from forumlens.plans.sessions import author_reputation_at_vote, user_sessions

START = datetime(2020, 1, 1, 23, 30)


def test_a_pause_of_exactly_a_day_goes_on(spark):
    day, tick = timedelta(hours=24), timedelta(milliseconds=1)
    times = {1: [START, START + day, START + 2 * day], 2: [START, START + day + tick], 3: [START] * 3, None: [START]}
    posts = spark.createDataFrame([(u, t) for u, ts in times.items() for t in ts], "OwnerUserId bigint, CreationDate timestamp_ntz")
    said = [(5, 3, START + day), (5, 3, START + day), (6, 4, START)]
    comments = spark.createDataFrame(said, "Id bigint, UserId bigint, CreationDate timestamp_ntz")
    found = {tuple(r) for r in user_sessions(posts, comments).collect()}
    assert found == {(1, START, START + 2 * day, 3, 0), (2, START, START, 1, 0), (2, START + day + tick, START + day + tick, 1, 0),
                     (3, START, START + day, 3, 1), (4, START, START, 0, 1)}


def test_only_earlier_badges_count_and_the_largest_id_of_an_instant(spark):
    hour = timedelta(hours=1)
    posts = spark.createDataFrame([(1, 9), (2, None)], "Id bigint, OwnerUserId bigint")
    votes = spark.createDataFrame([(i, 1, 2, START + i * hour) for i in range(4)] + [(8, 2, 2, START), (9, 1, 2, None), (3, 1, 2, START + 3 * hour)],
                                  "Id bigint, PostId bigint, VoteTypeId int, CreationDate timestamp_ntz")
    badges = spark.createDataFrame([(5, 9, "a", START + hour, 1), (7, 9, None, START + hour, 2), (6, 9, "b", START + hour, 3), (1, 9, "c", None, 1)],
                                   "Id bigint, UserId bigint, Name string, Date timestamp_ntz, Class int")
    found = sorted((r.VoteId, r.BadgeId, r.BadgeName) for r in author_reputation_at_vote(votes, posts, badges).collect())
    assert found == [(0, None, None), (1, None, None), (2, 7, None), (3, 7, None), (3, 7, None)]


def test_triangles_around_one_very_active_user(spark):
    # User 0 has answered 300 others; 1 and 2, and 2 and 3, have answered each other too.
    pairs = [(i, 0) for i in range(1, 301)] + [(1, 2), (2, 1), (3, 2), (5, 5)]
    rows = [(2 * i, 1, None, asker) for i, (asker, _) in enumerate(pairs)] + [(2 * i + 1, 2, 2 * i, a) for i, (_, a) in enumerate(pairs)]
    found = {r.UserId: tuple(r)[1:] for r in answerer_triangles(
        spark.createDataFrame(rows, "Id bigint, PostTypeId int, ParentId bigint, OwnerUserId bigint")).collect()}
    assert found[0] == (300, 2, 2 / (300 * 299 / 2)) and found[2] == (3, 2, 2 / 3) and found[1] == (2, 1, 1.0) and found[9] == (1, 0, None)
