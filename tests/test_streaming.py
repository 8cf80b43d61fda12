"""Streams: batch splits, restarts and replayed batches change nothing in the result."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import functions as F

from forumlens.plans import analyses
from forumlens.sources.tables import read_table
from forumlens.streaming import jobs as streams
from forumlens.streaming.sinks import ChangelogSink, read_latest

from .conftest import ODD, as_multiset


def land(frame, folder, pieces, first, last):
    split = frame.withColumn("_piece", F.pmod(F.col("Id"), F.lit(pieces)))
    for piece in range(first, last):
        split.where(F.col("_piece") == piece).drop("_piece").coalesce(1).write.mode("append").parquet(folder)


def test_vote_periods_survive_restart(spark, scratch):
    votes = read_table(spark, ODD, "votes")
    paths = streams.StreamPaths.below(os.path.join(scratch, "landing"), scratch)
    land(votes, paths.source, 4, 0, 2)
    partial = streams.votes_by_period_stream(spark, paths, files_per_batch=1).collect()
    assert sum(r.Votes for r in partial) < votes.where(F.col("VoteTypeId").isin(3, 4, 12)).count()
    land(votes, paths.source, 4, 2, 4)
    final = streams.votes_by_period_stream(spark, paths, files_per_batch=1).collect()
    again = streams.votes_by_period_stream(spark, paths, files_per_batch=1).collect()
    expected = analyses.votes_by_period_per_post(votes).collect()
    assert as_multiset(final) == as_multiset(expected) == as_multiset(again)


def test_replayed_batch_is_written_once(spark, scratch):
    sink = ChangelogSink(os.path.join(scratch, "result"), ["k"])
    batch = spark.createDataFrame([(1, 5), (2, 7)], "k bigint, n bigint")
    sink(batch, 0)
    sink(batch, 0)
    sink(spark.createDataFrame([(1, 6)], "k bigint, n bigint"), 1)
    got = sorted(tuple(r) for r in read_latest(spark, os.path.join(scratch, "result"), ["k"]).collect())
    assert got == [(1, 6), (2, 7)]


def test_compacted_changelog_reads_the_same(spark, scratch):
    path = os.path.join(scratch, "result")
    sink = ChangelogSink(path, ["k"], compact_every=2)
    expected = {}
    for batch_id in range(7):
        rows = [(k, batch_id * 10 + k) for k in range(batch_id % 3, 6, 2)]
        expected.update(dict(rows))
        sink(spark.createDataFrame(rows, "k bigint, n bigint"), batch_id)
        if batch_id in (4, 5):
            sink(spark.createDataFrame(rows, "k bigint, n bigint"), batch_id)
    assert sorted(os.listdir(os.path.join(path, "snapshots"))) == ["upto=2", "upto=4", "upto=6"]
    got = dict(tuple(r) for r in read_latest(spark, path, ["k"]).collect())
    assert got == expected


def test_dedup_stream_drops_late_copies(spark, scratch):
    votes = read_table(spark, ODD, "votes")
    paths = streams.StreamPaths.below(os.path.join(scratch, "landing"), scratch)
    land(votes, paths.source, 3, 0, 3)
    # a late second delivery of every vote, after the first run
    streams.votes_dedup_stream(spark, paths, files_per_batch=1)
    votes.coalesce(1).write.mode("append").parquet(paths.source)
    clean = streams.votes_dedup_stream(spark, paths, files_per_batch=1)
    assert clean.count() == votes.select("Id").distinct().count()
    assert clean.groupBy("Id").count().where("count > 1").isEmpty()


def test_leaderboard_and_badges_match_batch(spark, scratch):
    posts = read_table(spark, ODD, "posts")
    users = read_table(spark, ODD, "users")
    paths = streams.StreamPaths.below(os.path.join(scratch, "landing"), scratch)
    land(posts, paths.source, 3, 0, 3)
    board = streams.top_users_by_views_stream(spark, paths, users, files_per_batch=1).collect()
    assert [tuple(r) for r in board] == [tuple(r) for r in analyses.top_users_by_views(users, posts).collect()]
    badges = read_table(spark, ODD, "badges")
    folder = os.path.join(scratch, "badges")
    bpaths = streams.StreamPaths.below(os.path.join(folder, "landing"), folder)
    land(badges, bpaths.source, 3, 0, 3)
    got = streams.top_badge_per_year_stream(spark, bpaths, files_per_batch=1).collect()
    assert as_multiset(got) == as_multiset(analyses.top_badge_per_year(badges).collect())


def test_watermarked_days_are_final_once_emitted(spark, scratch):
    votes = read_table(spark, ODD, "votes")
    paths = streams.StreamPaths.below(os.path.join(scratch, "landing"), scratch)
    land(votes, paths.source, 3, 0, 3)
    emitted = streams.daily_vote_counts_watermarked(spark, paths, lateness="3650 days").collect()
    exact = {r.Day: r.n for r in votes.where(F.col("CreationDate").isNotNull())
             .groupBy(F.to_date("CreationDate").alias("Day")).agg(F.count(F.lit(1)).alias("n")).collect()}
    assert len({r.Day for r in emitted}) == len(emitted)
    assert all(r.Votes <= exact[r.Day] for r in emitted)


def test_watermarked_days_count_all_but_late_votes(spark, scratch):
    paths = streams.StreamPaths.below(os.path.join(scratch, "landing"), scratch)
    schema = read_table(spark, ODD, "votes").schema

    def cast_votes(*days):
        rows = [{"Id": i, "CreationDate": datetime.fromisoformat(day)} for i, day in enumerate(days)]
        spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema).coalesce(1) \
            .write.mode("append").parquet(paths.source)
        return {str(r.Day): r.Votes for r in streams.daily_vote_counts_watermarked(spark, paths).collect()}

    closed = {"2020-01-01": 2, "2020-01-02": 1}
    assert cast_votes("2020-01-01", "2020-01-01", "2020-01-02", "2020-03-01") == closed
    # The vote of 2 January comes after its day was closed and is dropped.
    assert cast_votes("2020-01-02", "2020-03-01", "2020-05-01") == closed | {"2020-03-01": 2}


def test_landing_files_must_match_the_schema(spark, scratch):
    comments = read_table(spark, ODD, "comments")
    paths = streams.StreamPaths.below(os.path.join(scratch, "landing"), scratch)
    comments.limit(20).coalesce(1).write.mode("append").parquet(paths.source)
    first = streams.comments_incremental_load(spark, paths)
    assert first.count() == 20
    # a file whose Score column holds text, made up for the test
    comments.limit(5).withColumn("Score", F.lit("high")).coalesce(1).write.mode("append").parquet(paths.source)
    import pytest
    with pytest.raises(Exception):
        streams.comments_incremental_load(spark, paths)
    assert spark.read.parquet(paths.result).count() == 20


def test_crash_after_publishing_a_batch_counts_once(spark, scratch):
    votes = read_table(spark, ODD, "votes")
    paths = streams.StreamPaths.below(os.path.join(scratch, "landing"), scratch)
    land(votes, paths.source, 4, 0, 4)
    crashed = []

    def crash_once(session, batch_id):
        if batch_id == 1 and not crashed:
            crashed.append(batch_id)
            raise RuntimeError("stop after publishing batch 1")  # a stop made up for the test

    aggregated = analyses.votes_by_period_per_post(read_table_stream(spark, paths))
    sink = ChangelogSink(paths.result, ["PostId"], after=crash_once)
    import pytest
    with pytest.raises(Exception):
        streams._run_update(aggregated, paths, sink)
    streams._run_update(aggregated, paths, ChangelogSink(paths.result, ["PostId"]))
    got = read_latest(spark, paths.result, ["PostId"]).collect()
    assert crashed == [1]
    assert as_multiset(got) == as_multiset(analyses.votes_by_period_per_post(votes).collect())


def read_table_stream(spark, paths):
    return streams.read_stream(spark, "votes", paths.source, files_per_batch=1)


def test_every_leaderboard_matches_the_rows_seen_so_far(spark, scratch):
    schema = read_table(spark, ODD, "posts").schema
    users = spark.createDataFrame([(u, f"user{u}") for u in range(1, 15)], "Id bigint, DisplayName string")
    # made-up questions: owner, views; the third file takes views away from the leader
    files = [[(1, 100), (2, 90), (3, 80)] + [(u, u) for u in range(4, 14)],
             [(2, 50), (13, 200), (14, None)],
             [(13, -150), (5, 60)]]
    paths = streams.StreamPaths.below(os.path.join(scratch, "landing"), scratch)
    seen, next_id = [], 1
    for rows in files:
        batch = [{"Id": (next_id := next_id + 1), "PostTypeId": 1, "OwnerUserId": owner, "ViewCount": views}
                 for owner, views in rows]
        seen.append(batch)
        frame = spark.createDataFrame([[r.get(f.name) for f in schema.fields] for r in batch], schema)
        frame.coalesce(1).write.mode("append").parquet(paths.source)
        streams.top_users_by_views_stream(spark, paths, users, files_per_batch=1, state_partitions=2)
    boards = os.path.join(paths.result, "leaderboard")
    for batch_id in range(len(files)):
        totals = {}
        for batch in seen[:batch_id + 1]:
            for r in batch:
                if r["OwnerUserId"] <= 14:
                    old = totals.get(r["OwnerUserId"])
                    add = r["ViewCount"]
                    totals[r["OwnerUserId"]] = old if add is None else (add if old is None else old + add)
        expected = sorted(totals.items(), key=lambda kv: (kv[1] is None, -(kv[1] or 0), kv[0]))[:10]
        board = spark.read.parquet(os.path.join(boards, f"batch_id={batch_id}")).collect()
        got = sorted(((r.Id, r.TotalViews) for r in board), key=lambda kv: (kv[1] is None, -(kv[1] or 0), kv[0]))
        assert got == expected, batch_id
