"""Vote bursts: exact limits, days without votes, late votes and restarts."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta

from forumlens.plans.bursts import vote_bursts
from forumlens.schemas import STORED
from forumlens.streaming import jobs as streams

FIRST = date(2020, 3, 1)


def by_hand(daily):
    """Alerts found by looking at every calendar day of every post."""
    alerts = set()
    for post in {p for p, _ in daily}:
        votes = {d: n for (p, d), n in daily.items() if p == post}
        run = []
        for i in range((max(votes) - min(votes)).days + 15):
            day = min(votes) + timedelta(i)
            recent, before = (sum(votes.get(day - timedelta(j), 0) for j in days) for days in (range(7), range(7, 14)))
            if recent >= 10 and recent >= 3 * before:
                run.append((day, recent))
            elif run:
                alerts.add((post, run[0][0], run[-1][0], max(n for _, n in run)))
                run = []
    return alerts


def test_bursts_equal_a_walk_over_all_days(spark):
    daily = {(1, FIRST): 10, (2, FIRST): 9, (3, FIRST): 4, (3, FIRST + timedelta(7)): 12, (4, FIRST): 4, (4, FIRST + timedelta(7)): 11}
    daily |= {(5, FIRST + timedelta(i)): 1 + (i * i) % 23 for i in range(0, 200, 3)}
    rows = [(post, day, n) for (post, day), n in daily.items()]
    found = {tuple(r) for r in vote_bursts(spark.createDataFrame(rows, "PostId bigint, Day date, Votes bigint")).collect()}
    assert found == by_hand(daily) and {1, 3, 5} <= {r[0] for r in found} and 2 not in {r[0] for r in found}


def test_late_votes_join_and_end_alerts_whatever_the_batches(spark, scratch):
    def land(votes, folder):
        rows = [(i, post, 2, None, None, at) for i, post, at in votes]
        frame = spark.createDataFrame(rows, "Id bigint, PostId bigint, VoteTypeId int, UserId bigint, BountyAmount int, CreationDate timestamp_ntz")
        frame.select(*STORED["votes"].names).coalesce(1).write.mode("append").parquet(folder)

    start = datetime(2020, 3, 1)
    # Post 1 has two bursts that a late batch joins; post 2 has one that late votes before it end.
    early = [(i, 1, start) for i in range(12)] + [(20 + i, 1, start + timedelta(10)) for i in range(40)] + [(100 + i, 2, start) for i in range(12)]
    late = [(70 + i, 1, start + timedelta(5)) for i in range(30)] + [(200 + i, 2, start - timedelta(7)) for i in range(8)]
    late += early[:5] + [(300, 1, None)]
    paths = streams.StreamPaths.below(os.path.join(scratch, "landing"), scratch)
    land(early, paths.source)
    first = {tuple(r) for r in streams.vote_burst_alerts(spark, paths, files_per_batch=1).collect()}
    land(late[:20], paths.source)
    land(late[20:], paths.source)
    final = {tuple(r) for r in streams.vote_burst_alerts(spark, paths, files_per_batch=1).collect()}
    again = {tuple(r) for r in streams.vote_burst_alerts(spark, paths, files_per_batch=1).collect()}

    def counted(votes):
        daily = {}
        for _, post, at in {v for v in votes if v[2]}:
            daily[post, at.date()] = daily.get((post, at.date()), 0) + 1
        return by_hand(daily)

    assert first == counted(early) and final == again == counted(early + late) and first - final
