"""The accepted-answer model learns a planted signal and scores every dated question."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from forumlens.plans.model import accepted_answer_model, author_history, held_out_auc


def test_held_out_auc_on_planted_signal(spark):
    rng = random.Random(11)
    posts, users = [], [(u, 10 ** rng.randrange(1, 5), datetime(2010, 1, 1)) for u in range(1, 60)]
    start = datetime(2015, 1, 1)
    for i in range(1, 1500):
        long_body = rng.random() < 0.5
        accepted = rng.random() < (0.8 if long_body else 0.2)
        body = ("<p>text</p>" * (40 if long_body else 2)) + ("<code>x</code>" if long_body else "")
        posts.append((i, 1, start + timedelta(hours=i), rng.randrange(1, 60), 10 * i, 0,
                      f"title {i}", body, "<a><b>", 10_000 + i if accepted else None))
    posts_df = spark.createDataFrame(posts, "Id bigint, PostTypeId int, CreationDate timestamp_ntz, "
                                     "OwnerUserId bigint, ViewCount bigint, Score int, Title string, "
                                     "Body string, Tags string, AcceptedAnswerId bigint")
    users_df = spark.createDataFrame(users, "Id bigint, Reputation bigint, CreationDate timestamp_ntz")
    comments = [(1, 3, start + timedelta(days=2))]
    schema = "PostId bigint, UserId bigint, CreationDate timestamp_ntz"
    comments_df = spark.createDataFrame(comments, schema)
    scored = accepted_answer_model(posts_df, users_df, comments_df)
    rows = scored.collect()
    assert len(rows) == len(posts)
    assert {r.Split for r in rows} == {"train", "test"}
    assert all(0.0 <= r.Probability <= 1.0 for r in rows)
    assert held_out_auc(scored) > 0.7

    later = spark.createDataFrame(comments + [(i, i % 60, start + timedelta(days=900)) for i in range(1, 300)], schema)
    viewed = posts_df.withColumn("ViewCount", F.col("ViewCount") * 7).withColumn("Score", F.col("Id").cast("int"))
    again = accepted_answer_model(viewed, users_df.withColumn("Reputation", F.lit(1)), later).collect()
    assert {r.Id: round(r.Probability, 9) for r in again} == {r.Id: round(r.Probability, 9) for r in rows}


def test_author_history_counts_earlier_days_only(spark):
    day = [datetime(2020, 5, d, 12) for d in range(1, 5)]
    posts = spark.createDataFrame(
        [(1, 1, day[0], 7), (2, 1, day[0], 7), (3, 2, day[1], 7), (4, 1, day[2], 7), (5, 1, day[2], None)],
        "Id bigint, PostTypeId int, CreationDate timestamp_ntz, OwnerUserId bigint")
    users = spark.createDataFrame([(7, day[0])], "Id bigint, CreationDate timestamp_ntz")
    comments = spark.createDataFrame([(7, day[1]), (7, day[3])], "UserId bigint, CreationDate timestamp_ntz")
    rows = author_history(posts, users, comments).orderBy("_day").collect()
    assert [(r._day.day, r._Questions, r._Answers, r._Comments) for r in rows] == [
        (1, None, None, None), (2, 2, 0, 0), (3, 2, 1, 1), (4, 3, 1, 1)]
