"""Who could answer the questions that nobody has answered yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlens.functions.text import tag_list
from forumlens.operators.joins import broadcast_keys
from forumlens.sources.sinks import store_aside


def tag_experts(posts: DataFrame, users: DataFrame, per_tag: int = 10) -> DataFrame:
    """The users with the highest total answer score on each tag: Tag, UserId, Points.

    Only known users with more than zero points count; ties go to the smaller Id.
    """
    tagged = posts.where("PostTypeId = 1").select(F.col("Id").alias("question"), tag_list("Tags").alias("tags"))
    # A user's answers to one question are added up before its tags multiply the rows.
    answers = posts.where("PostTypeId = 2 AND ParentId IS NOT NULL AND OwnerUserId IS NOT NULL").groupBy(
        F.col("ParentId").alias("question"), F.col("OwnerUserId").alias("UserId")).agg(F.sum("Score").alias("score"))
    points = answers.join(tagged, "question").select("UserId", "score", F.explode("tags").alias("Tag")).groupBy(
        "Tag", "UserId").agg(F.sum("score").alias("Points")).where("Points > 0")
    known = points.join(users.select(F.col("Id").alias("UserId")), "UserId", "left_semi")
    best = Window.partitionBy("Tag").orderBy(F.desc("Points"), "UserId")
    return known.withColumn("place", F.row_number().over(best)).where(F.col("place") <= per_tag).select("Tag", "UserId", "Points")


def answerer_suggestions(posts: DataFrame, users: DataFrame, per_tag: int = 10, k: int = 5) -> DataFrame:
    """Up to ``k`` users for every question without an answer, best first.

    Candidates are the experts of the question's tags, except its author, ranked by the
    points on those tags together.  The experts, a few per tag, are stored once and broadcast
    while they are few, so that the questions of a popular tag stay spread over all tasks.
    Questions without a tag or a candidate have no rows.
    """
    experts = store_aside(tag_experts(posts, users, per_tag), "tag-experts")
    answered = posts.where("PostTypeId = 2 AND ParentId IS NOT NULL").select(F.col("ParentId").alias("Id")).distinct()
    waiting = posts.where("PostTypeId = 1").select("Id", "OwnerUserId", "Tags").join(answered, "Id", "left_anti")
    asked = waiting.select(F.col("Id").alias("QuestionId"), "OwnerUserId", F.explode(tag_list("Tags")).alias("Tag"))
    candidates = asked.join(broadcast_keys(experts), "Tag").where(~F.col("UserId").eqNullSafe(F.col("OwnerUserId"))).groupBy(
        "QuestionId", "UserId").agg(F.sum("Points").alias("Points"))
    best = Window.partitionBy("QuestionId").orderBy(F.desc("Points"), "UserId")
    return candidates.withColumn("Rank", F.row_number().over(best)).where(F.col("Rank") <= k).select(
        "QuestionId", "Rank", "UserId", "Points")


ANSWERER_SUGGESTIONS_REFERENCE_SQL = r"""
WITH q AS (SELECT Id, OwnerUserId, UNNEST(list_distinct(regexp_extract_all(Tags, '<([^<>]+)>', 1))) AS Tag
           FROM posts WHERE PostTypeId = 1),
p AS (SELECT q.Tag, a.OwnerUserId AS u, SUM(a.Score) AS n FROM posts a JOIN q ON q.Id = a.ParentId
      WHERE a.PostTypeId = 2 AND a.OwnerUserId IN (SELECT Id FROM users) GROUP BY ALL HAVING SUM(a.Score) > 0),
e AS (SELECT * FROM p QUALIFY ROW_NUMBER() OVER (PARTITION BY Tag ORDER BY n DESC, u) <= 10),
c AS (SELECT q.Id AS QuestionId, e.u AS UserId, CAST(SUM(e.n) AS BIGINT) AS Points FROM q JOIN e USING (Tag)
      WHERE e.u IS DISTINCT FROM q.OwnerUserId
        AND NOT EXISTS (SELECT 1 FROM posts a WHERE a.PostTypeId = 2 AND a.ParentId = q.Id) GROUP BY ALL)
SELECT QuestionId, CAST(ROW_NUMBER() OVER w AS INT) AS Rank, UserId, Points FROM c
WINDOW w AS (PARTITION BY QuestionId ORDER BY Points DESC, UserId) QUALIFY Rank <= 5
"""
