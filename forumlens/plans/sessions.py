"""How users take part over time: their sessions, and what authors had earned when they were voted on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def user_sessions(posts: DataFrame, comments: DataFrame, gap_hours: int = 24) -> DataFrame:
    """Sessions of continuous activity: a longer pause than ``gap_hours`` (24 or more) starts a new one.

    A user's activities of one calendar day always belong together, so they are first
    reduced to one row.  However busy a user is, the days are all that is put in order.
    Rows without a user or date are left out; copies of a comment count once.
    """
    if gap_hours < 24:
        raise ValueError("activities of one day are taken together, so the gap is a day at least")
    nothing = F.lit(None).cast("bigint")
    done = posts.select(F.col("OwnerUserId").alias("UserId"), "CreationDate", nothing.alias("comment")).unionByName(
        comments.select("UserId", "CreationDate", F.col("Id").alias("comment")))
    days = done.where("UserId IS NOT NULL AND CreationDate IS NOT NULL").groupBy(
        "UserId", F.col("CreationDate").cast("date").alias("day")).agg(
        F.min("CreationDate").alias("start"), F.max("CreationDate").alias("end"),
        F.count_if(F.col("comment").isNull()).alias("posts"), F.count_distinct("comment").alias("comments"))
    in_order = Window.partitionBy("UserId").orderBy("day")
    pause = F.col("start") - F.lag("end").over(in_order)
    fresh = F.coalesce(pause > F.expr(f"INTERVAL '{gap_hours}' HOUR"), F.lit(True)).cast("int")
    return days.withColumn("fresh", fresh).withColumn("session", F.sum("fresh").over(in_order)).groupBy("UserId", "session").agg(
        F.min("start").alias("SessionStart"), F.max("end").alias("SessionEnd"),
        F.sum("posts").alias("Posts"), F.sum("comments").alias("Comments")).drop("session")


def author_reputation_at_vote(votes: DataFrame, posts: DataFrame, badges: DataFrame) -> DataFrame:
    """Every dated vote on a post with an owner, and the last badge the owner had earned before it.

    Many votes share an author and a date, so the badge is looked up once for each such pair:
    the pairs and the badges of an author are put in one order of time, in which each pair
    takes the last badge ahead of it.  A badge of the same instant does not count.
    """
    owners = posts.where("OwnerUserId IS NOT NULL").select(F.col("Id").alias("_post"), F.col("OwnerUserId").alias("AuthorId"))
    cast = votes.where("CreationDate IS NOT NULL").join(owners, F.col("PostId") == F.col("_post")).select(
        F.col("Id").alias("VoteId"), "VoteTypeId", F.col("CreationDate").alias("VoteDate"), "AuthorId")
    badge = F.struct(F.col("Id").alias("BadgeId"), F.col("Name").alias("BadgeName"), F.col("Class").alias("BadgeClass"),
                     F.col("Date").alias("BadgeDate"))
    earned = badges.where("Date IS NOT NULL AND UserId IS NOT NULL").select(
        F.col("UserId").alias("author"), F.col("Date").alias("date"), F.col("Id").alias("order"), badge.alias("badge"))
    asked = cast.select(F.col("AuthorId").alias("author"), F.col("VoteDate").alias("date")).distinct()
    events = earned.unionByName(asked, allowMissingColumns=True)
    before = Window.partitionBy("author").orderBy("date", F.col("order").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    standing = events.withColumn("last", F.last("badge", ignorenulls=True).over(before)).where("badge IS NULL").select(
        "author", "date", "last")
    return cast.join(standing, (F.col("AuthorId") == F.col("author")) & (F.col("VoteDate") == F.col("date")), "left").select(
        "VoteId", "VoteTypeId", "VoteDate", "AuthorId", "last.BadgeId", "last.BadgeName", "last.BadgeClass", "last.BadgeDate")


USER_SESSIONS_REFERENCE_SQL = """
WITH a AS (SELECT OwnerUserId AS u, CreationDate AS t, 1 AS p, 0 AS c FROM posts
           UNION ALL SELECT UserId, CreationDate, 0, 1 FROM (SELECT DISTINCT * FROM comments)),
s AS (SELECT *, CASE WHEN t - LAG(t) OVER w <= INTERVAL 24 HOUR THEN 0 ELSE 1 END AS fresh FROM a WHERE u IS NOT NULL
      WINDOW w AS (PARTITION BY u ORDER BY t)),
r AS (SELECT *, SUM(fresh) OVER (PARTITION BY u ORDER BY t ROWS UNBOUNDED PRECEDING) AS n FROM s)
SELECT u AS UserId, MIN(t) AS SessionStart, MAX(t) AS SessionEnd, CAST(SUM(p) AS BIGINT) AS Posts, CAST(SUM(c) AS BIGINT) AS Comments
FROM r GROUP BY u, n
"""

AUTHOR_REPUTATION_AT_VOTE_REFERENCE_SQL = """
WITH b AS (SELECT UserId, Date, MAX(Id) AS Id, ARG_MAX(COALESCE(Name, CHR(1)), Id) AS Name, ARG_MAX(Class, Id) AS Class
           FROM badges WHERE Date IS NOT NULL GROUP BY UserId, Date),
v AS (SELECT v.Id, v.VoteTypeId, v.CreationDate AS d, p.OwnerUserId AS a FROM votes v JOIN posts p ON p.Id = v.PostId
      WHERE v.CreationDate IS NOT NULL AND p.OwnerUserId IS NOT NULL)
SELECT v.Id AS VoteId, v.VoteTypeId, v.d AS VoteDate, v.a AS AuthorId, b.Id AS BadgeId, NULLIF(b.Name, CHR(1)) AS BadgeName,
       b.Class AS BadgeClass, b.Date AS BadgeDate
FROM v ASOF LEFT JOIN b ON b.UserId = v.a AND v.d > b.Date
"""
