"""The five headline analyses of the forum and the unlimited tables behind them.

* posts per year,
* the users whose questions draw the most views,
* the most awarded badge of each year,
* the questions with the highest total comment score,
* the titled posts with most selected votes in 2019-2021, with counts per period.

Each analysis aggregates its largest input before any join, so map-side partial
aggregation absorbs hot keys (one post draws a tenth of all votes, one user owns a large
share of posts) and only one row per key reaches the join.  The same analyses exist as
Spark SQL text in ``plans/sql``; ``*_REFERENCE_SQL`` states each result in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlens.functions.dates import day_text, period_label, year_text
from forumlens.operators.aggregates import pivot_counts, share_of_group
from forumlens.operators.ranking import argmax_per_group, top_k

QUESTION = 1
SELECTED_VOTE_TYPES = (3, 4, 12)


def posts_per_year_counts(posts: DataFrame) -> DataFrame:
    """Year (four-digit text, NULL for undated posts) and TotalNumber, unordered."""
    return (posts.groupBy(year_text("CreationDate").alias("Year"))
            .agg(F.count(F.lit(1)).alias("TotalNumber")))


def posts_per_year(posts: DataFrame) -> DataFrame:
    """Posts of every type per calendar year; undated posts form one NULL year."""
    return posts_per_year_counts(posts).orderBy(F.asc_nulls_first("Year"))


def question_views(posts: DataFrame) -> DataFrame:
    """Per question owner: number of questions and their summed views (NULL if all NULL)."""
    return (posts.where((F.col("PostTypeId") == QUESTION) & F.col("OwnerUserId").isNotNull())
            .groupBy(F.col("OwnerUserId").alias("Id"))
            .agg(F.count(F.lit(1)).alias("Questions"), F.sum("ViewCount").alias("TotalViews")))


def question_views_per_user(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Every user who asked a question, with question count and total views."""
    return (users.select("Id", "DisplayName").join(question_views(posts), "Id")
            .select("Id", "DisplayName", "Questions", "TotalViews"))


def top_users_by_views(users: DataFrame, posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users whose questions have the most views in total."""
    return top_k(question_views_per_user(users, posts).select("Id", "DisplayName", "TotalViews"),
                 k, [F.desc_nulls_last("TotalViews"), F.asc("Id")])


def badge_counts(badges: DataFrame) -> DataFrame:
    """Awards per year (four-digit text) and name; undated awards are dropped."""
    return (badges.where(F.col("Date").isNotNull())
            .groupBy(year_text("Date").alias("Year"), F.col("Name"))
            .agg(F.count(F.lit(1)).alias("Count")))


def badge_share_per_year(badges: DataFrame) -> DataFrame:
    """Each badge name's count and share of all awards of its year."""
    return (share_of_group(badge_counts(badges), ["Year"], "Count")
            .select("Year", "Name", "Count", "CountTotal", "Share"))


def top_badge_per_year(badges: DataFrame) -> DataFrame:
    """Each year's most awarded badge (ties to the smallest name, NULL last) and its share.

    Two aggregations: counts per (year, name), then per year the minimum of
    (-count, name is NULL, name) together with the year's total.  No window, no sort.
    """
    return top_badge_from_counts(badge_counts(badges))


def top_badge_from_counts(counts: DataFrame) -> DataFrame:
    """The winner of each year from (Year, Name, Count) rows, with its share."""
    return (argmax_per_group(counts, ["Year"], "Count", "Name",
                             extra=[F.sum("Count").alias("CountTotal")])
            .select("Year", "Name", (F.col("Count") / F.col("CountTotal")).alias("MaxPercentage"))
            .orderBy("Year"))


def top_badge_per_year_all_ties(badges: DataFrame) -> DataFrame:
    """Every badge tied for most awarded in its year, with its share."""
    shares = share_of_group(badge_counts(badges), ["Year"], "Count")
    return (shares.withColumn("_max", F.max("Count").over(Window.partitionBy("Year")))
            .where(F.col("Count") == F.col("_max"))
            .select("Year", "Name", F.col("Share").alias("MaxPercentage"))
            .orderBy("Year", F.asc_nulls_last("Name")))


def comment_scores(comments: DataFrame) -> DataFrame:
    """Per commented post: comment rows and summed score (NULL if every score is NULL)."""
    return (comments.groupBy("PostId")
            .agg(F.count(F.lit(1)).alias("Comments"), F.sum("Score").alias("CommentsTotalScore")))


def _owned_questions(posts: DataFrame, users: DataFrame) -> DataFrame:
    questions = posts.where((F.col("PostTypeId") == QUESTION) & F.col("OwnerUserId").isNotNull())
    owners = users.select(F.col("Id").alias("_uid"), "DisplayName", "Reputation", "Location")
    return questions.join(owners, questions.OwnerUserId == owners._uid)


def comment_score_per_question(comments: DataFrame, posts: DataFrame,
                               users: DataFrame) -> DataFrame:
    """Every commented question with a known author: stored counter, comments, total score."""
    scored = comment_scores(comments)
    questions = _owned_questions(posts.select("Id", "PostTypeId", "OwnerUserId", "CommentCount"),
                                 users.select("Id", "DisplayName", "Reputation", "Location"))
    return (scored.join(questions, scored.PostId == questions.Id)
            .select("PostId", "OwnerUserId", F.col("CommentCount").cast("bigint").alias("CommentCount"),
                    "Comments", "CommentsTotalScore"))


def top_questions_by_comment_score(comments: DataFrame, posts: DataFrame, users: DataFrame,
                                   k: int = 10) -> DataFrame:
    """The ``k`` questions with the highest comment score, with question and author details.

    The limit comes after the author match, so ownerless questions never take a place.
    """
    scored = comment_scores(comments)
    questions = _owned_questions(
        posts.select("Id", "PostTypeId", "OwnerUserId", "Title", "CommentCount", "ViewCount"), users)
    ranked = top_k(scored.join(questions, scored.PostId == questions.Id), k,
                   [F.desc_nulls_last("CommentsTotalScore"), F.asc("Id")])
    return ranked.select("Title", F.col("CommentCount").cast("bigint").alias("CommentCount"),
                         "ViewCount", "CommentsTotalScore", "DisplayName", "Reputation", "Location")


def votes_by_period_per_post(votes: DataFrame,
                             vote_types: tuple[int, ...] = SELECTED_VOTE_TYPES) -> DataFrame:
    """Per post with selected votes: counts before, during and after 2019-2021, and in total.

    One aggregation with conditional counts: a single shuffle with map-side partial counts,
    so a post holding a tenth of all votes costs one row per task.
    """
    selected = (votes.where(F.col("VoteTypeId").isin(*vote_types))
                .select("PostId", period_label("CreationDate").alias("_period")))
    return pivot_counts(selected, ["PostId"], {
        "BeforeCOVIDVotes": F.col("_period") == "before",
        "DuringCOVIDVotes": F.col("_period") == "during",
        "AfterCOVIDVotes": F.col("_period") == "after",
    }, total="Votes")


def top_posts_by_period_votes(posts: DataFrame, votes: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` titled posts with most selected votes during 2019-2021."""
    per_post = votes_by_period_per_post(votes).where(F.col("DuringCOVIDVotes") > 0)
    titled = (posts.where(F.col("Title").isNotNull() & (F.col("Title") != ""))
              .select("Id", "Title", "CreationDate"))
    joined = per_post.join(titled, per_post.PostId == titled.Id)
    return top_k(joined.select("Title", day_text("CreationDate").alias("Date"), "PostId",
                               "BeforeCOVIDVotes", "DuringCOVIDVotes", "AfterCOVIDVotes", "Votes"),
                 k, [F.desc("DuringCOVIDVotes"), F.desc("Votes"), F.asc("PostId")])


POSTS_PER_YEAR_REFERENCE_SQL = """
SELECT strftime(CreationDate, '%Y') AS Year, COUNT(*) AS TotalNumber
FROM posts GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

TOP_USERS_BY_VIEWS_REFERENCE_SQL = """
SELECT u.Id, u.DisplayName, CAST(SUM(p.ViewCount) AS BIGINT) AS TotalViews
FROM users u JOIN posts p ON p.OwnerUserId = u.Id AND p.PostTypeId = 1
GROUP BY u.Id, u.DisplayName
ORDER BY TotalViews DESC NULLS LAST, u.Id LIMIT 10
"""

QUESTION_VIEWS_PER_USER_REFERENCE_SQL = """
SELECT u.Id, u.DisplayName, COUNT(*) AS Questions, CAST(SUM(p.ViewCount) AS BIGINT) AS TotalViews
FROM users u JOIN posts p ON p.OwnerUserId = u.Id AND p.PostTypeId = 1
GROUP BY u.Id, u.DisplayName
"""

BADGE_SHARE_PER_YEAR_REFERENCE_SQL = """
WITH c AS (SELECT strftime(Date, '%Y') AS Year, Name, COUNT(*) AS Count
           FROM badges WHERE Date IS NOT NULL GROUP BY 1, 2)
SELECT Year, Name, Count, CAST(SUM(Count) OVER (PARTITION BY Year) AS BIGINT) AS CountTotal,
       Count / SUM(Count) OVER (PARTITION BY Year) AS Share
FROM c
"""

TOP_BADGE_PER_YEAR_REFERENCE_SQL = """
WITH c AS (SELECT strftime(Date, '%Y') AS Year, Name, COUNT(*) AS Count
           FROM badges WHERE Date IS NOT NULL GROUP BY 1, 2),
r AS (SELECT Year, Name, Count / SUM(Count) OVER (PARTITION BY Year) AS MaxPercentage,
             ROW_NUMBER() OVER (PARTITION BY Year ORDER BY Count DESC, Name ASC NULLS LAST) AS rn
      FROM c)
SELECT Year, Name, MaxPercentage FROM r WHERE rn = 1 ORDER BY Year
"""

TOP_BADGE_PER_YEAR_ALL_TIES_REFERENCE_SQL = """
WITH c AS (SELECT strftime(Date, '%Y') AS Year, Name, COUNT(*) AS Count
           FROM badges WHERE Date IS NOT NULL GROUP BY 1, 2),
r AS (SELECT Year, Name, Count, MAX(Count) OVER (PARTITION BY Year) AS Best,
             Count / SUM(Count) OVER (PARTITION BY Year) AS MaxPercentage FROM c)
SELECT Year, Name, MaxPercentage FROM r WHERE Count = Best ORDER BY Year, Name NULLS LAST
"""

COMMENT_SCORE_PER_QUESTION_REFERENCE_SQL = """
WITH s AS (SELECT PostId, COUNT(*) AS Comments, CAST(SUM(Score) AS BIGINT) AS CommentsTotalScore
           FROM comments GROUP BY PostId)
SELECT s.PostId, p.OwnerUserId, CAST(p.CommentCount AS BIGINT) AS CommentCount, s.Comments,
       s.CommentsTotalScore
FROM s JOIN posts p ON p.Id = s.PostId AND p.PostTypeId = 1
JOIN users u ON u.Id = p.OwnerUserId
"""

TOP_QUESTIONS_BY_COMMENT_SCORE_REFERENCE_SQL = """
WITH s AS (SELECT PostId, CAST(SUM(Score) AS BIGINT) AS CommentsTotalScore
           FROM comments GROUP BY PostId)
SELECT p.Title, CAST(p.CommentCount AS BIGINT) AS CommentCount, p.ViewCount, s.CommentsTotalScore,
       u.DisplayName, u.Reputation, u.Location
FROM s JOIN posts p ON p.Id = s.PostId AND p.PostTypeId = 1
JOIN users u ON u.Id = p.OwnerUserId
ORDER BY s.CommentsTotalScore DESC NULLS LAST, p.Id LIMIT 10
"""

VOTES_BY_PERIOD_PER_POST_REFERENCE_SQL = """
WITH v AS (SELECT PostId,
                  CASE WHEN year(CreationDate) BETWEEN 2019 AND 2021 THEN 'during'
                       WHEN year(CreationDate) = 2022 THEN 'after' ELSE 'before' END AS Period
           FROM votes WHERE VoteTypeId IN (3, 4, 12))
SELECT PostId, COUNT(*) FILTER (WHERE Period = 'before') AS BeforeCOVIDVotes,
       COUNT(*) FILTER (WHERE Period = 'during') AS DuringCOVIDVotes,
       COUNT(*) FILTER (WHERE Period = 'after') AS AfterCOVIDVotes, COUNT(*) AS Votes
FROM v GROUP BY PostId
"""

TOP_POSTS_BY_PERIOD_VOTES_REFERENCE_SQL = """
WITH v AS (SELECT PostId,
                  CASE WHEN year(CreationDate) BETWEEN 2019 AND 2021 THEN 'during'
                       WHEN year(CreationDate) = 2022 THEN 'after' ELSE 'before' END AS Period
           FROM votes WHERE VoteTypeId IN (3, 4, 12)),
c AS (SELECT PostId, COUNT(*) FILTER (WHERE Period = 'before') AS BeforeCOVIDVotes,
             COUNT(*) FILTER (WHERE Period = 'during') AS DuringCOVIDVotes,
             COUNT(*) FILTER (WHERE Period = 'after') AS AfterCOVIDVotes, COUNT(*) AS Votes
      FROM v GROUP BY PostId)
SELECT p.Title, strftime(p.CreationDate, '%Y-%m-%d') AS Date, c.PostId, c.BeforeCOVIDVotes,
       c.DuringCOVIDVotes, c.AfterCOVIDVotes, c.Votes
FROM c JOIN posts p ON p.Id = c.PostId
WHERE p.Title IS NOT NULL AND p.Title <> '' AND c.DuringCOVIDVotes > 0
ORDER BY c.DuringCOVIDVotes DESC, c.Votes DESC, c.PostId LIMIT 20
"""
