"""Single-operation forum queries: each shows one DataFrame operation at work on the
whole stored tables, with its result stated in DuckDB SQL (``*_REFERENCE_SQL``).

They are the building blocks the analyses are made of (projection, renaming, derived
columns, filters, joins, grouped aggregates, sorts, casts and date formatting), kept as
runnable, checked queries so that each operation's semantics (NULL handling above all)
is pinned down on real data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.functions.dates import day_text, parse_timestamp, period_label, year_int, year_text
from forumlens.plans.analyses import badge_counts, votes_by_period_per_post


def select_columns(posts: DataFrame) -> DataFrame:
    """Posts reduced to Id, PostTypeId, CreationDate and Title."""
    return posts.select("Id", "PostTypeId", "CreationDate", "Title")


def rename_columns(posts: DataFrame) -> DataFrame:
    """Posts' Id and OwnerUserId renamed to PostId and UserId, with the view count."""
    return (posts.select("Id", "OwnerUserId", "ViewCount")
            .withColumnsRenamed({"Id": "PostId", "OwnerUserId": "UserId"}))


def derive_column(posts: DataFrame) -> DataFrame:
    """Posts with a computed title length and a constant source label."""
    return (posts.select("Id", "Title")
            .withColumn("TitleLength", F.length("Title"))
            .withColumn("Source", F.lit("posts")))


def reorder_columns(votes: DataFrame) -> DataFrame:
    """Per-post period counts with the total moved first."""
    per_post = votes_by_period_per_post(votes)
    return per_post.select("Votes", "PostId", "BeforeCOVIDVotes", "DuringCOVIDVotes", "AfterCOVIDVotes")


def select_star(posts: DataFrame, votes: DataFrame) -> DataFrame:
    """Every column of the per-post period counts, expanded after the post's title."""
    per_post = votes_by_period_per_post(votes).alias("v")
    return (posts.alias("p").join(per_post, F.col("p.Id") == F.col("v.PostId"))
            .select(F.col("p.Title"), F.col("v.*")))


def filter_equals(posts: DataFrame) -> DataFrame:
    """Questions only: posts with PostTypeId = 1."""
    return posts.where(F.col("PostTypeId") == 1).select("Id", "OwnerUserId", "ViewCount")


def filter_in(votes: DataFrame) -> DataFrame:
    """Down, offensive and spam votes: VoteTypeId in (3, 4, 12)."""
    return votes.where(F.col("VoteTypeId").isin(3, 4, 12)).select("Id", "PostId", "VoteTypeId")


def filter_not_in(posts: DataFrame) -> DataFrame:
    """Posts whose Title is not in ('') -- which also drops NULL titles."""
    return posts.where(~F.col("Title").isin("")).select("Id", "Title")


def filter_not_null(posts: DataFrame) -> DataFrame:
    """Posts with a title, empty or not."""
    return posts.where(F.col("Title").isNotNull()).select("Id", "Title")


def filter_greater(votes: DataFrame) -> DataFrame:
    """Posts with at least one selected vote during 2019-2021."""
    return votes_by_period_per_post(votes).where(F.col("DuringCOVIDVotes") > 0)


def filter_and(posts: DataFrame, votes: DataFrame) -> DataFrame:
    """Titled posts (neither NULL nor empty) that drew selected votes during 2019-2021."""
    per_post = votes_by_period_per_post(votes)
    joined = per_post.join(posts.select("Id", "Title"), per_post.PostId == F.col("Id"))
    return (joined.where(~F.col("Title").isin("") & (F.col("DuringCOVIDVotes") > 0))
            .select("PostId", "Title", "DuringCOVIDVotes"))


def join_shared_key(posts: DataFrame, votes: DataFrame) -> DataFrame:
    """Per-post period counts joined to posts on the shared column PostId, kept once."""
    per_post = votes_by_period_per_post(votes)
    return per_post.join(posts.select(F.col("Id").alias("PostId"), "Title"), "PostId")


def join_named_keys(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Questions joined to their owners on OwnerUserId = Id, both keys kept."""
    questions = posts.where(F.col("PostTypeId") == 1).select(F.col("Id").alias("PostId"), "OwnerUserId")
    return questions.join(users.select("Id", "DisplayName"), questions.OwnerUserId == users.Id)


def join_aggregates(badges: DataFrame) -> DataFrame:
    """Award counts per (year, name) joined to the award totals per year."""
    counts = badge_counts(badges)
    totals = counts.groupBy("Year").agg(F.sum("Count").alias("CountTotal"))
    return counts.join(totals, "Year").select("Year", "Name", "Count", "CountTotal")


def join_back_on_max(badges: DataFrame) -> DataFrame:
    """The (year, name) award counts equal to their year's maximum, found by joining back."""
    counts = badge_counts(badges)
    best = counts.groupBy("Year").agg(F.max("Count").alias("Count"))
    return counts.join(best, ["Year", "Count"]).select("Year", "Name", "Count")


def count_by_key(posts: DataFrame) -> DataFrame:
    """Posts per owner, NULL owner as one group."""
    return posts.groupBy("OwnerUserId").agg(F.count(F.lit(1)).alias("Posts"))


def count_by_keys(badges: DataFrame) -> DataFrame:
    """Awards per (UserId, Class)."""
    return badges.groupBy("UserId", "Class").agg(F.count(F.lit(1)).alias("Awards"))


def sum_by_key(comments: DataFrame) -> DataFrame:
    """Total comment score per post, NULL scores skipped, NULL if all are NULL."""
    return comments.groupBy("PostId").agg(F.sum("Score").alias("TotalScore"))


def max_by_key(posts: DataFrame) -> DataFrame:
    """Highest question view count per owner."""
    return (posts.where(F.col("PostTypeId") == 1).groupBy("OwnerUserId")
            .agg(F.max("ViewCount").alias("MaxViews")))


def group_by_expression(votes: DataFrame) -> DataFrame:
    """Votes per year of their date (four-digit text), NULL dates as one group."""
    return votes.groupBy(year_text("CreationDate").alias("Year")).agg(F.count(F.lit(1)).alias("Votes"))


def reaggregate_total(votes: DataFrame) -> DataFrame:
    """Selected votes counted per (post, period), then added up to a total per post."""
    per_period = (votes.where(F.col("VoteTypeId").isin(3, 4, 12))
                  .groupBy("PostId", period_label("CreationDate").alias("Period"))
                  .agg(F.count(F.lit(1)).alias("Total")))
    return per_period.groupBy("PostId").agg(F.sum("Total").cast("bigint").alias("Votes"))


def sort_ascending(badges: DataFrame) -> DataFrame:
    """Award counts per (year, name) in ascending year order, NULL last."""
    return badge_counts(badges).orderBy(F.asc_nulls_last("Year"), F.asc_nulls_last("Name"))


def sort_descending(posts: DataFrame) -> DataFrame:
    """Questions by view count, highest first, NULL last, ties by Id."""
    return (posts.where(F.col("PostTypeId") == 1).select("Id", "ViewCount")
            .orderBy(F.desc_nulls_last("ViewCount"), F.asc("Id")))


def sort_multi_key(votes: DataFrame) -> DataFrame:
    """Per-post period counts by during votes, then total, both descending, then PostId."""
    return votes_by_period_per_post(votes).orderBy(F.desc("DuringCOVIDVotes"), F.desc("Votes"),
                                                   F.asc("PostId"))


def parse_timestamp_text(posts: DataFrame) -> DataFrame:
    """Post creation times written as ISO text and parsed back, zone-free."""
    written = F.col("CreationDate").cast("string")  # the fraction is left out when it is zero
    text = F.concat(F.substring(written, 1, 10), F.lit("T"), F.substring(written, 12, 8), F.lit("."),
                    F.rpad(F.substring(written, 21, 3), 3, "0"))
    return posts.select("Id", text.alias("Text"), parse_timestamp(text).alias("Parsed"))


def extract_year(posts: DataFrame) -> DataFrame:
    """The calendar year of every post, as an integer."""
    return posts.select("Id", year_int("CreationDate").alias("Year"))


def format_year(posts: DataFrame) -> DataFrame:
    """The calendar year of every post, as four-digit text."""
    return posts.select("Id", year_text("CreationDate").alias("Year"))


def format_date(posts: DataFrame) -> DataFrame:
    """The creation day of every post, as yyyy-MM-dd text."""
    return posts.select("Id", day_text("CreationDate").alias("Date"))


def cast_string(posts: DataFrame) -> DataFrame:
    """Post ids and scores as text."""
    return posts.select(F.col("Id").cast("string").alias("Id"), F.col("Score").cast("string").alias("Score"))


def cast_integer(users: DataFrame) -> DataFrame:
    """A third of each user's reputation, truncated toward zero to an integer."""
    return users.select("Id", (F.col("Reputation") / F.lit(3.0)).cast("bigint").alias("ThirdReputation"))


def true_divide(posts: DataFrame) -> DataFrame:
    """Score per stored comment of every commented post, as a floating-point ratio."""
    commented = posts.where(F.col("CommentCount") > 0)
    return commented.select("Id", (F.col("Score") / F.col("CommentCount")).alias("ScorePerComment"))


def add_columns(votes: DataFrame) -> DataFrame:
    """The three period counts of each post added row by row."""
    per_post = votes_by_period_per_post(votes)
    total = F.col("BeforeCOVIDVotes") + F.col("DuringCOVIDVotes") + F.col("AfterCOVIDVotes")
    return per_post.select("PostId", total.alias("Votes"))


def case_when(posts: DataFrame) -> DataFrame:
    """Every post labelled question, answer or other by its type."""
    kind = (F.when(F.col("PostTypeId") == 1, "question").when(F.col("PostTypeId") == 2, "answer")
            .otherwise("other"))
    return posts.select("Id", kind.alias("Kind"))


def fill_nulls(posts: DataFrame) -> DataFrame:
    """Questions with a missing view count read as 0."""
    return (posts.where(F.col("PostTypeId") == 1).select("Id", "ViewCount")
            .fillna(0, subset=["ViewCount"]))


_PERIODS = """
  WITH v AS (SELECT PostId,
                    CASE WHEN year(CreationDate) BETWEEN 2019 AND 2021 THEN 'during'
                         WHEN year(CreationDate) = 2022 THEN 'after' ELSE 'before' END AS Period
             FROM votes WHERE VoteTypeId IN (3, 4, 12)),
  c AS (SELECT PostId, COUNT(*) FILTER (WHERE Period = 'before') AS BeforeCOVIDVotes,
               COUNT(*) FILTER (WHERE Period = 'during') AS DuringCOVIDVotes,
               COUNT(*) FILTER (WHERE Period = 'after') AS AfterCOVIDVotes, COUNT(*) AS Votes
        FROM v GROUP BY PostId)
"""

_BADGE_COUNTS = """
  WITH c AS (SELECT strftime(Date, '%Y') AS Year, Name, COUNT(*) AS Count
             FROM badges WHERE Date IS NOT NULL GROUP BY 1, 2)
"""

SELECT_COLUMNS_REFERENCE_SQL = "SELECT Id, PostTypeId, CreationDate, Title FROM posts"
RENAME_COLUMNS_REFERENCE_SQL = "SELECT Id AS PostId, OwnerUserId AS UserId, ViewCount FROM posts"
DERIVE_COLUMN_REFERENCE_SQL = ("SELECT Id, Title, CAST(length(Title) AS INTEGER) AS TitleLength, "
                               "'posts' AS Source FROM posts")
REORDER_COLUMNS_REFERENCE_SQL = _PERIODS + (
    "SELECT Votes, PostId, BeforeCOVIDVotes, DuringCOVIDVotes, AfterCOVIDVotes FROM c")
SELECT_STAR_REFERENCE_SQL = _PERIODS + "SELECT p.Title, c.* FROM posts p JOIN c ON p.Id = c.PostId"
FILTER_EQUALS_REFERENCE_SQL = "SELECT Id, OwnerUserId, ViewCount FROM posts WHERE PostTypeId = 1"
FILTER_IN_REFERENCE_SQL = "SELECT Id, PostId, VoteTypeId FROM votes WHERE VoteTypeId IN (3, 4, 12)"
FILTER_NOT_IN_REFERENCE_SQL = "SELECT Id, Title FROM posts WHERE Title NOT IN ('')"
FILTER_NOT_NULL_REFERENCE_SQL = "SELECT Id, Title FROM posts WHERE Title IS NOT NULL"
FILTER_GREATER_REFERENCE_SQL = _PERIODS + "SELECT * FROM c WHERE DuringCOVIDVotes > 0"
FILTER_AND_REFERENCE_SQL = _PERIODS + (
    "SELECT c.PostId, p.Title, c.DuringCOVIDVotes FROM c JOIN posts p ON p.Id = c.PostId "
    "WHERE p.Title NOT IN ('') AND c.DuringCOVIDVotes > 0")
JOIN_SHARED_KEY_REFERENCE_SQL = _PERIODS + "SELECT c.*, p.Title FROM c JOIN posts p ON p.Id = c.PostId"
JOIN_NAMED_KEYS_REFERENCE_SQL = ("SELECT p.Id AS PostId, p.OwnerUserId, u.Id, u.DisplayName FROM posts p "
                                 "JOIN users u ON p.OwnerUserId = u.Id WHERE p.PostTypeId = 1")
JOIN_AGGREGATES_REFERENCE_SQL = _BADGE_COUNTS + (
    ", t AS (SELECT Year, SUM(Count) AS CountTotal FROM c GROUP BY Year) "
    "SELECT c.Year, c.Name, c.Count, CAST(t.CountTotal AS BIGINT) AS CountTotal FROM c JOIN t ON c.Year = t.Year")
JOIN_BACK_ON_MAX_REFERENCE_SQL = _BADGE_COUNTS + (
    ", m AS (SELECT Year, MAX(Count) AS Count FROM c GROUP BY Year) "
    "SELECT c.Year, c.Name, c.Count FROM c JOIN m ON c.Year = m.Year AND c.Count = m.Count")
COUNT_BY_KEY_REFERENCE_SQL = "SELECT OwnerUserId, COUNT(*) AS Posts FROM posts GROUP BY OwnerUserId"
COUNT_BY_KEYS_REFERENCE_SQL = "SELECT UserId, Class, COUNT(*) AS Awards FROM badges GROUP BY UserId, Class"
SUM_BY_KEY_REFERENCE_SQL = "SELECT PostId, CAST(SUM(Score) AS BIGINT) AS TotalScore FROM comments GROUP BY PostId"
MAX_BY_KEY_REFERENCE_SQL = ("SELECT OwnerUserId, MAX(ViewCount) AS MaxViews FROM posts WHERE PostTypeId = 1 "
                            "GROUP BY OwnerUserId")
GROUP_BY_EXPRESSION_REFERENCE_SQL = ("SELECT strftime(CreationDate, '%Y') AS Year, COUNT(*) AS Votes "
                                     "FROM votes GROUP BY 1")
REAGGREGATE_TOTAL_REFERENCE_SQL = _PERIODS + "SELECT PostId, Votes FROM c"
SORT_ASCENDING_REFERENCE_SQL = _BADGE_COUNTS + "SELECT * FROM c ORDER BY Year NULLS LAST, Name NULLS LAST"
SORT_DESCENDING_REFERENCE_SQL = ("SELECT Id, ViewCount FROM posts WHERE PostTypeId = 1 "
                                 "ORDER BY ViewCount DESC NULLS LAST, Id")
SORT_MULTI_KEY_REFERENCE_SQL = _PERIODS + "SELECT * FROM c ORDER BY DuringCOVIDVotes DESC, Votes DESC, PostId"
PARSE_TIMESTAMP_TEXT_REFERENCE_SQL = ("SELECT Id, strftime(CreationDate, '%Y-%m-%dT%H:%M:%S.%g') AS Text, "
                                      "CreationDate AS Parsed FROM posts")
EXTRACT_YEAR_REFERENCE_SQL = "SELECT Id, CAST(year(CreationDate) AS INTEGER) AS Year FROM posts"
FORMAT_YEAR_REFERENCE_SQL = "SELECT Id, strftime(CreationDate, '%Y') AS Year FROM posts"
FORMAT_DATE_REFERENCE_SQL = "SELECT Id, strftime(CreationDate, '%Y-%m-%d') AS Date FROM posts"
CAST_STRING_REFERENCE_SQL = "SELECT CAST(Id AS VARCHAR) AS Id, CAST(Score AS VARCHAR) AS Score FROM posts"
CAST_INTEGER_REFERENCE_SQL = "SELECT Id, CAST(trunc(Reputation / 3.0) AS BIGINT) AS ThirdReputation FROM users"
TRUE_DIVIDE_REFERENCE_SQL = "SELECT Id, Score / CommentCount AS ScorePerComment FROM posts WHERE CommentCount > 0"
ADD_COLUMNS_REFERENCE_SQL = _PERIODS + (
    "SELECT PostId, BeforeCOVIDVotes + DuringCOVIDVotes + AfterCOVIDVotes AS Votes FROM c")
CASE_WHEN_REFERENCE_SQL = ("SELECT Id, CASE WHEN PostTypeId = 1 THEN 'question' WHEN PostTypeId = 2 "
                           "THEN 'answer' ELSE 'other' END AS Kind FROM posts")
FILL_NULLS_REFERENCE_SQL = "SELECT Id, COALESCE(ViewCount, 0) AS ViewCount FROM posts WHERE PostTypeId = 1"
