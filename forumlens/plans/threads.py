"""Questions with their answers and comments as nested documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_COMMENTS = "array<struct<CommentId: bigint, UserId: bigint, Text: string>>"


def _or_empty(entries: Column, kind: str) -> Column:
    return F.coalesce(entries, F.array().cast(kind))


def question_threads(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """One document per question: its comments, and its answers with theirs, in reading order.

    Comments are gathered per post, where copies of a comment fall together, and joined to
    their posts once; a question and its answers then meet under the question's Id.  Accepted
    answers come first, then the best scored; comments follow their dates.  Lists without
    entries are empty.
    """
    said = comments.where(F.col("PostId").isNotNull()).groupBy(F.col("PostId").alias("_post")).agg(
        F.array_sort(F.collect_set(F.struct("CreationDate", "Id", "UserId", "Text"))).alias("_said"))
    comment_list = _or_empty(F.transform("_said", lambda c: F.struct(
        c["Id"].alias("CommentId"), c["UserId"].alias("UserId"), c["Text"].alias("Text"))), _COMMENTS)
    is_question = F.col("PostTypeId") == 1
    question = F.when(is_question, F.col("Id")).when(F.col("PostTypeId") == 2, F.col("ParentId"))
    entries = posts.select("Id", question.alias("QuestionId"), is_question.alias("_asks"), "AcceptedAnswerId", "Score",
                           "Title", "Body").where(F.col("QuestionId").isNotNull())
    entries = entries.join(said, entries["Id"] == said["_post"], "left").withColumn("_comments", comment_list)
    threads = entries.groupBy("QuestionId").agg(
        F.any_value(F.when(F.col("_asks"), F.struct("AcceptedAnswerId", "Title", "Body", "_comments")), True).alias("q"),
        F.collect_list(F.when(~F.col("_asks"), F.struct("Id", "Score", "Body", "_comments"))).alias("_answers"))
    accepted = lambda a: F.coalesce(a["Id"] == F.col("q.AcceptedAnswerId"), F.lit(False))
    ordered = F.array_sort(F.transform("_answers", lambda a: F.struct(
        (~accepted(a)).alias("later"), (-a["Score"].cast("bigint")).alias("worse"), a["Id"].alias("AnswerId"),
        a["Score"].alias("Score"), a["Body"].alias("Body"), accepted(a).alias("Accepted"), a["_comments"].alias("Comments"))))
    return threads.where(F.col("q").isNotNull()).select(
        "QuestionId", "q.Title", "q.Body", F.col("q._comments").alias("Comments"),
        F.transform(ordered, lambda a: F.struct(*(a[name].alias(name) for name in (
            "AnswerId", "Score", "Body", "Accepted", "Comments")))).alias("Answers"))
