"""Check that the DataFrame and SQL forms of the headline analyses agree."""

from __future__ import annotations

from pyspark.sql import DataFrame

from forumlens.operators.compare import equals
from forumlens.plans import analyses
from forumlens.plans.sql_forms import ANALYSES, run_sql
from forumlens.sources.tables import register_views


def dataframe_forms(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    posts, users, comments = tables["posts"], tables["users"], tables["comments"]
    return {
        "posts_per_year": analyses.posts_per_year(posts),
        "top_users_by_views": analyses.top_users_by_views(users, posts),
        "top_badge_per_year": analyses.top_badge_per_year(tables["badges"]),
        "top_questions_by_comment_score":
            analyses.top_questions_by_comment_score(comments, posts, users),
        "top_posts_by_period_votes": analyses.top_posts_by_period_votes(posts, tables["votes"]),
    }


def analysis_equivalence_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per analysis: rows of the SQL form and whether both forms are equal.

    Equal means the same column names, types, values and row order, NULL equal to NULL.
    The comparison runs on Spark; only the five verdicts reach the driver.
    """
    register_views(tables)
    spark = tables["posts"].sparkSession
    frames = dataframe_forms(tables)
    verdicts = []
    for name in ANALYSES:
        in_sql = run_sql(spark, name)
        verdicts.append((name, in_sql.count(), equals(frames[name], in_sql, ordered=True)))
    return spark.createDataFrame(verdicts, "analysis string, rows bigint, equal boolean")
