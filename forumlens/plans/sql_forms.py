"""The headline analyses as Spark SQL text over tables registered under their names."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

ANALYSES = ("posts_per_year", "top_users_by_views", "top_badge_per_year",
            "top_questions_by_comment_score", "top_posts_by_period_votes")


def sql_text(name: str) -> str:
    """The SQL text of one analysis."""
    if name not in ANALYSES:
        raise KeyError(f"no SQL form for {name!r}")
    return files("forumlens.plans").joinpath("sql", f"{name}.sql").read_text()


def run_sql(spark: SparkSession, name: str) -> DataFrame:
    """Run one analysis as SQL over the registered views posts, users, comments, badges, votes."""
    return spark.sql(sql_text(name))
