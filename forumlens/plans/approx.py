"""Approximate answers in bounded memory: distinct counts, quantiles and heavy hitters.

Distinct counts use HyperLogLog sketches and quantiles Greenwald-Khanna summaries, both
merged map-side, so neither a hot year nor a hot day collects its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.functions.dates import year_int

# Distinct-count sketches have 2^14 registers, for a standard error below 1 %; small counts
# are exact.
DISTINCT_LOG_SIZE = 14
# Posts that the frequent-items sketch follows at a time.
TRACKED_POSTS = 10_000
# Rank accuracy of the quantile summaries: the rank error is at most 1/10000 of the rows.
QUANTILE_ACCURACY = 10_000


def approx_distinct_commenters_per_year(comments: DataFrame) -> DataFrame:
    """Estimated distinct commenting users per year."""
    return (comments.where(F.col("CreationDate").isNotNull() & F.col("UserId").isNotNull())
            .groupBy(year_int("CreationDate").alias("Year"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("UserId", DISTINCT_LOG_SIZE)).alias("Commenters"))
            .orderBy("Year"))


def approx_view_quantiles_per_year(posts: DataFrame) -> DataFrame:
    """Question count and estimated median, 90th and 99th percentile of views per year."""
    questions = posts.where((F.col("PostTypeId") == 1) & F.col("CreationDate").isNotNull()
                            & F.col("ViewCount").isNotNull())
    quantiles = F.percentile_approx("ViewCount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (questions.groupBy(year_int("CreationDate").alias("Year"))
            .agg(F.count(F.lit(1)).alias("Questions"), quantiles.alias("_q"))
            .select("Year", "Questions", F.col("_q")[0].alias("P50"), F.col("_q")[1].alias("P90"),
                    F.col("_q")[2].alias("P99"))
            .orderBy("Year"))


def approx_heavy_voted_posts(votes: DataFrame, support: float = 0.005) -> DataFrame:
    """Posts drawing at least about ``support`` of all votes, with estimated counts and shares.

    Spark's frequent-items sketch keeps up to ``TRACKED_POSTS`` candidates in one pass.  The
    cut lies a tenth below ``support``, so an estimate slightly too low loses no post.
    """
    wanted = int(1.25 / support)
    summary = votes.agg(F.count(F.lit(1)).alias("n"), F.expr(
        f"approx_top_k(PostId, {wanted}, {TRACKED_POSTS}) FILTER (WHERE PostId IS NOT NULL)").alias("top"))
    return (summary.select("n", F.explode("top").alias("t"))
            .where(F.col("t.count") >= 0.9 * support * F.col("n"))
            .select(F.col("t.item").alias("PostId"), F.col("t.count").alias("Votes"),
                    (F.col("t.count") / F.col("n")).alias("Share")))


def approx_distinct_voted_posts_per_day(votes: DataFrame) -> DataFrame:
    """Estimated distinct voted posts per calendar day."""
    return (votes.where(F.col("CreationDate").isNotNull())
            .groupBy(F.to_date("CreationDate").alias("Day"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("PostId", DISTINCT_LOG_SIZE)).alias("Posts")))
