"""Posts that suddenly draw far more votes than the week before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def vote_bursts(daily: DataFrame, least: int = 10, times: int = 3) -> DataFrame:
    """Runs of days on which a post's votes of seven days are ``least`` or more and ``times`` those of the week before.

    ``daily`` holds PostId, Day and Votes, one row per post and day with votes.  Each row
    counts for the seven days from its own on as recent and for the seven after them as
    earlier, so days without votes of their own are judged too.  Output: PostId, FirstDay,
    LastDay, PeakVotes (the most votes of seven days within the run).
    """
    shifted = daily.select("PostId", "Votes", "Day", F.explode(F.sequence(F.lit(0), F.lit(13))).alias("later"))
    recent = F.col("later") < 7
    weeks = shifted.groupBy("PostId", F.date_add("Day", F.col("later")).alias("Day")).agg(
        F.sum(F.when(recent, F.col("Votes")).otherwise(0)).alias("recent"),
        F.sum(F.when(~recent, F.col("Votes")).otherwise(0)).alias("before"))
    burst = weeks.where((F.col("recent") >= least) & (F.col("recent") >= times * F.col("before")))
    # Consecutive days have the same distance to their place in the order.
    run = F.date_sub("Day", F.row_number().over(Window.partitionBy("PostId").orderBy("Day")))
    return burst.withColumn("run", run).groupBy("PostId", "run").agg(
        F.min("Day").alias("FirstDay"), F.max("Day").alias("LastDay"), F.max("recent").alias("PeakVotes")).drop("run")


VOTE_BURSTS_REFERENCE_SQL = """
WITH v AS (SELECT PostId, CAST(CreationDate AS DATE) AS d, COUNT(DISTINCT Id) AS n FROM votes
           WHERE CreationDate IS NOT NULL GROUP BY ALL),
c AS (SELECT DISTINCT PostId, d + CAST(i AS INT) AS d FROM v, range(7) r(i)),
w AS (SELECT c.PostId, c.d, SUM(CASE WHEN v.d > c.d - 7 THEN v.n ELSE 0 END) AS recent,
             SUM(CASE WHEN v.d <= c.d - 7 THEN v.n ELSE 0 END) AS earlier
      FROM c JOIN v ON v.PostId = c.PostId AND v.d BETWEEN c.d - 13 AND c.d GROUP BY ALL),
b AS (SELECT *, d - CAST(ROW_NUMBER() OVER (PARTITION BY PostId ORDER BY d) AS INT) AS run
      FROM w WHERE recent >= 10 AND recent >= 3 * earlier)
SELECT PostId, MIN(d) AS FirstDay, MAX(d) AS LastDay, CAST(MAX(recent) AS BIGINT) AS PeakVotes FROM b GROUP BY PostId, run
"""
