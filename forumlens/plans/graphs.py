"""Graph jobs over who answers whose questions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.operators.graph import connected_components, random_walk_rank
from forumlens.sources.sinks import store_aside


def answer_edges(posts: DataFrame) -> DataFrame:
    """One (asker, answerer) row per answer whose parent is a question, owners known."""
    questions = (posts.where((F.col("PostTypeId") == 1) & F.col("OwnerUserId").isNotNull())
                 .select(F.col("Id").alias("_qid"), F.col("OwnerUserId").alias("asker")))
    answers = (posts.where((F.col("PostTypeId") == 2) & F.col("OwnerUserId").isNotNull()
                           & F.col("ParentId").isNotNull())
               .select("ParentId", F.col("OwnerUserId").alias("answerer")))
    return answers.join(questions, answers.ParentId == questions._qid).select("asker", "answerer")


def user_interaction_components(posts: DataFrame) -> DataFrame:
    """Users grouped into communities linked by answering one another's questions."""
    edges = answer_edges(posts).distinct()
    labels = connected_components(edges, "asker", "answerer")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("ComponentSize"))
    return labels.join(sizes, "component").select(
        F.col("vertex").alias("UserId"), F.col("component").alias("ComponentId"), "ComponentSize")


def answerer_rank(posts: DataFrame, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """Expertise rank: PageRank over asker -> answerer edges weighted by answer count."""
    ranks = random_walk_rank(answer_edges(posts), "asker", "answerer", damping=damping,
                             tolerance=tolerance)
    return ranks.select(F.col("vertex").alias("UserId"), F.col("rank").alias("Rank"))


def answerer_triangles(posts: DataFrame) -> DataFrame:
    """How closely knit the circle around each user is, over who has answered whom.

    Every link points from its less linked user to the other one.  No user then has more
    outgoing links than the root of twice their number, so looking for a third link between
    any two of them stays cheap for the most active user too.  Each triangle is found once.
    Output: UserId, Neighbours, Triangles, Clustering (NULL with one neighbour only).
    """
    links = store_aside(answer_edges(posts).where("asker <> answerer").select(
        F.least("asker", "answerer").alias("u"), F.greatest("asker", "answerer").alias("v")).distinct(), "answer-links")
    degrees = store_aside(links.select(F.explode(F.array("u", "v")).alias("UserId")).groupBy("UserId").agg(
        F.count(F.lit(1)).alias("Neighbours")), "answer-degrees")
    degree = lambda name: degrees.select(F.col("UserId").alias(name), F.struct("Neighbours", "UserId").alias(f"rank_{name}"))
    ranked = links.join(degree("u"), "u").join(degree("v"), "v")
    forward = F.col("rank_u") < F.col("rank_v")
    pointed = store_aside(ranked.select(F.when(forward, F.col("u")).otherwise(F.col("v")).alias("a"),
                                        F.when(forward, F.col("v")).otherwise(F.col("u")).alias("b")), "answer-arcs")
    pairs = pointed.join(pointed.select("a", F.col("b").alias("c")), "a").where("b < c")
    closed = pairs.join(links, (F.col("b") == F.col("u")) & (F.col("c") == F.col("v")))
    triangles = closed.select(F.explode(F.array("a", "b", "c")).alias("UserId")).groupBy("UserId").agg(
        F.count(F.lit(1)).alias("Triangles"))
    possible = F.col("Neighbours") * (F.col("Neighbours") - 1) / 2
    return degrees.join(triangles, "UserId", "left").select(
        "UserId", "Neighbours", F.coalesce("Triangles", F.lit(0)).alias("Triangles")).withColumn(
        "Clustering", F.try_divide("Triangles", possible))


ANSWERER_TRIANGLES_REFERENCE_SQL = """
WITH l AS (SELECT DISTINCT q.OwnerUserId AS x, a.OwnerUserId AS y FROM posts a JOIN posts q ON q.Id = a.ParentId AND q.PostTypeId = 1
           WHERE a.PostTypeId = 2 AND q.OwnerUserId <> a.OwnerUserId),
e AS (SELECT x, y FROM l UNION SELECT y, x FROM l),
n AS (SELECT x, COUNT(*) AS n FROM e GROUP BY x),
t AS (SELECT e1.x, COUNT(*) AS t FROM e e1 JOIN e e2 ON e2.x = e1.x AND e1.y < e2.y JOIN e e3 ON e3.x = e1.y AND e3.y = e2.y GROUP BY e1.x)
SELECT n.x AS UserId, n.n AS Neighbours, COALESCE(t.t, 0) AS Triangles,
       CASE WHEN n.n > 1 THEN COALESCE(t.t, 0) / (n.n * (n.n - 1) / 2) END AS Clustering
FROM n LEFT JOIN t ON t.x = n.x
"""
