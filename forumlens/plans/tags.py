"""Which tags imply another tag on the same question."""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.functions.text import tag_list
from forumlens.sources.sinks import store_aside


def tag_association_rules(posts: DataFrame, support: str = "0.005", confidence: str = "0.2") -> DataFrame:
    """Rules from a set of tags to one more tag, over all questions with at least one tag.

    Sets of tags that often go together are found by parallel FP-growth, whatever their
    size.  Both bounds are decimal texts, are included, and are compared as whole numbers, so
    a rule exactly on a bound is never lost to rounding.  Output: Antecedent (its tags in
    brackets, in ascending order), Consequent, Questions, Support, Confidence, Lift.
    """
    least, sure = Fraction(support), Fraction(confidence)
    tagged = posts.where("PostTypeId = 1").select(tag_list("Tags").alias("tags")).where(F.size("tags") > 0)
    baskets = store_aside(tagged, "tagged-questions")
    total = baskets.count()
    out = "Antecedent string, Consequent string, Questions bigint, Support double, Confidence double, Lift double"
    if not total:
        return posts.sparkSession.createDataFrame([], out)
    # FP-growth compares in floating point: let it keep a little more and decide afterwards.
    growth = FPGrowth(itemsCol="tags", minSupport=float(least) * (1 - 1e-9), minConfidence=0.0)
    sets = store_aside(
        growth.fit(baskets).freqItemsets.select(F.array_sort("items").alias("tags"), F.col("freq").alias("n"))
        .where(F.col("n") * least.denominator >= F.lit(least.numerator * total)), "tag-sets")
    rules = sets.where(F.size("tags") > 1).select("tags", "n", F.explode("tags").alias("Consequent")).select(
        F.array_except("tags", F.array("Consequent")).alias("given"), "Consequent", F.col("n").alias("Questions"))
    givens = sets.select(F.col("tags").alias("given"), F.col("n").alias("given_n"))
    singles = sets.where(F.size("tags") == 1).select(F.col("tags")[0].alias("Consequent"), F.col("n").alias("single_n"))
    found = rules.join(givens, "given").join(singles, "Consequent").where(
        F.col("Questions") * sure.denominator >= F.col("given_n") * sure.numerator)
    share = F.col("Questions") / F.col("given_n")
    return found.select(
        F.concat(F.lit("<"), F.array_join("given", "><"), F.lit(">")).alias("Antecedent"), "Consequent", "Questions",
        (F.col("Questions") / F.lit(total)).alias("Support"), share.alias("Confidence"),
        (share / (F.col("single_n") / F.lit(total))).alias("Lift"))


TAG_ASSOCIATION_RULES_REFERENCE_SQL = """
WITH RECURSIVE q AS (
  SELECT Id, list_sort(list_distinct(regexp_extract_all(Tags, '<([^<>]+)>', 1))) AS tags
  FROM posts WHERE PostTypeId = 1 AND len(regexp_extract_all(Tags, '<([^<>]+)>', 1)) > 0),
s(Id, tags, place, part) AS (
  SELECT Id, tags, 0, CAST([] AS VARCHAR[]) FROM q
  UNION ALL
  SELECT s.Id, s.tags, i.i, list_append(s.part, s.tags[i.i]) FROM s, range(1, 50) i(i) WHERE i.i > s.place AND i.i <= len(s.tags)),
n AS (SELECT COUNT(*) AS total FROM q),
f AS (SELECT part, COUNT(*) AS n FROM s WHERE len(part) > 0 GROUP BY part),
r AS (SELECT list_filter(f.part, lambda x: x <> c.one) AS given, c.one AS one, f.n
      FROM f, UNNEST(f.part) AS c(one), n WHERE len(f.part) > 1 AND f.n * 1000 >= n.total * 5)
SELECT '<' || array_to_string(r.given, '><') || '>' AS Antecedent, r.one AS Consequent, r.n AS Questions,
       r.n / n.total AS Support, r.n / g.n AS Confidence, (r.n / g.n) / (c.n / n.total) AS Lift
FROM r JOIN f g ON g.part = r.given JOIN f c ON c.part = [r.one], n WHERE r.n * 5 >= g.n
"""
