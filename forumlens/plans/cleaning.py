"""A consistent copy of the five forum tables, and the rows that did not make it.

Every row gets one outcome.  ``repeated``: a copy of a row that is kept.  ``orphan``: a row
that needs another one which is not there.  ``clean``: all others.  Tables depend on each
other: comments and votes need a clean post, and an answer needs its question.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from forumlens.operators.joins import broadcast_keys
from forumlens.schemas import FORUM_TABLES
from forumlens.sources.sinks import TableExistsError, path_exists, publish, staging_path, store_aside

CLEAN, REPEATED, ORPHAN = "clean", "repeated", "orphan"
OUTCOME = "outcome"


def mark_repeated(frame: DataFrame) -> DataFrame:
    """``frame`` with the outcome of each row as far as repeated Ids go.

    Only rows whose Id occurs more than once are compared, and equal ones as one with a
    count, so neither a large table nor an Id with very many copies is sorted in one place.
    """
    repeated = store_aside(frame.where(F.col("Id").isNotNull()).groupBy("Id").agg(F.count(F.lit(1)).alias("n"))
                           .where("n > 1").select(F.col("Id").alias("_id")), "repeated-ids")
    keys = broadcast_keys(repeated)
    singles = frame.join(keys, frame["Id"] == keys["_id"], "left_anti").withColumn(OUTCOME, F.lit(CLEAN))
    variants = frame.join(keys, frame["Id"] == keys["_id"], "left_semi").groupBy(*frame.columns).agg(
        F.count(F.lit(1)).alias("_copies"))
    first = F.row_number().over(Window.partitionBy("Id").orderBy(*(c for c in frame.columns if c != "Id"))) == 1
    copy = F.explode(F.sequence(F.lit(1).cast("bigint"), "_copies"))
    copies = variants.withColumn("_first", first).withColumn("_copy", copy).withColumn(
        OUTCOME, F.when(F.col("_first") & (F.col("_copy") == 1), CLEAN).otherwise(REPEATED))
    return singles.unionByName(copies.select(*frame.columns, OUTCOME))


def mark_orphans(marked: DataFrame, column: str, targets: DataFrame, needed=None) -> DataFrame:
    """Turn clean rows into orphans where ``column`` is NULL or not among the one-column ``targets``.

    ``needed`` limits this to some rows.  Values are made distinct before they are looked up,
    so one that very many rows share is looked up once.
    """
    checked = (F.col(OUTCOME) == CLEAN) & (F.lit(True) if needed is None else F.coalesce(needed, F.lit(False)))
    (target,) = targets.columns
    values = marked.where(checked & F.col(column).isNotNull()).select(F.col(column).alias("_value")).distinct()
    lost = store_aside(values.join(targets, F.col("_value") == F.col(target), "left_anti"), "orphan-values").withColumn(
        "_lost", F.lit(True))
    found = marked.join(broadcast_keys(lost), F.col(column) == F.col("_value"), "left")
    orphan = checked & (F.col(column).isNull() | F.col("_lost").isNotNull())
    return found.withColumn(OUTCOME, F.when(orphan, ORPHAN).otherwise(F.col(OUTCOME))).drop("_value", "_lost")


def clean_forum_tables(tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Store all rows of the five tables below ``target`` by outcome, and report their numbers.

    The clean rows of a table are in ``<target>/<table>/outcome=clean``, with its columns
    unchanged; :func:`read_clean` opens them.  All five tables appear together or not at all,
    and an existing ``target`` is an error.  Output: Table, Rows, Clean, Repeated, Orphan.
    """
    spark = tables["posts"].sparkSession
    if path_exists(spark, target):
        raise TableExistsError(f"tables already exist: {target}")
    staging = staging_path(target)

    def store(name: str, marked: DataFrame) -> DataFrame:
        path = os.path.join(staging, name)
        marked.write.partitionBy(OUTCOME).parquet(path)
        return spark.read.schema(marked.schema).parquet(path)

    marked = {name: mark_repeated(tables[name]) for name in FORUM_TABLES}
    questions = tables["posts"].where("PostTypeId = 1").select(F.col("Id").alias("_question"))
    posts = store("posts", mark_orphans(marked["posts"], "ParentId", questions, F.col("PostTypeId") == 2))
    clean_posts = posts.where(F.col(OUTCOME) == CLEAN).select(F.col("Id").alias("_post"))
    users = store("users", marked["users"])
    stored = {
        "posts": posts, "users": users,
        "comments": store("comments", mark_orphans(marked["comments"], "PostId", clean_posts)),
        "badges": store("badges", mark_orphans(marked["badges"], "UserId", users.select(F.col("Id").alias("_user")))),
        "votes": store("votes", mark_orphans(marked["votes"], "PostId", clean_posts)),
    }
    report = store_aside(reduce(DataFrame.unionByName, [stored[name].agg(
        F.lit(name).alias("Table"), F.count(F.lit(1)).alias("Rows"),
        *(F.count_if(F.col(OUTCOME) == outcome).alias(outcome.capitalize()) for outcome in (CLEAN, REPEATED, ORPHAN)))
        for name in FORUM_TABLES]), "cleaning-report")
    publish(spark, staging, target)
    return report


def read_clean(spark: SparkSession, target: str, table: str) -> DataFrame:
    """The clean rows of one table stored by :func:`clean_forum_tables`."""
    stored = spark.read.parquet(os.path.join(target, table))
    return stored.where(F.col(OUTCOME) == CLEAN).drop(OUTCOME)


CLEAN_FORUM_TABLES_REFERENCE_SQL = """
WITH p AS (SELECT DISTINCT * FROM posts),
cp AS (SELECT Id FROM p WHERE PostTypeId <> 2 OR ParentId IN (SELECT Id FROM p WHERE PostTypeId = 1)),
c AS (SELECT DISTINCT * FROM comments), b AS (SELECT DISTINCT * FROM badges), v AS (SELECT DISTINCT * FROM votes),
u AS (SELECT DISTINCT * FROM users),
n AS (SELECT 'posts' AS "Table", (SELECT COUNT(*) FROM posts) AS "Rows", (SELECT COUNT(*) FROM p) AS d, (SELECT COUNT(*) FROM cp) AS Clean
UNION ALL SELECT 'users', (SELECT COUNT(*) FROM users), (SELECT COUNT(*) FROM u), (SELECT COUNT(*) FROM u)
UNION ALL SELECT 'comments', (SELECT COUNT(*) FROM comments), (SELECT COUNT(*) FROM c),
                 (SELECT COUNT(*) FROM c WHERE PostId IN (SELECT Id FROM cp))
UNION ALL SELECT 'badges', (SELECT COUNT(*) FROM badges), (SELECT COUNT(*) FROM b),
                 (SELECT COUNT(*) FROM b WHERE UserId IN (SELECT Id FROM u))
UNION ALL SELECT 'votes', (SELECT COUNT(*) FROM votes), (SELECT COUNT(*) FROM v),
                 (SELECT COUNT(*) FROM v WHERE PostId IN (SELECT Id FROM cp)))
SELECT "Table", "Rows", Clean, "Rows" - d AS Repeated, d - Clean AS Orphan FROM n
"""
