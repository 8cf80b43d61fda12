"""Data-quality jobs: stale counters, orphan references, repeated deliveries, deduplication.

Exports arrive with dirt: some comments, badges and votes are delivered twice, references
point to deleted posts or users, and stored counters disagree with the detail tables.
These jobs measure that dirt and write a clean votes table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.schemas import FORUM_TABLES
from forumlens.session import fresh_dir
from forumlens.sources.sinks import write_table


def comment_count_check(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Posts whose stored CommentCount differs from their distinct comments (or is NULL).

    Posts and comments are stacked by post id and reduced in one aggregation: the post's
    stored counter and the number of distinct comment Ids (a repeated delivery counts once).
    """
    stacked = (posts.select(F.col("Id").alias("_pid"), F.lit(True).alias("_post"), "CommentCount",
                            F.lit(None).cast("bigint").alias("_comment"))
               .unionByName(comments.select(F.col("PostId").alias("_pid"), F.lit(False).alias("_post"),
                                            F.lit(None).cast("int").alias("CommentCount"),
                                            F.col("Id").alias("_comment"))))
    checked = (stacked.groupBy("_pid")
               .agg(F.max("_post").alias("_post"), F.max("CommentCount").alias("CommentCount"),
                    F.countDistinct("_comment").alias("Actual"))
               .where("_post"))
    return (checked.where(F.col("CommentCount").isNull() | (F.col("CommentCount") != F.col("Actual")))
            .select(F.col("_pid").alias("Id"), "CommentCount", "Actual",
                    (F.col("CommentCount").cast("bigint") - F.col("Actual")).alias("Difference")))


def answer_count_check(posts: DataFrame) -> DataFrame:
    """Questions whose stored AnswerCount differs from their answers (or is NULL).

    One scan: a question row is keyed by its Id and an answer row by its ParentId, and one
    aggregation per key yields the stored counter and the answers present, with no join.
    """
    is_question = F.col("PostTypeId") == 1
    is_answer = (F.col("PostTypeId") == 2) & F.col("ParentId").isNotNull()
    keyed = (posts.where(is_question | is_answer)
             .select(F.when(is_question, F.col("Id")).otherwise(F.col("ParentId")).alias("Id"),
                     is_question.alias("_question"), "AnswerCount"))
    checked = (keyed.groupBy("Id")
               .agg(F.max("_question").alias("_question"),
                    F.max(F.when(F.col("_question"), F.col("AnswerCount"))).alias("AnswerCount"),
                    F.count_if(~F.col("_question")).alias("Actual"))
               .where("_question"))
    return (checked.where(F.col("AnswerCount").isNull() | (F.col("AnswerCount") != F.col("Actual")))
            .select("Id", "AnswerCount", "Actual",
                    (F.col("AnswerCount").cast("bigint") - F.col("Actual")).alias("Difference")))


# The references checked by the orphan report: (name, table, column, target table).
REFERENCES = (
    ("posts.ParentId", "posts", "ParentId", "posts"),
    ("posts.AcceptedAnswerId", "posts", "AcceptedAnswerId", "posts"),
    ("comments.PostId", "comments", "PostId", "posts"),
    ("votes.PostId", "votes", "PostId", "posts"),
    ("posts.OwnerUserId", "posts", "OwnerUserId", "users"),
    ("comments.UserId", "comments", "UserId", "users"),
    ("badges.UserId", "badges", "UserId", "users"),
    ("votes.UserId", "votes", "UserId", "users"),
)


def _references(tables: dict[str, DataFrame], target: str | None = None) -> DataFrame:
    """(Reference, RowId, Value) for every filled reference, of one target table or all."""
    parts = [tables[table].where(F.col(column).isNotNull())
             .select(F.lit(name).alias("Reference"), F.col("Id").alias("RowId"),
                     F.col(column).alias("Value"))
             for name, table, column, goal in REFERENCES if target is None or goal == target]
    return reduce(DataFrame.unionByName, parts)


def orphan_values(tables: dict[str, DataFrame]) -> DataFrame:
    """(Reference, Value, Rows) for every referenced value that matches no target Id.

    References are first counted per (reference, value), so a value carried by a tenth of
    all votes is one row before the anti join against the target ids.
    """
    found = []
    for target in ("posts", "users"):
        per_value = (_references(tables, target).groupBy("Reference", "Value")
                     .agg(F.count(F.lit(1)).alias("Rows")))
        ids = tables[target].select(F.col("Id").alias("_target"))
        found.append(per_value.join(ids, per_value.Value == ids._target, "left_anti"))
    return found[0].unionByName(found[1])


# Most orphan values whose set is broadcast to pick out the orphan rows.
MAX_BROADCAST_VALUES = 1_000_000


def orphan_rows(tables: dict[str, DataFrame], orphans: DataFrame | None = None,
                max_broadcast_values: int = MAX_BROADCAST_VALUES) -> DataFrame:
    """Every row whose reference matches no target Id: Reference, RowId, Value.

    ``orphans`` is the result of :func:`orphan_values`, ideally stored.  When it holds at
    most ``max_broadcast_values`` values (counted first) it is broadcast, so the rows of the
    referencing tables are filtered where they are read, without a shuffle.
    """
    orphans = orphan_values(tables) if orphans is None else orphans
    keys = orphans.select(F.col("Reference").alias("_ref"), F.col("Value").alias("_value"))
    if keys.count() <= max_broadcast_values:
        keys = F.broadcast(keys)
    refs = _references(tables)
    return refs.join(keys, (refs.Reference == keys._ref) & (refs.Value == keys._value), "left_semi")


def _filled_counts(tables: dict[str, DataFrame], table: str) -> DataFrame:
    """(Reference, Filled) for each referencing column of one table."""
    columns = [(name, column) for name, source, column, _ in REFERENCES if source == table]
    counts = tables[table].agg(*[F.count(column).alias(column) for _, column in columns])
    pairs = [F.struct(F.lit(name).alias("Reference"), F.col(column).alias("Filled")) for name, column in columns]
    return counts.select(F.inline(F.array(*pairs)))


def orphan_reference_report(tables: dict[str, DataFrame], orphans: DataFrame | None = None) -> DataFrame:
    """Per reference: filled rows, orphan rows and distinct orphan values.

    ``orphans`` may be a stored result of :func:`orphan_values`; the filled counts come from
    one count of non-NULL values per referencing table, without grouping.
    """
    orphans = orphan_values(tables) if orphans is None else orphans
    filled = reduce(DataFrame.unionByName, [_filled_counts(tables, table) for table in
                                            sorted({table for _, table, *_ in REFERENCES})])
    missing = orphans.groupBy("Reference").agg(F.sum("Rows").alias("Orphans"),
                                               F.count(F.lit(1)).alias("DistinctOrphans"))
    spark = tables["posts"].sparkSession
    names = spark.createDataFrame([(name,) for name, *_ in REFERENCES], "Reference string")
    return (names.join(filled, "Reference", "left").join(missing, "Reference", "left")
            .select("Reference", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                   for c in ("Filled", "Orphans", "DistinctOrphans")]))


# Most repeated Ids whose set is broadcast to pick out the rows to compare in full.
MAX_BROADCAST_IDS = 1_000_000


def repeated_rows(table: str, frame: DataFrame, max_broadcast_ids: int = MAX_BROADCAST_IDS) -> DataFrame:
    """One row for ``table``: rows, distinct rows, distinct ids, extra copies, conflicting ids.

    Equal rows have equal Ids.  One pass over the Id column stores the Ids carried by more
    than one row (and the NULL Id) with their row counts, a small table of its own; with
    the total row count it gives Rows and DistinctIds.  Only the rows of those Ids are then
    compared on every column (NULL equal to NULL): their set is broadcast when it holds at
    most ``max_broadcast_ids`` Ids, a bound checked on the stored table, and joined by a
    shuffle beyond it.
    """
    spark = frame.sparkSession
    target = fresh_dir(spark, f"repeated-ids-{table}")
    write_table(frame.groupBy("Id").agg(F.count(F.lit(1)).alias("_rows"))
                .where((F.col("_rows") > 1) | F.col("Id").isNull()), target)
    repeated = spark.read.parquet(target)
    totals = repeated.agg(F.count(F.lit(1)).alias("ids"), F.count("Id").alias("known"),
                          F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows")).first()
    rows = frame.count()
    singles = rows - totals.rows
    ids = repeated.select(F.col("Id").alias("_rid"))
    if totals.ids <= max_broadcast_ids:
        ids = F.broadcast(ids)
    suspects = frame.join(ids, frame.Id.eqNullSafe(ids._rid), "left_semi")
    variants = (suspects.groupBy(*[F.col(f"`{c}`") for c in frame.columns]).agg(F.lit(1).alias("_one"))
                .groupBy("Id").agg(F.count(F.lit(1)).alias("_variants")))
    return variants.agg(
        F.lit(table).alias("Table"),
        F.lit(rows).cast("bigint").alias("Rows"),
        (F.lit(singles) + F.coalesce(F.sum("_variants"), F.lit(0))).cast("bigint").alias("DistinctRows"),
        F.lit(singles + totals.known).cast("bigint").alias("DistinctIds"),
        F.count_if(F.col("Id").isNotNull() & (F.col("_variants") > 1)).alias("ConflictingIds"),
    ).select("Table", "Rows", "DistinctRows", "DistinctIds",
             (F.col("Rows") - F.col("DistinctRows")).alias("ExtraCopies"), "ConflictingIds")


def repeated_rows_report(tables: dict[str, DataFrame],
                         max_broadcast_ids: int = MAX_BROADCAST_IDS) -> DataFrame:
    """Repeated deliveries measured in each of the five forum tables."""
    return reduce(DataFrame.unionByName, [repeated_rows(name, tables[name], max_broadcast_ids)
                                          for name in FORUM_TABLES])


def dedup_votes(votes: DataFrame) -> DataFrame:
    """Votes with one row per Id; repeated deliveries of an Id are exact copies."""
    return votes.dropDuplicates(["Id"])


def write_clean_votes(spark: SparkSession, votes: DataFrame, target: str) -> DataFrame:
    """Store deduplicated votes at ``target`` and return the stored table.

    A rerun finds the complete table and writes nothing a second time.
    """
    write_table(dedup_votes(votes), target, if_exists="skip")
    return spark.read.parquet(target)


COMMENT_COUNT_CHECK_REFERENCE_SQL = """
WITH a AS (SELECT PostId, COUNT(DISTINCT Id) AS n FROM comments GROUP BY PostId),
j AS (SELECT p.Id, p.CommentCount, COALESCE(a.n, 0) AS Actual FROM posts p LEFT JOIN a ON a.PostId = p.Id)
SELECT Id, CommentCount, Actual, CAST(CommentCount AS BIGINT) - Actual AS Difference
FROM j WHERE CommentCount IS NULL OR CommentCount <> Actual
"""

ANSWER_COUNT_CHECK_REFERENCE_SQL = """
WITH a AS (SELECT ParentId, COUNT(*) AS n FROM posts WHERE PostTypeId = 2 GROUP BY ParentId),
j AS (SELECT q.Id, q.AnswerCount, COALESCE(a.n, 0) AS Actual FROM posts q LEFT JOIN a ON a.ParentId = q.Id
      WHERE q.PostTypeId = 1)
SELECT Id, AnswerCount, Actual, CAST(AnswerCount AS BIGINT) - Actual AS Difference
FROM j WHERE AnswerCount IS NULL OR AnswerCount <> Actual
"""

ORPHAN_REFERENCE_REPORT_REFERENCE_SQL = """
WITH r AS (
  SELECT 'posts.ParentId' AS Reference, ParentId AS Value, 'posts' AS Target FROM posts WHERE ParentId IS NOT NULL
  UNION ALL SELECT 'posts.AcceptedAnswerId', AcceptedAnswerId, 'posts' FROM posts WHERE AcceptedAnswerId IS NOT NULL
  UNION ALL SELECT 'comments.PostId', PostId, 'posts' FROM comments WHERE PostId IS NOT NULL
  UNION ALL SELECT 'votes.PostId', PostId, 'posts' FROM votes WHERE PostId IS NOT NULL
  UNION ALL SELECT 'posts.OwnerUserId', OwnerUserId, 'users' FROM posts WHERE OwnerUserId IS NOT NULL
  UNION ALL SELECT 'comments.UserId', UserId, 'users' FROM comments WHERE UserId IS NOT NULL
  UNION ALL SELECT 'badges.UserId', UserId, 'users' FROM badges WHERE UserId IS NOT NULL
  UNION ALL SELECT 'votes.UserId', UserId, 'users' FROM votes WHERE UserId IS NOT NULL),
names AS (SELECT * FROM (VALUES ('posts.ParentId'), ('posts.AcceptedAnswerId'), ('comments.PostId'),
          ('votes.PostId'), ('posts.OwnerUserId'), ('comments.UserId'), ('badges.UserId'),
          ('votes.UserId')) t(Reference)),
o AS (SELECT r.*, CASE WHEN Target = 'posts' THEN NOT EXISTS (SELECT 1 FROM posts p WHERE p.Id = r.Value)
                       ELSE NOT EXISTS (SELECT 1 FROM users u WHERE u.Id = r.Value) END AS Orphan FROM r),
s AS (SELECT Reference, COUNT(*) AS Filled, COUNT(*) FILTER (WHERE Orphan) AS Orphans,
             COUNT(DISTINCT CASE WHEN Orphan THEN Value END) AS DistinctOrphans FROM o GROUP BY Reference)
SELECT n.Reference, COALESCE(s.Filled, 0) AS Filled, COALESCE(s.Orphans, 0) AS Orphans,
       COALESCE(s.DistinctOrphans, 0) AS DistinctOrphans
FROM names n LEFT JOIN s ON s.Reference = n.Reference
"""

REPEATED_ROWS_REPORT_REFERENCE_SQL = """
SELECT 'posts' AS "Table", (SELECT COUNT(*) FROM posts) AS Rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM posts)) AS DistinctRows,
       (SELECT COUNT(DISTINCT Id) FROM posts) AS DistinctIds,
       (SELECT COUNT(*) FROM posts) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM posts)) AS ExtraCopies,
       (SELECT COUNT(*) FROM (SELECT Id FROM (SELECT DISTINCT * FROM posts) WHERE Id IS NOT NULL GROUP BY Id HAVING COUNT(*) > 1)) AS ConflictingIds
UNION ALL
SELECT 'users', (SELECT COUNT(*) FROM users), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM users)),
       (SELECT COUNT(DISTINCT Id) FROM users),
       (SELECT COUNT(*) FROM users) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM users)),
       (SELECT COUNT(*) FROM (SELECT Id FROM (SELECT DISTINCT * FROM users) WHERE Id IS NOT NULL GROUP BY Id HAVING COUNT(*) > 1))
UNION ALL
SELECT 'comments', (SELECT COUNT(*) FROM comments), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM comments)),
       (SELECT COUNT(DISTINCT Id) FROM comments),
       (SELECT COUNT(*) FROM comments) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM comments)),
       (SELECT COUNT(*) FROM (SELECT Id FROM (SELECT DISTINCT * FROM comments) WHERE Id IS NOT NULL GROUP BY Id HAVING COUNT(*) > 1))
UNION ALL
SELECT 'badges', (SELECT COUNT(*) FROM badges), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM badges)),
       (SELECT COUNT(DISTINCT Id) FROM badges),
       (SELECT COUNT(*) FROM badges) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM badges)),
       (SELECT COUNT(*) FROM (SELECT Id FROM (SELECT DISTINCT * FROM badges) WHERE Id IS NOT NULL GROUP BY Id HAVING COUNT(*) > 1))
UNION ALL
SELECT 'votes', (SELECT COUNT(*) FROM votes), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM votes)),
       (SELECT COUNT(DISTINCT Id) FROM votes),
       (SELECT COUNT(*) FROM votes) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM votes)),
       (SELECT COUNT(*) FROM (SELECT Id FROM (SELECT DISTINCT * FROM votes) WHERE Id IS NOT NULL GROUP BY Id HAVING COUNT(*) > 1))
"""

DEDUP_VOTES_REFERENCE_SQL = """
SELECT DISTINCT Id, PostId, VoteTypeId, UserId, BountyAmount, CreationDate FROM votes
"""
