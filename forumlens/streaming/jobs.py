"""Streaming forum jobs.

Each job reads a folder where table files land (any number of files, in any number of
micro-batches), keeps its aggregate in Spark's checkpointed state store and publishes
the rows changed by every batch through :class:`ChangelogSink`.  The aggregations are the
batch ones, applied to a streaming DataFrame, so a stream and a batch run over the same
rows agree.  ``run`` processes what has landed and returns; calling it again later, or
after a crash, resumes from the checkpoint.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.functions.dates import exact_seconds_between
from forumlens.operators.ranking import top_k
from forumlens.plans import analyses
from forumlens.plans.bursts import vote_bursts
from forumlens.schemas import STORED
from forumlens.sources.sinks import path_exists, write_table
from forumlens.streaming.sinks import ChangelogSink, batch_path, read_latest


@dataclass(frozen=True)
class StreamPaths:
    """Where a stream reads from and keeps its state and results."""

    source: str
    checkpoint: str
    result: str

    @classmethod
    def below(cls, source: str, folder: str) -> StreamPaths:
        return cls(source, os.path.join(folder, "checkpoint"), os.path.join(folder, "result"))


def read_stream(spark: SparkSession, table: str, source: str,
                files_per_batch: int | None = None) -> DataFrame:
    """A stream of the rows of ``table`` files landing in ``source``, schema enforced."""
    reader = spark.readStream.schema(STORED[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _start(writer, state_partitions: int | None):
    """Start a query with its state in RocksDB, sized by ``state_partitions``.

    Spark fixes the state store provider and the number of state partitions in the
    checkpoint when a stream first starts (from the session's settings), so both are
    applied only while starting; a restart keeps what the checkpoint recorded.  RocksDB
    keeps large state (one row per post or per vote Id) on local disk instead of in memory.
    """
    spark = SparkSession.active()
    settings = {"spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE}
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _run_update(aggregated: DataFrame, paths: StreamPaths, sink: ChangelogSink,
                state_partitions: int | None = None) -> None:
    """Run an update-mode aggregation over what has landed, publishing through ``sink``."""
    writer = (aggregated.writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", paths.checkpoint).trigger(availableNow=True))
    _start(writer, state_partitions).awaitTermination()


def event_instant(ts: str) -> F.Column:
    """A wall-clock ``timestamp_ntz`` as the same wall clock in UTC, for event-time windows."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros((exact_seconds_between(epoch, ts) * 1_000_000).cast("long"))


def posts_per_year_stream(spark: SparkSession, paths: StreamPaths,
                          files_per_batch: int | None = None,
                          state_partitions: int | None = None) -> DataFrame:
    """Posts per creation year, kept current; returns the current counts."""
    posts = read_stream(spark, "posts", paths.source, files_per_batch)
    sink = ChangelogSink(paths.result, ["Year"])
    _run_update(analyses.posts_per_year_counts(posts), paths, sink, state_partitions)
    return read_latest(spark, paths.result, ["Year"]).orderBy(F.asc_nulls_first("Year"))


def votes_by_period_stream(spark: SparkSession, paths: StreamPaths,
                           files_per_batch: int | None = None, state_partitions: int | None = None) -> DataFrame:
    """Per-post selected votes before, during and after 2019-2021, kept current."""
    votes = read_stream(spark, "votes", paths.source, files_per_batch)
    sink = ChangelogSink(paths.result, ["PostId"])
    _run_update(analyses.votes_by_period_per_post(votes), paths, sink, state_partitions)
    return read_latest(spark, paths.result, ["PostId"])


def comment_score_stream(spark: SparkSession, paths: StreamPaths,
                         files_per_batch: int | None = None, state_partitions: int | None = None) -> DataFrame:
    """Per-post comment rows and total comment score, kept current."""
    comments = read_stream(spark, "comments", paths.source, files_per_batch)
    aggregated = comments.groupBy("PostId").agg(F.count(F.lit(1)).alias("Comments"),
                                                F.sum("Score").alias("TotalScore"))
    sink = ChangelogSink(paths.result, ["PostId"])
    _run_update(aggregated, paths, sink, state_partitions)
    return read_latest(spark, paths.result, ["PostId"])


def top_badge_per_year_stream(spark: SparkSession, paths: StreamPaths,
                              files_per_batch: int | None = None, state_partitions: int | None = None) -> DataFrame:
    """Awards per (year, name) kept current; returns each year's current winner."""
    badges = read_stream(spark, "badges", paths.source, files_per_batch)
    sink = ChangelogSink(paths.result, ["Year", "Name"])
    _run_update(analyses.badge_counts(badges), paths, sink, state_partitions)
    counts = read_latest(spark, paths.result, ["Year", "Name"])
    return analyses.top_badge_from_counts(counts)


def daily_vote_counts_stream(spark: SparkSession, paths: StreamPaths,
                             files_per_batch: int | None = None, state_partitions: int | None = None) -> DataFrame:
    """Votes per day and vote type, however late a row arrives."""
    votes = read_stream(spark, "votes", paths.source, files_per_batch)
    aggregated = (votes.where(F.col("CreationDate").isNotNull())
                  .groupBy(F.to_date("CreationDate").alias("Day"), "VoteTypeId")
                  .agg(F.count(F.lit(1)).alias("Votes")))
    sink = ChangelogSink(paths.result, ["Day", "VoteTypeId"])
    _run_update(aggregated, paths, sink, state_partitions)
    return read_latest(spark, paths.result, ["Day", "VoteTypeId"])


def new_users_per_day_stream(spark: SparkSession, paths: StreamPaths,
                             files_per_batch: int | None = None, state_partitions: int | None = None) -> DataFrame:
    """Sign-ups per calendar day, kept current."""
    users = read_stream(spark, "users", paths.source, files_per_batch)
    aggregated = (users.where(F.col("CreationDate").isNotNull())
                  .groupBy(F.to_date("CreationDate").alias("Day"))
                  .agg(F.count(F.lit(1)).alias("NewUsers")))
    sink = ChangelogSink(paths.result, ["Day"])
    _run_update(aggregated, paths, sink, state_partitions)
    return read_latest(spark, paths.result, ["Day"])


def top_users_by_views_stream(spark: SparkSession, paths: StreamPaths, users: DataFrame,
                              k: int = 10, files_per_batch: int | None = None,
                              state_partitions: int | None = None) -> DataFrame:
    """Per-user question views kept current, with a top-``k`` leaderboard after every batch.

    The per-user totals are the checkpointed state.  After each batch the leaderboard is
    published as ``<result>/leaderboard/batch_id=<n>``: the top ``k`` of the previous board
    and the users whose totals this batch changed.  That is exact unless a previous leader's
    total went down (a negative view count), in which case the board is recomputed from all
    current totals.
    """
    totals_path = os.path.join(paths.result, "totals")
    board_path = os.path.join(paths.result, "leaderboard")
    order = [F.desc_nulls_last("TotalViews"), F.asc("Id")]

    def named(totals: DataFrame) -> DataFrame:
        return users.select("Id", "DisplayName").join(totals, "Id").select("Id", "DisplayName", "TotalViews")

    def leaderboard() -> DataFrame:
        return top_k(named(read_latest(spark, totals_path, ["Id"])), k, order)

    def refresh(session: SparkSession, batch_id: int) -> None:
        target = batch_path(board_path, batch_id)
        previous_path = batch_path(board_path, batch_id - 1)
        if batch_id == 0 or not path_exists(session, previous_path):
            write_table(leaderboard(), target, if_exists="skip")
            return
        previous = session.read.parquet(previous_path)
        changed = session.read.parquet(batch_path(os.path.join(totals_path, "log"), batch_id)).select(
            "Id", F.col("TotalViews").alias("_new"))
        compared = previous.join(changed, "Id")
        fell = compared.where((F.col("_new").isNull() & F.col("TotalViews").isNotNull())
                              | (F.col("_new") < F.col("TotalViews")))
        if not fell.isEmpty():
            write_table(leaderboard(), target, if_exists="skip")
            return
        kept = previous.join(changed, "Id", "left_anti")
        updated = named(changed.select("Id", F.col("_new").alias("TotalViews")))
        write_table(top_k(kept.unionByName(updated), k, order), target, if_exists="skip")

    posts = read_stream(spark, "posts", paths.source, files_per_batch)
    sink = ChangelogSink(totals_path, ["Id"], after=refresh)
    _run_update(analyses.question_views(posts), paths, sink, state_partitions)
    return leaderboard()


def votes_dedup_stream(spark: SparkSession, paths: StreamPaths,
                       files_per_batch: int | None = None,
                       state_partitions: int | None = None) -> DataFrame:
    """Append each vote Id once to a clean table, dropping later copies of seen Ids.

    Seen Ids live in the checkpointed state store (no watermark: a copy may come at any
    time), and the file sink's own log makes the appends exactly once across restarts.
    """
    votes = read_stream(spark, "votes", paths.source, files_per_batch)
    writer = (votes.dropDuplicates(["Id"]).writeStream.format("parquet").outputMode("append")
              .option("path", paths.result).option("checkpointLocation", paths.checkpoint)
              .trigger(availableNow=True))
    _start(writer, state_partitions).awaitTermination()
    return spark.read.schema(STORED["votes"]).parquet(paths.result)


def vote_burst_alerts(spark: SparkSession, paths: StreamPaths, files_per_batch: int | None = None,
                      state_partitions: int | None = None) -> DataFrame:
    """Alerts for posts that suddenly draw many votes, kept current however late a vote arrives.

    Copies of a vote are dropped by the checkpointed Ids.  Each batch is reduced to votes per
    post and day and added to the stored days of its posts; the alerts of these posts are then
    found anew and replace their earlier ones.  Both tables hold one row per post and batch that
    changed it, and a replayed batch writes neither twice.  Returns the current alerts.
    """
    days_path, alerts_path = os.path.join(paths.result, "days"), os.path.join(paths.result, "alerts")
    alerts = ChangelogSink(alerts_path, ["PostId"])

    def judge(session: SparkSession, batch_id: int) -> None:
        changed = session.read.parquet(batch_path(os.path.join(days_path, "log"), batch_id))
        found = vote_bursts(changed.select("PostId", F.explode("Days").alias("Day", "Votes"))).groupBy("PostId").agg(
            F.collect_list(F.struct("FirstDay", "LastDay", "PeakVotes")).alias("Alerts"))
        # A post without alerts gets a row too: it may have had some before.
        alerts(changed.select("PostId").join(found, "PostId", "left"), batch_id)

    days = ChangelogSink(days_path, ["PostId"], after=judge)

    def add(batch: DataFrame, batch_id: int) -> None:
        # The batch is read once only, as reading it moves the state of the seen Ids on.
        fresh = batch.groupBy("PostId", F.to_date("CreationDate").alias("day")).agg(F.count(F.lit(1)).alias("n")).groupBy(
            "PostId").agg(F.map_from_entries(F.collect_list(F.struct("day", "n"))).alias("Days"))
        if path_exists(batch.sparkSession, os.path.join(days_path, "log")):
            known = read_latest(batch.sparkSession, days_path, ["PostId"]).withColumnRenamed("Days", "_known")
            both = F.map_zip_with("_known", "Days", lambda _, a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))
            fresh = fresh.join(known, "PostId", "left").select("PostId", F.coalesce(both, "Days").alias("Days"))
        days(fresh, batch_id)

    votes = read_stream(spark, "votes", paths.source, files_per_batch).where("CreationDate IS NOT NULL")
    writer = (votes.select("Id", "PostId", "CreationDate").dropDuplicates(["Id"]).writeStream.foreachBatch(add)
              .option("checkpointLocation", paths.checkpoint).trigger(availableNow=True))
    _start(writer, state_partitions).awaitTermination()
    return read_latest(spark, alerts_path, ["PostId"]).select("PostId", F.inline("Alerts"))


def comments_incremental_load(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Append every comments file landing in the source folder to a table, exactly once.

    One file per micro-batch; the declared comments schema is enforced on every file.
    The checkpoint remembers which files were taken, so a restart appends nothing twice.
    """
    comments = read_stream(spark, "comments", paths.source, files_per_batch=1)
    query = (comments.writeStream.format("parquet").outputMode("append")
             .option("path", paths.result).option("checkpointLocation", paths.checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(STORED["comments"]).parquet(paths.result)


def daily_vote_counts_watermarked(spark: SparkSession, paths: StreamPaths,
                                  lateness: str = "30 days",
                                  files_per_batch: int | None = None,
                                  state_partitions: int | None = None) -> DataFrame:
    """Votes per day, each day emitted once when the watermark closes it.

    Rows later than ``lateness`` behind the newest vote date seen are dropped; the state
    of closed days is released, so state stays bounded however long the stream runs.
    """
    votes = read_stream(spark, "votes", paths.source, files_per_batch)
    windowed = (votes.where(F.col("CreationDate").isNotNull())
                .withColumn("_event", event_instant("CreationDate"))
                .withWatermark("_event", lateness)
                .groupBy(F.window("_event", "1 day"))
                .agg(F.count(F.lit(1)).alias("Votes"))
                .select(F.date_from_unix_date(
                    (F.unix_micros(F.col("window.start")) / F.lit(86_400_000_000)).cast("int"))
                    .alias("Day"), "Votes"))
    writer = (windowed.writeStream.format("parquet").outputMode("append")
              .option("path", paths.result).option("checkpointLocation", paths.checkpoint)
              .trigger(availableNow=True))
    _start(writer, state_partitions).awaitTermination()
    return spark.read.schema("Day date, Votes bigint").parquet(paths.result)
