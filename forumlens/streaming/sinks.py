"""Exactly-once result tables for streaming aggregations.

A streaming aggregation in update mode hands every micro-batch the rows whose aggregate
changed.  :class:`ChangelogSink` publishes them as one folder per batch,
``<path>/log/batch_id=<n>``, written whole or not at all.  After a stop, Spark replays the
unfinished batch with the same id and the same input (its offsets were logged first, and
the state store rolls back to the previous version), so a batch folder that is already
complete is the same data and is not written again: nothing is lost or counted twice.  The
batch is still executed, because the stateful aggregation only advances its state store when
the batch's DataFrame runs.

Every ``compact_every`` batches the latest row per key is also published as a snapshot,
``<path>/snapshots/upto=<n>``.  The current result (:func:`read_latest`) is the newest
snapshot plus the batches after it, latest row per key.  Only the folders of those later
batches are opened; older ones stay as a record and cost a reader one folder listing.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.sources.sinks import path_exists, write_table

BATCH = "batch_id"


def batch_path(path: str, batch_id: int) -> str:
    return os.path.join(path, f"{BATCH}={batch_id}")


def _log(path: str) -> str:
    return os.path.join(path, "log")


def _snapshots(path: str) -> str:
    return os.path.join(path, "snapshots")


def _numbers(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """The n of all sub-folders named ``<prefix>=<n>``, ascending."""
    if not path_exists(spark, folder):
        return []
    hpath = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(hpath)]
    return sorted(int(m.group(1)) for name in names if (m := re.fullmatch(rf"{prefix}=(\d+)", name)))


class ChangelogSink:
    """``foreachBatch`` target that publishes each batch's changed rows once.

    ``keys`` identify a result row.  ``after`` runs after a batch is published, with
    (spark, batch_id); it can refresh a table derived from the current state, such as a
    leaderboard.
    """

    def __init__(self, path: str, keys: Sequence[str], compact_every: int = 50,
                 after: Callable[[SparkSession, int], None] | None = None):
        self.path = path
        self.keys = list(keys)
        self.compact_every = compact_every
        self.after = after

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        target = batch_path(_log(self.path), batch_id)
        if path_exists(spark, target):
            batch.write.format("noop").mode("overwrite").save()
        else:
            write_table(batch, target, if_exists="skip")
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            snapshot = read_latest(spark, self.path, self.keys).withColumn(BATCH, F.lit(batch_id))
            write_table(snapshot, os.path.join(_snapshots(self.path), f"upto={batch_id}"),
                        if_exists="skip")
        if self.after is not None:
            self.after(spark, batch_id)


def read_latest(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The current value of every key: its row from the latest batch that changed it."""
    keys = list(keys)
    snapshots = _numbers(spark, _snapshots(path), "upto")
    if not snapshots:
        log = spark.read.parquet(_log(path))
    else:
        upto = snapshots[-1]
        log = spark.read.parquet(os.path.join(_snapshots(path), f"upto={upto}"))
        later = [batch_path(_log(path), n) for n in _numbers(spark, _log(path), BATCH) if n > upto]
        if later:
            changes = spark.read.option("basePath", _log(path)).parquet(*later)
            log = log.unionByName(changes.select(*log.columns))
    values = [c for c in log.columns if c not in keys and c != BATCH]
    latest = F.max_by(F.struct(*[F.col(c) for c in values]), F.col(BATCH)).alias("_latest")
    return log.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_latest.{c}").alias(c)
                                                          for c in values])
