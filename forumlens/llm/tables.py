"""Intermediate tables and size-checked broadcasts of the larger operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.session import fresh_dir

MAX_BROADCAST_ROWS = 1_000_000


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame to the shared working folder and read it back, which cuts its lineage."""
    path = fresh_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def broadcast_if_small(table: DataFrame, most: int = MAX_BROADCAST_ROWS, lists: str | None = None) -> DataFrame:
    """Mark a stored table of short rows for broadcast if it is small; else its join shuffles.

    ``lists`` names a column of lists, whose entries then count instead of the rows.
    """
    size = table.agg(F.sum(F.size(lists) + 1)).first()[0] or 0 if lists else table.count()
    return F.broadcast(table) if size <= most else table
