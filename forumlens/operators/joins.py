"""Joins whose keys are spread unevenly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


MAX_BROADCAST_KEYS = 1_000_000


def broadcast_keys(keys: DataFrame, most: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Mark a stored table of short keys for broadcast if it has at most ``most`` rows; else its join shuffles."""
    return F.broadcast(keys) if keys.count() <= most else keys


def join_frequent_apart(rows: DataFrame, table: DataFrame, on: list[str], frequency: str,
                        most: int = 1000) -> DataFrame:
    """Inner join of ``rows`` with a ``table`` of one row per key, without a crowded task.

    ``frequency`` is the column of ``table`` that says how many rows hold its key.  A key of
    more than a ``most``-th of them is frequent; there are fewer than ``most`` such keys
    whatever the size of the data, so their part of ``table`` is broadcast and their rows stay
    where they are.  Only the other rows are shuffled.  ``table`` should be a stored one, as it
    is read several times.  NULL keys match nothing.
    """
    total = table.agg(F.sum(frequency)).first()[0] or 0
    frequent = F.col(frequency) * most > total
    common = F.broadcast(table.where(frequent))
    rare = table.where(~frequent)
    return rows.join(common, on).unionByName(rows.join(common.select(*on), on, "left_anti").join(rare, on))
