"""Access to the stored forum tables.

Tables are read lazily from Parquet; Catalyst prunes columns and pushes filters into the
scan, so a job that needs two columns of ``posts`` reads only those two.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from forumlens.schemas import FORUM_TABLES


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One stored table, ``<base>/<name>.parquet``."""
    return spark.read.parquet(table_path(base, name))


class Forum:
    """The five tables of one forum export, opened on first use."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    @cached_property
    def posts(self) -> DataFrame:
        return read_table(self.spark, self.base, "posts")

    @cached_property
    def users(self) -> DataFrame:
        return read_table(self.spark, self.base, "users")

    @cached_property
    def comments(self) -> DataFrame:
        return read_table(self.spark, self.base, "comments")

    @cached_property
    def badges(self) -> DataFrame:
        return read_table(self.spark, self.base, "badges")

    @cached_property
    def votes(self) -> DataFrame:
        return read_table(self.spark, self.base, "votes")

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in FORUM_TABLES}

    def register_views(self) -> None:
        """Register every table as a temporary view under its own name, for Spark SQL."""
        register_views(self.tables())


def register_views(tables: dict[str, DataFrame]) -> None:
    for name, frame in tables.items():
        frame.createOrReplaceTempView(name)
