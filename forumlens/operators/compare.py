"""Distributed comparison of two tables.

``table_diff`` treats both inputs as multisets of rows: occurrences are matched one to one
on all columns with NULL equal to NULL, and every unmatched occurrence is returned tagged
with its side.  It is one aggregation over the union of both inputs, so each distinct row
crosses the network once per task and no join is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class SchemaMismatchError(ValueError):
    """The two tables do not have the same column names and types."""

    def __init__(self, differences: list[str]):
        super().__init__("schemas differ: " + "; ".join(differences))
        self.differences = differences


def schema_differences(left: DataFrame, right: DataFrame) -> list[str]:
    """Column-by-column differences in name, position and type; empty when equal."""
    lcols = [(f.name, f.dataType.simpleString()) for f in left.schema.fields]
    rcols = [(f.name, f.dataType.simpleString()) for f in right.schema.fields]
    differences = []
    for position in range(max(len(lcols), len(rcols))):
        lc = lcols[position] if position < len(lcols) else None
        rc = rcols[position] if position < len(rcols) else None
        if lc != rc:
            differences.append(f"column {position + 1}: left {lc} right {rc}")
    return differences


def table_diff(left: DataFrame, right: DataFrame, side: str = "side") -> DataFrame:
    """Every row occurrence found on one side only, with ``side`` = 'left' or 'right'.

    A row stored n times on the left and m times on the right gives |n - m| rows from the
    larger side.  Raises :class:`SchemaMismatchError` before any data is read when the
    column names or types differ.
    """
    differences = schema_differences(left, right)
    if differences:
        raise SchemaMismatchError(differences)
    columns = left.columns
    signed = (left.withColumn("_n", F.lit(1))
              .unionByName(right.withColumn("_n", F.lit(-1))))
    net = (signed.groupBy(*[F.col(f"`{c}`") for c in columns]).agg(F.sum("_n").alias("_net"))
           .where(F.col("_net") != 0))
    return (net.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.abs(F.col("_net")))))
            .select(*[F.col(f"`{c}`") for c in columns],
                    F.when(F.col("_net") > 0, F.lit("left")).otherwise(F.lit("right")).alias(side)))


def equals(left: DataFrame, right: DataFrame, ordered: bool = False) -> bool:
    """True when both tables have the same columns, types and rows, NULL equal to NULL.

    With ``ordered`` the row order must match too; both inputs must then be sorted
    results, whose order Spark keeps in ``monotonically_increasing_id``.  Positions are
    numbered in one task, so ordered comparison is meant for small results such as top-k
    or per-year reports; compare large tables as multisets with :func:`table_diff`.
    """
    if schema_differences(left, right):
        return False
    if ordered:
        window = Window.orderBy("_id")
        left = (left.withColumn("_id", F.monotonically_increasing_id())
                .withColumn("_position", F.row_number().over(window)).drop("_id"))
        right = (right.withColumn("_id", F.monotonically_increasing_id())
                 .withColumn("_position", F.row_number().over(window)).drop("_id"))
    return table_diff(left, right).isEmpty()
