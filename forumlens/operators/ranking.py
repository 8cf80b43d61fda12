"""Deterministic top-k, top-k per group and best row per group.

Every ordering here must be total: callers pass tie-breaking keys so that the rows kept
at a cut-off do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``.

    ``orderBy`` followed by ``limit`` plans as TakeOrderedAndProject: each task keeps its
    own best ``k`` rows and only those reach the final merge, so no full sort happens.
    """
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "Rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order``, with their rank in ``rank_col``.

    A ``row_number() <= k`` filter plans as WindowGroupLimit, which already trims every
    input partition to ``k`` rows per group before the shuffle, so a hot group never
    sends more than ``k`` rows per task.
    """
    window = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(window))
            .where(F.col(rank_col) <= k))


def argmax_per_group(df: DataFrame, group: Sequence[str], value: str, label: str,
                     ties: str = "first", extra: Sequence[Column] = ()) -> DataFrame:
    """For each group, the ``label`` holding the highest ``value``.

    With ``ties="first"`` one row per group: the smallest label wins a tie, NULL last.  It
    is a plain aggregation of the minimum of (-value, label is NULL, label), so it needs
    no sort and no window; ``extra`` aggregates (such as the group's total) are computed
    in the same aggregation.  With ``ties="all"`` every label tied for the maximum is kept
    (run it on aggregated rows: the window sends a whole group to one task).
    Output columns: the group columns, ``label``, ``value`` and the ``extra`` columns.
    """
    if ties == "first":
        best = F.min(F.struct((-F.col(value)).alias("v"), F.col(label).isNull().alias("n"),
                              F.col(label).alias("l")))
        aggregated = df.groupBy(*group).agg(best.alias("_best"), *extra)
        kept = [c for c in aggregated.columns if c not in (*group, "_best")]
        return aggregated.select(*group, F.col("_best.l").alias(label),
                                 (-F.col("_best.v")).alias(value), *kept)
    if ties == "all":
        if extra:
            raise ValueError("extra aggregates need ties='first'")
        window = Window.partitionBy(*group)
        return (df.withColumn("_max", F.max(value).over(window))
                .where(F.col(value) == F.col("_max"))
                .select(*group, label, value))
    raise ValueError("ties must be 'first' or 'all'")
