"""Group shares, zero-filled pivots and stacking by column name."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def share_of_group(counts: DataFrame, group: Sequence[str], count: str,
                   total: str = "CountTotal", share: str = "Share") -> DataFrame:
    """Add the group's total of ``count`` and each row's share of it.

    Run it on aggregated rows (one per subgroup), never on raw rows: the window sends
    a whole group to one task.
    """
    window = Window.partitionBy(*group)
    return (counts.withColumn(total, F.sum(count).over(window))
            .withColumn(share, F.col(count) / F.col(total)))


def pivot_counts(df: DataFrame, keys: Sequence[str], categories: Mapping[str, Column],
                 other: str | None = None, total: str | None = None) -> DataFrame:
    """Count rows per key into one zero-filled column per category.

    ``categories`` maps an output column to the predicate that selects its rows.  ``other``
    names a column for rows matching no predicate, ``total`` one for all rows.  All counts
    come from one aggregation, hence one shuffle with map-side partial counts, unlike
    ``pivot`` which plans two.
    """
    aggs = [F.count_if(predicate).alias(name) for name, predicate in categories.items()]
    if other:
        none_matched = ~reduce(lambda a, b: a | b,
                               [F.coalesce(p, F.lit(False)) for p in categories.values()])
        aggs.append(F.count_if(none_matched).alias(other))
    if total:
        aggs.append(F.count(F.lit(1)).alias(total))
    return df.groupBy(*keys).agg(*aggs)


def union_by_name(*frames: DataFrame) -> DataFrame:
    """Stack frames by column name, keeping duplicates and padding missing columns with NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
