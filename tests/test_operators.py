"""Ranking, group shares, pivots and the table diff on small hand-made frames."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from forumlens.operators.aggregates import pivot_counts, share_of_group, union_by_name
from forumlens.operators.compare import SchemaMismatchError, equals, table_diff
from forumlens.operators.ranking import argmax_per_group, top_k, top_k_per_group


def test_top_k_breaks_ties_by_key(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(30)], "id bigint, score int")
    got = [r.id for r in top_k(df.repartition(5), 4, [F.desc("score"), F.asc("id")]).collect()]
    assert got == [2, 5, 8, 11]


def test_top_k_per_group_ranks_within_groups(spark):
    df = spark.createDataFrame([("a", 1, 5), ("a", 2, 9), ("a", 3, 9), ("b", 4, 1)],
                               "g string, id bigint, v int")
    got = sorted(tuple(r) for r in top_k_per_group(df, ["g"], [F.desc("v"), F.asc("id")], 2)
                 .select("g", "Rank", "id").collect())
    assert got == [("a", 1, 2), ("a", 2, 3), ("b", 1, 4)]


def test_argmax_ties_first_and_all(spark):
    df = spark.createDataFrame([("y", "b", 2), ("y", "a", 2), ("y", None, 2), ("z", None, 3),
                                ("z", "c", 1)], "g string, name string, n bigint")
    first = sorted(tuple(r) for r in argmax_per_group(df, ["g"], "n", "name").collect())
    assert first == [("y", "a", 2), ("z", None, 3)]
    every = sorted((tuple(r) for r in argmax_per_group(df, ["g"], "n", "name", ties="all").collect()),
                   key=repr)
    assert every == sorted([("y", "b", 2), ("y", "a", 2), ("y", None, 2), ("z", None, 3)], key=repr)
    with pytest.raises(ValueError):
        argmax_per_group(df, ["g"], "n", "name", ties="some")


def test_shares_sum_to_one(spark):
    df = spark.createDataFrame([("y", "a", 3), ("y", "b", 1), ("z", "a", 5)],
                               "g string, k string, n bigint")
    rows = share_of_group(df, ["g"], "n").collect()
    totals = {}
    for r in rows:
        totals[r.g] = totals.get(r.g, 0) + r.Share
    assert totals == {"y": pytest.approx(1.0), "z": pytest.approx(1.0)}


def test_pivot_counts_zero_fill_other_and_total(spark):
    df = spark.createDataFrame([(1, 2), (1, 3), (1, 9), (2, 2), (3, None)], "k bigint, t int")
    got = sorted(tuple(r) for r in pivot_counts(
        df, ["k"], {"up": F.col("t") == 2, "down": F.col("t") == 3}, other="rest", total="all").collect())
    assert got == [(1, 1, 1, 1, 3), (2, 1, 0, 0, 1), (3, 0, 0, 1, 1)]


def test_union_by_name_pads_missing_columns(spark):
    a = spark.createDataFrame([(1, "x")], "id bigint, a string")
    b = spark.createDataFrame([(2, 5)], "id bigint, b int")
    rows = sorted(tuple(r) for r in union_by_name(a, b, a).collect())
    assert rows == [(1, "x", None), (1, "x", None), (2, None, 5)]


def test_table_diff_counts_occurrences(spark):
    left = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], "id bigint, v string")
    right = spark.createDataFrame([(1, "a"), (2, None), (3, "C"), (4, "d"), (4, "d")],
                                  "id bigint, v string")
    got = sorted(tuple(r) for r in table_diff(left, right).collect())
    assert got == [(1, "a", "left"), (3, "C", "right"), (3, "c", "left"), (4, "d", "right"),
                   (4, "d", "right")]
    assert table_diff(left, left).isEmpty()


def test_table_diff_reports_schema_mismatch(spark):
    left = spark.createDataFrame([(1, "a")], "id bigint, v string")
    right = spark.createDataFrame([(1, 2)], "id bigint, v int")
    with pytest.raises(SchemaMismatchError) as error:
        table_diff(left, right)
    assert "column 2" in str(error.value)


def test_equals_sees_value_type_duplicate_and_order(spark):
    base = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string")
    assert equals(base, spark.createDataFrame([(2, "b"), (1, "a")], "id bigint, v string"))
    assert not equals(base, spark.createDataFrame([(1, "a"), (2, "B")], "id bigint, v string"))
    assert not equals(base, spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string"))
    assert not equals(base, spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "id bigint, v string"))
    assert not equals(base.orderBy("id"), base.orderBy(F.desc("id")), ordered=True)
    assert equals(base.orderBy("id"), base.orderBy("id"), ordered=True)
