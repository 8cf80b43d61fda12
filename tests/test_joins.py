"""Joins with frequent keys agree with plain joins and shuffle only the other rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from forumlens.operators.joins import join_frequent_apart


def test_same_rows_as_a_plain_join(spark):
    rows = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 100 == 1, None).otherwise(F.col("id") % 500).alias("key"), "id")
    table = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first")).where("key <> 8")
    found = join_frequent_apart(rows, table, ["key"], "n", most=100)
    want = rows.join(table, "key")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, want.collect()))
    assert found.columns == want.columns


def test_empty_table(spark):
    rows = spark.range(5).withColumnRenamed("id", "key")
    table = rows.where("key < 0").withColumn("n", F.lit(1))
    assert join_frequent_apart(rows, table, ["key"], "n").count() == 0
