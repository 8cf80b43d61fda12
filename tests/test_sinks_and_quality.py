"""Whole-or-nothing table writes, the clean votes table and the orphan side table."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from forumlens import jobs
from forumlens.operators.compare import equals
from forumlens.plans import quality
from forumlens.sources.sinks import TableExistsError, write_table
from forumlens.sources.tables import Forum

from .conftest import ODD


def test_write_table_publishes_once(spark, scratch):
    target = os.path.join(scratch, "t")
    frame = spark.range(5)
    assert write_table(frame, target)
    with pytest.raises(TableExistsError):
        write_table(frame, target)
    assert not write_table(spark.range(9), target, if_exists="skip")
    assert spark.read.parquet(target).count() == 5


def test_clean_votes_rerun_writes_nothing_twice(spark, scratch):
    votes = Forum(spark, ODD).votes
    target = os.path.join(scratch, "clean")
    first = quality.write_clean_votes(spark, votes, target)
    assert first.count() == votes.select("Id").distinct().count()
    assert first.groupBy("Id").count().where("count > 1").isEmpty()
    again = quality.write_clean_votes(spark, votes, target)
    assert again.count() == first.count()
    assert equals(quality.dedup_votes(votes), votes.distinct())


def test_clean_votes_follow_new_files(spark, scratch):
    votes = Forum(spark, ODD).votes
    votes.limit(100).write.parquet(f"{scratch}/votes.parquet")
    first = jobs.dedup_votes(spark, scratch)
    assert first.count() == votes.limit(100).select("Id").distinct().count()
    path = jobs.clean_votes_path(spark, scratch)
    jobs.dedup_votes(spark, scratch)
    assert jobs.clean_votes_path(spark, scratch) == path
    votes.write.mode("append").parquet(f"{scratch}/votes.parquet")
    assert jobs.dedup_votes(spark, scratch).count() == votes.select("Id").distinct().count()


@pytest.mark.parametrize("bound", [quality.MAX_BROADCAST_VALUES, 0])
def test_orphan_rows_agree_with_report(spark, bound):
    tables = Forum(spark, ODD).tables()
    rows = quality.orphan_rows(tables, max_broadcast_values=bound)
    report = {r.Reference: r for r in quality.orphan_reference_report(tables).collect()}
    counted = {r.Reference: (r.n, r.d) for r in rows.groupBy("Reference")
               .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("Value").alias("d")).collect()}
    for name, r in report.items():
        assert counted.get(name, (0, 0)) == (r.Orphans, r.DistinctOrphans)
        assert r.Orphans <= r.Filled


def test_orphan_rows_can_be_read_after_the_report(spark):
    report = {r.Reference: r.Orphans for r in jobs.orphan_reference_report(spark, ODD).collect() if r.Orphans}
    stored = spark.table("orphan_rows").groupBy("Reference").count().collect()
    assert report and {r.Reference: r["count"] for r in stored} == report


def test_repeated_rows_both_ways(spark):
    rows = [(1, "a"), (1, "a"), (2, "b"), (2, "c"), (3, "d"), (None, "x"), (None, "x"), (None, "y")]
    frame = spark.createDataFrame(rows, "Id bigint, v string")
    expected = ("t", 8, 6, 3, 2, 1)
    assert tuple(quality.repeated_rows("t", frame).first()) == expected
    assert tuple(quality.repeated_rows("t", frame, max_broadcast_ids=0).first()) == expected
