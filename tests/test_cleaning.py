"""Clean tables agree with the reference SQL and stay as they are when cleaned again."""

from __future__ import annotations

import pytest

from forumlens.plans.cleaning import CLEAN_FORUM_TABLES_REFERENCE_SQL, clean_forum_tables, read_clean
from forumlens.schemas import FORUM_TABLES, STORED
from forumlens.sources.sinks import TableExistsError
from forumlens.sources.tables import Forum

from .conftest import ODD, SMALL, as_multiset, duck


@pytest.mark.parametrize("base", [SMALL, ODD], ids=["clean", "odd"])
def test_counts_and_a_second_run(spark, scratch, base):
    tables = Forum(spark, base).tables()
    report = clean_forum_tables(tables, f"{scratch}/one")
    assert as_multiset(report.collect()) == as_multiset(duck(base).execute(CLEAN_FORUM_TABLES_REFERENCE_SQL).fetchall())
    with pytest.raises(TableExistsError):
        clean_forum_tables(tables, f"{scratch}/one")
    kept = {name: read_clean(spark, f"{scratch}/one", name) for name in FORUM_TABLES}
    for name, frame in kept.items():
        assert frame.columns == tables[name].columns
        assert frame.exceptAll(tables[name]).count() == 0
    again = clean_forum_tables(kept, f"{scratch}/two").collect()
    assert all(r.Rows == r.Clean and r.Repeated == r.Orphan == 0 for r in again)
    assert {r.Table: r.Rows for r in again} == {r.Table: r.Clean for r in report.collect()}


def test_one_row_with_very_many_copies(spark, scratch):
    tables = {name: spark.createDataFrame([], STORED[name]) for name in FORUM_TABLES}
    tables["posts"] = spark.createDataFrame([(5, 1)], "Id bigint, PostTypeId int").selectExpr(
        *(f.name if f.name in ("Id", "PostTypeId") else f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
          for f in STORED["posts"].fields))
    votes = "CAST(1 AS BIGINT) AS Id, CAST(5 AS BIGINT) AS PostId, 2 AS VoteTypeId, CAST(NULL AS BIGINT) AS UserId, " \
            "CAST(NULL AS INT) AS BountyAmount, CAST(NULL AS TIMESTAMP_NTZ) AS CreationDate"
    tables["votes"] = spark.range(20_000).selectExpr(*votes.split(", "))
    report = {r.Table: tuple(r)[1:] for r in clean_forum_tables(tables, f"{scratch}/t").collect()}
    assert report["votes"] == (20_000, 1, 19_999, 0) and report["posts"] == (1, 1, 0, 0) and report["users"] == (0, 0, 0, 0)
