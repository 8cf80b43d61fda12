"""CSV ingestion: quoting, line breaks, NULLs, header binding, casts, dates, stored tables."""

from __future__ import annotations

import os
import random
from datetime import datetime

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from forumlens.sources.csv import load_table_csv
from forumlens.plans.loading import load_csv, load_forum_dump
from forumlens.schemas import LOADED
from forumlens.sources.csv import MissingColumnsError, infer_csv, read_csv
from forumlens.sources.sinks import TableExistsError


def write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as handle:
        handle.write(text)
    return path


def test_quotes_line_breaks_backslashes_and_nulls(spark, scratch):
    path = write(scratch, "users.csv",
                 'Extra,Location,Id,DisplayName,Reputation\n'
                 'x,"a ""q"", b",1,"  ann ",100\n'
                 'y,"line one\nline two",2,NA,12.0\n'
                 'z,"c:\\",3,"",\n'
                 'w,,4,dee,7\n')
    rows = {r.Id: r for r in read_csv(spark, path, LOADED["users"]).collect()}
    assert rows[1].Location == 'a "q", b' and rows[1].DisplayName == "  ann "
    assert rows[2].Location == "line one\nline two" and rows[2].DisplayName == "NA"
    assert rows[2].Reputation == 12
    assert rows[3].Location == "c:\\" and rows[3].DisplayName is None and rows[3].Reputation is None
    assert rows[4].Location is None
    assert len(rows) == 4
    listed = read_csv(spark, path, LOADED["users"], null_values=("NA",)).where("Id = 2").first()
    assert listed.DisplayName is None


def test_missing_required_column_is_named(spark, scratch):
    path = write(scratch, "votes.csv", "PostId,CreationDate\n1,2020-01-01\n")
    with pytest.raises(MissingColumnsError) as error:
        read_csv(spark, path, LOADED["votes"])
    assert "VoteTypeId" in str(error.value)


def test_dates_parse_without_zone_and_strict_mode(spark, scratch):
    path = write(scratch, "badges.csv",
                 "Name,Date\na,2019-12-31T23:59:59.999\nb,2020-01-02\nc,2020-01-02 03:04:05\nd,junk\n")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            rows = {r.Name: r.Date for r in read_csv(spark, path, LOADED["badges"]).collect()}
            assert rows == {"a": datetime(2019, 12, 31, 23, 59, 59, 999000),
                            "b": datetime(2020, 1, 2), "c": datetime(2020, 1, 2, 3, 4, 5), "d": None}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    with pytest.raises(Exception, match="unparseable"):
        read_csv(spark, path, LOADED["badges"], strict=True).collect()


def test_header_only_gives_empty_typed_table(spark, scratch):
    path = write(scratch, "comments.csv", "PostId,Score,Text\n")
    frame = read_csv(spark, path, LOADED["comments"])
    assert frame.count() == 0
    assert [f.dataType.simpleString() for f in frame.schema.fields] == ["bigint", "bigint"]


def test_load_stores_registers_and_refuses_to_overwrite(spark, scratch):
    path = write(scratch, "votes.csv", "Id,PostId,VoteTypeId,CreationDate\n1,5,2,2020-01-01\n2,5,3,\n2,5,3,\n")
    target = os.path.join(scratch, "votes")
    stored = load_csv(spark, "votes", path, target)
    assert stored.count() == 3
    assert spark.sql("SELECT COUNT(*) AS n FROM votes").first().n == 3
    with pytest.raises(TableExistsError):
        load_csv(spark, "votes", path, target)


def test_forum_dump_checks_all_tables_before_writing(spark, scratch):
    exports = {
        "posts": write(scratch, "p.csv", "Id,PostTypeId,CreationDate,OwnerUserId,ViewCount,Title,CommentCount\n1,1,2020-01-01,1,5,t,0\n"),
        "users": write(scratch, "u.csv", "Id,DisplayName,Reputation,Location\n1,ann,5,\n"),
        "comments": write(scratch, "c.csv", "PostId,Score\n1,2\n1,2\n"),
        "badges": write(scratch, "b.csv", "Name,Date\nx,2020-01-01\n"),
        "votes": write(scratch, "v.csv", "PostId,VoteTypeId,CreationDate\n1,2,2020-01-01\n"),
    }
    target = os.path.join(scratch, "tables")
    report = {r.table: r.rows for r in load_forum_dump(spark, exports, target).collect()}
    assert report == {"posts": 1, "users": 1, "comments": 2, "badges": 1, "votes": 1}
    with pytest.raises(TableExistsError):
        load_forum_dump(spark, exports, target)
    resumed = {r.table: r.rows for r in load_forum_dump(spark, exports, target, resume=True).collect()}
    assert resumed == report


def test_inferred_types_are_zone_free(spark, scratch):
    path = write(scratch, "posts.csv", 'Id,CreationDate,Score,Title\n1,2019-12-31T23:59:59.999,5,"a ""b"""\n'
                 '2,2020-01-02T03:04:05.000,,""\n')
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        frame = infer_csv(spark, path)
        rows = {r.Id: r for r in frame.collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert dict(frame.dtypes) == {"Id": "int", "CreationDate": "timestamp_ntz", "Score": "int",
                                  "Title": "string"}
    assert rows[1].CreationDate == datetime(2019, 12, 31, 23, 59, 59, 999000)
    assert rows[1].Title == 'a "b"' and rows[2].Title is None and rows[2].Score is None
    assert spark.conf.get("spark.sql.timestampType", None) in (None, "TIMESTAMP_LTZ")


def test_votes_file_is_split_over_tasks(spark, scratch):
    rows = spark.range(60000).selectExpr(
        "id AS PostId", "2 AS VoteTypeId", "CAST(NULL AS INT) AS UserId",
        "CAST(NULL AS INT) AS BountyAmount", "'2020-01-01T00:00:00.000' AS CreationDate")
    rows.coalesce(1).write.option("header", True).csv(f"{scratch}/votes")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "500k")
        frame = load_table_csv(spark, "votes", f"{scratch}/votes", f"{scratch}/table")
        written = [f for f in os.listdir(f"{scratch}/table") if f.startswith("part-")]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(written) > 1 and frame.select("PostId").distinct().count() == 60000


def test_badge_names_keep_their_line_breaks(spark, scratch):
    path = write(scratch, "badges.csv", 'Id,Name,Date\n1,"Good\nQuestion",2020-01-01\n2,plain,2020-01-02\n')
    want = {("Good\nQuestion", datetime(2020, 1, 1)), ("plain", datetime(2020, 1, 2))}
    assert {tuple(r) for r in load_csv(spark, "badges", path, f"{scratch}/badges").collect()} == want
    exports = {
        "posts": write(scratch, "p.csv", "Id,PostTypeId,CreationDate,OwnerUserId,ViewCount,Title,CommentCount\n"),
        "users": write(scratch, "u.csv", "Id,DisplayName,Reputation,Location\n"),
        "comments": write(scratch, "c.csv", "PostId,Score\n"),
        "badges": path,
        "votes": write(scratch, "v.csv", "PostId,VoteTypeId,CreationDate\n"),
    }
    assert {r.table: r.rows for r in load_forum_dump(spark, exports, f"{scratch}/dump").collect()}["badges"] == 2
    assert {tuple(r) for r in spark.read.parquet(f"{scratch}/dump/badges").collect()} == want


@pytest.mark.parametrize("line_break", ["\n", "\r\n"])
def test_large_files_with_line_breaks_in_fields_are_split(spark, scratch, line_break):
    """Quotes stand everywhere they may, some fields are longer than a task's share, and half the file has no quotes."""
    rng = random.Random(3)
    text = lambda: "".join(rng.choices(["a", "é", " ", ",", '""', "\n", "\n\n", "\r", "\\", '"",""', "\n1,2,"], k=rng.choice([0, 3, 30])))
    rows = [f'{i},"{text()}",{rng.choice(["plain", chr(34) + text() + chr(34), "5 "+ chr(34) + " disk", ""])},{i % 7}' for i in range(3000)]
    rows[700] = '700,"' + "long, \n" * 30_000 + '",x,0'
    rows += [f"{i},some,words,{i % 7}" for i in range(3000, 9000)] + ['9000,"last\nline",x,5']
    schema = StructType([StructField(n, t) for n, t in (("Id", LongType()), ("Text", StringType()), ("More", StringType()), ("Score", LongType()))])
    path = write(scratch, "a.csv", line_break.join(["Id,Text,More,Score", *rows, ""]))
    whole = [tuple(r) for r in read_csv(spark, path, schema).orderBy("Id").collect()]
    assert len(whole) == 9001
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "50k")
        frame = read_csv(spark, path, schema)
        assert frame.rdd.getNumPartitions() > 5
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert [tuple(r) for r in frame.orderBy("Id").collect()] == whole


def load_split(spark, scratch, table, columns):
    """Load one file whose ``Text`` has line breaks with small read tasks; the stored files and the table."""
    spark.range(20_000).selectExpr(*columns, "concat('a line\n', id, ',\nanother') AS Text").coalesce(1).write.option(
        "header", True).csv(f"{scratch}/{table}")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
        stored = load_csv(spark, table, f"{scratch}/{table}", f"{scratch}/stored")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    return [f for f in os.listdir(f"{scratch}/stored") if f.startswith("part-")], stored


def test_posts_file_is_split_over_tasks(spark, scratch):
    files, posts = load_split(spark, scratch, "posts", [
        "id AS Id", "1 AS PostTypeId", "'2020-01-01' AS CreationDate", "2 AS OwnerUserId", "3 AS ViewCount",
        "concat('title\n', id) AS Title", "4 AS CommentCount"])
    assert len(files) > 1
    assert posts.where("Title = concat('title\n', Id) AND CommentCount = 4").distinct().count() == posts.count() == 20_000


def test_comments_file_is_split_over_tasks(spark, scratch):
    files, comments = load_split(spark, scratch, "comments", ["id AS PostId", "id % 7 AS Score"])
    assert len(files) > 1
    assert comments.where("Score = PostId % 7").distinct().count() == comments.count() == 20_000


def test_files_of_a_dump_are_split_over_tasks(spark, scratch):
    rows = "".join(f'{i},{i % 7},"a line\n{i}"\n' for i in range(20_000))
    exports = {
        "posts": write(scratch, "p.csv", "Id,PostTypeId,CreationDate,OwnerUserId,ViewCount,Title,CommentCount\n"),
        "users": write(scratch, "u.csv", "Id,DisplayName,Reputation,Location\n"),
        "comments": write(scratch, "c.csv", "PostId,Score,Text\n" + rows),
        "badges": write(scratch, "b.csv", "Name,Date\n"),
        "votes": write(scratch, "v.csv", "PostId,VoteTypeId,CreationDate\n"),
    }
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
        report = {r.table: r.rows for r in load_forum_dump(spark, exports, f"{scratch}/dump").collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert report == {"posts": 0, "users": 0, "comments": 20_000, "badges": 0, "votes": 0}
    assert len([f for f in os.listdir(f"{scratch}/dump/comments") if f.startswith("part-")]) > 1
