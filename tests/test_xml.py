"""XML archives: references, quotes, layout, missing and empty attributes, long texts, split files."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from forumlens.plans.loading import load_xml_dump
from forumlens.schemas import FORUM_TABLES, STORED
from forumlens.sources.xml import read_xml, unescape


def write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(text)
    return path


def test_values_come_out_as_they_were(spark, scratch):
    long = "ab&lt;" * 300_000  # longer than XML parsers allow by default
    path = write(scratch, "posts.xml", '\ufeff<?xml version="1.0" encoding="utf-8"?>\r\n<posts>\r\n'
                 '  <row Id="1" Body="  a &lt;b&gt; &amp;lt; &quot;q&quot;&#xA;line&#9;tab&#13;  " Title="" />\n'
                 "<row Id='2' Title=' Body=\"x\" '\n Body = 'x/>y > z &#128512;&#x1F600; é &#65;&#66;'/><row Id=\"3\" Score=\"-7\" CreationDate=\"2020-01-02T03:04:05.678\"/>"
                 f'<row Id="4" Body="{long}" Score="much"/><rows Id="5"/><row/></posts>')
    rows = {r.Id: r for r in read_xml(spark, path, STORED["posts"]).collect()}
    assert set(rows) == {1, 2, 3, 4, None}
    assert rows[1].Body == '  a <b> &lt; "q"\nline\ttab\r  ' and rows[1].Title == "" and rows[1].Tags is None
    assert rows[2].Body == "x/>y > z 😀😀 é AB" and rows[2].Title == ' Body="x" '
    assert rows[3].Score == -7 and rows[3].CreationDate == datetime(2020, 1, 2, 3, 4, 5, 678000) and rows[3].Body is None
    assert rows[4].Body == "ab<" * 300_000 and rows[4].Score is None


def test_each_reference_is_replaced_once(spark):
    texts = {"&#38;lt; &amp;#xA; &#x26;amp;": "&lt; &#xA; &amp;", "&#xA;&#10;&#xa;&#13;&apos;": "\n\n\n\r'", "a & b &c; &": "a & b &c; &",
             "&lt;": "<", "": "", "&amp;&amp;lt;": "&&lt;", None: None}
    frame = spark.createDataFrame([(text,) for text in texts], "text string")
    assert [r[0] for r in frame.select(unescape(F.col("text"))).collect()] == list(texts.values())


def test_large_files_are_split(spark, scratch):
    path = write(scratch, "a.xml", "<a>" + "".join(f'<row Id="{i}" Text="é{i}" />' for i in range(40_000)) + "</a>")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
        frame = read_xml(spark, path, StructType([StructField("Id", StringType()), StructField("Text", StringType())]))
        assert frame.rdd.getNumPartitions() > 5
        assert frame.where("Text = concat('é', Id)").distinct().count() == frame.count() == 40_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_all_tables_are_stored_and_registered(spark, scratch):
    files = {name: write(scratch, f"{name}.xml", f'<{name}>\n  <row Id="1" TagBased="True" />\n</{name}>') for name in FORUM_TABLES}
    report = load_xml_dump(spark, files, f"{scratch}/tables").collect()
    assert {(r.table, r.rows) for r in report} == {(name, 1) for name in FORUM_TABLES}
    assert spark.table("badges").schema == STORED["badges"] and spark.table("badges").first().TagBased is True
