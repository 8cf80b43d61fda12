"""The five headline analyses over tables loaded from CSV exports equal those over Parquet."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from forumlens.operators.compare import equals
from forumlens.plans.equivalence import dataframe_forms
from forumlens.plans.loading import load_forum_dump
from forumlens.schemas import FORUM_TABLES
from forumlens.sources.tables import Forum

from .conftest import ODD


def export(frame, folder):
    (frame.coalesce(1).write.option("header", "true").option("escape", '"').option("nullValue", "")
     .option("emptyValue", '""').option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSS")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(folder))
    return folder


def test_analyses_survive_csv_round_trip(spark, scratch):
    forum = Forum(spark, ODD)
    exports = {name: export(getattr(forum, name), os.path.join(scratch, "csv", name))
               for name in FORUM_TABLES}
    report = {r.table: r.rows for r in load_forum_dump(spark, exports, os.path.join(scratch, "t")).collect()}
    assert report == {name: getattr(forum, name).count() for name in FORUM_TABLES}
    loaded = {name: spark.table(name) for name in FORUM_TABLES}
    # An empty title cannot survive CSV, so the parquet side reads it as NULL too.
    stored = dict(forum.tables())
    stored["posts"] = stored["posts"].withColumn("Title", F.when(F.col("Title") == "", None)
                                                 .otherwise(F.col("Title")))
    stored["users"] = (stored["users"].withColumn("DisplayName", F.when(F.col("DisplayName") == "", None)
                                                  .otherwise(F.col("DisplayName")))
                       .withColumn("Location", F.when(F.col("Location") == "", None)
                                   .otherwise(F.col("Location"))))
    stored["badges"] = stored["badges"].withColumn("Name", F.when(F.col("Name") == "", None)
                                                   .otherwise(F.col("Name")))
    from_csv, from_parquet = dataframe_forms(loaded), dataframe_forms(stored)
    for name in from_csv:
        left = from_csv[name]
        right = from_parquet[name].select(*[F.col(c).cast(t) for c, t in left.dtypes])
        assert equals(left, right, ordered=True), name
