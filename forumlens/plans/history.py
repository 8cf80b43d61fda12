"""A stored table that keeps every past version of each record and when it was valid.

Full exports are merged one at a time.  A merge publishes one folder, ``merge=<date>``, with
the versions that ended on that date and those that are current from then on; the folders
before it are never rewritten, so a merge costs the export and the current versions, however
long the history is.  The current versions of an earlier merge stay as a record of that date.
"""

from __future__ import annotations

import datetime
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.sources.sinks import subfolders, write_table

_MERGE = "merge="


def merged_dates(spark: SparkSession, folder: str) -> list[datetime.date]:
    """The dates of all exports merged so far, ascending."""
    names = [name for name in subfolders(spark, folder) if name.startswith(_MERGE)]
    return [datetime.date.fromisoformat(name.removeprefix(_MERGE)) for name in names]


def _merge_folder(folder: str, date: datetime.date) -> str:
    return os.path.join(folder, f"{_MERGE}{date}")


def merge_export(export: DataFrame, date: datetime.date, folder: str, key: str = "Id") -> bool:
    """Merge the full export of one date into the history at ``folder``.

    A version lasts as long as consecutive exports hold its key with the same values, NULL
    equal to NULL.  Exports come in order of their dates; one that is merged already changes
    nothing and gives False.  Equal rows of an export count once; of rows that share a key
    and differ, the smallest is taken.
    """
    spark = export.sparkSession
    merged = merged_dates(spark, folder)
    if date in merged:
        return False
    if merged and date < merged[-1]:
        raise ValueError(f"the export of {merged[-1]} is merged already; {date} comes too late")
    values = [name for name in export.columns if name != key]
    new = export.groupBy(key).agg(F.min(F.struct(*values)).alias("new"))
    today = F.lit(date).cast("date")
    if merged:
        old = spark.read.parquet(os.path.join(_merge_folder(folder, merged[-1]), "current=true")).select(
            key, F.struct(*values).alias("old"), "ValidFrom")
        both = old.join(new, key, "full_outer")
    else:
        both = new.select("*", F.lit(None).cast(new.schema["new"].dataType).alias("old"), F.lit(None).cast("date").alias("ValidFrom"))
    lasts = F.col("old").isNotNull() & F.col("new").isNotNull() & F.col("old").eqNullSafe(F.col("new"))
    version = lambda of, start, end: F.struct(
        F.col(of).alias("row"), start.alias("ValidFrom"), end.cast("date").alias("ValidTo"), end.isNull().alias("current"))
    ended = F.when(F.col("old").isNotNull() & ~lasts, version("old", F.col("ValidFrom"), today))
    current = F.when(F.col("new").isNotNull(), version("new", F.when(lasts, F.col("ValidFrom")).otherwise(today), F.lit(None)))
    versions = both.select(key, F.explode(F.array_compact(F.array(ended, current))).alias("version")).select(
        key, "version.row.*", "version.ValidFrom", "version.ValidTo", "version.current")
    return write_table(versions, _merge_folder(folder, date), if_exists="skip", partition_by=["current"])


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """All versions: the exported columns, ValidFrom and ValidTo, which is NULL while a version is current."""
    merged = merged_dates(spark, folder)
    if not merged:
        raise FileNotFoundError(f"no export has been merged into {folder}")
    versions = spark.read.option("basePath", folder).parquet(*(_merge_folder(folder, date) for date in merged))
    latest = F.col("merge").cast("date") == F.lit(merged[-1])
    return versions.where(~F.col("current") | latest).drop("merge", "current")


def read_as_of(spark: SparkSession, folder: str, date: datetime.date) -> DataFrame:
    """The records as they were on a date."""
    day = F.lit(date).cast("date")
    valid = (F.col("ValidFrom") <= day) & (F.col("ValidTo").isNull() | (day < F.col("ValidTo")))
    return read_history(spark, folder).where(valid).drop("ValidFrom", "ValidTo")
