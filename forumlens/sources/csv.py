"""Reading CSV exports of the forum into typed tables.

Columns are bound by header name, never by position: the file is read with every column as
text and the declared columns are then selected and cast by name, so extra or reordered
columns in the export do no harm and a missing one is reported by name.  Quoted fields may
hold commas, doubled quotes, backslashes and line breaks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DataType, IntegerType, LongType, StringType,
                               StructType, TimestampNTZType)

from forumlens.functions.dates import parse_timestamp
from forumlens.schemas import LOADED
from forumlens.sources.csv_records import csv_records
from forumlens.sources.sinks import file_size, write_table


class MissingColumnsError(ValueError):
    """The export lacks columns that the declared schema requires."""

    def __init__(self, path: str, missing: list[str]):
        super().__init__(f"{path}: missing required column(s): {', '.join(missing)}")
        self.missing = missing


def _typed(raw: Column, kind: DataType, name: str, strict: bool,
           null_values: tuple[str, ...]) -> Column:
    text = F.when(raw == "", None).otherwise(raw)
    if null_values:
        text = F.when(text.isin(*null_values), None).otherwise(text)
    if isinstance(kind, StringType):
        return text
    if isinstance(kind, TimestampNTZType):
        return parse_timestamp(text, strict=strict, what=name)
    if isinstance(kind, (LongType, IntegerType)):
        # Through decimal(38,0) so that an exported float such as '12.0' reads as 12.
        return text.try_cast("decimal(38,0)").try_cast(kind)
    if isinstance(kind, BooleanType):
        return F.lower(F.trim(text)).try_cast("boolean")
    return text.try_cast(kind)


def _has_large_file(spark: SparkSession, frame: DataFrame) -> bool:
    """Whether a file that ``frame`` reads is larger than what one task should read."""
    most = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get("spark.sql.files.maxPartitionBytes"))
    return any(file_size(spark, path) > most for path in frame.inputFiles())


def read_csv(spark: SparkSession, path: str | list[str], schema: StructType,
             strict: bool = False, null_values: tuple[str, ...] = (),
             multi_line: bool = True) -> DataFrame:
    """Read CSV files with a header into a DataFrame with ``schema``.

    Empty fields, quoted or not, become NULL; so does any text in ``null_values``.  Text
    such as ``NA`` stays text unless listed.  An unparseable date becomes NULL, or with
    ``strict=True`` fails the job.  ``multi_line`` allows line breaks inside quoted
    fields.  Files larger than a read task are then cut into records by several tasks, which
    reads them and stores their text in the working folder before this function returns.
    """
    raw = (spark.read.option("header", "true").option("multiLine", str(multi_line).lower())
           .option("quote", '"').option("escape", '"').option("inferSchema", "false")
           .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
           .option("mode", "FAILFAST").csv(path))
    present = set(raw.columns)
    missing = [field.name for field in schema.fields if field.name not in present]
    if missing:
        raise MissingColumnsError(str(path), missing)
    if multi_line and _has_large_file(spark, raw):
        row = F.from_csv("record", ", ".join("`" + name.replace("`", "``") + "` string" for name in raw.columns), {
            "multiLine": "true", "lineSep": "\n", "quote": '"', "escape": '"', "mode": "FAILFAST",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"})
        raw = csv_records(spark, path).select(row.alias("row")).select("row.*")
    return raw.select(*[
        _typed(F.col(f"`{field.name}`"), field.dataType, field.name, strict, null_values)
        .alias(field.name) for field in schema.fields])


def infer_csv(spark: SparkSession, path: str | list[str], multi_line: bool = True) -> DataFrame:
    """Read CSV files with a header, letting Spark infer the column types (one extra pass).

    For exports without a declared schema.  Timestamps are inferred without a zone, so
    their values do not depend on the session time zone; empty text becomes NULL.
    """
    previous = spark.conf.get("spark.sql.timestampType", None)
    spark.conf.set("spark.sql.timestampType", "TIMESTAMP_NTZ")
    try:
        frame = (spark.read.option("header", "true").option("multiLine", str(multi_line).lower())
                 .option("quote", '"').option("escape", '"').option("inferSchema", "true")
                 .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
                 .csv(path))
    finally:
        if previous is None:
            spark.conf.unset("spark.sql.timestampType")
        else:
            spark.conf.set("spark.sql.timestampType", previous)
    return frame.select(*[
        (F.when(F.col(f"`{f.name}`") == "", None).otherwise(F.col(f"`{f.name}`"))
         if isinstance(f.dataType, StringType) else F.col(f"`{f.name}`")).alias(f.name)
        for f in frame.schema.fields])


def has_line_breaks(table: str) -> bool:
    """Whether a forum table holds text, which may have line breaks; files of the others can be split by line."""
    return table != "votes"


def load_table_csv(spark: SparkSession, table: str, csv_path: str, target: str,
                   strict: bool = False, view: str | None = None,
                   multi_line: bool | None = None) -> DataFrame:
    """Load one forum table from its CSV export, store it as Parquet and register it.

    The stored table is written whole or not at all and an existing table at ``target``
    is an error.  Returns the stored table, registered as a temporary view named ``view``
    (by default the table name).  ``multi_line`` is on for tables with free text unless given.
    """
    multi_line = has_line_breaks(table) if multi_line is None else multi_line
    frame = read_csv(spark, csv_path, LOADED[table], strict=strict, multi_line=multi_line)
    write_table(frame, target, if_exists="error")
    stored = spark.read.schema(LOADED[table]).parquet(target)
    stored.createOrReplaceTempView(view or table)
    return stored
