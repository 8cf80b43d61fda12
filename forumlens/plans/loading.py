"""Loading CSV exports and XML archives of the forum into stored, typed, SQL-registered tables."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forumlens.schemas import FORUM_TABLES, LOADED, STORED
from forumlens.sources.csv import has_line_breaks, load_table_csv, read_csv
from forumlens.sources.sinks import TableExistsError, path_exists, write_table
from forumlens.sources.xml import read_xml


def load_csv(spark: SparkSession, table: str, csv_path: str, target: str,
             strict: bool = False, multi_line: bool | None = None) -> DataFrame:
    """Load one table's CSV export into a typed table at ``target``, registered as ``table``.

    Fails if ``target`` already holds a table.  Large files are split over tasks.  Turn ``multi_line``
    off for exports without line breaks inside fields, which are split at less cost, as votes are.
    """
    return load_table_csv(spark, table, csv_path, target, strict=strict, multi_line=multi_line)


def load_forum_dump(spark: SparkSession, exports: dict[str, str], target_dir: str,
                    strict: bool = False, resume: bool = False,
                    multi_line: bool | None = None) -> DataFrame:
    """Load all five CSV exports into typed tables below ``target_dir`` in one run.

    Each table is published whole or not at all.  An existing table is an error, checked
    for all five before anything is written; with ``resume`` the tables already complete
    from a stopped run are kept and only the missing ones are loaded.  Every table is
    registered for SQL under its own name.  Returns one row per table: table, rows.
    """
    def read(name: str) -> DataFrame:
        breaks = has_line_breaks(name) if multi_line is None else multi_line
        return read_csv(spark, exports[name], LOADED[name], strict=strict, multi_line=breaks)

    return _load_all(spark, exports, read, LOADED, target_dir, resume)


def load_xml_dump(spark: SparkSession, files: dict[str, str], target_dir: str, strict: bool = False,
                  resume: bool = False) -> DataFrame:
    """Load the forum's five XML archive files, with all their columns, as :func:`load_forum_dump` does for CSV."""
    return _load_all(spark, files, lambda name: read_xml(spark, files[name], STORED[name], strict=strict),
                     STORED, target_dir, resume)


def _load_all(spark: SparkSession, files: dict[str, str], read: Callable[[str], DataFrame],
              schemas: dict[str, StructType], target_dir: str, resume: bool) -> DataFrame:
    missing = [name for name in FORUM_TABLES if name not in files]
    if missing:
        raise ValueError(f"no export given for: {', '.join(missing)}")
    targets = {name: os.path.join(target_dir, name) for name in FORUM_TABLES}
    existing = [name for name, path in targets.items() if path_exists(spark, path)]
    if existing and not resume:
        raise TableExistsError(f"tables already exist: {', '.join(existing)}")
    loaded = []
    for name in FORUM_TABLES:
        if name not in existing:
            write_table(read(name), targets[name], if_exists="skip" if resume else "error")
        stored = spark.read.schema(schemas[name]).parquet(targets[name])
        stored.createOrReplaceTempView(name)
        loaded.append((name, stored.count()))
    return spark.createDataFrame(loaded, "table string, rows bigint")
