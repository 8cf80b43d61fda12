"""Writing stored tables whole or not at all.

A table is first written to a staging folder beside its final path and then published by
one atomic rename that fails if the final path exists.  Readers therefore never see a
half-written table, a stopped run leaves at most an unpublished staging folder, and a
second run can never double a table or overwrite a complete one.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from forumlens.session import fresh_dir


class TableExistsError(FileExistsError):
    """The target table is already complete."""


def _hadoop(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark._jsc.hadoopConfiguration()
    return jvm, hpath, hpath.getFileSystem(conf), conf


def path_exists(spark: SparkSession, path: str) -> bool:
    _, hpath, fs, _ = _hadoop(spark, path)
    return bool(fs.exists(hpath))


def file_size(spark: SparkSession, path: str) -> int:
    _, hpath, fs, _ = _hadoop(spark, path)
    return fs.getFileStatus(hpath).getLen()


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path``, in order; none if it does not exist."""
    _, hpath, fs, _ = _hadoop(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath) if status.isDirectory())


def files_fingerprint(spark: SparkSession, path: str) -> str:
    """A digest of all files below ``path``: qualified names, sizes and modification times."""
    _, hpath, fs, _ = _hadoop(spark, path)
    found, files = [], fs.listFiles(hpath, True)
    while files.hasNext():
        status = files.next()
        found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()[:24]


def _publish(spark: SparkSession, staging: str, final: str) -> bool:
    """Rename ``staging`` to ``final`` atomically; False if ``final`` already exists."""
    jvm, src, _, conf = _hadoop(spark, staging)
    dst = jvm.org.apache.hadoop.fs.Path(final)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(dst.toUri(), conf)
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.NONE
    try:
        context.rename(src, dst, options)
    except Exception as error:  # py4j wraps the Java FileAlreadyExistsException
        if "FileAlreadyExistsException" in str(error) or path_exists(spark, final):
            return False
        raise
    return True


def staging_path(path: str) -> str:
    """A new folder beside ``path``, for what :func:`publish` then moves there."""
    parent, name = os.path.split(path.rstrip("/"))
    return os.path.join(parent, f"_staging-{name}-{uuid.uuid4().hex}")


def publish(spark: SparkSession, staging: str, path: str) -> None:
    """Move a staging folder, which may hold several tables, to ``path`` in one step."""
    if not _publish(spark, staging, path):
        raise TableExistsError(f"table already exists: {path}")


def store_aside(frame: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to the working folder and read it back, so it is computed once."""
    path = fresh_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", if_exists: str = "error",
                partition_by: list[str] | None = None) -> bool:
    """Write ``df`` as a table at ``path`` in one step.

    ``if_exists="error"`` raises :class:`TableExistsError` when the table is already
    there; ``"skip"`` leaves the existing table and returns False, which makes a rerun
    of a deterministic job write nothing a second time.  Returns True when this call
    published the table.
    """
    if if_exists not in ("error", "skip"):
        raise ValueError("if_exists must be 'error' or 'skip'")
    spark = df.sparkSession
    if path_exists(spark, path):
        if if_exists == "skip":
            return False
        raise TableExistsError(f"table already exists: {path}")
    staging = staging_path(path)
    writer = df.write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(staging)
    if _publish(spark, staging, path):
        return True
    if if_exists == "skip":
        return False
    raise TableExistsError(f"table already exists: {path}")
