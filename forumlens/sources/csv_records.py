"""Cutting large CSV files into records by many tasks.

A line break may stand inside a quoted field, so a task that starts in the middle of a file
cannot know whether its first line begins a record.  Each piece of a file is therefore cut
twice: as if a quoted field were open before it, and as if none were.  The pieces of a file
in order then tell which of the two holds, and records that cross pieces are put together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.operators.joins import broadcast_keys
from forumlens.sources.sinks import store_aside

# A quoted field, an unquoted or an empty one; what follows a closing quote up to the comma belongs to the field.
_FIELD = r'(?:"(?:[^"]|"")*"(?:[^",][^,]*)?|[^",][^,]*|)'
_LEFT_OPEN = rf'^(?:{_FIELD},)*"(?:[^"]|"")*$'


def _open_after(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Whether a quoted field is open after each line, if none was open before the line and if one was."""
    closed, opened = np.zeros(len(lines), bool), np.ones(len(lines), bool)
    quoted = np.flatnonzero(pc.match_substring(lines, '"').to_numpy(zero_copy_only=False))
    if len(quoted):
        found = lines.take(pa.array(quoted))
        closed[quoted] = pc.match_substring_regex(found, _LEFT_OPEN).to_numpy(zero_copy_only=False)
        continued = pc.binary_join_element_wise(pa.scalar(b'"'), found, pa.scalar(b""))
        opened[quoted] = pc.match_substring_regex(continued, _LEFT_OPEN).to_numpy(zero_copy_only=False)
    return closed, opened


def _states(closed: np.ndarray, opened: np.ndarray, before: bool) -> np.ndarray:
    """Whether a quoted field is open after each of the lines in a row, given whether one is before the first."""
    fixed = closed == opened  # lines after which the state is known whatever it was before
    turns = np.cumsum(closed & ~opened)
    last = np.maximum.accumulate(np.where(fixed, np.arange(len(fixed)), -1))
    known = np.where(last >= 0, closed[last], before)
    return known ^ ((turns - np.where(last >= 0, turns[last], 0)) % 2 == 1)


def _cut_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per run of lines: its bytes, and where records end if a quoted field was closed or open before it."""
    for number, batch in enumerate(batches):
        files, blocks = (batch.column(i).to_numpy() for i in (1, 2))
        edges = np.flatnonzero((files[1:] != files[:-1]) | (blocks[1:] != blocks[:-1])) + 1
        for first, last in zip([0, *edges.tolist()], [*edges.tolist(), len(files)]):
            lines = batch.column(0).slice(first, last - first)
            ends = np.cumsum(pc.binary_length(lines).to_numpy().astype(np.int64) + 1)
            states = _open_after(lines)
            cuts = [ends[~_states(*states, before)].tolist() for before in (False, True)]
            yield pa.RecordBatch.from_arrays([
                pa.array([files[first]]), pa.array([blocks[first]]), pa.array([number], pa.int64()),
                pa.array([b"\n".join((*lines.to_pylist(), b""))], pa.binary()),
                *(pa.array([cut], pa.list_(pa.int32())) for cut in cuts)],
                ["file", "block", "number", "bytes", "closed", "opened"])


def _slice(start: Column, end: Column) -> Column:
    return F.substring("bytes", start + 1, end - start)


def csv_records(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The records of CSV files as text, in a column ``record``, without each file's header.

    The lines are first stored in the working folder, in pieces that keep their place in the file.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").cast("binary"), F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"))
    pieces = store_aside(lines.mapInArrow(
        _cut_pieces, "file long, block long, number long, bytes binary, closed array<int>, opened array<int>"), "csv-pieces")

    place = ["file", "block", "number"]
    so_far = Window.partitionBy("file").orderBy("block", "number")
    before = so_far.rowsBetween(Window.unboundedPreceding, -1)
    left_open = lambda cuts: F.coalesce(F.try_element_at(cuts, F.lit(-1)), F.lit(0)) < F.length("bytes")
    states = pieces.select(*place, left_open("closed").alias("a"), left_open("opened").alias("b"), (F.size("opened") > 0).alias("ends"),
                           (F.substring("bytes", F.try_element_at("closed", F.lit(1)) - 1, F.lit(1)) == F.lit(b"\r")).alias("returns"))
    states = states.withColumn("turns", F.sum((F.col("a") & ~F.col("b")).cast("int")).over(so_far))
    known = F.last(F.when(F.col("a") == F.col("b"), F.struct("a", "turns")), ignorenulls=True).over(before)
    states = states.select(*place, "ends", F.first("returns").over(so_far).alias("returns"), known.alias("known"), F.coalesce(F.lag("turns").over(so_far), F.lit(0)).alias("turns"))
    turned = (F.col("turns") - F.coalesce("known.turns", F.lit(0))) % 2 == 1
    states = states.withColumn("open", F.coalesce("known.a", F.lit(False)) != turned)
    # A record that crosses pieces is named by the number of pieces before its end in which a record began.
    begun = F.sum((~F.col("open") | F.col("ends")).cast("int"))
    states = store_aside(states.select(*place, "open", "returns", F.coalesce(begun.over(before), F.lit(0)).alias("head"), begun.over(so_far).alias("tail"),
                                       (F.row_number().over(so_far) == 1).alias("top")), "csv-states")

    cut = pieces.join(broadcast_keys(states), place).withColumn("cuts", F.when(F.col("open"), F.col("opened")).otherwise(F.col("closed")))
    count = F.size("cuts")
    # The first cut of a piece ends the record begun before it, or the header.
    rest = F.col("open") | F.col("top")
    starts = F.when(rest, F.col("cuts")).otherwise(F.concat(F.array(F.lit(0)), F.col("cuts")))
    whole = cut.select("returns", "bytes", F.explode(F.arrays_zip(
        F.slice(starts, F.lit(1), F.greatest(F.size(starts) - 1, F.lit(0))).alias("start"),
        F.when(rest, F.slice("cuts", F.lit(2), F.greatest(count - 1, F.lit(0)))).otherwise(F.col("cuts")).alias("end"))).alias("at")).select(
        "returns", _slice(F.col("at.start"), F.col("at.end")).alias("record"))
    first, last = (F.coalesce(F.try_element_at("cuts", F.lit(i)), F.lit(none)) for i, none in ((1, None), (-1, 0)))
    length = F.length("bytes")
    parts = cut.select(*place, "returns", F.explode(F.array(
        F.struct(F.when(F.col("open") & (count > 0), F.col("head")).alias("name"), _slice(F.lit(0), first).alias("part")),
        F.struct(F.when(last < length, F.col("tail")).alias("name"), _slice(last, length).alias("part")))).alias("of")).where("of.name IS NOT NULL")
    crossing = parts.groupBy("file", "of.name").agg(F.max("returns").alias("returns"), F.array_sort(F.collect_list(F.struct("block", "number", "of.part"))).alias("parts")).select(
        "returns", F.aggregate("parts", F.lit(b""), lambda text, part: F.concat(text, part["part"])).alias("record"))
    # Where the header ends with a carriage return and a line break, the two count as one line break everywhere.
    text = F.col("record").cast("string")
    text = F.when(F.col("returns"), F.replace(text, F.lit("\r\n"), F.lit("\n"))).otherwise(text)
    return whole.unionByName(crossing).select(F.regexp_replace(text, r"\n\z", "").alias("record")).where("record != ''")
