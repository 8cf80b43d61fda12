"""Bounded samples of labelled rows for fitting models, and the rows held out from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_RESOLUTION = 1 << 30


def held_out(doc_id: Column) -> Column:
    """Every fourth document by a checksum of its id is never learned from; NULL ids are not held out."""
    text = doc_id.cast("string").cast("binary")
    return F.coalesce(F.crc32(text) % 4 == 2, F.lit(False))


def bounded_sample(rows: DataFrame, key: str, per_class: str, limit: int) -> DataFrame:
    """Keep about ``limit`` rows at most, evenly over the values of ``per_class``.

    Rows are chosen by a hash of ``key``, so a rerun picks the same ones.  Only the counts
    per class come to the driver.
    """
    counts = {row[0]: row[1] for row in rows.groupBy(per_class).count().collect()}
    if not counts:
        return rows
    share = F.lit(0)
    for value, count in counts.items():
        kept = int(min(1.0, limit / len(counts) / count) * _RESOLUTION)
        share = F.when(F.col(per_class) == F.lit(value), F.lit(kept)).otherwise(share)
    return rows.where(F.pmod(F.xxhash64(key, F.lit(17)), F.lit(_RESOLUTION)) < share)
