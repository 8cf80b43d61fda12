"""Hard negatives: rows of other labels that are almost as close to an anchor as its own kind.

Candidates are ordered along a Hilbert curve through their leading principal axes, so that
rows near each other in the file are near in space, and written as Parquet row groups.  Each
of these blocks has a zone: the smallest and largest value of every dimension.  Interval
arithmetic turns a zone into bounds for the score of any row in its block, and an anchor
reads only blocks that may hold a score inside its windows and better than what it has.

Vectors are scaled to whole numbers, so scores are exact.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.llm.records import open_folder
from forumlens.llm.tables import stored
from forumlens.session import fresh_dir

AXES, BITS = 6, 5  # of the grid that the curve runs through
SAMPLE = 5000  # rows that the axes are learned from
BLOCK_ROWS = 2048
FILE_ROWS = 1 << 14
ANCHORS = 256  # searched together
EXACT = float(1 << 53)

_BLOCK = pa.schema([("id", pa.int64()), ("label", pa.int64()), ("vector", pa.list_(pa.int64()))])
_ZONE = "file string, block int, low array<long>, high array<long>"
_FOUND = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place along a Hilbert curve of each row of grid coordinates, which have so many bits each.

    From the coarsest bit on, a coordinate with its bit set mirrors the first axis in all
    finer bits, and one without swaps those bits with the first axis.  The Gray code of the
    bits that are left, read across the axes, is the place on the curve.
    """
    axes = [column.astype(np.int64) for column in cells.T]
    for level in range(bits - 1, 0, -1):
        finer = (1 << level) - 1
        for i, axis in enumerate(axes):
            upper = (axis >> level) & 1 == 1
            swapped = np.where(upper, 0, (axes[0] ^ axis) & finer)
            axes[0] = np.where(upper, axes[0] ^ finer, axes[0] ^ swapped)
            if i:
                axes[i] = axis ^ swapped
    place, parity = np.zeros(len(cells), np.int64), np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            parity ^= (axis >> level) & 1
            place = place << 1 | parity
    return place


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def curve_place(sample: np.ndarray, vector: Column) -> Column:
    """Place of a vector on the curve through the principal axes of a sample."""
    centre = sample.mean(0)
    axes = np.linalg.eigh((sample - centre).T @ (sample - centre))[1][:, ::-1][:, :AXES]
    spread = (sample - centre) @ axes
    low, high = spread.min(0), spread.max(0)
    step = np.maximum(high - low, 1e-9) / (1 << BITS)

    @F.arrow_udf("long")
    def run(vectors: pa.Array) -> pa.Array:
        if not len(vectors):
            return pa.array([], pa.int64())
        cells = ((_matrix(vectors) - centre) @ axes - low) / step
        return pa.array(hilbert_index(np.clip(cells, 0, (1 << BITS) - 1).astype(np.int64), BITS))

    return run(vector)


def write_blocks(candidates: DataFrame, folder: str) -> None:
    """Write ordered rows (id, label, vector) as Parquet row groups to ``blocks`` and their zones to ``zones``.

    Each attempt of a task writes a file of its own; only those that succeeded have zones.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, where = open_folder(f"{folder}/blocks")
        store.create_dir(where, recursive=True)
        name, sink, held, count = f"{uuid.uuid4().hex}.parquet", None, [], 0

        def block(rows: pa.Table) -> pa.RecordBatch:
            sink.write_table(rows, row_group_size=len(rows))
            vectors = _matrix(rows["vector"].combine_chunks())
            return pa.RecordBatch.from_pylist([{"file": name, "block": count, "low": vectors.min(0).tolist(),
                                                "high": vectors.max(0).tolist()}], schema=pa.schema([
                ("file", pa.string()), ("block", pa.int32()), ("low", pa.list_(pa.int64())), ("high", pa.list_(pa.int64()))]))

        for batch in batches:
            sink = sink or pq.ParquetWriter(store.open_output_stream(f"{where}/{name}"), _BLOCK)
            held.append(pa.Table.from_arrays(batch.columns, schema=_BLOCK))
            rows = pa.concat_tables(held)
            while len(rows) >= BLOCK_ROWS:
                yield block(rows.slice(0, BLOCK_ROWS))
                rows, count = rows.slice(BLOCK_ROWS), count + 1
            held = [rows]
        if sink is not None:
            if len(held[0]):
                yield block(held[0])
            sink.close()

    candidates.select("id", "label", "vector").mapInArrow(write, _ZONE).write.parquet(f"{folder}/zones")


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """All inner products as whole numbers; a floating-point product is exact up to 2**53."""
    largest = float(np.abs(anchors).max()) * float(np.abs(rows).max()) * rows.shape[1]
    if largest < EXACT:
        return (anchors.astype(np.float64) @ rows.T.astype(np.float64)).astype(np.int64)
    return anchors @ rows.T


class BestMatches:
    """The ``k`` best rows with a score from ``low`` to ``high``, ties to the smaller id."""

    def __init__(self, k: int, low: int, high: int):
        self.k, self.low, self.high = k, low, high
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """No row below this score can still get in."""
        return int(self.scores[-1]) if len(self.scores) == self.k else self.low

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = np.flatnonzero((scores >= self.least) & (scores <= self.high))
        if len(good):
            scores, ids = np.append(self.scores, scores[good]), np.append(self.ids, ids[good])
            best = np.lexsort((ids, -scores))[:self.k]
            self.scores, self.ids = scores[best], ids[best]


def _search(store: fs.FileSystem, folder: str, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray,
            windows: list[list[BestMatches]], same_label: bool) -> None:
    """Offer every anchor's windows the rows of all blocks that may matter to them, most promising first."""

    @lru_cache(32)
    def opened(file: str) -> pq.ParquetFile:
        return pq.ParquetFile(store.open_input_file(f"{folder}/blocks/{file}"))

    above, below = np.maximum(anchors, 0).astype(np.float64), np.minimum(anchors, 0).astype(np.float64)
    for zone in pq.ParquetDataset(f"{folder}/zones", filesystem=store).fragments:
        for batch in zone.to_batches(batch_size=1024):
            if not len(batch):
                continue
            low, high = (_matrix(batch.column(name)).astype(np.float64) for name in ("low", "high"))
            most, least = above @ high.T + below @ low.T, above @ low.T + below @ high.T
            slack = 1e-12 * (np.abs(anchors).astype(np.float64) @ np.maximum(np.abs(low), np.abs(high)).T)
            most, least = most + slack, least - slack
            files, groups = batch.column("file").to_pylist(), batch.column("block").to_pylist()
            for b in np.argsort(-most.max(0)).tolist():
                wanted = [i for i, own in enumerate(windows)
                          if any(most[i, b] >= w.least and least[i, b] <= w.high for w in own)]
                if not wanted:
                    continue
                rows = opened(files[b]).read_row_group(groups[b])
                row_ids, row_labels = rows["id"].to_numpy(), rows["label"].to_numpy()
                scores = _scores(anchors[wanted], _matrix(rows["vector"].combine_chunks()))
                for i, score in zip(wanted, scores):
                    fits = (row_labels == labels[i]) & (row_ids != ids[i]) if same_label else row_labels != labels[i]
                    score, named = score[fits], row_ids[fits]
                    for window in windows[i]:
                        window.offer(score, named)


def mine_anchors(folder: str, positives: int, negatives: int, low_percent: int, high_percent: int):
    """Task function: search for the anchors (id, label, vector) of a partition, some hundred at a time."""
    lowest, highest = np.iinfo(np.int64).min, np.iinfo(np.int64).max

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, where = open_folder(folder)
        for batch in batches:
            for first in range(0, len(batch), ANCHORS):
                part = batch.slice(first, ANCHORS)
                ids, labels, anchors = part.column(0).to_numpy(), part.column(1).to_numpy(), _matrix(part.column(2))
                near = [[BestMatches(positives, lowest, highest)] for _ in ids]
                _search(store, where, ids, labels, anchors, near, True)
                # Whole scores n with low * p <= 100 * n <= high * p; none if p is negative.
                windows = [[BestMatches(negatives, -(-low_percent * p // 100), high_percent * p // 100)
                            for p in own.scores.tolist()] for own, in near]
                _search(store, where, ids, labels, anchors, windows, False)
                rows = [(anchor, positive, rank + 1, negative, p, score)
                        for anchor, (own,), found in zip(ids.tolist(), near, windows)
                        for positive, p, window in zip(own.ids.tolist(), own.scores.tolist(), found)
                        for rank, (negative, score) in enumerate(zip(window.ids.tolist(), window.scores.tolist()))]
                if rows:
                    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                        ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])

    return run


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10,
                   low_percent: int = 30, high_percent: int = 90, scale: int = 256) -> DataFrame:
    """For each selected row and each of its nearest rows of the same label, the best rows of other labels
    that score between two shares of what the pair scores.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Components are multiplied by
    ``scale`` and rounded down; a score is the inner product of those numbers and must fit 63
    bits.  Ties go to the smaller vec_id.  Returns anchor_id, positive_id, rank from 1,
    negative_id, positive_score and negative_score; a pair with no row in its window has none.
    Rows without an id or label, with a NULL vector or with a NULL or non-finite component take
    no part, and neither do those of another length than the most common one.  A row that
    repeats an id is a candidate like others, though not for anchors of its own id.
    """
    spark = vectors.sparkSession
    number = F.col("embedding").cast("array<double>")
    finite = F.forall("numbers", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL").select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), number.alias("numbers"),
        F.coalesce(anchors, F.lit(False)).alias("asks")).where(F.coalesce(finite & (F.size("numbers") > 0), F.lit(False))).select(
        "id", "label", "asks", F.transform("numbers", lambda x: F.floor(x * scale)).alias("vector"))
    sizes = sorted(rows.groupBy(F.size("vector").alias("size")).count().collect(), key=lambda r: (-r["count"], r.size))
    if not sizes:
        return spark.createDataFrame([], _FOUND)
    rows, total = rows.where(F.size("vector") == sizes[0].size), sizes[0]["count"]
    share = int(min(1.0, SAMPLE / total) * (1 << 30))
    sample = rows.where(F.pmod(F.xxhash64("id", F.lit(9)), F.lit(1 << 30)) < share).select("vector").collect() \
        or rows.select("vector").limit(1).collect()
    placed = stored(rows.withColumn("place", curve_place(np.array([row.vector for row in sample], np.float64), F.col("vector"))),
                    "negatives-placed")
    folder = fresh_dir(spark, "negatives")
    write_blocks(placed.repartitionByRange(-(-total // FILE_ROWS), "place", "id").sortWithinPartitions("place", "id"), folder)
    asking = placed.where("asks")
    parts = max(1, -(-asking.count() // ANCHORS))
    return asking.repartitionByRange(parts, "place", "id").sortWithinPartitions("place", "id").select("id", "label", "vector").mapInArrow(
        mine_anchors(folder, positives, negatives, low_percent, high_percent), _FOUND)
