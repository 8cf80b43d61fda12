"""Groups of near-duplicate vectors, by a join in epsilon grid order.

Two unit vectors have a cosine of at least ``c`` if they are at most ``epsilon``, the root of
``2 - 2c``, apart.  The vectors are turned so that their leading principal axes come first,
and sorted by their cells in a grid of that width over those axes.  The order is cut into
intervals, and intervals are joined recursively: if the boxes around two of them are further
apart than ``epsilon``, no pair inside can be close and both are skipped whole.  The recursion
runs over the blocks of the order as Spark joins, and goes on inside each pair of blocks.

Equal vectors are compared as one.  A pair of blocks hands on how many links each vector has
and one tree per group of linked vectors, never the links themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.llm.neighbours import usable
from forumlens.llm.tables import stored
from forumlens.llm.texts import read_table
from forumlens.operators.graph import connected_components
from forumlens.operators.joins import join_frequent_apart

AXES = 6
SAMPLE = 5000  # vectors that the principal axes are learned from
BLOCK_ROWS = 8192
FAN_OUT = 8
INTERVAL = 512  # rows compared at once
SLACK = 1e-4  # single precision decides beyond this distance from the limit, double precision within


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(1, keepdims=True)  # so that no square overflows or vanishes
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def leading_axes(rows: np.ndarray) -> np.ndarray:
    """The directions in which unit vectors differ most, as columns."""
    centred = rows - rows.mean(0)
    return np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :AXES]


def place_on(axes: np.ndarray, vector: Column) -> Column:
    @F.arrow_udf("array<double>")
    def run(vectors: pa.Array) -> pa.Array:
        if not len(vectors):
            return pa.array([], pa.list_(pa.float64()))
        return pa.array(list(_unit(_matrix(vectors)) @ axes), pa.list_(pa.float64()))

    return run(vector)


def join_trees(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The root of every row after rows ``a`` and ``b`` have been linked pair by pair."""
    while (apart := root[a] != root[b]).any():
        a, b = a[apart], b[apart]
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
    return root


class IntervalJoin:
    """Links among rows in grid order: how many each row has, and the tree it belongs to.

    ``half`` is where the second block starts; links inside a block are the work of the pair
    that the block forms with itself.
    """

    def __init__(self, vectors: np.ndarray, places: np.ndarray, copies: np.ndarray, least: float):
        self.rows, self.places, self.copies, self.least = _unit(vectors), places, copies, least
        self.single = self.rows.astype(np.float32)
        self.reach = (2 - 2 * least) * (1 + 1e-9) + 1e-12
        self.links = np.zeros(len(vectors), np.int64)
        self.root = np.arange(len(vectors))

    def distant(self, a: slice, b: slice) -> bool:
        one, two = self.places[a], self.places[b]
        gap = np.maximum(0, np.maximum(one.min(0) - two.max(0), two.min(0) - one.max(0)))
        return gap @ gap > self.reach

    def join(self, a: slice, b: slice) -> None:
        """Link rows of interval ``a`` with rows of ``b``, which is the same one or lies behind it."""
        if a.start == a.stop or b.start == b.stop or self.distant(a, b):
            return
        if max(a.stop - a.start, b.stop - b.start) <= INTERVAL:
            self.compare(a, b)
            return
        halves = [(slice(s.start, (s.start + s.stop) // 2), slice((s.start + s.stop) // 2, s.stop)) for s in (a, b)]
        for one in halves[0]:
            for two in halves[1]:
                if one.start <= two.start:
                    self.join(one, two)

    def compare(self, a: slice, b: slice) -> None:
        cosine = self.single[a] @ self.single[b].T
        if cosine.max() < self.least - SLACK:
            return
        one, two = np.nonzero(cosine >= self.least - SLACK)
        cosine, one, two = cosine[one, two], one + a.start, two + b.start
        close = cosine >= self.least + SLACK
        unsure = np.flatnonzero(~close)
        close[unsure] = np.einsum("ij,ij->i", self.rows[one[unsure]], self.rows[two[unsure]]) >= self.least
        if a == b:
            close &= one < two
        one, two = one[close], two[close]
        self.links += np.bincount(one, self.copies[two], len(self.links)).astype(np.int64)
        self.links += np.bincount(two, self.copies[one], len(self.links)).astype(np.int64)
        self.root = join_trees(self.root, one, two)


def _join_blocks(least: float):
    """Join the two blocks of each pair; rows arrive ordered by pair and then by block and place."""

    def finish(held: list[tuple]) -> pa.RecordBatch:
        one, two, block, ids, copies, vectors, places = (np.concatenate(part) for part in zip(*held))
        work = IntervalJoin(vectors, places, copies, least)
        first, second = slice(0, int((block == one[0]).sum())), slice(int((block == one[0]).sum()), len(block))
        work.join(first, first if one[0] == two[0] else second)
        linked = np.flatnonzero(work.links)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[linked]), pa.array(work.links[linked]), pa.array(ids[work.root[linked]])],
            ["first", "links", "root"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(5)]
            columns += [_matrix(batch.column(5)), _matrix(batch.column(6))]
            cuts = np.flatnonzero((np.diff(columns[0]) != 0) | (np.diff(columns[1]) != 0)) + 1
            for first, last in zip([0, *cuts], [*cuts, len(batch)]):
                if first == last:
                    continue
                if held and (held[-1][0][0], held[-1][1][0]) != (columns[0][first], columns[1][first]):
                    yield finish(held)
                    held = []
                held.append(tuple(column[first:last] for column in columns))
        if held:
            yield finish(held)

    return run


def near_blocks(boxes: DataFrame, reach: float) -> DataFrame:
    """Pairs ``one`` <= ``two`` of blocks whose boxes are within ``reach`` (a squared distance).

    ``boxes`` has a number ``block`` in grid order and its bounds ``low`` and ``high``.  The
    search starts with everything as one interval and opens only pairs that are not distant.
    """
    levels = [boxes]
    last = boxes.agg(F.max("block")).first()[0] or 0
    axes = len((boxes.select("low").first() or [[]])[0])
    while last > 0:
        last //= FAN_OUT
        levels.append(levels[-1].groupBy(F.floor(F.col("block") / FAN_OUT).cast("int").alias("block")).agg(
            F.array(*(F.min(F.col("low")[i]) for i in range(axes))).alias("low"),
            F.array(*(F.max(F.col("high")[i]) for i in range(axes))).alias("high")))
    pairs = levels[-1].select(F.col("block").alias("one"), F.col("block").alias("two"))
    below = lambda name: F.explode(F.sequence(F.col(name) * FAN_OUT, F.col(name) * FAN_OUT + FAN_OUT - 1)).alias(name)
    for level in reversed(levels[:-1]):
        one, two = (level.select(*(F.col(c).alias(f"{c}_{side}") for c in level.columns)) for side in "ab")
        gaps = F.zip_with(F.zip_with("low_a", "high_b", lambda x, y: x - y), F.zip_with("low_b", "high_a", lambda x, y: x - y),
                          lambda x, y: F.greatest(x, y, F.lit(0.0)))
        apart = F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap * gap)
        pairs = pairs.select(below("one"), "two").select("one", below("two")).where("one <= two").join(
            one, F.col("one") == F.col("block_a")).join(two, F.col("two") == F.col("block_b")).where(
            apart <= reach).select("one", "two")
    return pairs


def vector_groups(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """Link all vectors with a cosine of at least ``least`` and join the links into components.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.  Returns vec_id,
    n_links (other rows linked directly) and component_id, the smallest vec_id reachable.
    Vectors that are NULL, zero or hold NULL or non-finite components link with nothing, and
    neither do rows without a vec_id or vectors of another length than the most common one.
    Rows that repeat a vec_id count as rows of their own.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    fine = usable(F.col("vector")) & F.col("vec_id").isNotNull()
    sizes = sorted(rows.where(fine).groupBy(F.size("vector").alias("size")).count().collect(), key=lambda r: (-r["count"], r.size))
    alone = lambda frame: frame.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    if not sizes:
        return alone(rows)
    fine = fine & (F.size("vector") == sizes[0].size)
    key = ["key_a", "key_b"]
    keyed = rows.where(fine).select("vec_id", "vector", F.xxhash64("vector").alias("key_a"), F.xxhash64(F.lit(1), "vector").alias("key_b"))
    different = stored(keyed.groupBy(*key).agg(
        F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"), F.min_by("vector", "vec_id").alias("vector")),
        "vectors-different")
    total = different.count()
    share = int(min(1.0, SAMPLE / total) * (1 << 30))
    sample = different.where(F.pmod("key_a", F.lit(1 << 30)) < share).select("vector").collect() or different.select("vector").limit(1).collect()
    axes = leading_axes(_unit(np.array([row.vector for row in sample])))

    width = float(np.sqrt(max(2 - 2 * least, 1e-12)))
    placed = different.select("first", "copies", "vector", place_on(axes, F.col("vector")).alias("place")).withColumn(
        "cell", F.transform("place", lambda x: F.floor(x / width)))
    order = ["cell", "place", "first"]
    blocks = stored(placed.repartitionByRange(-(-total // BLOCK_ROWS), *order).select(
        F.spark_partition_id().alias("block"), "first", "copies", "vector", "place"), "vectors-in-order")
    boxes = stored(blocks.groupBy("block").agg(
        *(F.array(*(edge(F.col("place")[i]) for i in range(axes.shape[1]))).alias(name)
          for name, edge in (("low", F.min), ("high", F.max)))), "vectors-boxes")
    pairs = near_blocks(boxes, width ** 2 * (1 + 1e-9) + 1e-12)
    sides = pairs.select("one", "two", F.explode(F.array_distinct(F.array("one", "two"))).alias("block"))
    met = blocks.join(sides, "block").select("one", "two", "block", "first", "copies", "vector", "place").repartition(
        "one", "two").sortWithinPartitions("one", "two", "block", "place")
    found = stored(met.mapInArrow(_join_blocks(least), "first long, links long, root long"), "vectors-links")

    links = found.groupBy("first").agg(F.sum("links").alias("links"))
    components = connected_components(found.where("first <> root"), "first", "root").withColumnRenamed("vertex", "first")
    classes = stored(different.drop("vector").join(links, "first", "left").join(components, "first", "left").select(
        *key, "copies", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first").alias("component_id")), "vectors-classes")
    return join_frequent_apart(keyed.select("vec_id", *key), classes, key, "copies").select(
        "vec_id", "n_links", "component_id").unionByName(alone(rows.where(~fine)))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every vector at a cosine of 0.9, and whether it is the one to keep."""
    found = vector_groups(read_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
