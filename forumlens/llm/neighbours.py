"""Nearest vectors by cosine with a hierarchical k-means tree.

The tree is learned from a bounded sample of unit vectors, and every vector is then placed
in a leaf.  A query walks the tree best bin first: a priority queue holds the branches seen
so far, and the nearest is opened next, wherever it lies.  How many leaves a query visits is
calibrated: it grows until sampled queries find the wanted share of their true neighbours.
Leaves are searched as Spark tasks; a crowded leaf is cut into blocks of their own.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.llm.tables import stored
from forumlens.llm.texts import read_table

SAMPLE = 20_000
LEAF_ROWS = 400
MAX_LEAVES = 4096
BRANCHES = 8
BLOCK_ROWS = 4000
CALIBRATION_QUERIES = 300
HELD_QUERIES = 50_000


def _split(rows: np.ndarray, branches: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Centres and assignment of k-means on unit vectors."""
    centres = rows[rng.choice(len(rows), branches, replace=False)]
    nearest = np.zeros(len(rows), np.int64)
    for _ in range(10):
        nearest = (rows @ centres.T).argmax(1)
        for k in range(branches):
            if (nearest == k).any():
                mean = rows[nearest == k].mean(0)
                centres[k] = mean / (np.linalg.norm(mean) or 1)
    return centres, (rows @ centres.T).argmax(1)


class ClusterTree:
    """Centres of all branches; a node is a leaf or has the nodes below it."""

    def __init__(self, rows: np.ndarray, leaf_rows: int):
        self.centres: list[np.ndarray] = []
        self.below: list[list[int]] = []
        self.leaves = 0
        rng = np.random.default_rng(7)

        def grow(members: np.ndarray) -> int:
            if len(members) > max(leaf_rows, BRANCHES):
                centres, nearest = _split(rows[members], BRANCHES, rng)
                parts = [(centres[k], members[nearest == k]) for k in range(BRANCHES) if (nearest == k).any()]
                if len(parts) > 1:
                    node = len(self.below)
                    self.below.append([])
                    self.centres.append(np.array([centre for centre, _ in parts]))
                    self.below[node] = [grow(part) for _, part in parts]
                    return node
            self.leaves += 1
            return -self.leaves  # leaves are -1, -2, ...

        self.root = grow(np.arange(len(rows)))

    def place(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row: down the nearest branch at every node."""
        node = np.full(len(rows), self.root)
        while (node >= 0).any():
            for one in np.unique(node[node >= 0]):
                here = np.flatnonzero(node == one)
                node[here] = np.array(self.below[one])[(rows[here] @ self.centres[one].T).argmax(1)]
        return -node - 1

    def visit(self, row: np.ndarray) -> Iterator[int]:
        """Leaves from the most promising on."""
        queue, order = [(0.0, 0, self.root)], 0
        while queue:
            _, _, node = heapq.heappop(queue)
            if node < 0:
                yield -node - 1
                continue
            for closeness, child in zip((self.centres[node] @ row).tolist(), self.below[node]):
                order += 1
                heapq.heappush(queue, (-closeness, order, child))


def calibrate_visits(tree: ClusterTree, rows: np.ndarray, k: int, recall: float) -> int:
    """Widen the number of leaves visited until sampled queries find ``recall`` of their neighbours."""
    leaf = tree.place(rows)
    queries = np.linspace(0, len(rows) - 1, min(len(rows), CALIBRATION_QUERIES)).astype(int)
    needed = []
    for q in queries:
        closeness = rows @ rows[q]
        closeness[q] = -np.inf
        rank = {one: i + 1 for i, one in enumerate(tree.visit(rows[q]))}
        needed += [rank[one] for one in leaf[np.argsort(-closeness, kind="stable")[:min(k, len(rows) - 1)]]]
    visits = 1
    while needed and np.mean(np.array(needed) <= visits) < recall:
        visits += 1
    return visits


def usable(vector: Column, dimension: int | None = None) -> Column:
    """Not NULL, all components finite numbers, not all zero, and of the given length."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    fine = vector.isNotNull() & fine & F.exists(vector, lambda x: x != 0)
    return F.coalesce(fine & (F.size(vector) == dimension) if dimension else fine, F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _search_blocks(k: int):
    """Compare queries with the vectors of their block; a block's vectors arrive before its queries.

    A task searches several blocks and hands on the best ``k`` of each query over all of them.
    """

    def emit(best: dict[int, list[tuple[float, int]]]) -> pa.RecordBatch:
        found = [(query, vec_id, -score) for query, near in best.items() for score, vec_id in near]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["query_id", "vec_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, rows = None, [], []
        known, best = None, {}
        for batch in batches:
            if len(best) > HELD_QUERIES:
                yield emit(best)
                best = {}
            leaf, part, asks, row_ids = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
            vectors = _matrix(batch.column(4))
            cuts = np.flatnonzero((np.diff(leaf) != 0) | (np.diff(part) != 0) | (np.diff(asks.astype(int)) != 0)) + 1
            for first, last in zip([0, *cuts], [*cuts, len(leaf)]):
                if first == last:
                    continue
                if block != (leaf[first], part[first]):
                    block, ids, rows, known = (leaf[first], part[first]), [], [], None
                if not asks[first]:
                    ids.append(row_ids[first:last])
                    rows.append(vectors[first:last])
                    continue
                if not ids:
                    continue
                if known is None:
                    known = np.concatenate(ids), np.concatenate(rows)
                    lengths = np.sqrt(np.einsum("ij,ij->i", known[1], known[1]))
                for start in range(first, last, 256):
                    some = vectors[start:min(start + 256, last)]
                    # Not a matrix product: equal vectors must get equal scores for ties to hold.
                    scores = np.einsum("ij,kj->ik", some, known[1])
                    scores /= np.sqrt(np.einsum("ij,ij->i", some, some))[:, None] * lengths
                    for query, score in zip(row_ids[start:start + len(some)].tolist(), scores):
                        score[known[0] == query] = -np.inf
                        least = np.partition(score, -k)[-k] if len(score) > k else -np.inf
                        near = np.flatnonzero((score >= least) & (score > -np.inf))
                        near = near[np.lexsort((known[0][near], -score[near]))[:k]]
                        if len(near):
                            near = zip((-score[near]).tolist(), known[0][near].tolist())
                            best[query] = sorted([*best.get(query, ()), *near])[:k]
        if best:
            yield emit(best)

    return run


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 5, recall: float = 0.97) -> DataFrame:
    """The ``k`` nearest vectors found for each row that ``queries`` selects, itself left out.

    ``vectors`` has ``vec_id`` and ``embedding``.  Returns query_id, rank from 1, vec_id and
    score, the cosine of the original vectors in double precision; ties go to the smaller
    vec_id.  Vectors that are NULL, zero or hold NULL or non-finite components take no part,
    and neither do those of another length than the most common one.  The tree is learned
    from about ``SAMPLE`` vectors; all vectors are searched.
    """
    rows = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    sizes = sorted(rows.groupBy(F.size("vector").alias("size")).count().collect(), key=lambda r: (-r["count"], r.size))
    out = "query_id long, rank int, vec_id long, score double"
    if not sizes:
        return vectors.sparkSession.createDataFrame([], out)
    rows, total = rows.where(F.size("vector") == sizes[0].size), sizes[0]["count"]
    share = int(min(1.0, SAMPLE / total) * (1 << 30))
    sample = rows.where(F.pmod(F.xxhash64("vec_id", F.lit(5)), F.lit(1 << 30)) < share).collect() or rows.limit(1).collect()
    sample.sort(key=lambda r: (r.vec_id, r.vector))
    sample = _unit(np.array([r.vector for r in sample]))
    leaf_rows = max(LEAF_ROWS, total // MAX_LEAVES) * len(sample) // total
    tree = ClusterTree(sample, leaf_rows)
    visits = calibrate_visits(tree, sample, k, recall)

    @F.arrow_udf("int")
    def place(column: pa.Array) -> pa.Array:
        return pa.array(tree.place(_unit(_matrix(column))).astype(np.int32)) if len(column) else pa.array([], pa.int32())

    placed = stored(rows.select("vec_id", "vector", place("vector").alias("leaf")), "neighbour-leaves")
    filled = {row.leaf: row["count"] for row in placed.groupBy("leaf").count().collect()}
    blocks = {leaf: -(-count // BLOCK_ROWS) for leaf, count in filled.items()}

    @F.arrow_udf("array<struct<leaf: int, part: int>>")
    def route(column: pa.Array) -> pa.Array:
        routes = []
        for row in _unit(_matrix(column)) if len(column) else ():
            seen, bins, opened = 0, [], 0
            for leaf in tree.visit(row):
                # Go on while fewer candidates than wanted, besides the query itself, were met.
                if opened >= visits and seen > k:
                    break
                opened += 1
                seen += filled.get(leaf, 0)
                bins += [{"leaf": leaf, "part": part} for part in range(blocks.get(leaf, 0))]
            routes.append(bins)
        return pa.array(routes, pa.list_(pa.struct([("leaf", pa.int32()), ("part", pa.int32())])))

    crowded = F.element_at(F.lit([blocks.get(leaf, 1) for leaf in range(tree.leaves)]), F.col("leaf") + 1)
    part = F.pmod(F.xxhash64("vec_id"), crowded).cast("int")
    stock = placed.select("leaf", part.alias("part"), F.lit(False).alias("asks"), "vec_id", "vector")
    asked = placed.where(queries).select("vec_id", "vector", F.explode(route("vector")).alias("bin")).select(
        "bin.leaf", "bin.part", F.lit(True).alias("asks"), "vec_id", "vector")
    found = stock.unionByName(asked).repartition("leaf", "part").sortWithinPartitions("leaf", "part", "asks").mapInArrow(
        _search_blocks(k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, by id."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
