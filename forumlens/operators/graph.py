"""Iterative graph jobs on DataFrames: connected components and random-walk rank.

Both iterate joins and aggregations until a fixed point.  Rounds are written as tables in
the session's working folder and read back, which cuts the lineage (the plan would
otherwise grow with every round) and lets a lost executor cost at most the rounds since
the last table.  Only the newest round tables are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.session import fresh_dir


class RoundTables:
    """Tables of one iterative job, each written once in a folder of the job's own.

    ``store`` keeps only the ``keep`` newest round tables and removes older ones, which
    this job wrote itself; ``pinned=True`` keeps a table (such as the edge list) for the
    whole run.
    """

    def __init__(self, spark: SparkSession, name: str, keep: int = 2):
        self.spark = spark
        self.folder = fresh_dir(spark, name)
        self.keep = keep
        self.count = 0
        self.rounds: list[str] = []

    def store(self, frame: DataFrame, pinned: bool = False) -> DataFrame:
        path = f"{self.folder}/table-{self.count:05d}"
        self.count += 1
        frame.write.parquet(path)
        if not pinned:
            self.rounds.append(path)
            while len(self.rounds) > self.keep:
                self._remove(self.rounds.pop(0))
        return self.spark.read.parquet(path)

    def _remove(self, path: str) -> None:
        jvm = self.spark._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        hpath.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(hpath, True)


def _undirected(edges: DataFrame, src: str, dst: str) -> DataFrame:
    pairs = edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))
    return pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every vertex of an undirected edge list with the smallest vertex of its component.

    Each round finds the smallest label among a vertex's neighbours, reduced map-side, and
    offers it both to the vertex and to the vertex its current label points to; then every
    label jumps to its own label's label.  Whole chains are thus hooked onto smaller ones at
    once, and the number of rounds grows with the logarithm of a component's length.  Labels
    only decrease and never leave their component, so the round in which their sum stops
    changing is the fixed point.  Output: vertex, component.
    """
    rounds = RoundTables(edges.sparkSession, "components")
    links = rounds.store(_undirected(edges, src, dst).where(F.col("u") != F.col("v")), pinned=True)
    vertices = (edges.select(F.col(src).alias("vertex"))
                .unionByName(edges.select(F.col(dst).alias("vertex"))).distinct())
    neighbour_min = links.groupBy("u").agg(F.min("v").alias("m"))
    labels = rounds.store(vertices.join(neighbour_min, vertices.vertex == neighbour_min.u, "left")
                          .select("vertex", F.least("vertex", F.coalesce("m", "vertex")).alias("label")))
    total = None
    while True:
        new_total = labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
        if new_total == total:
            return labels.select("vertex", F.col("label").alias("component"))
        total = new_total
        best = (links.join(labels, links.v == labels.vertex)
                .groupBy("u").agg(F.min("label").alias("best")))
        offer = F.least("label", F.coalesce("best", "label"))
        offers = (labels.join(best, labels.vertex == best.u, "left")
                  .select(F.explode(F.array(F.struct("vertex", offer.alias("label")),
                                            F.struct(F.col("label").alias("vertex"), offer.alias("label"))))
                          .alias("o")).select("o.*"))
        lowered = offers.groupBy("vertex").agg(F.min("label").alias("label"))
        target = lowered.select(F.col("vertex").alias("t"), F.col("label").alias("jump"))
        labels = rounds.store(lowered.join(target, lowered.label == target.t, "left")
                              .select("vertex", F.least("label", F.coalesce("jump", "label")).alias("label")))


def random_walk_rank(edges: DataFrame, src: str = "src", dst: str = "dst",
                     weight: str | None = None, damping: float = 0.85,
                     tolerance: float = 1e-5, max_rounds: int = 500,
                     rounds_per_check: int = 8) -> DataFrame:
    """PageRank with weighted edges and rank of dangling vertices spread evenly.

    The rank R solves R(v) = (1 - d)/N + d * (sum over u of R(u) * w(u,v) / W(u) + D/N),
    where W(u) is u's outgoing weight and D the total rank of vertices without outgoing
    weight.  Since the teleport and dangling terms are both uniform, R is the solution y
    of y = 1/N + d * P^T y scaled to sum 1, and y needs no global scalar per round.  A
    round is then one join of the transitions with y and one aggregation per target, and
    ``rounds_per_check`` rounds run as one job.  Every vertex carries a zero-weight edge to
    itself, so it always receives a row and its previous value rides along for the
    convergence test.  Iteration stops when no value changes by more than ``tolerance``
    relative to itself over a round, which bounds the remaining relative error by about
    tolerance * d / (1 - d).  Output: vertex, rank.
    """
    spark = edges.sparkSession
    tables = RoundTables(spark, "rank", keep=3)
    w = F.col(weight) if weight else F.lit(1)
    weighted = (edges.select(F.col(src).alias("s"), F.col(dst).alias("t"), w.alias("w"))
                .groupBy("s", "t").agg(F.sum("w").cast("double").alias("w")))
    out_weight = weighted.groupBy("s").agg(F.sum("w").alias("out_total"))
    vertices = (weighted.select(F.col("s").alias("v"))
                .unionByName(weighted.select(F.col("t").alias("v"))).distinct())
    moves = weighted.join(out_weight, "s").select(
        "s", "t", (F.col("w") / F.col("out_total")).alias("p"), F.lit(False).alias("own"))
    stays = vertices.select(F.col("v").alias("s"), F.col("v").alias("t"), F.lit(0.0).alias("p"),
                            F.lit(True).alias("own"))
    graph = tables.store(moves.unionByName(stays), pinned=True)
    n = graph.where("own").count()
    if n == 0:
        return graph.select(F.col("s").alias("vertex"), F.lit(0.0).alias("rank"))
    # About a million edges per partition, at most the session's shuffle partitions, so that
    # a small graph does not spread over many tiny tasks and a large one matches the shuffles.
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = max(1, min(shuffle_partitions, -(-graph.count() // 1_000_000)))
    graph = graph.repartition(parts, "s").persist()
    y = graph.where("own").select(F.col("s").alias("vertex"), F.lit(1.0 / n).alias("y"),
                                  F.lit(0.0).alias("previous"))
    done = 0
    while True:
        for _ in range(rounds_per_check):
            step = (graph.join(y.select(F.col("vertex").alias("s"), "y"), "s")
                    .groupBy("t").agg(F.sum(F.col("y") * F.col("p")).alias("inflow"),
                                      F.max(F.when(F.col("own"), F.col("y"))).alias("previous")))
            y = step.select(F.col("t").alias("vertex"),
                            (F.lit(1.0 / n) + F.lit(damping) * F.col("inflow")).alias("y"), "previous")
        done += rounds_per_check
        y = tables.store(y)
        change = y.agg(F.max(F.abs(F.col("y") - F.col("previous")) / F.col("y"))).first()[0]
        if change <= tolerance:
            break
        if done >= max_rounds:
            graph.unpersist()
            raise RuntimeError(f"rank did not converge within {max_rounds} rounds")
    graph.unpersist()
    total = y.agg(F.sum("y")).first()[0]
    return y.select("vertex", (F.col("y") / F.lit(total)).alias("rank"))
