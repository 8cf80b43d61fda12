"""Mixing sources to target weights with thresholds on a hash, without sorting documents.

Every document has a fixed position between 0 and 1, a hash of its id.  A source whose
target is r times its size takes all documents floor(r) times, and once more those whose
position lies below a threshold.  The threshold comes from histograms: words are summed by
source and hash bucket, running sums find the bucket in which the budget ends, and only that
bucket is divided further.  A larger budget moves the threshold up, so the documents of a
smaller mix are always part of a larger one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.llm.tables import broadcast_if_small, stored
from forumlens.llm.texts import read_table

WORD = r"[^\x20\x09-\x0D]+"
MAX_REPEATS = 3
WEIGHTS = (1, 2, 3)
BUCKET_BITS = 9
HASH_BITS = 63  # seven levels of buckets
MAX_BROADCAST_SOURCES = 100_000


def position(doc_id: Column) -> Column:
    """The document's fixed place, 0 to 2^63 - 1; rows that share an id share it."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(29)), 1)


def document_sizes(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and the number of words of each document; NULL text has none."""
    return documents.select("doc_id", "source", F.coalesce(
        F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words to take from each source: source, source_size, target.

    Sources in code point order, NULL last, weigh ``weights`` in turn and share the size of
    all documents.  No target exceeds ``max_repeats`` times its source; what is over goes to
    the other sources by weight until none exceeds it.  The ranking sees one row per source,
    and only sums over the sources come to the driver.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int")
    sources = stored(sizes.groupBy("source").agg(F.sum("size").alias("source_size")).select(
        "source", "source_size", F.element_at(F.array(*map(F.lit, weights)), turn).cast("double").alias("weight"),
        (F.col("source_size") * max_repeats).cast("double").alias("most")), "mix-sources")
    level, full = 0.0, -1
    while True:
        over = F.col("weight") * level > F.col("most")
        now = sources.agg(F.count_if(over).alias("full"), F.sum("source_size").alias("words"),
                          F.sum(F.when(over, F.col("most")).otherwise(0.0)).alias("given"),
                          F.sum(F.when(over, 0.0).otherwise(F.col("weight"))).alias("weights")).first()
        if now.full == full or not now.words or not now.weights:
            break
        full, level = now.full, (now.words - now.given) / now.weights
    return sources.select("source", "source_size",
                          F.least(F.col("weight") * level, F.col("most")).alias("target"))


def mix_plan(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """How to reach each source's target: its row of ``targets`` with ``repeats`` and ``threshold``.

    A document is taken ``repeats`` times, and once more if its :func:`position` is below
    ``threshold``.
    """
    ratio = F.floor(F.try_divide("target", "source_size") + 1e-9)
    plan = targets.withColumn("repeats", F.coalesce(ratio, F.lit(0)).cast("long"))
    edges = plan.select("source", F.lit(0).cast("long").alias("bucket"),
                        (F.col("target") - F.col("repeats") * F.col("source_size")).alias("budget"))
    placed = sizes.where("size > 0").select("source", "size", position(F.col("doc_id")).alias("place"))
    shift = HASH_BITS
    while True:
        inside = F.shiftright(F.col("p.place"), shift) == F.col("e.bucket")
        shift -= BUCKET_BITS
        sums = placed.alias("p").join(edges.alias("e"), F.col("p.source").eqNullSafe(F.col("e.source")) & inside).groupBy(
            "p.source", F.shiftright("p.place", shift).alias("bucket")).agg(
            F.first("e.budget").alias("budget"), F.sum("p.size").alias("words"),
            F.min("p.place").alias("low"), F.max("p.place").alias("high"))
        so_far = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        edges = stored(sums.withColumn("so_far", so_far).where("so_far > budget").groupBy("source").agg(
            F.min_by(F.struct("bucket", (F.col("budget") - F.col("so_far") + F.col("words")).alias("budget"),
                              "words", "low", "high"), "bucket").alias("edge")).select("source", "edge.*"), "mix-edges")
        if shift == 0 or edges.where("low < high").isEmpty():
            break
    # One position is left in each source's last bucket: take it if that comes nearer the target.
    cut = F.when(F.col("words") <= 2 * F.col("budget"), F.col("high") + 1).otherwise(F.col("low"))
    cuts = edges.select(F.col("source").alias("cut_source"), cut.alias("threshold"))
    return plan.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left").select(
        *plan.columns, F.coalesce("threshold", F.lit(0)).alias("threshold"))


def with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Join rows that have ``doc_id`` and ``source`` with their source's plan as a struct ``mix``.

    ``mix.copies`` is how often the document is taken.  The plan is broadcast up to
    ``MAX_BROADCAST_SOURCES`` sources and joined by a shuffle beyond.
    """
    plan = stored(plan, "mix-plan").select(F.struct("*").alias("mix"))
    joined = rows.join(broadcast_if_small(plan, MAX_BROADCAST_SOURCES), rows["source"].eqNullSafe(F.col("mix.source")))
    extra = (position(rows["doc_id"]) < F.col("mix.threshold")).cast("long")
    return joined.withColumn("mix", F.col("mix").withField("copies", F.col("mix.repeats") + extra))


def mix_documents(documents: DataFrame) -> DataFrame:
    """The mix itself: documents left out, kept once or repeated, with their own columns."""
    sizes = stored(document_sizes(documents), "mix-sizes")
    whole = documents.select("doc_id", "source", F.struct("*").alias("document"))  # no column can clash with the plan
    planned = with_plan(whole, mix_plan(sizes, source_targets(sizes)))
    copies = F.explode(F.array_repeat("document", F.col("mix.copies").cast("int"))).alias("document")
    return planned.where("mix.copies > 0").select(copies).select("document.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the default mix takes from every document."""
    sizes = stored(document_sizes(read_table(spark, folder, "documents")), "mix-sizes")
    return with_plan(sizes, mix_plan(sizes, source_targets(sizes))).select(
        "doc_id", "size", "mix.source_size", "mix.target", (F.col("size") * F.col("mix.copies")).alias("taken"),
        sizes["source"])
