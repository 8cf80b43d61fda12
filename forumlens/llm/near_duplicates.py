"""Near-duplicate documents by SetSketch bands, verified on full shingle sets.

1.  Every document gets its number of shingles, a signature of the whole set, a sketch and
    the keys of its bands of registers.  Documents with equal sets go on as one.
2.  In each band bucket the sketches of all members are compared.  Documents that they call at
    least roughly similar form clusters.  Documents already in one cluster are not compared
    again, so many near copies in a bucket cost little more than one pass over them.
3.  The full sets of a cluster meet in one place and all their similarities are computed
    exactly, as a product of set-membership matrices.
4.  The links found are joined into components.

A crowded bucket or a large cluster is cut into blocks.  Each block first meets a few members
that visit all blocks, which joins most near copies in one pass.  Only members that are still
apart from the largest piece then meet the other blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.llm.sketches import REGISTERS, agreements, likely_at_least, shingles, sketch_sets
from forumlens.llm.tables import broadcast_if_small, stored
from forumlens.llm.texts import mix, read_table, text_blocks
from forumlens.operators.graph import connected_components

SIMILAR_PERCENT = 80
BAND_ROWS = 4
CLUSTER_MARGIN = 0.3  # clusters gather documents this far below the wanted similarity
BUCKET_DOCUMENTS = 5000
BLOCK_DOCUMENTS = 1000
BLOCK_SHINGLES = 1_000_000
VISITORS = 20  # one in this many of a block's worth of members visits all blocks of its group


def sketch_text(text: Column, words: int) -> Column:
    """n_shingles, set signature (two numbers), registers and band keys of each text."""

    @F.arrow_udf("struct<n_shingles: long, sign_a: long, sign_b: long, registers: binary, bands: array<long>>")
    def run(texts: pa.Array) -> pa.Array:
        parts, found = [], [shingles(block, words) for block in text_blocks(texts)]
        # Small sets take as many steps together as alone, so several blocks go at once.
        for first in range(0, len(found), 8):
            elements, sizes = (np.concatenate(part) for part in zip(*found[first:first + 8]))
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            signs = []
            for salt in (1, 2):
                sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(elements + np.uint64(salt)), dtype=np.uint64)])
                signs.append((sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64))
            registers = sketch_sets(elements, sizes)
            rows = registers.reshape(len(sizes), -1, BAND_ROWS).astype(np.uint64)
            keys = np.broadcast_to(np.arange(rows.shape[1], dtype=np.uint64), rows.shape[:2])
            for i in range(BAND_ROWS):
                keys = mix(keys * np.uint64(1 << 17) + rows[:, :, i])
            parts.append(pa.StructArray.from_arrays(
                [pa.array(sizes.astype(np.int64)), *map(pa.array, signs),
                 pa.array([row.tobytes() for row in registers], pa.binary()),
                 pa.array(list(keys.view(np.int64)), pa.list_(pa.int64()))],
                ["n_shingles", "sign_a", "sign_b", "registers", "bands"]))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([
            ("n_shingles", pa.int64()), ("sign_a", pa.int64()), ("sign_b", pa.int64()),
            ("registers", pa.binary()), ("bands", pa.list_(pa.int64()))]))

    return run(text)


def _shingle_set(words: int) -> Column:
    @F.arrow_udf("binary")
    def run(texts: pa.Array) -> pa.Array:
        sets = []
        for block in text_blocks(texts):
            elements, sizes = shingles(block, words)
            sets += [part.tobytes() for part in np.split(elements, np.cumsum(sizes)[:-1])]
        return pa.array(sets, pa.binary())

    return run("text")


def _first_meetings(members: DataFrame) -> DataFrame:
    """doc_id and ``meets``: its own block of the group, or all blocks for a few visitors."""
    blocks = F.col("blocks")
    visits = (blocks > 1) & (F.pmod(F.xxhash64("doc_id", F.lit(1)), blocks * VISITORS) == 0)
    numbers = F.when(visits, F.sequence(F.lit(0), blocks - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("doc_id"), blocks).cast("int")))
    return members.select("doc_id", F.transform(numbers, lambda i: F.xxhash64("group", i)).alias("meets"))


def _later_meetings(crowded: DataFrame, pieces: DataFrame) -> DataFrame:
    """doc_id and ``meets`` for groups in several pieces: all pairs of blocks but those within the largest piece."""
    placed = stored(crowded.join(pieces, F.col("doc_id") == F.col("vertex"), "left").select(
        "group", "blocks", "doc_id", F.coalesce("component", "doc_id").alias("piece")), "near-pieces")
    sizes = placed.groupBy("group", "piece").agg(F.count(F.lit(1)).alias("n"), F.max("blocks").alias("blocks"))
    share = F.col("blocks") * F.col("most.n") / F.col("total")
    apart = stored(sizes.groupBy("group").agg(
        F.max(F.struct("n", "piece")).alias("most"), F.sum("n").alias("total"), F.max("blocks").alias("blocks"))
        .where(F.col("most.n") < F.col("total")).select(
            "group", F.col("most.piece").alias("largest"), F.ceil(share).cast("int").alias("joined"),
            F.ceil(F.col("blocks") - share).cast("int").alias("loose")), "near-apart")
    spread = F.xxhash64("doc_id")
    is_loose = F.col("piece") != F.col("largest")
    mine = F.when(is_loose, F.pmod(spread, F.col("loose"))).otherwise(F.col("loose") + F.pmod(spread, F.col("joined")))
    last = F.when(is_loose, F.col("loose") + F.col("joined")).otherwise(F.col("loose")) - 1
    others = F.filter(F.sequence(F.lit(0), last), lambda i: i != F.col("mine"))
    return placed.drop("blocks").join(broadcast_if_small(apart), "group").withColumn("mine", mine.cast("int")).select(
        "doc_id", F.transform(others, lambda i: F.xxhash64(
            "group", F.least(i, "mine"), F.greatest(i, "mine"))).alias("meets"))


def _fewer_pairs(links: DataFrame) -> DataFrame:
    """Join the same documents by about one pair each: what ``a`` is linked with is linked through the smallest."""
    near = links.groupBy("a").agg(F.array_sort(F.collect_set("b")).alias("near"))
    pairs = F.transform("near", lambda b, i: F.struct(
        F.when(i == 0, F.col("a")).otherwise(F.col("near")[0]).alias("a"), b.alias("b")))
    return near.select(F.inline(pairs)).distinct()


def _link_groups(members: DataFrame, carry: Callable[[DataFrame], DataFrame], link: Callable, name: str) -> DataFrame:
    """Pairs (a, b) that join all linked documents of each group.

    ``members`` is a stored table of group, doc_id and the number of blocks of the group.
    ``carry`` turns doc_id and ``meets`` into ``meets``, doc_id and what ``link`` compares;
    ``link`` reads rows ordered by meeting.
    """

    def links(places: DataFrame) -> DataFrame:
        rows = carry(places)
        rows = rows.select(F.explode("meets").alias("meet"), *rows.columns[1:])
        # In order of ids, near copies are mostly linked with the same first documents in every band.
        return rows.repartition("meet").sortWithinPartitions("meet", "doc_id").mapInArrow(link, "a long, b long")

    found = stored(_fewer_pairs(links(_first_meetings(members))), name)
    crowded = members.where("blocks > 1")
    if crowded.isEmpty():
        return found
    pieces = connected_components(found, "a", "b")
    later = stored(_later_meetings(crowded, pieces), f"{name}-apart")
    joined = pieces.where("vertex <> component").select(F.col("vertex").alias("a"), F.col("component").alias("b"))
    return joined if later.isEmpty() else stored(joined.unionByName(_fewer_pairs(links(later))), name)


def _join_trees(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The roots of all rows after the trees of ``a`` and ``b`` have been joined pair by pair."""
    while (apart := root[a] != root[b]).any():
        one, two = root[a[apart]], root[b[apart]]
        np.minimum.at(root, np.maximum(one, two), np.minimum(one, two))
        while (root[root] != root).any():
            root = root[root]
    return root


def gather_alike(buckets: np.ndarray, registers: np.ndarray, sizes: np.ndarray, least: float) -> np.ndarray:
    """For rows ordered by bucket, the first row that each is linked with by similar sketches of its bucket."""
    root, near = np.arange(len(buckets)), np.arange(len(buckets))
    for ahead in range(1, len(buckets)):
        near = near[:np.searchsorted(near, len(buckets) - ahead)]
        near = near[buckets[near] == buckets[near + ahead]]
        if not len(near):
            break
        at = near[root[near] != root[near + ahead]]
        # The plain share of equal registers is quick to get and never far below the likely similarity.
        at = at[agreements(registers[at], registers[at + ahead]) >= least / 2 * REGISTERS]
        if len(at):
            at = at[likely_at_least(least, registers[at], registers[at + ahead], sizes[at], sizes[at + ahead])]
            root = _join_trees(root, at, at + ahead)
    return root


def _link_buckets(least: float):
    """Link documents within each bucket; rows arrive ordered by bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(buckets: np.ndarray, ids: np.ndarray, sizes: np.ndarray, registers: np.ndarray) -> pa.RecordBatch:
            root = gather_alike(buckets, registers, sizes, least)
            linked = np.flatnonzero(root != np.arange(len(root)))
            return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], ["a", "b"])

        held = None
        for batch in batches:
            rows = [batch.column(i).to_numpy() for i in range(3)]
            rows.append(np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint16).reshape(-1, REGISTERS))
            if held:
                rows = [np.concatenate(both) for both in zip(held, rows)]
            # The last bucket may go on in the next batch.
            last = int(np.searchsorted(rows[0], rows[0][-1])) if len(rows[0]) else 0
            yield links(*(column[:last] for column in rows))
            held = [column[last:] for column in rows]
        if held:
            yield links(*held)

    return run


def _clusters(single: DataFrame, least: float) -> DataFrame:
    """doc_id and cluster of all documents that share a bucket with a roughly similar one."""
    bands = single.select("doc_id", F.explode("bands").alias("group"))
    members = F.count(F.lit(1))
    shared = bands.groupBy("group").agg(
        members.alias("members"), F.ceil(members / BUCKET_DOCUMENTS).cast("int").alias("blocks")).where("members > 1")
    buckets = stored(bands.join(shared.drop("members"), "group"), "near-buckets")
    sketches = single.select("doc_id", "n_shingles", "registers")
    edges = _link_groups(buckets, lambda places: places.join(sketches, "doc_id").select(
        "meets", "doc_id", "n_shingles", "registers"), _link_buckets(least), "near-pairs")
    return connected_components(edges, "a", "b").select(
        F.col("vertex").alias("member"), F.col("component").alias("cluster"))


def link_sets(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """(id, smallest id reachable) for every set that is linked within this block."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    owner, column = owner[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for first in range(0, int(shared.sum()), width):
        low, high = np.searchsorted(column, [first, first + width])
        member = np.zeros((len(sets), width), np.float32)
        member[owner[low:high], column[low:high] - first] = 1
        common += member @ member.T
    union = sizes[:, None] + sizes[None, :] - common.astype(np.int64)
    linked = 100 * common.astype(np.int64) >= percent * union
    np.fill_diagonal(linked, True)
    order = np.argsort(ids)
    linked = linked[np.ix_(order, order)]
    label = np.arange(len(ids))
    while True:
        lower = np.where(linked, label[None, :], len(ids)).min(1)
        lower = lower[lower]
        if (lower == label).all():
            break
        label = lower
    ids = ids[order]
    return [(int(ids[i]), int(ids[label[i]])) for i in np.flatnonzero(label != np.arange(len(ids)))]


def _link_blocks(percent: int):
    """Group rows that arrive ordered by block and link the sets of each block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finish(rows: list) -> list[tuple[int, int]]:
            if len(rows) < 2:
                return []
            return link_sets(np.array([r[1] for r in rows]), [np.frombuffer(r[2], np.uint64) for r in rows], percent)

        held, found = [], []
        for batch in batches:
            for row in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if held and held[0][0] != row[0]:
                    found += finish(held)
                    held = []
                held.append(row)
            if found:
                yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in found])
                found = []
        found = finish(held)
        if found:
            yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in found])

    return run


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Components of documents linked by a Jaccard similarity of word shingles of ``percent`` or more.

    Returns doc_id, n_shingles and component_id, the smallest doc_id reachable over links.
    NULL or blank texts have no shingles and are linked with nothing.  Rows without a doc_id
    are returned with a NULL component and linked with nothing.  Rows that repeat a doc_id are
    one document, linked by each of its texts; those of them that have shingles share a component.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stored(texts.select("doc_id", sketch_text(F.col("text"), words).alias("s")).select(
        "doc_id", "s.*"), "near-sketches")
    linkable = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    same_set = ["n_shingles", "sign_a", "sign_b"]
    firsts = stored(linkable.groupBy(*same_set).agg(F.min("doc_id").alias("first")), "near-firsts")
    single = linkable.join(firsts.select(F.col("first").alias("doc_id"), *same_set), ["doc_id", *same_set]) \
        .dropDuplicates(["doc_id", *same_set])
    clusters = stored(_clusters(single, percent / 100 - CLUSTER_MARGIN), "near-clusters")

    weights = clusters.join(firsts, F.col("member") == F.col("first")).groupBy("cluster").agg(
        F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_DOCUMENTS),
                   F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    placed = stored(clusters.join(weights, "cluster").select(
        F.col("cluster").alias("group"), "blocks", F.col("member").alias("doc_id")), "near-blocks")

    def carry_sets(places: DataFrame) -> DataFrame:
        places = broadcast_if_small(stored(places.withColumnRenamed("doc_id", "member"), "near-places"), lists="meets")
        return texts.join(places, texts["doc_id"] == places["member"]).select(
            "meets", "doc_id", _shingle_set(words).alias("shingles"))

    links = _link_groups(placed, carry_sets, _link_blocks(percent), "near-links")
    sign = F.struct(*same_set)
    several = stored(linkable.groupBy("doc_id").agg(F.min(sign).alias("low"), F.max(sign).alias("high"))
                     .where("low <> high").select("doc_id"), "near-repeated-ids")
    if not several.isEmpty():
        links = links.unionByName(linkable.join(broadcast_if_small(several), "doc_id").join(firsts, same_set).select(
            F.col("doc_id").alias("a"), F.col("first").alias("b")))
    components = connected_components(links, "a", "b")
    classes = firsts.join(components, F.col("first") == F.col("vertex"), "left").select(
        *same_set, F.coalesce("component", "first").alias("component_id"))
    return linkable.join(classes, same_set).select("doc_id", "n_shingles", "component_id").unionByName(
        sketches.where("n_shingles = 0 OR doc_id IS NULL").select(
            "doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def drop_near_duplicates(documents: DataFrame, words: int = 5, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Keep the document with the smallest id of each component, and all rows without an id."""
    extra = stored(near_duplicates(documents, words, percent).where("doc_id <> component_id").select(
        F.col("doc_id").alias("extra_id")).distinct(), "near-extra")
    return documents.join(broadcast_if_small(extra), documents["doc_id"] == extra["extra_id"], "left_anti")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Component of every document by two-word shingles, and whether it is the one to keep."""
    found = near_duplicates(read_table(spark, folder, "documents"), words=2)
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
