"""Removal of byte strings that occur more than once in a corpus.

A string of ``length`` bytes that starts at two places is removed from both.  Comparing all
positions of a corpus would sort it whole; here each string is first tied to an anchor, the
32-byte sequence inside it with the smallest hash.  Equal strings have equal anchors, and a
run of neighbouring positions shares one.

1.  Anchors that occur once cannot belong to a repeated string, unless the text around them
    repeats itself, as a line of dashes does: its strings then overlap each other.
2.  Anchors whose surroundings (all strings tied to them) are equal as a whole are settled
    by a count, which is what copied documents and most of a copied passage need.
3.  Where surroundings differ, one example of each goes to a shard, all examples of an anchor
    to the same one.  The shard's suffix array and common prefixes show which strings repeat.
4.  An anchor with more different surroundings than fit a shard is spread over several.  Each
    hands on the sorted hashes of its strings, and shards are merged by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.llm.suffixes import repeated_starts
from forumlens.llm.tables import broadcast_if_small, stored
from forumlens.llm.texts import RollingHash, Texts, mix, read_table, text_blocks
from forumlens.operators.joins import join_frequent_apart

LENGTH = 200
ANCHOR = 32
SHARD_BYTES = 1 << 18
SHARD_PASSAGES = 16_000
SEGMENT = 1 << 20  # string starts of one document that are looked at together
_PLACE = np.uint64((1 << 28) - 1)  # low bits of a hash that hold the position instead


def find_anchors(texts: Texts, length: int) -> tuple[np.ndarray, ...]:
    """Runs of string starts that share an anchor: start, number of starts, anchor hash, hash of all their bytes, and
    whether the anchor lies at several places of the run.

    In a text that repeats a few bytes on and on, neighbouring starts have different anchors of
    the same bytes; those count as shared, in runs no longer than one anchor could give.
    """
    n, window = len(texts.data), length - ANCHOR + 1
    if n < length:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, bool),)
    at = np.arange(n - ANCHOR + 1)
    hashes = mix(texts.rolling.of(at, at + ANCHOR))
    least = (hashes & ~_PLACE) | at.astype(np.uint64)  # of equal hashes the leftmost counts
    width = 1
    while 2 * width <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < window:
        least = np.minimum(least[:width - window], least[window - width:])
    document = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))
    starts = np.flatnonzero(document[:n - length + 1] == document[length - 1:])
    if not len(starts):
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, bool),)
    anchor = (least[starts] & _PLACE).astype(np.int64)
    named = hashes[anchor]
    change = np.flatnonzero((named[1:] != named[:-1]) | (starts[1:] != starts[:-1] + 1)) + 1
    begun = np.zeros(len(starts), np.int64)
    begun[change] = change
    since = np.arange(len(starts)) - np.maximum.accumulate(begun)
    first = np.flatnonzero(since % window == 0)
    last = np.append(first[1:], len(starts)) - 1
    span = last - first + 1
    around = mix(texts.rolling.of(starts[first], starts[last] + length) + span.astype(np.uint64))
    return starts[first], span, hashes[anchor[first]], around, anchor[first] != anchor[last]


def _segments(block: Texts, length: int) -> Iterator[tuple[int, Texts]]:
    """A block as it is, or cut with the overlap that its strings need if it is one long document."""
    if len(block) > 1 or len(block.data) <= SEGMENT + length:
        yield 0, block
        return
    for first in range(0, len(block.data) - length + 1, SEGMENT):
        data = block.data[first:first + SEGMENT + length - 1]
        yield first, Texts(data, np.array([0, len(data)]))


def _anchor_rows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, row = batch.column(0).to_numpy(), 0
            for block in text_blocks(batch.column(1)):
                for before, part in _segments(block, length):
                    start, span, anchor, around, several = find_anchors(part, length)
                    document = np.searchsorted(part.offsets, start, "right") - 1
                    yield pa.RecordBatch.from_arrays([
                        pa.array(keys[row + document]), pa.array((before + start - part.offsets[document]).astype(np.int64)),
                        pa.array(span.astype(np.int32)), pa.array(anchor.view(np.int64)),
                        pa.array(around.view(np.int64)), pa.array(several)],
                        ["key", "start", "span", "anchor", "around", "several"])
                row += len(block)

    return run


def _cut_passages(length: int):
    """One row with its bytes for each wanted passage of a text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                data = (batch.column(1)[row].as_py() or "").encode()
                wanted = batch.column(2)[row].values
                start, span = wanted.field("start").to_numpy(), wanted.field("span").to_numpy()
                yield pa.RecordBatch.from_arrays([
                    wanted.field("anchor"), wanted.field("part"), wanted.field("parts"),
                    pa.array(np.full(len(start), batch.column(0)[row].as_py(), np.int64)), pa.array(start),
                    pa.array([data[a:a + s + length - 1] for a, s in zip(start.tolist(), span.tolist())], pa.binary()),
                ], ["anchor", "part", "parts", "key", "start", "passage"])

    return run


def _runs(keys: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte ranges covered by strings that start at ``starts``, in order, of documents ``keys``."""
    new = np.ones(len(starts), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1 if len(first) else first
    return keys[first], starts[first], starts[last] + length


_FOUND = "key long, start long, end long, anchor long, bucket int, hashes binary, keys binary, starts binary"
_FOUND_SCHEMA = pa.schema([
    ("key", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("anchor", pa.int64()), ("bucket", pa.int32()),
    ("hashes", pa.binary()), ("keys", pa.binary()), ("starts", pa.binary())])


def _sort_shards(length: int):
    """Find repeated strings among passages that arrive ordered by anchor and part."""

    def shard(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        data = np.frombuffer(b"".join([row[5] for row in rows]), np.uint8)
        ends = np.cumsum([len(row[5]) for row in rows])
        begins = np.append(0, ends[:-1])
        groups = repeated_starts(data, begins, ends, length)
        place = np.flatnonzero(groups >= 0)
        _, group, count = np.unique(groups[place], return_inverse=True, return_counts=True)
        passage = np.searchsorted(begins, place, "right") - 1
        keys = np.array([row[3] for row in rows], np.int64)[passage]
        starts = np.array([row[4] for row in rows], np.int64)[passage] + place - begins[passage]
        again = count[group] > 1
        found = _runs(keys[again], starts[again], length)
        yield pa.RecordBatch.from_arrays(
            [*map(pa.array, found), *(pa.nulls(len(found[0]), field.type) for field in list(_FOUND_SCHEMA)[3:])],
            schema=_FOUND_SCHEMA)
        parts = rows[0][2]
        if parts > 1:
            # Hand on each different string once; those that repeat here need no place.
            _, one = np.unique(group, return_index=True)
            hashes = mix(RollingHash(data).of(place[one], place[one] + length))
            order = np.argsort(hashes)
            hashes, one = hashes[order], one[order]
            single = count[group[one]] == 1
            bucket = (hashes % np.uint64(parts)).astype(np.int64)
            for b in range(parts):
                here = bucket == b
                where = np.where(single, starts[one], -1)[here]
                yield pa.RecordBatch.from_pylist([{
                    "anchor": rows[0][0], "bucket": b, "hashes": hashes[here].tobytes(),
                    "keys": keys[one][here].tobytes(), "starts": where.tobytes()}], schema=_FOUND_SCHEMA)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                # A part of a spread anchor is a shard of its own; others share shards.
                if held and held[-1][:2] != row[:2] and (size >= SHARD_BYTES or held[-1][2] > 1 or row[2] > 1):
                    yield from shard(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[5])
        if held:
            yield from shard(held)

    return run


def _merge_shards(length: int):
    """Find strings that occur in several shards of one anchor, by binary search."""

    def merge(parts: list[tuple]) -> pa.RecordBatch:
        hashes, keys, starts = ([np.frombuffer(part[i], kind) for part in parts]
                                for i, kind in ((2, np.uint64), (3, np.int64), (4, np.int64)))
        found = []
        for i, own in enumerate(hashes):
            elsewhere = np.zeros(len(own), bool)
            for j, other in enumerate(hashes):
                if i != j and len(other):
                    at = np.minimum(np.searchsorted(other, own), len(other) - 1)
                    elsewhere |= other[at] == own
            elsewhere &= starts[i] >= 0
            found.append((keys[i][elsewhere], starts[i][elsewhere]))
        keys, starts = (np.concatenate(part) for part in zip(*found))
        order = np.lexsort((starts, keys))
        return pa.RecordBatch.from_arrays(
            [pa.array(column) for column in _runs(keys[order], starts[order], length)], ["key", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if held and held[-1][:2] != row[:2]:
                    yield merge(held)
                    held = []
                held.append(row)
        if held:
            yield merge(held)

    return run


def repeated_ranges(texts: DataFrame, length: int = LENGTH, shard_passages: int = SHARD_PASSAGES) -> DataFrame:
    """Byte ranges of repeated strings: ``key`` and ``ranges``, an ordered list without overlaps.

    ``texts`` has a number ``key`` per document and its ``text``.  Documents without a
    repeated string have no row.
    """
    anchors = stored(texts.select("key", "text").mapInArrow(
        _anchor_rows(length), "key long, start long, span int, anchor long, around long, several boolean"), "substring-anchors")
    repeated = stored(anchors.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("n"),
        ((F.min("around") != F.max("around")) | F.max("several")).alias("differ")).where("n > 1 OR differ"), "substring-repeated")
    shared = stored(join_frequent_apart(anchors, repeated, ["anchor"], "n").drop("n"), "substring-shared")
    kinds = stored(shared.groupBy("anchor", "around").agg(
        F.count(F.lit(1)).alias("n"), F.min("key").alias("key"), F.min_by("start", "key").alias("start"),
        F.max("span").alias("span"), F.max("differ").alias("differ")), "substring-kinds")
    copies = kinds.where("n > 1").select("anchor", "around", "n")
    copied = join_frequent_apart(shared, copies, ["anchor", "around"], "n").select(
        "key", "start", (F.col("start") + F.col("span") + F.lit(length - 1)).alias("end"))

    examples = kinds.where("differ")
    large = stored(examples.groupBy("anchor").agg(
        F.ceil(F.count(F.lit(1)) / shard_passages).cast("int").alias("parts")).where("parts > 1"), "substring-large")
    parts = F.coalesce("parts", F.lit(1))
    wanted = stored(examples.join(broadcast_if_small(large), "anchor", "left").select(
        "key", F.struct("anchor", F.pmod(F.xxhash64("around"), parts).cast("int").alias("part"),
                        parts.alias("parts"), "start", "span").alias("passage"))
        .groupBy("key").agg(F.collect_list("passage").alias("passages")), "substring-wanted")
    passages = texts.join(broadcast_if_small(wanted, lists="passages"), "key").select("key", "text", "passages").mapInArrow(
        _cut_passages(length), "anchor long, part int, parts int, key long, start long, passage binary")
    found = stored(passages.repartition("anchor", "part").sortWithinPartitions("anchor", "part").mapInArrow(
        _sort_shards(length), _FOUND), "substring-found")
    across = found.where("bucket IS NOT NULL").select("anchor", "bucket", "hashes", "keys", "starts").repartition(
        "anchor", "bucket").sortWithinPartitions("anchor", "bucket").mapInArrow(
        _merge_shards(length), "key long, start long, end long")

    @F.arrow_udf("array<struct<start: long, end: long>>")
    def join_ranges(lists: pa.Array) -> pa.Array:
        joined = []
        for ranges in lists:
            start, end = (ranges.values.field(i).to_numpy() for i in (0, 1))
            order = np.argsort(start, kind="stable")
            start, reach = start[order], np.maximum.accumulate(end[order])
            first = np.flatnonzero(np.append(True, start[1:] > reach[:-1]))
            last = np.append(first[1:], len(start)) - 1
            joined.append([{"start": a, "end": b} for a, b in zip(start[first].tolist(), reach[last].tolist())])
        return pa.array(joined, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))

    ranges = copied.unionByName(found.where("key IS NOT NULL").select("key", "start", "end")).unionByName(across)
    return ranges.groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("all")).select(
        "key", join_ranges("all").alias("ranges"))


def _keep_rest(text: Column, ranges: Column) -> Column:
    @F.arrow_udf("binary")
    def run(texts: pa.Array, lists: pa.Array) -> pa.Array:
        kept = []
        for text, removed in zip(texts.fill_null("").to_pylist(), lists.to_pylist()):
            data, place, parts = text.encode(), 0, []
            for part in removed or ():
                parts.append(data[place:part["start"]])
                place = part["end"]
            kept.append(b"".join((*parts, data[place:])))
        return pa.array(kept, pa.binary())

    return run(text, ranges)


def remove_repeated_strings(documents: DataFrame, length: int = LENGTH,
                            shard_passages: int = SHARD_PASSAGES) -> DataFrame:
    """Each document without the bytes of strings that also start elsewhere.

    Returns doc_id, n_bytes, the removed byte ``ranges`` and the ``kept`` bytes, which may
    begin or end inside a character.  NULL text is empty.  Strings are judged on the input;
    they never cross documents, and rows that repeat a document count as documents.
    """
    texts = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    ranges = stored(repeated_ranges(texts, length, shard_passages), "substring-ranges")
    return texts.join(broadcast_if_small(ranges, lists="ranges"), "key", "left").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "ranges",
        _keep_rest(F.col("text"), F.col("ranges")).alias("kept"))


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without repeated strings of 200 bytes."""
    return remove_repeated_strings(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.coalesce(F.array_size("ranges"), F.lit(0)).cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
