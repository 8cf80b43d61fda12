"""Quality rules: plain counts, and how much a text reads like trusted text.

Four-byte sequences are hashed into buckets and counted twice: over trusted documents and
over the whole corpus.  The two multinomials give every bucket a log-likelihood ratio.  A
text's ratio is the mean over its sequences, so long and short texts compare, and each text
below a fixed threshold is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.llm.tables import broadcast_if_small, stored
from forumlens.llm.texts import Texts, mix, read_table, text_blocks

BUCKETS = 1 << 16
MIN_RATIO = -1.0
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_DIGIT_AS_ZERO = np.arange(256, dtype=np.uint32)
_DIGIT_AS_ZERO[48:58] = 48


def sequence_buckets(texts: Texts) -> np.ndarray:
    """The bucket of the four bytes at each position; ``BUCKETS`` where they leave the document."""
    data = _DIGIT_AS_ZERO[texts.data]
    buckets = np.full(len(data), BUCKETS, np.int32)
    if len(data) > 3:
        mixed = (data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]) * np.uint32(0x9E3779B1)
        buckets[:-3] = (mixed ^ (mixed >> 15)) % BUCKETS
    for back in (1, 2, 3):
        ends = texts.offsets[1:] - back
        buckets[ends[ends >= texts.offsets[:-1]]] = BUCKETS
    return buckets


def count_sequences(documents: DataFrame) -> DataFrame:
    """Counts per bucket over ``text``, in all documents and in those marked ``trusted``.

    Each task adds up its own documents first and hands on one row per bucket.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        everywhere, trusted = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            first, marks = 0, batch.column(1).to_numpy(zero_copy_only=False)
            for block in text_blocks(batch.column(0)):
                buckets = sequence_buckets(block)
                everywhere += np.bincount(buckets, minlength=BUCKETS + 1)[:BUCKETS]
                chosen = np.repeat(marks[first:first + len(block)], np.diff(block.offsets))
                trusted += np.bincount(buckets[chosen], minlength=BUCKETS + 1)[:BUCKETS]
                first += len(block)
        seen = np.flatnonzero(everywhere)
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen), pa.array(everywhere[seen]), pa.array(trusted[seen])], ["bucket", "everywhere", "trusted"])

    return documents.select("text", "trusted").mapInArrow(
        count, "bucket long, everywhere long, trusted long").groupBy("bucket").agg(
        F.sum("everywhere").alias("everywhere"), F.sum("trusted").alias("trusted"))


def likelihood_ratios(documents: DataFrame, labels: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of each bucket: trusted text against the whole corpus.

    Trusted are all documents labelled as good quality and not toxic.  Their ids are broadcast
    if they are few enough, else the join shuffles.  There are ``BUCKETS`` rows to collect,
    whatever the size of the corpus.
    """
    good = labels.where("quality = 1 AND coalesce(toxic, 0) = 0 AND doc_id IS NOT NULL")
    ids = stored(good.select(F.col("doc_id").alias("trusted_id")).distinct(), "trusted-ids")
    marked = documents.select("doc_id", "text").join(
        broadcast_if_small(ids), F.col("doc_id") == F.col("trusted_id"), "left").select(
        "text", F.col("trusted_id").isNotNull().alias("trusted"))
    counts = np.zeros((2, BUCKETS + 1))
    for row in count_sequences(marked).collect():
        counts[:, row.bucket] = row.trusted, row.everywhere
    # Start both from the corpus' own shares, so that a bucket that was hardly seen is neutral.
    share = (counts[1] + 0.5) / (counts[1].sum() + 0.5 * BUCKETS)
    trusted = (counts[0] + 100 * share) / (counts[0].sum() + 100)
    ratios = np.log(trusted / share)
    ratios[BUCKETS] = 0
    return ratios if counts[0].sum() else np.zeros(BUCKETS + 1)


def _copies(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: is it equal to an earlier one, and is it equal to any other one?"""
    order = np.argsort(keys, kind="stable")
    equal = keys[order][1:] == keys[order][:-1]
    later, any_other = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = equal
    any_other[order[1:]] = equal
    any_other[order[:-1]] |= equal
    return later, any_other


def _count_rules(texts: Texts) -> list[np.ndarray]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each document."""
    starts, _ = texts.words
    document = texts.word_documents.astype(np.uint64)
    characters = texts.per_document(texts.in_word & ((texts.data & 0xC0) != 0x80))
    symbols = texts.per_document(_SYMBOL[texts.data])
    # Lines end at line breaks and at document ends.
    breaks = np.flatnonzero(texts.data == 10)
    begins = np.unique(np.concatenate([texts.offsets[:-1], breaks + 1]))
    begins = begins[begins < len(texts.data)]
    ends = np.append(begins[1:], len(texts.data))
    if len(begins):
        ends = ends - (texts.data[ends - 1] == 10)
    filled = np.searchsorted(starts, ends) > np.searchsorted(starts, begins)
    begins, ends = begins[filled], ends[filled]
    owner = (np.searchsorted(texts.offsets, begins, "right") - 1).astype(np.uint64)
    later, _ = _copies(mix(texts.rolling.of(begins, ends) + mix(owner * np.uint64(2) + np.uint64(1))
                           + mix((ends - begins).astype(np.uint64))))
    windows = np.zeros(len(starts), bool)
    if len(starts) > 2:
        h = texts.word_hashes
        key = mix(mix(mix(h[:-2] + document[:-2]) + h[1:-1]) + h[2:])
        inside = np.flatnonzero(document[:-2] == document[2:])
        twice = inside[_copies(key[inside])[1]]
        for ahead in range(3):
            windows[twice + ahead] = True
    return [texts.word_counts, characters, symbols, texts.per_document(later, begins),
            texts.per_document(windows, starts)]


def judge_quality(text: Column, ratios: np.ndarray) -> Column:
    """Counts and mean log-likelihood ratio of each text, as a struct.

    NULL counts as empty text, which has zeros everywhere.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "ratio"]
    ratios = ratios.astype(np.float32)

    @F.arrow_udf(f"struct<{', '.join(f'{n}: long' for n in names[:-1])}, ratio: double>")
    def run(texts: pa.Array) -> pa.Array:
        parts = [[np.zeros(0, np.int64)] * 5 + [np.zeros(0)]]
        for block in text_blocks(texts):
            buckets = sequence_buckets(block)
            length = np.maximum(block.per_document(buckets < BUCKETS), 1)
            parts.append([*_count_rules(block), block.per_document(ratios[buckets]) / length])
        return pa.StructArray.from_arrays([pa.array(np.concatenate(column)) for column in zip(*parts)], names)

    return run(text)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, base rules and verdict for every document.

    A document fails the base rules with fewer than 50 words or when over half of its words
    stand in three-word sequences that it repeats.
    """
    documents = read_table(spark, folder, "documents")
    ratios = likelihood_ratios(documents, read_table(spark, folder, "labels"))
    judged = documents.select("doc_id", judge_quality(F.col("text"), ratios).alias("q")).select("doc_id", "q.*")
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("ratio") >= MIN_RATIO)).alias("kept"), "ratio")
