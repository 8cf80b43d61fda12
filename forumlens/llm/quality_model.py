"""A text quality classifier: a generalised additive model with pairwise interactions.

Each text is described by a dozen measures of its shape.  Boosting goes round the measures
in turn and adds a shallow tree on one measure at a time, so the model is one lookup table
per measure; afterwards the pairs that explain most of what is left get a table each.  A
score is the sum of table entries, one per measure and pair, turned into a probability.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.llm.samples import bounded_sample, held_out
from forumlens.llm.texts import read_table, text_blocks

MEASURES = ("log_words", "word_length", "symbols", "capitals", "exclamations", "repeated_words",
            "digits", "full_stops", "line_breaks", "other_scripts", "symbol_ends", "longest_word")
SYMBOLS = b"#*$%&|<>"
BINS = 32
PAIR_BINS = 8
PAIRS = 6
TRAINING_LABELS = 16_000
GOOD = 0.7

_TABLES = np.zeros((7, 256), bool)
for _row, _bytes in enumerate((SYMBOLS, bytes(range(65, 91)), b"!", b"0123456789", b".", b"\n", bytes(range(128, 192)))):
    _TABLES[_row, list(_bytes)] = True


def measure(texts: pa.Array) -> np.ndarray:
    """One row of ``MEASURES`` per text; an empty text has zeros."""
    rows = [np.zeros((0, len(MEASURES)))]
    for block in text_blocks(texts):
        starts, ends = block.words
        words = np.maximum(block.word_counts, 1)
        size = np.maximum(np.diff(block.offsets), 1)
        symbols, capitals, bangs, digits, stops, breaks, wide = (
            block.per_document(table[block.data]) for table in _TABLES)
        repeated = np.zeros(len(starts), bool)
        if len(starts):
            same = block.word_documents[1:] == block.word_documents[:-1]
            repeated[1:] = same & (block.word_hashes[1:] == block.word_hashes[:-1])
        length = ends - starts
        longest = np.zeros(len(block), np.int64)
        np.maximum.at(longest, block.word_documents, length)
        symbol_ends = _TABLES[0][block.data[ends - 1]]
        rows.append(np.column_stack([
            np.log1p(block.word_counts), block.per_document(length, starts) / words, symbols / words,
            capitals / size, bangs / words, block.per_document(repeated, starts) / words, digits / size,
            stops / words, breaks / words, wide / size, block.per_document(symbol_ends, starts) / words,
            np.log1p(longest)]))
    return np.concatenate(rows)


def _cut_gain(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient * gradient / (weight + 1.0)


def _shallow_tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """A step for every bin: the leaves of the best tree of ``depth`` over ordered bins."""
    total, heavy = gradient.sum(), weight.sum()
    if depth and len(gradient) > 1:
        left, left_weight = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
        gain = _cut_gain(left, left_weight) + _cut_gain(total - left, heavy - left_weight)
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > _cut_gain(total, heavy) + 1e-9:
            return np.concatenate([_shallow_tree(gradient[:cut], weight[:cut], depth - 1),
                                   _shallow_tree(gradient[cut:], weight[cut:], depth - 1)])
    return np.full(len(gradient), total / (heavy + 1.0))


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Best pair of cuts through a table of two measures: its gain and the four steps."""
    g, w = gradient.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)
    parts = [(g[:-1, :-1], w[:-1, :-1]), (g[:-1, -1:] - g[:-1, :-1], w[:-1, -1:] - w[:-1, :-1]),
             (g[-1:, :-1] - g[:-1, :-1], w[-1:, :-1] - w[:-1, :-1])]
    parts.append((g[-1, -1] - sum(p[0] for p in parts), w[-1, -1] - sum(p[1] for p in parts)))
    gain = sum(_cut_gain(*p) for p in parts)
    a, b = np.unravel_index(gain.argmax(), gain.shape)
    steps = [float(p[0][a, b] / (p[1][a, b] + 1.0)) for p in parts]
    table = np.empty_like(gradient)
    table[:a + 1, :b + 1], table[:a + 1, b + 1:], table[a + 1:, :b + 1], table[a + 1:, b + 1:] = steps
    return float(gain[a, b]), table


class AdditiveModel:
    """Lookup tables of a boosted additive model for a 0/1 label."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, cycles: int = 120, rate: float = 0.15):
        labels = np.asarray(labels, float)
        self.cuts = []
        for column in rows.T:
            # A value shared by many rows, mostly zero, gets a bin of its own.
            spread = column[column > column.min()] if len(column) else column
            cuts = np.quantile(spread, np.linspace(0, 1, BINS - 1)) if len(spread) else np.zeros(0)
            self.cuts.append(np.unique(cuts))
        self.tables = np.zeros((rows.shape[1], BINS))
        self.pairs: list[tuple[int, int]] = []
        self.pair_tables = np.zeros((0, PAIR_BINS, PAIR_BINS))
        share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
        self.base = float(np.log(share / (1 - share)))
        if not 0 < labels.sum() < len(labels):
            return
        bins = self.bins(rows)
        score = np.full(len(rows), self.base)

        def histogram(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
            chance = 1 / (1 + np.exp(-score))
            return (np.bincount(at, labels - chance, size), np.bincount(at, chance * (1 - chance), size))

        for _ in range(cycles):
            for j, at in enumerate(bins):
                step = rate * _shallow_tree(*histogram(at, BINS))
                self.tables[j] += step
                score += step[at]
        coarse = bins * PAIR_BINS // BINS
        cells = {pair: coarse[pair[0]] * PAIR_BINS + coarse[pair[1]] for pair in combinations(range(len(bins)), 2)}
        square = (PAIR_BINS, PAIR_BINS)

        def quadrants(at: np.ndarray) -> tuple[float, np.ndarray]:
            return _quadrants(*(h.reshape(square) for h in histogram(at, PAIR_BINS ** 2)))

        self.pairs = sorted(cells, key=lambda pair: (-quadrants(cells[pair])[0], pair))[:PAIRS]
        self.pair_tables = np.zeros((len(self.pairs), *square))
        for _ in range(cycles // 2):
            for k, pair in enumerate(self.pairs):
                step = rate * quadrants(cells[pair])[1]
                self.pair_tables[k] += step
                score += step.ravel()[cells[pair]]

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.array([np.searchsorted(cuts, column, "right") for cuts, column in zip(self.cuts, rows.T)],
                        np.int64).reshape(len(self.cuts), len(rows))

    def score(self, rows: np.ndarray) -> np.ndarray:
        bins = self.bins(rows)
        total = np.full(len(rows), self.base)
        for table, at in zip(self.tables, bins):
            total += table[at]
        coarse = bins * PAIR_BINS // BINS
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[coarse[a], coarse[b]]
        return 1 / (1 + np.exp(-total))


def fit_quality_model(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_LABELS) -> AdditiveModel:
    """Learn ``quality`` (0 or 1) from the texts of labelled documents that are not held out.

    At most about ``limit`` labels are used, evenly over both values; that bounds the
    broadcast of their ids and the measures that come to the driver.
    """
    known = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    sample = bounded_sample(known.select("doc_id", "quality"), "doc_id", "quality", limit)

    @F.arrow_udf("array<double>")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array(list(measure(texts)), pa.list_(pa.float64()))

    rows = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(
        "doc_id", "quality", run("text").alias("measures")).collect()
    rows.sort(key=lambda row: (row.doc_id, row.quality))
    values = np.array([row.measures for row in rows]).reshape(len(rows), len(MEASURES))
    return AdditiveModel(values, np.array([row.quality for row in rows]))


def quality_score(text: Column, model: AdditiveModel) -> Column:
    """Chance that a text is of good quality; NULL counts as empty text, which is scored too."""

    @F.arrow_udf("double")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(measure(texts)))

    return run(text)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, with a mark on those never learned from."""
    documents = read_table(spark, folder, "documents")
    model = fit_quality_model(documents, read_table(spark, folder, "labels"))
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                              quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
