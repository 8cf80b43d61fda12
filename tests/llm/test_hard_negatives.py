"""Hard negatives against a plain search of all rows."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import functions as F

from forumlens.llm import hard_negatives


def brute_force(ids, labels, vectors, anchors):
    found = []
    for a in anchors:
        score = vectors @ vectors[a]
        order = np.lexsort((ids, -score))
        for p in [i for i in order if labels[i] == labels[a] and ids[i] != ids[a]][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            found += [(ids[a], ids[p], rank + 1, ids[n], score[p], score[n]) for rank, n in enumerate(fits[:10])]
    return sorted(tuple(map(int, row)) for row in found)


def test_same_rows_as_a_search_of_everything(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 40)
    monkeypatch.setattr(hard_negatives, "FILE_ROWS", 300)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 7)
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(9, 10))
    vectors = centres[rng.integers(0, 9, 900)] + 0.4 * rng.normal(size=(900, 10))
    vectors[::3] = vectors[4]  # many ties
    vectors[8] = 0
    labels = rng.integers(0, 4, 900)
    labels[100] = 77  # alone with its label
    rows = [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(vectors, labels))]
    odd = [(1000, None, 1), (1020, [float("inf")] * 10, 1), (1040, [None] * 10, 1), (1060, [1.0] * 10, None), (None, [1.0] * 10, 1)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    found = hard_negatives.hard_negatives(frame, F.col("vec_id") % 20 == 0)
    want = brute_force(np.arange(900), labels, np.floor(256 * vectors).astype(np.int64), range(0, 900, 20))
    assert len(want) > 1000 and sorted(map(tuple, found.collect())) == want


def test_large_numbers_and_no_rows(spark):
    frame = spark.createDataFrame([(0, [2.0 ** 20, 1.0], 1), (1, [2.0 ** 20, 3.0], 1), (2, [2.0 ** 19, 5.0], 2)],
                                  "vec_id long, embedding array<double>, label int")
    (row,) = hard_negatives.hard_negatives(frame, F.col("vec_id") == 0).collect()
    assert tuple(row) == (0, 1, 1, 2, 2 ** 56 + 3 * 2 ** 16, 2 ** 55 + 5 * 2 ** 16)
    assert hard_negatives.hard_negatives(frame.where("vec_id < 0"), F.lit(True)).count() == 0


def test_curve_visits_every_cell_and_only_moves_to_neighbours():
    for axes, bits in ((2, 3), (3, 2), (4, 2)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=axes)))
        place = hard_negatives.hilbert_index(cells, bits)
        assert sorted(place.tolist()) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(1) == 1).all()
