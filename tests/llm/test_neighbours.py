"""Nearest vectors against brute force, with hot and odd vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from forumlens.llm import neighbours


def test_recall_scores_and_ties(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 100)
    monkeypatch.setattr(neighbours, "LEAF_ROWS", 50)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 8))
    vectors = centres[rng.integers(0, 20, 1500)] + 0.3 * rng.normal(size=(1500, 8))
    vectors[::3] = vectors[0]  # a third of all rows are equal
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9050, [0.0] * 8), (9100, [float("nan")] + [1.0] * 7), (9150, [None] * 8), (9200, [1.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(df, F.col("vec_id") % 50 == 0).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 1500, 50):
        got = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        score = (unit @ unit[query]).round(12)
        score[query] = -2
        want = np.lexsort((np.arange(1500), -score))[:5]
        hits += len({r.vec_id for r in got} & set(want.tolist()))
        assert [r["rank"] for r in got] == [1, 2, 3, 4, 5]
        assert np.allclose([r.score for r in got], unit[[r.vec_id for r in got]] @ unit[query])
        if query % 3 == 0:
            assert [r.vec_id for r in got] == want.tolist()
    assert hits >= 0.9 * 5 * 30 and {r.query_id for r in found} == set(range(0, 1500, 50))


def test_few_and_no_vectors(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [0.0, 1.0])], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(df, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [1, 2]
    assert neighbours.nearest_neighbours(df.where("vec_id < 0"), F.lit(True)).count() == 0
