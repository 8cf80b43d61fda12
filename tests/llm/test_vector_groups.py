"""Near-duplicate vectors against all pairs, with crowded, equal and odd vectors."""

from __future__ import annotations

import numpy as np

from forumlens.llm import vector_groups


def brute_force(vectors, least):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= least
    np.fill_diagonal(linked, True)
    label = np.arange(len(vectors))
    while True:
        lower = np.where(linked, label[None, :], len(vectors)).min(1)
        if (lower == label).all():
            return linked.sum(1) - 1, label
        label = lower


def test_links_and_components_of_all_rows(spark, monkeypatch):
    monkeypatch.setattr(vector_groups, "BLOCK_ROWS", 60)
    monkeypatch.setattr(vector_groups, "INTERVAL", 16)
    monkeypatch.setattr(vector_groups, "FAN_OUT", 3)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 12))
    vectors = centres[rng.integers(0, 40, 1200)] + rng.choice([0.05, 0.3, 0.6], (1200, 1)) * rng.normal(size=(1200, 12))
    vectors[::3] = vectors[5]  # a third of all rows are equal
    vectors[1] = 3e200 * vectors[2]  # only the direction counts
    links, labels = brute_force(np.where(np.abs(vectors) > 1e100, vectors / 1e200, vectors), 0.9)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 12, [float("nan")] + [1.0] * 11, [None] * 12, [1.0], []]
    rows += [(5000 + i, v, 1) for i, v in enumerate(odd)] + [(None, vectors[5].tolist(), 1)]
    found = vector_groups.vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>, copies int")).collect()
    assert len(found) == len(rows)
    assert {(r.vec_id, r.n_links, r.component_id) for r in found} == \
        {(i, int(links[i]), int(labels[i])) for i in range(1200)} | {(5000 + i, 0, 5000 + i) for i in range(6)} | {(None, 0, None)}


def test_distant_blocks_are_skipped(spark):
    boxes = [(i, [float(i), 0.0], [i + 0.9, 0.5]) for i in range(30)]
    frame = spark.createDataFrame(boxes, "block int, low array<double>, high array<double>")
    found = {tuple(row) for row in vector_groups.near_blocks(frame, 0.2 ** 2).collect()}
    assert found == {(i, j) for i in range(30) for j in (i, i + 1) if j < 30}


def test_one_vector_and_none(spark):
    frame = spark.createDataFrame([(3, [1.0, 0.0])], "vec_id long, embedding array<float>")
    assert [tuple(row) for row in vector_groups.vector_groups(frame).collect()] == [(3, 0, 3)]
    assert vector_groups.vector_groups(frame.where("vec_id < 0")).count() == 0
