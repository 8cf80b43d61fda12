"""The stored history gives back every export it was built from."""

from __future__ import annotations

import random
from datetime import date

import pytest

from forumlens.plans.history import merge_export, merged_dates, read_as_of, read_history

SCHEMA = "Id bigint, Name string, Score bigint"


def test_every_export_can_be_read_again(spark, scratch):
    rng = random.Random(3)
    exports = {date(2024, month, 1): sorted(
        ((i, rng.choice(["a", "b", None]), rng.choice([1, None])) for i in range(40) if rng.random() < 0.8), key=repr)
        for month in range(1, 6)}
    folder = f"{scratch}/history"
    for day, rows in exports.items():
        frame = spark.createDataFrame(rows, SCHEMA)
        assert merge_export(frame, day, folder)
        before = sorted(map(repr, read_history(spark, folder).collect()))
        assert not merge_export(frame, day, folder)
        assert sorted(map(repr, read_history(spark, folder).collect())) == before
    for day, rows in exports.items():
        assert sorted(map(tuple, read_as_of(spark, folder, day).collect()), key=repr) == rows
    history = read_history(spark, folder).orderBy("Id", "ValidFrom").collect()
    for one, two in zip(history, history[1:]):
        if one.Id == two.Id:
            assert one.ValidTo <= two.ValidFrom and (one.ValidTo < two.ValidFrom or one[1:3] != two[1:3])


def test_late_exports_are_refused_and_repeated_rows_count_once(spark, scratch):
    frame = spark.createDataFrame([(1, "a", 2), (1, "a", 2)], SCHEMA)
    merge_export(frame, date(2024, 2, 1), f"{scratch}/h")
    with pytest.raises(ValueError, match="too late"):
        merge_export(frame, date(2024, 1, 1), f"{scratch}/h")
    assert merged_dates(spark, f"{scratch}/h") == [date(2024, 2, 1)]
    assert [tuple(r) for r in read_history(spark, f"{scratch}/h").collect()] == [(1, "a", 2, date(2024, 2, 1), None)]
    merge_export(frame.where("Id < 0"), date(2024, 3, 1), f"{scratch}/h")
    assert [r.ValidTo for r in read_history(spark, f"{scratch}/h").collect()] == [date(2024, 3, 1)]
    with pytest.raises(FileNotFoundError):
        read_history(spark, f"{scratch}/none")
