"""Operators against brute force on random small tables with NULLs and repeated rows."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forumlens.operators.compare import table_diff
from forumlens.operators.ranking import argmax_per_group, top_k_per_group

ROWS = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 4)), st.sampled_from([None, "a", "b", "B"])),
                max_size=25)
FAST = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@FAST
@given(left=ROWS, right=ROWS)
def test_table_diff_is_the_multiset_difference(spark, left, right):
    schema = "k int, v string"
    got = Counter((r.k, r.v, r.side) for r in table_diff(spark.createDataFrame(left, schema),
                                                          spark.createDataFrame(right, schema)).collect())
    lc, rc = Counter(left), Counter(right)
    expected = Counter()
    for row in set(lc) | set(rc):
        if lc[row] > rc[row]:
            expected[(*row, "left")] = lc[row] - rc[row]
        elif rc[row] > lc[row]:
            expected[(*row, "right")] = rc[row] - lc[row]
    assert got == expected


@FAST
@given(rows=st.lists(st.tuples(st.sampled_from(["x", "y", "z"]), st.integers(0, 50), st.integers(-3, 3)),
                     max_size=40, unique_by=lambda r: r[1]))
def test_top_k_per_group_matches_sorting(spark, rows):
    df = spark.createDataFrame(rows, "g string, id int, v int")
    got = sorted((r.g, r.Rank, r.id) for r in
                 top_k_per_group(df, ["g"], [F.desc("v"), F.asc("id")], 3).collect())
    expected = []
    for g in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:3]
        expected += [(g, rank, r[1]) for rank, r in enumerate(ordered, start=1)]
    assert got == sorted(expected)


@FAST
@given(rows=st.lists(st.tuples(st.sampled_from(["x", "y"]), st.sampled_from([None, "a", "b", "c"]),
                               st.integers(0, 5)), max_size=20))
def test_best_label_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "g string, name string, n int")
    got = {r.g: (r.name, r.n) for r in argmax_per_group(df, ["g"], "n", "name").collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        best = max(r[2] for r in rows if r[0] == g)
        names = [r[1] for r in rows if r[0] == g and r[2] == best]
        expected[g] = (min(names, key=lambda n: (n is None, n or "")), best)
    assert got == expected
