"""Tag rules against all subsets of each question's tags."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from forumlens.plans.tags import tag_association_rules


def test_rules_of_every_size_and_on_both_bounds(spark):
    rng = random.Random(1)
    pool = [f"t{i}" for i in range(9)]
    questions = [rng.sample(pool, rng.randint(1, 7)) for _ in range(300)] + [["x", "y"]] * 2 + [["x"]] * 8 + [["a.1", "Ä"]] * 90
    rows = [(1, "".join(f"<{tag}>" for tag in tags + tags[:1])) for tags in questions]
    rows += [(1, None), (1, ""), (1, "<>"), (2, "<x><y>")]
    found = tag_association_rules(spark.createDataFrame(rows, "PostTypeId int, Tags string")).collect()
    counts = Counter(part for tags in questions for size in range(1, 8) for part in combinations(sorted(tags), size))
    want = {}
    for part, n in counts.items():
        for one in part:
            given = tuple(t for t in part if t != one)
            # 0.5 % of 400 questions are 2, which x and y reach exactly, as 2 of 10 is exactly 20 %.
            if given and n * 1000 >= 5 * len(questions) and n * 5 >= counts[given]:
                want["".join(f"<{t}>" for t in given), one] = (n, n / 400, n / counts[given], n * 400 / counts[given] / counts[one,])
    assert len(questions) == 400 and ("<x>", "y") in want and max(key[0].count("<") for key in want) >= 5
    assert len(found) == len(want)
    for r in found:
        n, support, confidence, lift = want[r.Antecedent, r.Consequent]
        assert r.Questions == n and abs(r.Support - support) + abs(r.Confidence - confidence) + abs(r.Lift - lift) < 1e-9


def test_no_questions(spark):
    assert tag_association_rules(spark.createDataFrame([(2, "<a>")], "PostTypeId int, Tags string")).count() == 0
