import random
from collections import Counter

import pytest

from kiroku.llm import hard_negatives
from kiroku.llm.hard_negatives import hard_negatives as mined

SCHEMA = "vec_id long, label int, embedding array<double>, score string, row int"


def brute(rows, every, n_positives, n_negatives, least, most):
    """The definition, over all pairs."""
    rows = {(i, label, tuple(v)) for i, label, v in rows if None not in (i, label, v) and v and all(x is not None and abs(x) < float("inf") for x in v)}
    product = lambda a, b: int(sum(x * y for x, y in zip(a[2], b[2])))
    found = []
    for anchor in rows:
        if anchor[0] % every:
            continue
        scored = sorted((-product(anchor, r), r[0], r[1]) for r in rows if r[0] != anchor[0] and len(r[2]) == len(anchor[2]))
        for minus, positive, _ in [s for s in scored if s[2] == anchor[1]][:n_positives]:
            inside = [s for s in scored if s[2] != anchor[1] and least * -minus <= 100 * -s[0] <= most * -minus]
            found += [(anchor[0], positive, n, s[1], -minus, -s[0]) for n, s in enumerate(inside[:n_negatives], 1)]
    return Counter(found)


@pytest.mark.parametrize("block, values, settings", [
    (8192, 200, {}), (16, 200, {}), (16, 2, {}), (16, 50, {"n_positives": 2, "n_negatives": 3, "least": -50, "most": 100}),
])
def test_matches_all_pairs(spark, monkeypatch, block, values, settings):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "GROUP", 3)
    rng = random.Random(values)
    rows = [(i, rng.choice([0, 0, 1, 2]), [float(rng.randint(-values, values)) for _ in range(20)]) for i in range(150)]
    rows += [(200 + i, i % 2, [float(rng.randint(-9, 9)) for _ in range(3)]) for i in range(20)]
    rows += rows[:30] * 3 + [(None, 1, [1.0] * 20), (300, None, [1.0] * 20), (310, 1, None), (320, 1, []), (330, 1, [None] * 20), (340, 1, [float("nan")] * 20)]
    frame = spark.createDataFrame([(*r, "old", 0) for r in rows], SCHEMA)
    got = mined(frame, (frame.vec_id % 10) == 0, **settings)
    full = {"n_positives": 5, "n_negatives": 10, "least": 30, "most": 90} | settings
    assert Counter(map(tuple, got.collect())) == brute(rows, 10, *full.values())


def test_few_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mined(none, none.vec_id % 10 == 0).count() == 0
    one = spark.createDataFrame([(0, 1, [1.0], "", 0), (1, 1, [2.0], "", 0)], SCHEMA)
    assert mined(one, one.vec_id % 10 == 0).count() == 0
