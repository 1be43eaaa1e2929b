import random
import re

import numpy as np
import pyarrow as pa
import pytest

from kiroku.llm import near_duplicates
from kiroku.llm.components import connected_components
from kiroku.llm.shingles import shingle_sets


def plain_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_components(rows, percent=85):
    """Smallest reachable id by comparing all pairs."""
    sets = {key: plain_set(text) for key, text in rows}
    component = {key: key for key in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]) and component[a] < component[b]:
                    component[b] = component[a]
                    changed = True
    return sets, component


def made_up_texts():
    """Invented words in groups of copies with a few words changed."""
    rng = random.Random(5)
    rows = []
    for group in range(25):
        words = [f"w{rng.randrange(900)}" for _ in range(rng.choice([4, 30, 120, 300]))]
        for _ in range(rng.choice([1, 2, 6])):
            changed = list(words)
            for _ in range(rng.choice([0, 1, 2, 4])):
                changed[rng.randrange(len(changed))] = f"x{rng.randrange(900)}"
            rows.append((len(rows) * 3 + 1, " ".join(changed)))
    rows += [(500, None), (501, ""), (502, " \t\n"), (503, "One  TWO\nthree"), (504, "one two three"), (505, "É one"), (506, "é one")]
    rng.shuffle(rows)
    return rows


def test_shingles_match_plain_sets():
    texts = [t for _, t in made_up_texts()] + ["a" * 3_000_000 + " b c d e f", "x " * 900_000]
    sizes = [len(s) for s in shingle_sets(pa.array(texts))]
    assert sizes == [len(plain_set(t)) for t in texts]
    a, b = shingle_sets(pa.array(["One two THREE four five six", "one\ttwo three  four five\nsix"]))
    assert np.array_equal(a, b)


def test_components_match_all_pairs(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in rows], "doc_id long, text string, class string, id int")
    sets, component = plain_components(rows)
    got = near_duplicates.near_duplicates(docs.repartition(5)).collect()
    assert len(got) == len(rows)
    for row in got:
        assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), component[row.doc_id])
        assert row.kept == (row.doc_id == row.component_id)
    assert sum(not row.kept for row in got) > 10


def test_few_texts_in_many_partitions(spark):
    words = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join(words[:-1] + [f"x{i}"])) for i in range(5)] + [(9, "something else")]
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert {r.doc_id: r.component_id for r in got} == {0: 0, 1: 0, 2: 0, 3: 0, 4: 0, 9: 9}


@pytest.mark.parametrize("size", [50, 400_000])
def test_short_signatures_agree_as_often_as_sets(size):
    rng = np.random.default_rng(3)
    a, b, other = (rng.integers(0, 1 << 63, size).astype(np.uint64) for _ in range(3))
    near = np.concatenate([a[: size * 9 // 10], b[size * 9 // 10 :]])  # 82 percent of all elements are shared
    signed = [near_duplicates.signature(x) for x in (a, near, other)]
    assert all(s.nbytes == 2 * near_duplicates.VALUES for s in signed)
    assert np.count_nonzero(signed[0] == signed[1]) >= near_duplicates.AGREEING
    assert np.count_nonzero(signed[0] == signed[2]) <= 1


def test_crowded_region_is_cut_at_longer_prefixes(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "REGION", 8)
    same = np.tile(np.arange(near_duplicates.VALUES + 1, dtype=">u4"), (40, 1))
    ranges = list(near_duplicates._runs(same, 4))
    assert max(b - a for a, b in ranges) <= 8
    assert all(b == c + 1 for (_, b), (c, _) in zip(ranges, ranges[1:]))
    split = same.copy()
    split[20:, 9] += 1
    split[30:, 12] += 1
    assert {a for a, _ in near_duplicates._runs(split, 4)} >= {0, 20, 30}


def test_pairs_among_many_texts_with_common_boilerplate(spark):
    """Made-up texts of 60 shingles share 51; each of 300 pairs shares 56, which is 87 percent."""
    common = " ".join(f"c{i}" for i in range(55))
    rows = [(i, f"{common} " + " ".join(f"w{i}_{j}" for j in range(9))) for i in range(20_000)]
    rows += [(100_000 + i, " ".join(rows[i][1].split()[:-4] + [f"x{i}_{j}" for j in range(4)])) for i in range(300)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).filter("component_id <> doc_id").collect()
    assert {r.doc_id: r.component_id for r in got} == {100_000 + i: i for i in range(300)}


def test_missing_ids_repeated_rows_and_empty_table(spark):
    text = "one two three four five six seven"
    rows = [(None, text), (None, text), (4, text), (4, text), (2, text), (9, "other words here")]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [
        (0, 0, True), (0, 0, True), (2, 2, True), (4, 2, False), (4, 2, False), (9, 9, True)
    ]
    assert near_duplicates.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("length", [2, 3, 40])
def test_components_of_a_chain(spark, length):
    chain = [(i + 1, i) for i in range(length)] + [(100, 101), (101, 100), (7000, 7000)]
    got = connected_components(spark.createDataFrame(chain, "a long, b long").repartition(4)).collect()
    assert {r.node: r.component for r in got} == {**{i: 0 for i in range(length + 1)}, 100: 100, 101: 100}
