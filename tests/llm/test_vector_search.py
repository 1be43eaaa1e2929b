import numpy as np
import pytest
from pyspark.sql import functions as F

from kiroku.llm import code_search, vector_search


def made_up_vectors(clustered):
    rng = np.random.default_rng(4)
    rows = rng.normal(size=(600, 16))
    if clustered:
        rows = rows * 0.05 + np.repeat(rng.normal(size=(6, 16)), 100, axis=0)
    rows[100:400] = rows[100]  # a common vector
    return {i * 2: row for i, row in enumerate(np.float32(rows).astype(float))}


@pytest.mark.parametrize("clustered", [False, True])
def test_products_match_brute_force(spark, monkeypatch, clustered):
    monkeypatch.setattr(vector_search, "WINDOW", 16)
    monkeypatch.setattr(vector_search, "BLOCK", 64)
    monkeypatch.setattr(vector_search, "GROUP", 4)
    vectors = made_up_vectors(clustered)
    odd = [(1, None), (3, [0.0] * 16), (5, [float("nan")] * 16), (7, [None] * 16), (None, [1.0] * 16), (9, [1.0]), (11, [float("inf")] + [1.0] * 15), (13, [])]
    rows = [(i, v.tolist(), "x") for i, v in vectors.items()] + [(i, v, "x") for i, v in odd] + [(0, vectors[0].tolist(), "y")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, query string").repartition(5)
    got = {}
    for r in vector_search.largest_products(df, F.col("vec_id") % 20 == 0, k=7).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, round(r.score, 9)))
    assert sorted(got) == [i for i in vectors if i % 20 == 0]
    for query, found in got.items():
        scores = {i: (v * vectors[query]).sum() for i, v in vectors.items() if i != query}
        best = sorted(scores, key=lambda i: (-scores[i], i))[:7]
        assert found == [(n, i, round(scores[i], 9)) for n, i in enumerate(best, 1)]


def test_repeated_rows_take_no_places(spark):
    vectors = made_up_vectors(False)
    rows = [(i, v.tolist()) for i, v in vectors.items()] * 2 + [(40, vectors[40].tolist())] * 30
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in vector_search.largest_products(df, F.col("vec_id") % 20 == 0, k=7).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    for query, found in got.items():
        scores = {i: round((v * vectors[query]).sum(), 9) for i, v in vectors.items() if i != query}
        assert found == sorted(scores, key=lambda i: (-scores[i], i))[:7]


def test_hilbert_neighbours_touch():
    grid = np.array(np.meshgrid(range(8), range(8), range(8))).reshape(3, -1).T
    keys = vector_search.hilbert_keys(grid, bits=3)
    assert sorted(keys) == list(range(512))
    steps = np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1)
    assert (steps == 1).all()


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0]), (2, [2.0, 1.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in vector_search.largest_products(df, F.col("vec_id") == 0).collect()] == [(0, 1, 2, 4.0)]
    assert vector_search.largest_products(df.limit(0), F.col("vec_id") == 0).count() == 0
    codes = code_search.sign_codes(df)
    assert code_search.nearest_codes(codes, F.col("id") == 0, bits=8).count() == 1
    assert code_search.nearest_codes(codes.limit(0), F.col("id") == 0, bits=8).count() == 0


def test_codes_match_brute_force(spark):
    rng = np.random.default_rng(6)
    codes = {i: int(c) for i, c in enumerate(rng.integers(0, 1 << 12, 300))}
    codes.update({i: 77 for i in range(100, 200)})  # a common code
    codes[0] = (1 << 12) - 1
    rows = [*codes.items(), (0, codes[0]), (None, 5), (900, None)]
    df = spark.createDataFrame(rows, "id long, code long").repartition(3)
    got = {}
    for r in code_search.nearest_codes(df, F.col("id") % 20 == 0, k=6, bits=12).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.rank, r.distance, r.vec_id))
    assert len(got) == 15
    for query, found in got.items():
        best = sorted(((codes[query] ^ c).bit_count(), i) for i, c in codes.items() if i != query)[:6]
        assert found == [(n, *x) for n, x in enumerate(best, 1)]


def test_sign_codes_depend_on_vectors_only(spark):
    v = [0.5, -1.0, 2.0]
    df = spark.createDataFrame([(1, v), (2, [10 * x for x in v]), (3, [-x for x in v]), (4, None), (5, [None]), (6, [])], "vec_id long, embedding array<double>")
    got = {r.id: r.code for r in code_search.sign_codes(df.repartition(3)).collect()}
    assert set(got) == {1, 2, 3}
    assert got[1] == got[2] and got[1] ^ got[3] == (1 << 32) - 1
