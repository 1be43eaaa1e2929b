"""Numbering, sequences and cut-offs on small rows built here, including
NULL keys, ties between identical rows and groups spanning many blocks."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kiroku.operators.ordering import cut_at_sentinel, dense_sequence, number_within


def test_number_within_blocks_and_previous(spark):
    rows = [("a", i, f"v{i}") for i in range(1, 30)] + [("b", 5, None), ("b", 9, "x"), (None, 1, "n"), ("c", None, "z")]
    df = spark.createDataFrame(rows, "g string, n int, v string")
    for block in (1, 4, 1000):
        out = {(r.g, r.n): (r.seq_no, r.prev_v) for r in number_within(df, ["g"], "n", block_rows=block, previous=["v"]).collect()}
        assert len(out) == len(rows)
        assert out[("a", 1)] == (1, None)
        assert out[("a", 29)] == (29, "v28")
        assert out[("b", 5)] == (1, None) and out[("b", 9)] == (2, None)
        assert out[(None, 1)] == (1, None)
        assert out[("c", None)][0] == 1


def test_number_within_keeps_null_previous_values(spark):
    df = spark.createDataFrame([("a", 1, None), ("a", 2, "y")], "g string, n int, v string")
    got = {r.n: r.prev_v for r in number_within(df, ["g"], "n", block_rows=1, previous=["v"]).collect()}
    assert got == {1: None, 2: None}


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_dense_sequence_gap_free_and_partition_independent(spark, parts):
    rows = [(i % 5 if i % 7 else None, f"s{i % 11}", i) for i in range(200)]
    df = spark.createDataFrame(rows, "p int, s string, id int")
    order = [F.col("p").asc_nulls_first(), F.col("s"), F.col("id")]
    got = dense_sequence(df, order, base=100, partitions=parts).collect()
    seqs = sorted(r.seq_no for r in got)
    assert seqs == list(range(101, 301))
    expect = sorted(rows, key=lambda r: ((r[0] is not None, r[0] or 0), r[1], r[2]))
    by_id = {r.id: r.seq_no for r in got}
    assert [by_id[r[2]] for r in expect] == list(range(101, 301))


def test_cut_at_sentinel_without_and_with_stop(spark):
    rows = [("w1", i, "300" if i == 6 else "x") for i in range(1, 10)] + [("w2", i, "x") for i in range(1, 5)]
    df = spark.createDataFrame(rows, "f string, r int, a string")
    out = sorted((x.f, x.r) for x in cut_at_sentinel(df, ["f"], "r", F.col("a") == "300", 3).collect())
    assert out == [("w1", 4), ("w1", 5), ("w2", 4)]



@settings(max_examples=6, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(0, 400), st.sampled_from(["x", "y", None])), max_size=300),
    st.integers(1, 50),
)
def test_number_within_matches_python(spark, raw, block):
    # Keep one row per (group, order) so the order is total within a group.
    rows = list({(g, n): (g, n, v) for g, n, v in raw}.values())
    if not rows:
        return
    df = spark.createDataFrame(rows, "g string, n int, v string")
    got = {(r.g, r.n): (r.seq_no, r.prev_v) for r in number_within(df, ["g"], "n", block_rows=block, previous=["v"]).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: r[1])
        for i, (gg, n, _v) in enumerate(members):
            expected[(gg, n)] = (i + 1, members[i - 1][2] if i else None)
    assert got == expected


def test_empty_inputs(spark):
    empty = spark.createDataFrame([], "g string, n int, v string")
    assert number_within(empty, ["g"], "n", previous=["v"]).count() == 0
    assert dense_sequence(empty, [F.col("n")], base=5).count() == 0
    assert cut_at_sentinel(empty, ["g"], "n", F.col("v") == "x", 3).count() == 0
