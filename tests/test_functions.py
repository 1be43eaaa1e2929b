from pyspark.sql import functions as F
"""Conversion expressions against plain Python on generated text."""

import datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from kiroku.functions.numbers import implied_scale, plain_decimal
from kiroku.functions.text import chunk, pad_left, pad_right, strip_ws
from kiroku.functions.times import serial_to_timestamp, timestamp_nullable, timestamp_sentinel
from tests import brute

# Characters that legacy numbers and dates are made of, plus noise.
ALPHABET = "0123456789+-./: 　\tab１２"
texts = st.lists(st.text(alphabet=ALPHABET, max_size=14), min_size=1, max_size=300)


def dates():
    stamp = st.datetimes(min_value=datetime.datetime(1990, 1, 1), max_value=datetime.datetime(2030, 12, 31))
    return st.lists(
        st.one_of(
            stamp.map(lambda d: d.strftime("%Y/%m/%d %H:%M")),
            stamp.map(lambda d: f"{d.year}/{d.month}/{d.day} {d.hour}:{d.minute}:{d.second}"),
            stamp.map(lambda d: d.strftime("%Y/%m/%d %H:%M:%S.") + f"{d.microsecond // 1000:03d}"),
            stamp.map(lambda d: d.isoformat(sep=" ", timespec="seconds")),
            st.sampled_from(["2024/02/30 03:04", "2023/13/01 00:00", "45292.5", "", "abc", "2024-02-30 01:00"]),
            st.text(alphabet=ALPHABET, max_size=18),
        ),
        min_size=1,
        max_size=300,
    )


def run(spark, values, *exprs):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return df.select("t", *[e(df["t"]).alias(f"c{i}") for i, e in enumerate(exprs)]).collect()


@settings(max_examples=4, deadline=None)
@given(texts)
def test_numbers(spark, values):
    for r in run(
        spark, values,
        lambda c: plain_decimal(c, "decimal(9,0)", trim=True),
        lambda c: plain_decimal(c, "decimal(9,0)", trim=False),
        lambda c: implied_scale(c, 2, "decimal(11,2)", truncate=True),
        lambda c: implied_scale(c, 2, "decimal(11,2)", truncate=False),
    ):
        assert r.c0 == brute.plain(r.t, True, 9), r.t
        assert r.c1 == brute.plain(r.t, False, 9), r.t
        t = r.t.strip()
        fits = brute.DIGITS.fullmatch(t) and len(t.lstrip("+-").lstrip("0")) <= 11
        assert r.c2 == (brute.scaled(r.t, True) if fits else 0), r.t
        assert r.c3 == (brute.scaled(r.t, False) if fits else 0), r.t


@settings(max_examples=4, deadline=None)
@given(dates())
def test_timestamps(spark, values):
    for r in run(spark, values, timestamp_nullable, timestamp_sentinel, serial_to_timestamp):
        assert r.c0 == brute.ts_nullable(r.t), r.t
        assert r.c1 == brute.ts_sentinel(r.t), r.t
        assert r.c2 == (brute.serial(r.t) or datetime.datetime(1900, 1, 1)), r.t


@settings(max_examples=4, deadline=None)
@given(st.lists(st.text(max_size=40), min_size=1, max_size=200))
def test_text(spark, values):
    for r in run(spark, values, lambda c: chunk(c, 14), strip_ws, lambda c: pad_left(c, 8), lambda c: pad_right(c, 6)):
        assert r.c0 == ",".join(r.t[i:i + 14] for i in range(0, len(r.t), 14)), repr(r.t)
        assert r.c1 == brute.strip_ws(r.t), repr(r.t)
        assert r.c2 == r.t.rjust(8, "0"), repr(r.t)
        assert r.c3 == r.t.ljust(6, "0"), repr(r.t)


@settings(max_examples=4, deadline=None)
@given(dates())
def test_timestamp_profiles_helper(spark, values):
    from kiroku.functions.times import with_timestamp_profiles

    df = spark.createDataFrame([(v,) for v in values], "t string")
    for r in with_timestamp_profiles(df, "t", "n", "s").collect():
        assert r.n == brute.ts_nullable(r.t), r.t
        assert r.s == brute.ts_sentinel(r.t), r.t


def test_field_text_never_fails_a_load(spark):
    from kiroku.functions.numbers import implied_scale, plain_decimal
    from kiroku.functions.text import all_digits, name_matches
    from kiroku.functions.times import parse_iso

    rows = [("9" * 37,), ("12345\n",), ("-2024",), ("2024-03",), ("2024-03-05",), ("2024-03-05 07:08",)]
    t = F.col("t")
    got = spark.createDataFrame(rows, "t string").select(
        implied_scale(t, 2, "decimal(11,2)", truncate=True).alias("a"), implied_scale(t, 2, "decimal(11,2)", truncate=False).alias("b"),
        plain_decimal(t, "decimal(9,0)", trim=False).alias("n"), all_digits(t).alias("d"), parse_iso(t).alias("i"),
        name_matches(F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ.csv"), "abcdefghijklmnopqrstuvwxyz", r"^a.*\.csv$").alias("m"),
    ).collect()
    assert (got[0].a, got[0].b, got[0].n) == (0, 0, 0)
    assert (got[1].n, got[1].d) == (0, False)
    assert [r.i is not None for r in got] == [False, False, False, False, True, True]
    assert all(r.m for r in got)
