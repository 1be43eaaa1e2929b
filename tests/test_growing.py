"""Streams over inputs that are still arriving: growing files, and two loads side by side."""

import io
import os
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kiroku.sources import growing
from kiroku.streaming import jobs
from kiroku.tables import table


@pytest.mark.parametrize("chunk", [1, 3, 100])
def test_ranges_hold_each_line_once(chunk):
    rng = random.Random(chunk)
    for _ in range(300):
        data = bytes(rng.choices(b"ab\n", k=rng.randrange(40)))
        cuts = sorted({0, len(data), *(rng.randrange(len(data) + 1) for _ in range(3))})
        file = pa.PythonFile(io.BytesIO(data), "r")
        got = [row for a, b in zip(cuts, cuts[1:]) for row in growing.lines_ending_in(file, a, b, chunk)]
        lines = data.split(b"\n")[:-1]
        assert got == [(sum(len(x) + 1 for x in lines[:i]), line) for i, line in enumerate(lines)]


def test_appended_lines_are_delivered_once(spark, scratch):
    folder, out, checkpoint = (os.path.join(scratch, p) for p in ("in", "out", "cp"))
    # Made-up dumps, cut anywhere, also inside a character.
    whole = {"a/mst_buyer.txt": "1|農園\n\n1|農園\n".encode(), "trn_fee_x.TSV": "表\t1\n".encode("cp932") + b"\x81\nend\n", "plain.txt": b"x\n", "b/MST_late.csv": b"1\r\n2"}
    rng = random.Random(4)
    done = dict.fromkeys(whole, 0)
    for last in (False, False, False, True):
        for path, data in whole.items():
            end = len(data) if last else rng.randint(done[path], len(data))
            os.makedirs(os.path.dirname(os.path.join(folder, path)), exist_ok=True)
            with open(os.path.join(folder, path), "ab") as file:
                file.write(data[done[path] : end])
            done[path] = end
        got = jobs.stream_growing_files(spark, folder, out, checkpoint)
    assert sorted(map(tuple, got.collect())) == [
        ("a/mst_buyer.txt", 1, "mst", "buyer", "1|農園"), ("a/mst_buyer.txt", 2, "mst", "buyer", ""), ("a/mst_buyer.txt", 3, "mst", "buyer", "1|農園"),
        ("b/MST_late.csv", 1, "mst", "late", "1\r"),
        ("trn_fee_x.TSV", 1, "trn", "fee", "表\t1"), ("trn_fee_x.TSV", 2, "trn", "fee", "�"), ("trn_fee_x.TSV", 3, "trn", "fee", "end"),
    ]


def test_live_difference_over_rounds_and_restarts(spark, sf0001, scratch):
    from tests.oracle import rows

    ledger, previous = (table(spark, sf0001, name) for name in ("ledger", "ledger_prev"))
    bounds = [0, *ledger.approxQuantile("seq_no", [0.3, 0.6], 0), 1 << 40]
    for low, high in zip(bounds, bounds[1:]):
        for name, frame in (("ledger", ledger), ("ledger_prev", previous)):
            frame.filter((F.col("seq_no") >= low) & (F.col("seq_no") < high)).write.mode("append").parquet(f"{scratch}/{name}.parquet")
        got = jobs.stream_live_difference(spark, scratch, scratch + "/out", scratch + "/cp")
    first = {}
    for r in previous.collect():
        key = (r.branch, r.slip_no, r.line_no)
        first[key] = min(first.get(key, r.seq_no), r.seq_no)
    wanted = [r for r in ledger.collect() if None in (k := (r.branch, r.slip_no, r.line_no)) or first.get(k, 1 << 50) > r.seq_no]
    assert Counter((r.seq_no, r.amount) for r in got.collect()) == Counter((r.seq_no, r.amount) for r in wanted)
    assert rows(jobs.stream_live_difference(spark, sf0001).toPandas()) == rows(got.toPandas())


def test_rows_without_a_whole_key_are_always_new(spark, scratch):
    schema = "seq_no long, branch string, slip_no string, line_no int, amount decimal(11,2)"
    rows = [(5, "21", None, 1, None), (6, "21", None, 1, None), (7, "21", "a", 1, None), (7, "21", "a", 1, None), (3, "21", "a", 1, None)]
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/ledger.parquet")
    spark.createDataFrame([(1, "21", None, 1, None), (7, "21", "a", 1, None)], schema).write.parquet(f"{scratch}/ledger_prev.parquet")
    assert sorted(r.seq_no for r in jobs.stream_live_difference(spark, scratch).collect()) == [3, 5, 6]


def test_keys_share_groups_and_stay_apart(spark, scratch):
    keys = F.col("id").alias("seq_no"), F.lit("21").alias("branch"), F.col("id").cast("string").alias("slip_no"), F.lit(1).alias("line_no")
    rows = spark.range(1, 10001).select(*keys, F.lit("2.50").cast("decimal(11,2)").alias("amount"))
    rows.write.parquet(f"{scratch}/ledger_prev.parquet")
    other = F.col("seq_no") % 5000 == 0  # the same digits, but another branch and slip
    rows.select(
        "seq_no", F.when(other, "2").otherwise(F.col("branch")).alias("branch"),
        F.when(other, F.concat(F.lit("1"), "slip_no")).otherwise(F.col("slip_no")).alias("slip_no"), "line_no", "amount",
    ).write.parquet(f"{scratch}/ledger.parquet")
    got = jobs.stream_live_difference(spark, scratch, scratch + "/out", scratch + "/cp")
    assert sorted((r.seq_no, r.branch, str(r.amount)) for r in got.collect()) == [(5000, "2", "2.50"), (10000, "2", "2.50")]
    # Spark calls the function once for each group, which must not be once for each key.
    assert 0 < spark.read.format("statestore").load(scratch + "/cp").count() <= 4096
