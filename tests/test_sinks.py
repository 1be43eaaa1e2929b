"""Outputs written by the jobs: bytes, names, routes and reload behaviour."""

import datetime
import glob
import os

import pytest
from pyspark.sql import functions as F

from kiroku.plans import crosswalks, extracts, ledger
from kiroku.sinks import files
from kiroku.sinks.tables import replace_rows
from kiroku.tables import table
from tests.oracle import rows

NOW = datetime.datetime(2024, 5, 20, 21, 0, 0)


def part_bytes(folder):
    data = b""
    for p in sorted(glob.glob(os.path.join(folder, "**", "part-*"), recursive=True)):
        with open(p, "rb") as fh:
            data += fh.read()
    return data


def test_write_delimited_bytes(spark, sf001, scratch):
    out = os.path.join(scratch, "tsv")
    lines = ledger.write_delimited(spark, sf001, out=out)
    data = part_bytes(out)
    assert data.endswith(b"\r\n")
    text = data.decode("cp932")
    assert sorted(text.split("\r\n")[:-1]) == sorted(r.line for r in lines.collect())
    assert "\tnull\t" in text


def test_dump_and_rewrite_keep_file_names_and_order(spark, sf001, scratch):
    out = os.path.join(scratch, "dump")
    lines = ledger.dump_tables(spark, sf001, out=out)
    ledger.dump_tables(spark, sf001, out=out)
    got = part_bytes(os.path.join(out, "trn_sales.txt")).decode("utf-8").split("\n")[:-1]
    assert got == [r.line for r in lines.orderBy("seq_no").collect()]

    out = os.path.join(scratch, "rewrite")
    result = extracts.rewrite_files(spark, sf001, out=out).toPandas()
    for (d, name), part in result.groupby(["file_dir", "file_name"]):
        with open(os.path.join(out, d, name), "rb") as fh:
            written = fh.read().decode("cp932").split("\r\n")[:-1]
        assert written == list(part.sort_values("line_no")["line"])


def test_reload_by_file_twice_equals_once(spark, sf001, scratch):
    target = os.path.join(scratch, "prev")
    prev = table(spark, sf001, "ledger_prev")
    replace_rows(prev, target, ["file_name"], prev)
    ledger.reload_by_file(spark, sf001, target=target)
    once = rows(spark.read.parquet(target).select("seq_no", "file_name", "amount").toPandas())
    ledger.reload_by_file(spark, sf001, target=target)
    twice = rows(spark.read.parquet(target).select("seq_no", "file_name", "amount").toPandas())
    assert once == twice
    expect = ledger.reload_by_file(spark, sf001).select("seq_no", "file_name", "amount")
    assert once == rows(expect.toPandas())


def test_reloads_keep_to_a_fixed_number_of_folders(spark, scratch):
    target = os.path.join(scratch, "t")
    frame = lambda rows: spark.createDataFrame(rows, "file string, n int, more string")
    first = frame([(f"f{i}", i, None) for i in range(300)] + [(None, -1, None)])
    replace_rows(first, target, ["file"], first, buckets=8)
    folders = {f for f in os.listdir(target) if f[0] not in "._"}
    assert len(folders) == 8
    # Of three files one is new, one has other rows, and one has none left.
    reloaded = frame([("f7", 0, ""), ("f8", 0, ""), ("new", 0, ""), (None, 0, "")])
    for _ in range(2):
        replace_rows(frame([("f7", 70, "x"), ("f7", 71, "x"), ("new", 1, "y")]), target, ["file"], reloaded)
        got = {tuple(r) for r in spark.read.parquet(target).select("file", "n", "more").collect()}
        kept = {(f"f{i}", i, None) for i in range(300) if i not in (7, 8)} | {(None, -1, None)}
        assert got == kept | {("f7", 70, "x"), ("f7", 71, "x"), ("new", 1, "y")}
        assert {f for f in os.listdir(target) if f[0] not in "._"} == folders
    replace_rows(first.limit(0), target, ["file"], spark.read.parquet(target))
    assert [r.n for r in spark.read.parquet(target).collect()] == [-1]
    first.write.parquet(os.path.join(scratch, "other"))
    with pytest.raises(ValueError):
        replace_rows(first, os.path.join(scratch, "other"), ["file"], first)


def test_emptied_files_lose_their_rows(spark, scratch):
    # A made-up shipment file that is delivered again with its end-of-file line only.
    line = "21,1,2024/03/01 10:00,1,00,10001,name,00001,5,100,500,"
    schema = "file_dir string, file_name string, line_no int, raw binary"
    for texts in ({"I34_240301.csv": [line, "\x1a"], "I34_240302.csv": [line, "\x1a"]}, {"I34_240301.csv": ["\x1a"]}):
        rows = [("src/", name, i + 1, bytearray(text.encode())) for name, lines in texts.items() for i, text in enumerate(lines)]
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(os.path.join(scratch, "extract_lines.parquet"))
        got = extracts.load_shipment_lines(spark, scratch, now=NOW, target=os.path.join(scratch, "t"))
    assert [r.file_path for r in got.collect()] == ["src/I34_240302.csv"]


def test_shipment_target_keeps_other_files(spark, sf001, scratch):
    target = os.path.join(scratch, "trn_shipment")
    extracts.load_shipment_lines(spark, sf001, now=NOW, target=target)
    first = spark.read.parquet(target).count()
    extracts.load_shipment_lines(spark, sf001, now=NOW, target=target, failures=os.path.join(scratch, "failed"))
    assert spark.read.parquet(target).count() == first
    from tests import brute

    bad = 0
    for r in brute.kept(sf001, r"^I34_.*\.csv$"):
        q = brute.get(r["line"].split(","), 8).strip()
        bad += bool(q) and not brute.PLAIN.fullmatch(q)
    assert spark.read.parquet(os.path.join(scratch, "failed")).filter("column = 'quantity'").count() == bad


def test_exports_one_folder_per_route(spark, sf001, scratch):
    out = os.path.join(scratch, "export")
    routed = ledger.export_by_branch(spark, sf001, out=out)
    routes = sorted(os.path.basename(p) for p in glob.glob(os.path.join(out, "route=*")))
    assert routes == sorted(f"route={r[0]}" for r in routed.select("route").distinct().collect())
    out = os.path.join(scratch, "history")
    hist = ledger.export_history(spark, sf001, out=out)
    assert hist.count() == len(part_bytes(out).decode("utf-8").splitlines())


def test_crosswalk_append_continues_sequence(spark, sf001, scratch):
    target = os.path.join(scratch, "crosswalk")
    first = crosswalks.consolidate_crosswalks(spark, sf001, target=target).count()
    crosswalks.consolidate_crosswalks(spark, sf001, target=target)
    seqs = sorted(r[0] for r in spark.read.parquet(target).select("seq_no").collect())
    assert seqs == list(range(1, 2 * first + 1))


def test_rejects_and_write_table(spark, sf001, scratch):
    rejects = os.path.join(scratch, "rejects")
    out = crosswalks.convert_codes_with_rejects(spark, sf001, rejects=rejects)
    assert spark.read.parquet(rejects).count() == out.filter(F.col("status") == "error").count()
    target = os.path.join(scratch, "sales")
    ledger.write_table(spark, sf001, target=target)
    n = ledger.write_table(spark, sf001, target=target).count()
    assert n == table(spark, sf001, "ledger").count()
    assert ledger.write_table(spark, sf001, target=target, truncate=False).count() == 2 * n


def test_dump_and_copy_listed_tables(spark, sf001, scratch):
    out = os.path.join(scratch, "dumps")
    ledger.dump_listed_tables(spark, sf001, {"ledger": "trn_sales", "ledger_prev": "trn_sales_prev"}, out)
    for name, stem in (("ledger", "trn_sales"), ("ledger_prev", "trn_sales_prev")):
        text = part_bytes(os.path.join(out, f"{stem}.txt")).decode("utf-8").splitlines()
        assert len(text) == table(spark, sf001, name).count()
    target = os.path.join(scratch, "copies")
    ledger.copy_listed_tables(spark, sf001, {"ledger": "trn_sales"}, target)
    copied = spark.read.parquet(os.path.join(target, "trn_sales"))
    assert "seq_no" not in copied.columns
    assert rows(copied.toPandas()) == rows(ledger.copy_tables(spark, sf001).toPandas())


def test_named_files_keep_all_lines_whatever_the_session_splits(spark, scratch):
    lines = spark.range(10).selectExpr("'a/b.csv' f", "id n", "'line ' || id line")
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "3")
    try:
        files.write_named_files(lines, scratch + "/named", "f", "n")
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    assert open(scratch + "/named/a/b.csv").read().splitlines() == [f"line {i}" for i in range(10)]
