"""The manifest load on made-up files."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from kiroku.plans import extracts, manifest
from kiroku.tables import table

NOW = datetime.datetime(2024, 5, 20, 21, 0)
ENTRY = "entry_id long, kind string, table_name string, files string, dir string, mode string"
COLUMN = "column_id long, table_name string, position int, column_name string, data_type string, length int, num_scale int"
LINE = "file_dir string, file_name string, line_no int, raw binary"


def write_root(spark, root, entries, columns, files):
    lines = [(path.rpartition("/")[0] + "/", path.rpartition("/")[2], i + 1, bytearray(line.encode("cp932"))) for path, text in files.items() for i, line in enumerate(text)]
    columns = [(i, *c) for i, c in enumerate(columns)]
    for name, rows, schema in (("load_manifest", entries, ENTRY), ("table_columns", columns, COLUMN), ("master_lines", lines, LINE), ("extract_lines", [], LINE)):
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{root}/{name}.parquet")


COLUMNS = [
    ("mst_m03", 1, "M03_ITEM", "character varying", 5, 0), ("mst_m03", 2, "M03_PRICE", "numeric", 9, 2),
    ("plan", 1, "QTY", "numeric", 9, 1), ("plan", 2, "AT", "timestamp without time zone", 0, 0), ("plan", 3, "YEAR", "character varying", 4, 0),
]


@pytest.fixture()
def root(spark, scratch):
    entries = [
        (1, "M03", "mst_m03", "M03.csv,m03.CSV,M03b.csv", "a/", "ADD_SEQ"),
        (2, "k39", "plan", "K39H2403.csv", "a/", "add_seq_and_date"),
        (3, "K39", "plan", "K39H2404.csv", "a/", "ADD_SEQ_AND_DATE"),
        (4, "K39", "nowhere", "K39H2404.csv", "a/", "ADD_SEQ"),
        (5, "M03", "mst_m03", "M03c.csv", "a/", "ADD_SEQ_AND_JOIN_DAYS"),
    ]
    files = {
        "a/M03.csv": ["1,12345", "2,-1250,extra", "", "\x1a"], "a/d/M03c.csv": ["3,x"], "a/d/M03b.csv": ["4,1"],
        "a/K39H2403.csv": ["1.25,2024/03/01 10:00", " 7 ,bad,1999"], "a/k39h2404.csv": ["99999999999,"],
    }
    write_root(spark, scratch, entries, COLUMNS, files)
    return scratch


def test_report_and_tables(spark, root):
    for _ in range(2):  # loading twice equals loading once
        report = manifest.ingest_manifest(spark, root, target_root=root + "/db", now=NOW)
        assert sorted(map(tuple, report.collect())) == [
            (1, "mst_m03", "a/M03.csv", "loaded", 3, ""), (1, "mst_m03", "a/M03b.csv", "missing", 0, ""),
            (2, "plan", "a/K39H2403.csv", "loaded", 2, "2023"), (3, "plan", "a/k39h2404.csv", "loaded", 1, "2024"),
            (4, "nowhere", "a/K39H2404.csv", "no_table", 0, ""), (5, "mst_m03", "a/d/M03c.csv", "loaded", 1, ""),
        ]
        items = spark.read.parquet(root + "/db/mst_m03").select("file_path", "seq_no", "M03_ITEM", F.col("M03_PRICE").cast("string")).collect()
        assert sorted(map(tuple, items)) == [("a/M03.csv", 1, "1", "123.00"), ("a/M03.csv", 2, "2", "-12.00"), ("a/M03.csv", 3, "", "0.00"), ("a/d/M03c.csv", 1, "3", "0.00")]
        assert spark.read.parquet(root + "/db/plan").count() == 3
        failed = spark.read.parquet(root + "/db/plan_failures").collect() + spark.read.parquet(root + "/db/mst_m03_failures").collect()
        assert sorted((r["column"], r.raw) for r in failed) == [("M03_PRICE", "x"), ("QTY", "99999999999")]


def test_a_load_by_year_replaces_only_its_years(spark, root):
    manifest.ingest_manifest(spark, root, target_root=root + "/db", now=NOW)
    only = table(spark, root, "load_manifest").filter("entry_id = 3")
    lines = manifest.manifest_lines(spark, root).withColumn("raw", F.encode(F.lit("5"), "utf-8"))
    manifest.ingest_manifest(spark, root, only, lines=lines, target_root=root + "/db", now=NOW)
    got = spark.read.parquet(root + "/db/plan").select("YEAR", F.col("QTY").cast("string")).collect()
    assert sorted(map(tuple, got)) == [("2023", "1.3"), ("2023", "7.0"), ("2024", "5.0")]


def test_files_of_one_table_in_two_modes(spark, scratch):
    entries = [(1, "K39", "plan", "K39H2403.csv", "a/", "ADD_SEQ_AND_DATE"), (2, "K39", "plan", "K39F2403.csv,K39F2404.csv", "a/", "ADD_SEQ")]
    files = {"a/K39H2403.csv": ["1,,x"], "a/K39F2403.csv": ["2,,own"], "a/K39F2404.csv": ["3,,text"]}
    stored = lambda: sorted((str(r.QTY), r.YEAR) for r in spark.read.parquet(scratch + "/db/plan").collect())
    write_root(spark, scratch, entries, COLUMNS, files)
    for _ in range(2):
        manifest.ingest_manifest(spark, scratch, target_root=scratch + "/db", now=NOW)
        assert stored() == [("1.0", "2023"), ("2.0", "own"), ("3.0", "text")]
    write_root(spark, scratch, entries, COLUMNS, files | {"a/K39F2403.csv": ["\x1a"]})  # a file without rows loses its earlier ones
    manifest.ingest_manifest(spark, scratch, target_root=scratch + "/db", now=NOW)
    assert stored() == [("1.0", "2023"), ("3.0", "text")]


def test_master_prices_are_logged_as_they_are_loaded(spark, scratch):
    files = {"a/M03.csv": ["1,123456789", "2,999999999999"]}  # the first fits the type once it is scaled
    write_root(spark, scratch, [(1, "M03", "mst_m03", "M03.csv", "a/", "ADD_SEQ")], COLUMNS, files)
    manifest.ingest_manifest(spark, scratch, target_root=scratch + "/db", now=NOW)
    assert [str(r.M03_PRICE) for r in spark.read.parquet(scratch + "/db/mst_m03").orderBy("seq_no").collect()] == ["1234567.00", "0.00"]
    assert [r.raw for r in spark.read.parquet(scratch + "/db/mst_m03_failures").collect()] == ["999999999999"]


def test_catalog_values(spark, root):
    got = {(r.entry_id, r.seq_no, r.column_name): r.value for r in manifest.load_catalog_tables(spark, root, now=NOW).collect()}
    assert len(got) == 4 * 2 + 3 * 3
    assert got[2, 1, "QTY"] == "1.3" and got[2, 1, "AT"] == "2024-03-01 10:00:00.000" and got[2, 2, "AT"] is None
    assert got[2, 2, "YEAR"] == "2023" and got[3, 1, "QTY"] == "0.0" and got[1, 2, "M03_PRICE"] == "-12.00"


def test_own_layouts_load_like_their_loaders(spark, sf0001, scratch):
    report = manifest.ingest_manifest(spark, sf0001, target_root=scratch, now=NOW)
    counts = {r.table_name: r.n for r in report.filter("status = 'loaded'").groupBy("table_name").agg(F.sum("row_count").alias("n")).collect()}
    assert counts
    for name, n in counts.items():
        assert spark.read.parquet(os.path.join(scratch, name)).count() == n


def test_snapshot_takes_fields_by_renamed_column(spark, scratch):
    columns = [("mst_m04", i + 1, c, "text", 9, 0) for i, c in enumerate(["M04_CODE", "M04_NAME", "M04_BRANCH"])]
    columns += [("mst_m041", i + 1, c, "text", 9, 0) for i, c in enumerate(["M041_DATE", "m041_Branch", "M041_code", "M041_OTHER"])]
    files = {"s/M041230906.csv": ["7, 農園,21", "8", "", "\x1a"], "s/m041230907.CSV": ["9,x,22"], "s/M04.csv": ["1,2,3"]}
    write_root(spark, scratch, [], columns, files)
    got = extracts.project_snapshot(spark, scratch)
    assert got.columns == ["file_path", "line_no", "m041_date", "m041_branch", "m041_code", "m041_other"]
    assert sorted(map(tuple, got.collect())) == [
        ("s/M041230906.csv", 1, "20230906", "21", "7", ""), ("s/M041230906.csv", 2, "20230906", "", "8", ""),
        ("s/M041230906.csv", 3, "20230906", "", "", ""), ("s/m041230907.CSV", 1, "20230907", "22", "9", ""),
    ]
