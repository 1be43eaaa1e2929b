"""Shared operators on small rows built here, with NULLs, ties and repeats."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kiroku.operators import aggregate, reconcile, regions, reshape
from kiroku.sinks import export
from kiroku.sources.lines import case_insensitive_glob


def test_distinct_on_and_last_per_key(spark):
    df = spark.createDataFrame(
        [("a", 1, "x"), ("a", 3, "y"), ("a", None, "z"), ("b", None, "q"), (None, 2, "n")], "k string, t int, v string"
    )
    first = {r.k: r.v for r in aggregate.distinct_on(df, ["k"], [F.col("t")], ["v"]).collect()}
    last = {r.k: r.v for r in aggregate.last_per_key(df, ["k"], [F.col("t")], ["v"]).collect()}
    assert first == {"a": "z", "b": "q", None: "n"}
    assert last == {"a": "y", "b": "q", None: "n"}
    hw = aggregate.high_water(df.select(F.col("t").alias("seq_no"))).first()
    assert (hw.max_seq, hw.row_count) == (3, 5)
    empty = aggregate.high_water(df.filter("false").select(F.col("t").alias("seq_no"))).first()
    assert (empty.max_seq, empty.row_count) == (0, 0)


def test_diff_laws(spark):
    old = spark.createDataFrame([("a", None), ("a", None), ("b", "1"), ("c", "null")], "k string, v string")
    new = spark.createDataFrame([("a", None), ("a", None), ("a", None), ("b", "2"), ("c", None)], "k string, v string")
    got = sorted(tuple(r) for r in reconcile.diff_tables(old, new, ["k", "v"]).collect())
    assert got.count(("same", "a", None)) == 6
    assert ("old", "b", "1") in got and ("new", "b", "2") in got
    assert ("old", "c", "null") in got and ("new", "c", None) in got
    pairs = sorted(tuple(r) for r in reconcile.diff_tables(old, new, ["k", "v"], mode="pairs").collect())
    assert pairs.count(("same", "a", None)) == 2 and pairs.count(("new", "a", None)) == 1
    assert {r.status for r in reconcile.diff_tables(new, new, ["k", "v"]).collect()} == {"same"}


def test_changed_rows_are_the_old_and_new_rows_of_the_diff(spark):
    schema = "g string, v string, n int"
    old = spark.createDataFrame([("a", "x", 1), ("a", "x", 1), ("b", None, 2), (None, "y", 3), (None, "z", 4)], schema)
    new = spark.createDataFrame([("a", "x", 1), ("b", None, 2), (None, "y", 3), (None, "q", 4), ("c", "r", None)], schema)
    key = ["g", "v", "n"]
    for before, after in ((old, new), (new, old), (old, old), (old.limit(0), new), (old, new.limit(0))):
        full = reconcile.diff_tables(before, after, key).filter("status <> 'same'")
        got = sorted(map(tuple, reconcile.changed_rows(before, after, ["g"], key).collect()), key=repr)
        changed = {r.g for r in full.collect()}
        assert got == sorted(map(tuple, full.collect()), key=repr)
        assert (before is after) == (changed == set())


def test_a_record_takes_the_latest_layout_of_its_version(spark):
    layouts = [reshape.Layout(2310, 3, (2, "0")), reshape.Layout(2401, 2, (1, 0)), reshape.Layout(2001, 1, (0,))]
    rows = [(1912, ["a", "b", "c"]), (2001, ["a", "b", "c"]), (2312, ["a", "b", "c"]), (2312, ["a", "b"]), (2401, ["a", "b"]), (9912, ["a"]), (None, ["a"])]
    df = spark.createDataFrame(rows, "version int, f array<string>")
    got = [r[0] for r in df.select(reshape.versioned_fields(F.col("f"), F.col("version"), layouts)).collect()]
    assert got == [None, ["a"], ["c", "0"], None, ["b", "a"], None, None]
    assert df.select(reshape.versioned_fields(F.col("f"), F.col("version"), []).alias("x")).filter("x is not null").count() == 0


def test_text_that_a_rule_requires(spark):
    cases = {
        "東京都港区": "東京都港区", "港(区)?": "港", "千代田区[^ ]*": "千代田区", "^abc+d$": "abc", "ab?cde": "cde", "a{0,2}xy": "xy", "a.bc": "bc",
        "a|bcd": "", "(?i)abc": "", "\\dabc": "", "((ab)?c)?": "", ".*": "", "\\(ab\\)": "ab", "[(]ab[)]?c": "ab", "[a-z&&[^b]]cd": "", "(ab)?": "",
    }
    df = spark.createDataFrame([(k,) for k in cases], "p string")
    assert {r.p: r.t for r in df.select("p", regions.required_text(F.col("p")).alias("t")).collect()} == cases


def test_longest_match_equals_testing_every_rule(spark):
    import re

    texts = ["東京都港区芝", "港区", "港", "", "大阪市北区", "北", "ab12", "x" * 3000 + "港区", None]
    patterns = ["港(区)?", "東京都港区", ".*北", "[a-z]+[0-9]", "区|芝", "港区芝?", " ", None, "大阪市北区", "z*"]
    rules = [(i, p) for i, p in enumerate(patterns)]
    expected = {}
    for text in filter(None, texts):
        found = [(len(m.group()), -i, m.group()) for i, p in rules if p and p.strip() and (m := re.search(p, text)) and m.group()]
        if found:
            expected[text] = (-max(found)[1], max(found)[2])
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = regions.longest_match(df, "t", spark.createDataFrame(rules, "no int, p string"), "no", "p", [])
    assert {r.t: (r.no, r.matched) for r in got.collect()} == expected


def test_repeat_rows_in_slices(spark):
    df = spark.createDataFrame([("x", 10000), ("y", 0), ("z", 1)], "k string, n long")
    out = reconcile.repeat_rows(df, F.col("n")).groupBy("k").count().collect()
    assert {r.k: r["count"] for r in out} == {"x": 10000, "z": 1}


def test_routes(spark):
    df = spark.createDataFrame([("21", 202304), ("22", 202212), ("99", 202304), (None, 202304)], "b string, p int")
    names = spark.createDataFrame([("21", "cho"), ("22", "suz")], "code string, token string")
    by_key = sorted(tuple(r) for r in export.route_by_key(df, "b", names, "code", F.col("token")).collect())
    assert by_key == [("21", 202304, "cho"), ("22", 202212, "suz")]
    rules = spark.createDataFrame([("21", 202204, 202303, "cho_2022"), ("21", 202304, 202403, "cho_2023")], "key string, lo int, hi int, route string")
    by_rule = [tuple(r) for r in export.route_by_rules(df, "b", "p", rules).collect()]
    assert by_rule == [("21", 202304, "cho_2023")]


def test_case_insensitive_glob():
    assert case_insensitive_glob("i34_*.csv") == "[iI]34_*.[cC][sS][vV]"


def test_remap_with_status_rules(spark):
    from kiroku.operators import crosswalk as cw

    # Made-up crosswalk and codes covering a hit, zero, a miss, blank, NULL and an unknown branch.
    maps = spark.createDataFrame(
        [("map/", "cho_masnin.csv", 1, "12", "900"), ("map/", "cho_masnin.csv", 2, "12", "900")],
        "file_dir string, file_name string, line_no int, old_code string, new_code string",
    )
    rows = spark.createDataFrame(
        [(1, "21", "0012"), (2, "21", "0000"), (3, "21", "0099"), (4, "21", ""), (5, "21", None), (6, "77", "0000")],
        "seq_no long, branch string, shipper_code string",
    )
    out = cw.remap_with_status(rows, "shipper_code", cw.token_of_branch(F.col("branch")), cw.SHIPPERS, cw.pairs(maps))
    got = {r.seq_no: (r.status, r.shipper_code) for r in out.collect()}
    assert got == {
        1: ("success", "900"), 2: ("success", "00000"), 3: ("error", "0099"),
        4: ("error", ""), 5: ("error", None), 6: ("error", "0000"),
    }


def test_repeat_rows_spreads_hot_rows(spark):
    df = spark.createDataFrame([("hot", 50_000), ("cold", 3)], "k string, n long")
    out = reconcile.repeat_rows(df, F.col("n"))
    counts = {r.k: r["count"] for r in out.groupBy("k").count().collect()}
    assert counts == {"hot": 50_000, "cold": 3}
    per_task = out.filter("k = 'hot'").groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert len(per_task) > 1


def test_hot_reload_key_is_written_by_several_tasks(spark, tmp_path):
    import glob
    import os

    from kiroku.sinks.tables import replace_partitions

    df = spark.range(20_000).select(
        F.when(F.col("id") < 18_000, F.lit("hot.csv")).otherwise(F.concat(F.lit("f"), (F.col("id") % 7).cast("string"))).alias("file_path"),
        F.col("id").alias("seq_no"),
    )
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        replace_partitions(df, str(tmp_path / "t"), ["file_path"], rows_per_file=1000)
    finally:
        spark.conf.set(key, before)
    hot = glob.glob(os.path.join(str(tmp_path / "t"), "file_path=hot.csv", "part-*"))
    assert len(hot) > 1
    assert spark.read.parquet(str(tmp_path / "t")).count() == 20_000


_ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from([1, 2, None])), max_size=25)


@settings(max_examples=6, deadline=None)
@given(_ROWS, _ROWS)
def test_diff_matches_multiset_definition(spark, old_rows, new_rows):
    schema = "k string, v int"
    old = spark.createDataFrame(old_rows, schema)
    new = spark.createDataFrame(new_rows, schema)
    o, n = Counter(old_rows), Counter(new_rows)
    product, pairs = Counter(), Counter()
    for key in set(o) | set(n):
        m, k = o[key], n[key]
        if m and k:
            product[("same", *key)] += m * k
        elif m:
            product[("old", *key)] += m
        else:
            product[("new", *key)] += k
        pairs[("same", *key)] += min(m, k)
        pairs[("old", *key)] += m - min(m, k)
        pairs[("new", *key)] += k - min(m, k)
    got = Counter(tuple(r) for r in reconcile.diff_tables(old, new, ["k", "v"]).collect())
    assert got == +product
    got = Counter(tuple(r) for r in reconcile.diff_tables(old, new, ["k", "v"], mode="pairs").collect())
    assert got == +pairs
