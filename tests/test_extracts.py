import datetime
import os

import pytest

from kiroku.plans import extracts
from tests import brute
from tests.oracle import rows as norm_rows

NOW = datetime.datetime(2024, 5, 20, 21, 0, 0)


def folders():
    return [os.path.join(os.environ["TEST_DATA_DIR"], f) for f in os.environ.get("KIROKU_TEST_FOLDERS", "sf0.01,odd").split(",")]


def same(spark_df, expected, cols=None):
    got = spark_df.toPandas()
    if cols:
        got = got[cols]
    import pandas as pd

    exp = pd.DataFrame(expected, columns=list(got.columns))
    assert norm_rows(got) == norm_rows(exp)


@pytest.mark.parametrize("root", folders())
def test_read_lines_and_numbering(spark, root):
    exp = [(r["file_path"], r["line_no"], r["line"]) for r in brute.lines(root)]
    same(extracts.read_lines(spark, root), exp)
    exp = [(r["file_path"], r["line_no"], r["seq_no"]) for r in brute.numbered(brute.kept(root))]
    same(extracts.number_per_file(spark, root), exp)


@pytest.mark.parametrize("root", folders())
def test_numbering_does_not_depend_on_blocks(spark, root):
    a = extracts.number_per_file(spark, root, block_rows=7).toPandas()
    b = extracts.number_per_file(spark, root).toPandas()
    assert norm_rows(a) == norm_rows(b)


@pytest.mark.parametrize("root", folders())
def test_load_shipment_lines(spark, root):
    cols = list(extracts.SHIPMENT_OUTPUT[:14])
    same(extracts.load_shipment_lines(spark, root, now=NOW, block_rows=5), brute.shipment(root), cols)


def test_numbers_too_large_for_their_type_are_logged(spark):
    rows = [("f", 1, "12345678901", "1" * 12, "1" * 14), ("f", 2, "123456789", "1" * 11, "1" * 13), ("f", 3, "\u3000", "1.5", " 7 "), ("f", 4, None, "", "x")]
    failed = extracts.conversion_failures(spark.createDataFrame(rows, "file_path string, seq_no long, _q string, _p string, _a string"))
    got = {(r.seq_no, r.column) for r in failed.collect()}
    assert got == {(1, "quantity"), (1, "unit_price"), (1, "amount"), (3, "unit_price"), (4, "amount")}


@pytest.mark.parametrize("root", folders())
def test_repair_from_previous(spark, root):
    same(extracts.repair_from_previous(spark, root, block_rows=3), brute.repair(root))


@pytest.mark.parametrize("root", folders())
def test_conversions(spark, root):
    rows = brute.kept(root, r"^I34_")
    exp = []
    for r in rows:
        f = r["line"].split(",")
        q = brute.get(f, 8)
        exp.append((r["file_path"], r["line_no"], q, brute.plain(q, True, 9), brute.plain(q, False, 9)))
    same(extracts.coerce_numeric(spark, root), exp)
    exp = [(r["file_path"], r["line_no"], brute.scaled(brute.get(r["line"].split(","), 9), True),
            brute.scaled(brute.get(r["line"].split(","), 9), False)) for r in rows]
    same(extracts.apply_implied_scale(spark, root), exp)
    exp = []
    for r in rows:
        t = brute.get(r["line"].split(","), 2)
        exp.append((r["file_path"], r["line_no"], t, brute.ts_nullable(t), brute.ts_sentinel(t)))
    same(extracts.coerce_timestamp(spark, root), exp)


@pytest.mark.parametrize("root", folders())
def test_layouts(spark, root):
    exp = []
    for r in brute.kept(root, r"^R05"):
        f = r["line"].split(",")
        v = int(r["file_name"][4:8])
        rec = r["line"]
        if v >= 2310 and len(f) >= 30:
            rec = ",".join(f[0:9] + ["0", f[18], f[19], "0", f[20], f[21], f[25], f[29]])
        exp.append((r["file_path"], r["line_no"], len(f), rec))
    same(extracts.project_versioned(spark, root), exp)
    exp = []
    for r in brute.kept(root, r"^R27"):
        f = r["line"].split(",")
        d = r["file_name"][4:].split(".")[0]
        d = d + "01" if len(d) == 4 else d
        rec = ",".join(f[:3] + [d] + f[3:]) if len(f) >= 4 else r["line"]
        exp.append((r["file_path"], r["line_no"], d, rec))
    same(extracts.inject_file_date(spark, root), exp)
    exp = []
    for r in brute.kept(root, r"^K11"):
        s, out, pos = r["line"], [], 0
        for w in (5, 10, 7, 12, 9):
            out.append(s[pos:pos + w])
            pos += w
        exp.append((r["file_path"], r["line_no"], *out))
    same(extracts.read_fixed_width(spark, root), exp)


@pytest.mark.parametrize("root", folders())
def test_unmapped_codes(spark, root):
    import collections

    known = set()
    for r in brute.load(root, "code_maps"):
        tok, _, kind = r["file_name"].partition("_")
        o, n = r["old_code"].strip(), r["new_code"].strip()
        if kind == "masnin.csv" and o.isascii() and o.isdigit() and n:
            known.add((tok, int(o)))
    c = collections.Counter()
    for r in brute.kept(root, r"^I34_"):
        f = r["line"].split(",")
        if len(f) < 6 or f[0] not in brute.TOKEN:
            continue
        t = f[5].strip()
        v = int(t) if t.isascii() and t.isdigit() else None
        if (brute.TOKEN[f[0]], v) not in known:
            c[(brute.TOKEN[f[0]], f[5])] += 1
    same(extracts.unmapped_codes(spark, root), [(*k, v) for k, v in c.items()])
