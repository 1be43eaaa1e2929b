"""Plain-Python checks of the remaining extract, rendering and dump jobs."""

import datetime
import os

import pandas as pd
import pytest

from kiroku.plans import extracts, ledger
from tests import brute
from tests.oracle import rows

NOW = datetime.datetime(2024, 5, 20, 21, 0, 0)
CODE = {"H": "21", "F": "34", "K": "35", "N": "23", "Z": "22"}


def folders():
    return [os.path.join(os.environ["TEST_DATA_DIR"], f) for f in os.environ.get("KIROKU_TEST_FOLDERS", "sf0.01,odd").split(",")]


def same(df, expected):
    got = df.toPandas()
    assert rows(got) == rows(pd.DataFrame(expected, columns=list(got.columns)))


@pytest.mark.parametrize("root", folders())
def test_file_selection(spark, root):
    import collections

    c = collections.Counter()
    names = {}
    for r in brute.lines(root, r"^i34_.*\.csv$"):
        c[r["file_path"]] += 1
        names[r["file_path"]] = r["file_name"]
    same(extracts.scan_tree(spark, root), [(p, names[p], n) for p, n in c.items()])
    same(extracts.drop_eof_lines(spark, root), [(r["file_path"], r["line_no"]) for r in brute.kept(root)])


@pytest.mark.parametrize("root", folders())
def test_field_edits(spark, root):
    exp = [(r["file_path"], r["line_no"], *[brute.get(r["line"].split(","), i) for i in range(7)]) for r in brute.kept(root, r"^R27")]
    same(extracts.read_delimited(spark, root), exp)
    exp = []
    for r in brute.kept(root, r"^I34_"):
        f = r["line"].split(",")
        if len(f) > 6:
            h, t = f[6][:14], f[6][14:]
            exp.append((r["file_path"], r["line_no"], h, t, ",".join(f[:6] + [h + "," + t] + f[7:])))
        else:
            exp.append((r["file_path"], r["line_no"], None, None, r["line"]))
    same(extracts.split_field(spark, root), exp)
    exp = []
    for r in brute.kept(root, r"^R05"):
        f = r["line"].split(",")
        exp.append((r["file_path"], r["line_no"], ",".join(f[:29] + [""] + f[30:]) if len(f) >= 30 else r["line"]))
    same(extracts.blank_field(spark, root), exp)
    exp = []
    for r in brute.lines(root, r"^I34_"):
        f = r["line"].split(",")
        line = ",".join(f[:11] + [""] + f[12:]) if len(f) >= 12 else r["line"]
        d, _, n = r["file_path"].rpartition("/")
        exp.append((d + "/", n, r["line_no"], line))
    same(extracts.rewrite_files(spark, root), exp)


@pytest.mark.parametrize("root", folders())
def test_names_and_inventory(spark, root):
    exp = {}
    for r in brute.lines(root, r"^R05"):
        yymm = r["file_name"][4:8]
        yy, mm = int(yymm[:2]), int(yymm[2:])
        exp[r["file_path"]] = (r["file_path"], yymm, 2000 + yy - (mm <= 3), 2000 + yy + (mm == 12))
    same(extracts.fiscal_year(spark, root), list(exp.values()))
    exp = []
    for r in brute.kept(root, r"^(R05|K11)"):
        if r["line"] == "":
            continue
        code = r["line"][:5] if r["file_name"].upper().startswith("K11") else brute.get(r["line"].split(","), 3)
        exp.append((CODE.get(r["file_name"][3].upper(), "その他"), code, r["file_path"], r["line_no"]))
    same(extracts.extract_code_inventory(spark, root), exp)
    paths = {r["file_dir"] + r["file_name"]: r["file_name"] for t in ("extract_lines", "code_maps") for r in brute.load(root, t)}
    exp = []
    for p, n in paths.items():
        b, rule = None, None
        if n.upper()[:3] in ("R05", "K11") and n[3:4].upper() in CODE:
            b, rule = CODE[n[3].upper()], "letter"
        else:
            for code, tok in (("21", "cho"), ("34", "fun"), ("35", "ich"), ("23", "nak"), ("22", "suz")):
                if tok in n:
                    b, rule = code, "token"
                    break
        exp.append((p, b or "99", rule or "default"))
    same(extracts.tag_branch(spark, root), exp)


@pytest.mark.parametrize("root", folders())
def test_searches(spark, root):
    master = brute.load(root, "shipper_master")
    wanted = {m["shipper_code"] for m in master if m["status"] == "OLD"}
    exp = []
    for r in brute.kept(root, r"^(I34|R05|R27)"):
        f = r["line"].split(",")
        i = {"I34": 5, "R05": 4, "R27": 2}[r["file_name"][:3].upper()]
        if i < len(f) and f[i] in wanted:
            exp.append((r["file_path"], r["line_no"], f[i], r["line"]))
    same(extracts.search_codes(spark, root), exp)

    def pad(s):
        s = brute.strip_ws(s)
        return s if len(s) >= 8 else s.rjust(8, "0")

    pairs = {(m["branch_code"], pad(m["shipper_code"])) for m in master if m["status"] == "OLD" and m["shipper_code"] is not None}
    exp = []
    for r in brute.kept(root, r"^I34_"):
        f = r["line"].split(",")
        if len(f) >= 6 and f[0] in CODE.values() and (f[0], pad(f[5])) in pairs:
            exp.append((r["file_path"], r["line_no"], f[0], pad(f[5])))
    same(extracts.search_codes_scoped(spark, root), exp)


@pytest.mark.parametrize("root", folders())
def test_other_loaders(spark, root):
    exp = []
    for r in brute.numbered(brute.kept(root, r"^R05[A-Z][0-9]{4}\.csv$")):
        f = r["line"].split(",")
        if int(r["file_name"][4:8]) >= 2310 and len(f) >= 30:
            f = f[0:9] + ["0", f[18], f[19], "0", f[20], f[21], f[25], f[29]]
        g = [brute.get(f, i) for i in range(17)]

        def day(t):
            m = __import__("re").fullmatch(r"([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})", t)
            try:
                return datetime.datetime(int(m[1]), int(m[2]), int(m[3])) if m else None
            except ValueError:
                return None

        nums = {8: 9, 9: 1, 10: 11, 11: 13, 12: 1, 13: 13, 14: 13}
        vals = [brute.plain(v, digits=nums[i]) if i in nums else day(v) if i in (2, 15) else v for i, v in enumerate(g)]
        exp.append((r["file_path"], r["seq_no"], *vals, "trn_sales", NOW, "trn_sales"))
    same(extracts.load_versioned_sales(spark, root, now=NOW), exp)
    exp = []
    for r in brute.numbered(brute.kept(root, r"^R27_([0-9]{6}|[0-9]{4})\.csv$")):
        f = r["line"].split(",")
        d = r["file_name"][4:].split(".")[0]
        d = d + "01" if len(d) == 4 else d
        try:
            on = datetime.date(2000 + int(d[:2]), int(d[2:4]), int(d[4:6]))
        except ValueError:
            on = None
        g = [brute.get(f, i) for i in range(7)]
        exp.append((r["file_path"], r["seq_no"], g[0], g[1], g[2], d, on, g[3], brute.plain(g[4], digits=9),
                    brute.plain(g[5], digits=13), g[6], "trn_settle", NOW, "trn_settle"))
    same(extracts.load_daily_settlements(spark, root, now=NOW), exp)
    exp = []
    for r in brute.numbered(brute.kept(root, r"^K11[A-Z][0-9]{4}\.dat$")):
        s, out, pos = r["line"], [], 0
        for w in (5, 10, 7, 12, 9):
            out.append(s[pos:pos + w])
            pos += w
        exp.append((r["file_path"], r["seq_no"], CODE.get(r["file_name"][3].upper(), "その他"), int("20" + r["file_name"][4:8]),
                    *out[:4], brute.scaled(out[4], True)))
    same(extracts.load_fixed_width_buyers(spark, root), exp)


def render(v):
    if v is None:
        return "null"
    if isinstance(v, datetime.datetime):
        frac = f"{v.microsecond:06d}".rstrip("0") or "0"
        return v.strftime("%Y-%m-%d %H:%M:%S") + "." + frac
    return str(v)


@pytest.mark.parametrize("root", folders())
def test_renderings(spark, root):
    led = brute.load(root, "ledger")
    cols = list(led[0].keys())
    same(ledger.dump_tables(spark, root), [(r["seq_no"], "|".join(render(r[c]) for c in cols)) for r in led])
    same(ledger.write_delimited(spark, root), [(r["seq_no"], "\t".join(render(r[c]) for c in cols)) for r in led])
    text = {c for c in cols if all(isinstance(r[c], str) or r[c] is None for r in led) and any(isinstance(r[c], str) for r in led)}

    def q(c, v):
        return "null" if v is None else f'"{v}"' if c in text else render(v)

    same(ledger.write_report_csv(spark, root), [(r["seq_no"], ",".join(q(c, r[c]) for c in cols)) for r in led])

    def chunks(s):
        return None if s is None else ",".join(s[i:i + 14] for i in range(0, len(s), 14))

    same(ledger.chunk_text(spark, root), [(r["seq_no"], chunks(r["remark"])) for r in led])


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_resent_file_check(spark, folder):
    from tests.oracle import assert_same, duck

    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(extracts.resent_file_check(spark, root), duck(root, extracts.RESENT_FILE_CHECK_SQL))


@pytest.mark.parametrize("root", folders())
def test_reconcile_source_files(spark, root):
    from tests.oracle import assert_same, duck

    got = extracts.reconcile_source_files(spark, root)
    assert_same(got, duck(root, extracts.RECONCILE_SOURCE_FILES_SQL))
    assert sum(r.table_rows for r in got.collect()) == spark.read.parquet(f"{root}/ledger.parquet").count()
