"""Raw-file readers on files built here: text folders in a legacy charset
and a small workbook."""

import io
import os
import zipfile

from kiroku.sources.lines import decode_lines, drop_eof_lines, read_text_files


def test_read_text_files_numbers_lines_and_keeps_bytes(spark, scratch):
    root = os.path.join(scratch, "src")
    os.makedirs(os.path.join(root, "a"))
    # Made-up legacy lines: names with trail bytes 0x5C / 0x7C, a blank line and the EOF byte.
    lines = ["21,ソ表,1", "", "34,ポ,2"] + [f"35,x{i},{i}" for i in range(500)]
    with open(os.path.join(root, "a", "I34_240301.csv"), "wb") as fh:
        fh.write(("\r\n".join(lines) + "\r\n").encode("cp932") + b"\x1a")
    with open(os.path.join(root, "I34_240302.csv"), "wb") as fh:
        fh.write("22,b,1\n".encode("cp932"))
    df = read_text_files(spark, root)
    got = {(r.file_name, r.line_no): r.raw for r in df.collect()}
    assert got[("I34_240301.csv", 1)] == "21,ソ表,1".encode("cp932")
    assert got[("I34_240301.csv", 2)] == b""
    assert got[("I34_240301.csv", len(lines) + 1)] == b"\x1a"
    assert got[("I34_240302.csv", 1)] == b"22,b,1"
    decoded = drop_eof_lines(decode_lines(df)).collect()
    assert len(decoded) == len(lines) + 1
    assert any(r.line == "34,ポ,2" for r in decoded)


def _xlsx(path):
    # A made-up two-sheet workbook with shared strings, numbers and a gap.
    sheet1 = (
        '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1"><v>45292.5</v></c></row>'
        '<row r="3"><c r="B3"><v>12.0</v></c><c t="s"><v>1</v></c><c r="D3" t="inlineStr"><is><t>品</t></is></c></row>'
        "</sheetData></worksheet>"
    )
    book = (
        '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
        'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
        '<sheets><sheet name="出荷" sheetId="1" r:id="rId1"/></sheets></workbook>'
    )
    rels = (
        '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId1" Target="worksheets/sheet1.xml" '
        'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet"/></Relationships>'
    )
    shared = (
        '<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><si><t>300</t></si>'
        "<si><r><t>東</t></r><r><t>京</t></r><rPh><t>トウキョウ</t></rPh></si></sst>"
    )
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", book)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/worksheets/sheet1.xml", sheet1)
        z.writestr("xl/sharedStrings.xml", shared)
    with open(path, "wb") as fh:
        fh.write(buf.getvalue())


def _write_dump_folder(folder):
    # Made-up dump files: a pipe dump, a Windows-31J tab dump, a flagged CSV,
    # a name without "_", an unknown table and a file in a subfolder.
    os.makedirs(os.path.join(folder, "old"), exist_ok=True)
    files = {
        "mst_buyer.txt": "00001|ソ表㈱|21|1234567|1000.5|2024/01/05 03:04\n\n00002|ポ|22| 765|x|45292.5\n".encode("utf-8"),
        "trn_fee.tsv": "0001\t00001\t表\t250\t2024-02-30 01:00\n0002\t00002\t料\t12\t\n".encode("cp932"),
        "mst_buyer.csv": '"C","00003","a","23","1","2","2024/1/5 3:4:5"\n"00004","b"\n'.encode("utf-8"),
        "readme.txt": "notes\n".encode("utf-8"),
        "tmp_unknown.txt": "1|2|3\n".encode("utf-8"),
        os.path.join("old", "mst_buyer.txt"): "99999|z|21\n".encode("utf-8"),
    }
    for name, data in files.items():
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(data)


def test_shipment_text_stream_and_manifest_over_raw_files(spark, scratch):
    import datetime

    from kiroku.plans import manifest
    from kiroku.streaming import jobs

    now = datetime.datetime(2024, 5, 20, 21, 0)
    folder = os.path.join(scratch, "src")
    os.makedirs(os.path.join(folder, "2403"))
    # Made-up shipment lines: a continuation line to repair, an unknown item, the EOF byte.
    body = [
        "21,0000000001,2024/03/01 10:00,1,00,000005,表店,12345,10,12345,123450,",
        "21,0000000001,2024/03/01 10:00,2,01,000005,表店,00000,5,-999,-4995,返品",
        "",
        "34,0000000002,bad,1,00,99001,ポ園,00000, 7 ,abc,1,",
    ]
    with open(os.path.join(folder, "2403", "I34_240301.csv"), "wb") as fh:
        fh.write(("\r\n".join(body) + "\r\n").encode("cp932") + b"\x1a")
    got = jobs.stream_shipment_text_files(spark, folder, os.path.join(scratch, "t"), os.path.join(scratch, "cp"), now=now)
    by_seq = {r.seq_no: r for r in got.collect()}
    assert sorted(by_seq) == [1, 2, 3, 4]
    assert by_seq[2].item_code == "12345" and str(by_seq[2].unit_price) == "-9.00"
    assert by_seq[4].shipped_at is None and str(by_seq[4].quantity) == "7" and str(by_seq[4].unit_price) == "0.00"
    assert {r.file_path for r in got.collect()} == {"2403/I34_240301.csv"}
    entries = spark.createDataFrame(
        [(1, "i34", "trn_i34", "i34_240301.csv", "", "add_seq_and_join_days"), (2, "R05", "trn_r05", "R05F2403.csv", "", "ADD_SEQ")],
        "entry_id long, kind string, table_name string, files string, dir string, mode string",
    )
    catalog = spark.createDataFrame([("trn_i34", 1), ("trn_r05", 1)], "table_name string, position int").selectExpr("*", "'x' column_name", "'text' data_type")
    report = manifest.ingest_manifest(spark, folder, entries, catalog, read_text_files(spark, folder), os.path.join(scratch, "db"), now)
    assert sorted(tuple(r)[:5] for r in report.collect()) == [
        (1, "trn_i34", "2403/I34_240301.csv", "loaded", 4), (2, "trn_r05", "R05F2403.csv", "missing", 0),
    ]


def test_command_line_runs_a_job(spark, sf0001, scratch):
    from kiroku import cli

    assert "load_shipment_lines" in cli.jobs() and "reconcile_ledgers" in cli.jobs()
    out = os.path.join(scratch, "diff")
    cli.main(["reconcile_ledgers", sf0001, "--output", out, "--set", "mode=pairs"])
    from kiroku.plans import ledger

    assert spark.read.parquet(out).count() == ledger.reconcile_ledgers(spark, sf0001, mode="pairs").count()
