import hashlib
import base64
import io

import pytest
from pyspark.sql import functions as F

from kiroku.llm import web_archive

LONG = "é<p>\r\n\r\n0\r\n\r\nWARC/1.1\r\n" * 20_000
PAGES = [(1, "http://a/ b\r\n", "<p>one</p>"), (2, None, "<p>one</p>"), (3, "http://c", None), (4, "http://d", ""), (5, "http://e", LONG), (7, "http://e", LONG), (6, "http://f", LONG + "x")]


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_round_trip(spark, scratch):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumn("first", F.lit("old")).repartition(3)
    web_archive.write_archives(pages, scratch + "/warc", "page_id", "url", "html")
    got = {int(r.id): r for r in web_archive.read_archives(spark, scratch + "/warc").collect()}
    assert len(got) == len(PAGES)
    for key, url, html in PAGES:
        row, first = got[key], min(k for k, _, h in PAGES if (h or "") == (html or ""))
        assert (row.problem, row.payload_bytes, row.payload_digest) == (None, len((html or "").encode()), digest(html))
        assert (row.record_type, row.refers_to) == (("response", None) if first == key else ("revisit", str(first)))
        assert row.payload is None if first != key else row.payload.decode() == (html or "")


def test_repeated_rows_and_missing_ids(spark, scratch):
    rows = [(5, "http://e", LONG), (5, "http://e", LONG), (None, "http://f", LONG + "y"), (None, "http://g", LONG + "z"), (None, None, LONG), (None, None, None)]
    web_archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2), scratch + "/warc", "page_id", "url", "html")
    got = [(r.id, r.payload_bytes, r.record_type, r.refers_to, r.problem) for r in web_archive.read_archives(spark, scratch + "/warc").collect()]
    size = len(LONG.encode())
    wanted = [("5", size, "response", None), ("5", size, "response", None), (None, size + 1, "response", None), (None, size + 1, "response", None)]
    assert sorted(got, key=str) == sorted([(*r, None) for r in [*wanted, (None, size, "revisit", "5"), (None, 0, "response", None)]], key=str)


def test_small_payloads_need_not_revisit(spark, scratch):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    web_archive.write_archives(pages, scratch + "/warc", "page_id", "url", "html", revisit_bytes=100)
    got = {int(r.id): r.record_type for r in web_archive.read_archives(spark, scratch + "/warc").collect()}
    assert [k for k, v in got.items() if v == "revisit"] == [7]


def test_empty_table(spark, scratch):
    web_archive.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), scratch + "/warc", "page_id", "url", "html")
    assert web_archive.read_archives(spark, scratch + "/warc").count() == 0


@pytest.mark.parametrize("broken", ["lost", "swapped", "changed"])
def test_broken_records_are_reported(spark, broken):
    records = list(web_archive.page_records(9, "http://x", LONG.encode(), None))
    assert len(records) > 10
    if broken == "lost":
        records.pop()
    elif broken == "swapped":
        del records[3]
    else:
        records[4] = records[4].replace(b"<p>", b"<q>")
    parsed = list(web_archive.read_records(io.BytesIO(b"".join(r + b"\r\n\r\n" for r in reversed(records)))))
    segments = sorted(({"segment": r[5], "total": r[6], "block": r[7]} for r in parsed), key=lambda s: s["segment"])
    about = next(r for r in parsed if r[2] == "response")[:5]
    batch = web_archive.pa.RecordBatch.from_arrays([web_archive.pa.array([x]) for x in (*about[:3], None, about[4], segments)], list("abcdef"))
    row = next(web_archive._decoded(iter([batch]))).to_pylist()[0]
    assert row["problem"]
