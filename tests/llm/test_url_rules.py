import pytest

from kiroku.llm.url_rules import judge_urls

RULES = [
    ("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.net", "/en/bad", "block"), ("a.example.net", "/", "allow"),
    ("com", "/x/", "block"), ("com", "/x/", "allow"), ("example.com", "", "allow"), (None, "/", "block"),
]


def plain_verdict(host, path):
    fits = [
        (len(h + p), len(h), h + p, v) for h, p, v in RULES
        if h is not None and (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    return max(fits)[2:] if fits else (None, "allow")


HOSTS = ["net", "example.net", "a.example.net", "b.a.example.net", "aexample.net", "com", "example.com", "w.example.com", "", "a..net", "net.com", "example.net:80"]
PATHS = ["", "/", "/en", "/en/", "/en/bad/1", "/en/good", "/x/", "/x", "/X/", "//", "/é"]


@pytest.mark.parametrize("parts", ["2", "13"])
def test_verdicts_match_all_pairs(spark, parts):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        wanted = {f"http://{h}{p}{tail}": (h, p) for h in HOSTS for p in PATHS for tail in ("", "?a=/en/", "#x://y")}
        rows = [(i, url, "old") for i, url in enumerate(wanted)] * 2
        rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
        got = judge_urls(spark.createDataFrame(rows, "page_id long, url string, verdict string").repartition(4), rules).collect()
        assert len(got) == len(rows)
        for row in got:
            assert (row.host, row.path) == wanted[row.url]
            assert (row.rule, row.verdict) == plain_verdict(row.host, row.path)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_odd_urls_and_missing_rules(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, None), (2, "no scheme.net/"), (3, "HTTPS://WWW.Example.NET/en/"), (4, "x://" + "a." * 30_000 + "net/"), (5, "")], "page_id long, url string")
    got = {r.page_id: r for r in judge_urls(pages, rules, otherwise="unknown").collect()}
    assert all((got[i].host, got[i].path, got[i].rule, got[i].verdict) == ("", "", None, "unknown") for i in (1, 2, 5))
    assert (got[3].host, got[3].rule) == ("www.example.net", "example.net/en/")
    assert got[4].rule == "net/"
    assert {r.verdict for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}
    assert judge_urls(pages.limit(0), rules).count() == 0
