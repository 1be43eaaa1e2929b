"""URL rules by a sort-merge range join over canonical keys.

The key of a host and path is the host's labels in reverse, a slash and the path
(``example.net/en/`` gives ``net.example//en/``), so that the URLs a rule fits lie
in one interval of the sorted keys.  URLs are judged under each of their parent
domains that a rule could name.  Both sides are cut at the same sampled keys, and a
sweep over each sorted range keeps the stack of nested rules that are still open.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiroku.tables import table

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
_AFTER_ALL = "\U0010ffff"
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark, hash or the end, in lower case."""
    return F.coalesce(F.translate(F.regexp_extract(_rest(url), r"^[^/?#]*", 0), _LETTERS, _LETTERS.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end."""
    return F.coalesce(F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _rest(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, url.substr(at + 3, F.length(url)))


def _key(labels: Column, path: Column) -> Column:
    return F.concat(F.concat_ws(".", F.reverse(labels)), F.lit("/"), path)


def _swept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The innermost open rule of each URL, in rows sorted by range and key."""
    current, stack = None, []
    for batch in batches:
        urls, rules = [], []
        for part, key, url, rule in zip(*(batch.column(i).to_pylist() for i in range(4))):
            if part != current:
                current, stack = part, []
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if rule is not None:
                stack.append((key, rule))
            elif stack:
                urls.append(url)
                rules.append(stack[-1][1])
        yield pa.RecordBatch.from_arrays([pa.array(urls, pa.string()), pa.array(rules, batch.schema.field(3).type)], ["url", "rule"])


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", otherwise: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has host, path and verdict.  A rule fits its host and all subdomains
    if the URL's path starts with the rule's.  The longest rule wins, then the one
    with the longer host; of equal rules with different verdicts the last verdict in
    the alphabet wins.  A URL that no rule fits has no ``rule`` and the verdict
    ``otherwise``.  Null URLs, and those without ``://``, have an empty host and path.
    Existing columns of the four names are replaced.
    """
    spark = pages.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    labels = F.split("host", r"\.")
    rules = rules.filter("host is not null and path is not null").groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    rule = F.struct(
        (F.length("host") + F.length("path")).alias("length"), F.length("host").alias("host_length"),
        F.concat("host", "path").alias("rule"), "verdict",
    )
    rules = rules.select(_key(labels, F.col("path")).alias("key"), rule.alias("rule"), F.size(labels).alias("depth"))
    deepest = rules.agg(F.max("depth")).first()[0] or 0

    url = F.col(url_col)
    urls = pages.select(url.alias("url")).filter(F.contains(url, F.lit("://"))).distinct()
    urls = urls.select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    depth = F.explode(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(deepest)))).alias("depth")
    parents = urls.select("url", "path", labels.alias("labels"), depth) if deepest else urls.select("url", "path", labels.alias("labels"), F.lit(0).alias("depth"))
    keys = parents.select("url", _key(F.expr("slice(labels, -depth, depth)") if deepest else F.col("labels"), F.col("path")).alias("key"))

    # A sample of bounded size gives the ends of the ranges.
    sample = sorted(r["key"] for r in keys.orderBy(F.xxhash64("key")).limit(50 * parts).select("key").collect())
    ends = sample[50::50]
    shared = spark.sparkContext.broadcast(ends)

    @F.pandas_udf("int")
    def range_of(column: pd.Series) -> pd.Series:
        return column.map(lambda key: bisect_right(shared.value, key)).astype("int32")

    last = range_of(F.concat("key", F.lit(_AFTER_ALL)))
    opened = rules.select(range_of("key").alias("first"), last.alias("last"), "key", "rule").select(
        F.explode(F.sequence("first", "last")).alias("part"), "key", F.lit(None).cast("string").alias("url"), "rule"
    )
    closed = keys.select(range_of("key").alias("part"), "key", "url", F.lit(None).cast(rules.schema["rule"].dataType).alias("rule"))
    swept = opened.unionByName(closed).repartition(parts, "part").sortWithinPartitions("part", "key", F.col("rule").isNull())
    kind = rules.schema["rule"].dataType.simpleString()
    best = swept.mapInArrow(_swept, f"url string, rule {kind}").groupBy("url").agg(F.max("rule").alias("_best"))

    judged = pages.withColumn("_url", url).join(best.withColumnRenamed("url", "_url"), "_url", "left")
    return judged.withColumns({
        "host": host_of(F.col("_url")), "path": path_of(F.col("_url")), "rule": F.col("_best.rule"),
        "verdict": F.coalesce("_best.verdict", F.lit(otherwise)),
    }).drop("_url", "_best")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The rule and verdict for the URL of every page."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    judged = judge_urls(table(spark, root, "pages").select("page_id", "url"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")
