"""Region assignment: the longest regular-expression match of a place name
against a rule list, and postal-code enrichment from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiroku.functions.text import strip_ws


#: Characters by which rules are looked up.
KEY = 6
#: Parts of a pattern that stand for no fixed text, in the order in which they are cut out:
#: escaped signs, classes, groups, characters that may be absent or repeated, and other signs.
_LOOSE = (r"\\[^A-Za-z0-9]", r"\[[^\[\]]*\]", r"\([^()]*\)", r".(?:[?*]|\{[^{}]*\})[?*+]*", r"[.^$+]")


def required_text(pattern: Column) -> Column:
    """The longest text that every match of a regular expression must contain.

    It is empty where the pattern has alternatives, options, nested parts or
    named classes, since nothing is then certain.
    """
    rest = pattern
    for loose in _LOOSE:
        rest = F.regexp_replace(rest, loose, "\t")
    unclear = pattern.rlike(r"\||\(\?|\\[A-Za-z0-9]") | rest.rlike(r"[\[\](){}?*\\]")
    parts = F.transform(F.split(rest, "\t"), lambda part: F.struct(F.length(part).alias("n"), part.alias("part")))
    return F.when(unclear, "").otherwise(F.array_max(parts)["part"])


def longest_match(texts: DataFrame, text_col: str, rules: DataFrame, rule_no: str, pattern: str, payload: list[str]) -> DataFrame:
    """For each distinct text, the rule whose pattern matches the longest
    text (leftmost match, empty matches ignored); ties go to the smallest
    rule number.  Texts without a match are dropped.

    A rule is tested only on texts that contain the first ``KEY`` characters of
    the text it requires: the texts' parts of up to that length are joined with
    the rules' keys.  Rules that require nothing have an empty key, as has
    every text, and so meet all texts.
    """
    key = F.substring(required_text(F.col(pattern)), 1, KEY)
    usable = rules.filter(F.col(pattern).isNotNull() & (F.trim(F.col(pattern)) != "")).select(
        F.col(rule_no).alias("_rule"), F.col(pattern).alias("_pattern"), key.alias("_key"), *payload
    )
    parts = F.expr(
        f"array_distinct(flatten(transform(sequence(0, {KEY}), n -> "
        "transform(sequence(1, greatest(length(_text) - n + 1, 1)), i -> substr(_text, i, n)))))"
    )
    distinct = texts.select(F.col(text_col).alias("_text")).dropDuplicates().select("_text", F.explode(parts).alias("_key"))
    matched = F.expr("regexp_extract(_text, _pattern, 0)")
    pairs = distinct.join(usable, "_key").select("_text", "_rule", *payload, matched.alias("matched")).filter("matched <> ''")
    best = pairs.groupBy("_text").agg(
        F.max_by(F.struct("_rule", *payload, "matched"), F.struct(F.length("matched"), -F.col("_rule"))).alias("_best")
    )
    return best.select(
        F.col("_text").alias(text_col),
        F.col("_best._rule").alias(rule_no),
        *[F.col(f"_best.{p}").alias(p) for p in payload],
        F.col("_best.matched").alias("matched"),
    )


def enrich_by_key(df: DataFrame, key_col: str, regions: DataFrame, region_key: str, values: list[str], miss: str = "0") -> DataFrame:
    """Overwrite ``values`` from ``regions`` by the trimmed key; a miss
    (including a blank key) sets every value to ``miss``."""
    lookup = regions.select(F.col(region_key).alias("_key"), *[F.col(v).alias(f"_r_{v}") for v in values])
    keyed = df.withColumn("_key", strip_ws(F.col(key_col)))
    joined = keyed.join(lookup, "_key", "left")
    for v in values:
        joined = joined.withColumn(v, F.coalesce(F.col(f"_r_{v}"), F.lit(miss)))
    return joined.drop("_key", *[f"_r_{v}" for v in values])
