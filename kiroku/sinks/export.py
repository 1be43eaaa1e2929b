"""Routed exports: one output per listed key, or per (key, range) rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiroku.functions.render import line_of
from kiroku.sinks import files


def route_by_key(df: DataFrame, key: str, names: DataFrame, name_key: str, route: Column) -> DataFrame:
    """Rows whose ``key`` is listed in ``names`` with their ``route``; rows of
    unlisted keys are dropped."""
    listed = names.withColumnRenamed(name_key, "_key")
    joined = df.join(listed, df[key] == listed["_key"])
    return joined.select(*[df[c] for c in df.columns], route.alias("route"))


def route_by_rules(df: DataFrame, key: str, value: str, rules: DataFrame) -> DataFrame:
    """Rows matched to rules (``key``, ``lo``, ``hi``, ``route``) by key
    equality and ``lo <= value <= hi``; unmatched rows are dropped."""
    r = rules.withColumnRenamed("key", "_key")
    joined = df.join(r, (df[key] == r["_key"]) & df[value].between(r["lo"], r["hi"]))
    return joined.select(*[df[c] for c in df.columns], r["route"])


def write_routes(routed: DataFrame, out: str, payload: list[str], sep: str = "|", charset: str = "utf-8", line_sep: str = "\n") -> None:
    """Each route as its own folder of delimited text lines (NULL as null)."""
    lines = routed.select("route", line_of(routed.select(*payload), sep).alias("line"))
    files.write_lines(lines, out, partition_by=["route"], charset=charset, line_sep=line_sep)
