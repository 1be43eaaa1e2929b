"""Exact nearest binary codes by incremental multi-index hashing.

Codes are cut into segments, each with an index of its values.  Two codes that differ
in fewer than ``segments * (r + 1)`` bits differ in at most r bits of some segment.
So each round looks up the segment values at one more bit of distance, and a query is
done when its kth verified distance is within what the rounds so far must have found.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiroku.tables import checkpoint_base, table

BITS, SEGMENTS = 32, 2


def sign_codes(vectors: DataFrame, bits: int = BITS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, code): on which side of ``bits`` random planes each vector lies, as the low bits of a long.

    Null vectors and ids, empty vectors, and vectors with null or non-finite components have no code.
    """

    @F.pandas_udf("long")
    def code(column: pd.Series) -> pd.Series:
        found = []
        for vector in column:
            planes = np.random.default_rng(len(vector)).normal(size=(bits, len(vector))) if len(vector) not in known else known[len(vector)]
            known[len(vector)] = planes
            found.append(int((planes @ vector > 0) @ (1 << np.arange(bits, dtype=np.int64))))
        return pd.Series(found, dtype="int64")

    known: dict[int, np.ndarray] = {}
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    rows = rows.filter("id is not null and size(v) > 0 and forall(v, x -> x is not null and abs(x) < double('infinity'))")
    return rows.select("id", code("v").alias("code"))


def nearest_codes(codes: DataFrame, asks: Column, k: int = 20, bits: int = BITS, segments: int = SEGMENTS) -> DataFrame:
    """The ``k`` rows at the smallest Hamming distance for each row of (id, code) where ``asks`` holds.

    Returns (query_id, rank, vec_id, distance), ranks from 1, ties by the smaller id.
    A row isn't its own neighbour; repeated rows count once.  Segments are best about
    as wide as the number of codes has bits, and ``bits`` is a multiple of ``segments``.

    Equal codes are searched as one, and listed with their ``k + 1`` smallest ids,
    which are all that any query can need of them.
    """
    checkpoint_base(codes.sparkSession)
    width = bits // segments
    low = (1 << width) - 1
    codes = codes.filter("id is not null and code is not null").select("id", "code", asks.alias("asks")).distinct().checkpoint()
    smallest = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    listed = codes.select("id", "code").withColumn("_n", smallest).filter(F.col("_n") <= k + 1)
    listed = listed.groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids")).checkpoint()

    def part(code: Column, segment: int) -> Column:
        return F.shiftright(code, segment * width).bitwiseAND(low)

    def by_segment(code: str) -> Column:
        return F.explode(F.array(*[F.struct(F.lit(s).alias("segment"), part(F.col(code), s).alias("value")) for s in range(segments)])).alias("at")

    index = listed.select("code", F.element_at("ids", 1).alias("first"), F.size("ids").alias("n"), by_segment("code")).select("code", "first", "n", "at.*")
    # The last place of a query that may still count, once it has found as many codes as it can need.
    pending = codes.filter("asks").select(F.col("code").alias("query")).distinct().withColumn("last", F.lit(None).cast("struct<distance: int, first: bigint>"))
    best, done = None, []
    masks = np.arange(1 << width)
    for radius in range(width + 1):
        flips = masks[np.bitwise_count(masks) == radius].tolist()
        probes = pending.select("query", "last", by_segment("query")).select("query", "last", "at.segment", "at.value", F.explode(F.lit(flips)).alias("flip"))
        probes = probes.select("query", "last", "segment", F.col("value").bitwiseXOR(F.col("flip")).alias("value"))
        found = probes.join(index, ["segment", "value"])
        # A code counts where its segments differ least, the first of them on ties.
        differs = F.col("query").bitwiseXOR(F.col("code"))
        apart = [F.bit_count(part(differs, s)) for s in range(segments)]
        earlier = [(F.col("segment") > s) & (apart[s] == radius) | (apart[s] < radius) for s in range(segments)]
        nearer = F.col("last").isNull() | (F.struct(F.bit_count(differs).alias("distance"), "first") < F.col("last"))
        found = found.filter(~reduce(Column.__or__, earlier) & nearer).select("query", F.bit_count(differs).alias("distance"), "first", "code", "n")
        found = found if best is None else found.unionByName(best)
        place = F.row_number().over(Window.partitionBy("query").orderBy("distance", "first"))
        best = found.withColumn("_n", place).filter(F.col("_n") <= k + 1).checkpoint()
        covered = segments * (radius + 1) - 1
        near = F.sum(F.when(F.col("distance") <= covered, F.col("n")).otherwise(0))
        ended = best.groupBy("query").agg(near.alias("near")).filter((F.col("near") > k) | F.lit(radius == width)).select("query")
        done.append(best.join(ended, "query", "left_semi"))
        best = best.join(ended, "query", "left_anti")
        last = best.filter(F.col("_n") == k + 1).select("query", F.struct("distance", "first").alias("last"))
        best = best.drop("_n")
        pending = pending.select("query").join(ended, "query", "left_anti").join(last, "query", "left").checkpoint()
        if pending.isEmpty():
            break
    every = F.flatten(F.collect_list(F.transform("ids", lambda i: F.struct(F.col("distance"), i.alias("id")))))
    lists = reduce(DataFrame.unionByName, done).join(listed, "code").groupBy("query").agg(F.slice(F.sort_array(every), 1, k + 1).alias("matches"))
    asked = codes.filter("asks").select(F.col("id").alias("query_id"), F.col("code").alias("query"))
    others = F.slice(F.filter("matches", lambda m: m["id"] != F.col("query_id")), 1, k)
    ranked = asked.join(lists, "query").select("query_id", F.posexplode(others).alias("at", "match"))
    return ranked.select("query_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("match.id").alias("vec_id"), "match.distance")


def nearest_embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest sign codes of every twentieth embedding."""
    return nearest_codes(sign_codes(table(spark, root, "embeddings")), F.col("id") % 20 == 0)
