"""Mixing sources to target weights by Poisson replication.

Every document is repeated as often as a Poisson draw says whose mean is the rate
at which its source must be repeated.  The draw inverts the distribution at a hash
of the seed and the document's id, so it doesn't depend on partitions or retries.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, AtomicType, DoubleType

from kiroku.tables import table, work_dir

#: Larger means are drawn as a sum, so that a distribution's table stays short.
MEAN = 16.0


@F.pandas_udf(ArrayType(DoubleType()))
def _below(means: pd.Series) -> pd.Series:
    """The probabilities of at most 0, 1, 2, ... events."""
    steps = np.arange(1, 100)
    return means.map(lambda mean: np.exp(-mean) * np.cumsum(np.concatenate([[1.0], np.cumprod(mean / steps)])))


def mix_sources(
    docs: DataFrame, weights: DataFrame, rows: float | None = None, seed: int = 0, id_col: str = "doc_id", source_col: str = "source",
) -> DataFrame:
    """Repeat and shuffle ``docs`` so that sources have shares in proportion to ``weights``.

    ``weights`` has a column ``weight`` beside ``source_col``.  The result has about
    ``rows`` rows, by default as many as there are documents with a weight.
    Sources without a positive weight are left out; null is a source like any other.
    Repeated documents of one id are drawn alike.  Returns the columns of ``docs``,
    in an order that a hash shuffles over all partitions.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The columns of the documents stay in one struct, apart from those made here.
    taken = docs.select(F.struct("*").alias("doc"), F.struct(F.col(source_col).alias("s")).alias("source"), F.col(id_col).alias("id"))  # null sources are equal too
    weights = weights.filter("weight > 0").groupBy(F.struct(F.col(source_col).alias("s")).alias("source")).agg(F.sum("weight").alias("weight"))
    counts = taken.groupBy("source").agg(F.count("*").alias("n")).join(weights, "source")
    path = work_dir(spark, "mixing-rates")  # once written, its size tells Spark how to join it
    counts.write.parquet(path)
    counts = spark.read.parquet(path)
    total = counts.agg(F.sum("weight").alias("w"), F.sum("n").alias("n")).first()
    if not total["n"]:
        return docs.limit(0)
    rate = F.col("weight") / F.lit(total["w"]) * F.lit(float(total["n"] if rows is None else rows)) / F.col("n")
    draws = F.greatest(F.ceil(rate / MEAN), F.lit(1)).cast("int")
    rates = counts.select("source", draws.alias("draws"), _below(rate / draws).alias("below"))

    def uniform(draw):
        return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id", draw), 11) + 0.5) / float(1 << 53)

    def copies(draw):
        at = uniform(draw)
        return F.size(F.filter("below", lambda p: p <= at))

    times = F.aggregate(F.sequence(F.lit(1), F.col("draws")), F.lit(0), lambda total, draw: total + copies(draw))
    drawn = taken.join(rates, "source").select("doc", "id", times.alias("times")).filter("times > 0")
    # Other columns than the id part the rows that share one, or have none.
    plain = [F.col("doc")[f.name] for f in docs.schema if isinstance(f.dataType, AtomicType)]
    drawn = drawn.select("doc", "id", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("copy"))
    drawn = drawn.select("doc", F.xxhash64(F.lit(~seed), "id", "copy", *plain).alias("place"))
    return drawn.repartition(parts, "place").sortWithinPartitions("place").select("doc.*")


def evened_weights(docs: DataFrame, power: float = 0.5, source_col: str = "source") -> DataFrame:
    """Weights that grow with a power of the sources' sizes, which raises small sources."""
    return docs.groupBy(source_col).agg(F.pow(F.count("*"), F.lit(power)).alias("weight"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents with each source weighted by the square root of its size."""
    docs = table(spark, root, "documents")
    return mix_sources(docs, evened_weights(docs))
