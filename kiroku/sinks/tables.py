"""Table writes: batched inserts, reloads that replace rows by source file or
period, and routed exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiroku.tables import folder_names

#: The partition column of tables whose rows are replaced by key, followed by the number of buckets.
BUCKET, BUCKETS = "bucket_of_", 64


def write_table(
    df: DataFrame,
    target: str,
    truncate: bool = True,
    jdbc: dict | None = None,
    batch_size: int = 1000,
) -> None:
    """Write ``df`` into a table, emptying it first when ``truncate``.

    ``target`` is a parquet folder, or with ``jdbc`` options (``url`` and
    driver settings) a database table written in parallel batches of
    ``batch_size`` rows.  For a database ``truncate`` keeps the table's
    definition and empties it.
    """
    mode = "overwrite" if truncate else "append"
    if jdbc is not None:
        (
            df.write.format("jdbc")
            .options(**jdbc)
            .option("dbtable", target)
            .option("batchsize", batch_size)
            .option("truncate", "true" if truncate else "false")
            .mode(mode)
            .save()
        )
        return
    df.write.mode(mode).parquet(target)


def replace_partitions(
    df: DataFrame,
    target: str,
    keys: Sequence[str],
    spread: str = "seq_no",
    rows_per_file: int = 1_000_000,
) -> None:
    """Replace the rows of every key value present in ``df``; rows of other
    values stay.  The target is a parquet folder partitioned by ``keys``, and
    only the partitions ``df`` writes are overwritten, so reloading the same
    input twice equals loading it once.

    Rows are hash-partitioned on the keys and on chunks of ``rows_per_file``
    consecutive ``spread`` values (when that column exists): a key value
    holding a large share of the rows is written by several tasks, a small
    one by a single task into a single file, and no sampling pass
    re-evaluates the input.
    """
    parts = [F.col(k) for k in keys]
    if spread in df.columns:
        parts.append(F.floor(F.col(spread) / F.lit(rows_per_file)))
    (
        df.repartition(*parts)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .parquet(target)
    )


def buckets_of(spark: SparkSession, target: str) -> list[int]:
    """How many buckets the table at ``target`` has, in a list that is empty if there is no table yet."""
    names = [name for name in folder_names(spark, target) if name[0] not in "._"]
    if any(not name.startswith(BUCKET) for name in names):
        raise ValueError(f"{target} isn't a table whose rows are kept in buckets")
    return sorted({int(name.removeprefix(BUCKET).partition("=")[0]) for name in names})


def replace_rows(df: DataFrame, target: str, keys: Sequence[str], reloaded: DataFrame, buckets: int = BUCKETS) -> None:
    """Replace the rows of all ``reloaded`` key values in ``target`` by those in ``df``.

    A key value that is reloaded without any row loses its earlier ones; a null key
    matches nothing, so its rows stay.  The target is a parquet folder with a fixed number
    of buckets, each a hash of the keys, however many key values there are: its first
    load sets the number.  Only the buckets of reloaded values are read and written
    again, one after the other replaced as Spark overwrites partitions, so running a
    reload again completes one that was stopped.
    """
    spark = df.sparkSession
    known = buckets_of(spark, target)
    buckets = known[0] if known else buckets
    place = f"{BUCKET}{buckets}"
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int").alias(place)
    reloaded = reloaded.select(*keys).distinct()
    touched = {row[0] for row in reloaded.select(bucket).distinct().collect()}  # at most ``buckets`` numbers
    rows = df.select("*", bucket)
    if known:
        stored = spark.read.option("mergeSchema", "true").parquet(target).filter(F.col(place).isin(*touched))
        rows = rows.unionByName(stored.join(reloaded, list(keys), "left_anti"), allowMissingColumns=True)
    files = lambda number: set(folder_names(spark, f"{target.rstrip('/')}/{place}={number}"))
    before = {number: files(number) for number in touched}
    # Large buckets are split over tasks, small ones share a task.
    (
        rows.hint("rebalance", place)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(place)
        .parquet(target)
    )
    for number, names in before.items():
        if names and names == files(number):  # no row is left, so nothing was written over it
            spark.createDataFrame([], df.schema).write.mode("overwrite").parquet(f"{target.rstrip('/')}/{place}={number}")


def read_back(written: DataFrame, target: str) -> DataFrame:
    """The content of a parquet table in the columns of ``written``, which was just stored there."""
    return written.sparkSession.read.schema(written.schema).parquet(target).select(*written.columns)


def reload_relation(target: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The target after a reload as a relation: target rows whose key value is
    not among the incoming keys, plus all incoming rows.  A NULL key never
    matches, so such target rows survive."""
    reloaded = incoming.select(*keys).dropDuplicates()
    kept = target.join(reloaded, list(keys), "left_anti")
    return kept.withColumn("origin", F.lit("prev")).unionByName(incoming.withColumn("origin", F.lit("new")))
