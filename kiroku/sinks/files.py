"""Text outputs: delimited files in a chosen charset and line ending, one
folder per route, and files written back under their own names."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def encoded_text(line: Column, charset: str) -> Column:
    """Text whose bytes are ``line`` in ``charset``.

    The text writer writes a string's bytes as they are, so encoding first and
    viewing the bytes as a string writes the legacy charset unchanged.
    """
    if charset.lower().replace("_", "-") in ("utf-8", "utf8"):
        return line
    return F.encode(line, charset).cast("string")


def write_lines(
    df: DataFrame,
    path: str,
    line: str = "line",
    charset: str = "utf-8",
    line_sep: str = "\n",
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
) -> None:
    """Write one text line per row; with ``partition_by`` one folder per value."""
    from kiroku.sources.lines import allow_legacy_charsets

    allow_legacy_charsets(df.sparkSession)
    out = df.select(*partition_by, encoded_text(F.col(line), charset).alias("value"))
    w = out.write.mode(mode).option("lineSep", line_sep)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.text(path)


def write_ordered_lines(df: DataFrame, path: str, order: str, line: str = "line", charset: str = "utf-8", line_sep: str = "\n") -> None:
    """Write all lines, in ``order``, to the folder ``path`` (replaced if it
    exists).  The names of its part files sort in the order of the lines, so
    sorting and writing are both spread over tasks."""
    from kiroku.sources.lines import allow_legacy_charsets

    allow_legacy_charsets(df.sparkSession)
    (
        df.orderBy(order)
        .select(encoded_text(F.col(line), charset).alias("value"))
        .write.mode("overwrite")
        .option("lineSep", line_sep)
        .text(path)
    )


def write_named_files(
    df: DataFrame, root: str, file_col: str, order_col: str, line: str = "line", charset: str = "utf-8", line_sep: str = "\n"
) -> list[str]:
    """Write each file's lines, in order, to ``<root>/<file_col value>``.

    Rows of one output file go to one task (an output file has one writer),
    sorted by ``order_col``; Spark writes them under a staging folder and each
    single part is then renamed to its file name through the Hadoop file
    system.  Returns the written paths.
    """
    spark = df.sparkSession
    staging = f"{root.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    from kiroku.sources.lines import allow_legacy_charsets

    allow_legacy_charsets(spark)
    keyed = df.select(
        F.col(file_col).alias("_file"),
        F.col(order_col).alias("_ord"),
        encoded_text(F.col(line), charset).alias("value"),
    )
    keyed = keyed.withColumn("_key", F.sha2(F.col("_file"), 256))
    (
        keyed.repartition(F.col("_key"))
        .sortWithinPartitions("_key", "_ord")
        .select("_key", "value")
        .write.mode("overwrite")
        .option("lineSep", line_sep)
        .option("maxRecordsPerFile", 0)
        .partitionBy("_key")
        .text(staging)
    )
    # One (key, name) pair per output file.
    names = {r["_key"]: r["_file"] for r in keyed.select("_key", "_file").distinct().collect()}
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    Path = jvm.org.apache.hadoop.fs.Path
    fs = Path(staging).getFileSystem(conf)

    def place(item):
        key, name = item
        parts = [s.getPath() for s in fs.listStatus(Path(f"{staging}/_key={key}")) if s.getPath().getName().startswith("part-")]
        target = Path(f"{root.rstrip('/')}/{name.lstrip('/')}")
        if len(parts) != 1:
            raise OSError(f"{name} was written in {len(parts)} parts instead of one")
        fs.mkdirs(target.getParent())
        if fs.exists(target):
            raise FileExistsError(f"{target.toString()} exists; write to a new root")
        if not fs.rename(parts[0], target):
            raise OSError(f"{target.toString()} could not be put in place; its lines are in {parts[0].toString()}")
        return target.toString()

    with ThreadPoolExecutor(max_workers=16) as pool:
        written = list(pool.map(place, names.items()))
    fs.delete(Path(staging), True)
    return written
