"""Table scans: a parquet folder or a database table, with a column list and
an optional predicate that the scan receives."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession


def read_table(
    spark: SparkSession,
    source: str,
    columns: Sequence[str] | None = None,
    where: Column | str | None = None,
    jdbc: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Scan ``source`` (a parquet path, or with ``jdbc`` options a database
    table) selecting ``columns`` and filtering by ``where``.

    The projection and the predicate reach the scan: Parquet prunes columns
    and row groups; a database receives them in its query.  A database table
    is read in ``num_partitions`` parallel ranges of ``partition_column``
    between the bounds when they are given.
    """
    if jdbc is not None:
        reader = spark.read.format("jdbc").options(**jdbc).option("dbtable", source)
        if partition_column:
            reader = (
                reader.option("partitionColumn", partition_column)
                .option("lowerBound", lower_bound)
                .option("upperBound", upper_bound)
                .option("numPartitions", num_partitions)
            )
        df = reader.load()
    else:
        df = spark.read.parquet(source)
    if columns:
        df = df.select(*columns)
    if where is not None:
        df = df.filter(where)
    return df
