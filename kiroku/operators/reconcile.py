"""Reconciliation of two loads: diff, per-group totals, duplicates, new keys.

Both sides are tagged and unioned, then grouped once; grouping treats NULL as
equal to NULL, so the comparison is null-safe without a join, and each task
pre-aggregates its rows before the single shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AUDIT_COLUMNS = (
    "insert_user_id",
    "insert_job_id",
    "insert_pro_id",
    "insert_sys_date",
    "upd_user_id",
    "upd_job_id",
    "upd_pro_id",
    "upd_sys_date",
    "partition_flag",
)
SEQUENCE_COLUMN = "seq_no"

# Copies emitted from one aggregated row are generated in slices of this size,
# so no generator array grows with the size of a group.
_SLICE = 4096


def business_columns(df: DataFrame, ignore: Sequence[str] = (SEQUENCE_COLUMN, *AUDIT_COLUMNS)) -> list[str]:
    """Every column except the sequence and the nine audit columns."""
    skip = {c.lower() for c in ignore}
    return [c for c in df.columns if c.lower() not in skip]


def repeat_rows(df: DataFrame, count: Column) -> DataFrame:
    """Each row repeated ``count`` times (rows with 0 vanish).

    Counts up to one slice expand where they are.  Larger counts are cut into
    slices of ``_SLICE`` copies and the slices are repartitioned before they
    expand, so the copies of one hot row are generated by many tasks and no
    generator array grows with the count.
    """
    staged = df.withColumn("_cnt", count.cast("long")).filter(F.col("_cnt") > 0)
    small = staged.filter(F.col("_cnt") <= _SLICE).withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_cnt").cast("int"))))
    slices = F.sequence(F.lit(0), (F.ceil(F.col("_cnt") / F.lit(_SLICE)) - 1).cast("int"))
    big = staged.filter(F.col("_cnt") > _SLICE).withColumn("_slice", F.explode(slices))
    # An explicit partition count: AQE would otherwise merge the small slice
    # rows back into one partition.
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    big = big.repartition(parts, F.col("_slice"))
    size = F.least(F.lit(_SLICE).cast("long"), F.col("_cnt") - F.col("_slice") * _SLICE)
    big = big.withColumn("_i", F.explode(F.sequence(F.lit(1), size.cast("int")))).drop("_slice")
    return small.unionByName(big).drop("_cnt", "_i")


def diff_counts(old: DataFrame, new: DataFrame, key: Sequence[str] | None = None, mode: str = "product") -> DataFrame:
    """How often each distinct row is ``same``, ``old`` or ``new``, in the column ``_c``.

    ``key`` defaults to the business columns of ``new``.  NULL equals NULL.
    In ``product`` mode a key found m times on the old side and n times on the
    new side gives m*n ``same`` rows; in ``pairs`` mode duplicates pair one to
    one: min(m, n) ``same`` rows and the surplus as ``old`` or ``new``.
    """
    key = list(key or business_columns(new))
    tagged = old.select(*key, F.lit(1).alias("_o"), F.lit(0).alias("_n")).unionByName(
        new.select(*key, F.lit(0).alias("_o"), F.lit(1).alias("_n"))
    )
    counts = tagged.groupBy(*key).agg(F.sum("_o").alias("_m"), F.sum("_n").alias("_k"))
    m, n = F.col("_m"), F.col("_k")
    if mode == "product":
        same = F.when((m > 0) & (n > 0), m * n).otherwise(0)
        only_old = F.when(n == 0, m).otherwise(0)
        only_new = F.when(m == 0, n).otherwise(0)
    elif mode == "pairs":
        same = F.least(m, n)
        only_old = m - F.least(m, n)
        only_new = n - F.least(m, n)
    else:
        raise ValueError(f"unknown diff mode {mode!r}")
    labelled = counts.withColumn(
        "_parts",
        F.array(
            F.struct(F.lit("same").alias("status"), same.cast("long").alias("cnt")),
            F.struct(F.lit("old").alias("status"), only_old.cast("long").alias("cnt")),
            F.struct(F.lit("new").alias("status"), only_new.cast("long").alias("cnt")),
        ),
    ).withColumn("_part", F.explode("_parts"))
    return labelled.select(F.col("_part.status").alias("status"), *key, F.col("_part.cnt").alias("_c")).filter("_c > 0")


def diff_tables(old: DataFrame, new: DataFrame, key: Sequence[str] | None = None, mode: str = "product") -> DataFrame:
    """Label rows ``same``, ``old`` or ``new`` comparing typed key columns, as
    counted by ``diff_counts``."""
    return repeat_rows(diff_counts(old, new, key, mode), F.col("_c")).drop("_c")


def changed_rows(old: DataFrame, new: DataFrame, groups: Sequence[str], key: Sequence[str] | None = None) -> DataFrame:
    """The ``old`` and ``new`` rows of ``diff_tables``, for loads that are nearly equal.

    A first pass keeps a row count and two checksums for each group on either side,
    which is little to shuffle.  Only rows of groups that differ are then compared.
    ``groups`` are some of the key columns; NULL is a group of its own.
    """
    key = list(key or business_columns(new))

    def sums(side: DataFrame, sign: int) -> DataFrame:
        hashes = [F.xxhash64(F.lit(seed), *key).cast("decimal(20,0)") * sign for seed in (1, 2)]
        return side.select(*groups, F.lit(sign).alias("_n"), hashes[0].alias("_a"), hashes[1].alias("_b"))

    totals = sums(old, 1).unionByName(sums(new, -1)).groupBy(*groups).agg(*[F.sum(c).alias(c) for c in ("_n", "_a", "_b")])
    differing = totals.filter("_n <> 0 or _a <> 0 or _b <> 0").select(*[F.col(g).alias(f"_g_{g}") for g in groups])
    same_group = reduce(and_, [F.col(g).eqNullSafe(F.col(f"_g_{g}")) for g in groups])
    old, new = (side.select(*key).join(differing, same_group, "left_semi") for side in (old, new))
    return repeat_rows(diff_counts(old, new, key).filter("status <> 'same'"), F.col("_c")).drop("_c")


def side_totals(
    left: DataFrame, right: DataFrame, keys: Sequence[str], value: str, names: tuple[str, str] = ("new", "prev")
) -> DataFrame:
    """Row counts and sums of ``value`` per key on each side, and differences."""
    a, b = names
    tagged = left.select(*keys, F.col(value).alias("_v"), F.lit(True).alias("_left")).unionByName(
        right.select(*keys, F.col(value).alias("_v"), F.lit(False).alias("_left"))
    )
    grouped = tagged.groupBy(*keys).agg(
        F.count(F.when(F.col("_left"), F.lit(1))).alias(f"{a}_rows"),
        F.count(F.when(~F.col("_left"), F.lit(1))).alias(f"{b}_rows"),
        F.sum(F.when(F.col("_left"), F.col("_v"))).alias(f"{a}_{value}"),
        F.sum(F.when(~F.col("_left"), F.col("_v"))).alias(f"{b}_{value}"),
    )
    zero = F.lit(0)
    grouped = grouped.withColumn(f"{a}_{value}", F.coalesce(F.col(f"{a}_{value}"), zero.cast(grouped.schema[f"{a}_{value}"].dataType)))
    grouped = grouped.withColumn(f"{b}_{value}", F.coalesce(F.col(f"{b}_{value}"), zero.cast(grouped.schema[f"{b}_{value}"].dataType)))
    return grouped.select(
        *keys,
        f"{a}_rows",
        f"{b}_rows",
        f"{a}_{value}",
        f"{b}_{value}",
        (F.col(f"{a}_rows") - F.col(f"{b}_rows")).alias("diff_rows"),
        (F.col(f"{a}_{value}") - F.col(f"{b}_{value}")).alias(f"diff_{value}"),
    )


def duplicate_rows(df: DataFrame, key: Sequence[str], seq: str = SEQUENCE_COLUMN) -> DataFrame:
    """Business-row values occurring two or more times, with their copy count
    and smallest sequence number."""
    return (
        df.groupBy(*key)
        .agg(F.min(seq).alias("first_seq"), F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def new_records(incoming: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Incoming rows whose key is absent from ``existing``; incoming repeats
    are kept and a NULL key column never matches."""
    seen = existing.select(*keys).dropDuplicates()
    return incoming.join(seen, list(keys), "left_anti")


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: lower-case name and row count."""
    out = None
    for name, df in tables.items():
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name.lower()).alias("table_name"), "row_count"
        )
        out = part if out is None else out.unionByName(part)
    return out
