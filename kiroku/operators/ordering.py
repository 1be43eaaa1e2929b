"""Numbering, previous-row access and cut-offs that stay distributed.

A group (a file, a sheet) may be far larger than one task can hold, so rows are
cut into bounded blocks of the ordering key: each block is numbered by a window
over (group, block), and a small per-block table of counts and last rows,
combined with a window over blocks, gives each block its offset and the row
that precedes it.  A global gap-free sequence uses range partitions the same
way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiroku.tables import checkpoint_base

DEFAULT_BLOCK_ROWS = 1 << 20


def _blocked(df: DataFrame, order_col: str, block_rows: int, block_col: str | None) -> DataFrame:
    if block_col is not None:
        return df.withColumn("_blk", F.col(block_col))
    return df.withColumn("_blk", F.expr(f"`{order_col}` div {int(block_rows)}"))


def number_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    out: str = "seq_no",
    block_rows: int = DEFAULT_BLOCK_ROWS,
    block_col: str | None = None,
    previous: Sequence[str] = (),
    previous_prefix: str = "prev_",
) -> DataFrame:
    """Number rows 1, 2, ... per group in order of ``order_col``, without gaps.

    ``order_col`` must order the rows of a group (ties only between identical
    rows).  Rows are split into blocks of ``block_rows`` consecutive order
    values (or by ``block_col``), so no group needs to fit in one task.  For
    each column in ``previous`` the value of the preceding row of the group is
    added as ``previous_prefix + column`` (NULL on the first row); a struct
    marks presence, so NULL values of the preceding row are kept as NULL.
    The result does not depend on partitioning or on ``block_rows``.
    """
    group_cols = list(group_cols)
    keyed = _blocked(df, order_col, block_rows, block_col)
    aggs = [F.count(F.lit(1)).alias("_n")]
    if previous:
        aggs.append(F.max_by(F.struct(*[F.col(c) for c in previous]), F.col(order_col)).alias("_tail"))
    blocks = keyed.groupBy(*group_cols, "_blk").agg(*aggs)
    over_blocks = Window.partitionBy(*group_cols).orderBy("_blk")
    blocks = blocks.withColumn(
        "_off",
        F.coalesce(F.sum("_n").over(over_blocks.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    if previous:
        blocks = blocks.withColumn("_prev_tail", F.lag("_tail").over(over_blocks))
        blocks = blocks.drop("_tail")
    blocks = blocks.drop("_n")

    # One struct key per (group, block): struct equality treats NULL fields as
    # equal, so NULL keys form groups of their own, and the join and the
    # window below share one partitioning of the rows.
    gk = F.struct(*[F.col(c) for c in group_cols], F.col("_blk"))
    blocks = blocks.withColumn("_gk", gk).drop(*group_cols, "_blk")
    joined = keyed.withColumn("_gk", gk).join(blocks, "_gk")
    in_block = Window.partitionBy("_gk").orderBy(order_col)
    joined = joined.withColumn(out, (F.col("_off") + F.row_number().over(in_block)).cast("int"))
    if previous:
        prev = F.coalesce(F.lag(F.struct(*[F.col(c) for c in previous])).over(in_block), F.col("_prev_tail"))
        joined = joined.withColumn("_prev", prev)
        for c in previous:
            joined = joined.withColumn(previous_prefix + c, F.col("_prev")[c])
        joined = joined.drop("_prev", "_prev_tail")
    return joined.drop("_blk", "_off", "_gk")


def dense_sequence(
    df: DataFrame,
    order: Sequence[Column],
    out: str = "seq_no",
    base: Column | int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """One gap-free sequence ``base + 1 .. base + n`` over the whole DataFrame.

    ``order`` must be a total order of the rows (ties only between identical
    rows).  The rows are range-partitioned on ``order`` and sorted within each
    partition; each row's position in its partition plus the count of all rows
    in earlier partitions gives its rank.  Only the per-partition counts (one
    row per partition) are combined, so no task sees more than one range.

    Range bounds come from sampling, and two evaluations of the same
    repartition could sample different bounds; the sorted partitions are
    therefore checkpointed once (to the shared checkpoint folder) and both the
    counts and the positions are read from that one copy.
    """
    spark = df.sparkSession
    checkpoint_base(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id()
    )
    tagged = tagged.withColumn("_pos", F.col("_pos") - F.shiftleft(F.col("_pid").cast("bigint"), 33))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("_n")
    base_col = base if isinstance(base, Column) else F.lit(base)
    # One row per range partition, so broadcasting the offsets is bounded by
    # the partition count, not by the data.
    out_df = tagged.join(F.broadcast(offsets), "_pid").withColumn(
        out, (base_col + F.col("_off") + F.col("_pos") + 1).cast("bigint")
    )
    return out_df.drop("_pid", "_pos", "_off")


def first_stop_row(
    df: DataFrame, scope: Sequence[str], row_col: str, stop: Column, after: int = 0
) -> DataFrame:
    """Per scope, the first row number (above ``after``) at which ``stop`` holds.

    A partial aggregate: each task reduces its rows before the shuffle, so a
    huge sheet costs one row per task.
    """
    return (
        df.filter((F.col(row_col) > after) & stop)
        .groupBy(*scope)
        .agg(F.min(row_col).alias("_stop_row"))
    )


def cut_at_sentinel(
    df: DataFrame, scope: Sequence[str], row_col: str, stop: Column, header_rows: int
) -> DataFrame:
    """Rows after the header and before the first stop row of their scope.

    With no stop row every row after the header is kept.
    """
    stops = first_stop_row(df, scope, row_col, stop, header_rows)
    body = df.filter(F.col(row_col) > header_rows)
    kept = body.join(stops, list(scope), "left").filter(
        F.col("_stop_row").isNull() | (F.col(row_col) < F.col("_stop_row"))
    )
    return kept.drop("_stop_row")
