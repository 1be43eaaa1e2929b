"""Per-key reductions: one row per key by a stated order, and the sequence
high-water mark.  All are partial aggregates, so every task reduces its own
rows before the shuffle and a hot key costs one row per task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[Column], columns: Sequence[str], largest: bool) -> DataFrame:
    ordering = F.struct(*order)
    payload = F.struct(*[F.col(c) for c in columns])
    agg = F.max_by(payload, ordering) if largest else F.min_by(payload, ordering)
    picked = df.groupBy(*keys).agg(agg.alias("_p"))
    return picked.select(*keys, *[F.col(f"_p.{c}").alias(c) for c in columns])


def distinct_on(df: DataFrame, keys: Sequence[str], order: Sequence[Column], columns: Sequence[str]) -> DataFrame:
    """One row per key: the first by ``order`` (NULLs lowest)."""
    return _pick(df, keys, order, columns, largest=False)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], columns: Sequence[str]) -> DataFrame:
    """One row per key: the last by ``order`` (NULLs lowest)."""
    return _pick(df, keys, order, columns, largest=True)


def high_water(df: DataFrame, col: str = "seq_no") -> DataFrame:
    """One row: the highest ``col`` (0 for an empty table) and the row count."""
    return df.agg(
        F.coalesce(F.max(col), F.lit(0)).cast("bigint").alias("max_seq"),
        F.count(F.lit(1)).alias("row_count"),
    )
