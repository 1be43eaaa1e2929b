"""Records of decoded lines: delimited, fixed-width and flagged CSV layouts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiroku.functions.text import field, split_fields


def delimited_columns(fields: Column, columns: Sequence[str]) -> list[Column]:
    """Field i to column i; extra fields dropped, missing fields ``""``."""
    return [field(fields, i).alias(c) for i, c in enumerate(columns)]


def read_delimited(lines: DataFrame, sep: str, columns: Sequence[str], keep: Sequence[str] = ("file_path", "line_no")) -> DataFrame:
    """Split each line at every ``sep`` (no quote handling) into named columns."""
    fields = split_fields(F.col("line"), sep)
    return lines.select(*keep, *delimited_columns(fields, columns))


def fixed_width_columns(line: Column, widths: Sequence[int], columns: Sequence[str], start: int = 1) -> list[Column]:
    """Cut at cumulative character offsets; a short line gives the characters
    that exist and ``""`` after them.  Characters past the last width are
    ignored."""
    out = []
    pos = start
    for w, c in zip(widths, columns):
        out.append(F.substring(line, pos, w).alias(c))
        pos += w
    return out


def read_fixed_width(lines: DataFrame, widths: Sequence[int], columns: Sequence[str], keep: Sequence[str] = ("file_path", "line_no")) -> DataFrame:
    return lines.select(*keep, *fixed_width_columns(F.col("line"), widths, columns))


FLAGS = ("C", "U")


def unquote(col: Column) -> Column:
    """Strip one pair of surrounding double quotes."""
    return F.regexp_replace(col, r'(?s)^"(.*)"$', "$1")


def read_flagged_csv(lines: DataFrame, columns: Sequence[str], keep: Sequence[str] = ("file_name", "line_no")) -> DataFrame:
    """Quoted CSV rows that may start with a ``C`` or ``U`` flag field.

    Each field loses one pair of surrounding quotes; a leading flag is dropped
    (both flags mean insert) and returned as ``flag`` (``""`` when absent).
    """
    fields = F.transform(split_fields(F.col("line"), ","), unquote)
    flagged = F.get(fields, 0).isin(*FLAGS)
    data = F.when(flagged, F.slice(fields, 2, F.greatest(F.size(fields) - 1, F.lit(1)))).otherwise(fields)
    data = F.when(flagged & (F.size(fields) == 1), F.array().cast("array<string>")).otherwise(data)
    staged = lines.select(*keep, F.when(flagged, F.get(fields, 0)).otherwise(F.lit("")).alias("flag"), data.alias("_f"))
    return staged.select(*keep, "flag", *delimited_columns(F.col("_f"), columns))
