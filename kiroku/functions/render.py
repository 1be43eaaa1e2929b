"""Rendering typed values as the text of table dumps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TOKEN = "null"


def timestamp_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.f`` with the shortest fraction of at least one digit."""
    frac = F.regexp_replace(F.date_format(ts, "SSSSSS"), "0+$", "")
    frac = F.when(frac == "", F.lit("0")).otherwise(frac)
    return F.concat(F.date_format(ts, "yyyy-MM-dd HH:mm:ss"), F.lit("."), frac)


def value_text(col: Column, dtype: T.DataType) -> Column:
    """A value as dump text; NULL stays NULL."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return timestamp_text(col)
    if isinstance(dtype, T.DateType):
        return F.date_format(col, "yyyy-MM-dd")
    return col.cast("string")


def line_of(df: DataFrame, sep: str, quote_text: bool = False, null_token: str = NULL_TOKEN) -> Column:
    """All columns of ``df`` in table order rendered and joined by ``sep``.

    ``quote_text`` wraps STRING values in double quotes without escaping (the
    report CSV); NULL is written as ``null_token``, unquoted.
    """
    parts = []
    for f in df.schema.fields:
        text = value_text(F.col(f"`{f.name}`"), f.dataType)
        if quote_text and isinstance(f.dataType, T.StringType):
            text = F.concat(F.lit('"'), text, F.lit('"'))
        parts.append(F.coalesce(text, F.lit(null_token)))
    return F.concat_ws(sep, *parts)
