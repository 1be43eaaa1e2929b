"""Code translation through crosswalk files (old code to new code).

A crosswalk line table has ``file_name`` ``<branch token>_<kind>.csv`` (kind
``masnin`` for shippers, ``maskai`` for buyers), ``old_code`` and
``new_code``.  Lookups join on (token, kind, numeric old code): the crosswalk
is reduced to distinct pairs before the join, so repeated lines never
multiply rows, and a code that maps to k distinct new codes gives k rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiroku.functions import branches
from kiroku.functions.numbers import whole_number
from kiroku.functions.text import all_digits, strip_ws

SHIPPERS = "masnin"
BUYERS = "maskai"
CODE_VALUE = "decimal(38,0)"
_NAME = r"^([^_/]+)_([^_./]+)\.csv$"


def code_value(code: Column) -> Column:
    """A code as a number for comparison: trimmed, all ASCII digits, else NULL."""
    return whole_number(strip_ws(code), CODE_VALUE)


def crosswalk_lines(code_maps: DataFrame) -> DataFrame:
    """Crosswalk lines with token, kind, trimmed codes and the numeric old code."""
    return code_maps.select(
        "file_dir",
        "file_name",
        "line_no",
        F.regexp_extract("file_name", _NAME, 1).alias("token"),
        F.regexp_extract("file_name", _NAME, 2).alias("kind"),
        "old_code",
        "new_code",
        strip_ws(F.col("old_code")).alias("old_t"),
        strip_ws(F.col("new_code")).alias("new_t"),
    ).withColumn("old_value", F.when(all_digits(F.col("old_t")), F.col("old_t").try_cast(CODE_VALUE)))


def usable(lines: DataFrame) -> DataFrame:
    """Lines with an all-digit old code and a non-blank new code."""
    return lines.filter(F.col("old_value").isNotNull() & (F.col("new_t") != ""))


def pairs(code_maps: DataFrame, kind: str | None = None, by_token: bool = True) -> DataFrame:
    """Distinct (token, kind, old_value, new_code) translation pairs."""
    lines = usable(crosswalk_lines(code_maps))
    if kind is not None:
        lines = lines.filter(F.col("kind") == kind)
    cols = (["token"] if by_token else []) + ["kind", "old_value", F.col("new_t").alias("new_code")]
    return lines.select(*cols).dropDuplicates()


def remap(df: DataFrame, code_col: str, token: Column, kind: Column | str, crosswalk: DataFrame, out_col: str | None = None) -> DataFrame:
    """Replace ``code_col`` through the crosswalk of the row's branch token
    and kind, comparing codes as numbers.  Misses, blanks, NULLs and rows of
    no known branch keep their value; k distinct new codes give k rows."""
    out_col = out_col or code_col
    kind_col = kind if isinstance(kind, Column) else F.lit(kind)
    keyed = df.withColumn("_tok", token).withColumn("_kind", kind_col).withColumn("_val", code_value(F.col(code_col)))
    cw = crosswalk.select(F.col("token").alias("_tok"), F.col("kind").alias("_kind"), F.col("old_value").alias("_val"), F.col("new_code").alias("_new"))
    joined = keyed.join(cw, ["_tok", "_kind", "_val"], "left")
    return joined.withColumn(out_col, F.coalesce(F.col("_new"), F.col(code_col))).drop("_tok", "_kind", "_val", "_new")


def remap_with_status(df: DataFrame, code_col: str, token: Column, kind: str, crosswalk: DataFrame) -> DataFrame:
    """As ``remap`` with a status: ``success`` for a translated code, or for an
    unmatched code of a known branch that is numerically zero (it becomes
    ``00000``); ``error`` for every other miss, blank, NULL or unknown branch."""
    keyed = df.withColumn("_tok", token).withColumn("_kind", F.lit(kind)).withColumn("_val", code_value(F.col(code_col)))
    cw = crosswalk.select(F.col("token").alias("_tok"), F.col("kind").alias("_kind"), F.col("old_value").alias("_val"), F.col("new_code").alias("_new"))
    joined = keyed.join(cw, ["_tok", "_kind", "_val"], "left")
    zero = F.col("_new").isNull() & F.col("_tok").isNotNull() & (F.col("_val") == 0)
    status = F.when(F.col("_new").isNotNull() | zero, F.lit("success")).otherwise(F.lit("error"))
    code = F.when(F.col("_new").isNotNull(), F.col("_new")).when(zero, F.lit("00000")).otherwise(F.col(code_col))
    return joined.withColumn("status", status).withColumn(code_col, code).drop("_tok", "_kind", "_val", "_new")


def reverse_lookup(code_maps: DataFrame, kind: str) -> DataFrame:
    """Per (token, new code) the smallest trimmed all-digit old code text."""
    lines = crosswalk_lines(code_maps).filter((F.col("kind") == kind) & all_digits(F.col("old_t")))
    return lines.groupBy("token", "new_code").agg(F.min("old_t").alias("old_code"))


def recover_old(df: DataFrame, code_col: str, token: Column, kind: str, code_maps: DataFrame, out_col: str = "old_code") -> DataFrame:
    """Append the old code of a migrated code (exact new-code match), ``""``
    when none; one output row per input row."""
    back = reverse_lookup(code_maps, kind).select(
        F.col("token").alias("_tok"), F.col("new_code").alias("_code"), F.col("old_code").alias("_old")
    )
    keyed = df.withColumn("_tok", token).withColumn("_code", F.col(code_col))
    joined = keyed.join(back, ["_tok", "_code"], "left")
    return joined.withColumn(out_col, F.coalesce(F.col("_old"), F.lit(""))).drop("_tok", "_code", "_old")


def translate_one(code_maps: DataFrame, kind: str, code: str) -> str | None:
    """The translation of one code through every crosswalk of a kind (the
    smallest of several distinct new codes), or None.  A one-row aggregate."""
    value = code_value(F.lit(code))
    row = pairs(code_maps, kind, by_token=False).filter(F.col("old_value") == value).agg(F.min("new_code")).first()
    return row[0]


def token_of_branch(code: Column) -> Column:
    return branches.token_of_code(code)
