"""The branch dimension: code, file letter, file token and name of each branch.

The legacy data of five branches is merged.  File names carry a branch letter
(``R05F2310.csv``) or a token (``fun_masnin.csv``); rows carry the numeric code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Branches as (code, letter, token, name), in the slot order of the
# product crosswalk: cho, fun, ich, nak, suz.
BRANCHES = (
    ("21", "H", "cho", "長野"),
    ("34", "F", "fun", "船橋"),
    ("35", "K", "ich", "市川"),
    ("23", "N", "nak", "中野"),
    ("22", "Z", "suz", "須坂"),
)

CODES = tuple(b[0] for b in BRANCHES)
TOKENS = tuple(b[2] for b in BRANCHES)

# Defaults for a file of no known branch: by letter, and by token (token, code).
OTHER_BY_LETTER = "その他"
UNKNOWN_TOKEN = "未知"
UNKNOWN_CODE = "99"


def _lookup(col: Column, pairs, default) -> Column:
    out = None
    for key, value in pairs:
        cond = col == F.lit(key)
        out = F.when(cond, F.lit(value)) if out is None else out.when(cond, F.lit(value))
    return out.otherwise(default if isinstance(default, Column) else F.lit(default))


def code_of_letter(col: Column, default=OTHER_BY_LETTER) -> Column:
    return _lookup(col, [(b[1], b[0]) for b in BRANCHES], default)


def code_of_token(col: Column, default=UNKNOWN_CODE) -> Column:
    return _lookup(col, [(b[2], b[0]) for b in BRANCHES], default)


def token_of_code(col: Column, default=None) -> Column:
    return _lookup(col, [(b[0], b[2]) for b in BRANCHES], F.lit(default).cast("string"))


def branch_table(spark: SparkSession) -> DataFrame:
    """The five branches as a small DataFrame (code, letter, token, name)."""
    return spark.createDataFrame(list(BRANCHES), "code string, letter string, token string, name string")
