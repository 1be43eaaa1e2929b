"""String expressions: field splitting, cleaning, padding and chunking."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (Unicode's White_Space property plus the ASCII information
# separators 0x1C-0x1F, which string stripping also treats as space).
_WS = r"[\p{IsWhite_Space}\x1c-\x1f]"


def split_fields(line: Column, sep: str) -> Column:
    """All fields of a delimited line, trailing empty fields kept; no quoting."""
    return F.split(line, r"\Q" + sep + r"\E", -1)


def field(fields: Column, i: int) -> Column:
    """Field ``i`` (zero-based) of a split line, ``""`` when the line is shorter."""
    return F.coalesce(F.get(fields, i), F.lit(""))


def strip_ws(col: Column) -> Column:
    """Strip leading and trailing Unicode white space (U+3000 included)."""
    return F.regexp_replace(col, f"^{_WS}+|{_WS}+$", "")


def remove_ideographic_space(col: Column) -> Column:
    return F.regexp_replace(col, "　", "")


def all_digits(col: Column) -> Column:
    """True when the text is one or more ASCII digits (NULL for NULL)."""
    return col.rlike(r"^[0-9]+\z")


def pad_left(col: Column, width: int, pad: str = "0") -> Column:
    """Left-pad to ``width``; longer values are kept whole, never cut."""
    return F.when(F.length(col) >= width, col).otherwise(F.lpad(col, width, pad))


def pad_right(col: Column, width: int, pad: str = "0") -> Column:
    return F.when(F.length(col) >= width, col).otherwise(F.rpad(col, width, pad))


def chunk(col: Column, width: int, sep: str = ",") -> Column:
    """Cut text into pieces of ``width`` code points joined by ``sep``."""
    return F.array_join(F.regexp_extract_all(col, F.lit("(?s).{1,%d}" % width), 0), sep)


def replace_field(fields: Column, index: int, value: Column) -> Column:
    """The split line with field ``index`` replaced; shorter lines unchanged."""
    return F.transform(fields, lambda x, i: F.when(i == index, value).otherwise(x))


def join_fields(fields: Column, sep: str) -> Column:
    return F.array_join(fields, sep)


def name_matches(name: Column, prefix: str, pattern: str) -> Column:
    """Case-insensitive file-name test that Parquet can partly push down.

    ``prefix`` is a literal start of the name; the upper/lower variants of its
    first three letters become ``startswith`` tests, which the scan uses to skip
    row groups.  The exact test is the case-insensitive expression ``pattern``.
    """
    variants = {""}
    for ch in prefix[:3]:
        variants = {v + c for v in variants for c in {ch.lower(), ch.upper()}}
    pushed = None
    for v in sorted(variants):
        cond = name.startswith(v)
        pushed = cond if pushed is None else pushed | cond
    return pushed & name.rlike("(?i)" + pattern)
