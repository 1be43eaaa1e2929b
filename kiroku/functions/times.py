"""Timestamp, spreadsheet-date and fiscal-period expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kiroku.functions.numbers import PLAIN_DECIMAL

# yyyy/M/d H:m, optionally :s and .SSS (one to three fraction digits).
_SLASH = r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2})(?:\.([0-9]{1,3}))?)?\z"
# yyyy/M/d alone.
_SLASH_DATE = r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})\z"
# yyyy-MM-dd, optionally with a time after T or a space.
_ISO = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([T ][0-9].*)?\z"

EPOCH_1899 = "1899-12-30 00:00:00"
BLANK_SENTINEL = "1900-01-01 00:00:00"
BAD_SENTINEL = "1990-01-01 00:00:00"

# Spreadsheet day numbers for 0001-01-01 and 9999-12-31.
_SERIAL_MIN = -693593
_SERIAL_MAX = 2958465


def ntz(literal: str) -> Column:
    return F.lit(literal).cast("timestamp_ntz")


def parse_iso(text: Column) -> Column:
    """ISO date-time (or date) text as TIMESTAMP_NTZ, NULL when invalid."""
    return F.when(text.rlike(_ISO), text.try_cast("timestamp_ntz"))


def parse_slash(text: Column) -> Column:
    """``yyyy/M/d H:m[:s[.SSS]]`` as TIMESTAMP_NTZ; the whole text must match
    and impossible dates give NULL.

    One regular expression validates the text; its fields are then cut by a
    single split on the separators."""
    parts = F.split(text, "[/ :.]")

    def g(i):
        return F.get(parts, i)

    frac = F.coalesce(g(6), F.lit(""))
    sec = F.coalesce(g(5).cast("int"), F.lit(0)).cast("decimal(8,6)")
    sec = sec + F.when(frac == "", F.lit(0)).otherwise(
        frac.cast("decimal(8,0)") / F.pow(F.lit(10), F.length(frac)).cast("decimal(8,0)")
    ).cast("decimal(8,6)")
    ok = text.rlike(_SLASH) & F.coalesce(g(5).cast("int") < 60, F.lit(True))
    return F.when(
        ok,
        F.try_make_timestamp_ntz(
            g(0).cast("int"), g(1).cast("int"), g(2).cast("int"), g(3).cast("int"), g(4).cast("int"),
            sec.cast("decimal(8,6)"),
        ),
    )


def parse_slash_date(text: Column) -> Column:
    """``yyyy/M/d`` as midnight TIMESTAMP_NTZ, NULL otherwise."""
    def g(i):
        return F.regexp_extract(text, _SLASH_DATE, i).cast("int")

    return F.when(
        text.rlike(_SLASH_DATE),
        F.try_make_timestamp_ntz(g(1), g(2), g(3), F.lit(0), F.lit(0), F.lit(0).cast("decimal(8,6)")),
    )


def serial_to_timestamp(text: Column, invalid=BLANK_SENTINEL) -> Column:
    """Spreadsheet day number (days since 1899-12-30) truncated to seconds."""
    n = F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("decimal(30,10)"))
    ok = n.between(_SERIAL_MIN, _SERIAL_MAX)
    secs = F.floor(n * F.lit(86400)).cast("bigint")
    value = F.when(ok, F.timestamp_add("SECOND", secs, ntz(EPOCH_1899)))
    return value if invalid is None else F.coalesce(value, ntz(invalid))


def serial_day_text(text: Column, invalid_text: str = "19000101") -> Column:
    """Spreadsheet day number as ``yyyyMMdd`` (fraction ignored)."""
    ts = serial_to_timestamp(text, invalid=None)
    return F.coalesce(F.date_format(ts, "yyyyMMdd"), F.lit(invalid_text))


def timestamp_nullable(text: Column) -> Column:
    """The nullable loader profile: ISO with ``-``, slash forms with ``/``,
    anything else (and any failure) NULL."""
    return (
        F.when(text.contains("-"), parse_iso(text))
        .when(text.contains("/"), parse_slash(text))
    )


def timestamp_sentinel(text: Column) -> Column:
    """The sentinel loader profile: never NULL.

    Failed text with ``-`` or ``/`` gives 1990-01-01, a bare decimal is a
    spreadsheet day number, blank or other text gives 1900-01-01.
    """
    return (
        F.when(text.contains("-"), F.coalesce(parse_iso(text), ntz(BAD_SENTINEL)))
        .when(text.contains("/"), F.coalesce(parse_slash(text), ntz(BAD_SENTINEL)))
        .when(text.rlike(PLAIN_DECIMAL), serial_to_timestamp(text))
        .otherwise(ntz(BLANK_SENTINEL))
    )


def with_timestamp_profiles(df, text_col: str, nullable: str | None, sentinel: str | None):
    """Add the nullable and/or sentinel parse of ``text_col`` to ``df``.

    The text is parsed once (ISO, slash forms, day number) into helper
    columns and both profiles are derived from those, instead of each
    profile evaluating the same regular expressions again.
    """
    from pyspark.sql import functions as F

    text = F.col(text_col)
    staged = df.withColumns({
        "_ts_dash": text.contains("-"),
        "_ts_slash": text.contains("/"),
        "_ts_iso": F.when(text.contains("-"), parse_iso(text)),
        "_ts_sl": F.when(~text.contains("-") & text.contains("/"), parse_slash(text)),
        "_ts_num": text.rlike(PLAIN_DECIMAL),
    })
    out = {}
    if nullable:
        out[nullable] = F.when(F.col("_ts_dash"), F.col("_ts_iso")).when(F.col("_ts_slash"), F.col("_ts_sl"))
    if sentinel:
        out[sentinel] = (
            F.when(F.col("_ts_dash"), F.coalesce(F.col("_ts_iso"), ntz(BAD_SENTINEL)))
            .when(F.col("_ts_slash"), F.coalesce(F.col("_ts_sl"), ntz(BAD_SENTINEL)))
            .when(F.col("_ts_num"), serial_to_timestamp(text))
            .otherwise(ntz(BLANK_SENTINEL))
        )
    return staged.withColumns(out).drop("_ts_dash", "_ts_slash", "_ts_iso", "_ts_sl", "_ts_num")


def fiscal_year_of_yymm(yymm: Column, start_month: int = 4) -> Column:
    """Fiscal year of a ``yyMM`` text: months before ``start_month`` belong to
    the previous year; with ``start_month`` 12, December counts for the next."""
    yy = F.substring(yymm, 1, 2).cast("int")
    mm = F.substring(yymm, 3, 2).cast("int")
    return fiscal_year(2000 + yy, mm, start_month)


def fiscal_year(year: Column, month: Column, start_month: int = 4) -> Column:
    if start_month == 12:
        return F.when(month >= 12, year + 1).otherwise(year)
    return F.when(month < start_month, year - 1).otherwise(year)


def fiscal_year_of_period(period: Column, start_month: int = 4) -> Column:
    """Fiscal year of a ``yyyyMM`` integer period."""
    return fiscal_year(F.floor(period / 100).cast("int"), (period % 100).cast("int"), start_month)
