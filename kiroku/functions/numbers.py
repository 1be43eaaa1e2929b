"""Text-to-number conversions of the loaders, under both loader profiles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kiroku.functions.text import strip_ws

# A plain decimal: optional sign, ASCII digits, optional point and digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# An unscaled integer: optional sign and ASCII digits.
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"


def plain_decimal(text: Column, dtype: str, trim: bool = True, default=0) -> Column:
    """Parse a plain decimal into ``dtype``; anything else becomes ``default``.

    ``trim=True`` is the nullable loader profile (surrounding spaces are
    ignored); ``trim=False`` is the sentinel profile, where ``" 12 "`` is
    invalid.  Values that do not fit ``dtype`` are invalid too.
    """
    t = strip_ws(text) if trim else text
    parsed = F.when(t.rlike(PLAIN_DECIMAL), t.try_cast(dtype))
    if default is None:
        return parsed
    return F.coalesce(parsed, F.lit(default).cast(dtype))


def implied_scale(text: Column, scale: int, dtype: str, truncate: bool, default=0) -> Column:
    """Unscaled digits divided by ``10**scale``.

    With ``truncate`` the fraction is dropped toward zero, as these files are
    loaded (``12345`` at scale 2 gives ``123.00``); otherwise it is kept.
    """
    t = strip_ws(text)
    n = F.when(t.rlike(SIGNED_DIGITS), t.try_cast("decimal(38,0)"))
    divisor = F.lit(10 ** scale).cast("decimal(38,0)")
    if truncate:
        q = F.floor(F.try_divide(F.abs(n), divisor))
        value = F.when(n < 0, -q).otherwise(q)
    else:
        value = F.try_divide(n, divisor)
    parsed = value.try_cast(dtype)
    if default is None:
        return parsed
    return F.coalesce(parsed, F.lit(default).cast(dtype))


def whole_number(text: Column, dtype: str = "decimal(20,0)") -> Column:
    """Trimmed all-digit text as a number, else NULL (used to compare codes)."""
    t = strip_ws(text)
    return F.when(t.rlike(r"^[0-9]+\z"), t.try_cast(dtype))
