"""Rounding, safe division and percentage expressions.

Two rounding rules are in use: reports written in SQL round halves away from
zero (``round``), notebook-style metrics round halves to even (``bround``).
Division returns NULL for a zero or NULL divisor instead of failing under ANSI
mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(col: Column, digits: int) -> Column:
    """Round halves away from zero on the value's 15-significant-digit decimal form.

    A double such as 55.574999999999996 prints as 55.575 to 15 digits, the
    precision a double reliably carries, and rounds up to 55.58 as a SQL
    database rounding the decimal value would.
    """
    x = col.cast("double")
    as_decimal = F.format_string("%.15g", x).cast("decimal(38,15)")
    return F.when(x.isNotNull(), F.round(as_decimal, digits).cast("double"))


def round_half_even(col: Column, digits: int) -> Column:
    """Round halves to the even neighbour."""
    return F.bround(col, digits)


def safe_div(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def pct(num: Column, den: Column, digits: int | None = None, half_even: bool = True) -> Column:
    """``100 * num / den``, optionally rounded; NULL on a zero divisor."""
    value = safe_div(num * F.lit(100.0), den)
    if digits is None:
        return value
    return round_half_even(value, digits) if half_even else round_half_up(value, digits)
