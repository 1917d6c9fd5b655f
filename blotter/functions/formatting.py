"""Number formatting for the saved text reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(x: Column, digits: int = 4) -> Column:
    """Round a double to ``digits`` decimals, halves away from zero.

    Goes through ``decimal(38, 18)`` so that the rounding works on the
    decimal value the double prints as, not on its binary neighbour.
    """
    return F.round(x.cast("decimal(38,18)"), digits)


def plain_decimal(x: Column, digits: int = 4) -> Column:
    """Render a rounded value in plain notation, never exponent form.

    Trailing zeros are dropped except one digit after the point, so the
    results look like ``1.0``, ``0.5``, ``0.0892``, ``-0.0044``; a value
    that rounds to zero is ``0.0``.
    """
    r = round_half_away(x, digits)
    text = F.regexp_replace(r.cast("string"), r"0+$", "")
    text = F.regexp_replace(text, r"\.$", ".0")
    text = F.when(~text.contains("."), F.concat(text, F.lit(".0"))).otherwise(text)
    return F.when(r == 0, F.lit("0.0")).otherwise(text)
