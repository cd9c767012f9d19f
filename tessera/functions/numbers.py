"""Numeric Column builders: parsing, safe arithmetic and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: str | Column, digits: int = 2) -> Column:
    """Round half away from zero (Spark ``round``), applied once at the output."""
    return F.round(col_(c), digits)


def safe_div(num: str | Column, den: str | Column) -> Column:
    """Division that yields null for a zero or null divisor."""
    return F.try_divide(col_(num), F.when(col_(den) != 0, col_(den)))


def parse_amount(c: str | Column, chars: str = "USD ", precision: int = 18, scale: int = 2) -> Column:
    """Trim a *set* of characters from both ends, then read a decimal number.

    ``'USD 25'``, ``'25 USD'`` and ``'USD22.5'`` all parse; empty or
    non-numeric text gives null.
    """
    trimmed = F.btrim(col_(c), F.lit(chars))
    return F.nullif(trimmed, F.lit("")).try_cast(f"decimal({precision},{scale})")


def parse_truncated_int(c: str | Column) -> Column:
    """Text such as ``' 41'``, ``'41.0'`` or ``'7.9'`` to an int, truncated toward zero."""
    num = F.nullif(F.trim(col_(c)), F.lit("")).try_cast("decimal(38,10)")
    return num.try_cast("int")


def horner(coefs: list[float], x: str | Column) -> Column:
    """Polynomial value ``c0 + c1 x + ... + cn x^n`` by Horner's rule."""
    xc = col_(x)
    acc = F.lit(float(coefs[-1]))
    for c in reversed(coefs[:-1]):
        acc = acc * xc + F.lit(float(c))
    return acc
