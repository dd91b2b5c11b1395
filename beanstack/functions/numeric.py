"""Rounding and precision expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F, types as T


def round_half_up(col: Column | str, scale: int, precision: int = 10) -> Column:
    """Round half away from zero to ``scale`` digits as ``decimal(precision, scale)``.

    A value that does not fit the precision gives null; :func:`fits_decimal`
    tells the two cases apart.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, scale).try_cast(T.DecimalType(precision, scale))


def fits_decimal(col: Column | str, precision: int, scale: int) -> Column:
    """True when the value, rounded half up to ``scale`` digits, fits the type.

    Null input counts as fitting: nothing is lost by storing it.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | F.round(c, scale).try_cast(T.DecimalType(precision, scale)).isNotNull()


def round_int(col: Column | str) -> Column:
    """Round half away from zero to a whole number that fits ``int``; else null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, 0).try_cast("int")
