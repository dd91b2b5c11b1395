"""Text cleaning expressions for the raw exports.

All of them are native Spark expressions, so they stay inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from beanstack.schemas import CLEAN_DECIMAL

# Text that spreadsheet exports use for a missing value; a field equal to one of
# these (or empty) is read as null.
NA_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "#N/A")

# A plain decimal number: optional minus, digits, optional point and digits.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"


def null_tokens(col: Column | str, tokens: tuple[str, ...] = NA_TOKENS) -> Column:
    """Null when the whole value is one of ``tokens``; otherwise unchanged."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~c.isin(*tokens), c)


def null_sentinels(col: Column | str, values: tuple[str, ...]) -> Column:
    """Null when the value equals one of ``values`` exactly."""
    return null_tokens(col, values)


# Characters removed from both ends by :func:`strip_edges`.
EDGE_WHITESPACE = " \t\n\r\f\u000b"


def strip_edges(col: Column | str) -> Column:
    """Remove white space (spaces, tabs, line breaks) at both ends (no regex)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(EDGE_WHITESPACE))


def parse_plain_decimal(col: Column | str, dtype=CLEAN_DECIMAL) -> Column:
    """Trimmed text that is a plain decimal number, as a decimal; else null.

    ``1,234.50`` and ``$3.10`` are not plain numbers and give null.
    """
    return parse_stripped_decimal(strip_edges(col), dtype)


def parse_stripped_decimal(col: Column | str, dtype=CLEAN_DECIMAL) -> Column:
    """As :func:`parse_plain_decimal` for text already stripped of edge white space."""
    s = F.col(col) if isinstance(col, str) else col
    return F.when(s.rlike(PLAIN_DECIMAL), s.try_cast(dtype))


def normalize_ratio(value: Column, dtype=CLEAN_DECIMAL) -> Column:
    """Divide by 100 where the value is above 1; keep it otherwise."""
    return F.when(value > 1, (value / F.lit(100)).cast(dtype)).otherwise(value)


def char_length(col: Column | str) -> Column:
    """Length in characters (not bytes)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.char_length(c)
