"""Calendar expressions: order-date parsing, the date key and day attributes."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from beanstack.functions.text import strip_edges

# Accepted order-date spellings: month/day/year with one- or two-digit month and
# day, or ISO year-month-day.
US_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_order_date(col: Column | str) -> Column:
    """Date of an order, or null when the text is not a real date.

    Edge white space is removed first.  Impossible dates such as ``2/30/2022``
    or ``13/45/2021`` give null.
    """
    return parse_stripped_date(strip_edges(col))


def parse_stripped_date(col: Column | str) -> Column:
    """As :func:`parse_order_date` for text already stripped of edge white space."""
    s = F.col(col) if isinstance(col, str) else col
    return (
        F.when(s.rlike(US_DATE), F.try_to_date(s, "M/d/yyyy"))
        .when(s.rlike(ISO_DATE), F.try_to_date(s, "yyyy-MM-dd"))
    )


def date_key(col: Column | str) -> Column:
    """Integer ``yyyyMMdd`` key of a date."""
    d = F.col(col) if isinstance(col, str) else col
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_name(col: Column | str) -> Column:
    """Full English month name (``September``)."""
    return F.date_format(col, "MMMM")


def weekday_name(col: Column | str) -> Column:
    """Full English day name (``Thursday``)."""
    return F.date_format(col, "EEEE")


def is_weekend(col: Column | str) -> Column:
    """True on Saturday and Sunday (``weekday`` counts Monday as 0)."""
    d = F.col(col) if isinstance(col, str) else col
    return F.weekday(d) >= 5


def calendar_columns(col: Column | str) -> list[Column]:
    """The attributes of the date dimension for a date column."""
    d = F.col(col) if isinstance(col, str) else col
    return [
        date_key(d).alias("date_id"),
        d.alias("full_date"),
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        month_name(d).alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        weekday_name(d).alias("weekday"),
        is_weekend(d).alias("is_weekend"),
    ]
