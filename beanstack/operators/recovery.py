"""Sales amounts that cleaning cannot read, recovered from their text or from price and packs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from beanstack.functions.dates import parse_order_date
from beanstack.functions.text import null_tokens, parse_plain_decimal, strip_edges
from beanstack.schemas import SUM_DECIMAL

# An amount as people type it: a dollar sign and commas between groups of three digits are allowed.
TYPED_AMOUNT = r"^-?\$?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?$"
TYPED_DECIMAL = "decimal(20,6)"


def typed_amount(text: str) -> Column:
    """The amount that a text such as ``$1,234.50`` names, or null (``1,5`` names none)."""
    stripped = strip_edges(text)
    return F.when(stripped.rlike(TYPED_AMOUNT), F.translate(stripped, "$,", "").try_cast(TYPED_DECIMAL))


def sales_sources(raw_lines: DataFrame) -> DataFrame:
    """Every dated order line with its sales amount and where that comes from.

    ``source`` is ``stored`` where cleaning reads the amount, ``text`` where only a more lenient
    reading does, ``price`` where quantity times unit price has to stand in, else ``none``.
    """
    lines = raw_lines.select(
        "order_id", "src_file", "src_line", parse_order_date(null_tokens("order_date")).alias("order_date"),
        parse_plain_decimal("sales").alias("stored"), typed_amount("sales").alias("text"),
        (F.round(typed_amount("unit_price"), 2).try_cast("decimal(16,2)") * typed_amount("quantity")).alias("price"))
    names = ("stored", "text", "price")
    source = F.coalesce(*[F.when(F.col(n).isNotNull(), F.lit(n)) for n in names], F.lit("none"))
    amount = F.coalesce(*[F.round(n, 2).cast("decimal(30,2)") for n in names])
    return lines.where("order_date is not null").select(
        "order_id", "order_date", "src_file", "src_line", source.alias("source"), amount.alias("amount"))


def sales_by_source(lines: DataFrame) -> DataFrame:
    """Lines and sales per order year and source of the amount."""
    return lines.groupBy(F.year("order_date").alias("year"), "source").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(SUM_DECIMAL).alias("total_sales"))
