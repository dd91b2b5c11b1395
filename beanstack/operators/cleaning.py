"""Typing and cleaning of the raw exports.

Cleaning is a single projection per table, so it fuses with the scan into one
code-generated stage; the only filter (undated order lines) sits right above it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from beanstack.functions.dates import parse_stripped_date
from beanstack.functions.text import (normalize_ratio, null_sentinels, null_tokens,
                                      parse_plain_decimal, parse_stripped_decimal,
                                      strip_edges)
from beanstack.schemas import CLEAN_DECIMAL
from beanstack.schemas import CUSTOMER_COLUMNS, ORDER_LINE_COLUMNS, PRODUCT_COLUMNS

ORDER_NUMERIC = ("quantity", "unit_price", "sales", "size")
PRODUCT_NUMERIC = ("size", "unit_price", "price_per_100g", "profit")

CLEAN_ORDER_COLUMNS = (
    "order_id", "order_date", "customer_id", "product_id", "quantity", "unit_price",
    "sales", "size", "profit", "profit_margin", "email", "country", "src_file", "src_line",
)


def typed_order_lines(raw: DataFrame) -> DataFrame:
    """Every raw order line, typed, with ``order_date`` null where it is unusable.

    Keeps ``src_file``, ``src_line`` and ``received_at`` for lineage reports.
    Three stacked projections -- null tokens, edge stripping, parsing -- so each
    value is stripped once even though the parsers look at it several times
    (Spark does not merge projections that would repeat non-trivial work).
    """
    lineage = [c for c in ("src_file", "src_line", "received_at") if c in raw.columns]
    nulled = raw.select(*[null_tokens(c).alias(c) for c in ORDER_LINE_COLUMNS], *lineage)
    stripped = nulled.select(
        "order_id", "customer_id", "product_id", "email", "country", *lineage,
        strip_edges("order_date").alias("order_date"),
        *[strip_edges(c).alias(c) for c in ORDER_NUMERIC],
        strip_edges(F.replace(F.col("profit"), F.lit(","), F.lit(""))).alias("profit"),
        strip_edges(F.replace(F.col("profit_margin"), F.lit("%"), F.lit("")))
        .alias("profit_margin"),
    )
    parsed = stripped.select(
        "order_id",
        parse_stripped_date("order_date").alias("order_date"),
        "customer_id",
        "product_id",
        *[parse_stripped_decimal(c).alias(c) for c in ORDER_NUMERIC],
        F.coalesce(parse_stripped_decimal("profit"), F.lit(0).cast(CLEAN_DECIMAL)).alias("profit"),
        F.coalesce(parse_stripped_decimal("profit_margin"), F.lit(0).cast(CLEAN_DECIMAL))
        .alias("profit_margin"),
        null_sentinels("email", ("0",)).alias("email"),
        "country",
        *lineage,
    )
    return parsed.withColumn("profit_margin", normalize_ratio(F.col("profit_margin")))


def clean_order_lines(raw: DataFrame) -> DataFrame:
    """Typed order lines with a valid date; repeats kept; lineage columns kept."""
    return typed_order_lines(raw).where(F.col("order_date").isNotNull())


def clean_orders(raw: DataFrame) -> DataFrame:
    """The cleaned order lines in their published column set."""
    return clean_order_lines(raw).select(*CLEAN_ORDER_COLUMNS)


def undated_order_counts(raw: DataFrame) -> DataFrame:
    """Input lines, undated lines before and after the date filter, kept lines.

    One pass: both counts come from the same aggregate over the typed lines.
    """
    typed = typed_order_lines(raw)
    undated = F.col("order_date").isNull()
    kept = F.col("order_date").isNotNull()  # the filter of clean_order_lines
    return typed.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(undated).alias("undated_before"),
        F.count_if(undated & kept).alias("undated_after"),
    ).select(
        "input_rows",
        "undated_before",
        "undated_after",
        (F.col("input_rows") - F.col("undated_before")).alias("kept_rows"),
    )


def clean_customers(raw: DataFrame) -> DataFrame:
    """Customer rows with missing-value tokens nulled; every row kept, untrimmed."""
    return raw.select(*[null_tokens(c).alias(c) for c in CUSTOMER_COLUMNS])


def clean_products(raw: DataFrame) -> DataFrame:
    """Product rows with tokens nulled and numeric columns coerced; every row kept."""
    return raw.select(
        *[
            parse_plain_decimal(null_tokens(c)).alias(c) if c in PRODUCT_NUMERIC
            else null_tokens(c).alias(c)
            for c in PRODUCT_COLUMNS
        ]
    )


def clean_countries(raw: DataFrame) -> DataFrame:
    """The country lookup as given (values kept untrimmed, case as given)."""
    return raw
