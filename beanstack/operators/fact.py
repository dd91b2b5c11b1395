"""The sales fact and the flattened analysis view."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from beanstack.functions.dates import date_key
from beanstack.functions.numeric import round_half_up, round_int
from beanstack.operators.joins import lookup_key, maybe_broadcast
from beanstack.operators.keys import number_rows
from beanstack.schemas import FACT_SALES

FACT_COLUMNS = tuple(FACT_SALES.fieldNames())
# Order of sale_id: every fact column but the key itself, nulls first.
FACT_KEY_ORDER = FACT_COLUMNS[1:]

VIEW_COLUMNS = (
    "sale_id", "order_id", "customer_id", "loyalty_card", "country", "coffee_type",
    "coffee_name", "roast_type", "size_kg", "price_per_100g", "unit_price", "quantity",
    "sales_amount", "profit", "profit_margin", "year", "month",
)


def resolve_line_keys(clean_lines: DataFrame, dim_customer: DataFrame,
                      dim_product: DataFrame, dim_location: DataFrame,
                      sizes: dict[str, int] | None = None) -> DataFrame:
    """Clean order lines with the date key, three dimension keys and rounded measures.

    The raw ids, the order's country and the lineage columns are kept beside the
    fact columns so rejects and unresolved-key reports can name them.  Lookups
    compare text exactly (case and spaces count); an unmatched line keeps a null
    key.  Sales is copied, not recomputed.
    """
    lineage = [c for c in ("src_file", "src_line", "received_at") if c in clean_lines.columns]
    lines = clean_lines.select(
        "order_id",
        date_key("order_date").alias("date_id"),
        "order_date",
        "customer_id",
        "product_id",
        "country",
        round_int("quantity").alias("quantity"),
        round_half_up("unit_price", 2).alias("unit_price"),
        round_half_up("sales", 2).alias("sales_amount"),
        round_half_up("profit", 2).alias("profit"),
        round_half_up("profit_margin", 4).alias("profit_margin"),
        *lineage,
    )
    sizes = sizes or {}
    lines = lookup_key(lines, dim_customer, "customer_id", "customer_id", "customer_sk",
                       known_rows=sizes.get("dim_customer"))
    lines = lookup_key(lines, dim_product, "product_id", "product_id", "product_sk",
                       known_rows=sizes.get("dim_product"))
    lines = lookup_key(lines, dim_location, "country", "country", "location_id",
                       known_rows=sizes.get("dim_location"))
    return lines


def fact_sales(keyed_lines: DataFrame) -> DataFrame:
    """Number the keyed lines 1..n in the order of all fact columns, nulls first.

    Identical lines are kept and receive consecutive ids.  The keyed lines are
    cheap to recompute (one projection and broadcast lookups), so they are not
    persisted while the sort samples them.
    """
    fact = keyed_lines.select(*FACT_KEY_ORDER)
    numbered = number_rows(fact, [F.col(c).asc_nulls_first() for c in FACT_KEY_ORDER],
                           "sale_id", persist_input=False)
    return numbered.select(*FACT_COLUMNS)


def sales_view(fact: DataFrame, dim_date: DataFrame, dim_customer: DataFrame,
               dim_product: DataFrame, dim_location: DataFrame,
               sizes: dict[str, int] | None = None) -> DataFrame:
    """Fact lines whose four keys all resolve, with customer, product and date fields.

    A fact without ``sale_id`` gives a view without it.
    Country is the customer's; unit price is the line's.  The location join only
    removes lines from unlisted countries (a semi join adds no column).
    """
    sizes = sizes or {}
    dates = maybe_broadcast(dim_date.select("date_id", "year", "month"),
                            known_rows=sizes.get("dim_date"))
    customers = maybe_broadcast(
        dim_customer.select("customer_sk", "customer_id", "loyalty_card", "country"),
        known_rows=sizes.get("dim_customer"))
    products = maybe_broadcast(dim_product.select(
        "product_sk", "coffee_type", "coffee_name", "roast_type", "size_kg", "price_per_100g"),
        known_rows=sizes.get("dim_product"))
    locations = maybe_broadcast(dim_location.select("location_id"),
                                known_rows=sizes.get("dim_location"))
    view = (
        fact.join(dates, "date_id")
        .join(customers, "customer_sk")
        .join(products, "product_sk")
        .join(locations, "location_id", "left_semi")
    )
    return view.select(*[c for c in VIEW_COLUMNS if c in view.columns])
