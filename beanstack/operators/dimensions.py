"""Dimension builders: candidates, exclusions and dense keys.

Each dimension is built as: whole-row ``distinct`` (null equals null) -> one
``groupBy`` on the natural key that counts the distinct rows and flags any row
breaking a declared bound -> keep keys with exactly one clean row -> number the
rows in natural-key order.  Keys that conflict or break bounds are left out
entirely and reported by :func:`dimension_rejects`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from beanstack.functions.codes import COFFEE_NAMES, ROAST_NAMES, decode
from beanstack.functions.dates import calendar_columns
from beanstack.functions.numeric import fits_decimal, round_half_up
from beanstack.functions.text import char_length
from beanstack.operators.keys import number_rows
from beanstack.schemas import (CUSTOMER_COLUMNS, CUSTOMER_TEXT_LIMITS, COUNTRY_COLUMNS,
                               LOCATION_TEXT_LIMITS, PRODUCT_TEXT_LIMITS)

# Product numbers and the decimal type each must fit after rounding.
PRODUCT_DECIMALS = {
    "size": ("size_kg", 4, 2),
    "unit_price": ("unit_price", 10, 2),
    "price_per_100g": ("price_per_100g", 10, 2),
    "profit": ("profit_per_unit", 10, 2),
}


def _too_long(limits: dict[str, int]) -> Column:
    checks = [F.coalesce(char_length(c) > n, F.lit(False)) for c, n in limits.items()]
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return out


def customer_bounds_broken() -> Column:
    return _too_long(CUSTOMER_TEXT_LIMITS)


def product_bounds_broken() -> Column:
    out = _too_long(PRODUCT_TEXT_LIMITS)
    for src, (_, precision, scale) in PRODUCT_DECIMALS.items():
        out = out | ~fits_decimal(src, precision, scale)
    return out


def location_bounds_broken() -> Column:
    return _too_long(LOCATION_TEXT_LIMITS)


def _resolve_keys(candidates: DataFrame, key: str, broken: Column) -> DataFrame:
    """One row per natural key: distinct-row count, any broken bound, the row."""
    return candidates.groupBy(key).agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.max(broken.cast("int")).alias("broken"),
        F.first(F.struct(*candidates.columns)).alias("row"),
    )


def _keep_clean(resolved: DataFrame) -> DataFrame:
    return resolved.where((F.col("distinct_rows") == 1) & (F.col("broken") == 0)).select("row.*")


def customer_candidates(clean_customers: DataFrame) -> DataFrame:
    """Cleaned customer rows without whole-row duplicates."""
    return clean_customers.select(*CUSTOMER_COLUMNS).distinct()


def product_candidates(clean_products: DataFrame) -> DataFrame:
    """Cleaned product rows without whole-row duplicates."""
    return clean_products.distinct()


def location_candidates(countries: DataFrame) -> DataFrame:
    """Country lookup rows without whole-row duplicates."""
    return countries.select(*COUNTRY_COLUMNS).distinct()


def dim_customer(clean_customers: DataFrame, counts: list[int] | None = None) -> DataFrame:
    """Customer dimension: one row per clean, unambiguous customer id."""
    resolved = _resolve_keys(customer_candidates(clean_customers), "customer_id",
                             customer_bounds_broken())
    keyed = number_rows(_keep_clean(resolved), [F.col("customer_id")], "customer_sk",
                        counts=counts)
    return keyed.select(F.col("customer_sk").cast("int"), *CUSTOMER_COLUMNS)


def dim_product(clean_products: DataFrame, counts: list[int] | None = None) -> DataFrame:
    """Product dimension with decoded names and prices rounded to 2 decimals."""
    resolved = _resolve_keys(product_candidates(clean_products), "product_id",
                             product_bounds_broken())
    kept = _keep_clean(resolved)
    keyed = number_rows(kept, [F.col("product_id")], "product_sk", counts=counts)
    return keyed.select(
        F.col("product_sk").cast("int"),
        "product_id",
        "coffee_type",
        decode("coffee_type", COFFEE_NAMES).alias("coffee_name"),
        "roast_type",
        decode("roast_type", ROAST_NAMES).alias("roast_name"),
        *[round_half_up(src, s, p).alias(dst) for src, (dst, p, s) in PRODUCT_DECIMALS.items()],
    )


def dim_location(countries: DataFrame, counts: list[int] | None = None) -> DataFrame:
    """Location dimension: one row per unambiguous country, values as given."""
    resolved = _resolve_keys(location_candidates(countries), "country",
                             location_bounds_broken())
    keyed = number_rows(_keep_clean(resolved), [F.col("country")], "location_id",
                        counts=counts)
    return keyed.select(F.col("location_id").cast("int"), *COUNTRY_COLUMNS)


def dim_date(clean_lines: DataFrame) -> DataFrame:
    """One row per distinct order date that occurs; gaps are not filled."""
    return clean_lines.select("order_date").distinct().select(*calendar_columns("order_date"))


def dimension_rejects(clean_customers: DataFrame, clean_products: DataFrame,
                      countries: DataFrame) -> DataFrame:
    """Candidate dimension rows left out of the dimensions, with the reason.

    ``duplicate_key`` when the natural key has two or more distinct rows,
    ``out_of_bounds`` when one of its rows breaks a declared length or precision.
    """
    parts = []
    for table, key, candidates, broken in (
        ("dim_customer", "customer_id", customer_candidates(clean_customers),
         customer_bounds_broken()),
        ("dim_product", "product_id", product_candidates(clean_products),
         product_bounds_broken()),
        ("dim_location", "country", location_candidates(countries),
         location_bounds_broken()),
    ):
        flags = candidates.groupBy(F.col(key).alias("__key")).agg(
            F.count(F.lit(1)).alias("distinct_rows"),
            F.max(broken.cast("int")).alias("broken"),
        ).where((F.col("distinct_rows") > 1) | (F.col("broken") == 1))
        rows = candidates.join(flags, F.col(key).eqNullSafe(F.col("__key")), "inner")
        parts.append(rows.select(
            F.lit(table).alias("table_name"),
            F.lit(key).alias("key_column"),
            F.col(key).cast("string").alias("key_value"),
            F.when(F.col("distinct_rows") > 1, F.lit("duplicate_key"))
            .otherwise(F.lit("out_of_bounds")).alias("reason"),
            F.to_json(F.struct(*[F.col(c) for c in candidates.columns]),
                      {"ignoreNullFields": "false"}).alias("row_json"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def clean_customer_rows(clean_customers: DataFrame) -> DataFrame:
    """One row per unambiguous, in-bounds customer id, without a key yet."""
    resolved = _resolve_keys(customer_candidates(clean_customers), "customer_id",
                             customer_bounds_broken())
    return _keep_clean(resolved)


def merge_dim_customer(existing: DataFrame, clean_customers: DataFrame) -> DataFrame:
    """Upsert cleaned customers into an existing customer dimension.

    A known id keeps its ``customer_sk`` and takes the incoming attributes; a new
    id gets a key above every existing key, in ascending id order; ids absent
    from the input stay as they are.  Merging the same input twice changes
    nothing.
    """
    incoming = clean_customer_rows(clean_customers)
    known = existing.select(F.col("customer_id").alias("__id"), "customer_sk")
    matched = incoming.join(known, incoming["customer_id"].eqNullSafe(known["__id"]), "inner")
    updated = matched.select("customer_sk", *CUSTOMER_COLUMNS)
    untouched = existing.join(incoming.select(F.col("customer_id").alias("__id")),
                              existing["customer_id"].eqNullSafe(F.col("__id")), "left_anti")
    fresh = incoming.join(known, incoming["customer_id"].eqNullSafe(known["__id"]), "left_anti")
    top = existing.agg(F.max("customer_sk").alias("m")).first()["m"] or 0
    numbered = number_rows(fresh, [F.col("customer_id")], "customer_sk", start=top + 1)
    added = numbered.select(F.col("customer_sk").cast("int"), *CUSTOMER_COLUMNS)
    return (untouched.select("customer_sk", *CUSTOMER_COLUMNS)
            .unionByName(updated).unionByName(added))
