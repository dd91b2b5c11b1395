"""Data-quality jobs: uniqueness, references, declared bounds, unresolved keys, rejects.

Spark does not enforce keys or declared lengths on Parquet tables, so the load
runs these checks and refuses to write when references are broken.  Every check
aggregates before it joins: a fact with billions of lines is first reduced to
one row per key value, and only that reaches the dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from beanstack.functions.numeric import fits_decimal
from beanstack.functions.text import char_length
from beanstack.operators.dimensions import (PRODUCT_DECIMALS, customer_candidates,
                                            location_candidates, product_candidates)
from beanstack.schemas import (CUSTOMER_TEXT_LIMITS, LOCATION_TEXT_LIMITS, ORDER_TEXT_LIMITS,
                               PRODUCT_TEXT_LIMITS)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_unique(candidates: DataFrame, key: str, table_name: str) -> DataFrame:
    """Non-null natural keys held by two or more distinct candidate rows."""
    return (
        candidates.where(F.col(key).isNotNull())
        .groupBy(key).agg(F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("distinct_rows") > 1)
        .select(F.lit(table_name).alias("table_name"), F.lit(key).alias("key_column"),
                F.col(key).cast("string").alias("key_value"), "distinct_rows")
    )


def check_unique_keys(clean_customers: DataFrame, clean_products: DataFrame,
                      countries: DataFrame) -> DataFrame:
    """Natural keys of the three looked-up dimensions that would break uniqueness."""
    return _union([
        check_unique(customer_candidates(clean_customers), "customer_id", "dim_customer"),
        check_unique(product_candidates(clean_products), "product_id", "dim_product"),
        check_unique(location_candidates(countries), "country", "dim_location"),
    ])


FACT_KEYS = (("date_id", "dim_date"), ("customer_sk", "dim_customer"),
             ("product_sk", "dim_product"), ("location_id", "dim_location"))


def _key_rows(df: DataFrame, keys) -> DataFrame:
    """One row per line and key column, with the key as ``key``."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("key_column"), F.col(k).cast("long").alias("key")) for k in keys]))
        .alias("k")).select("k.*")


def check_foreign_keys(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Per fact key column: non-null lines checked and lines whose key has no dimension row.

    The fact is read once for all keys, and reduced to one row per key value before the join.
    """
    keys = [k for k, _ in FACT_KEYS]
    used = (_key_rows(fact, keys).where("key is not null")
            .groupBy("key_column", "key").agg(F.count(F.lit(1)).alias("lines")))
    known = _union([_key_rows(dims[dim], [k]) for k, dim in FACT_KEYS]).distinct() \
        .withColumn("known", F.lit(True))
    found = used.join(known, ["key_column", "key"], "left").groupBy("key_column").agg(
        F.sum("lines").alias("checked_lines"),
        F.sum(F.when(F.col("known").isNull(), F.col("lines"))).alias("missing_lines"))
    return _one_row_each("key_column", keys, found, ("checked_lines", "missing_lines"))


def _one_row_each(column: str, values: list[str], found: DataFrame, counts) -> DataFrame:
    """``found`` with a row of zeros for each of ``values`` that it lacks."""
    listed = found.sparkSession.createDataFrame([(v,) for v in values], f"{column} string")
    return listed.join(found, column, "left").select(
        column, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])


def _too_long(limits: dict[str, int]) -> list[tuple[str, str, Column]]:
    return [(c, c, char_length(c) > n) for c, n in limits.items()]


def _violations(df: DataFrame, table: str, key: str,
                checks: list[tuple[str, str, Column]]) -> DataFrame:
    """One row per broken check, in a single pass; ``checks`` holds (column, source, is broken)."""
    found = F.array_compact(F.array(*[
        F.when(broken, F.struct(F.lit(column).alias("column_name"),
                                F.col(source).cast("string").alias("bad_value")))
        for column, source, broken in checks]))
    return df.select(F.col(key).cast("string").alias("natural_key"), F.explode(found).alias("v")).select(
        F.lit(table).alias("table_name"), "v.column_name", "natural_key", "v.bad_value")


def fact_bound_violations(clean_lines: DataFrame) -> DataFrame:
    """Order lines' values that do not fit their fact column and load as null, or are too long.

    Amounts are judged rounded to 2 decimals, margins to 4, quantities as whole numbers.
    """
    amounts = [(column, source, ~fits_decimal(source, 10, scale)) for source, column, scale in (
        ("unit_price", "unit_price", 2), ("sales", "sales_amount", 2), ("profit", "profit", 2),
        ("profit_margin", "profit_margin", 4))]
    quantity = F.col("quantity").isNotNull() & F.round("quantity", 0).try_cast("int").isNull()
    return _violations(clean_lines, "fact_sales", "order_id",
                       [*_too_long(ORDER_TEXT_LIMITS), *amounts, ("quantity", "quantity", quantity)])


def check_bounds(clean_customers: DataFrame, clean_products: DataFrame,
                 countries: DataFrame, clean_lines: DataFrame) -> DataFrame:
    """Values too long for their declared length or too large for their precision.

    Dimension candidates are checked against their dimension; cleaned order
    lines against the fact.
    """
    numbers = [(dst, src, ~fits_decimal(src, p, s)) for src, (dst, p, s) in PRODUCT_DECIMALS.items()]
    return _union([
        _violations(customer_candidates(clean_customers), "dim_customer", "customer_id",
                    _too_long(CUSTOMER_TEXT_LIMITS)),
        _violations(product_candidates(clean_products), "dim_product", "product_id",
                    [*_too_long(PRODUCT_TEXT_LIMITS), *numbers]),
        _violations(location_candidates(countries), "dim_location", "country",
                    _too_long(LOCATION_TEXT_LIMITS)),
        fact_bound_violations(clean_lines),
    ]).distinct()


LOOKUPS = (("customer", "customer_sk", "customer_id"),
           ("product", "product_sk", "product_id"),
           ("country", "location_id", "country"))


def unresolved_key_counts(keyed_lines: DataFrame) -> DataFrame:
    """Per lookup: fact lines with a null key, and distinct raw values behind them.

    A null raw value counts as one value.  The lines are read once for all lookups, and reduced
    to one row per raw value before the distinct count.
    """
    misses = F.array_compact(F.array(*[
        F.when(F.col(key).isNull(), F.struct(F.lit(lookup).alias("lookup"), F.col(raw).alias("value")))
        for lookup, key, raw in LOOKUPS]))
    found = (keyed_lines.select(F.explode(misses).alias("m"))
             .groupBy("m.lookup", "m.value").agg(F.count(F.lit(1)).alias("lines"))
             .groupBy("lookup").agg(F.sum("lines").alias("null_lines"),
                                    F.count(F.lit(1)).alias("distinct_values")))
    return _one_row_each("lookup", [lookup for lookup, _, _ in LOOKUPS], found,
                         ("null_lines", "distinct_values"))


def order_line_rejects(typed_lines: DataFrame, keyed_lines: DataFrame) -> DataFrame:
    """Every raw line dropped for its date, or loaded with an unresolved key, with the reason.

    An undated line gives only ``invalid_date``; a dated line gives one row per
    unresolved key (``unknown_customer``, ``unknown_product``, ``unknown_country``).
    """
    undated = typed_lines.where(F.col("order_date").isNull()).select(
        "src_file", "src_line", "order_id", F.lit("invalid_date").alias("reason"))
    reasons = F.array_compact(F.array(
        F.when(F.col("customer_sk").isNull(), F.lit("unknown_customer")),
        F.when(F.col("product_sk").isNull(), F.lit("unknown_product")),
        F.when(F.col("location_id").isNull(), F.lit("unknown_country")),
    ))
    unresolved = (
        keyed_lines.where(F.col("customer_sk").isNull() | F.col("product_sk").isNull()
                          | F.col("location_id").isNull())
        .select("src_file", "src_line", "order_id", F.explode(reasons).alias("reason"))
    )
    return undated.unionByName(unresolved)
