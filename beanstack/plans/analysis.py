"""Sales reports over the warehouse, each taking ``(spark, raw_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beanstack.operators import (customer_history, customer_matches as matches, forecasts, loyalty, purchases,
                                 recovery, summaries)
from beanstack.operators import customers as cu
from beanstack.plans.star import Star
from beanstack.session import run_folder
from beanstack.sources.raw import read_order_lines, read_table
from beanstack.sources.store import WarehouseStore


def sales_by_country_year(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lines, sales and profit per customer country and year."""
    return summaries.sales_by_country_year(Star.from_dir(spark, raw_dir).line_view)


def monthly_type_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Packs sold and sales per month and coffee type."""
    return summaries.monthly_type_sales(Star.from_dir(spark, raw_dir).line_view)


def weekend_sales_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of each year's sales made on Saturdays and Sundays."""
    star = Star.from_dir(spark, raw_dir)
    fact = star.line_fact
    return summaries.weekend_sales_share(fact, star.dim_date, star.sizes.get("dim_date"))


def product_margin_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per product: lines, packs, sales, profit and realised margin."""
    star = Star.from_dir(spark, raw_dir)
    fact = star.line_fact
    return summaries.product_margin_summary(fact, star.dim_product,
                                            star.sizes.get("dim_product"))


def approx_distinct_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimated distinct buying customers per order year."""
    return cu.approx_distinct_customers(Star.from_dir(spark, raw_dir).clean_lines)


def approx_sales_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line sales per coffee type."""
    return cu.approx_sales_quantiles(Star.from_dir(spark, raw_dir).line_view)


def approx_top_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers holding at least 1% of all dated order lines."""
    return cu.heavy_customers(Star.from_dir(spark, raw_dir).clean_lines, 0.01)


def cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of each month's new customers that order again in every later month."""
    return cu.cohort_retention(Star.from_dir(spark, raw_dir).clean_lines)


def product_recommendations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Three products to offer each customer next, by what buyers of its products also buy."""
    return cu.product_recommendations(Star.from_dir(spark, raw_dir).keyed_lines)


def repeat_purchase_gap(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per purchase, the days since the customer's previous one and the customer's median gap."""
    return purchases.repeat_purchase_gaps(Star.from_dir(spark, raw_dir).clean_lines)


def sales_by_loyalty_at_purchase(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Yearly sales by the loyalty status that customers held on the day they ordered."""
    updates = customer_history.clean_updates(read_table(spark, raw_dir, "customer_updates"))
    return purchases.sales_by_loyalty_at_purchase(Star.from_dir(spark, raw_dir).clean_lines,
                                                  customer_history.customer_history(updates))


def repurchase_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Chance that each customer orders again within 90 days, now and 90 days ago."""
    return forecasts.repurchase_scores(Star.from_dir(spark, raw_dir).clean_lines)


def demand_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Packs of each coffee type and roast over the past year and next three months, as expected."""
    star = Star.from_dir(spark, raw_dir)
    products = star.dim_product
    return forecasts.demand_forecast(star.clean_lines, products, star.sizes.get("dim_product"))


def loyalty_card_effect(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Spending before and after a loyalty card starts, against customers without a card."""
    updates = customer_history.clean_updates(read_table(spark, raw_dir, "customer_updates"))
    return loyalty.loyalty_card_effect(Star.from_dir(spark, raw_dir).clean_lines,
                                       customer_history.customer_history(updates))


def return_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Returned packs per customer, product and day, and whether they had been bought by then."""
    return purchases.return_check(Star.from_dir(spark, raw_dir).clean_lines)


def customer_matches(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every customer number with the person that it belongs to."""
    return matches.customer_matches(read_table(spark, raw_dir, "shop_customers"))


def sales_recovery(spark: SparkSession, raw_dir: str, store_root: str | None = None) -> DataFrame:
    """Yearly sales by where their amounts come from; recovered lines go to a corrections table.

    The corrections have a store of their own, so the stored fact stays as it is.
    """
    lines = recovery.sales_sources(read_order_lines(spark, raw_dir))
    store = WarehouseStore(spark, store_root or run_folder(spark, "sales_corrections"))
    version = store.begin()
    version.write("sales_corrections", lines.where("source in ('text', 'price')"))
    version.commit()
    return recovery.sales_by_source(lines)
