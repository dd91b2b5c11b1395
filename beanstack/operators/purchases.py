"""Purchases over time: gaps between orders, loyalty status at each purchase, and returned packs.

One customer may hold a large share of all order lines.  What depends on the sequence of a
customer's days is therefore worked out on one row per customer and day, which the calendar
bounds, and joined back by customer and day, which spreads such a customer over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from beanstack.operators.joins import as_of
from beanstack.schemas import SUM_DECIMAL


def purchases(clean_lines: DataFrame) -> DataFrame:
    """One row per customer and order, dated by its earliest line; lines without customer left out."""
    return clean_lines.where("customer_id is not null").groupBy("customer_id", "order_id").agg(
        F.min("order_date").alias("order_date"))


def repeat_purchase_gaps(clean_lines: DataFrame) -> DataFrame:
    """Days since each customer's previous purchase, and the customer's exact median gap.

    Purchases of a day follow each other by order number: all but the first have a gap of 0 days.
    """
    bought = purchases(clean_lines)
    by_day = Window.partitionBy("customer_id").orderBy("order_date")
    days = bought.groupBy("customer_id", "order_date").agg(
        F.min("order_id").alias("first_order"), F.count(F.lit(1)).alias("n"))
    gap = F.datediff("order_date", F.lag("order_date").over(by_day))
    # The first purchase of a day has the gap to the day before, the n - 1 others have none.
    gaps = days.withColumn("gap", gap).select("*", F.explode(F.array(
        F.struct(F.lit(True).alias("first"), F.col("gap").alias("days"), F.lit(1).cast("long").alias("times")),
        F.struct(F.lit(False).alias("first"), F.lit(0).alias("days"), (F.col("n") - 1).alias("times")))).alias("g"))
    median = F.percentile("g.days", 0.5, F.col("g.times")).over(Window.partitionBy("customer_id"))
    firsts = gaps.withColumn("median_gap_days", median).where("g.first").select(
        "customer_id", "order_date", "first_order", "gap", "median_gap_days")
    return bought.join(firsts, ["customer_id", "order_date"]).select(
        "customer_id", "order_id", "order_date",
        F.when(F.col("order_id") == F.col("first_order"), F.col("gap")).otherwise(0).alias("gap_days"),
        "median_gap_days")


def sales_by_loyalty_at_purchase(clean_lines: DataFrame, history: DataFrame) -> DataFrame:
    """Yearly sales by the loyalty status that customers held on the day they ordered.

    ``history`` holds the versions of each customer with their first valid day.  A version without
    a loyalty value counts as ``No``; lines of unknown or not yet registered customers form a
    group of their own, with a null status.
    """
    held = as_of(clean_lines.select("customer_id", "order_date"), history, "customer_id", "order_date",
                 "valid_from", ["loyalty_card"])
    status = held.where("state is not null").select(
        "customer_id", "order_date", F.coalesce("state.loyalty_card", F.lit("No")).alias("loyalty_then"))
    lines = clean_lines.select("order_id", "customer_id", "order_date", F.round("sales", 2).alias("sales"))
    return lines.join(status, ["customer_id", "order_date"], "left").groupBy(
        F.year("order_date").alias("year"), "loyalty_then").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.coalesce(F.sum("sales"), F.lit(0)).cast(SUM_DECIMAL).alias("total_sales"))


def return_check(clean_lines: DataFrame) -> DataFrame:
    """Days on which customers returned packs, and whether they had bought that many by then.

    A negative quantity returns packs.  Copies of a delivered file line count once.  Purchases
    and returns are summed per customer, product and day, whenever their lines arrived, before
    the running totals are formed.
    """
    packs = F.round("quantity", 0).cast("long")
    lines = clean_lines.where("customer_id is not null and product_id is not null") \
        .dropDuplicates(["src_file", "src_line"]).withColumn("packs", packs).where("packs <> 0")
    returned = F.col("packs") < 0
    days = lines.groupBy("customer_id", "product_id", "order_date").agg(
        F.sum(F.when(returned, -F.col("packs")).otherwise(0)).alias("returned_packs"),
        F.sum(F.when(returned, 0).otherwise(F.col("packs"))).alias("bought_packs"),
        F.coalesce(-F.sum(F.when(returned, F.round("sales", 2))), F.lit(0)).cast(SUM_DECIMAL).alias("refund"))
    to_date = Window.partitionBy("customer_id", "product_id").orderBy("order_date")
    totals = days.withColumns({"bought_to_date": F.sum("bought_packs").over(to_date),
                               "returned_to_date": F.sum("returned_packs").over(to_date)})
    return totals.where("returned_packs > 0").select(
        "customer_id", "product_id", "order_date", "returned_packs", "refund", "bought_to_date",
        "returned_to_date", (F.col("returned_to_date") <= F.col("bought_to_date")).alias("covered"))
