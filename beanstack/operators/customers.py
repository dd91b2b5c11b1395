"""Per-customer spend features and the reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from beanstack.operators.joins import maybe_broadcast
from beanstack.schemas import SUM_DECIMAL
from beanstack.sources.scratch import saved


def customer_features(view: DataFrame, default_loyalty: str = "No") -> DataFrame:
    """Per customer: total spent, lines, mean spend per line and loyalty flag.

    ``total_orders`` counts lines, not distinct orders, as the segmentation
    expects.  A customer's loyalty flag is one value from the customer
    dimension, so ``max`` picks it without ordering.
    """
    return view.groupBy("customer_id").agg(
        F.coalesce(F.sum("sales_amount"), F.lit(0)).cast(SUM_DECIMAL).alias("total_spent"),
        F.count(F.lit(1)).alias("total_orders"),
        F.avg(F.col("sales_amount").cast("double")).alias("avg_order"),
        F.coalesce(F.max("loyalty_card"), F.lit(default_loyalty)).alias("loyalty"),
    )


def loyalty_spend_comparison(features: DataFrame) -> DataFrame:
    """Customers, mean spend and mean lines per loyalty value."""
    return features.groupBy("loyalty").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.col("total_spent").cast("double")).alias("avg_spent"),
        F.avg(F.col("total_orders").cast("double")).alias("avg_lines"),
    )


def top_customers_by_spend(features: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest spend, ties by id; ranked 1..k.

    ``orderBy().limit()`` is planned as a top-k per task plus a final merge, so
    no task sorts all customers; the rank is taken over the k survivors.
    """
    order = [F.col("total_spent").desc(), F.col("customer_id").asc()]
    top = features.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "customer_id", "total_spent", "total_orders")


def approx_distinct_customers(clean_lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per order year (HyperLogLog++)."""
    return clean_lines.groupBy(F.year("order_date").alias("year")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("long").alias("distinct_customers"))


def approx_sales_quantiles(view: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of line sales per coffee type.

    ``percentile_approx`` keeps a bounded sketch per group and task (rank error
    about 1/accuracy) and returns values that occur in the data.
    """
    q = F.percentile_approx("sales_amount", [0.5, 0.9, 0.99], accuracy)
    agg = (view.where(F.col("sales_amount").isNotNull())
           .groupBy("coffee_type")
           .agg(F.count(F.lit(1)).alias("lines"), q.alias("q")))
    return agg.select(
        "coffee_type", "lines",
        *[F.col("q")[i].cast("decimal(10,2)").alias(name)
          for i, name in enumerate(("p50", "p90", "p99"))],
    )


def heavy_customers(clean_lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Customers holding at least ``share`` of all dated lines, with their line counts.

    The counts are exact: a partial-aggregating ``groupBy`` costs one row per
    customer and task, which is the same shuffle a sketch would need to name its
    candidates, and exact counts meet any error bound.
    """
    per_customer = (clean_lines.where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id").agg(F.count(F.lit(1)).alias("est_lines")))
    total = clean_lines.count()
    return per_customer.where(F.col("est_lines") >= F.lit(total) * F.lit(share))


def cohort_retention(clean_lines: DataFrame) -> DataFrame:
    """Per month of first order and month since: how many of its customers ordered.

    Each customer is reduced to the set of its order months, so one shuffle serves both the
    cohort and the later activity.  What follows holds one row per cohort month.
    """
    month = F.trunc("order_date", "month")
    customers = clean_lines.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min(month).alias("cohort"), F.collect_set(month).alias("months"))
    active = customers.select("cohort", F.explode("months").alias("month")).groupBy("cohort", "month").count()
    cohorts = active.groupBy("cohort").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "count"))).alias("active"),
        F.max("month").alias("latest"))
    everywhere = cohorts.withColumn("latest", F.max("latest").over(Window.partitionBy()))
    rows = everywhere.select("cohort", "active", F.posexplode(F.sequence(
        "cohort", "latest", F.expr("INTERVAL 1 MONTH"))).alias("months_since", "month"))
    size = F.try_element_at("active", F.col("cohort"))
    count = F.coalesce(F.try_element_at("active", F.col("month")), F.lit(0)).cast("long")
    return rows.select(F.date_format("cohort", "yyyy-MM").alias("cohort_month"), "months_since",
                       size.alias("cohort_size"), count.alias("active_customers"), (count / size).alias("retention"))


def product_recommendations(keyed_lines: DataFrame, offers: int = 3) -> DataFrame:
    """Products that each customer has not bought but shares most buyers with those it has.

    A product's score is the number of customers who bought it together with each product the
    customer has.  These counts, one per pair of products, go to where the customers are, so a
    customer's candidates are made, added up and ranked in one task and never shuffled.
    """
    bought = keyed_lines.where(F.col("customer_sk").isNotNull() & F.col("product_sk").isNotNull()).groupBy(
        "customer_id", "product_id").agg(F.sum(F.coalesce("quantity", F.lit(0))).alias("packs")).where("packs > 0")
    owners = saved(bought.groupBy("customer_id").agg(F.collect_list("product_id").alias("owned")), "owners")
    pairs = owners.select("owned", F.explode("owned").alias("has")).select(
        "has", F.explode("owned").alias("product_id")).where("has <> product_id")
    together = saved(pairs.groupBy("has", "product_id").agg(F.count(F.lit(1)).alias("buyers")), "together")
    scores = owners.repartition("customer_id").select("customer_id", "owned", F.explode("owned").alias("has")).join(
        maybe_broadcast(together), "has").where(~F.array_contains("owned", F.col("product_id"))).groupBy(
        "customer_id", "product_id").agg(F.sum("buyers").alias("score"))
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    return scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= offers).select(
        "customer_id", "rank", "product_id", "score")
