"""Looking ahead: who will buy again, and how many packs to have ready."""

from __future__ import annotations

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window, functions as F

from beanstack.operators.joins import maybe_broadcast
from beanstack.session import shared_dir

FEATURES = ("active_days", "recent_days", "months_since", "months_known")


def _steps(value: Column, per_doubling: int) -> Column:
    """A logarithmic scale cut into steps, so that few distinct values remain."""
    return F.floor(F.log2(value + 1) * per_doubling) / per_doubling


def customer_activity(clean_lines: DataFrame, dates: list[datetime.date], days_ahead: int) -> DataFrame:
    """Per date and customer known by then: the customer's history, and whether it ordered again.

    The history rests on the days up to ``as_of`` alone, ``ordered_again`` on the ``days_ahead``
    days after it.  Lines are first reduced to one row per customer and day, so a customer with
    very many lines is as light as any other.
    """
    days = clean_lines.where("customer_id is not null").select("customer_id", "order_date").distinct()
    known = F.col("order_date") <= F.col("as_of")
    age = F.datediff("as_of", "order_date")
    per_date = days.withColumn("as_of", F.explode(F.array(*[F.lit(d) for d in dates]))).where(
        age >= -days_ahead).groupBy("as_of", "customer_id").agg(
        F.count_if(known).alias("days"), F.count_if(known & (age < 365)).alias("year_days"),
        F.min(F.when(known, age)).alias("last"), F.max(F.when(known, age)).alias("first"),
        F.max(~known).alias("ordered_again"))
    return per_date.where("days > 0").select(
        "as_of", "customer_id", "ordered_again",
        _steps(F.col("days"), 4).alias("active_days"), _steps(F.col("year_days"), 4).alias("recent_days"),
        _steps(F.col("last") / 30, 2).alias("months_since"), _steps(F.col("first") / 30, 2).alias("months_known"))


def _fit(cells: DataFrame) -> Column:
    """Chance of another order, learned from counted examples, as an expression of the features."""
    outcomes = cells.withColumn("o", F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("again").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (F.col("customers") - F.col("again")).alias("weight"))))) \
        .select(*FEATURES, "o.label", "o.weight").where("weight > 0")
    # The steps bound the number of cells.  One sorted partition makes every fit the same.
    ordered = outcomes.coalesce(1).sortWithinPartitions(*FEATURES, "label").persist()
    try:
        if ordered.isEmpty():
            return F.lit(0.5)
        model = LogisticRegression(weightCol="weight", regParam=1e-4).fit(
            VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(ordered))
    finally:
        ordered.unpersist()
    logit = F.lit(float(model.intercept))
    for name, weight in zip(FEATURES, model.coefficients):
        logit = logit + F.col(name) * F.lit(float(weight))
    return 1 / (1 + F.exp(-logit))


def repurchase_scores(clean_lines: DataFrame, days_ahead: int = 90, lessons: int = 4) -> DataFrame:
    """Chance that each customer orders again within ``days_ahead`` days, now and one period ago.

    The scores of a date are learned from the ``lessons`` periods that ended by then: what
    customers had done at the start of each, and whether they ordered in it.  No score thus
    depends on a later line.  Scores of the earlier date come with what customers did since,
    which tests them.  With less than one period of history before a date, its scores are 0.5.
    """
    last = clean_lines.where("customer_id is not null").agg(F.max("order_date")).first()[0]
    if last is None:
        return clean_lines.sparkSession.createDataFrame(
            [], "as_of date, customer_id string, score double, ordered_again boolean")
    dates = [last - datetime.timedelta(days=days_ahead * k) for k in range(lessons + 2)]
    examples = customer_activity(clean_lines, dates[1:], days_ahead)
    cells = examples.groupBy("as_of", *FEATURES).agg(
        F.count(F.lit(1)).alias("customers"), F.count_if("ordered_again").alias("again")).persist()
    try:
        chances = [_fit(cells.where(F.col("as_of").isin(dates[k + 1:k + 1 + lessons]))) for k in (0, 1)]
    finally:
        cells.unpersist()
    current = F.col("as_of") == F.lit(last)
    return customer_activity(clean_lines, dates[:2], days_ahead).select(
        "as_of", "customer_id", F.when(current, chances[0]).otherwise(chances[1]).alias("score"),
        F.when(~current, F.col("ordered_again")).alias("ordered_again"))


def demand_forecast(clean_lines: DataFrame, dim_product: DataFrame, known_products: int | None = None,
                    months_back: int = 12, months_ahead: int = 3, caution: float = 10.0) -> DataFrame:
    """Packs of each coffee type and roast per month, with the number expected beforehand.

    A month's expectation is the mean of the twelve months before it, times a factor for the
    season.  The factor says how far all coffee together stood above the mean of the twelve
    months before, in the same month of earlier years.  Few years say little, so ``caution``
    times the average over all earlier months is mixed in.  Every part looks at earlier months
    alone.  With less than
    a year of history it rests on the months there are, and on none it is 0.
    """
    shared_dir(clean_lines.sparkSession)
    products = maybe_broadcast(dim_product.select("product_id", "coffee_type", "roast_type"),
                               known_rows=known_products)
    month = (F.year("order_date") * 12 + F.month("order_date") - 1).alias("month")
    sold = clean_lines.join(products, "product_id").groupBy("coffee_type", "roast_type", month).agg(
        F.sum(F.coalesce(F.round("quantity", 0), F.lit(0))).cast("long").alias("packs")).checkpoint()
    start, end = sold.agg(F.min("month"), F.max("month")).first()
    if end is None:
        start = end = 0
    calendar = sold.select("coffee_type", "roast_type").distinct().select(
        "*", F.explode(F.sequence(F.lit(start), F.lit(end + months_ahead))).alias("month")).withColumn(
        "packs", F.when(F.col("month") <= end, F.lit(0)).cast("long"))
    # Every type and roast has one row per calendar month from here on.
    series = sold.unionByName(calendar).groupBy("coffee_type", "roast_type", "month").agg(F.sum("packs").alias("packs"))
    year_before = Window.partitionBy("coffee_type", "roast_type").orderBy("month").rowsBetween(-12, -1)
    series = series.withColumn("level", F.coalesce(F.avg("packs").over(year_before), F.lit(0.0)))

    overall = series.groupBy("month").agg(F.sum("packs").alias("all_packs"), F.sum("level").alias("all_level"))
    ratio = F.when(F.col("month") >= start + 12, F.try_divide("all_packs", "all_level"))
    earlier = Window.partitionBy(F.lit(0)).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    same_month = Window.partitionBy(F.col("month") % 12).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    usual = F.coalesce(F.avg("ratio").over(earlier), F.lit(1.0))
    factor = (F.coalesce(F.sum("ratio").over(same_month), F.lit(0.0)) + caution * usual) \
        / (F.count("ratio").over(same_month) + caution)
    season = overall.withColumn("ratio", ratio).select("month", factor.alias("factor"))
    return series.join(season, "month").where(F.col("month") > end - months_back).select(
        "coffee_type", "roast_type",
        F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1).alias("order_month"),
        "packs", F.greatest(F.col("level") * F.col("factor"), F.lit(0.0)).alias("forecast"))
