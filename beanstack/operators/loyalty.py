"""What starting a loyalty card does to a customer's spending."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# Months compared before and after the month in which a card starts.
REACH = 3


def month_number(day: str) -> Column:
    """Months since year 0, so that months can be added and compared."""
    return F.year(day) * 12 + F.month(day) - 1


def loyalty_card_effect(clean_lines: DataFrame, history: DataFrame) -> DataFrame:
    """Change in spending of customers who start a card, less that of customers without one.

    One row per month in which cards start.  Both groups registered before its window of seven
    months; the others get no card within it.  ``starters_before`` and the other means are spend
    per customer over three months, those without orders included.

    Customers are first summed by their months of registration and of card start, and spending by
    those and the order month.  The calendar bounds both sums, so the comparison of every start
    month with all other customers runs on small tables.
    """
    span = clean_lines.agg(F.min(month_number("order_date")), F.max(month_number("order_date"))).first()
    # Start months whose whole window lies within the order history; none without orders.
    lowest, highest = (F.lit(None if m is None else m + d).cast("int") for m, d in zip(span, (REACH, -REACH)))

    customers = history.where("customer_id is not null").groupBy("customer_id").agg(
        month_number(F.min("valid_from")).alias("registered"),
        month_number(F.min(F.when(F.col("loyalty_card") == "Yes", F.col("valid_from")))).alias("started"))
    spend = clean_lines.groupBy("customer_id", month_number("order_date").alias("month")).agg(
        F.sum(F.round("sales", 2)).alias("spend"))
    spend = customers.join(spend, "customer_id").groupBy("registered", "started", "month").agg(
        F.sum("spend").cast("decimal(38,2)").alias("spend"))

    # The months for which a customer is one of the others: from registration to card start.
    from_month = F.greatest(F.col("registered") + REACH + 1, lowest)
    to_month = F.least(F.col("started") - REACH - 1, highest)
    as_other = F.when(from_month <= to_month, F.sequence(from_month, to_month))
    known_before = F.col("registered") < F.col("start") - REACH
    starts = F.col("started") == F.col("start")
    groups = customers.groupBy("registered", "started").agg(F.count(F.lit(1)).alias("n"))
    starters = groups.withColumn("start", F.col("started")).where(
        known_before & F.col("start").between(lowest, highest)).groupBy("start").agg(F.sum("n").alias("starters"))
    others = groups.select("n", F.explode(as_other).alias("start")).groupBy("start").agg(F.sum("n").alias("others"))

    offsets = [d for d in range(-REACH, REACH + 1) if d]
    seen = spend.select("*", F.explode(F.array(*map(F.lit, offsets))).alias("offset")) \
        .withColumn("start", F.col("month") - F.col("offset")).where(known_before)
    waits = F.col("started").isNull() | (F.col("started") > F.col("start") + REACH)
    sums = seen.groupBy("start").agg(*[
        F.sum(F.when(who & when, F.col("spend"))).alias(f"{name}_{part}")
        for name, who in (("starters", starts), ("others", waits))
        for part, when in (("before", F.col("offset") < 0), ("after", F.col("offset") > 0))])

    def mean(name: str, part: str) -> Column:
        total = F.coalesce(F.col(f"{name}_{part}").cast("double"), F.lit(0.0))
        return F.when(F.col(name) > 0, total / F.col(name)).alias(f"{name}_{part}")

    table = starters.join(others, "start", "left").join(sums, "start", "left").select(
        F.format_string("%04d-%02d", F.floor(F.col("start") / 12), F.col("start") % 12 + 1).alias("start_month"),
        "starters", F.coalesce("others", F.lit(0).cast("long")).alias("others"),
        *[mean(name, part) for name in ("starters", "others") for part in ("before", "after")])
    return table.withColumn("effect", F.expr(
        "(starters_after - starters_before) - (others_after - others_before)"))
