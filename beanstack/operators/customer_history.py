"""A customer dimension that keeps earlier cities and loyalty cards, with validity dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from beanstack.functions.text import null_tokens, strip_edges
from beanstack.operators.dimensions import customer_bounds_broken
from beanstack.schemas import CUSTOMER_COLUMNS

# A change of one of these opens a new version.
TRACKED = ("city", "loyalty_card")
# Columns that tell who a customer is or how to reach them.
PERSONAL = ("customer_name", "email", "phone_number", "address_line1", "city", "postcode")


def clean_updates(raw: DataFrame) -> DataFrame:
    """Profile updates with missing-value tokens nulled and cities trimmed."""
    return raw.withColumn("city", strip_edges("city")).select(
        *[null_tokens(c).alias(c) for c in CUSTOMER_COLUMNS], "update_no", "updated_at")


def update_rejects(updates: DataFrame) -> DataFrame:
    """Updates that the history leaves out: too long for a column, or without a time."""
    reason = F.when(customer_bounds_broken(), F.lit("out_of_bounds")).when(
        F.col("updated_at").isNull(), F.lit("no_update_time"))
    return updates.withColumn("reason", reason).where(F.col("reason").isNotNull())


def customer_history(updates: DataFrame) -> DataFrame:
    """One row per period in which a customer's city and loyalty card stayed the same.

    Only the last update of a day counts.  The updates are first reduced to one per customer and
    day, so a customer with very many of them brings at most one row per calendar day to the
    task that orders its days.  Columns that are not tracked show the customer's latest state in
    every version.
    """
    others = [c for c in CUSTOMER_COLUMNS if c != "customer_id"]
    fitting = updates.where(~customer_bounds_broken() & F.col("updated_at").isNotNull())
    days = fitting.groupBy("customer_id", F.to_date("updated_at").alias("valid_from")).agg(
        F.max(F.struct("updated_at", "update_no", *others)).alias("state"))
    by_day = Window.partitionBy("customer_id").orderBy("valid_from")
    tracked = F.struct(*[F.col(f"state.{c}") for c in TRACKED])
    # A struct is never null, so the state before is null on the customer's first day only.
    opened = days.select(
        "customer_id", "valid_from", "state", tracked.alias("own"), F.lag(tracked).over(by_day).alias("before"),
        F.last("state").over(by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("latest"),
    ).where(F.col("before").isNull() | ~F.col("own").eqNullSafe(F.col("before")))
    versions = opened.withColumn("valid_to", F.date_sub(F.lead("valid_from").over(by_day), 1))
    return versions.select(
        "customer_id", *[F.col(f"own.{c}" if c in TRACKED else f"latest.{c}").alias(c) for c in others],
        "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))


def without_personal_data(history: DataFrame, accounts: DataFrame) -> DataFrame:
    """The history with the personal columns of deleted accounts nulled.

    An account is deleted if its ``customer_id`` is not in ``accounts`` or is null.  Versions
    stay apart even if they now look alike, so statistics by country, date and loyalty card keep
    their values.
    """
    known = accounts.where("customer_id is not null").select("customer_id", F.lit(True).alias("known")).distinct()
    marked = history.join(known, "customer_id", "left")
    return marked.select(*[F.when(F.col("known"), F.col(c)).alias(c) if c in PERSONAL else F.col(c)
                           for c in history.columns])
