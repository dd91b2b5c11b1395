"""People registered under several customer numbers, found by the contacts they share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from beanstack.functions.text import null_tokens, strip_edges
from beanstack.operators.components import components
from beanstack.sources.scratch import saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def email_contact(email: str) -> Column:
    """An e-mail address as it is compared: trimmed, A to Z as a to z; null if it says nothing."""
    address = null_tokens(strip_edges(email))
    return F.when(address != "0", F.concat(F.lit("email "), F.translate(address, UPPER, LOWER)))


def phone_contact(phone: str) -> Column:
    """The digits of a phone number; null if it has none but zeros."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.when(digits.rlike("[1-9]"), F.concat(F.lit("phone "), digits))


def customer_matches(raw_customers: DataFrame) -> DataFrame:
    """One row per customer number with the smallest number of the same person.

    Two numbers belong together if any row of one and any row of the other share an e-mail or a
    phone number, directly or through others.  Each holder of a contact is linked only with its
    smallest holder, so a phone number that very many customers typed brings one link for each
    of them and no pairs.
    """
    rows = raw_customers.select(null_tokens("customer_id").alias("customer_id"), F.array_compact(F.array(
        email_contact("email"), phone_contact("phone_number"))).alias("contacts")).where("customer_id is not null")
    held = rows.select("customer_id", F.explode("contacts").alias("contact")).distinct()
    first = held.groupBy("contact").agg(F.min("customer_id").alias("first"))
    links = held.join(first, "contact").select(F.col("customer_id").alias("a"), F.col("first").alias("b"))
    people = rows.select("customer_id").distinct().join(
        components(links).withColumnRenamed("node", "customer_id"), "customer_id", "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("person_id"))
    people = saved(people, "people")
    sizes = people.groupBy("person_id").agg(F.count(F.lit(1)).alias("id_count"))
    return people.join(sizes, "person_id").select("customer_id", "person_id", "id_count")
