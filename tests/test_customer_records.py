"""People behind several customer numbers, and the erasure of deleted accounts."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from beanstack.operators.customer_matches import customer_matches
from beanstack.operators.recovery import typed_amount
from beanstack.plans import warehouse
from beanstack.sources.store import WarehouseStore
from tests.compare import rows_of

SCHEMA = "customer_id string, email string, phone_number string"


def matched(spark, rows):
    found = customer_matches(spark.createDataFrame(rows, SCHEMA)).collect()
    return {r.customer_id: (r.person_id, r.id_count) for r in found}


def test_contacts_chain_over_any_distance(spark):
    # Made-up customers; each shares a contact with the next one only.
    chain = [(f"C{(i * 7) % 40:02d}", f"p{i}@example.org", f"+1 {i + 1:05d}") for i in range(40)]
    chain += [(f"C{(i * 7) % 40:02d}", None, f"0001-{i + 2:05d}".replace("0001", "1", 1)) for i in range(39)]
    assert set(matched(spark, chain).values()) == {("C00", 40)}


def test_what_links_and_what_does_not(spark):
    # Made-up contacts.
    rows = [("A", " Ana@Example.org", None), ("B", "ana@example.ORG\n", "0"), ("C", "0", "000-0"),
            ("D", "0", "000 0"), ("E", "N/A", ""), ("F", "N/A", None), ("G", "Éva@example.org", "(12) 3"),
            ("H", "éva@example.org", "1-23"), ("H", None, None), ("I", "éVA@example.org", "none"),
            (None, "ana@example.org", "123"), ("NA", None, "123")]
    singles = {c: (c, 1) for c in "CDEF"}
    assert matched(spark, rows) == singles | {"A": ("A", 2), "B": ("A", 2)} | {c: ("G", 3) for c in "GHI"}


def test_a_contact_of_many_customers_links_them_all(spark):
    rows = [(f"{i:05d}", f"{i}@example.org", "555 0100") for i in range(3000)]
    assert set(matched(spark, rows).values()) == {("00000", 3000)}
    assert matched(spark, []) == {}


@pytest.fixture
def history(spark, small_dir, tmp_path):
    store = WarehouseStore(spark, str(tmp_path / "history"))
    warehouse.store_customer_history(store, small_dir)
    return store


def test_erasure_leaves_no_stored_copy_and_repeats_without_change(spark, history):
    before = history.read("dim_customer_history").where("email is not null")
    gone = before.select("customer_id", "email").first()
    accounts = before.select("customer_id").where(F.col("customer_id") != gone.customer_id)
    accounts = spark.createDataFrame(accounts.collect(), "customer_id string")
    assert warehouse.erase_deleted_accounts(history, accounts) == []
    files = glob.glob(f"{history.root}/**/*.parquet", recursive=True)
    stored = spark.read.option("mergeSchema", True).parquet(*files)
    assert stored.where(F.col("customer_id") == gone.customer_id).where("email is not null").count() == 0
    assert stored.where(F.col("email") == gone.email).count() == 0
    once = rows_of(history.read("dim_customer_history").collect())
    warehouse.erase_deleted_accounts(history, accounts)
    assert rows_of(history.read("dim_customer_history").collect()) == once


def test_failed_erasure_leaves_the_table_readable(spark, history):
    before = history.read("dim_customer_history").count()
    broken = spark.range(1).select(F.raise_error(F.lit("made-up failure")).cast("string").alias("customer_id"))
    with pytest.raises(Exception, match="made-up failure"):
        warehouse.erase_deleted_accounts(history, broken)
    assert history.read("dim_customer_history").count() == before


def test_versions_of_other_runs_are_named_and_kept(spark, history):
    later = WarehouseStore(spark, history.root)
    old = later.table_path("dim_customer_history")
    left = warehouse.erase_deleted_accounts(later, spark.createDataFrame([], "customer_id string"))
    assert [f"{folder}/dim_customer_history" for folder in left] == [old]
    assert spark.read.parquet(old).where("email is not null").count() > 0
    assert later.read("dim_customer_history").where("email is not null or city is not null").count() == 0


def test_typed_amounts(spark):
    texts = {"1,234.50": 1234.5, " $3.10 ": 3.1, "-$2": -2, "1,5": None, "12,345,678": 12345678, "1234,567": None,
             "$-2": None, "two": None, "": None, "1.": None, "007": 7}
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", typed_amount("t").cast("double").alias("v"))
    assert {r.t: r.v for r in got.collect()} == texts
