"""The versioned store: repeatable loads, atomic switches, replication and merges."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from beanstack.plans import warehouse
from beanstack.plans.star import Star
from beanstack.schemas import DIM_CUSTOMER, REPLICA_ORDER, WAREHOUSE_TABLES
from beanstack.sources.store import SchemaMismatch, WarehouseStore
from tests.compare import assert_rows_equal, rows_of


@pytest.fixture(scope="module")
def loaded(spark, small_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("store"))
    store = WarehouseStore(spark, root)
    first = warehouse.load_warehouse(Star.from_dir(spark, small_dir), store)
    return store, first


def test_second_load_writes_identical_tables(spark, small_dir, loaded):
    store, first = loaded
    before = {t: rows_of(store.read(t, first.version).collect()) for t in WAREHOUSE_TABLES}
    second = warehouse.load_warehouse(Star.from_dir(spark, small_dir), store)
    assert second.version == first.version + 1
    for t in WAREHOUSE_TABLES:
        assert_rows_equal(rows_of(store.read(t, second.version).collect()), before[t])
    assert second.row_counts == first.row_counts


def test_unfinished_version_stays_invisible(spark, loaded):
    store, _ = loaded
    current = store.current_version()
    version = store.begin()
    version.write("fact_sales", store.read("fact_sales").limit(1))
    assert store.current_version() == current
    assert store.read("fact_sales").count() > 1


def test_broken_references_write_nothing(spark, small_dir, loaded):
    store, _ = loaded
    current = store.current_version()
    star = Star.from_dir(spark, small_dir)
    star.fact_sales  # built over all products, of which one then goes missing
    star.dim_product = star.dim_product.where("product_sk > 1")
    with pytest.raises(warehouse.ValidationError):
        warehouse.load_warehouse(star, store)
    assert store.current_version() == current


def test_too_large_amount_is_recorded_and_its_line_loaded(spark, small_dir, tmp_path):
    star = Star.from_dir(spark, small_dir)
    lines = star.raw.order_lines
    large = lines.limit(1).withColumns({
        "order_id": F.lit("ORD-made-up"), "order_date": F.lit("1/5/2021"), "sales": F.lit("123456789012.5")})
    star.raw.order_lines = lines.unionByName(large)  # a made-up line
    store = WarehouseStore(spark, str(tmp_path / "store"))
    warehouse.load_warehouse(star, store)
    assert store.read("fact_sales").where("order_id = 'ORD-made-up' and sales_amount is null").count() == 1
    found = store.read("fact_quarantine").where("natural_key = 'ORD-made-up'").collect()
    assert [(r.column_name, r.bad_value) for r in found] == [("sales_amount", "123456789012.500000")]


def test_replica_holds_exactly_the_source_rows(spark, loaded, tmp_path):
    store, _ = loaded
    target = WarehouseStore(spark, str(tmp_path / "replica"))
    old = target.begin()
    old.write("fact_sales", spark.createDataFrame([(999,)], "sale_id long"))
    old.commit()
    report = {r.table_name: (r.copy_order, r.rows_copied)
              for r in warehouse.replicate_warehouse(store, target).collect()}
    assert [report[t][0] for t in REPLICA_ORDER] == [1, 2, 3, 4, 5]
    for t in REPLICA_ORDER:
        assert report[t][1] == store.read(t).count()
        assert_rows_equal(rows_of(target.read(t).collect()), rows_of(store.read(t).collect()))


def test_customer_merge_keeps_keys_and_is_idempotent(spark, small_dir):
    from beanstack.operators.dimensions import merge_dim_customer
    star = Star.from_dir(spark, small_dir)
    existing = star.dim_customer.where(F.col("customer_sk") % 2 == 0).withColumn(
        "city", F.lit("Old City"))
    merged = merge_dim_customer(existing, star.clean_customers)
    keys = {r.customer_id: r.customer_sk for r in merged.collect()}
    for r in existing.collect():
        assert keys[r.customer_id] == r.customer_sk
    top = existing.agg(F.max("customer_sk")).first()[0]
    fresh = [k for cid, k in keys.items() if cid not in {r.customer_id for r in existing.collect()}]
    assert min(fresh) > top and len(set(keys.values())) == len(keys)
    assert merged.where(F.col("city") == "Old City").count() == 0
    again = merge_dim_customer(merged, star.clean_customers)
    assert_rows_equal(rows_of(again.collect()), rows_of(merged.collect()))
    empty = spark.createDataFrame([], DIM_CUSTOMER)
    from_empty = merge_dim_customer(empty, star.clean_customers)
    assert_rows_equal(rows_of(from_empty.collect()), rows_of(star.dim_customer.collect()))


def test_created_tables_are_typed_and_refuse_other_rows(spark, tmp_path):
    store = WarehouseStore(spark, str(tmp_path / "typed"))
    store.create_tables({"dim_customer": DIM_CUSTOMER})
    assert store.read("dim_customer").count() == 0
    row = {f.name: "x" for f in DIM_CUSTOMER} | {"customer_sk": 1}
    fitting = spark.createDataFrame([row], DIM_CUSTOMER)
    for store in (store, WarehouseStore(spark, store.root)):
        version = store.begin()
        assert version.write("dim_customer", fitting) == 1
        number = version.commit()
        for wrong in (fitting.withColumn("customer_sk", F.col("customer_sk").cast("long")),
                      fitting.withColumnRenamed("city", "town"), fitting.drop("city"),
                      fitting.select(*reversed(fitting.columns)), fitting.withColumn("more", F.lit(1))):
            with pytest.raises(SchemaMismatch):
                store.begin().write("dim_customer", wrong)
        assert store.current_version() == number
        assert_rows_equal(rows_of(store.read("dim_customer").collect()), rows_of(fitting.collect()))


def test_stored_tables_answer_sql(spark, loaded):
    store, first = loaded
    got = store.query("SELECT count(*) AS n FROM fact_sales JOIN dim_date USING (date_id) WHERE year >= :first",
                      first=2000)
    assert got.first().n == first.row_counts["fact_sales"]


def test_a_view_keeps_the_version_it_was_opened_on(spark, tmp_path):
    store = WarehouseStore(spark, str(tmp_path / "views"))
    for n in (3, 5):
        version = store.begin()
        version.write("small", spark.range(n))
        version.commit()
        if n == 3:
            before = store.query("SELECT count(*) AS n FROM small")
    assert (before.first().n, store.query("SELECT count(*) AS n FROM small").first().n) == (3, 5)
