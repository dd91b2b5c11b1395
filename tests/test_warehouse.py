"""The warehouse results against their DuckDB reference SQL."""

from __future__ import annotations

import pytest

from beanstack.plans import warehouse, warehouse_sql
from tests.compare import assert_same
from tests.conftest import duck_for

CASES = [
    ("clean_orders", warehouse.clean_orders, warehouse_sql.CLEAN_ORDERS_SQL),
    ("undated_order_counts", warehouse.undated_order_counts, warehouse_sql.UNDATED_ORDER_COUNTS_SQL),
    ("dim_customer", warehouse.dim_customer, warehouse_sql.DIM_CUSTOMER_SQL),
    ("dim_product", warehouse.dim_product, warehouse_sql.DIM_PRODUCT_SQL),
    ("dim_location", warehouse.dim_location, warehouse_sql.DIM_LOCATION_SQL),
    ("dim_date", warehouse.dim_date, warehouse_sql.DIM_DATE_SQL),
    ("fact_sales", warehouse.fact_sales, warehouse_sql.FACT_SALES_SQL),
    ("sales_view", warehouse.sales_view, warehouse_sql.SALES_VIEW_SQL),
    ("sales_by_year", warehouse.sales_by_year, warehouse_sql.SALES_BY_YEAR_SQL),
    ("year_distribution", warehouse.year_distribution, warehouse_sql.YEAR_DISTRIBUTION_SQL),
    ("check_unique_keys", warehouse.check_unique_keys, warehouse_sql.CHECK_UNIQUE_KEYS_SQL),
    ("check_foreign_keys", warehouse.check_foreign_keys, warehouse_sql.CHECK_FOREIGN_KEYS_SQL),
    ("unresolved_key_counts", warehouse.unresolved_key_counts,
     warehouse_sql.UNRESOLVED_KEY_COUNTS_SQL),
    ("order_line_rejects", warehouse.order_line_rejects, warehouse_sql.ORDER_LINE_REJECTS_SQL),
    ("duplicate_delivery_report", warehouse.duplicate_delivery_report,
     warehouse_sql.DUPLICATE_DELIVERY_REPORT_SQL),
    ("late_arrival_report", warehouse.late_arrival_report, warehouse_sql.LATE_ARRIVAL_REPORT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, data, name, job, sql):
    raw_dir = request.getfixturevalue(data)
    assert_same(job(spark, raw_dir), duck_for(raw_dir), sql)


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
def test_customer_history_matches_reference_sql(spark, request, data):
    raw_dir = request.getfixturevalue(data)
    history = warehouse.dim_customer_history(spark, raw_dir)
    assert history.select("version_sk").distinct().count() == history.count()
    assert_same(history.drop("version_sk"), duck_for(raw_dir), warehouse_sql.DIM_CUSTOMER_HISTORY_SQL)
