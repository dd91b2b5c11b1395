"""Sales reports and exact mining results against their DuckDB reference SQL."""

from __future__ import annotations

import pytest

from beanstack.operators import customers as cu
from beanstack.plans import analysis, analysis_sql, mining, mining_sql, warehouse, warehouse_sql
from tests.compare import assert_same
from tests.conftest import duck_for

CASES = [
    ("customer_features", mining.customer_features, analysis_sql.CUSTOMER_FEATURES_SQL),
    ("basket_matrix", mining.basket_matrix, analysis_sql.BASKET_MATRIX_SQL),
    ("sales_by_country_year", analysis.sales_by_country_year,
     analysis_sql.SALES_BY_COUNTRY_YEAR_SQL),
    ("monthly_type_sales", analysis.monthly_type_sales, analysis_sql.MONTHLY_TYPE_SALES_SQL),
    ("loyalty_spend_comparison", mining.loyalty_spend_comparison,
     analysis_sql.LOYALTY_SPEND_COMPARISON_SQL),
    ("weekend_sales_share", analysis.weekend_sales_share, analysis_sql.WEEKEND_SALES_SHARE_SQL),
    ("top_customers_by_spend", mining.top_customers_by_spend,
     analysis_sql.TOP_CUSTOMERS_BY_SPEND_SQL),
    ("product_margin_summary", analysis.product_margin_summary,
     analysis_sql.PRODUCT_MARGIN_SUMMARY_SQL),
    ("cohort_retention", analysis.cohort_retention, analysis_sql.COHORT_RETENTION_SQL),
    ("product_recommendations", analysis.product_recommendations,
     analysis_sql.PRODUCT_RECOMMENDATIONS_SQL),
    ("repeat_purchase_gap", analysis.repeat_purchase_gap, analysis_sql.REPEAT_PURCHASE_GAP_SQL),
    ("sales_by_loyalty_at_purchase", analysis.sales_by_loyalty_at_purchase,
     analysis_sql.SALES_BY_LOYALTY_AT_PURCHASE_SQL),
    ("loyalty_card_effect", analysis.loyalty_card_effect, analysis_sql.LOYALTY_CARD_EFFECT_SQL),
    ("return_check", analysis.return_check, analysis_sql.RETURN_CHECK_SQL),
    ("customer_matches", analysis.customer_matches, analysis_sql.CUSTOMER_MATCHES_SQL),
    ("sales_recovery", analysis.sales_recovery, analysis_sql.SALES_RECOVERY_SQL),
    ("customer_erasure", lambda spark, raw_dir: warehouse.customer_erasure(spark, raw_dir).drop("version_sk"),
     warehouse_sql.CUSTOMER_ERASURE_SQL),
    ("regional_sales_rollup", warehouse.regional_sales_rollup,
     warehouse_sql.REGIONAL_SALES_ROLLUP_SQL),
    ("warehouse_column_profile", warehouse.warehouse_column_profile,
     warehouse_sql.WAREHOUSE_COLUMN_PROFILE_SQL),
    ("model_features", mining.model_features, mining_sql.MODEL_FEATURES_SQL),
    ("order_baskets", mining.order_baskets, mining_sql.ORDER_BASKETS_SQL),
    ("frequent_itemsets", mining.frequent_itemsets, mining_sql.FREQUENT_ITEMSETS_SQL),
    ("association_rules", mining.association_rules, mining_sql.ASSOCIATION_RULES_SQL),
    ("top_rules", mining.top_rules, mining_sql.TOP_RULES_SQL),
    ("pair_cooccurrence", mining.pair_cooccurrence, mining_sql.PAIR_COOCCURRENCE_SQL),
    ("top_pairs", mining.top_pairs, mining_sql.TOP_PAIRS_SQL),
    ("basket_counts", mining.basket_counts, mining_sql.BASKET_COUNTS_SQL),
    ("association_rules_by_country", mining.association_rules_by_country,
     mining_sql.ASSOCIATION_RULES_BY_COUNTRY_SQL),
    ("cv_folds", mining.cv_folds, mining_sql.CV_FOLDS_SQL),
    ("clean_customers", warehouse.clean_customers, warehouse_sql.CLEAN_CUSTOMERS_SQL),
    ("clean_products", warehouse.clean_products, warehouse_sql.CLEAN_PRODUCTS_SQL),
    ("check_bounds", warehouse.check_bounds, warehouse_sql.CHECK_BOUNDS_SQL),
    ("load_row_counts", warehouse.load_row_counts, warehouse_sql.LOAD_ROW_COUNTS_SQL),
    ("warehouse_load", warehouse.warehouse_load, warehouse_sql.FACT_SALES_SQL),
    ("late_order_lines", warehouse.late_order_lines, warehouse_sql.LATE_ORDER_LINES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, data, name, job, sql):
    raw_dir = request.getfixturevalue(data)
    assert_same(job(spark, raw_dir), duck_for(raw_dir), sql)


def test_recommended_products_are_ranked_without_shuffling_candidates(spark, capsys):
    """Customers are dealt out once; each one's candidates are then found and ranked in its task."""
    lines = spark.range(300).selectExpr("string(id % 40) customer_id", "string(id * 7 % 11) product_id",
                                        "1 customer_sk", "1 product_sk", "1 quantity")
    found = cu.product_recommendations(lines)
    found.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1 and found.count() > 0
