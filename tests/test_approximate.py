"""Approximate reports against exact answers computed in DuckDB, within their stated bounds."""

from __future__ import annotations

import pytest

from beanstack.plans import analysis, warehouse_sql
from tests.conftest import duck_for


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
def test_distinct_customers_within_five_percent(spark, request, data):
    raw = request.getfixturevalue(data)
    exact = dict(duck_for(raw).sql(warehouse_sql.STAR_CTES + """
        SELECT CAST(year(order_date) AS INTEGER), count(DISTINCT customer_id) FROM clean GROUP BY 1
    """).fetchall())
    got = {r.year: r.distinct_customers for r in analysis.approx_distinct_customers(spark, raw).collect()}
    assert set(got) == set(exact)
    for year, n in exact.items():
        assert abs(got[year] - n) <= 0.05 * n


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
def test_quantiles_have_close_ranks(spark, request, data):
    raw = request.getfixturevalue(data)
    values = {}
    for t, v in duck_for(raw).sql(warehouse_sql.STAR_CTES + """
            SELECT coffee_type, sales_amount FROM sales_view WHERE sales_amount IS NOT NULL
            """).fetchall():
        values.setdefault(t, []).append(v)
    for row in analysis.approx_sales_quantiles(spark, raw).collect():
        group = sorted(values[row.coffee_type])
        n = len(group)
        assert row.lines == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, x in enumerate(group) if x == v]
            best = min(abs(r / n - q) for r in range(1, n + 1))
            # Small groups have no rank within 0.01 of q; allow one rank past the best.
            assert ranks and min(abs(r / n - q) for r in ranks) <= max(0.01, best + 1.0 / n)


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
def test_heavy_hitters_meet_thresholds(spark, request, data):
    raw = request.getfixturevalue(data)
    con = duck_for(raw)
    n = con.sql(warehouse_sql.STAR_CTES + "SELECT count(*) FROM clean").fetchall()[0][0]
    counts = dict(con.sql(warehouse_sql.STAR_CTES + """
        SELECT customer_id, count(*) FROM clean WHERE customer_id IS NOT NULL GROUP BY 1
    """).fetchall())
    got = {r.customer_id: r.est_lines for r in analysis.approx_top_customers(spark, raw).collect()}
    for cid, c in counts.items():
        if c >= 0.01 * n:
            assert cid in got
    for cid, est in got.items():
        assert counts[cid] >= 0.005 * n
        assert abs(est - counts[cid]) <= 0.001 * n
