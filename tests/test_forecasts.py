"""Repurchase scores and demand forecasts: accuracy on the test tables, and no look at later rows."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from beanstack.operators import forecasts
from beanstack.plans.star import Star
from tests.conftest import scale_dir


@pytest.fixture(scope="module")
def star(spark):
    return Star.from_dir(spark, scale_dir("sf0.01"))


def _scores(lines):
    rows = forecasts.repurchase_scores(lines).collect()
    assert len({(r.as_of, r.customer_id) for r in rows}) == len(rows)
    assert all(0 <= r.score <= 1 for r in rows)
    return {(r.as_of, r.customer_id): (r.score, r.ordered_again) for r in rows}


def test_customers_who_return_score_higher_and_later_lines_change_nothing(star):
    lines = star.clean_lines
    last = lines.agg(F.max("order_date")).first()[0]
    test_day = last - datetime.timedelta(days=90)
    before = _scores(lines)
    test = sorted((score, again) for (day, _), (score, again) in before.items() if day == test_day)
    assert len(test) >= 1000 and {again for _, again in test} == {True, False}
    won = sum((a > b) + (a == b) / 2 for a, x in test if x for b, y in test if not y)
    pairs = sum(x for _, x in test) * sum(not x for _, x in test)
    assert won / pairs >= 0.6
    assert {again for (day, _), (_, again) in before.items() if day == last} == {None}

    # Made-up change: nobody but the customers of the last day orders after the test day.
    changed = _scores(lines.where((F.col("order_date") <= F.lit(test_day)) | (F.col("order_date") == F.lit(last))))
    for (day, customer), (score, _) in before.items():
        if day == test_day:
            assert changed[day, customer][0] == score


def test_scores_of_short_and_empty_histories(spark):
    day = datetime.date(2024, 5, 1)
    lines = spark.createDataFrame([("a", day), (None, day), ("a", day)], "customer_id string, order_date date")
    assert _scores(lines) == {(day, "a"): (0.5, None)}
    assert _scores(lines.where("false")) == {}


def _expected(lines, products):
    return {(r.coffee_type, r.roast_type, r.order_month): (r.packs, r.forecast)
            for r in forecasts.demand_forecast(lines, products).collect()}


def test_forecast_beats_last_year_and_ignores_later_rows(star):
    lines, products = star.clean_lines, star.dim_product
    full = _expected(lines, products)
    months = sorted({m for _, _, m in full})
    assert len(months) == 15 and len(full) == 15 * len({k[:2] for k in full})
    year = F.date_format("order_date", "yyyy-MM")
    sold = {(r.coffee_type, r.roast_type, r.m): int(r.packs) for r in lines.join(
        products.select("product_id", "coffee_type", "roast_type"), "product_id").groupBy(
        "coffee_type", "roast_type", year.alias("m")).agg(
        F.sum(F.coalesce(F.round("quantity"), F.lit(0))).alias("packs")).collect()}
    ours = naive = 0
    for (kind, roast, month), (packs, forecast) in full.items():
        assert forecast >= 0
        if month > months[11]:
            assert packs is None
            continue
        assert packs == sold.get((kind, roast, month), 0)
        ours += abs(packs - forecast)
        naive += abs(packs - sold.get((kind, roast, f"{int(month[:4]) - 1}{month[4:]}"), 0))
    assert ours <= naive

    # Made-up change: far more packs are sold from the seventh month on.
    later = year >= months[6]
    changed = _expected(lines.withColumn("quantity", F.when(later, F.col("quantity") * 50).otherwise(F.col("quantity"))),
                        products)
    for key, (_, forecast) in full.items():
        if key[2] <= months[6]:
            assert changed[key][1] == pytest.approx(forecast)
    assert any(changed[k][1] > 2 * v[1] for k, v in full.items() if k[2] > months[6])


def test_forecast_without_rows(star):
    assert _expected(star.clean_lines.where("false"), star.dim_product) == {}
