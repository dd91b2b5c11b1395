"""Hand-sized cleaning, calendar and warehouse cases built inside the tests."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from beanstack.functions.dates import calendar_columns, parse_order_date
from beanstack.functions.text import NA_TOKENS
from beanstack.operators import cleaning, quality
from beanstack.plans.star import RawTables, Star
from beanstack.schemas import COUNTRY_COLUMNS, CUSTOMER_COLUMNS, ORDER_LINE_SCHEMA, PRODUCT_COLUMNS


def order_rows(spark, rows):
    """Order lines from partial dicts; missing text fields are null."""
    names = ORDER_LINE_SCHEMA.fieldNames()
    full = []
    for i, r in enumerate(rows):
        base = {n: None for n in names}
        base.update({"order_id": f"O{i:03d}", "order_date": "1/2/2022", "customer_id": "C1",
                     "product_id": "P1", "quantity": "1", "unit_price": "2.50", "sales": "2.50",
                     "country": "Ireland", "src_file": "f.csv", "src_line": i + 2,
                     "received_at": datetime.datetime(2022, 1, 3, 10, 0)})
        base.update(r)
        full.append(tuple(base[n] for n in names))
    return spark.createDataFrame(full, ORDER_LINE_SCHEMA)


def test_profit_and_margin_parsing(spark):
    cases = [("1,234.50", "9%", "1234.50", "0.09"), (" 2.5 ", "0.13", "2.50", "0.13"),
             ("$1.20", "1%", "0.00", "1.00"), (None, None, "0.00", "0.00"),
             ("1,5", "150%", "15.00", "1.50"), ("-3.005", "-5%", "-3.01", "-5.00"),
             ("abc", "0.5%", "0.00", "0.50")]
    lines = order_rows(spark, [{"profit": p, "profit_margin": m} for p, m, _, _ in cases])
    got = (cleaning.clean_order_lines(lines).orderBy("src_line")
           .select(F.round("profit", 2).alias("p"), F.round("profit_margin", 4).alias("m"))
           .collect())
    for (_, _, want_p, want_m), row in zip(cases, got):
        assert row["p"] == Decimal(want_p)
        assert row["m"] == Decimal(want_m)


def test_plain_numbers_only(spark):
    lines = order_rows(spark, [{"sales": "1,234.50"}, {"sales": "$3.10"}, {"quantity": "two"},
                               {"quantity": " 2.0 "}, {"quantity": "N/A"}, {"unit_price": "1."}])
    got = cleaning.clean_order_lines(lines).orderBy("src_line").collect()
    assert got[0]["sales"] is None and got[1]["sales"] is None
    assert got[2]["quantity"] is None
    assert got[3]["quantity"] == Decimal("2")
    assert got[4]["quantity"] is None
    assert got[5]["unit_price"] is None


@pytest.mark.parametrize("text,expected", [
    ("1/2/2020", datetime.date(2020, 1, 2)), (" 12/31/2021 ", datetime.date(2021, 12, 31)),
    ("2020-02-29", datetime.date(2020, 2, 29)), ("2/30/2022", None), ("13/45/2021", None),
    ("001/2/2020", None), ("2020-2-29", None), ("", None), (None, None),
])
def test_order_date_rules(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_order_date("s")).first()[0] == expected


def test_calendar_attributes(spark):
    days = [datetime.date(2019, 9, 5), datetime.date(2020, 2, 29), datetime.date(2021, 12, 31),
            datetime.date(2022, 1, 2)]
    rows = (spark.createDataFrame([(d,) for d in days], "d date")
            .select(*calendar_columns("d")).orderBy("date_id").collect())
    got = [(r.date_id, r.month_name, r.quarter, r.weekday, r.is_weekend) for r in rows]
    assert got == [(20190905, "September", 3, "Thursday", False),
                   (20200229, "February", 1, "Saturday", True),
                   (20211231, "December", 4, "Friday", False),
                   (20220102, "January", 1, "Sunday", True)]


def test_email_sentinels_differ_between_orders_and_customers(spark):
    lines = order_rows(spark, [{"email": "0"}, {"email": ""}, {"email": "a@b.test"}])
    emails = [r.email for r in cleaning.clean_order_lines(lines).orderBy("src_line").collect()]
    assert emails == [None, None, "a@b.test"]
    customers = spark.createDataFrame([("C1", "0"), ("C2", "")], "customer_id string, email string")
    customers = customers.select(*[F.col(c) if c in customers.columns else F.lit(None)
                                   .cast("string").alias(c) for c in CUSTOMER_COLUMNS])
    got = [r.email for r in cleaning.clean_customers(customers).orderBy("customer_id").collect()]
    assert got == ["0", None]


def test_missing_value_tokens(spark):
    df = spark.createDataFrame([(t,) for t in NA_TOKENS] + [(" NA",), ("na",)], "customer_id string")
    df = df.select(*[F.col(c) if c == "customer_id" else F.lit("x").alias(c)
                     for c in CUSTOMER_COLUMNS])
    got = [r.customer_id for r in cleaning.clean_customers(df).collect()]
    assert got[:len(NA_TOKENS)] == [None] * len(NA_TOKENS)
    assert got[len(NA_TOKENS):] == [" NA", "na"]


def _star(spark, lines, customers, products, countries):
    return Star(RawTables(
        order_rows(spark, lines),
        spark.createDataFrame(customers, ", ".join(f"{c} string" for c in CUSTOMER_COLUMNS)),
        spark.createDataFrame(products, ", ".join(f"{c} string" for c in PRODUCT_COLUMNS)),
        spark.createDataFrame(countries, ", ".join(f"{c} string" for c in COUNTRY_COLUMNS)),
    ))


def _customer(cid, city="Dublin", country="Ireland", loyalty="Yes"):
    return (cid, "Name " + cid, cid.lower() + "@mail.test", "+353", "1 Street", city, country,
            "D01", loyalty)


PRODUCTS = [
    ("P1", "Ara", "L", "0.2", "3.885", "1.9425", "0.34965"),
    ("P2", "Rob", "D", "1.0", "9.95", "0.995", "0.8955"),
    ("P3", "Mok", "M", "0.5", "5.00", "1.00", "0.50"),
    ("P4", "Lib", "D", "100", "1504.2", "0.15042", "192.5376"),
]
COUNTRIES = [("Ireland", "Northern Europe", "Europe"), ("Ireland", "Northern Europe", "Europe"),
             ("United States", "North America", "Americas")]


@pytest.fixture(scope="module")
def edge_star(spark):
    customers = [_customer("C1"), _customer("C1"), _customer("C2"),
                 _customer("C3", city="Cork"), _customer("C3", city="Galway")]
    lines = [
        {"customer_id": "C1", "product_id": "P1"},
        {"customer_id": "C1", "product_id": "P1"},            # identical line: both kept
        {"customer_id": "C9", "product_id": "P2"},            # unknown customer
        {"customer_id": "C3", "product_id": "P2"},            # conflicting customer rows
        {"customer_id": "C2", "product_id": "P3", "country": "France"},  # unlisted country
        {"customer_id": "C2", "product_id": "P4"},            # product out of bounds
        {"customer_id": "C2", "order_date": "2/30/2022"},     # dropped
    ]
    return _star(spark, lines, customers, PRODUCTS, COUNTRIES)


def test_dimension_rules(edge_star):
    customers = {r.customer_id: r.customer_sk for r in edge_star.dim_customer.collect()}
    assert customers == {"C1": 1, "C2": 2}
    products = {r.product_id: r for r in edge_star.dim_product.collect()}
    assert set(products) == {"P1", "P2", "P3"}
    assert products["P1"].unit_price == Decimal("3.89")
    assert products["P3"].coffee_name is None
    assert products["P1"].coffee_name == "Arabica" and products["P2"].roast_name == "Dark"
    locations = [(r.location_id, r.country) for r in edge_star.dim_location.collect()]
    assert sorted(locations) == [(1, "Ireland"), (2, "United States")]


def test_checks_flag_conflicts_and_bounds(edge_star):
    unique = quality.check_unique_keys(edge_star.clean_customers, edge_star.clean_products,
                                       edge_star.countries).collect()
    assert [(r.table_name, r.key_value, r.distinct_rows) for r in unique] == \
        [("dim_customer", "C3", 2)]
    bounds = quality.check_bounds(edge_star.clean_customers, edge_star.clean_products,
                                  edge_star.countries, edge_star.clean_lines).collect()
    assert ("dim_product", "size_kg", "P4") in {(r.table_name, r.column_name, r.natural_key)
                                                 for r in bounds}
    rejects = {r.reason for r in edge_star.dimension_rejects.collect()}
    assert rejects == {"duplicate_key", "out_of_bounds"}


def test_rejects_name_each_reason(edge_star):
    rows = quality.order_line_rejects(edge_star.typed_lines, edge_star.keyed_lines).collect()
    reasons = sorted((r.src_line, r.reason) for r in rows)
    assert (8, "invalid_date") in reasons
    assert (4, "unknown_customer") in reasons
    assert (6, "unknown_country") in reasons
    assert (7, "unknown_product") in reasons
