"""Raw export layouts and the declared warehouse schema.

The warehouse declares text lengths and decimal precisions; Spark does not
enforce them on Parquet, so :mod:`beanstack.operators.quality` checks them
explicitly and the builders use the same numbers.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw export tables, every business value as text.
ORDER_LINE_COLUMNS = (
    "order_id", "order_date", "customer_id", "product_id", "quantity", "unit_price",
    "sales", "size", "profit", "profit_margin", "email", "country",
)
ORDER_LINE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ORDER_LINE_COLUMNS]
    + [
        T.StructField("src_file", T.StringType()),
        T.StructField("src_line", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)
CUSTOMER_COLUMNS = (
    "customer_id", "customer_name", "email", "phone_number", "address_line1", "city",
    "country", "postcode", "loyalty_card",
)
PRODUCT_COLUMNS = (
    "product_id", "coffee_type", "roast_type", "size", "unit_price", "price_per_100g",
    "profit",
)
COUNTRY_COLUMNS = ("country", "region", "continent")

# Header of an order export CSV file, in file order, mapped to column names.
ORDER_CSV_HEADER = {
    "Order ID": "order_id",
    "Order Date": "order_date",
    "Customer ID": "customer_id",
    "Product ID": "product_id",
    "Quantity": "quantity",
    "Unit Price": "unit_price",
    "Sales": "sales",
    "Size": "size",
    "Profit": "profit",
    "Profit Margin": "profit_margin",
    "Email": "email",
    "Country": "country",
}

# Cleaned numbers are held at this width before they are rounded to the
# warehouse precisions.
CLEAN_DECIMAL = T.DecimalType(18, 6)
SUM_DECIMAL = T.DecimalType(20, 2)

# Declared warehouse tables.
DIM_DATE = T.StructType([
    T.StructField("date_id", T.IntegerType(), False),
    T.StructField("full_date", T.DateType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("month_name", T.StringType()),
    T.StructField("quarter", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("weekday", T.StringType()),
    T.StructField("is_weekend", T.BooleanType()),
])
DIM_CUSTOMER = T.StructType([
    T.StructField("customer_sk", T.IntegerType(), False),
    *[T.StructField(c, T.StringType()) for c in CUSTOMER_COLUMNS],
])
DIM_PRODUCT = T.StructType([
    T.StructField("product_sk", T.IntegerType(), False),
    T.StructField("product_id", T.StringType()),
    T.StructField("coffee_type", T.StringType()),
    T.StructField("coffee_name", T.StringType()),
    T.StructField("roast_type", T.StringType()),
    T.StructField("roast_name", T.StringType()),
    T.StructField("size_kg", T.DecimalType(4, 2)),
    T.StructField("unit_price", T.DecimalType(10, 2)),
    T.StructField("price_per_100g", T.DecimalType(10, 2)),
    T.StructField("profit_per_unit", T.DecimalType(10, 2)),
])
DIM_LOCATION = T.StructType([
    T.StructField("location_id", T.IntegerType(), False),
    *[T.StructField(c, T.StringType()) for c in COUNTRY_COLUMNS],
])
FACT_SALES = T.StructType([
    T.StructField("sale_id", T.LongType(), False),
    T.StructField("order_id", T.StringType()),
    T.StructField("date_id", T.IntegerType()),
    T.StructField("customer_sk", T.IntegerType()),
    T.StructField("product_sk", T.IntegerType()),
    T.StructField("location_id", T.IntegerType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(10, 2)),
    T.StructField("sales_amount", T.DecimalType(10, 2)),
    T.StructField("profit", T.DecimalType(10, 2)),
    T.StructField("profit_margin", T.DecimalType(10, 4)),
])

WAREHOUSE_SCHEMAS = {
    "dim_date": DIM_DATE,
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "dim_location": DIM_LOCATION,
    "fact_sales": FACT_SALES,
}
# Dimensions first, the fact last: the order in which tables are written.
WAREHOUSE_TABLES = ("dim_date", "dim_customer", "dim_product", "dim_location", "fact_sales")
# The order in which a replica is filled.
REPLICA_ORDER = ("dim_date", "dim_location", "dim_customer", "dim_product", "fact_sales")

# Declared maximum text lengths, in characters.
CUSTOMER_TEXT_LIMITS = {
    "customer_id": 20, "customer_name": 100, "email": 150, "phone_number": 30,
    "address_line1": 150, "city": 100, "country": 50, "postcode": 20, "loyalty_card": 10,
}
PRODUCT_TEXT_LIMITS = {"product_id": 20, "coffee_type": 10, "roast_type": 10}
LOCATION_TEXT_LIMITS = {"country": 50, "region": 50, "continent": 50}
ORDER_TEXT_LIMITS = {"order_id": 20}
DIM_DATE_TEXT_LIMITS = {"month_name": 20, "weekday": 20}
