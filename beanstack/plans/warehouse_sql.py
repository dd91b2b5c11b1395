"""Reference SQL (DuckDB dialect) for the warehouse results.

Each constant states, over views named like the raw tables, what one result of
:mod:`beanstack.plans.warehouse` returns.  The tests run them in DuckDB and
compare with the Spark jobs.  ``STAR_CTES`` holds the shared building blocks:
cleaned inputs, the four dimensions, the fact and the analysis view.
"""

from beanstack.schemas import CUSTOMER_COLUMNS, WAREHOUSE_SCHEMAS

NA_LIST = "('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', '#N/A')"

STAR_CTES = rf"""
WITH
ol AS (
  SELECT
    CASE WHEN order_id IN {NA_LIST} THEN NULL ELSE order_id END AS order_id,
    CASE WHEN order_date IN {NA_LIST} THEN NULL ELSE order_date END AS order_date_t,
    CASE WHEN customer_id IN {NA_LIST} THEN NULL ELSE customer_id END AS customer_id,
    CASE WHEN product_id IN {NA_LIST} THEN NULL ELSE product_id END AS product_id,
    CASE WHEN quantity IN {NA_LIST} THEN NULL ELSE regexp_replace(quantity, '^\s+|\s+$', '', 'g') END AS quantity_t,
    CASE WHEN unit_price IN {NA_LIST} THEN NULL ELSE regexp_replace(unit_price, '^\s+|\s+$', '', 'g') END AS unit_price_t,
    CASE WHEN sales IN {NA_LIST} THEN NULL ELSE regexp_replace(sales, '^\s+|\s+$', '', 'g') END AS sales_t,
    CASE WHEN size IN {NA_LIST} THEN NULL ELSE regexp_replace(size, '^\s+|\s+$', '', 'g') END AS size_t,
    CASE WHEN profit IN {NA_LIST} THEN NULL ELSE regexp_replace(replace(profit, ',', ''), '^\s+|\s+$', '', 'g') END AS profit_t,
    CASE WHEN profit_margin IN {NA_LIST} THEN NULL ELSE regexp_replace(replace(profit_margin, '%', ''), '^\s+|\s+$', '', 'g') END AS margin_t,
    CASE WHEN email IN {NA_LIST} OR email = '0' THEN NULL ELSE email END AS email,
    CASE WHEN country IN {NA_LIST} THEN NULL ELSE country END AS country,
    src_file, src_line, received_at
  FROM order_lines
),
typed AS (
  SELECT
    order_id,
    CASE
      WHEN regexp_full_match(regexp_replace(order_date_t, '^\s+|\s+$', '', 'g'), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
        THEN CAST(try_strptime(regexp_replace(order_date_t, '^\s+|\s+$', '', 'g'), '%m/%d/%Y') AS DATE)
      WHEN regexp_full_match(regexp_replace(order_date_t, '^\s+|\s+$', '', 'g'), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        THEN CAST(try_strptime(regexp_replace(order_date_t, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE)
    END AS order_date,
    customer_id, product_id,
    CASE WHEN regexp_full_match(quantity_t, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(quantity_t AS DECIMAL(18,6)) END AS quantity,
    CASE WHEN regexp_full_match(unit_price_t, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(unit_price_t AS DECIMAL(18,6)) END AS unit_price,
    CASE WHEN regexp_full_match(sales_t, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(sales_t AS DECIMAL(18,6)) END AS sales,
    CASE WHEN regexp_full_match(size_t, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(size_t AS DECIMAL(18,6)) END AS size,
    COALESCE(CASE WHEN regexp_full_match(profit_t, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(profit_t AS DECIMAL(18,6)) END, 0::DECIMAL(18,6)) AS profit,
    COALESCE(CASE WHEN regexp_full_match(margin_t, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(margin_t AS DECIMAL(18,6)) END, 0::DECIMAL(18,6)) AS margin_raw,
    email, country, src_file, src_line, received_at
  FROM ol
),
clean AS (
  SELECT order_id, order_date, customer_id, product_id, quantity, unit_price, sales, size, profit,
         CASE WHEN margin_raw > 1 THEN CAST(margin_raw / 100 AS DECIMAL(18,6)) ELSE margin_raw END AS profit_margin,
         email, country, src_file, src_line, received_at
  FROM typed WHERE order_date IS NOT NULL
),
cust AS (
  SELECT DISTINCT
    CASE WHEN customer_id IN {NA_LIST} THEN NULL ELSE customer_id END AS customer_id,
    CASE WHEN customer_name IN {NA_LIST} THEN NULL ELSE customer_name END AS customer_name,
    CASE WHEN email IN {NA_LIST} THEN NULL ELSE email END AS email,
    CASE WHEN phone_number IN {NA_LIST} THEN NULL ELSE phone_number END AS phone_number,
    CASE WHEN address_line1 IN {NA_LIST} THEN NULL ELSE address_line1 END AS address_line1,
    CASE WHEN city IN {NA_LIST} THEN NULL ELSE city END AS city,
    CASE WHEN country IN {NA_LIST} THEN NULL ELSE country END AS country,
    CASE WHEN postcode IN {NA_LIST} THEN NULL ELSE postcode END AS postcode,
    CASE WHEN loyalty_card IN {NA_LIST} THEN NULL ELSE loyalty_card END AS loyalty_card
  FROM shop_customers
),
cust_ok AS (
  SELECT customer_id FROM cust GROUP BY customer_id
  HAVING count(*) = 1 AND NOT bool_or(
    coalesce(length(customer_id) > 20, false) OR coalesce(length(customer_name) > 100, false)
    OR coalesce(length(email) > 150, false) OR coalesce(length(phone_number) > 30, false)
    OR coalesce(length(address_line1) > 150, false) OR coalesce(length(city) > 100, false)
    OR coalesce(length(country) > 50, false) OR coalesce(length(postcode) > 20, false)
    OR coalesce(length(loyalty_card) > 10, false))
),
dim_customer AS (
  SELECT CAST(row_number() OVER (ORDER BY c.customer_id NULLS FIRST) AS INTEGER) AS customer_sk, c.*
  FROM cust c JOIN cust_ok k ON c.customer_id IS NOT DISTINCT FROM k.customer_id
),
prod_t AS (
  SELECT
    CASE WHEN product_id IN {NA_LIST} THEN NULL ELSE product_id END AS product_id,
    CASE WHEN coffee_type IN {NA_LIST} THEN NULL ELSE coffee_type END AS coffee_type,
    CASE WHEN roast_type IN {NA_LIST} THEN NULL ELSE roast_type END AS roast_type,
    CASE WHEN size IN {NA_LIST} THEN NULL ELSE regexp_replace(size, '^\s+|\s+$', '', 'g') END AS size_t,
    CASE WHEN unit_price IN {NA_LIST} THEN NULL ELSE regexp_replace(unit_price, '^\s+|\s+$', '', 'g') END AS unit_price_t,
    CASE WHEN price_per_100g IN {NA_LIST} THEN NULL ELSE regexp_replace(price_per_100g, '^\s+|\s+$', '', 'g') END AS p100_t,
    CASE WHEN profit IN {NA_LIST} THEN NULL ELSE regexp_replace(profit, '^\s+|\s+$', '', 'g') END AS profit_t
  FROM coffee_products
),
prod AS (
  SELECT DISTINCT product_id, coffee_type, roast_type,
    CASE WHEN regexp_full_match(size_t, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(size_t AS DECIMAL(18,6)) END AS size,
    CASE WHEN regexp_full_match(unit_price_t, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(unit_price_t AS DECIMAL(18,6)) END AS unit_price,
    CASE WHEN regexp_full_match(p100_t, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(p100_t AS DECIMAL(18,6)) END AS price_per_100g,
    CASE WHEN regexp_full_match(profit_t, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(profit_t AS DECIMAL(18,6)) END AS profit
  FROM prod_t
),
prod_ok AS (
  SELECT product_id FROM prod GROUP BY product_id
  HAVING count(*) = 1 AND NOT bool_or(
    coalesce(length(product_id) > 20, false) OR coalesce(length(coffee_type) > 10, false)
    OR coalesce(length(roast_type) > 10, false)
    OR coalesce(abs(round(size, 2)) >= 100, false)
    OR coalesce(abs(round(unit_price, 2)) >= 100000000, false)
    OR coalesce(abs(round(price_per_100g, 2)) >= 100000000, false)
    OR coalesce(abs(round(profit, 2)) >= 100000000, false))
),
dim_product AS (
  SELECT CAST(row_number() OVER (ORDER BY p.product_id NULLS FIRST) AS INTEGER) AS product_sk,
    p.product_id, p.coffee_type,
    CASE p.coffee_type WHEN 'Ara' THEN 'Arabica' WHEN 'Rob' THEN 'Robusta' WHEN 'Lib' THEN 'Liberica' WHEN 'Exc' THEN 'Excelsa' END AS coffee_name,
    p.roast_type,
    CASE p.roast_type WHEN 'L' THEN 'Light' WHEN 'M' THEN 'Medium' WHEN 'D' THEN 'Dark' END AS roast_name,
    CAST(round(p.size, 2) AS DECIMAL(4,2)) AS size_kg,
    CAST(round(p.unit_price, 2) AS DECIMAL(10,2)) AS unit_price,
    CAST(round(p.price_per_100g, 2) AS DECIMAL(10,2)) AS price_per_100g,
    CAST(round(p.profit, 2) AS DECIMAL(10,2)) AS profit_per_unit
  FROM prod p JOIN prod_ok k ON p.product_id IS NOT DISTINCT FROM k.product_id
),
loc AS (SELECT DISTINCT country, region, continent FROM country_regions),
loc_ok AS (
  SELECT country FROM loc GROUP BY country
  HAVING count(*) = 1 AND NOT bool_or(coalesce(length(country) > 50, false)
    OR coalesce(length(region) > 50, false) OR coalesce(length(continent) > 50, false))
),
dim_location AS (
  SELECT CAST(row_number() OVER (ORDER BY l.country NULLS FIRST) AS INTEGER) AS location_id, l.*
  FROM loc l JOIN loc_ok k ON l.country IS NOT DISTINCT FROM k.country
),
dim_date AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_id, d AS full_date,
    CAST(day(d) AS INTEGER) AS day, CAST(month(d) AS INTEGER) AS month, strftime(d, '%B') AS month_name,
    CAST(quarter(d) AS INTEGER) AS quarter, CAST(year(d) AS INTEGER) AS year, strftime(d, '%A') AS weekday,
    isodow(d) >= 6 AS is_weekend
  FROM (SELECT DISTINCT order_date AS d FROM clean)
),
keyed AS (
  SELECT l.order_id,
    CAST(year(l.order_date) * 10000 + month(l.order_date) * 100 + day(l.order_date) AS INTEGER) AS date_id,
    l.order_date, l.customer_id, l.product_id, l.country,
    c.customer_sk, p.product_sk, g.location_id,
    TRY_CAST(round(l.quantity, 0) AS INTEGER) AS quantity,
    TRY_CAST(round(l.unit_price, 2) AS DECIMAL(10,2)) AS unit_price,
    TRY_CAST(round(l.sales, 2) AS DECIMAL(10,2)) AS sales_amount,
    TRY_CAST(round(l.profit, 2) AS DECIMAL(10,2)) AS profit,
    TRY_CAST(round(l.profit_margin, 4) AS DECIMAL(10,4)) AS profit_margin,
    l.src_file, l.src_line, l.received_at
  FROM clean l
  LEFT JOIN dim_customer c ON l.customer_id = c.customer_id
  LEFT JOIN dim_product p ON l.product_id = p.product_id
  LEFT JOIN dim_location g ON l.country = g.country
),
fact_sales AS (
  SELECT CAST(row_number() OVER (ORDER BY order_id NULLS FIRST, date_id NULLS FIRST,
      customer_sk NULLS FIRST, product_sk NULLS FIRST, location_id NULLS FIRST, quantity NULLS FIRST,
      unit_price NULLS FIRST, sales_amount NULLS FIRST, profit NULLS FIRST, profit_margin NULLS FIRST) AS BIGINT) AS sale_id,
    order_id, date_id, customer_sk, product_sk, location_id, quantity, unit_price, sales_amount, profit, profit_margin
  FROM keyed
),
sales_view AS (
  SELECT f.sale_id, f.order_id, c.customer_id, c.loyalty_card, c.country, p.coffee_type, p.coffee_name,
    p.roast_type, p.size_kg, p.price_per_100g, f.unit_price, f.quantity, f.sales_amount, f.profit,
    f.profit_margin, d.year, d.month
  FROM fact_sales f
  JOIN dim_date d ON f.date_id = d.date_id
  JOIN dim_customer c ON f.customer_sk = c.customer_sk
  JOIN dim_product p ON f.product_sk = p.product_sk
  WHERE f.location_id IN (SELECT location_id FROM dim_location)
)
"""

CLEAN_ORDERS_SQL = STAR_CTES + """
SELECT order_id, order_date, customer_id, product_id, quantity, unit_price, sales, size, profit,
       profit_margin, email, country, src_file, src_line FROM clean
"""

UNDATED_ORDER_COUNTS_SQL = STAR_CTES + """
SELECT count(*) AS input_rows, count(*) FILTER (WHERE order_date IS NULL) AS undated_before,
       0::BIGINT AS undated_after, count(*) FILTER (WHERE order_date IS NOT NULL) AS kept_rows
FROM typed
"""

DIM_CUSTOMER_SQL = STAR_CTES + "SELECT * FROM dim_customer"
DIM_PRODUCT_SQL = STAR_CTES + "SELECT * FROM dim_product"
DIM_LOCATION_SQL = STAR_CTES + "SELECT * FROM dim_location"
DIM_DATE_SQL = STAR_CTES + "SELECT * FROM dim_date"
FACT_SALES_SQL = STAR_CTES + "SELECT * FROM fact_sales"
SALES_VIEW_SQL = STAR_CTES + "SELECT * FROM sales_view"

SALES_BY_YEAR_SQL = STAR_CTES + """
SELECT d.year, count(*) AS total_rows, CAST(round(sum(f.sales_amount), 2) AS DECIMAL(20,2)) AS total_sales
FROM fact_sales f JOIN dim_date d ON f.date_id = d.date_id
GROUP BY d.year ORDER BY d.year
"""

YEAR_DISTRIBUTION_SQL = STAR_CTES + """
SELECT 'cleaned' AS stage, CAST(year(order_date) AS INTEGER) AS year, count(*) AS lines FROM clean GROUP BY 2
UNION ALL
SELECT 'star' AS stage, year, count(*) AS lines FROM sales_view GROUP BY 2
"""

CHECK_UNIQUE_KEYS_SQL = STAR_CTES + """
SELECT 'dim_customer' AS table_name, 'customer_id' AS key_column, customer_id AS key_value, count(*) AS distinct_rows
FROM cust WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_product', 'product_id', product_id, count(*) FROM prod WHERE product_id IS NOT NULL
GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_location', 'country', country, count(*) FROM loc WHERE country IS NOT NULL
GROUP BY country HAVING count(*) > 1
"""

CHECK_FOREIGN_KEYS_SQL = STAR_CTES + """
SELECT 'date_id' AS key_column, count(date_id) AS checked_lines,
       count(*) FILTER (WHERE date_id IS NOT NULL AND date_id NOT IN (SELECT date_id FROM dim_date)) AS missing_lines
FROM fact_sales
UNION ALL
SELECT 'customer_sk', count(customer_sk),
       count(*) FILTER (WHERE customer_sk IS NOT NULL AND customer_sk NOT IN (SELECT customer_sk FROM dim_customer))
FROM fact_sales
UNION ALL
SELECT 'product_sk', count(product_sk),
       count(*) FILTER (WHERE product_sk IS NOT NULL AND product_sk NOT IN (SELECT product_sk FROM dim_product))
FROM fact_sales
UNION ALL
SELECT 'location_id', count(location_id),
       count(*) FILTER (WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM dim_location))
FROM fact_sales
"""

UNRESOLVED_KEY_COUNTS_SQL = STAR_CTES + """
SELECT 'customer' AS lookup, count(*) AS null_lines, count(DISTINCT coalesce(customer_id, chr(0))) AS distinct_values
FROM keyed WHERE customer_sk IS NULL
UNION ALL
SELECT 'product', count(*), count(DISTINCT coalesce(product_id, chr(0))) FROM keyed WHERE product_sk IS NULL
UNION ALL
SELECT 'country', count(*), count(DISTINCT coalesce(country, chr(0))) FROM keyed WHERE location_id IS NULL
"""

ORDER_LINE_REJECTS_SQL = STAR_CTES + """
SELECT src_file, src_line, order_id, 'invalid_date' AS reason FROM typed WHERE order_date IS NULL
UNION ALL
SELECT src_file, src_line, order_id, 'unknown_customer' FROM keyed WHERE customer_sk IS NULL
UNION ALL
SELECT src_file, src_line, order_id, 'unknown_product' FROM keyed WHERE product_sk IS NULL
UNION ALL
SELECT src_file, src_line, order_id, 'unknown_country' FROM keyed WHERE location_id IS NULL
"""

DUPLICATE_DELIVERY_REPORT_SQL = """
SELECT src_file, count(*) AS delivered_rows, count(DISTINCT src_line) AS distinct_lines,
       count(*) - count(DISTINCT src_line) AS repeated_rows,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM order_lines GROUP BY src_file
"""

LATE_ARRIVAL_REPORT_SQL = STAR_CTES + """
SELECT strftime(order_date, '%Y-%m') AS order_month, count(*) AS lines,
       count(*) FILTER (WHERE CAST(received_at AS DATE) - order_date > 7) AS late_lines,
       CAST(max(CAST(received_at AS DATE) - order_date) AS INTEGER) AS max_delay_days
FROM clean GROUP BY 1
"""

CLEAN_CUSTOMERS_SQL = f"""
SELECT
  CASE WHEN customer_id IN {NA_LIST} THEN NULL ELSE customer_id END AS customer_id,
  CASE WHEN customer_name IN {NA_LIST} THEN NULL ELSE customer_name END AS customer_name,
  CASE WHEN email IN {NA_LIST} THEN NULL ELSE email END AS email,
  CASE WHEN phone_number IN {NA_LIST} THEN NULL ELSE phone_number END AS phone_number,
  CASE WHEN address_line1 IN {NA_LIST} THEN NULL ELSE address_line1 END AS address_line1,
  CASE WHEN city IN {NA_LIST} THEN NULL ELSE city END AS city,
  CASE WHEN country IN {NA_LIST} THEN NULL ELSE country END AS country,
  CASE WHEN postcode IN {NA_LIST} THEN NULL ELSE postcode END AS postcode,
  CASE WHEN loyalty_card IN {NA_LIST} THEN NULL ELSE loyalty_card END AS loyalty_card
FROM shop_customers
"""

CLEAN_PRODUCTS_SQL = STAR_CTES + r"""
SELECT product_id, coffee_type, roast_type,
  CASE WHEN regexp_full_match(size_t, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(size_t AS DECIMAL(18,6)) END AS size,
  CASE WHEN regexp_full_match(unit_price_t, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(unit_price_t AS DECIMAL(18,6)) END AS unit_price,
  CASE WHEN regexp_full_match(p100_t, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(p100_t AS DECIMAL(18,6)) END AS price_per_100g,
  CASE WHEN regexp_full_match(profit_t, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(profit_t AS DECIMAL(18,6)) END AS profit
FROM prod_t
"""

CHECK_BOUNDS_SQL = STAR_CTES + """
SELECT DISTINCT * FROM (
  SELECT 'dim_customer' AS table_name, col AS column_name, customer_id AS natural_key, val AS bad_value
  FROM (
    SELECT customer_id, unnest(['customer_id', 'customer_name', 'email', 'phone_number', 'address_line1',
                                'city', 'country', 'postcode', 'loyalty_card']) AS col,
           unnest([customer_id, customer_name, email, phone_number, address_line1, city, country,
                   postcode, loyalty_card]) AS val,
           unnest([20, 100, 150, 30, 150, 100, 50, 20, 10]) AS lim
    FROM cust) WHERE length(val) > lim
  UNION ALL
  SELECT 'dim_product', col, product_id, val FROM (
    SELECT product_id, unnest(['product_id', 'coffee_type', 'roast_type']) AS col,
           unnest([product_id, coffee_type, roast_type]) AS val, unnest([20, 10, 10]) AS lim
    FROM prod) WHERE length(val) > lim
  UNION ALL
  SELECT 'dim_product', col, product_id, CAST(val AS VARCHAR) FROM (
    SELECT product_id, unnest(['size_kg', 'unit_price', 'price_per_100g', 'profit_per_unit']) AS col,
           unnest([size, unit_price, price_per_100g, profit]) AS val,
           unnest([100, 100000000, 100000000, 100000000]) AS lim
    FROM prod) WHERE abs(round(val, 2)) >= lim
  UNION ALL
  SELECT 'dim_location', col, country, val FROM (
    SELECT country AS key, unnest(['country', 'region', 'continent']) AS col,
           unnest([country, region, continent]) AS val, country
    FROM loc) WHERE length(val) > 50
  UNION ALL
  SELECT 'fact_sales', 'order_id', order_id, order_id FROM clean WHERE length(order_id) > 20
  UNION ALL
  SELECT 'fact_sales', col, order_id, CAST(val AS VARCHAR) FROM (
    SELECT order_id, unnest(['unit_price', 'sales_amount', 'profit']) AS col,
           unnest([unit_price, sales, profit]) AS val FROM clean) WHERE abs(round(val, 2)) >= 100000000
  UNION ALL
  SELECT 'fact_sales', 'profit_margin', order_id, CAST(profit_margin AS VARCHAR) FROM clean
  WHERE abs(round(profit_margin, 4)) >= 1000000
  UNION ALL
  SELECT 'fact_sales', 'quantity', order_id, CAST(quantity AS VARCHAR) FROM clean
  WHERE abs(round(quantity, 0)) > 2147483647
)
"""

LOAD_ROW_COUNTS_SQL = STAR_CTES + """
SELECT 'raw' AS stage, 'order_lines' AS table_name, (SELECT count(*) FROM order_lines) AS row_count, 15 AS column_count
UNION ALL SELECT 'raw', 'shop_customers', (SELECT count(*) FROM shop_customers), 9
UNION ALL SELECT 'raw', 'coffee_products', (SELECT count(*) FROM coffee_products), 7
UNION ALL SELECT 'raw', 'country_regions', (SELECT count(*) FROM country_regions), 3
UNION ALL SELECT 'warehouse', 'dim_date', (SELECT count(*) FROM dim_date), 9
UNION ALL SELECT 'warehouse', 'dim_customer', (SELECT count(*) FROM dim_customer), 10
UNION ALL SELECT 'warehouse', 'dim_product', (SELECT count(*) FROM dim_product), 10
UNION ALL SELECT 'warehouse', 'dim_location', (SELECT count(*) FROM dim_location), 4
UNION ALL SELECT 'warehouse', 'fact_sales', (SELECT count(*) FROM fact_sales), 11
"""

LATE_ORDER_LINES_SQL = STAR_CTES.replace(
    "  FROM order_lines\n),\ntyped AS",
    "  FROM (SELECT DISTINCT ON (src_file, src_line) * FROM order_lines)\n),\ntyped AS", 1) + """
SELECT order_id, order_date, customer_id, product_id, sales, src_file, src_line, received_at,
       CAST(CAST(received_at AS DATE) - order_date AS INTEGER) AS delay_days
FROM clean WHERE CAST(received_at AS DATE) - order_date > 7
"""

#: The customer history without ``version_sk``, which may be any distinct numbers.
DIM_CUSTOMER_HISTORY_SQL = CLEAN_CUSTOMERS_SQL.replace("SELECT", "WITH typed AS (SELECT", 1).replace(
    "FROM shop_customers", r""", update_no, updated_at
FROM (SELECT * REPLACE (regexp_replace(city, '^\s+|\s+$', '', 'g') AS city) FROM customer_updates)
)""") + """,
days AS (
  SELECT *, CAST(updated_at AS DATE) AS day FROM typed
  WHERE updated_at IS NOT NULL AND coalesce(length(customer_id), 0) <= 20 AND coalesce(length(customer_name), 0) <= 100
    AND coalesce(length(email), 0) <= 150 AND coalesce(length(phone_number), 0) <= 30
    AND coalesce(length(address_line1), 0) <= 150 AND coalesce(length(city), 0) <= 100
    AND coalesce(length(country), 0) <= 50 AND coalesce(length(postcode), 0) <= 20
    AND coalesce(length(loyalty_card), 0) <= 10
  QUALIFY row_number() OVER (PARTITION BY customer_id, CAST(updated_at AS DATE)
                             ORDER BY updated_at DESC, update_no DESC NULLS LAST) = 1
),
compared AS (
  SELECT *, row_number() OVER w AS nth, lag(city) OVER w AS old_city, lag(loyalty_card) OVER w AS old_card
  FROM days WINDOW w AS (PARTITION BY customer_id ORDER BY day)
),
opened AS (
  SELECT * FROM compared
  WHERE nth = 1 OR city IS DISTINCT FROM old_city OR loyalty_card IS DISTINCT FROM old_card
),
versions AS (
  SELECT customer_id, city, loyalty_card, day AS valid_from,
         CAST(lead(day) OVER (PARTITION BY customer_id ORDER BY day) - 1 AS DATE) AS valid_to
  FROM opened
),
latest AS (SELECT * FROM days QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY day DESC) = 1)
SELECT v.customer_id, l.customer_name, l.email, l.phone_number, l.address_line1, v.city, l.country, l.postcode,
       v.loyalty_card, v.valid_from, v.valid_to, v.valid_to IS NULL AS is_current
FROM versions v JOIN latest l ON v.customer_id IS NOT DISTINCT FROM l.customer_id
"""

# Without version_sk, which may be any distinct numbers.
CUSTOMER_ERASURE_SQL = f"""
SELECT customer_id, {', '.join(
    c if c in ("country", "loyalty_card") else f"CASE WHEN known THEN {c} END AS {c}"
    for c in CUSTOMER_COLUMNS if c != "customer_id")}, valid_from, valid_to, is_current
FROM ({DIM_CUSTOMER_HISTORY_SQL})
LEFT JOIN (SELECT DISTINCT customer_id, true AS known FROM ({CLEAN_CUSTOMERS_SQL})) USING (customer_id)
"""

_ROLLUP_LEVELS = (("total", 0), ("continent", 1), ("region", 2), ("country", 3))
REGIONAL_SALES_ROLLUP_SQL = STAR_CTES + """,
placed AS (SELECT f.*, continent, region, country FROM fact_sales f LEFT JOIN dim_location USING (location_id))
""" + "\nUNION ALL ".join(
    f"""SELECT '{level}' AS level, {', '.join(
        f"{c if i < n else 'NULL'} AS {c}" for i, c in enumerate(('continent', 'region', 'country')))},
  count(*) AS lines, count(DISTINCT order_id) AS orders, CAST(sum(sales_amount) AS DECIMAL(20,2)) AS total_sales,
  CAST(sum(profit) AS DECIMAL(20,2)) AS total_profit
FROM placed GROUP BY ALL""" for level, n in _ROLLUP_LEVELS)

WAREHOUSE_COLUMN_PROFILE_SQL = STAR_CTES + "\nUNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{f.name}' AS column_name, {i} AS position,
  '{f.dataType.simpleString()}' AS data_type, count(*) AS row_count, count(*) - count({f.name}) AS null_count,
  count(DISTINCT {f.name}) AS distinct_values FROM {table}"""
    for table, schema in WAREHOUSE_SCHEMAS.items() for i, f in enumerate(schema, start=1))
