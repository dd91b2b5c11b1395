"""Reference SQL (DuckDB dialect) for the sales reports of :mod:`beanstack.plans.analysis`
and the customer reports of :mod:`beanstack.plans.mining`; built on the warehouse CTEs."""

from beanstack.plans.warehouse_sql import DIM_CUSTOMER_HISTORY_SQL, NA_LIST, STAR_CTES

CUSTOMER_FEATURES_CTE = """,
customer_features AS (
  SELECT customer_id, CAST(coalesce(sum(sales_amount), 0) AS DECIMAL(20,2)) AS total_spent,
         count(*) AS total_orders, CAST(avg(sales_amount) AS DOUBLE) AS avg_order,
         coalesce(max(loyalty_card), 'No') AS loyalty
  FROM sales_view GROUP BY customer_id
)
"""

CUSTOMER_FEATURES_SQL = STAR_CTES + CUSTOMER_FEATURES_CTE + "SELECT * FROM customer_features"

BASKET_MATRIX_SQL = STAR_CTES + """
SELECT order_id,
  coalesce(sum(CASE WHEN coffee_type = 'Ara' THEN coalesce(quantity, 0) END), 0) > 0 AS ara,
  coalesce(sum(CASE WHEN coffee_type = 'Exc' THEN coalesce(quantity, 0) END), 0) > 0 AS exc,
  coalesce(sum(CASE WHEN coffee_type = 'Lib' THEN coalesce(quantity, 0) END), 0) > 0 AS lib,
  coalesce(sum(CASE WHEN coffee_type = 'Rob' THEN coalesce(quantity, 0) END), 0) > 0 AS rob
FROM sales_view GROUP BY order_id
"""

SALES_BY_COUNTRY_YEAR_SQL = STAR_CTES + """
SELECT country, year, count(*) AS lines, CAST(sum(sales_amount) AS DECIMAL(20,2)) AS sales_total,
       CAST(sum(profit) AS DECIMAL(20,2)) AS profit_total
FROM sales_view GROUP BY country, year
"""

MONTHLY_TYPE_SALES_SQL = STAR_CTES + """
SELECT year, month, coffee_type, CAST(sum(quantity) AS BIGINT) AS quantity_total,
       CAST(sum(sales_amount) AS DECIMAL(20,2)) AS sales_total
FROM sales_view GROUP BY year, month, coffee_type
"""

LOYALTY_SPEND_COMPARISON_SQL = STAR_CTES + CUSTOMER_FEATURES_CTE + """
SELECT loyalty, count(*) AS customers, avg(CAST(total_spent AS DOUBLE)) AS avg_spent,
       avg(CAST(total_orders AS DOUBLE)) AS avg_lines
FROM customer_features GROUP BY loyalty
"""

WEEKEND_SALES_SHARE_SQL = STAR_CTES + """
SELECT d.year, CAST(coalesce(sum(f.sales_amount), 0) AS DECIMAL(20,2)) AS total_sales,
       CAST(coalesce(sum(f.sales_amount) FILTER (WHERE d.is_weekend), 0) AS DECIMAL(20,2)) AS weekend_sales,
       CASE WHEN coalesce(sum(f.sales_amount), 0) = 0 THEN NULL
            ELSE CAST(coalesce(sum(f.sales_amount) FILTER (WHERE d.is_weekend), 0) AS DOUBLE)
                 / CAST(sum(f.sales_amount) AS DOUBLE) END AS weekend_share
FROM fact_sales f JOIN dim_date d ON f.date_id = d.date_id GROUP BY d.year
"""

TOP_CUSTOMERS_BY_SPEND_SQL = STAR_CTES + CUSTOMER_FEATURES_CTE + """
SELECT CAST(row_number() OVER (ORDER BY total_spent DESC, customer_id) AS INTEGER) AS rank,
       customer_id, total_spent, total_orders
FROM customer_features ORDER BY total_spent DESC, customer_id LIMIT 10
"""

PRODUCT_MARGIN_SUMMARY_SQL = STAR_CTES + """
SELECT p.product_id, count(*) AS lines, CAST(sum(f.quantity) AS BIGINT) AS quantity_total,
       CAST(sum(f.sales_amount) AS DECIMAL(20,2)) AS sales_total,
       CAST(sum(f.profit) AS DECIMAL(20,2)) AS profit_total,
       CASE WHEN sum(f.sales_amount) = 0 THEN NULL
            ELSE CAST(sum(f.profit) AS DOUBLE) / CAST(sum(f.sales_amount) AS DOUBLE) END AS margin
FROM fact_sales f JOIN dim_product p ON f.product_sk = p.product_sk GROUP BY p.product_id
"""

COHORT_RETENTION_SQL = STAR_CTES + """,
months AS (SELECT DISTINCT customer_id, date_trunc('month', order_date) AS month FROM clean WHERE customer_id IS NOT NULL),
cohorts AS (SELECT customer_id, min(month) AS cohort FROM months GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort),
grid AS (
  SELECT cohort, cohort_size, unnest(range(date_diff('month', cohort, (SELECT max(month) FROM months)) + 1)) AS since
  FROM sizes
),
active AS (
  SELECT cohort, date_diff('month', cohort, month) AS since, count(*) AS n
  FROM months JOIN cohorts USING (customer_id) GROUP BY ALL
)
SELECT strftime(g.cohort, '%Y-%m') AS cohort_month, CAST(g.since AS INTEGER) AS months_since, cohort_size,
       coalesce(n, 0) AS active_customers, coalesce(n, 0) / cohort_size AS retention
FROM grid g LEFT JOIN active a ON g.cohort = a.cohort AND g.since = a.since
"""

PRODUCT_RECOMMENDATIONS_SQL = STAR_CTES + """,
bought AS (
  SELECT c.customer_id, p.product_id
  FROM fact_sales f JOIN dim_customer c USING (customer_sk) JOIN dim_product p USING (product_sk)
  GROUP BY ALL HAVING sum(coalesce(f.quantity, 0)) > 0
),
together AS (
  SELECT a.product_id AS has, b.product_id, count(*) AS buyers
  FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id GROUP BY ALL
),
scores AS (
  SELECT o.customer_id, t.product_id, CAST(sum(buyers) AS BIGINT) AS score
  FROM bought o JOIN together t ON o.product_id = t.has
  WHERE NOT EXISTS (SELECT 1 FROM bought x WHERE x.customer_id = o.customer_id AND x.product_id = t.product_id)
  GROUP BY ALL
)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS INTEGER) AS rank,
       product_id, score
FROM scores QUALIFY rank <= 3
"""

REPEAT_PURCHASE_GAP_SQL = STAR_CTES + """,
bought AS (
  SELECT customer_id, order_id, min(order_date) AS order_date FROM clean
  WHERE customer_id IS NOT NULL GROUP BY customer_id, order_id
),
gaps AS (
  SELECT *, CAST(order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id)
                 AS INTEGER) AS gap_days FROM bought
)
SELECT *, quantile_cont(gap_days, 0.5) OVER (PARTITION BY customer_id) AS median_gap_days FROM gaps
"""

SALES_BY_LOYALTY_AT_PURCHASE_SQL = STAR_CTES + ",\nhistory AS (" + DIM_CUSTOMER_HISTORY_SQL + """),
held AS (
  SELECT c.*, CASE WHEN h.customer_id IS NOT NULL THEN coalesce(h.loyalty_card, 'No') END AS loyalty_then
  FROM clean c LEFT JOIN history h ON c.customer_id = h.customer_id
    AND c.order_date BETWEEN h.valid_from AND coalesce(h.valid_to, DATE '9999-12-31')
)
SELECT CAST(year(order_date) AS INTEGER) AS year, loyalty_then, count(*) AS lines,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
       CAST(coalesce(sum(round(sales, 2)), 0) AS DECIMAL(20,2)) AS total_sales
FROM held GROUP BY ALL
"""

LOYALTY_CARD_EFFECT_SQL = STAR_CTES + ",\nhistory AS (" + DIM_CUSTOMER_HISTORY_SQL + """),
person AS (
  SELECT customer_id, date_trunc('month', min(valid_from)) AS registered,
         date_trunc('month', min(valid_from) FILTER (WHERE loyalty_card = 'Yes')) AS started
  FROM history WHERE customer_id IS NOT NULL GROUP BY customer_id
),
span AS (SELECT date_trunc('month', min(order_date)) AS lo, date_trunc('month', max(order_date)) AS hi FROM clean),
months AS (
  SELECT DISTINCT started AS s FROM person, span
  WHERE started - INTERVAL 3 MONTH >= lo AND started + INTERVAL 3 MONTH <= hi
),
spend AS (
  SELECT customer_id, date_trunc('month', order_date) AS m, sum(round(coalesce(sales, 0), 2)) AS spent
  FROM clean GROUP BY ALL
),
members AS (
  SELECT s, customer_id, started IS NOT DISTINCT FROM s AS starter FROM months, person
  WHERE registered < s - INTERVAL 3 MONTH AND (started = s OR started IS NULL OR started > s + INTERVAL 3 MONTH)
),
spent AS (
  SELECT s, customer_id, starter,
         CAST(coalesce(sum(spent) FILTER (WHERE m < s), 0) AS DOUBLE) AS before,
         CAST(coalesce(sum(spent) FILTER (WHERE m > s), 0) AS DOUBLE) AS after
  FROM members LEFT JOIN spend USING (customer_id)
  WHERE m IS NULL OR m BETWEEN s - INTERVAL 3 MONTH AND s + INTERVAL 3 MONTH
  GROUP BY ALL
),
means AS (
  SELECT s, count(*) FILTER (WHERE starter) AS starters, count(*) FILTER (WHERE NOT starter) AS others,
    (SELECT sum(before) FROM spent x WHERE x.s = k.s AND starter) AS sb,
    (SELECT sum(after) FROM spent x WHERE x.s = k.s AND starter) AS sa,
    (SELECT sum(before) FROM spent x WHERE x.s = k.s AND NOT starter) AS ob,
    (SELECT sum(after) FROM spent x WHERE x.s = k.s AND NOT starter) AS oa
  FROM members k GROUP BY s
)
SELECT strftime(s, '%Y-%m') AS start_month, starters, others,
       coalesce(sb, 0) / starters AS starters_before, coalesce(sa, 0) / starters AS starters_after,
       CASE WHEN others > 0 THEN coalesce(ob, 0) / others END AS others_before,
       CASE WHEN others > 0 THEN coalesce(oa, 0) / others END AS others_after,
       (starters_after - starters_before) - (others_after - others_before) AS effect
FROM means WHERE starters > 0
"""

RETURN_CHECK_SQL = STAR_CTES + """,
moved AS (
  SELECT customer_id, product_id, order_date, CAST(round(quantity, 0) AS BIGINT) AS packs, round(sales, 2) AS paid
  FROM clean WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY src_file, src_line) = 1
),
returned AS (
  SELECT customer_id, product_id, order_date, CAST(-sum(packs) AS BIGINT) AS returned_packs,
         CAST(-coalesce(sum(paid), 0) AS DECIMAL(20,2)) AS refund
  FROM moved WHERE packs < 0 GROUP BY ALL
)
SELECT r.*, CAST(coalesce(sum(m.packs) FILTER (WHERE m.packs > 0), 0) AS BIGINT) AS bought_to_date,
       CAST(-sum(m.packs) FILTER (WHERE m.packs < 0) AS BIGINT) AS returned_to_date,
       returned_to_date <= bought_to_date AS covered
FROM returned r JOIN moved m
  ON r.customer_id = m.customer_id AND r.product_id = m.product_id AND m.order_date <= r.order_date
GROUP BY r.customer_id, r.product_id, r.order_date, r.returned_packs, r.refund
"""

CUSTOMER_MATCHES_SQL = rf"""
WITH RECURSIVE typed AS (
  SELECT CASE WHEN customer_id IN {NA_LIST} THEN NULL ELSE customer_id END AS customer_id,
         regexp_replace(email, '^\s+|\s+$', '', 'g') AS email, regexp_replace(phone_number, '[^0-9]', '', 'g') AS phone
  FROM shop_customers
),
held AS (
  SELECT customer_id, 'e' || translate(email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS contact
  FROM typed WHERE customer_id IS NOT NULL AND email <> '0' AND email NOT IN {NA_LIST}
  UNION
  SELECT customer_id, 'p' || phone FROM typed WHERE customer_id IS NOT NULL AND regexp_matches(phone, '[1-9]')
),
links AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM held a JOIN held b USING (contact)),
reach AS (
  SELECT DISTINCT customer_id, customer_id AS other FROM typed WHERE customer_id IS NOT NULL
  UNION
  SELECT r.customer_id, l.b FROM reach r JOIN links l ON r.other = l.a
)
SELECT customer_id, min(other) AS person_id, count(*) AS id_count FROM reach GROUP BY customer_id
"""

_TYPED = r"'-?\$?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?'"
SALES_RECOVERY_SQL = STAR_CTES + ",\nread AS (\n  SELECT order_date, clean.sales," + ",".join(f"""
    CASE WHEN regexp_full_match(regexp_replace(r.{c}, '^\\s+|\\s+$', '', 'g'), {_TYPED})
      THEN TRY_CAST(regexp_replace(r.{c}, '[\\s$,]', '', 'g') AS DECIMAL(20,6)) END AS {c}_read"""
    for c in ("sales", "unit_price", "quantity")) + """
  FROM clean JOIN (SELECT DISTINCT src_file, src_line, sales, unit_price, quantity FROM order_lines) r
    USING (src_file, src_line)
),
sourced AS (
  SELECT year(order_date) AS year, CASE WHEN sales IS NOT NULL THEN 'stored' WHEN sales_read IS NOT NULL THEN 'text'
      WHEN quantity_read IS NOT NULL AND unit_price_read IS NOT NULL THEN 'price' ELSE 'none' END AS source,
    CASE source WHEN 'stored' THEN round(sales, 2) WHEN 'text' THEN round(sales_read, 2)
      WHEN 'price' THEN round(CAST(round(unit_price_read, 2) AS DECIMAL(16,2)) * quantity_read, 2) END AS amount
  FROM read
)
SELECT CAST(year AS INTEGER) AS year, source, count(*) AS lines,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)) AS total_sales
FROM sourced GROUP BY ALL
"""
