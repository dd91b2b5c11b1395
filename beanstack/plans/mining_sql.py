"""Reference SQL (DuckDB dialect) for the mining results of :mod:`beanstack.plans.mining`
that SQL can state exactly: encodings, folds and every basket-analysis result."""

from beanstack.plans.warehouse_sql import STAR_CTES

MODEL_FEATURES_SQL = STAR_CTES + """,
v AS (SELECT *, coalesce(loyalty_card, 'No') AS loyalty FROM sales_view),
roasts AS (SELECT roast_type, CAST(row_number() OVER (ORDER BY roast_type) - 1 AS INTEGER) AS code
           FROM (SELECT DISTINCT roast_type FROM v WHERE roast_type IS NOT NULL)),
countries AS (SELECT country, CAST(row_number() OVER (ORDER BY country) - 1 AS INTEGER) AS code
              FROM (SELECT DISTINCT country FROM v WHERE country IS NOT NULL)),
loyalties AS (SELECT loyalty, CAST(row_number() OVER (ORDER BY loyalty) - 1 AS INTEGER) AS code
              FROM (SELECT DISTINCT loyalty FROM v WHERE loyalty IS NOT NULL)),
enc AS (
  SELECT v.sale_id,
    CAST(CASE v.coffee_type WHEN 'Rob' THEN 0 WHEN 'Exc' THEN 1 WHEN 'Lib' THEN 2 WHEN 'Ara' THEN 3 END AS INTEGER) AS coffee_enc,
    r.code AS roast_enc, c.code AS country_enc, l.code AS loyalty_enc,
    v.month, v.quantity, CAST(v.size_kg AS DOUBLE) AS size, CAST(v.unit_price AS DOUBLE) AS unit_price,
    CAST(v.price_per_100g AS DOUBLE) AS price_per_100g, CAST(v.sales_amount AS DOUBLE) AS sales
  FROM v LEFT JOIN roasts r ON v.roast_type = r.roast_type
  LEFT JOIN countries c ON v.country = c.country
  LEFT JOIN loyalties l ON v.loyalty = l.loyalty
)
SELECT *, (coffee_enc IS NOT NULL AND roast_enc IS NOT NULL AND country_enc IS NOT NULL
           AND loyalty_enc IS NOT NULL AND month IS NOT NULL AND quantity IS NOT NULL
           AND size IS NOT NULL AND unit_price IS NOT NULL AND price_per_100g IS NOT NULL
           AND sales IS NOT NULL) AS complete
FROM enc
"""

CV_FOLDS_SQL = "WITH feats AS (" + MODEL_FEATURES_SQL + """),
rows AS (SELECT sale_id, coffee_enc FROM feats WHERE complete),
ranked AS (
  SELECT sale_id, coffee_enc,
         row_number() OVER (ORDER BY coffee_enc, sale_id) - 1 AS p,
         row_number() OVER (PARTITION BY coffee_enc ORDER BY sale_id) - 1 AS r
  FROM rows),
sizes AS (SELECT coffee_enc, p % 5 AS fold, count(*) AS k FROM ranked GROUP BY 1, 2),
cum AS (SELECT coffee_enc, fold, sum(k) OVER (PARTITION BY coffee_enc ORDER BY fold) AS hi, k FROM sizes)
SELECT r.sale_id, r.coffee_enc, CAST(c.fold AS INTEGER) AS fold
FROM ranked r JOIN cum c ON r.coffee_enc = c.coffee_enc AND r.r >= c.hi - c.k AND r.r < c.hi
"""

BASKETS_CTE = """,
per_type AS (
  SELECT order_id, coffee_type, sum(coalesce(quantity, 0)) AS net
  FROM sales_view GROUP BY order_id, coffee_type),
baskets AS (
  SELECT order_id,
         coalesce(list_sort(list(coffee_type) FILTER (WHERE net > 0 AND coffee_type IS NOT NULL)), []) AS items
  FROM per_type GROUP BY order_id),
multi AS (SELECT items FROM baskets WHERE len(items) >= 2),
n AS (SELECT count(*) AS n FROM multi),
subsets AS (
  SELECT list_filter(items, lambda x, i: ((mask >> (i - 1)) & 1) = 1) AS items
  FROM multi, LATERAL (SELECT unnest(generate_series(1, (1 << len(items)) - 1)) AS mask)),
itemsets AS (
  SELECT s.items, count(*) AS basket_count, count(*) / n.n AS support, n.n
  FROM subsets s, n WHERE n.n >= 5
  GROUP BY s.items, n.n HAVING count(*) * 100 >= 8 * n.n),
splits AS (
  SELECT i.items, i.basket_count, i.support, i.n,
         list_filter(i.items, lambda x, j: ((mask >> (j - 1)) & 1) = 1) AS antecedent,
         list_filter(i.items, lambda x, j: ((mask >> (j - 1)) & 1) = 0) AS consequent
  FROM itemsets i, LATERAL (SELECT unnest(generate_series(1, (1 << len(i.items)) - 2)) AS mask)
  WHERE len(i.items) >= 2),
rules AS (
  SELECT s.antecedent, s.consequent, CAST(s.support AS DOUBLE) AS support,
         s.basket_count / a.basket_count AS confidence,
         CAST(s.n AS DOUBLE) * s.basket_count / (CAST(a.basket_count AS DOUBLE) * c.basket_count) AS lift
  FROM splits s JOIN itemsets a ON a.items = s.antecedent JOIN itemsets c ON c.items = s.consequent
  WHERE CAST(s.n AS HUGEINT) * s.basket_count * 10 >= CAST(a.basket_count AS HUGEINT) * c.basket_count * 9),
top_rules AS (
  SELECT CAST(row_number() OVER (ORDER BY lift DESC, array_to_string(antecedent, ', '),
                                 array_to_string(consequent, ', ')) AS INTEGER) AS rank,
         array_to_string(antecedent, ', ') AS antecedent, array_to_string(consequent, ', ') AS consequent,
         round_even(support, 3) AS support, round_even(confidence, 3) AS confidence,
         round_even(lift, 3) AS lift
  FROM rules ORDER BY lift DESC, array_to_string(antecedent, ', '), array_to_string(consequent, ', ')
  LIMIT 6),
pairs AS (
  SELECT items[i] AS item_a, items[j] AS item_b, count(*) AS basket_count
  FROM baskets, LATERAL (SELECT unnest(generate_series(1, len(items))) AS i),
       LATERAL (SELECT unnest(generate_series(i + 1, len(items))) AS j)
  GROUP BY 1, 2)
"""

ORDER_BASKETS_SQL = STAR_CTES + BASKETS_CTE + "SELECT order_id, items FROM baskets"
FREQUENT_ITEMSETS_SQL = STAR_CTES + BASKETS_CTE + \
    "SELECT items, basket_count, CAST(support AS DOUBLE) AS support FROM itemsets"
ASSOCIATION_RULES_SQL = STAR_CTES + BASKETS_CTE + "SELECT * FROM rules"
TOP_RULES_SQL = STAR_CTES + BASKETS_CTE + "SELECT * FROM top_rules"
PAIR_COOCCURRENCE_SQL = STAR_CTES + BASKETS_CTE + "SELECT * FROM pairs"
TOP_PAIRS_SQL = STAR_CTES + BASKETS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY basket_count DESC, item_a, item_b) AS INTEGER) AS rank,
       item_a || ' + ' || item_b AS pair, basket_count
FROM pairs ORDER BY basket_count DESC, item_a, item_b LIMIT 6
"""
BASKET_COUNTS_SQL = STAR_CTES + BASKETS_CTE + """
SELECT (SELECT count(*) FROM baskets) AS total_orders,
       (SELECT count(*) FROM baskets WHERE len(items) >= 2) AS multi_item_orders,
       CAST((SELECT count(*) FROM top_rules) AS INTEGER) AS rules_found
"""

ASSOCIATION_RULES_BY_COUNTRY_SQL = STAR_CTES + """,
per_type AS (
  SELECT country, order_id, coffee_type, sum(coalesce(quantity, 0)) AS net
  FROM sales_view GROUP BY country, order_id, coffee_type),
baskets AS (
  SELECT country, order_id,
         coalesce(list_sort(list(coffee_type) FILTER (WHERE net > 0 AND coffee_type IS NOT NULL)), []) AS items
  FROM per_type GROUP BY country, order_id),
multi AS (SELECT country, items FROM baskets WHERE len(items) >= 2),
n AS (SELECT country, count(*) AS n FROM multi GROUP BY country),
subsets AS (
  SELECT country, list_filter(items, lambda x, i: ((mask >> (i - 1)) & 1) = 1) AS items
  FROM multi, LATERAL (SELECT unnest(generate_series(1, (1 << len(items)) - 1)) AS mask)),
itemsets AS (
  SELECT s.country, s.items, count(*) AS basket_count, count(*) / n.n AS support, n.n
  FROM subsets s JOIN n ON s.country IS NOT DISTINCT FROM n.country WHERE n.n >= 5
  GROUP BY s.country, s.items, n.n HAVING count(*) * 100 >= 8 * n.n),
splits AS (
  SELECT i.country, i.items, i.basket_count, i.support, i.n,
         list_filter(i.items, lambda x, j: ((mask >> (j - 1)) & 1) = 1) AS antecedent,
         list_filter(i.items, lambda x, j: ((mask >> (j - 1)) & 1) = 0) AS consequent
  FROM itemsets i, LATERAL (SELECT unnest(generate_series(1, (1 << len(i.items)) - 2)) AS mask)
  WHERE len(i.items) >= 2)
SELECT s.country, s.antecedent, s.consequent, CAST(s.support AS DOUBLE) AS support,
       s.basket_count / a.basket_count AS confidence,
       CAST(s.n AS DOUBLE) * s.basket_count / (CAST(a.basket_count AS DOUBLE) * c.basket_count) AS lift
FROM splits s
JOIN itemsets a ON a.country IS NOT DISTINCT FROM s.country AND a.items = s.antecedent
JOIN itemsets c ON c.country IS NOT DISTINCT FROM s.country AND c.items = s.consequent
WHERE CAST(s.n AS HUGEINT) * s.basket_count * 10 >= CAST(a.basket_count AS HUGEINT) * c.basket_count * 9
"""
