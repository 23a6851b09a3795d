"""DuckDB reference SQL for the shop queries, over the raw shop tables as views.

``LOADED_SHOP`` restates cleaning and the checked load as CTEs (``orders``,
``customers``, ``products``, ``items``, ``lines`` with exact line revenue ``rev``);
each analysis appends its final SELECT.
"""

from __future__ import annotations

from tessera.plans.sqlhelpers import iso_date, micro, money, ratio, strip, title_case

ORDER_TS = rf"""CASE
    WHEN length(s) = 10 AND substr(s, 3, 1) = '-' AND substr(s, 6, 1) = '-' THEN
      CASE WHEN regexp_full_match(s, '\d{{2}}-\d{{2}}-\d{{4}}') THEN CAST(try_strptime(s, '%d-%m-%Y') AS TIMESTAMP) END
    WHEN regexp_full_match(s, '\d{{4}}-\d{{2}}-\d{{2}}([ T]\d{{2}}:\d{{2}}:\d{{2}}(\.\d+)?)?')
      THEN TRY_CAST(replace(s, 'T', ' ') AS TIMESTAMP)
  END"""

NORMALIZE_ORDER_DATES_SQL = f"""
WITH t AS (SELECT order_id, order_date AS raw, {strip('order_date')} AS s FROM shop_orders),
p AS (SELECT order_id, raw, s, {ORDER_TS} AS order_date FROM t)
SELECT order_id, order_date,
  CASE WHEN raw IS NULL OR s = '' THEN 'missing'
       WHEN order_date IS NULL THEN 'unparsable'
       WHEN length(s) = 10 AND substr(s, 3, 1) = '-' AND substr(s, 6, 1) = '-' THEN 'day_first'
       ELSE 'generic' END AS date_form
FROM p
"""

NORMALIZE_PRODUCT_NAMES_SQL = f"""
SELECT product_id, {title_case('product_name')} AS product_name,
  CASE WHEN {title_case('product_name')} IS NOT DISTINCT FROM product_name THEN 'No' ELSE 'Yes' END AS changed
FROM shop_products
"""

INVALID_EMAILS_SQL = """
SELECT customer_id, email, CASE WHEN email IS NULL OR strpos(email, '@') = 0 THEN 'Missing @ symbol'
                                ELSE 'Missing domain' END AS reason
FROM shop_customers
WHERE email IS NULL OR strpos(email, '@') = 0 OR suffix(email, '@') OR split_part(email, '@', 2) = ''
"""

SPLIT_ORPHAN_ITEMS_SQL = """
SELECT * FROM shop_order_items i
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
"""

DUPLICATE_PRIMARY_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS key_value, CAST(SUM(n) AS BIGINT) AS copies,
       CASE WHEN COUNT(*) = 1 THEN 'Yes' ELSE 'No' END AS identical
FROM (SELECT *, COUNT(*) AS n FROM {t} GROUP BY ALL) WHERE {k} IS NOT NULL GROUP BY {k} HAVING SUM(n) > 1"""
    for t, k in (("shop_customers", "customer_id"), ("shop_products", "product_id"),
                 ("shop_orders", "order_id"), ("shop_order_items", "item_id")))

LOADED_SHOP = f"""
WITH
ot AS (SELECT order_id, customer_id, status, region_code, {strip('order_date')} AS s FROM shop_orders),
typed_orders AS (
  SELECT order_id, CASE WHEN customer_id IS NULL OR customer_id = '' THEN 'UNKNOWN' ELSE customer_id END AS customer_id,
         {ORDER_TS} AS order_date, status, region_code FROM ot),
v_orders AS (SELECT *, COUNT(*) OVER (PARTITION BY order_id) AS nv FROM (SELECT DISTINCT * FROM typed_orders)),
orders AS (SELECT * EXCLUDE (nv) FROM v_orders WHERE nv = 1 AND order_id IS NOT NULL),
typed_customers AS (SELECT customer_id, customer_name, email, {iso_date('registration_date')} AS registration_date,
                           customer_type FROM shop_customers),
v_customers AS (SELECT *, COUNT(*) OVER (PARTITION BY customer_id) AS nv FROM (SELECT DISTINCT * FROM typed_customers)),
customers AS (SELECT * EXCLUDE (nv) FROM v_customers WHERE nv = 1 AND customer_id IS NOT NULL),
typed_products AS (SELECT product_id, {title_case('product_name')} AS product_name, category, subcategory,
                          CAST(cost_price AS DECIMAL(12,2)) AS cost_price FROM shop_products),
v_products AS (SELECT *, COUNT(*) OVER (PARTITION BY product_id) AS nv FROM (SELECT DISTINCT * FROM typed_products)),
products AS (SELECT * EXCLUDE (nv) FROM v_products WHERE nv = 1 AND product_id IS NOT NULL),
typed_items AS (SELECT item_id, order_id, product_id, CAST(quantity AS INTEGER) AS quantity,
                       CAST(unit_price AS DECIMAL(12,2)) AS unit_price,
                       CAST(discount_percent AS DECIMAL(5,2)) AS discount_percent
                FROM shop_order_items WHERE order_id IN (SELECT order_id FROM shop_orders)),
v_items AS (SELECT *, COUNT(*) OVER (PARTITION BY item_id) AS nv FROM (SELECT DISTINCT * FROM typed_items)),
items AS (SELECT * EXCLUDE (nv) FROM v_items
          WHERE nv = 1 AND item_id IS NOT NULL
            AND (order_id IS NULL OR order_id IN (SELECT order_id FROM orders))
            AND (product_id IS NULL OR product_id IN (SELECT product_id FROM products))),
lines AS (SELECT *, CAST(quantity AS DECIMAL(10,0)) * unit_price * (100 - discount_percent) * 0.01 AS rev FROM items),
known AS (SELECT * FROM orders WHERE customer_id <> 'UNKNOWN'),
cust_rev AS (SELECT o.customer_id, SUM(l.rev) AS total FROM known o JOIN lines l USING (order_id) GROUP BY 1)
"""

REVENUE_BY_CATEGORY_SQL = LOADED_SHOP + f"""
SELECT p.category, {money('SUM(l.rev)')} AS total_revenue FROM lines l JOIN products p USING (product_id) GROUP BY 1
"""

TOP_CUSTOMERS_SQL = LOADED_SHOP + f"""
SELECT c.customer_id, c.customer_name, {money('t.total')} AS total_order_value
FROM cust_rev t JOIN customers c USING (customer_id) ORDER BY t.total DESC, c.customer_id LIMIT 10
"""

MONTHLY_ORDERS_SQL = LOADED_SHOP + """
SELECT strftime(order_date, '%Y-%m') AS order_month, COUNT(DISTINCT order_id) AS total_orders
FROM orders WHERE order_date >= TIMESTAMP '2025-07-01 00:00:00' GROUP BY 1
"""

NEVER_DELIVERED_CUSTOMERS_SQL = LOADED_SHOP + """
SELECT c.customer_id, c.customer_name FROM customers c
WHERE c.customer_id <> 'UNKNOWN'
  AND EXISTS (SELECT 1 FROM orders o WHERE o.customer_id = c.customer_id)
  AND NOT EXISTS (SELECT 1 FROM orders o WHERE o.customer_id = c.customer_id AND o.status = 'DELIVERED')
"""

NET_RETURNED_PRODUCTS_SQL = LOADED_SHOP + """
SELECT p.product_id, p.product_name, CAST(SUM(i.quantity) AS BIGINT) AS net_quantity
FROM items i JOIN products p USING (product_id) GROUP BY 1, 2 HAVING SUM(i.quantity) < 0
"""

RETURN_RATE_BY_CATEGORY_SQL = LOADED_SHOP + f"""
, r AS (SELECT p.category, SUM(CASE WHEN quantity < 0 THEN -quantity ELSE 0 END) AS ret, SUM(abs(quantity)) AS tot
        FROM items i JOIN products p USING (product_id) GROUP BY 1)
SELECT category, CAST(ret AS BIGINT) AS returned_items, CAST(tot AS BIGINT) AS total_items,
       {ratio('ret', 'tot')} AS return_rate_pct FROM r
"""

REGIONAL_RUNNING_REVENUE_SQL = LOADED_SHOP + f"""
, d AS (SELECT o.region_code, CAST(o.order_date AS DATE) AS order_day, SUM(l.rev) AS r
        FROM orders o JOIN lines l USING (order_id) WHERE o.order_date IS NOT NULL GROUP BY 1, 2)
SELECT region_code, order_day, {money('r')} AS daily_revenue,
       {money('SUM(r) OVER (PARTITION BY region_code ORDER BY order_day)')} AS running_total FROM d
"""

PRODUCT_RANK_IN_CATEGORY_SQL = LOADED_SHOP + f"""
, pr AS (SELECT p.category, p.product_name, SUM(l.rev) AS r FROM lines l JOIN products p USING (product_id) GROUP BY 1, 2)
SELECT category, product_name, {money('r')} AS total_revenue,
       CAST(DENSE_RANK() OVER (PARTITION BY category ORDER BY r DESC) AS INTEGER) AS rank_in_category FROM pr
"""

ORDER_GAPS_SQL = LOADED_SHOP + """
, g AS (SELECT customer_id, order_date, order_id,
               LAG(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS prev
        FROM orders WHERE customer_id <> 'UNKNOWN' AND order_date IS NOT NULL),
r AS (SELECT customer_id, order_date, prev, (20 * date_diff('second', prev, order_date) + 86400) // 172800 AS g10
      FROM g WHERE prev IS NOT NULL)
SELECT customer_id, order_date, prev AS previous_order_date, g10 / 10.0 AS days_gap,
       CASE WHEN SUM(g10) OVER (PARTITION BY customer_id) > 300 * COUNT(*) OVER (PARTITION BY customer_id)
            THEN 'At Risk' ELSE 'Active' END AS status_flag
FROM r
"""

MONTHLY_SPEND_SEGMENTS_SQL = LOADED_SHOP + """
, s AS (SELECT o.customer_id, strftime(o.order_date, '%Y-%m') AS month_str, SUM(l.rev) AS spend
        FROM known o JOIN lines l USING (order_id) WHERE o.order_date IS NOT NULL GROUP BY 1, 2)
SELECT month_str, CASE WHEN spend > 10000 THEN 'High' WHEN spend >= 5000 THEN 'Medium' ELSE 'Low' END AS customer_segment,
       COUNT(*) AS customer_count FROM s GROUP BY 1, 2
"""

LTV_QUARTILES_SQL = LOADED_SHOP + f"""
, q AS (SELECT customer_id, total, NTILE(4) OVER (ORDER BY total DESC, customer_id) AS quartile FROM cust_rev)
SELECT customer_id, {money('total')} AS total_value, CAST(quartile AS INTEGER) AS quartile,
       CASE quartile WHEN 1 THEN 'Platinum' WHEN 2 THEN 'Gold' WHEN 3 THEN 'Silver' ELSE 'Bronze' END AS quartile_label
FROM q
"""

YOY_REVENUE_SQL = LOADED_SHOP + f"""
, m AS (SELECT year(o.order_date) AS y, month(o.order_date) AS mo, SUM(l.rev) AS r
        FROM orders o JOIN lines l USING (order_id) WHERE o.order_date IS NOT NULL GROUP BY 1, 2)
SELECT CAST(a.y AS INTEGER) AS year, CAST(a.mo AS INTEGER) AS month, {money('a.r')} AS revenue,
       {money('b.r')} AS prev_year_revenue, {ratio(micro('a.r - b.r'), micro('b.r'))} AS yoy_growth_percent
FROM m a LEFT JOIN m b ON b.y = a.y - 1 AND b.mo = a.mo
"""

CATEGORY_SHIFT_SQL = LOADED_SHOP + """
, ln AS (SELECT o.customer_id, o.order_date, i.item_id, p.category
         FROM items i JOIN known o USING (order_id) JOIN products p USING (product_id) WHERE o.order_date IS NOT NULL),
fl AS (SELECT DISTINCT customer_id,
         FIRST_VALUE(category) OVER (PARTITION BY customer_id ORDER BY order_date, item_id) AS first_category,
         FIRST_VALUE(category) OVER (PARTITION BY customer_id ORDER BY order_date DESC, item_id DESC) AS last_category
       FROM ln)
SELECT customer_id, first_category, last_category,
       CASE WHEN first_category IS NOT DISTINCT FROM last_category THEN 'No' ELSE 'Yes' END AS category_shift FROM fl
"""

REVENUE_PARETO_SQL = LOADED_SHOP + f"""
, c AS (SELECT customer_id, total,
               SUM(total) OVER (ORDER BY total DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
               SUM(total) OVER () AS grand FROM cust_rev)
SELECT customer_id, {money('total')} AS revenue, {money('cum')} AS cumulative_revenue,
       {ratio(micro('cum'), micro('grand'))} AS cumulative_percent FROM c
"""

COHORT_RETENTION_SQL = LOADED_SHOP + f"""
, reg AS (SELECT customer_id, registration_date, strftime(registration_date, '%Y-%m') AS cohort_month FROM customers),
act AS (SELECT DISTINCT o.customer_id, r.cohort_month,
               12 * (year(o.order_date) - year(r.registration_date)) + month(o.order_date) - month(r.registration_date) AS off
        FROM orders o JOIN reg r USING (customer_id) WHERE o.status <> 'CANCELLED' AND o.order_date IS NOT NULL),
per AS (SELECT cohort_month,
               COUNT(DISTINCT customer_id) FILTER (WHERE off = 0) AS m0, COUNT(DISTINCT customer_id) FILTER (WHERE off = 1) AS m1,
               COUNT(DISTINCT customer_id) FILTER (WHERE off = 2) AS m2, COUNT(DISTINCT customer_id) FILTER (WHERE off = 3) AS m3
        FROM act GROUP BY 1),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM reg GROUP BY 1)
SELECT p.cohort_month, s.cohort_size, m0 AS month_0, m1 AS month_1, {ratio('m1', 's.cohort_size')} AS month_1_retention_pct,
       m2 AS month_2, {ratio('m2', 's.cohort_size')} AS month_2_retention_pct,
       m3 AS month_3, {ratio('m3', 's.cohort_size')} AS month_3_retention_pct
FROM per p JOIN sizes s ON p.cohort_month IS NOT DISTINCT FROM s.cohort_month
"""

BOUGHT_TOGETHER_SQL = LOADED_SHOP + """
, c AS (SELECT order_id, product_id, COUNT(*) AS n FROM items WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2),
pr AS (SELECT a.product_id AS product_a, b.product_id AS product_b, SUM(a.n * b.n) AS t
       FROM c a JOIN c b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, pa.product_name AS product_a_name, product_b, pb.product_name AS product_b_name,
       CAST(t AS BIGINT) AS times_bought_together
FROM pr LEFT JOIN products pa ON pa.product_id = pr.product_a LEFT JOIN products pb ON pb.product_id = pr.product_b
"""


def _period(start: str, end: str) -> str:
    return (f"status <> 'CANCELLED' AND CAST(order_date AS DATE) BETWEEN DATE '{start}' AND DATE '{end}'")


PERIOD_KPIS_SQL = LOADED_SHOP + f"""
, po AS (SELECT * FROM orders WHERE {_period('2026-01-01', '2026-03-31')})
SELECT COUNT(DISTINCT order_id) AS total_orders, COUNT(DISTINCT customer_id) AS unique_customers,
       CAST(COALESCE((SELECT SUM(rev) FROM lines WHERE order_id IN (SELECT order_id FROM po)), 0) AS DECIMAL(38,6))
         AS total_revenue
FROM po
"""

PERIOD_TOP_PRODUCTS_SQL = LOADED_SHOP + f"""
, po AS (SELECT order_id FROM orders WHERE {_period('2026-01-01', '2026-03-31')})
SELECT l.product_id, p.product_name, CAST(SUM(l.quantity) AS BIGINT) AS total_quantity,
       CAST(SUM(l.rev) AS DECIMAL(38,6)) AS product_revenue
FROM lines l JOIN products p USING (product_id) WHERE l.order_id IN (SELECT order_id FROM po)
GROUP BY 1, 2 ORDER BY product_revenue DESC, l.product_id LIMIT 3
"""

PERIOD_COMPARISON_SQL = LOADED_SHOP + f"""
, k AS (
  SELECT p.period, COUNT(DISTINCT o.order_id) AS total_orders, COUNT(DISTINCT o.customer_id) AS unique_customers,
         COALESCE((SELECT SUM(rev) FROM lines l WHERE l.order_id IN (
             SELECT order_id FROM orders o2 WHERE CASE WHEN p.period = 'current' THEN {_period('2026-01-01', '2026-03-31').replace('order_date', 'o2.order_date').replace('status', 'o2.status')}
                                                  ELSE {_period('2025-10-03', '2025-12-31').replace('order_date', 'o2.order_date').replace('status', 'o2.status')} END)), 0) AS total_revenue
  FROM (VALUES ('current'), ('previous')) p(period)
  LEFT JOIN orders o ON CASE WHEN p.period = 'current' THEN {_period('2026-01-01', '2026-03-31').replace('order_date', 'o.order_date').replace('status', 'o.status')}
                             ELSE {_period('2025-10-03', '2025-12-31').replace('order_date', 'o.order_date').replace('status', 'o.status')} END
  GROUP BY p.period),
m AS (SELECT period, metric, value FROM k UNPIVOT (value FOR metric IN (
        total_orders, unique_customers, total_revenue)))
SELECT metric, CAST(MAX(value) FILTER (WHERE period = 'current') AS DOUBLE) AS current_value,
       CAST(MAX(value) FILTER (WHERE period = 'previous') AS DOUBLE) AS previous_value,
       CASE WHEN MAX(value) FILTER (WHERE period = 'previous') > 0
            THEN (CAST(MAX(value) FILTER (WHERE period = 'current') AS DOUBLE) - CAST(MAX(value) FILTER (WHERE period = 'previous') AS DOUBLE)) * 100.0
                 / CAST(MAX(value) FILTER (WHERE period = 'previous') AS DOUBLE)
            ELSE 0.0 END AS change_pct
FROM m GROUP BY metric
"""

SHOP_SQL = {
    "normalize_order_dates": NORMALIZE_ORDER_DATES_SQL,
    "normalize_product_names": NORMALIZE_PRODUCT_NAMES_SQL,
    "invalid_emails": INVALID_EMAILS_SQL,
    "split_orphan_items": SPLIT_ORPHAN_ITEMS_SQL,
    "duplicate_primary_keys": DUPLICATE_PRIMARY_KEYS_SQL,
    "revenue_by_category": REVENUE_BY_CATEGORY_SQL,
    "top_customers": TOP_CUSTOMERS_SQL,
    "monthly_orders": MONTHLY_ORDERS_SQL,
    "never_delivered_customers": NEVER_DELIVERED_CUSTOMERS_SQL,
    "net_returned_products": NET_RETURNED_PRODUCTS_SQL,
    "return_rate_by_category": RETURN_RATE_BY_CATEGORY_SQL,
    "regional_running_revenue": REGIONAL_RUNNING_REVENUE_SQL,
    "product_rank_in_category": PRODUCT_RANK_IN_CATEGORY_SQL,
    "order_gaps": ORDER_GAPS_SQL,
    "monthly_spend_segments": MONTHLY_SPEND_SEGMENTS_SQL,
    "ltv_quartiles": LTV_QUARTILES_SQL,
    "yoy_revenue": YOY_REVENUE_SQL,
    "category_shift": CATEGORY_SHIFT_SQL,
    "revenue_pareto": REVENUE_PARETO_SQL,
    "cohort_retention": COHORT_RETENTION_SQL,
    "bought_together": BOUGHT_TOGETHER_SQL,
    "period_kpis": PERIOD_KPIS_SQL,
    "period_top_products": PERIOD_TOP_PRODUCTS_SQL,
    "period_comparison": PERIOD_COMPARISON_SQL,
}

CLEAN_COMMERCE_SQL = f"""
WITH ot AS (SELECT order_id, customer_id, status, region_code, {strip('order_date')} AS s FROM shop_orders)
SELECT order_id, CASE WHEN customer_id IS NULL OR customer_id = '' THEN 'UNKNOWN' ELSE customer_id END AS customer_id,
       {ORDER_TS} AS order_date, status, region_code FROM ot
"""

COMMERCE_QUALITY_REPORT_SQL = f"""
WITH f AS ({NORMALIZE_ORDER_DATES_SQL})
SELECT 'missing_customer_ids' AS metric, (SELECT COUNT(*) FROM shop_orders WHERE customer_id IS NULL OR customer_id = '')
       AS value
UNION ALL SELECT 'repaired_dates', (SELECT COUNT(*) FROM f WHERE date_form = 'day_first')
UNION ALL SELECT 'unparsable_dates', (SELECT COUNT(*) FROM f WHERE date_form = 'unparsable')
UNION ALL SELECT 'changed_product_names', (SELECT COUNT(*) FROM ({NORMALIZE_PRODUCT_NAMES_SQL}) WHERE changed = 'Yes')
UNION ALL SELECT 'invalid_emails', (SELECT COUNT(*) FROM ({INVALID_EMAILS_SQL}))
UNION ALL SELECT 'orphan_items', (SELECT COUNT(*) FROM ({SPLIT_ORPHAN_ITEMS_SQL}))
"""

ITEM_RULE_VIOLATIONS_SQL = f"""
SELECT 'discount_range' AS rule, item_id AS entity_id, CAST(discount_percent AS VARCHAR) AS value
FROM shop_order_items WHERE discount_percent < 0 OR discount_percent > 100
UNION ALL
SELECT 'zero_quantity', item_id, CAST(quantity AS VARCHAR) FROM shop_order_items WHERE quantity = 0
UNION ALL
SELECT 'future_order', order_id, strftime(order_date, '%Y-%m-%d %H:%M:%S')
FROM ({NORMALIZE_ORDER_DATES_SQL}) WHERE order_date > TIMESTAMP '2026-07-01 00:00:00'
"""

COMMERCE_LOAD_CHECKED_SQL = LOADED_SHOP + """
, summary AS (
  SELECT 'customers' AS table_name, (SELECT COUNT(*) FROM shop_customers) AS rows_in,
         (SELECT COUNT(*) FROM customers) AS rows_loaded,
         (SELECT COUNT(*) FROM typed_customers t WHERE t.customer_id IN (SELECT customer_id FROM v_customers WHERE nv > 1)
                                                  OR t.customer_id IS NULL) AS rows_quarantined
  UNION ALL
  SELECT 'products', (SELECT COUNT(*) FROM shop_products), (SELECT COUNT(*) FROM products),
         (SELECT COUNT(*) FROM typed_products t WHERE t.product_id IN (SELECT product_id FROM v_products WHERE nv > 1)
                                                 OR t.product_id IS NULL)
  UNION ALL
  SELECT 'orders', (SELECT COUNT(*) FROM shop_orders), (SELECT COUNT(*) FROM orders),
         (SELECT COUNT(*) FROM typed_orders t WHERE t.order_id IN (SELECT order_id FROM v_orders WHERE nv > 1)
                                               OR t.order_id IS NULL)
  UNION ALL
  SELECT 'items', (SELECT COUNT(*) FROM typed_items), (SELECT COUNT(*) FROM items),
         (SELECT COUNT(*) FROM typed_items t
          WHERE t.item_id IS NULL OR t.item_id IN (SELECT item_id FROM v_items WHERE nv > 1)
             OR (t.order_id IS NOT NULL AND t.order_id NOT IN (SELECT order_id FROM orders))
             OR (t.product_id IS NOT NULL AND t.product_id NOT IN (SELECT product_id FROM products))))
SELECT table_name, CAST(rows_in AS BIGINT) AS rows_in, CAST(rows_loaded AS BIGINT) AS rows_loaded,
       CAST(rows_quarantined AS BIGINT) AS rows_quarantined FROM summary
"""

SHOP_SQL.update({
    "clean_commerce": CLEAN_COMMERCE_SQL,
    "commerce_quality_report": COMMERCE_QUALITY_REPORT_SQL,
    "item_rule_violations": ITEM_RULE_VIOLATIONS_SQL,
    "commerce_load_checked": COMMERCE_LOAD_CHECKED_SQL,
})

# The streamed daily revenue ends equal to the batch daily revenue over all rows read.
REGIONAL_REVENUE_STREAM_SQL = LOADED_SHOP + f"""
SELECT o.region_code, CAST(o.order_date AS DATE) AS order_day, {money('SUM(l.rev)')} AS daily_revenue
FROM orders o JOIN lines l USING (order_id) WHERE o.order_date IS NOT NULL GROUP BY 1, 2
"""

# Violations of appending every raw order line to an empty items table.
CHECKED_ITEM_APPEND_SQL = LOADED_SHOP + """
, b AS (SELECT item_id, order_id, product_id, COUNT(*) OVER (PARTITION BY item_id) AS n FROM shop_order_items)
SELECT item_id, order_id, product_id, 'unknown order' AS reason FROM b
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM orders)
UNION ALL
SELECT item_id, order_id, product_id, 'unknown product' FROM b
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
UNION ALL
SELECT item_id, order_id, product_id, 'duplicate key' FROM b WHERE n > 1
"""

SHOP_SQL["checked_item_append"] = CHECKED_ITEM_APPEND_SQL

# Rows written per step by the end-to-end shop run.
_RUN_STEPS = ["clean_commerce", "commerce_load_checked", "revenue_by_category", "top_customers", "monthly_orders",
              "never_delivered_customers", "net_returned_products", "return_rate_by_category",
              "regional_running_revenue", "product_rank_in_category", "order_gaps", "monthly_spend_segments",
              "ltv_quartiles", "yoy_revenue", "category_shift", "revenue_pareto", "cohort_retention",
              "bought_together", "period_comparison", "period_top_products"]
COMMERCE_FULL_RUN_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS output, (SELECT COUNT(*) FROM ({SHOP_SQL[name]})) AS row_count" for name in _RUN_STEPS)

# Distinct rejected versions with their reason and raw row count.
SHOP_QUARANTINE_SQL = LOADED_SHOP + """
, q AS (
  SELECT 'customers' AS table_name, customer_id AS key_value,
         CASE WHEN customer_id IS NULL THEN 'null key' ELSE 'conflicting key' END AS reason,
         (SELECT COUNT(*) FROM typed_customers t WHERE t IS NOT DISTINCT FROM v) AS copies
  FROM (SELECT * EXCLUDE (nv) FROM v_customers WHERE nv > 1 OR customer_id IS NULL) v
  UNION ALL
  SELECT 'products', product_id, CASE WHEN product_id IS NULL THEN 'null key' ELSE 'conflicting key' END,
         (SELECT COUNT(*) FROM typed_products t WHERE t IS NOT DISTINCT FROM v)
  FROM (SELECT * EXCLUDE (nv) FROM v_products WHERE nv > 1 OR product_id IS NULL) v
  UNION ALL
  SELECT 'orders', order_id, CASE WHEN order_id IS NULL THEN 'null key' ELSE 'conflicting key' END,
         (SELECT COUNT(*) FROM typed_orders t WHERE t IS NOT DISTINCT FROM v)
  FROM (SELECT * EXCLUDE (nv) FROM v_orders WHERE nv > 1 OR order_id IS NULL) v
  UNION ALL
  SELECT 'items', item_id,
         CASE WHEN item_id IS NULL THEN 'null key' WHEN nv > 1 THEN 'conflicting key'
              WHEN order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM orders) THEN 'unknown order'
              ELSE 'unknown product' END,
         (SELECT COUNT(*) FROM typed_items t WHERE t IS NOT DISTINCT FROM v.r)
  FROM (SELECT *, struct_pack(item_id, order_id, product_id, quantity, unit_price, discount_percent) AS r
        FROM v_items) v
  WHERE item_id IS NULL OR nv > 1
     OR (order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM orders))
     OR (product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)))
SELECT table_name, key_value, reason, CAST(copies AS BIGINT) AS copies FROM q
"""

SHOP_SQL.update({"commerce_full_run": COMMERCE_FULL_RUN_SQL, "shop_quarantine": SHOP_QUARANTINE_SQL})

CUSTOMER_IDENTITIES_SQL = f"""
WITH RECURSIVE
e AS (SELECT DISTINCT customer_id, translate(s, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS email
      FROM (SELECT customer_id, {strip('email')} AS s FROM shop_customers)
      WHERE strpos(s, '@') > 0 AND NOT suffix(s, '@') AND split_part(s, '@', 2) <> ''),
links AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM e a JOIN e b USING (email) WHERE a.customer_id <> b.customer_id),
reach AS (SELECT DISTINCT customer_id, customer_id AS other FROM shop_customers
          UNION SELECT r.customer_id, l.b FROM reach r JOIN links l ON l.a = r.other)
SELECT customer_id, MIN(other) AS person_id, COUNT(*) AS account_count FROM reach GROUP BY 1
"""

ORDER_GAP_DISTRIBUTION_SQL = f"""
WITH gaps AS ({ORDER_GAPS_SQL}),
types AS ({LOADED_SHOP} SELECT customer_id, customer_type FROM customers),
g AS (SELECT COALESCE(customer_type, 'UNKNOWN') AS customer_type, days_gap FROM gaps LEFT JOIN types USING (customer_id))
SELECT customer_type, COUNT(*) AS gap_count, MIN(days_gap) AS min_days, quantile_cont(days_gap, 0.25) AS p25_days,
       quantile_cont(days_gap, 0.5) AS median_days, quantile_cont(days_gap, 0.75) AS p75_days,
       quantile_cont(days_gap, 0.9) AS p90_days, quantile_cont(days_gap, 0.99) AS p99_days, MAX(days_gap) AS max_days
FROM g GROUP BY 1
"""

PERIOD_REPORT_BATCH_SQL = LOADED_SHOP + """
, starts AS (SELECT CAST(unnest(generate_series(DATE '2024-07-01', DATE '2026-06-01', INTERVAL 1 MONTH)) AS DATE) AS s),
periods AS (SELECT s AS start_date, CAST(s + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS end_date FROM starts
            UNION SELECT s, CAST(s + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) FROM starts WHERE month(s) % 3 = 1),
both_ AS (SELECT start_date, end_date, start_date - CAST(end_date - start_date + 1 AS INTEGER) AS previous_start,
                 CAST(start_date - 1 AS DATE) AS previous_end FROM periods),
ranges AS (SELECT start_date AS lo, end_date AS hi FROM both_ UNION SELECT previous_start, previous_end FROM both_),
per_order AS (SELECT order_id, SUM(rev) AS rev FROM lines GROUP BY 1),
k AS (SELECT lo, hi, COUNT(o.order_id) AS n, COUNT(DISTINCT customer_id) AS c, CAST(COALESCE(SUM(rev), 0) AS DECIMAL(38,6)) AS r
      FROM ranges LEFT JOIN (SELECT * FROM orders LEFT JOIN per_order USING (order_id) WHERE status <> 'CANCELLED') o
        ON CAST(order_date AS DATE) BETWEEN lo AND hi GROUP BY 1, 2)
SELECT start_date, end_date, previous_start, previous_end, a.n AS total_orders, a.c AS unique_customers, a.r AS total_revenue,
       CASE WHEN b.n > 0 THEN (a.n - b.n) * 100.0 / b.n ELSE 0.0 END AS orders_change_pct,
       CASE WHEN b.c > 0 THEN (a.c - b.c) * 100.0 / b.c ELSE 0.0 END AS customers_change_pct,
       CASE WHEN b.r > 0 THEN (CAST(a.r AS DOUBLE) - CAST(b.r AS DOUBLE)) * 100.0 / CAST(b.r AS DOUBLE) ELSE 0.0 END AS revenue_change_pct
FROM both_ JOIN k a ON a.lo = start_date AND a.hi = end_date JOIN k b ON b.lo = previous_start AND b.hi = previous_end
"""

SHOP_SQL.update({"customer_identities": CUSTOMER_IDENTITIES_SQL, "order_gap_distribution": ORDER_GAP_DISTRIBUTION_SQL,
                 "period_report_batch": PERIOD_REPORT_BATCH_SQL})

SALES_CUBE_SQL = LOADED_SHOP + """
, sold AS (
  SELECT strftime(o.order_date, '%Y-%m') AS order_month, o.region_code, p.category,
         COALESCE(c.customer_type, 'UNKNOWN') AS customer_type, o.order_id, o.customer_id, l.quantity, l.rev
  FROM lines l JOIN orders o USING (order_id) LEFT JOIN products p USING (product_id)
  LEFT JOIN customers c ON c.customer_id = o.customer_id
  WHERE o.order_date IS NOT NULL AND o.status IS DISTINCT FROM 'CANCELLED')
SELECT order_month, region_code, category, customer_type, CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS units,
       COUNT(DISTINCT order_id) AS orders, COUNT(DISTINCT customer_id) AS customers,
       CAST(COALESCE(SUM(rev), 0) AS DECIMAL(38,6)) AS revenue
FROM sold GROUP BY CUBE (order_month, region_code, category, customer_type)
HAVING COUNT(*) > 0 AND (GROUPING(order_month) = 1 OR order_month IS NOT NULL) AND (GROUPING(region_code) = 1 OR region_code IS NOT NULL)
   AND (GROUPING(category) = 1 OR category IS NOT NULL) AND (GROUPING(customer_type) = 1 OR customer_type IS NOT NULL)
"""

SHOP_SQL["sales_cube"] = SALES_CUBE_SQL
