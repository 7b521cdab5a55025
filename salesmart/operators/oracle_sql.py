"""What each job returns, stated as plain SQL over the four raw tables.

These statements run in DuckDB with the raw tables registered as views under
their own names (shop_orders, order_items, order_payments, shop_customers).
The test suite compares every Spark job with its statement. They spell out
the same rules as the Spark code in the simplest possible form: global
windows and exact distinct counts, with no concern for scale.

Money follows Spark's double-to-decimal rule: the double's shortest decimal
text, rounded half up (DuckDB's direct cast would round the binary value).
"""

from __future__ import annotations


def _money(col: str) -> str:
    return f"TRY_CAST(CAST({col} AS VARCHAR) AS DECIMAL(10,2))"


CURATED_ORDERS_SQL = """
SELECT order_id, customer_id, order_status,
       CAST(order_purchase_timestamp AS DATE) AS order_purchase_date,
       CAST(order_approved_at AS DATE) AS order_approved_at,
       CAST(order_delivered_carrier_date AS DATE) AS order_delivered_carrier_date,
       CAST(order_delivered_customer_date AS DATE) AS order_delivered_customer_date,
       CAST(order_estimated_delivery_date AS DATE) AS order_estimated_delivery_date
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY order_id
      ORDER BY customer_id ASC NULLS LAST, order_status ASC NULLS LAST,
               order_purchase_timestamp ASC NULLS LAST, order_approved_at ASC NULLS LAST,
               order_delivered_carrier_date ASC NULLS LAST, order_delivered_customer_date ASC NULLS LAST,
               order_estimated_delivery_date ASC NULLS LAST) AS rn
  FROM shop_orders
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
) WHERE rn = 1 AND order_status = 'delivered'
"""

CURATED_ITEMS_SQL = f"""
SELECT order_id, order_item_id, product_id, seller_id,
       CAST(shipping_limit_date AS DATE) AS shipping_limit_date,
       {_money('price')} AS price,
       {_money('freight_value')} AS freight_value
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY order_id, order_item_id
      ORDER BY product_id ASC NULLS LAST, seller_id ASC NULLS LAST, shipping_limit_date ASC NULLS LAST,
               price ASC NULLS LAST, freight_value ASC NULLS LAST) AS rn
  FROM order_items
  WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL AND seller_id IS NOT NULL
    AND price IS NOT NULL AND NOT isnan(price) AND price > 0
) WHERE rn = 1
"""

CURATED_PAYMENTS_SQL = f"""
SELECT order_id, payment_sequential, payment_type, payment_installments,
       {_money('payment_value')} AS payment_value
FROM order_payments
WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL
  AND payment_value IS NOT NULL AND NOT isnan(payment_value) AND payment_value > 0
"""

CURATED_CUSTOMERS_SQL = """
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY customer_id
      ORDER BY customer_unique_id ASC NULLS LAST, customer_zip_code_prefix ASC NULLS LAST,
               customer_city ASC NULLS LAST, customer_state ASC NULLS LAST) AS rn
  FROM shop_customers
  WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL AND customer_zip_code_prefix IS NOT NULL
) WHERE rn = 1
"""

CUSTOMER_DIMENSION_SQL = """
SELECT *, CAST(row_number() OVER (ORDER BY customer_id) AS BIGINT) AS customer_key FROM curated_customers
"""

ORDER_DIMENSION_SQL = """
SELECT *, CAST(row_number() OVER (ORDER BY order_id) AS BIGINT) AS order_key FROM curated_orders
"""

ITEM_TOTALS_SQL = """
SELECT order_id,
       CAST(sum(price) AS DECIMAL(20,2)) AS value_items,
       CAST(sum(freight_value) AS DECIMAL(20,2)) AS total_freight,
       count(*) AS count_items
FROM curated_items GROUP BY order_id
"""

PAYMENT_TOTALS_SQL = """
SELECT order_id,
       CAST(sum(payment_value) AS DECIMAL(20,2)) AS total_payment,
       count(*) AS payment_count,
       first(payment_type ORDER BY payment_sequential ASC, payment_type ASC NULLS LAST) AS principal_payment_type
FROM curated_payments GROUP BY order_id
"""

SALES_MART_BODY_SQL = """
SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_date, o.order_approved_at,
       o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date,
       o.order_key, c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city, c.customer_state,
       c.customer_key, i.value_items, i.total_freight, i.count_items,
       p.total_payment, p.payment_count, p.principal_payment_type,
       CASE WHEN p.total_payment < 50 THEN 'low'
            WHEN p.total_payment < 200 THEN 'medium'
            WHEN p.total_payment < 500 THEN 'high'
            ELSE 'premium' END AS order_value_bucket
FROM order_dimension o
JOIN item_totals i ON i.order_id = o.order_id
JOIN payment_totals p ON p.order_id = o.order_id
JOIN customer_dimension c ON c.customer_id = o.customer_id
"""

MART_WITH_CALENDAR_BODY_SQL = """
SELECT *, CAST(year(order_purchase_date) AS INTEGER) AS year,
       CAST(month(order_purchase_date) AS INTEGER) AS month,
       strftime(order_purchase_date, '%b') AS month_name
FROM sales_mart
"""

# Every statement below starts from this chain of named steps.
_STEPS = f"""
WITH curated_orders AS ({CURATED_ORDERS_SQL}),
curated_items AS ({CURATED_ITEMS_SQL}),
curated_payments AS ({CURATED_PAYMENTS_SQL}),
curated_customers AS ({CURATED_CUSTOMERS_SQL}),
customer_dimension AS ({CUSTOMER_DIMENSION_SQL}),
order_dimension AS ({ORDER_DIMENSION_SQL}),
item_totals AS ({ITEM_TOTALS_SQL}),
payment_totals AS ({PAYMENT_TOTALS_SQL}),
sales_mart AS ({SALES_MART_BODY_SQL}),
mart_with_calendar AS ({MART_WITH_CALENDAR_BODY_SQL})
"""


def _over_steps(body: str) -> str:
    return _STEPS + body


CURATED_ORDERS_TABLE_SQL = _over_steps("SELECT * FROM curated_orders")
CURATED_ITEMS_TABLE_SQL = _over_steps("SELECT * FROM curated_items")
CURATED_PAYMENTS_TABLE_SQL = _over_steps("SELECT * FROM curated_payments")
CURATED_CUSTOMERS_TABLE_SQL = _over_steps("SELECT * FROM curated_customers")
SALES_MART_SQL = _over_steps("SELECT * FROM sales_mart")
MART_WITH_CALENDAR_SQL = _over_steps("SELECT * FROM mart_with_calendar")
CUSTOMER_DIMENSION_TABLE_SQL = _over_steps("SELECT * FROM customer_dimension")
ORDER_DIMENSION_TABLE_SQL = _over_steps("SELECT * FROM order_dimension")
ITEM_TOTALS_TABLE_SQL = _over_steps("SELECT * FROM item_totals")
PAYMENT_TOTALS_TABLE_SQL = _over_steps("SELECT * FROM payment_totals")
PUBLISHED_MART_SQL = _over_steps(
    "SELECT *, CAST(year(order_purchase_date) AS INTEGER) AS year FROM sales_mart")
PUBLISHED_MART_2021_SQL = _over_steps(
    "SELECT *, CAST(year(order_purchase_date) AS INTEGER) AS year FROM sales_mart "
    "WHERE year(order_purchase_date) = 2021")
SORTED_CLEAN_ITEMS_SQL = _over_steps(
    "SELECT *, CAST(row_number() OVER (ORDER BY order_id, order_item_id) AS BIGINT) AS seq FROM curated_items")


def _headline(source: str, by: str = "") -> str:
    group = f"GROUP BY {by}" if by else ""
    select_by = f"{by}, " if by else ""
    return _over_steps(f"""
SELECT {select_by}
       CAST(coalesce(sum(value_items), 0) AS DECIMAL(30,2)) AS total_revenue,
       count(DISTINCT order_id) AS total_orders,
       CAST(coalesce(sum(total_freight), 0) AS DECIMAL(30,2)) AS total_freight,
       CASE WHEN count(DISTINCT order_id) = 0 THEN 0.0
            ELSE CAST(CAST(coalesce(sum(value_items), 0) AS DECIMAL(30,2)) AS DOUBLE)
                 / count(DISTINCT order_id) END AS average_ticket
FROM {source} {group}
""")


SALES_KPIS_SQL = _headline("sales_mart")
SALES_KPIS_FILTERED_SQL = _headline(
    "(SELECT * FROM sales_mart WHERE order_status IN ('delivered') "
    "AND principal_payment_type IN ('credit_card', 'debit_card'))")
TOTAL_REVENUE_SQL = f"SELECT total_revenue FROM ({SALES_KPIS_SQL})"
TOTAL_ORDERS_SQL = f"SELECT total_orders FROM ({SALES_KPIS_SQL})"
TOTAL_FREIGHT_SQL = f"SELECT total_freight FROM ({SALES_KPIS_SQL})"
AVERAGE_TICKET_SQL = f"SELECT average_ticket FROM ({SALES_KPIS_SQL})"
KPIS_BY_PAYMENT_TYPE_SQL = _headline("sales_mart", "principal_payment_type")
KPIS_BY_STATE_SQL = _headline("sales_mart", "customer_state")
KPIS_BY_YEAR_SQL = _headline("mart_with_calendar", "year")
KPIS_BY_STATUS_AND_PAYMENT_TYPE_SQL = _headline("sales_mart", "order_status, principal_payment_type")

REVENUE_BY_STATE_SQL = _over_steps("""
SELECT customer_state, CAST(coalesce(sum(value_items), 0) AS DECIMAL(30,2)) AS value_items
FROM sales_mart WHERE customer_state IS NOT NULL GROUP BY customer_state
""")

TOP_STATES_SQL = _over_steps("""
SELECT CAST(rank AS INTEGER) AS rank, customer_state, value_items FROM (
  SELECT customer_state, value_items,
         row_number() OVER (ORDER BY value_items DESC, customer_state ASC) AS rank
  FROM (SELECT customer_state, CAST(coalesce(sum(value_items), 0) AS DECIMAL(30,2)) AS value_items
        FROM sales_mart WHERE customer_state IS NOT NULL GROUP BY customer_state)
) WHERE rank <= 5
""")


def _top_states_within(source: str, group: str) -> str:
    return _over_steps(f"""
SELECT {group}, CAST(rank AS INTEGER) AS rank, customer_state, value_items FROM (
  SELECT {group}, customer_state, value_items,
         row_number() OVER (PARTITION BY {group} ORDER BY value_items DESC, customer_state ASC) AS rank
  FROM (SELECT {group}, customer_state, CAST(coalesce(sum(value_items), 0) AS DECIMAL(30,2)) AS value_items
        FROM {source} WHERE {group} IS NOT NULL AND customer_state IS NOT NULL
        GROUP BY {group}, customer_state)
) WHERE rank <= 5
""")


TOP_STATES_BY_PAYMENT_TYPE_SQL = _top_states_within("sales_mart", "principal_payment_type")
TOP_STATES_BY_YEAR_SQL = _top_states_within("mart_with_calendar", "year")

ORDERS_BY_VALUE_BUCKET_SQL = _over_steps("""
SELECT CAST(row_number() OVER (ORDER BY order_count ASC, order_value_bucket ASC) AS INTEGER) AS rank,
       order_value_bucket, order_count
FROM (SELECT order_value_bucket, count(DISTINCT order_id) AS order_count
      FROM sales_mart GROUP BY order_value_bucket)
""")

VALUE_BUCKETS_BY_MONTH_SQL = _over_steps("""
SELECT year, month, order_value_bucket, count(DISTINCT order_id) AS order_count
FROM mart_with_calendar WHERE year IS NOT NULL GROUP BY year, month, order_value_bucket
""")

VALUE_BUCKETS_BY_PAYMENT_TYPE_SQL = _over_steps("""
SELECT principal_payment_type, order_value_bucket, count(DISTINCT order_id) AS order_count
FROM sales_mart GROUP BY principal_payment_type, order_value_bucket
""")

MONTHLY_REVENUE_SQL = _over_steps("""
SELECT month, month_name, CAST(coalesce(sum(value_items), 0) AS DECIMAL(30,2)) AS value_items
FROM mart_with_calendar
WHERE year = (SELECT max(year) FROM mart_with_calendar)
GROUP BY month, month_name
""")

MONTHLY_REVENUE_ALL_YEARS_SQL = _over_steps("""
SELECT year, month, month_name, CAST(coalesce(sum(value_items), 0) AS DECIMAL(30,2)) AS value_items
FROM mart_with_calendar WHERE year IS NOT NULL GROUP BY year, month, month_name
""")

MONTHLY_REVENUE_BY_STATE_SQL = _over_steps("""
SELECT customer_state, year, month, CAST(coalesce(sum(value_items), 0) AS DECIMAL(30,2)) AS value_items
FROM mart_with_calendar WHERE year IS NOT NULL AND customer_state IS NOT NULL
GROUP BY customer_state, year, month
""")

MONTHLY_REVENUE_FILTERED_SQL = _over_steps("""
SELECT month, month_name, CAST(coalesce(sum(value_items), 0) AS DECIMAL(30,2)) AS value_items
FROM mart_with_calendar
WHERE principal_payment_type IN ('credit_card') AND year = 2020
GROUP BY month, month_name
""")

FILTER_OPTIONS_SQL = _over_steps("""
SELECT DISTINCT 'order_status' AS option, order_status AS value
FROM mart_with_calendar WHERE order_status IS NOT NULL
UNION ALL
SELECT DISTINCT 'principal_payment_type', principal_payment_type
FROM mart_with_calendar WHERE principal_payment_type IS NOT NULL
UNION ALL
SELECT DISTINCT 'year', CAST(year AS VARCHAR) FROM mart_with_calendar WHERE year IS NOT NULL
""")

FILTERED_MART_SQL = _over_steps("""
SELECT * FROM mart_with_calendar WHERE principal_payment_type IN ('boleto', 'voucher')
""")

LATEST_PURCHASE_YEAR_SQL = _over_steps("""
SELECT CAST(max(year) AS INTEGER) AS year FROM mart_with_calendar
WHERE principal_payment_type IN ('debit_card')
""")

CLEANING_AUDIT_SQL = _over_steps("""
SELECT table_name, rows_before, rows_after, rows_before - rows_after AS rows_removed FROM (
  SELECT 'shop_orders' AS table_name, (SELECT count(*) FROM shop_orders) AS rows_before,
         (SELECT count(*) FROM curated_orders) AS rows_after
  UNION ALL SELECT 'order_items', (SELECT count(*) FROM order_items), (SELECT count(*) FROM curated_items)
  UNION ALL SELECT 'order_payments', (SELECT count(*) FROM order_payments),
                   (SELECT count(*) FROM curated_payments)
  UNION ALL SELECT 'shop_customers', (SELECT count(*) FROM shop_customers),
                   (SELECT count(*) FROM curated_customers)
)
""")

RAW_ROW_COUNTS_SQL = """
SELECT 'shop_orders' AS table_name, count(*) AS row_count FROM shop_orders
UNION ALL SELECT 'order_items', count(*) FROM order_items
UNION ALL SELECT 'order_payments', count(*) FROM order_payments
UNION ALL SELECT 'shop_customers', count(*) FROM shop_customers
"""

CSV_RAW_INGEST_SQL = """
SELECT r.table_name, r.row_count, CAST(c.column_count AS INTEGER) AS column_count
FROM (""" + RAW_ROW_COUNTS_SQL + """) r
JOIN (SELECT table_name, count(*) AS column_count FROM information_schema.columns
      GROUP BY table_name) c ON c.table_name = r.table_name
"""

# Declared raw columns and their types (as DuckDB names them).
RAW_SCHEMA_VALIDATION_SQL = """
WITH declared(table_name, column_name, data_type) AS (VALUES
  ('shop_orders', 'order_id', 'VARCHAR'),
  ('shop_orders', 'customer_id', 'VARCHAR'),
  ('shop_orders', 'order_status', 'VARCHAR'),
  ('shop_orders', 'order_purchase_timestamp', 'TIMESTAMP'),
  ('shop_orders', 'order_approved_at', 'TIMESTAMP'),
  ('shop_orders', 'order_delivered_carrier_date', 'TIMESTAMP'),
  ('shop_orders', 'order_delivered_customer_date', 'TIMESTAMP'),
  ('shop_orders', 'order_estimated_delivery_date', 'TIMESTAMP'),
  ('order_items', 'order_id', 'VARCHAR'),
  ('order_items', 'order_item_id', 'INTEGER'),
  ('order_items', 'product_id', 'VARCHAR'),
  ('order_items', 'seller_id', 'VARCHAR'),
  ('order_items', 'shipping_limit_date', 'TIMESTAMP'),
  ('order_items', 'price', 'DOUBLE'),
  ('order_items', 'freight_value', 'DOUBLE'),
  ('order_payments', 'order_id', 'VARCHAR'),
  ('order_payments', 'payment_sequential', 'INTEGER'),
  ('order_payments', 'payment_type', 'VARCHAR'),
  ('order_payments', 'payment_installments', 'INTEGER'),
  ('order_payments', 'payment_value', 'DOUBLE'),
  ('shop_customers', 'customer_id', 'VARCHAR'),
  ('shop_customers', 'customer_unique_id', 'VARCHAR'),
  ('shop_customers', 'customer_zip_code_prefix', 'VARCHAR'),
  ('shop_customers', 'customer_city', 'VARCHAR'),
  ('shop_customers', 'customer_state', 'VARCHAR'))
SELECT d.table_name, d.column_name, c.column_name IS NOT NULL AS present,
       coalesce(c.data_type = d.data_type, false) AS type_ok
FROM declared d
LEFT JOIN information_schema.columns c
  ON c.table_name = d.table_name AND c.column_name = d.column_name
"""

DUPLICATE_KEYS_SQL = """
SELECT 'shop_orders' AS table_name,
  (SELECT count(*) FROM (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL
                         GROUP BY order_id HAVING count(*) >= 2)) AS repeated_keys,
  (SELECT count(*) - count(DISTINCT order_id) FROM shop_orders WHERE order_id IS NOT NULL) AS extra_rows,
  (SELECT count(*) FROM shop_orders WHERE order_id IS NOT NULL)
    - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders WHERE order_id IS NOT NULL))
    AS identical_extra_rows
UNION ALL
SELECT 'order_items',
  (SELECT count(*) FROM (SELECT order_id, order_item_id FROM order_items
                         WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
                         GROUP BY order_id, order_item_id HAVING count(*) >= 2)),
  (SELECT count(*) FROM order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL)
    - (SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM order_items
                             WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL)),
  (SELECT count(*) FROM order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL)
    - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items
                             WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL))
UNION ALL
SELECT 'shop_customers',
  (SELECT count(*) FROM (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL
                         GROUP BY customer_id HAVING count(*) >= 2)),
  (SELECT count(*) - count(DISTINCT customer_id) FROM shop_customers WHERE customer_id IS NOT NULL),
  (SELECT count(*) FROM shop_customers WHERE customer_id IS NOT NULL)
    - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_customers WHERE customer_id IS NOT NULL))
"""

MART_JOIN_LOSSES_SQL = _over_steps("""
SELECT 'no_items' AS reason, count(*) AS order_count FROM order_dimension o
  WHERE NOT EXISTS (SELECT 1 FROM item_totals i WHERE i.order_id = o.order_id)
UNION ALL SELECT 'no_payment', count(*) FROM order_dimension o
  WHERE NOT EXISTS (SELECT 1 FROM payment_totals p WHERE p.order_id = o.order_id)
UNION ALL SELECT 'no_customer', count(*) FROM order_dimension o
  WHERE NOT EXISTS (SELECT 1 FROM customer_dimension c WHERE c.customer_id = o.customer_id)
UNION ALL SELECT 'kept', count(*) FROM sales_mart
""")

CURATION_REJECTS_SQL = """
WITH orders_tagged AS (
  SELECT *, order_id IS NULL OR customer_id IS NULL AS missing FROM shop_orders),
orders_ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY order_id
      ORDER BY customer_id ASC NULLS LAST, order_status ASC NULLS LAST,
               order_purchase_timestamp ASC NULLS LAST, order_approved_at ASC NULLS LAST,
               order_delivered_carrier_date ASC NULLS LAST, order_delivered_customer_date ASC NULLS LAST,
               order_estimated_delivery_date ASC NULLS LAST) AS rn
  FROM orders_tagged WHERE NOT missing),
items_tagged AS (
  SELECT *, CASE WHEN order_id IS NULL OR order_item_id IS NULL OR seller_id IS NULL
                      OR price IS NULL OR isnan(price) THEN 'missing_required'
                 WHEN NOT price > 0 THEN 'not_positive' END AS reason
  FROM order_items),
items_ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY order_id, order_item_id
      ORDER BY product_id ASC NULLS LAST, seller_id ASC NULLS LAST, shipping_limit_date ASC NULLS LAST,
               price ASC NULLS LAST, freight_value ASC NULLS LAST) AS rn
  FROM items_tagged WHERE reason IS NULL),
payments_tagged AS (
  SELECT CASE WHEN order_id IS NULL OR payment_sequential IS NULL OR payment_value IS NULL
                   OR isnan(payment_value) THEN 'missing_required'
              WHEN NOT payment_value > 0 THEN 'not_positive' END AS reason
  FROM order_payments),
customers_tagged AS (
  SELECT *, customer_id IS NULL OR customer_unique_id IS NULL OR customer_zip_code_prefix IS NULL AS missing
  FROM shop_customers),
customers_ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY customer_id
      ORDER BY customer_unique_id ASC NULLS LAST, customer_zip_code_prefix ASC NULLS LAST,
               customer_city ASC NULLS LAST, customer_state ASC NULLS LAST) AS rn
  FROM customers_tagged WHERE NOT missing),
tagged(table_name, reason) AS (
  SELECT 'shop_orders', 'missing_required' FROM orders_tagged WHERE missing
  UNION ALL SELECT 'shop_orders', 'duplicate_key' FROM orders_ranked WHERE rn > 1
  UNION ALL SELECT 'shop_orders', 'not_delivered' FROM orders_ranked
            WHERE rn = 1 AND order_status IS DISTINCT FROM 'delivered'
  UNION ALL SELECT 'order_items', reason FROM items_tagged WHERE reason IS NOT NULL
  UNION ALL SELECT 'order_items', 'duplicate_key' FROM items_ranked WHERE rn > 1
  UNION ALL SELECT 'order_payments', reason FROM payments_tagged WHERE reason IS NOT NULL
  UNION ALL SELECT 'shop_customers', 'missing_required' FROM customers_tagged WHERE missing
  UNION ALL SELECT 'shop_customers', 'duplicate_key' FROM customers_ranked WHERE rn > 1)
SELECT table_name, reason, count(*) AS rejected_rows FROM tagged GROUP BY table_name, reason
"""

PUBLISHED_FIGURES_SQL = f"""
SELECT 'kpis' AS report, CAST(position AS INTEGER) AS position, label, CAST(value AS DOUBLE) AS value FROM (
  SELECT unnest([1, 2, 3, 4]) AS position, unnest(['total_revenue', 'total_orders', 'total_freight', 'average_ticket']) AS label,
         unnest([CAST(total_revenue AS DOUBLE), CAST(total_orders AS DOUBLE), CAST(total_freight AS DOUBLE), average_ticket]) AS value
  FROM ({SALES_KPIS_SQL}))
UNION ALL SELECT 'top_states', rank, customer_state, CAST(value_items AS DOUBLE) FROM ({TOP_STATES_SQL})
UNION ALL SELECT 'value_buckets', rank, order_value_bucket, CAST(order_count AS DOUBLE) FROM ({ORDERS_BY_VALUE_BUCKET_SQL})
UNION ALL SELECT 'monthly_revenue', CAST(month AS INTEGER), month_name, CAST(value_items AS DOUBLE) FROM ({MONTHLY_REVENUE_SQL})
"""

CUSTOMER_RETENTION_SQL = _over_steps("""
SELECT c.cohort_month, CAST(c.months_since AS INTEGER) AS months_since, c.persons,
       c.persons / s.persons AS retention, c.value_items
FROM (SELECT cohort_month, months_since, count(DISTINCT customer_unique_id) AS persons,
             CAST(coalesce(sum(value_items), 0) AS DECIMAL(30,2)) AS value_items
      FROM (SELECT m.customer_unique_id, f.cohort_month, m.value_items,
                   12 * (year(m.order_purchase_date) - year(f.cohort_month))
                   + month(m.order_purchase_date) - month(f.cohort_month) AS months_since
            FROM sales_mart m
            JOIN (SELECT customer_unique_id, CAST(date_trunc('month', min(order_purchase_date)) AS DATE) AS cohort_month
                  FROM sales_mart WHERE order_purchase_date IS NOT NULL GROUP BY customer_unique_id) f
              ON f.customer_unique_id = m.customer_unique_id
            WHERE m.order_purchase_date IS NOT NULL)
      GROUP BY cohort_month, months_since) c
JOIN (SELECT cohort_month, count(*) AS persons
      FROM (SELECT customer_unique_id, CAST(date_trunc('month', min(order_purchase_date)) AS DATE) AS cohort_month
            FROM sales_mart WHERE order_purchase_date IS NOT NULL GROUP BY customer_unique_id)
      GROUP BY cohort_month) s ON s.cohort_month = c.cohort_month
""")

DELIVERY_TIMES_BY_STATE_SQL = _over_steps("""
SELECT customer_state, count(*) AS order_count,
       avg(order_delivered_customer_date - order_purchase_date) AS average_days,
       count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date) AS late_orders,
       count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date) / count(*) AS late_share
FROM sales_mart
WHERE customer_state IS NOT NULL AND order_purchase_date IS NOT NULL
  AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
GROUP BY customer_state
""")

SELLER_SCORECARD_SQL = _over_steps("""
SELECT i.seller_id, count(DISTINCT i.order_id) AS order_count, count(*) AS line_count,
       CAST(coalesce(sum(i.price), 0) AS DECIMAL(20,2)) AS value_items,
       CAST(coalesce(sum(i.freight_value), 0) AS DECIMAL(20,2)) AS total_freight,
       count(*) FILTER (WHERE m.order_delivered_carrier_date > i.shipping_limit_date) AS late_lines
FROM curated_items i JOIN sales_mart m ON m.order_id = i.order_id GROUP BY i.seller_id
""")

PAYMENT_RECONCILIATION_SQL = _over_steps("""
SELECT order_id, delivered, amount_due, amount_paid, CAST(amount_paid - amount_due AS DECIMAL(20,2)) AS difference,
       CASE WHEN no_items THEN 'no_items' WHEN no_payment THEN 'unpaid' WHEN amount_paid - amount_due IS NULL THEN 'unknown'
            WHEN amount_paid < amount_due THEN 'underpaid' WHEN amount_paid > amount_due THEN 'overpaid' ELSE 'settled' END AS outcome
FROM (SELECT coalesce(i.order_id, p.order_id) AS order_id, i.order_id IS NULL AS no_items, p.order_id IS NULL AS no_payment,
             coalesce(i.order_id, p.order_id) IN (SELECT order_id FROM curated_orders) AS delivered,
             CAST(CASE WHEN i.order_id IS NULL THEN 0 ELSE i.value_items + coalesce(i.total_freight, 0) END AS DECIMAL(20,2)) AS amount_due,
             CAST(CASE WHEN p.order_id IS NULL THEN 0 ELSE p.total_payment END AS DECIMAL(20,2)) AS amount_paid
      FROM item_totals i FULL JOIN payment_totals p ON p.order_id = i.order_id)
""")

PRODUCTS_BOUGHT_TOGETHER_SQL = _over_steps("""
SELECT product_a, product_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
       CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM curated_items
           WHERE product_id IS NOT NULL AND order_id IN (SELECT order_id FROM sales_mart)) / (a.orders * b.orders) AS lift
FROM (SELECT x.product_id AS product_a, y.product_id AS product_b, count(DISTINCT x.order_id) AS orders_together
      FROM curated_items x JOIN curated_items y ON x.order_id = y.order_id AND x.product_id < y.product_id
      WHERE x.order_id IN (SELECT order_id FROM sales_mart) GROUP BY x.product_id, y.product_id)
JOIN (SELECT product_id, count(DISTINCT order_id) AS orders FROM curated_items
      WHERE order_id IN (SELECT order_id FROM sales_mart) GROUP BY product_id) a ON a.product_id = product_a
JOIN (SELECT product_id, count(DISTINCT order_id) AS orders FROM curated_items
      WHERE order_id IN (SELECT order_id FROM sales_mart) GROUP BY product_id) b ON b.product_id = product_b
""")
