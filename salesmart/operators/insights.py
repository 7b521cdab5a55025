"""Questions across orders: returning customers, deliveries, sellers, open payments and baskets.

Each takes the mart (one row per sold order) or the tables it is built from.
Rows are added up per order, person or seller before they meet, so one very
busy person or seller is combined where its rows are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.keys import stage


def customer_retention(mart: DataFrame) -> DataFrame:
    """Per month of first purchase and months since: persons who bought, their share of the cohort, and goods value.

    A person is one customer_unique_id over all their customer records. Orders without a purchase date are left out.
    """
    months = (mart.where("order_purchase_date IS NOT NULL")
              .selectExpr("customer_unique_id", "CAST(trunc(order_purchase_date, 'MM') AS DATE) AS month", "value_items")
              .groupBy("customer_unique_id", "month").agg(F.sum("value_items").alias("value_items")))
    # By now a person has one row a month, so none is too large for the task that finds their first month.
    since = (months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_unique_id")))
             .selectExpr("cohort_month", "value_items", "CAST(months_between(month, cohort_month) AS INT) AS months_since"))
    cohorts = since.groupBy("cohort_month", "months_since").agg(
        F.count(F.lit(1)).alias("persons"), F.expr("CAST(coalesce(sum(value_items), 0) AS DECIMAL(30,2)) AS value_items"))
    started = "max(CASE WHEN months_since = 0 THEN persons END) OVER (PARTITION BY cohort_month)"
    return cohorts.selectExpr("cohort_month", "months_since", "persons", f"persons / {started} AS retention", "value_items")


def delivery_times_by_state(mart: DataFrame) -> DataFrame:
    """Per customer state: delivered orders, their mean days from purchase, and how many came after the promised day."""
    late = "count_if(order_delivered_customer_date > order_estimated_delivery_date)"
    dated = mart.where("customer_state IS NOT NULL AND order_purchase_date IS NOT NULL"
                       " AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL")
    return dated.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.expr("avg(datediff(order_delivered_customer_date, order_purchase_date)) AS average_days"),
        F.expr(f"{late} AS late_orders"), F.expr(f"{late} / count(1) AS late_share"))


def seller_scorecard(items: DataFrame, mart: DataFrame) -> DataFrame:
    """Per seller: what they sold in the mart's orders, and lines that reached the carrier after their shipping limit.

    ``items`` are clean order lines. An order with several sellers counts for each of them.
    """
    lines = items.join(mart.select("order_id", "order_delivered_carrier_date"), "order_id")
    of_order = lines.groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("price").alias("price"), F.sum("freight_value").alias("freight"),
        F.expr("count_if(order_delivered_carrier_date > shipping_limit_date) AS late"))
    return of_order.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("lines").alias("line_count"),
        F.expr("CAST(coalesce(sum(price), 0) AS DECIMAL(20,2)) AS value_items"),
        F.expr("CAST(coalesce(sum(freight), 0) AS DECIMAL(20,2)) AS total_freight"), F.sum("late").alias("late_lines"))


def payment_reconciliation(item_totals: DataFrame, payment_totals: DataFrame, orders: DataFrame) -> DataFrame:
    """Per order with lines or payments: amount due, amount paid, their difference and what it means.

    Outcomes: no_items, unpaid, unknown (an amount is missing), underpaid, overpaid, settled. ``orders`` are
    the delivered ones; others are compared too.
    """
    both = (item_totals.withColumn("has_items", F.lit(True))
            .join(payment_totals.withColumn("has_payment", F.lit(True)), "order_id", "full")
            .join(orders.select("order_id", F.lit(True).alias("delivered")), "order_id", "left"))
    amounts = both.selectExpr(
        "order_id", "delivered IS NOT NULL AS delivered", "has_items", "has_payment",
        "CAST(if(has_items, value_items + coalesce(total_freight, 0), 0) AS DECIMAL(20,2)) AS amount_due",
        "CAST(if(has_payment, total_payment, 0) AS DECIMAL(20,2)) AS amount_paid",
    ).withColumn("difference", F.expr("CAST(amount_paid - amount_due AS DECIMAL(20,2))"))
    return amounts.selectExpr("order_id", "delivered", "amount_due", "amount_paid", "difference", """
        CASE WHEN has_items IS NULL THEN 'no_items' WHEN has_payment IS NULL THEN 'unpaid'
             WHEN difference IS NULL THEN 'unknown' WHEN difference < 0 THEN 'underpaid'
             WHEN difference > 0 THEN 'overpaid' ELSE 'settled' END AS outcome""")


def products_bought_together(items: DataFrame, mart: DataFrame) -> DataFrame:
    """Every pair of products that an order holds together, with the orders of both and of each, and their lift.

    An order of n products gives n(n-1)/2 pairs, and all of them count. Pairs meet in a join on the order, which
    adaptive execution splits where an order is very large.
    """
    baskets = stage(items.join(mart.select("order_id"), "order_id", "left_semi").where("product_id IS NOT NULL")
                    .select("order_id", "product_id").distinct(), "baskets")
    every_order = baskets.select("order_id").distinct().count()
    held = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    pairs = (baskets.withColumnRenamed("product_id", "product_a")
             .join(baskets.withColumnRenamed("product_id", "product_b"), "order_id").where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    for side in ("a", "b"):
        pairs = pairs.join(held.selectExpr(f"product_id AS product_{side}", f"orders AS orders_{side}"), f"product_{side}")
    return pairs.selectExpr("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                            f"orders_together * {every_order}D / (orders_a * CAST(orders_b AS DOUBLE)) AS lift")
