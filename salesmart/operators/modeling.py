"""Dimensions, per-order totals and the one-row-per-order sales mart.

Both fact tables are aggregated per order *before* any join, so order lines
and payments never multiply each other. The two aggregates come out hash
partitioned on order_id, so joining them with each other needs no further
shuffle; the order dimension is shuffled once onto the same partitioning,
and only the customer join re-shuffles by customer_id. No side is forced to
broadcast: customers grow with orders, so adaptive execution picks broadcast
or sort-merge from the sizes it measures, and splits skewed join partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.expressions import (calendar_sql, nulls_last_key_sql, plain_id_sql, short_id_sql,
                                             value_band_sql, with_id_form)
from salesmart.operators.keys import with_dense_position

ORDER_DIMENSION_COLUMNS = (
    "order_id", "customer_id", "order_status", "order_purchase_date", "order_approved_at",
    "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
    "order_key",
)
CUSTOMER_DIMENSION_COLUMNS = (
    "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city",
    "customer_state", "customer_key",
)
MART_COLUMNS = (
    *ORDER_DIMENSION_COLUMNS,
    *CUSTOMER_DIMENSION_COLUMNS[1:],
    "value_items", "total_freight", "count_items",
    "total_payment", "payment_count", "principal_payment_type",
    "order_value_bucket",
)


def _numbered(df: DataFrame, key: str, name: str, other_id: str) -> DataFrame:
    """Rows sorted and numbered by their key as text; both ids move in their short form."""
    ids = [key, other_id]
    numbered = with_dense_position(with_id_form(df, ids, short_id_sql), [F.expr(plain_id_sql(key))], name)
    return with_id_form(numbered, ids, plain_id_sql)


def customer_dimension(customers: DataFrame) -> DataFrame:
    """Clean customers plus customer_key, dense 1..N by ascending customer_id."""
    return _numbered(customers, "customer_id", "customer_key", "customer_unique_id")


def order_dimension(orders: DataFrame) -> DataFrame:
    """Clean delivered orders plus order_key, dense 1..N by ascending order_id."""
    return _numbered(orders, "order_id", "order_key", "customer_id")


def item_totals(items: DataFrame) -> DataFrame:
    """Per order: value of goods, freight (null when all null) and line count."""
    return items.groupBy("order_id").agg(
        F.expr("CAST(sum(price) AS decimal(20,2)) AS value_items"),
        F.expr("CAST(sum(freight_value) AS decimal(20,2)) AS total_freight"),
        F.expr("count(1) AS count_items"),
    )


# Type of the lowest payment_sequential; among those a non-null type, then the smallest.
PRINCIPAL_PAYMENT_TYPE_SQL = f"min({nulls_last_key_sql(['payment_sequential', 'payment_type'])}).payment_type"


def payment_totals(payments: DataFrame) -> DataFrame:
    """Per order: total paid, number of payment rows and the principal type."""
    return payments.groupBy("order_id").agg(
        F.expr("CAST(sum(payment_value) AS decimal(20,2)) AS total_payment"),
        F.expr("count(1) AS payment_count"),
        F.expr(f"{PRINCIPAL_PAYMENT_TYPE_SQL} AS principal_payment_type"),
    )


def sales_mart(order_dim: DataFrame, customer_dim: DataFrame,
               item_tot: DataFrame, payment_tot: DataFrame) -> DataFrame:
    """One row per order present in all four inputs, with its value band.

    Surrogate keys keep the values their dimensions gave them, so they have
    gaps where orders or customers did not reach the mart. Given clean
    orders and customers without keys, the same rows come out without the
    two key columns (what reports use: no report reads a surrogate key).
    """
    per_order = (item_tot.join(payment_tot, "order_id", "inner")
                         .join(order_dim, "order_id", "inner"))
    mart = per_order.join(customer_dim, "customer_id", "inner")
    present = set(mart.columns)
    return mart.selectExpr(
        *[c for c in MART_COLUMNS if c != "order_value_bucket" and c in present],
        f"{value_band_sql('total_payment')} AS order_value_bucket",
    )


def with_calendar(mart: DataFrame) -> DataFrame:
    """The mart as reports load it: plus year, month and month_name.

    The published mart has its year already; it is kept, so a filter on it reads only that year's folder.
    """
    parts = zip(("year", "month", "month_name"), calendar_sql("order_purchase_date"))
    return mart.selectExpr("*", *[part for name, part in parts if name not in mart.columns])


def with_year(mart: DataFrame) -> DataFrame:
    """The mart plus its purchase year, the column it is published by."""
    return mart.selectExpr("*", "year(order_purchase_date) AS year")
