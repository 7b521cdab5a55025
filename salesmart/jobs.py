"""Runnable jobs: each takes a session and a folder of raw tables.

A folder holds ``shop_orders``, ``order_items``, ``order_payments`` and
``shop_customers`` as Parquet. Report jobs rebuild the mart from the raw
tables lazily and return a DataFrame; jobs that store layers write them to a
fresh warehouse folder inside the session's ``spark.checkpoint.dir`` (a
shared location on a cluster) and return what they stored, read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import cleaning, insights, modeling, reports
from salesmart.operators.audit import duplicate_key_profile, join_losses
from salesmart.operators.keys import checkpoint_dir, with_dense_position
from salesmart.plans import refresh
from salesmart.plans.dashboard import dashboard, published_figures
from salesmart.sources import raw as rawsrc
from salesmart.sources.storage import Warehouse, overwrite, read_stored


def new_warehouse(spark: SparkSession, label: str = "warehouse") -> Warehouse:
    """A fresh warehouse folder under the session's checkpoint folder."""
    return Warehouse(f"{checkpoint_dir(spark).rstrip('/')}/salesmart-{label}-{uuid.uuid4().hex}")


def _raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return rawsrc.read_raw_table(spark, table, rawsrc.raw_paths(source_dir)[table])


# ---------------------------------------------------------------- cleaning

def curated_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean orders: ids required, one row per order_id, delivered only, timestamps cut to dates."""
    return cleaning.curate_orders(_raw(spark, source_dir, rawsrc.ORDERS))


def curated_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean order lines: ids, seller and positive price required, one row per line, money in cents."""
    return cleaning.curate_items(_raw(spark, source_dir, rawsrc.ITEMS))


def curated_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean payments: order, sequence and positive value required, money in cents; no dedup."""
    return cleaning.curate_payments(_raw(spark, source_dir, rawsrc.PAYMENTS))


def curated_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean customers: id, person and zip prefix required, one row per customer_id."""
    return cleaning.curate_customers(_raw(spark, source_dir, rawsrc.CUSTOMERS))


def sorted_clean_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean order lines with ``seq``, their dense position by (order_id, order_item_id)."""
    return with_dense_position(curated_items(spark, source_dir), ["order_id", "order_item_id"], "seq")


def cleaning_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the raw tables into a fresh warehouse and return the row audit."""
    tables = rawsrc.read_raw_tables(spark, source_dir)
    return refresh.clean_raw_tables(spark, tables, new_warehouse(spark, "clean"))


def curation_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store every removed raw row with its reason; return counts per reason."""
    return refresh.store_rejects(spark, rawsrc.read_raw_tables(spark, source_dir), new_warehouse(spark, "rejects"))


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often natural keys, and whole rows, repeat in the raw tables."""
    tables = rawsrc.read_raw_tables(spark, source_dir)
    return duplicate_key_profile(tables)


# ---------------------------------------------------------------- modelling

def customer_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean customers with customer_key, dense 1..N by customer_id."""
    return modeling.customer_dimension(curated_customers(spark, source_dir))


def order_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean delivered orders with order_key, dense 1..N by order_id."""
    return modeling.order_dimension(curated_orders(spark, source_dir))


def item_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The item fact: clean order lines, unchanged."""
    return curated_items(spark, source_dir)


def payment_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The payment fact: clean payments, unchanged (repeated rows included)."""
    return curated_payments(spark, source_dir)


def item_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order: goods value, freight and line count over clean lines."""
    return modeling.item_totals(curated_items(spark, source_dir))


def payment_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order: total paid, payment count and principal payment type."""
    return modeling.payment_totals(curated_payments(spark, source_dir))


def sales_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """The one-row-per-order mart built from the four raw tables.

    The two dimensions are numbered at the same time (each numbering runs
    its own small jobs eagerly).
    """
    orders, customers = refresh.run_together([lambda: order_dimension(spark, source_dir),
                                              lambda: customer_dimension(spark, source_dir)])
    return modeling.sales_mart(orders, customers, item_totals(spark, source_dir),
                               payment_totals(spark, source_dir))


def mart_with_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mart with purchase year, month and short month name."""
    return modeling.with_calendar(sales_mart(spark, source_dir))


def report_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mart's rows and every column a report reads, without surrogate keys.

    Dense keys need two global numbering passes that no report uses, so
    report jobs start from this lazily planned mart instead.
    """
    return modeling.sales_mart(
        curated_orders(spark, source_dir), curated_customers(spark, source_dir),
        item_totals(spark, source_dir), payment_totals(spark, source_dir))


def report_mart_with_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """The report mart with purchase year, month and short month name."""
    return modeling.with_calendar(report_mart(spark, source_dir))


def mart_join_losses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders lost per missing link; the dimensions' ids are the clean tables' ids,
    so the numbering passes are not needed here."""
    return join_losses(curated_orders(spark, source_dir), curated_customers(spark, source_dir),
                       item_totals(spark, source_dir), payment_totals(spark, source_dir))


# ---------------------------------------------------------------- stored single tables

def _stored(df: DataFrame, path: str) -> DataFrame:
    overwrite(df, path)
    return read_stored(df.sparkSession, path.rsplit("/", 1)[-1], path)


def stored_orders(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Store the clean orders in ``warehouse`` (a fresh one by default), replacing an earlier copy; read back.

    The jobs below do the same for the other tables.
    """
    return _stored(curated_orders(spark, source_dir), (warehouse or new_warehouse(spark)).clean("orders"))


def stored_items(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    return _stored(curated_items(spark, source_dir), (warehouse or new_warehouse(spark)).clean("items"))


def stored_payments(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    return _stored(curated_payments(spark, source_dir), (warehouse or new_warehouse(spark)).clean("payments"))


def stored_customers(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    return _stored(curated_customers(spark, source_dir), (warehouse or new_warehouse(spark)).clean("customers"))


def stored_customer_dimension(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    return _stored(customer_dimension(spark, source_dir), (warehouse or new_warehouse(spark)).model("customer_dimension"))


def stored_order_dimension(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    return _stored(order_dimension(spark, source_dir), (warehouse or new_warehouse(spark)).model("order_dimension"))


def stored_item_fact(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    return _stored(item_fact(spark, source_dir), (warehouse or new_warehouse(spark)).model("item_fact"))


def stored_payment_fact(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    return _stored(payment_fact(spark, source_dir), (warehouse or new_warehouse(spark)).model("payment_fact"))


# ---------------------------------------------------------------- reports

def sales_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, distinct orders, freight and average ticket over the whole mart."""
    return reports.headline_figures(report_mart(spark, source_dir))


def sales_kpis_filtered(spark: SparkSession, source_dir: str,
                        statuses=("delivered",), payment_types=("credit_card", "debit_card")) -> DataFrame:
    """Headline figures for chosen statuses and principal payment types."""
    return reports.headline_figures(reports.filter_mart(report_mart(spark, source_dir), statuses, payment_types))


def total_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum of goods value over the mart (freight and payments excluded)."""
    return reports.total_revenue(report_mart(spark, source_dir))


def total_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact number of distinct orders in the mart."""
    return reports.total_orders(report_mart(spark, source_dir))


def total_freight(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum of non-null freight over the mart."""
    return reports.total_freight(report_mart(spark, source_dir))


def average_ticket(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue divided by distinct orders, as a double; 0 for an empty mart."""
    return reports.average_ticket(report_mart(spark, source_dir))


def approximate_total_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct orders, for very large marts."""
    return reports.approximate_orders(report_mart(spark, source_dir))


def approximate_orders_by_value_bucket(spark: SparkSession, source_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct orders per value band."""
    return reports.approximate_orders(report_mart(spark, source_dir), by=["order_value_bucket"])


def revenue_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Goods revenue per non-null customer state."""
    return reports.revenue_by_state(report_mart(spark, source_dir))


def top_states(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The k states with the highest goods revenue, ranked 1..k."""
    return reports.top_states(report_mart(spark, source_dir), k)


def top_states_by_payment_type(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Top k states by revenue within each principal payment type."""
    return reports.top_states_within(report_mart(spark, source_dir), "principal_payment_type", k)


def top_states_by_year(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Top k states by revenue within each purchase year."""
    return reports.top_states_within(report_mart_with_calendar(spark, source_dir), "year", k)


def orders_by_value_bucket(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct orders per value band, ranked by count ascending."""
    return reports.orders_by_value_bucket(report_mart(spark, source_dir))


def value_buckets_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct orders per value band, year and month."""
    mart = report_mart_with_calendar(spark, source_dir).where(F.col("year").isNotNull())
    return reports.value_buckets_by(mart, ["year", "month"])


def value_buckets_by_payment_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct orders per value band and principal payment type."""
    return reports.value_buckets_by(report_mart(spark, source_dir), ["principal_payment_type"])


def kpis_by_payment_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline figures per principal payment type (null is its own row)."""
    return reports.headline_figures(report_mart(spark, source_dir), ["principal_payment_type"])


def kpis_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline figures per customer state (null is its own row)."""
    return reports.headline_figures(report_mart(spark, source_dir), ["customer_state"])


def kpis_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline figures per purchase year (null date is its own row)."""
    return reports.headline_figures(report_mart_with_calendar(spark, source_dir), ["year"])


def kpis_by_status_and_payment_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline figures per (order status, principal payment type)."""
    return reports.headline_figures(report_mart(spark, source_dir), ["order_status", "principal_payment_type"])


def monthly_revenue(spark: SparkSession, source_dir: str, year: int | None = None) -> DataFrame:
    """Goods revenue per month of one year, by default the latest."""
    return reports.monthly_revenue(report_mart_with_calendar(spark, source_dir), year)


def monthly_revenue_all_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """Goods revenue per purchase year and month."""
    return reports.monthly_revenue_all_years(report_mart_with_calendar(spark, source_dir))


def monthly_revenue_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Goods revenue per customer state, year and month."""
    return reports.monthly_revenue_by_state(report_mart_with_calendar(spark, source_dir))


def monthly_revenue_filtered(spark: SparkSession, source_dir: str, year: int = 2020,
                             statuses=(), payment_types=("credit_card",)) -> DataFrame:
    """The monthly series for one year after the status and payment-type filters."""
    mart = reports.filter_mart(report_mart_with_calendar(spark, source_dir), statuses, payment_types)
    return reports.monthly_revenue(mart, year)


def filter_options(spark: SparkSession, source_dir: str) -> DataFrame:
    """The statuses, principal payment types and years a report user can choose."""
    return reports.filter_options(report_mart_with_calendar(spark, source_dir))


def filtered_mart(spark: SparkSession, source_dir: str, statuses=(),
                  payment_types=("boleto", "voucher")) -> DataFrame:
    """Mart rows (with calendar columns) matching chosen statuses and payment types."""
    return reports.filter_mart(mart_with_calendar(spark, source_dir), statuses, payment_types)


def latest_purchase_year(spark: SparkSession, source_dir: str, statuses=(),
                         payment_types=("debit_card",)) -> DataFrame:
    """The latest purchase year left after the filters (the monthly default)."""
    return reports.latest_year(reports.filter_mart(report_mart_with_calendar(spark, source_dir), statuses, payment_types))


def dashboard_reports(spark: SparkSession, source_dir: str, statuses=(), payment_types=(),
                      year: int | None = None) -> DataFrame:
    """Every dashboard figure for one filter choice, as one long table."""
    return dashboard(report_mart_with_calendar(spark, source_dir), statuses, payment_types, year)


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many persons buy again in the months after their first purchase."""
    return insights.customer_retention(report_mart(spark, source_dir))


def delivery_times_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from purchase to delivery and late orders per customer state."""
    return insights.delivery_times_by_state(report_mart(spark, source_dir))


def seller_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each seller sold in the mart's orders, and how often goods reached the carrier late."""
    return insights.seller_scorecard(curated_items(spark, source_dir), report_mart(spark, source_dir))


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each order cost against what was paid for it."""
    return insights.payment_reconciliation(item_totals(spark, source_dir), payment_totals(spark, source_dir),
                                           curated_orders(spark, source_dir))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products in one order, and how much more often than chance would have it."""
    return insights.products_bought_together(curated_items(spark, source_dir), report_mart(spark, source_dir))


# ---------------------------------------------------------------- stored layers

def raw_schema_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each raw table carries the columns and types cleaning needs."""
    rows = rawsrc.schema_report(spark, source_dir)
    return spark.createDataFrame(rows, "table_name string, column_name string, present boolean, type_ok boolean")


def ingest_raw_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the raw tables into a fresh warehouse's raw layer; row counts stored."""
    return refresh.ingest_raw_tables(spark, source_dir, new_warehouse(spark, "ingest"))


def silver_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store raw copies, then run the cleaning layer from them; returns the audit."""
    wh = new_warehouse(spark, "silver")
    refresh.ingest_raw_tables(spark, source_dir, wh)
    return refresh.silver_refresh(spark, wh)


def gold_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw copies and cleaning, then the modelling layer alone; returns the published mart."""
    wh = new_warehouse(spark, "gold")
    refresh.ingest_raw_tables(spark, source_dir, wh)
    refresh.silver_refresh(spark, wh)
    return refresh.gold_refresh(spark, wh)


def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh into a fresh warehouse; returns the published mart read back."""
    return refresh.refresh_warehouse(spark, source_dir, new_warehouse(spark, "refresh"))


def mart_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the mart partitioned by purchase year; returns it read back."""
    wh = new_warehouse(spark, "export")
    return refresh.publish_mart(spark, sales_mart(spark, source_dir), wh.published_mart())


def published_mart_for_year(spark: SparkSession, source_dir: str, year: int = 2021) -> DataFrame:
    """Publish the mart, then read one year of it (partition pruning)."""
    wh = new_warehouse(spark, "published")
    refresh.publish_mart(spark, sales_mart(spark, source_dir), wh.published_mart())
    return refresh.read_published_mart(spark, wh.published_mart(), year)


def published_mart_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the mart, then compute every dashboard figure from it as it is stored."""
    wh = new_warehouse(spark, "published")
    refresh.publish_mart(spark, sales_mart(spark, source_dir), wh.published_mart())
    return published_figures(spark, wh)
