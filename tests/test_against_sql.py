"""Every batch job equals its SQL statement of the same result, run in DuckDB."""

from __future__ import annotations

import pytest

from table_checks import assert_same_rows, data_dir, duck_over
from salesmart import jobs
from salesmart.operators import oracle_sql as sql

PAIRS = {
    "curated_orders": (jobs.curated_orders, sql.CURATED_ORDERS_TABLE_SQL),
    "curated_items": (jobs.curated_items, sql.CURATED_ITEMS_TABLE_SQL),
    "curated_payments": (jobs.curated_payments, sql.CURATED_PAYMENTS_TABLE_SQL),
    "curated_customers": (jobs.curated_customers, sql.CURATED_CUSTOMERS_TABLE_SQL),
    "sorted_clean_items": (jobs.sorted_clean_items, sql.SORTED_CLEAN_ITEMS_SQL),
    "cleaning_audit": (jobs.cleaning_audit, sql.CLEANING_AUDIT_SQL),
    "curation_rejects": (jobs.curation_rejects, sql.CURATION_REJECTS_SQL),
    "duplicate_keys": (jobs.duplicate_keys, sql.DUPLICATE_KEYS_SQL),
    "customer_dimension": (jobs.customer_dimension, sql.CUSTOMER_DIMENSION_TABLE_SQL),
    "order_dimension": (jobs.order_dimension, sql.ORDER_DIMENSION_TABLE_SQL),
    "item_fact": (jobs.item_fact, sql.CURATED_ITEMS_TABLE_SQL),
    "payment_fact": (jobs.payment_fact, sql.CURATED_PAYMENTS_TABLE_SQL),
    "item_totals": (jobs.item_totals, sql.ITEM_TOTALS_TABLE_SQL),
    "payment_totals": (jobs.payment_totals, sql.PAYMENT_TOTALS_TABLE_SQL),
    "sales_mart": (jobs.sales_mart, sql.SALES_MART_SQL),
    "mart_with_calendar": (jobs.mart_with_calendar, sql.MART_WITH_CALENDAR_SQL),
    "mart_join_losses": (jobs.mart_join_losses, sql.MART_JOIN_LOSSES_SQL),
    "sales_kpis": (jobs.sales_kpis, sql.SALES_KPIS_SQL),
    "sales_kpis_filtered": (jobs.sales_kpis_filtered, sql.SALES_KPIS_FILTERED_SQL),
    "total_revenue": (jobs.total_revenue, sql.TOTAL_REVENUE_SQL),
    "total_orders": (jobs.total_orders, sql.TOTAL_ORDERS_SQL),
    "total_freight": (jobs.total_freight, sql.TOTAL_FREIGHT_SQL),
    "average_ticket": (jobs.average_ticket, sql.AVERAGE_TICKET_SQL),
    "revenue_by_state": (jobs.revenue_by_state, sql.REVENUE_BY_STATE_SQL),
    "top_states": (jobs.top_states, sql.TOP_STATES_SQL),
    "top_states_by_payment_type": (jobs.top_states_by_payment_type, sql.TOP_STATES_BY_PAYMENT_TYPE_SQL),
    "top_states_by_year": (jobs.top_states_by_year, sql.TOP_STATES_BY_YEAR_SQL),
    "orders_by_value_bucket": (jobs.orders_by_value_bucket, sql.ORDERS_BY_VALUE_BUCKET_SQL),
    "value_buckets_by_month": (jobs.value_buckets_by_month, sql.VALUE_BUCKETS_BY_MONTH_SQL),
    "value_buckets_by_payment_type": (jobs.value_buckets_by_payment_type, sql.VALUE_BUCKETS_BY_PAYMENT_TYPE_SQL),
    "kpis_by_payment_type": (jobs.kpis_by_payment_type, sql.KPIS_BY_PAYMENT_TYPE_SQL),
    "kpis_by_state": (jobs.kpis_by_state, sql.KPIS_BY_STATE_SQL),
    "kpis_by_year": (jobs.kpis_by_year, sql.KPIS_BY_YEAR_SQL),
    "kpis_by_status_and_payment_type": (jobs.kpis_by_status_and_payment_type,
                                        sql.KPIS_BY_STATUS_AND_PAYMENT_TYPE_SQL),
    "monthly_revenue": (jobs.monthly_revenue, sql.MONTHLY_REVENUE_SQL),
    "monthly_revenue_all_years": (jobs.monthly_revenue_all_years, sql.MONTHLY_REVENUE_ALL_YEARS_SQL),
    "monthly_revenue_by_state": (jobs.monthly_revenue_by_state, sql.MONTHLY_REVENUE_BY_STATE_SQL),
    "monthly_revenue_filtered": (jobs.monthly_revenue_filtered, sql.MONTHLY_REVENUE_FILTERED_SQL),
    "filter_options": (jobs.filter_options, sql.FILTER_OPTIONS_SQL),
    "filtered_mart": (jobs.filtered_mart, sql.FILTERED_MART_SQL),
    "latest_purchase_year": (jobs.latest_purchase_year, sql.LATEST_PURCHASE_YEAR_SQL),
    "raw_schema_validation": (jobs.raw_schema_validation, sql.RAW_SCHEMA_VALIDATION_SQL),
    "ingest_raw_tables": (jobs.ingest_raw_tables, sql.RAW_ROW_COUNTS_SQL),
    "silver_refresh": (jobs.silver_refresh, sql.CLEANING_AUDIT_SQL),
    "gold_refresh": (jobs.gold_refresh, sql.PUBLISHED_MART_SQL),
    "refresh_warehouse": (jobs.refresh_warehouse, sql.PUBLISHED_MART_SQL),
    "mart_export": (jobs.mart_export, sql.PUBLISHED_MART_SQL),
    "published_mart_for_year": (jobs.published_mart_for_year, sql.PUBLISHED_MART_2021_SQL),
    "published_mart_reports": (jobs.published_mart_reports, sql.PUBLISHED_FIGURES_SQL),
    "customer_retention": (jobs.customer_retention, sql.CUSTOMER_RETENTION_SQL),
    "delivery_times_by_state": (jobs.delivery_times_by_state, sql.DELIVERY_TIMES_BY_STATE_SQL),
    "seller_scorecard": (jobs.seller_scorecard, sql.SELLER_SCORECARD_SQL),
    "payment_reconciliation": (jobs.payment_reconciliation, sql.PAYMENT_RECONCILIATION_SQL),
    "products_bought_together": (jobs.products_bought_together, sql.PRODUCTS_BOUGHT_TOGETHER_SQL),
}


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(request):
    folder = data_dir(request.param)
    return folder, duck_over(folder)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_sql(spark, tables, name):
    folder, con = tables
    job, statement = PAIRS[name]
    assert_same_rows(job(spark, folder), con, statement)
