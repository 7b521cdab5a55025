"""The mart and reports of the hand-written fixture, checked value by value."""

from __future__ import annotations

import tempfile
from datetime import date
from decimal import Decimal as D

import pytest

from fixture_rows import write_fixture
from salesmart import jobs


@pytest.fixture(scope="module")
def folder(spark):
    return write_fixture(spark, tempfile.mkdtemp(prefix="salesmart-fixture-"))


def test_mart_rows(spark, folder):
    rows = {r.order_id: r for r in jobs.sales_mart(spark, folder).collect()}
    want = {
        "o01": (1, 1, D("40.00"), D("9.99"), 2, D("49.99"), 1, "credit_card", "low"),
        "o02": (2, 2, D("45.00"), D("5.00"), 1, D("50.00"), 2, "voucher", "medium"),
        "o03": (3, 3, D("180.00"), D("19.99"), 1, D("199.99"), 2, "boleto", "medium"),
        "o04": (4, 4, D("180.00"), D("20.00"), 1, D("200.00"), 1, "credit_card", "high"),
        "o05": (5, 5, D("499.99"), None, 1, D("499.99"), 1, "debit_card", "high"),
        "o06": (6, 6, D("450.00"), D("50.00"), 1, D("500.00"), 1, "credit_card", "premium"),
        "o07": (7, 7, D("900.00"), D("10.00"), 1, D("910.00"), 2, "boleto", "premium"),
        "o13": (11, 1, D("5.00"), D("1.00"), 1, D("6.00"), 1, None, "low"),
    }
    assert set(rows) == set(want)
    for oid, expected in want.items():
        r = rows[oid]
        got = (r.order_key, r.customer_key, r.value_items, r.total_freight, r.count_items,
               r.total_payment, r.payment_count, r.principal_payment_type, r.order_value_bucket)
        assert got == expected, oid
    assert rows["o01"].order_purchase_date == date(2017, 12, 31)
    assert rows["o13"].order_purchase_date is None
    assert rows["o01"].customer_zip_code_prefix == "01001"
    assert rows["o07"].customer_state is None


def test_audit(spark, folder):
    audit = {r.table_name: (r.rows_before, r.rows_after, r.rows_removed)
             for r in jobs.cleaning_audit(spark, folder).collect()}
    assert audit == {"shop_customers": (11, 7, 4), "shop_orders": (16, 11, 5),
                     "order_items": (16, 12, 4), "order_payments": (17, 14, 3)}


def test_rejects_add_up_to_audit(spark, folder):
    rejects = {(r.table_name, r.reason): r.rejected_rows for r in jobs.curation_rejects(spark, folder).collect()}
    assert rejects == {
        ("shop_customers", "missing_required"): 3, ("shop_customers", "duplicate_key"): 1,
        ("shop_orders", "missing_required"): 1, ("shop_orders", "duplicate_key"): 2,
        ("shop_orders", "not_delivered"): 2,
        ("order_items", "missing_required"): 1, ("order_items", "not_positive"): 2,
        ("order_items", "duplicate_key"): 1,
        ("order_payments", "missing_required"): 2, ("order_payments", "not_positive"): 1,
    }


def test_kpis(spark, folder):
    k = jobs.sales_kpis(spark, folder).collect()[0]
    assert (k.total_revenue, k.total_orders, k.total_freight) == (D("2299.99"), 8, D("115.98"))
    assert k.average_ticket == pytest.approx(287.49875)


def test_kpis_for_one_payment_type(spark, folder):
    k = jobs.sales_kpis_filtered(spark, folder, statuses=(), payment_types=("credit_card",)).collect()[0]
    assert (k.total_revenue, k.total_orders, k.total_freight) == (D("670.00"), 3, D("79.99"))


def test_kpis_when_nothing_matches(spark, folder):
    k = jobs.sales_kpis_filtered(spark, folder, statuses=("shipped",), payment_types=()).collect()
    assert [tuple(r) for r in k] == [(D("0.00"), 0, D("0.00"), 0.0)]


def test_top_states_order_and_ties(spark, folder):
    rows = [tuple(r) for r in jobs.top_states(spark, folder).collect()]
    assert sorted(rows) == [(1, "PR", D("499.99")), (2, "RS", D("450.00")), (3, "BA", D("180.00")),
                            (4, "MG", D("180.00")), (5, "RJ", D("45.00"))]


def test_value_bands(spark, folder):
    rows = sorted(tuple(r) for r in jobs.orders_by_value_bucket(spark, folder).collect())
    assert rows == [(1, "high", 2), (2, "low", 2), (3, "medium", 2), (4, "premium", 2)]


def test_monthly_revenue_default_year(spark, folder):
    rows = sorted(tuple(r) for r in jobs.monthly_revenue(spark, folder).collect())
    assert rows == [(1, "Jan", D("225.00")), (2, "Feb", D("180.00")), (4, "Apr", D("1849.99"))]


def test_monthly_revenue_for_a_year_and_type(spark, folder):
    rows = [tuple(r) for r in jobs.monthly_revenue_filtered(spark, folder, year=2017).collect()]
    assert rows == [(12, "Dec", D("40.00"))]


def test_filter_options_sorted(spark, folder):
    rows = [tuple(r) for r in jobs.filter_options(spark, folder).collect()]
    assert rows == [("order_status", "delivered"),
                    ("principal_payment_type", "boleto"), ("principal_payment_type", "credit_card"),
                    ("principal_payment_type", "debit_card"), ("principal_payment_type", "voucher"),
                    ("year", "2017"), ("year", "2018")]


def test_join_losses(spark, folder):
    rows = {r.reason: r.order_count for r in jobs.mart_join_losses(spark, folder).collect()}
    assert rows == {"no_items": 1, "no_payment": 1, "no_customer": 1, "kept": 8}


def test_dashboard_for_one_choice(spark, folder):
    rows = jobs.dashboard_reports(spark, folder, payment_types=("credit_card",)).collect()
    by_report = {}
    for r in rows:
        by_report.setdefault(r.report, []).append(r)
    kpis = {r.label: r for r in by_report["kpis"]}
    assert kpis["total_revenue"].amount == D("670.00")
    assert kpis["total_orders"].orders == 3
    monthly = sorted((r.position, r.label, r.amount) for r in by_report["monthly_revenue"])
    assert monthly == [(2, "Feb", D("180.00")), (4, "Apr", D("450.00"))]


def test_dashboard_matches_the_single_reports(spark, folder):
    rows = jobs.dashboard_reports(spark, folder).collect()
    top = sorted((r.position, r.label, r.amount) for r in rows if r.report == "top_states")
    assert top == [tuple(r) for r in sorted(jobs.top_states(spark, folder).collect())]
    bands = sorted((r.position, r.label, r.orders) for r in rows if r.report == "value_bands")
    assert bands == [tuple(r) for r in sorted(jobs.orders_by_value_bucket(spark, folder).collect())]
    monthly = sorted((r.position, r.label, r.amount) for r in rows if r.report == "monthly_revenue")
    assert monthly == [tuple(r) for r in sorted(jobs.monthly_revenue(spark, folder).collect())]
    kpis = {r.label: r for r in rows if r.report == "kpis"}
    want = jobs.sales_kpis(spark, folder).collect()[0]
    assert (kpis["total_revenue"].amount, kpis["total_orders"].orders, kpis["total_freight"].amount,
            kpis["average_ticket"].ratio) == tuple(want)


def test_dashboard_when_nothing_matches(spark, folder):
    rows = [tuple(r) for r in jobs.dashboard_reports(spark, folder, payment_types=("pix",)).collect()]
    assert sorted(rows) == [("kpis", 1, "total_revenue", D("0.00"), None, None),
                            ("kpis", 2, "total_orders", None, 0, None),
                            ("kpis", 3, "total_freight", D("0.00"), None, None),
                            ("kpis", 4, "average_ticket", None, None, 0.0)]
