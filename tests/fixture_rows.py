"""A tiny hand-written marketplace whose mart and reports were worked out by hand.

All ids, names and amounts are made up for the tests. Each odd row pins one
rule: repeated rows, a status update that loses the dedup, NaN-free money
edge cases (0, 0.004, negative), null dates, types and states, and band
boundaries at 50, 200 and 500.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from salesmart.sources.raw import CUSTOMERS, ITEMS, ORDERS, PAYMENTS, RAW_SCHEMAS


def ts(text: str | None):
    return datetime.strptime(text, "%Y-%m-%d %H:%M:%S") if text else None


CUSTOMER_ROWS = [
    ("c1", "u1", "01001", "cidade", "SP"),
    ("c1", "u1", "01001", "cidade", "SP"),
    ("c2", "u2", "20010", "cidade", "RJ"),
    ("c3", "u3", "30110", "cidade", "MG"),
    ("c4", "u4", "40010", "cidade", "BA"),
    ("c5", "u5", "80010", "cidade", "PR"),
    ("c6", "u6", "90010", "cidade", "RS"),
    ("c7", "u7", "70010", "cidade", None),
    ("c8", None, "60010", "cidade", "CE"),
    ("c9", "u9", None, "cidade", "PE"),
    (None, "u0", "50010", "cidade", "PE"),
]


def _order(oid, cid, status, purchase=None, approved=None, carrier=None, customer=None, estimated=None):
    return (oid, cid, status, ts(purchase), ts(approved), ts(carrier), ts(customer), ts(estimated))


ORDER_ROWS = [
    _order("o01", "c1", "delivered", "2017-12-31 23:59:59", "2018-01-01 00:10:00", "2018-01-02 09:00:00",
           "2018-01-05 15:00:00", "2018-01-10 00:00:00"),
    _order("o01", "c1", "delivered", "2017-12-31 23:59:59", "2018-01-01 00:10:00", "2018-01-02 09:00:00",
           "2018-01-05 15:00:00", "2018-01-10 00:00:00"),
    _order("o02", "c2", "delivered", "2018-01-01 00:00:00"),
    _order("o03", "c3", "delivered", "2018-01-15 10:00:00"),
    _order("o04", "c4", "delivered", "2018-02-10 10:00:00"),
    _order("o05", "c5", "delivered", "2018-04-01 10:00:00"),
    _order("o06", "c6", "delivered", "2018-04-20 10:00:00"),
    _order("o07", "c7", "delivered", "2018-04-25 10:00:00"),
    _order("o08", "c8", "delivered", "2018-05-01 10:00:00"),
    _order("o09", "c1", "canceled", "2018-05-02 10:00:00"),
    _order("o10", "c1", "delivered", "2018-05-03 10:00:00"),
    _order("o11", "c2", "delivered", "2018-05-04 10:00:00"),
    _order("o12", None, "delivered", "2018-05-05 10:00:00"),
    _order("o13", "c1", "delivered"),
    _order("o14", "c2", "delivered", "2018-05-06 10:00:00"),
    _order("o14", "c2", "canceled", "2018-05-06 10:00:00"),
]

ITEM_ROWS = [
    ("o01", 1, "p1", "s1", ts("2018-01-03 12:00:00"), 30.00, 5.00),
    ("o01", 1, "p1", "s1", ts("2018-01-03 12:00:00"), 30.00, 5.00),
    ("o01", 2, "p2", "s1", ts("2018-01-03 12:00:00"), 10.00, 4.99),
    ("o02", 1, "p1", "s1", None, 0.0, 1.00),
    ("o02", 1, "p1", "s1", None, 45.00, 5.00),
    ("o03", 1, None, "s2", None, 180.00, 19.99),
    ("o04", 1, "p3", "s2", None, 180.00, 20.00),
    ("o05", 1, "p4", "s2", None, 499.99, None),
    ("o06", 1, "p5", "s3", None, 450.00, 50.00),
    ("o07", 1, "p5", "s3", None, 900.00, 10.00),
    ("o08", 1, "p1", "s1", None, 20.00, 2.00),
    ("o09", 1, "p1", "s1", None, 20.00, 2.00),
    ("o10", 1, "p1", "s1", None, 20.00, 2.00),
    ("o11", 1, "p1", None, None, 20.00, 2.00),
    ("o11", 2, "p1", "s1", None, -1.00, 2.00),
    ("o13", 1, "p1", "s1", None, 5.00, 1.00),
]

PAYMENT_ROWS = [
    ("o01", 1, "credit_card", 1, 49.99),
    ("o02", 2, "credit_card", 1, 40.00),
    ("o02", 1, "voucher", 1, 10.00),
    ("o03", 1, "boleto", 1, 199.99),
    ("o03", 2, "voucher", 1, 0.004),
    ("o04", 1, "voucher", 1, 0.0),
    ("o04", 2, "credit_card", 1, 200.00),
    ("o05", 1, "debit_card", 1, 499.99),
    ("o06", 1, "credit_card", 1, 500.00),
    ("o07", 1, "boleto", 1, 455.00),
    ("o07", 1, "boleto", 1, 455.00),
    ("o08", 1, "boleto", 1, 22.00),
    ("o09", 1, "boleto", 1, 22.00),
    ("o10", None, "boleto", 1, 22.00),
    ("o10", 1, "boleto", 1, None),
    ("o11", 1, "boleto", 1, 22.00),
    ("o13", 1, None, 1, 6.00),
]


def fixture_tables(spark: SparkSession) -> dict[str, DataFrame]:
    return {
        CUSTOMERS: spark.createDataFrame(CUSTOMER_ROWS, RAW_SCHEMAS[CUSTOMERS]),
        ORDERS: spark.createDataFrame(ORDER_ROWS, RAW_SCHEMAS[ORDERS]),
        ITEMS: spark.createDataFrame(ITEM_ROWS, RAW_SCHEMAS[ITEMS]),
        PAYMENTS: spark.createDataFrame(PAYMENT_ROWS, RAW_SCHEMAS[PAYMENTS]),
    }


def write_fixture(spark: SparkSession, folder: str) -> str:
    """Store the fixture as a folder of raw tables, as jobs expect them."""
    for name, df in fixture_tables(spark).items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
