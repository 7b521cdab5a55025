"""Streaming jobs end equal to batch cleaning, whatever the arrival order, across restarts."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from fixture_rows import fixture_tables
from salesmart.operators import cleaning, modeling
from salesmart.sources.raw import CUSTOMERS, ITEMS, ORDERS, PAYMENTS, RAW_SCHEMAS
from salesmart.sources.storage import Warehouse, read_stored
from salesmart.streaming import curated


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def land_in_parts(spark, df, folder, parts):
    """Write ``df`` as one file per part, parts chosen by the given column expression."""
    for i in range(parts):
        df.where(F.abs(F.xxhash64(*df.columns)) % parts == i).coalesce(1) \
          .write.mode("append").parquet(folder)


def stream_of(spark, table, folder):
    return spark.readStream.schema(RAW_SCHEMAS[table]).option("maxFilesPerTrigger", 1).parquet(folder)


@pytest.fixture()
def wh():
    return Warehouse(tempfile.mkdtemp(prefix="salesmart-stream-"))


def test_late_survivor_replaces_earlier_row(spark, wh):
    orders = fixture_tables(spark)[ORDERS]
    landing = wh.path("landing", ORDERS)
    # The delivered row of o14 arrives first; its canceled row, which wins the dedup, arrives later.
    orders.where(~((F.col("order_id") == "o14") & (F.col("order_status") == "canceled"))) \
          .coalesce(1).write.mode("append").parquet(landing)
    q = curated.start_curated_stream(stream_of(spark, ORDERS, landing), cleaning.ORDER_RULES,
                                     wh.clean("orders"), wh.state("orders"))
    curated.run_to_end(q)
    assert "o14" in {r.order_id for r in read_stored(spark, "orders", wh.clean("orders")).collect()}

    orders.where((F.col("order_id") == "o14") & (F.col("order_status") == "canceled")) \
          .coalesce(1).write.mode("append").parquet(landing)
    q = curated.start_curated_stream(stream_of(spark, ORDERS, landing), cleaning.ORDER_RULES,
                                     wh.clean("orders"), wh.state("orders"))
    curated.run_to_end(q)
    assert rows(read_stored(spark, "orders", wh.clean("orders"))) == rows(cleaning.curate_orders(orders))


@pytest.mark.parametrize("table,rules,batch", [
    (CUSTOMERS, cleaning.CUSTOMER_RULES, cleaning.curate_customers),
    (ITEMS, cleaning.ITEM_RULES, cleaning.curate_items),
])
def test_keyed_stream_equals_batch(spark, wh, table, rules, batch):
    raw = fixture_tables(spark)[table]
    landing = wh.path("landing", table)
    land_in_parts(spark, raw, landing, 3)
    curated.run_to_end(curated.start_curated_stream(stream_of(spark, table, landing), rules,
                                                    wh.clean(table), wh.state(table)))
    assert rows(read_stored(spark, table, wh.clean(table))) == rows(batch(raw))


def test_payments_and_totals_survive_a_restart(spark, wh):
    raw = fixture_tables(spark)[PAYMENTS]
    landing = wh.path("landing", PAYMENTS)
    # o02's first payment (sequence 1, voucher) arrives only after the restart.
    late = (F.col("order_id") == "o02") & (F.col("payment_sequential") == 1)
    raw.where(~late).coalesce(1).write.mode("append").parquet(landing)

    def run():
        curated.run_to_end(
            curated.start_curated_payments_stream(stream_of(spark, PAYMENTS, landing), wh.clean("payments"),
                                                  wh.state("payments")),
            curated.start_payment_totals_stream(stream_of(spark, PAYMENTS, landing), wh.model("payment_totals"),
                                                wh.state("payment_totals")))

    run()
    run()  # a restart with nothing new adds nothing
    raw.where(late).coalesce(1).write.mode("append").parquet(landing)
    run()
    assert rows(read_stored(spark, "payments", wh.clean("payments"))) == rows(cleaning.curate_payments(raw))
    totals = read_stored(spark, "payment_totals", wh.model("payment_totals"))
    assert rows(totals) == rows(modeling.payment_totals(cleaning.curate_payments(raw)))
    assert {r.order_id: r.principal_payment_type for r in totals.collect()}["o02"] == "voucher"


def test_item_totals_stream(spark, wh):
    raw = fixture_tables(spark)[ITEMS]
    landing = wh.path("landing", ITEMS)
    land_in_parts(spark, raw, landing, 4)
    curated.run_to_end(curated.start_item_totals_stream(stream_of(spark, ITEMS, landing), wh.clean("items"),
                                                        wh.model("item_totals"), wh.state("items")))
    assert rows(read_stored(spark, "item_totals", wh.model("item_totals"))) == \
        rows(modeling.item_totals(cleaning.curate_items(raw)))
