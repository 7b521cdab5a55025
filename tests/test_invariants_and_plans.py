"""Laws every result keeps, physical-plan shape, and failure behaviour."""

from __future__ import annotations

import re
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from table_checks import data_dir
from fixture_rows import fixture_tables, write_fixture
from salesmart import jobs
from salesmart.functions.expressions import calendar_date, to_money
from salesmart.operators import cleaning, modeling, reports
from salesmart.operators.keys import with_dense_position
from salesmart.plans import refresh
from salesmart.sources import csv
from salesmart.sources.raw import MissingTableError, raw_paths, read_raw_tables, schema_report
from salesmart.sources.storage import Warehouse, read_if_stored


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd")


def test_mart_order_ids_unique_and_buckets_add_up(spark, odd):
    mart = jobs.sales_mart(spark, odd).cache()
    total = mart.count()
    assert mart.select("order_id").distinct().count() == total
    buckets = jobs.orders_by_value_bucket(spark, odd).agg(F.sum("order_count")).collect()[0][0]
    assert buckets == jobs.total_orders(spark, odd).collect()[0][0] == total
    mart.unpersist()


def test_dimension_keys_are_dense(spark, odd):
    for dim, key, nat in ((jobs.customer_dimension, "customer_key", "customer_id"),
                          (jobs.order_dimension, "order_key", "order_id")):
        rows = dim(spark, odd).select(nat, key).collect()
        keys = sorted(r[1] for r in rows)
        assert keys == list(range(1, len(rows) + 1))
        assert [r[0] for r in sorted(rows, key=lambda r: r[1])] == sorted(r[0] for r in rows)


def test_dense_position_does_not_depend_on_input_partitioning(spark, odd):
    items = jobs.curated_items(spark, odd)
    a = with_dense_position(items.repartition(7), ["order_id", "order_item_id"], "seq")
    b = with_dense_position(items.coalesce(1), ["order_id", "order_item_id"], "seq")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_dense_position_across_many_partitions(spark, odd):
    items = jobs.curated_items(spark, odd)
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions",
                                          "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "61")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        rows = with_dense_position(items, ["order_id", "order_item_id"], "seq").collect()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    ordered = sorted(rows, key=lambda r: (r.order_id, r.order_item_id))
    assert [r.seq for r in ordered] == list(range(1, len(rows) + 1))


def test_survivors_do_not_depend_on_row_order(spark, odd):
    raw = read_raw_tables(spark, odd)["shop_orders"]
    a = cleaning.curate_orders(raw.repartition(5))
    b = cleaning.curate_orders(raw.orderBy(F.rand(7)))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_kpi_laws(spark, odd):
    kpis = jobs.sales_kpis(spark, odd).collect()[0]
    by_year = jobs.kpis_by_year(spark, odd).agg(F.sum("total_revenue"), F.sum("total_orders")).collect()[0]
    assert (by_year[0], by_year[1]) == (kpis.total_revenue, kpis.total_orders)
    per_type = {r.principal_payment_type: r for r in jobs.kpis_by_payment_type(spark, odd).collect()}
    one = jobs.sales_kpis_filtered(spark, odd, statuses=(), payment_types=("boleto",)).collect()[0]
    assert tuple(per_type["boleto"])[1:] == tuple(one)


def test_monthly_series_of_latest_year_matches_all_years(spark, odd):
    latest = jobs.monthly_revenue(spark, odd).collect()
    year = jobs.mart_with_calendar(spark, odd).agg(F.max("year")).collect()[0][0]
    all_years = jobs.monthly_revenue_all_years(spark, odd).where(F.col("year") == year).drop("year")
    assert sorted(map(tuple, latest)) == sorted(map(tuple, all_years.collect()))


def test_approximate_counts_within_two_percent(spark, odd):
    exact = {r.order_value_bucket: r.order_count for r in jobs.orders_by_value_bucket(spark, odd).collect()}
    approx = {r.order_value_bucket: r.approx_orders
              for r in jobs.approximate_orders_by_value_bucket(spark, odd).collect()}
    assert set(exact) == set(approx)
    for bucket, n in exact.items():
        assert abs(approx[bucket] - n) <= 0.02 * n
    total = jobs.approximate_total_orders(spark, odd).collect()[0][0]
    assert abs(total - sum(exact.values())) <= 0.02 * sum(exact.values())


def test_approximate_count_of_empty_mart_is_zero(spark, odd):
    empty = jobs.sales_mart(spark, odd).limit(0)
    assert reports.approximate_orders(empty).collect()[0][0] == 0.0


def test_money_and_date_edges(spark):
    df = spark.createDataFrame(
        [(1.005, "2018-03-04 10:00:00"), (0.004, "bad date"), (float("nan"), None), (1e12, "2018-13-40"),
         (-2.675, "2020-02-29")], "x double, t string")
    rows = df.select(to_money("x").alias("m"), calendar_date("t").alias("d")).collect()
    assert [r.m for r in rows] == [D("1.01"), D("0.00"), None, None, D("-2.68")]
    assert [str(r.d) if r.d else None for r in rows] == ["2018-03-04", None, None, None, "2020-02-29"]


def test_plans_stay_in_the_jvm_and_push_filters(spark, odd):
    plan = jobs.sales_mart(spark, odd)._jdf.queryExecution().executedPlan().toString()
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan
    items = jobs.curated_items(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in items
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(order_item_id), IsNotNull(seller_id)" in items


def test_dimension_numbering_has_no_single_partition_window(spark, odd):
    plan = jobs.customer_dimension(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "SinglePartition" not in plan


def test_unreadable_source_is_named(spark):
    folder = tempfile.mkdtemp(prefix="salesmart-corrupt-")
    write_fixture(spark, f"{folder}/raw")
    # A deliberately corrupted file, made up for this test: text where Parquet is expected.
    bad = f"{folder}/bad_items.parquet"
    with open(bad, "w") as fh:
        fh.write("not parquet at all")
    paths = raw_paths(f"{folder}/raw")
    paths["order_items"] = bad
    with pytest.raises(MissingTableError, match="order_items"):
        refresh.ingest_raw_tables(spark, paths, Warehouse(f"{folder}/warehouse"))


def test_top_k_is_limited_before_the_shuffle(spark, odd):
    plan = jobs.top_states(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan or "TakeOrderedAndProject" in plan


def test_missing_table_is_named(spark, odd):
    folder = tempfile.mkdtemp(prefix="salesmart-missing-")
    paths = raw_paths(odd)
    paths["order_payments"] = f"{folder}/order_payments.parquet"
    with pytest.raises(MissingTableError, match="order_payments"):
        read_raw_tables(spark, paths)


def test_refresh_publishes_nothing_when_an_input_is_missing(spark, odd):
    folder = tempfile.mkdtemp(prefix="salesmart-missing-")
    paths = raw_paths(odd)
    paths["shop_customers"] = f"{folder}/nothing-here"
    wh = Warehouse(f"{folder}/warehouse")
    with pytest.raises(MissingTableError, match="shop_customers"):
        refresh.refresh_warehouse(spark, paths, wh)
    assert read_if_stored(spark, wh.published_mart()) is None
    assert read_if_stored(spark, wh.raw("shop_orders")) is None


def test_empty_input_gives_one_row_of_zeros(spark):
    tables = {k: v.limit(0) for k, v in fixture_tables(spark).items()}
    orders = modeling.order_dimension(cleaning.curate_orders(tables["shop_orders"]))
    customers = modeling.customer_dimension(cleaning.curate_customers(tables["shop_customers"]))
    mart = modeling.sales_mart(orders, customers, modeling.item_totals(cleaning.curate_items(tables["order_items"])),
                               modeling.payment_totals(cleaning.curate_payments(tables["order_payments"])))
    assert [tuple(r) for r in reports.headline_figures(mart).collect()] == [(D("0.00"), 0, D("0.00"), 0.0)]


def test_csv_round_trip_keeps_every_row(spark):
    folder = tempfile.mkdtemp(prefix="salesmart-csv-")
    write_fixture(spark, f"{folder}/raw")
    wh = Warehouse(f"{folder}/warehouse")
    paths = {}
    for name, df in fixture_tables(spark).items():
        paths[name] = f"{folder}/csv/{name}"
        csv.write_csv_table(df, paths[name])
    counts = {r.table_name: (r.row_count, r.column_count) for r in csv.ingest_csv_tables(spark, paths, wh).collect()}
    assert counts == {"shop_customers": (11, 5), "shop_orders": (16, 8), "order_items": (16, 7),
                      "order_payments": (17, 5)}
    paths["order_items"] = f"{folder}/csv/absent"
    with pytest.raises(MissingTableError, match="order_items"):
        csv.ingest_csv_tables(spark, paths, wh)


def test_schema_validation_flags_missing_and_retyped_columns(spark):
    folder = tempfile.mkdtemp(prefix="salesmart-schema-")
    write_fixture(spark, folder)
    tables = fixture_tables(spark)
    tables["shop_orders"].drop("order_status").write.mode("overwrite").parquet(f"{folder}/shop_orders.parquet")
    (tables["order_items"].withColumn("price", F.col("price").cast("string"))
        .write.mode("overwrite").parquet(f"{folder}/order_items.parquet"))
    report = {(t, c): (p, ok) for t, c, p, ok in schema_report(spark, folder)}
    assert report[("shop_orders", "order_status")] == (False, False)
    assert report[("order_items", "price")] == (True, False)
    assert report[("order_items", "order_id")] == (True, True)


def test_csv_keeps_rows_whose_text_has_commas_quotes_and_line_breaks(spark):
    folder = tempfile.mkdtemp(prefix="salesmart-csv-text-")
    # Made-up customer records with awkward city names.
    rows = [("c1", "u1", "01001", 'sao "paulo", centro', "SP"),
            ("c2", "u2", "02002", "rio\nde janeiro", "RJ"),
            ("c3", "u3", None, "", None)]
    tables = fixture_tables(spark)
    tables["shop_customers"] = spark.createDataFrame(rows, tables["shop_customers"].schema)
    paths = {}
    for name, df in tables.items():
        paths[name] = f"{folder}/csv/{name}"
        csv.write_csv_table(df, paths[name])
    counts = {r.table_name: r.row_count
              for r in csv.ingest_csv_tables(spark, paths, Warehouse(f"{folder}/wh")).collect()}
    assert counts["shop_customers"] == 3
    back = {r.customer_id: r.customer_city
            for r in spark.read.parquet(f"{folder}/wh/raw/shop_customers").collect()}
    assert back["c1"] == 'sao "paulo", centro' and back["c2"] == "rio\nde janeiro"


def test_one_year_of_the_published_mart_reads_only_its_folder(spark, odd):
    wh = Warehouse(tempfile.mkdtemp(prefix="salesmart-published-"))
    refresh.publish_mart(spark, jobs.sales_mart(spark, odd), wh.published_mart())
    one_year = refresh.read_published_mart(spark, wh.published_mart(), 2021)
    plan = one_year._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan
    assert {r.year for r in one_year.select("year").distinct().collect()} <= {2021}


def test_concurrent_layer_raises_the_failure():
    def fails():
        raise MissingTableError("order_items", "/nowhere")

    with pytest.raises(MissingTableError, match="order_items"):
        refresh.run_together([lambda: 1, fails, lambda: 3])
    assert refresh.run_together([lambda: 1, lambda: 2]) == [1, 2]


def test_order_level_joins_reuse_the_aggregates_partitioning(spark, odd):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = jobs.report_mart(spark, odd)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    by_order = re.findall(r"Exchange hashpartitioning\(order_id#\d+, \d+\)", plan)
    by_customer = re.findall(r"Exchange hashpartitioning\(customer_id#\d+, \d+\)", plan)
    # Line totals, payment totals and the order dedup each shuffle once by order_id;
    # the joins between them add none. Customers and the joined orders meet by customer_id.
    assert len(by_order) == 3
    assert len(by_customer) == 2
