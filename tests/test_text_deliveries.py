"""Delimited text through to the mart, stored single tables, and missing columns."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from fixture_rows import fixture_tables, write_fixture
from salesmart import jobs
from salesmart.plans import refresh
from salesmart.sources import csv
from salesmart.sources.raw import RAW_SCHEMAS, SchemaMismatchError, read_raw_tables
from salesmart.sources.storage import Warehouse


def rows(df):
    return sorted(df.collect(), key=str)


@pytest.fixture(scope="module")
def delivery(spark):
    folder = tempfile.mkdtemp(prefix="salesmart-text-")
    write_fixture(spark, f"{folder}/raw")
    paths = {}
    for name, df in fixture_tables(spark).items():
        paths[name] = f"{folder}/csv/{name}"
        csv.write_csv_table(df, paths[name], "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return folder, paths


def test_mart_from_text_equals_mart_from_parquet(spark, delivery):
    folder, paths = delivery
    expected = rows(refresh.refresh_warehouse(spark, f"{folder}/raw", Warehouse(f"{folder}/one")))
    declared = refresh.refresh_warehouse_from_csv(spark, paths, Warehouse(f"{folder}/two"), RAW_SCHEMAS)
    assert rows(declared) == expected
    inferred = refresh.refresh_warehouse_from_csv(spark, paths, Warehouse(f"{folder}/three"))
    assert [r.order_id for r in rows(inferred)] == [r.order_id for r in expected]


def test_text_keeps_white_space_and_empty_values(spark):
    folder = tempfile.mkdtemp(prefix="salesmart-space-")
    # Made-up customers with white space around values, empty text and a missing value.
    made = spark.createDataFrame([(" c1", "u1 ", "01001", "", None), ("c2", "u2", " ", "a\r\nb", "SP")],
                                 RAW_SCHEMAS["shop_customers"])
    csv.write_csv_table(made, f"{folder}/customers")
    back = csv.read_csv_table(spark, "shop_customers", f"{folder}/customers", RAW_SCHEMAS["shop_customers"])
    assert rows(back) == rows(made)


def test_a_missing_column_stops_every_layer(spark, delivery):
    folder = tempfile.mkdtemp(prefix="salesmart-lacking-")
    write_fixture(spark, folder)
    orders = fixture_tables(spark)["shop_orders"].drop("order_status")
    orders.write.mode("overwrite").parquet(f"{folder}/shop_orders.parquet")
    for job in (jobs.cleaning_audit, jobs.silver_refresh, jobs.refresh_warehouse, jobs.stored_orders):
        with pytest.raises(SchemaMismatchError, match="shop_orders.order_status"):
            job(spark, folder)
    csv.write_csv_table(orders, f"{folder}/orders")
    with pytest.raises(SchemaMismatchError, match="shop_orders.order_status"):
        csv.ingest_csv_tables(spark, delivery[1] | {"shop_orders": f"{folder}/orders"}, Warehouse(f"{folder}/wh"))


def test_single_tables_are_stored_and_replaced(spark, delivery):
    wh, source = Warehouse(tempfile.mkdtemp(prefix="salesmart-single-")), f"{delivery[0]}/raw"
    for job, lazy, path in ((jobs.stored_orders, jobs.curated_orders, wh.clean("orders")),
                            (jobs.stored_customer_dimension, jobs.customer_dimension, wh.model("customer_dimension"))):
        job(spark, source, wh)
        assert rows(job(spark, source, wh)) == rows(lazy(spark, source)) == rows(spark.read.parquet(path))


def test_rejects_name_their_table(spark, delivery):
    wh = Warehouse(tempfile.mkdtemp(prefix="salesmart-rejects-"))
    refresh.store_rejects(spark, read_raw_tables(spark, f"{delivery[0]}/raw"), wh)
    assert {r.table_name for r in spark.read.parquet(wh.rejects("shop_orders")).collect()} == {"shop_orders"}


def test_columns_are_found_by_name_and_a_missing_one_is_named(spark):
    folder = tempfile.mkdtemp(prefix="salesmart-moved-")
    orders = fixture_tables(spark)["shop_orders"]
    moved = orders.select(F.lit("x").alias("extra"), *reversed(orders.columns))
    csv.write_csv_table(moved, f"{folder}/moved", "yyyy-MM-dd HH:mm:ss.SSSSSS")
    schema = RAW_SCHEMAS["shop_orders"]
    for multi_line in (None, True, False):
        assert rows(csv.read_csv_table(spark, "shop_orders", f"{folder}/moved", schema, multi_line)) == rows(orders)
    csv.write_csv_table(orders.drop("order_status"), f"{folder}/lacking")
    with pytest.raises(SchemaMismatchError, match="shop_orders.order_status"):
        csv.read_csv_table(spark, "shop_orders", f"{folder}/lacking", schema)
    # Another file of the same table with other columns stops the job instead of shifting values.
    orders.coalesce(1).write.mode("append").options(**csv.CSV_OPTIONS).csv(f"{folder}/moved")
    with pytest.raises(Exception, match="CSV header"):
        csv.read_csv_table(spark, "shop_orders", f"{folder}/moved", schema).collect()


def test_only_values_across_lines_keep_a_file_in_one_task(spark):
    folder = tempfile.mkdtemp(prefix="salesmart-lines-")
    plain = spark.range(40_000).selectExpr("CAST(id AS STRING) customer_id", "'say \"hi\", twice' customer_city")
    broken = plain.limit(5).withColumn("customer_city", F.lit("two\nlines"))
    for name, df, tasks in (("plain", plain, 2), ("broken", plain.unionByName(broken), 1)):
        csv.write_csv_table(df.coalesce(1), f"{folder}/{name}")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "700k")
        try:
            read = csv.read_csv_table(spark, "shop_customers", f"{folder}/{name}", df.schema)
            assert read.rdd.getNumPartitions() >= tasks and (tasks > 1 or read.rdd.getNumPartitions() == 1)
            assert read.exceptAll(df).isEmpty() and read.count() == df.count()
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
