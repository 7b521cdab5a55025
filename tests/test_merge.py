"""Merging later deliveries gives what a full refresh over all deliveries gives."""

from __future__ import annotations

import os
import tempfile
from functools import reduce

import pytest
from pyspark.sql import functions as F

from fixture_rows import fixture_tables
from table_checks import data_dir
from salesmart.operators import cleaning, modeling
from salesmart.plans import erase, merge, refresh
from salesmart.sources import loads
from salesmart.sources import raw as rawsrc
from salesmart.sources import storage
from salesmart.sources.storage import Warehouse, read_stored, replace_keys

SPLIT = {rawsrc.ORDERS: "order_id", rawsrc.ITEMS: "order_id", rawsrc.PAYMENTS: "order_id",
         rawsrc.CUSTOMERS: "customer_id"}


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def raw(spark):
    return rawsrc.read_raw_tables(spark, data_dir("odd"))


@pytest.fixture(scope="module")
def full_mart(spark, raw):
    wh = Warehouse(tempfile.mkdtemp(prefix="salesmart-full-"))
    merge.load_first_delivery(spark, wh, raw)
    return rows(refresh.read_published_mart(spark, wh.published_mart()).select(*modeling.MART_COLUMNS))


def split(raw, first_chars):
    def first(t):
        c = F.col(SPLIT[t])
        return c.isNull() | F.substring(c, 1, 1).isin(list(first_chars))
    return ({t: df.where(first(t)) for t, df in raw.items()},
            {t: df.where(~first(t)) for t, df in raw.items()})


@pytest.mark.parametrize("first_chars", ["01234567", "0123456789abc", "f"])
def test_merge_equals_full_refresh(spark, raw, full_mart, first_chars):
    wh = Warehouse(tempfile.mkdtemp(prefix="salesmart-merge-"))
    first, second = split(raw, first_chars)
    merge.load_first_delivery(spark, wh, first)
    merge.merge_delivery(spark, wh, second, "second")
    merged = rows(refresh.read_published_mart(spark, wh.published_mart()).select(*modeling.MART_COLUMNS))
    assert merged == full_mart
    audit = {r.table_name: r.rows_before for r in read_stored(spark, "audit", wh.audit()).collect()}
    assert audit == {t: df.count() for t, df in raw.items()}


def test_merging_a_delivery_twice_changes_nothing(spark, raw, full_mart):
    wh = Warehouse(tempfile.mkdtemp(prefix="salesmart-twice-"))
    first, second = split(raw, "01234567")
    merge.load_first_delivery(spark, wh, first)
    merge.merge_delivery(spark, wh, second, "second")
    merge.merge_delivery(spark, wh, second, "second")
    merged = rows(refresh.read_published_mart(spark, wh.published_mart()).select(*modeling.MART_COLUMNS))
    assert merged == full_mart


def test_dimension_merge_renumbers_keys(spark, raw):
    wh = Warehouse(tempfile.mkdtemp(prefix="salesmart-dim-"))
    first, second = split({rawsrc.CUSTOMERS: raw[rawsrc.CUSTOMERS]}, "01234567")
    merge.load_first_delivery(spark, wh, first)
    merge.merge_delivery(spark, wh, second, "late")
    want = modeling.customer_dimension(cleaning.curate_customers(raw[rawsrc.CUSTOMERS]))
    assert rows(read_stored(spark, "customer_dimension", wh.model("customer_dimension"))) == rows(want)


def _bucket_files(path):
    return {d: sorted(os.listdir(os.path.join(path, d))) for d in os.listdir(path) if d.startswith("__bucket=")}


def test_bucketed_merge_rewrites_only_touched_buckets(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="salesmart-buckets-"), "t")
    rows = spark.createDataFrame([(f"k{i}", i) for i in range(200)], "k string, v int")
    replace_keys(spark, path, ["k"], rows, rows, buckets=8)
    before = _bucket_files(path)
    change = spark.createDataFrame([("k5", -1), ("new", 7)], "k string, v int")
    replace_keys(spark, path, ["k"], change, change, buckets=8)
    after = _bucket_files(path)
    touched = {f"__bucket={r[0]}" for r in change.selectExpr("pmod(xxhash64(k), 8)").collect()}
    for folder, files in before.items():
        if folder not in touched:
            assert after[folder] == files
    want = {f"k{i}": i for i in range(200)} | {"k5": -1, "new": 7}
    assert {r.k: r.v for r in read_stored(spark, "t", path).collect()} == want


def test_bucketed_merge_drops_a_bucket_that_empties(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="salesmart-buckets-"), "t")
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "k string, v int")
    replace_keys(spark, path, ["k"], rows, rows, buckets=64)
    gone = spark.createDataFrame([("a",)], "k string")
    replace_keys(spark, path, ["k"], gone, rows.limit(0), buckets=64)
    assert {r.k: r.v for r in read_stored(spark, "t", path).collect()} == {"b": 2, "c": 3}
    replace_keys(spark, path, ["k"], gone, rows.limit(0), buckets=64)
    assert {r.k: r.v for r in read_stored(spark, "t", path).collect()} == {"b": 2, "c": 3}


def test_merge_stopped_while_writing_loses_nothing(spark, monkeypatch):
    path = os.path.join(tempfile.mkdtemp(prefix="salesmart-stop-"), "t")
    first = spark.range(50).selectExpr("id k", "'old' v")
    replace_keys(spark, path, ["k"], first, first)
    change = spark.range(45, 60).selectExpr("id k", "'new' v")
    notes = []

    def stop(session, where, row, note=storage._note):
        if row["done"]:
            notes.append(row)
            session.range(0).selectExpr("id k", "'' v").write.mode("overwrite").parquet(where)  # the table is half gone
            raise RuntimeError("stopped")
        note(session, where, row)

    with monkeypatch.context() as patch:
        patch.setattr(storage, "_note", stop)
        with pytest.raises(RuntimeError):
            replace_keys(spark, path, ["k"], change, change)
    assert notes
    replace_keys(spark, path, ["k"], change, change)
    want = [(i, "old" if i < 45 else "new") for i in range(60)]
    assert rows(read_stored(spark, "t", path)) == want


def test_bucket_count_of_a_stored_table_is_kept(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="salesmart-count-"), "t")
    first = spark.range(200).selectExpr("id k", "0 v")
    replace_keys(spark, path, ["k"], first, first, buckets=8)
    change = spark.range(3).selectExpr("id k", "1 v")
    replace_keys(spark, path, ["k"], change, change, buckets=16)
    replace_keys(spark, path, ["k"], change, change)
    assert rows(read_stored(spark, "t", path)) == [(i, int(i < 3)) for i in range(200)]


def test_full_refresh_takes_in_earlier_deliveries(spark, raw):
    wh = Warehouse(tempfile.mkdtemp(prefix="salesmart-again-"))
    first, second = split(raw, "01234567")
    merge.load_first_delivery(spark, wh, first)
    merge.merge_delivery(spark, wh, second, "second")
    source = tempfile.mkdtemp(prefix="salesmart-all-")
    for name, df in raw.items():
        df.write.parquet(f"{source}/{name}.parquet")
    mart = rows(refresh.refresh_warehouse(spark, source, wh))
    rejected = raw[rawsrc.PAYMENTS].where("payment_value <= 0").limit(3)
    merge.merge_delivery(spark, wh, {rawsrc.PAYMENTS: rejected}, "third")
    assert rows(refresh.read_published_mart(spark, wh.published_mart())) == mart


def test_an_empty_mart_is_published_and_calendar_keeps_the_stored_year(spark, raw):
    wh = Warehouse(tempfile.mkdtemp(prefix="salesmart-none-"))
    merge.load_first_delivery(spark, wh, raw)
    mart = refresh.read_published_mart(spark, wh.published_mart())
    assert modeling.with_calendar(mart).columns == [*mart.columns, "month", "month_name"]
    path = os.path.join(tempfile.mkdtemp(prefix="salesmart-none-"), "mart")
    assert refresh.publish_mart(spark, mart.drop("year").limit(0), path).count() == 0


LAYERS = {"clean": ("orders", "items", "payments", "customers"), "rejects": rawsrc.RAW_TABLES, "audit": ("cleaning_audit",),
          "model": ("customer_dimension", "order_dimension", "item_fact", "payment_fact")}


def stored_tables(spark, wh):
    """Every stored table of a warehouse, raw rows of all deliveries together."""
    tables = {(layer, t): read_stored(spark, t, wh.path(layer, t)) for layer, names in LAYERS.items() for t in names}
    tables |= {("raw", t): df for t, df in loads.all_raw_tables(spark, wh).items()}
    tables["mart"] = refresh.read_published_mart(spark, wh.published_mart())
    return {name: sorted((tuple(r[c] for c in sorted(df.columns)) for r in df.collect()), key=str) for name, df in tables.items()}


def source_of(tables):
    folder = tempfile.mkdtemp(prefix="salesmart-source-")
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def fresh_warehouse(spark, tables, label="fresh"):
    wh = Warehouse(tempfile.mkdtemp(prefix=f"salesmart-{label}-"))
    refresh.refresh_warehouse(spark, source_of(tables), wh)
    merge.store_rejects(spark, wh)
    return wh


@pytest.fixture(scope="module")
def small(spark):
    """Made-up tables and two deliveries of them; rows of one key fall into both."""
    tables = fixture_tables(spark)
    parts = {t: df.withColumn("part", F.abs(F.xxhash64(*df.columns)) % 2) for t, df in tables.items()}
    return tables, *({t: df.where(F.col("part") == i).drop("part") for t, df in parts.items()} for i in (0, 1))


@pytest.fixture(scope="module")
def want(spark, small):
    return stored_tables(spark, fresh_warehouse(spark, small[0]))


@pytest.mark.parametrize("steps", ["MSGMRMS"])
def test_no_order_of_merges_and_refreshes_changes_a_table(spark, small, want, steps):
    everything, first, second = small
    wh = fresh_warehouse(spark, first, "steps")
    merge.merge_delivery(spark, wh, second, "second")
    source = source_of(everything)
    for step in steps:
        {"M": lambda: merge.merge_delivery(spark, wh, second, "second"), "S": lambda: refresh.silver_refresh(spark, wh),
         "G": lambda: refresh.gold_refresh(spark, wh), "R": lambda: refresh.refresh_warehouse(spark, source, wh)}[step]()
    assert stored_tables(spark, wh) == want


def test_a_corrected_delivery_leaves_no_trace_of_the_faulty_one(spark, small, want):
    _, first, second = small
    wh = fresh_warehouse(spark, first, "corrected")
    # A faulty version, made up for the test: rows of other keys, each one twice.
    wrong = {t: df.unionByName(df).withColumn(SPLIT[t], F.concat(F.lit("0"), SPLIT[t])) for t, df in second.items()}
    merge.merge_delivery(spark, wh, wrong, "second")
    assert stored_tables(spark, wh) != want
    merge.merge_delivery(spark, wh, second, "second")
    assert stored_tables(spark, wh) == want
    refresh.ingest_raw_tables(spark, source_of(small[0]), wh)
    with pytest.raises(merge.ContainedDelivery, match="second"):
        merge.merge_delivery(spark, wh, wrong, "second")


def test_a_stopped_merge_is_finished_by_merging_again(spark, small, want, monkeypatch):
    _, first, second = small
    wh = fresh_warehouse(spark, first, "stopped")
    before = rows(refresh.read_published_mart(spark, wh.published_mart()))
    for step in ("_reclean", "write_audit", "update_mart"):
        with monkeypatch.context() as patch:
            patch.setattr(merge, step, lambda *a, **k: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                merge.merge_delivery(spark, wh, second, "second")
        assert rows(refresh.read_published_mart(spark, wh.published_mart())) == before
    merge.merge_delivery(spark, wh, second, "second")
    assert stored_tables(spark, wh) == want


def test_a_first_delivery_starts_a_used_warehouse_anew(spark, small, want):
    _, first, second = small
    wh = fresh_warehouse(spark, first, "anew")
    merge.merge_delivery(spark, wh, second, "second")
    merge.load_first_delivery(spark, wh, first)
    audit = {r.table_name: r.rows_before for r in read_stored(spark, "audit", wh.audit()).collect()}
    assert audit == {t: df.count() for t, df in first.items()}
    merge.merge_delivery(spark, wh, second, "second")
    assert stored_tables(spark, wh) == want


def test_a_stopped_full_load_is_named(spark, small):
    wh = fresh_warehouse(spark, small[1], "half")
    with pytest.raises(ZeroDivisionError), loads.full_load(spark, wh, rawsrc.RAW_TABLES):
        1 / 0
    with pytest.raises(loads.UnfinishedLoad, match="shop_orders"):
        refresh.silver_refresh(spark, wh)


def test_erased_persons_leave_every_table_and_file(spark, small):
    everything, first, second = small
    wh = fresh_warehouse(spark, first, "erase")
    merge.merge_delivery(spark, wh, second, "second")
    persons = everything[rawsrc.CUSTOMERS].select("customer_unique_id").distinct().orderBy("customer_unique_id").limit(3)
    gone = {r[0] for r in everything[rawsrc.CUSTOMERS].join(persons, "customer_unique_id").select("customer_id").collect()}
    orders = {r[0] for r in everything[rawsrc.ORDERS].where(F.col("customer_id").isin(list(gone))).select("order_id").collect()}
    left = {t: reduce(lambda d, c: d.where(F.coalesce(~F.col(c[0]).isin(list(c[1])), F.lit(True))),
                      [c for c in (("customer_id", gone), ("order_id", orders)) if c[0] in df.columns], df)
            for t, df in everything.items()}
    counts = erase.erase_persons(spark, wh, persons).collect()
    assert {r.table_name: r.rows_erased for r in counts if r.layer == "raw"} == {
        t: everything[t].count() - df.count() for t, df in left.items()}
    want = stored_tables(spark, fresh_warehouse(spark, left))
    assert stored_tables(spark, wh) == want
    assert not any(r.rows_erased for r in erase.erase_persons(spark, wh, persons).collect())
    merge.merge_delivery(spark, wh, second, "second")  # the same delivery again does not bring them back
    refresh.silver_refresh(spark, wh)
    refresh.gold_refresh(spark, wh)
    assert stored_tables(spark, wh) == want
    for folder, _, files in os.walk(wh.root):
        if any(f.endswith(".parquet") for f in files):
            stored = spark.read.parquet(*[os.path.join(folder, f) for f in files if f.endswith(".parquet")])
            for name, ids in (("customer_id", gone), ("order_id", orders)):
                assert name not in stored.columns or stored.where(F.col(name).isin(list(ids))).isEmpty(), folder


def test_a_merge_stores_new_rows_once_and_builds_the_whole_mart(spark, small, want, monkeypatch):
    _, first, second = small
    wh = fresh_warehouse(spark, first, "once")
    published = refresh.read_published_mart(spark, wh.published_mart()).drop("year")
    refresh.publish_mart(spark, published.limit(0), wh.published_mart())  # orders of the first delivery are missing
    monkeypatch.setattr(loads, "stage_folder", lambda *a: pytest.fail("the rows of a new delivery were staged"))
    merge.merge_delivery(spark, wh, second, "second")
    assert stored_tables(spark, wh) == want


def test_a_stopped_copy_of_a_clean_table_is_finished_without_staged_rows(spark, small, want, monkeypatch):
    _, first, second = small
    wh = fresh_warehouse(spark, first, "copied")

    def stop(session, where, row, note=storage._note):
        if row["done"] and where == wh.clean("orders"):
            session.range(0).write.mode("overwrite").parquet(where)  # the table is half gone
            raise RuntimeError("stopped")
        note(session, where, row)

    def stage(df, label, write=storage.stage_folder):
        assert "table_name" in df.columns, "only rejected rows may be staged"
        return write(df, label)

    monkeypatch.setattr(storage, "stage_folder", stage)
    with monkeypatch.context() as patch:
        patch.setattr(storage, "_note", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            merge.merge_delivery(spark, wh, second, "second")
    assert sorted((tuple(r[c] for c in sorted(r.asDict())) for r in read_stored(spark, "orders", wh.clean("orders")).collect()),
                  key=str) == want["clean", "orders"]
    merge.merge_delivery(spark, wh, second, "second")
    assert stored_tables(spark, wh) == want


def test_a_delivery_that_comes_again_is_compared_before_it_is_stored(spark, small, monkeypatch):
    _, first, second = small
    wh = fresh_warehouse(spark, first, "known")
    merge.merge_delivery(spark, wh, second, "second")
    monkeypatch.setattr(loads, "store_delivery", lambda *a: pytest.fail("a known delivery was stored"))
    merge.merge_delivery(spark, wh, second, "second")
