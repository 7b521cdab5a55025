"""Layer jobs: raw copy, cleaning, modelling and publication of the mart.

Each layer reads the stored output of the previous one, so a layer can be
re-run on its own. Inputs are all resolved before anything is written: a
missing table stops the job with an error naming it and publishes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.expressions import plain_id_sql, short_id_sql, with_id_form
from salesmart.operators import cleaning, modeling
from salesmart.operators.keys import temporary_copies
from salesmart.sources import csv, loads
from salesmart.sources import raw as rawsrc
from salesmart.sources.storage import (CLEAN_FOR_RAW, Warehouse, overwrite, overwrite_counted, publish,
                                       read_if_stored, read_published, read_stored)

AUDIT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_before", T.LongType()),
    T.StructField("rows_after", T.LongType()),
    T.StructField("rows_removed", T.LongType()),
])

MOVED_IDS = ("order_id", "customer_id", "customer_unique_id")

CURATORS = {
    rawsrc.ORDERS: cleaning.curate_orders,
    rawsrc.ITEMS: cleaning.curate_items,
    rawsrc.PAYMENTS: cleaning.curate_payments,
    rawsrc.CUSTOMERS: cleaning.curate_customers,
}


def run_together(tasks: Sequence[Callable[[], object]]) -> list:
    """Run independent Spark actions at the same time and return their results.

    Each table of a layer is its own job; submitting them from separate
    threads lets Spark schedule their tasks side by side instead of leaving
    cores idle between small jobs. The first failure is raised.
    """
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [pool.submit(copy_context().run, t) for t in tasks]
        return [f.result() for f in futures]


def ingest_raw_tables(spark: SparkSession, sources: Mapping[str, str] | str,
                      warehouse: Warehouse) -> DataFrame:
    """Copy the four raw tables, read with their declared types, into ``raw/``.

    The sources hold every row so far: deliveries merged earlier do not count
    beside them any more. Returns (table_name, row_count), counted while writing.
    """
    tables = rawsrc.read_raw_tables(spark, sources)

    def copy(name: str):
        try:
            return name, overwrite_counted(tables[name], warehouse.raw(name))
        except Exception as exc:  # a corrupt or vanished source file surfaces while copying
            raise rawsrc.MissingTableError(name, str(sources) if isinstance(sources, str) else sources[name],
                                           exc) from exc

    with loads.full_load(spark, warehouse, list(tables)) as rows:
        counts = run_together([lambda n=name: copy(n) for name in tables])
        rows.update(counts)
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def clean_raw_tables(spark: SparkSession, raw_tables: Mapping[str, DataFrame], warehouse: Warehouse,
                     rows_before: Mapping[str, int] | None = None) -> DataFrame:
    """Clean each raw table, store it under ``clean/`` and record the audit.

    rows_after is counted while the clean table is written, so the audit always
    describes the stored tables; raw rows are counted unless ``rows_before`` has them.
    """
    def clean(name: str):
        after = overwrite_counted(cleaning.curate_stored(raw_tables[name], cleaning.RULES[name]), warehouse.clean(CLEAN_FOR_RAW[name]))
        before = rows_before[name] if rows_before else raw_tables[name].count()
        return name, before, after

    return store_audit(spark, warehouse, run_together([lambda n=name: clean(n) for name in rawsrc.RAW_TABLES]))


def store_audit(spark: SparkSession, warehouse: Warehouse, counts: Sequence[tuple[str, int, int]]) -> DataFrame:
    """Store the cleaning audit, given (table, raw rows, clean rows)."""
    audit = spark.createDataFrame([(name, before, after, before - after) for name, before, after in counts], AUDIT_SCHEMA)
    overwrite(audit.coalesce(1), warehouse.audit())
    return read_stored(spark, "cleaning_audit", warehouse.audit())


def store_rejects(spark: SparkSession, raw_tables: Mapping[str, DataFrame], warehouse: Warehouse) -> DataFrame:
    """Store every raw row that cleaning removes, with its table and reason; returns counts per table and reason."""
    counts = []
    for name in rawsrc.RAW_TABLES:
        rejected = cleaning.rejected_rows(raw_tables[name], cleaning.RULES[name])
        overwrite(rejected.withColumn("table_name", F.lit(name)), warehouse.rejects(name))
        counts.append(cleaning.rejection_counts(read_stored(spark, name, warehouse.rejects(name)), name))
    return reduce(DataFrame.unionByName, counts)


def silver_refresh(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Clean all stored raw rows, those of merged deliveries included; returns the cleaning audit.

    Rejected rows, where the warehouse keeps them, are brought up to date too.
    """
    record = loads.read_record(spark, warehouse)
    tables = loads.all_raw_tables(spark, warehouse)
    counts = {t: loads.raw_row_count(record, t) for t in tables}
    with temporary_copies(spark):
        audit = clean_raw_tables(spark, tables, warehouse, counts)
        if all(read_if_stored(spark, warehouse.rejects(t)) is not None for t in tables):
            store_rejects(spark, tables, warehouse)
    return audit


def read_clean_tables(spark: SparkSession, warehouse: Warehouse) -> dict[str, DataFrame]:
    return {t: read_stored(spark, t, warehouse.clean(t)) for t in CLEAN_FOR_RAW.values()}


def build_model(spark: SparkSession, clean: Mapping[str, DataFrame], warehouse: Warehouse) -> None:
    """Store both dimensions and both facts under ``model/``."""
    run_together([
        lambda: overwrite(modeling.customer_dimension(clean["customers"]), warehouse.model("customer_dimension")),
        lambda: overwrite(modeling.order_dimension(clean["orders"]), warehouse.model("order_dimension")),
        lambda: overwrite(clean["items"], warehouse.model("item_fact")),
        lambda: overwrite(clean["payments"], warehouse.model("payment_fact")),
    ])


def mart_from_model(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """The sales mart computed from the stored dimensions and facts.

    Ids make up most of the rows that its joins move, so they take their short form on the way.
    """
    model = {t: with_id_form(read_stored(spark, t, warehouse.model(t)), MOVED_IDS, short_id_sql)
             for t in ("customer_dimension", "order_dimension", "item_fact", "payment_fact")}
    mart = modeling.sales_mart(
        model["order_dimension"], model["customer_dimension"],
        modeling.item_totals(model["item_fact"]), modeling.payment_totals(model["payment_fact"]))
    return with_id_form(mart, MOVED_IDS, plain_id_sql)


def publish_mart(spark: SparkSession, mart: DataFrame, path: str, keep_previous: bool = True) -> DataFrame:
    """Store the mart partitioned by purchase year; returns it read back.

    Reports that need one year read only that year's folder (partition
    pruning). Orders without a purchase date land in the null-year folder.
    Readers find the earlier mart until the new one is complete.
    """
    return publish(modeling.with_year(mart), path, "year", keep_previous)


def read_published_mart(spark: SparkSession, path: str, year: int | None = None) -> DataFrame:
    df = read_published(spark, path)
    if df is None:
        raise rawsrc.MissingTableError("sales_mart", path)
    return df if year is None else df.where(df["year"] == year)


def gold_refresh(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Dimensions, facts and the published mart from the stored clean tables."""
    with temporary_copies(spark):
        build_model(spark, read_clean_tables(spark, warehouse), warehouse)
        return publish_mart(spark, mart_from_model(spark, warehouse), warehouse.published_mart())


def refresh_warehouse(spark: SparkSession, sources: Mapping[str, str] | str,
                      warehouse: Warehouse) -> DataFrame:
    """Full refresh: raw copies -> cleaned tables + audit -> model -> published mart.

    Every source is opened and its columns checked before the first write.
    """
    ingest_raw_tables(spark, sources, warehouse)
    silver_refresh(spark, warehouse)
    return gold_refresh(spark, warehouse)


def refresh_warehouse_from_csv(spark: SparkSession, csv_paths: Mapping[str, str], warehouse: Warehouse,
                               schemas: Mapping[str, T.StructType] | None = None,
                               multi_line: bool | None = None) -> DataFrame:
    """Full refresh from delimited text; arguments as in :func:`salesmart.sources.csv.ingest_csv_tables`.

    With declared schemas the mart equals that of the same rows as Parquet.
    Inferred types are converted on the way to the clean tables, where digits
    that were read as numbers have lost their leading zeros.
    """
    csv.ingest_csv_tables(spark, csv_paths, warehouse, schemas, multi_line)
    silver_refresh(spark, warehouse)
    return gold_refresh(spark, warehouse)
