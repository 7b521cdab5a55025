"""Forgetting persons: their rows leave every stored table of a warehouse.

A person is a customer_unique_id. Their customer records are all ids that ever
stood beside it in the raw rows, their orders all ids that ever stood beside one
of those records. Every row with one of these ids goes, whatever else it holds.

Cleaning keeps or drops rows by exactly these ids, so no other key's survivor
can change, and the cleaned tables only lose rows. The tables that the ids are
read from are rewritten last: an erasure that was stopped finds the same
persons when it runs again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import modeling
from salesmart.operators.keys import stage, temporary_copies
from salesmart.plans import merge
from salesmart.sources import loads
from salesmart.sources import raw as rawsrc
from salesmart.sources.storage import (CLEAN_FOR_RAW, Warehouse, overwrite_counted, read_if_stored, read_published,
                                       read_stored, replace_table)


def _without(df: DataFrame, ids: dict[str, DataFrame]) -> DataFrame:
    """Rows of ``df`` that have none of the given ids; a null id matches nothing."""
    return reduce(lambda rows, name: rows.join(ids[name], name, "left_anti"), [c for c in ids if c in df.columns], df).select(*df.columns)


def _rewrite(spark: SparkSession, table: str, path: str, ids: dict[str, DataFrame]) -> tuple[int, int]:
    """Erase from one stored table: (rows erased, rows left). A table without such rows is left alone."""
    stored = read_stored(spark, table, path)
    before, left = stored.count(), _without(stored, ids).count()
    if left < before:
        replace_table(_without(stored, ids), path)
    return before - left, left


def erase_persons(spark: SparkSession, warehouse: Warehouse, persons: DataFrame) -> DataFrame:
    """Erase the persons of column customer_unique_id; returns rows erased and left for each stored table.

    Afterwards the warehouse equals a full refresh over raw rows without them,
    dense keys and audit included, and no stored file holds their rows: not
    the previous mart, the rejected rows or staged copies either. Rejected rows
    are not listed in the result. The same request again erases nothing.
    """
    with temporary_copies(spark):
        record = loads.read_record(spark, warehouse)
        raw = loads.all_raw_tables(spark, warehouse)
        persons = persons.select("customer_unique_id").where("customer_unique_id IS NOT NULL").distinct()
        customers = stage(raw[rawsrc.CUSTOMERS].join(persons, "customer_unique_id", "left_semi")
                          .select("customer_id").where("customer_id IS NOT NULL").distinct(), "erased-customers")
        orders = stage(raw[rawsrc.ORDERS].join(customers, "customer_id", "left_semi")
                       .select("order_id").where("order_id IS NOT NULL").distinct(), "erased-orders")
        ids = {"customer_id": customers, "order_id": orders}
        changes = {}
        for table, clean in CLEAN_FOR_RAW.items():
            changes["cleaned", table] = _rewrite(spark, clean, warehouse.clean(clean), ids)

        # Facts are copied from the cleaned tables; dimensions are numbered anew without the erased ids.
        build = {"order_dimension": modeling.order_dimension, "customer_dimension": modeling.customer_dimension}
        for clean_name, name in merge.MODEL_FOR_CLEAN.items():
            before = read_stored(spark, name, warehouse.model(name)).count()
            clean = read_stored(spark, clean_name, warehouse.clean(clean_name))
            left = overwrite_counted(build[name](clean) if name in build else clean, warehouse.model(name))
            changes["gold", name] = (before - left, left)
        before = read_published(spark, warehouse.published_mart()).count()
        merge.update_mart(spark, warehouse, keep_previous=False)
        left = read_published(spark, warehouse.published_mart()).count()
        changes["gold", "sales_mart"] = (before - left, left)

        # The customers last, and orders before them, as they name whom to erase.
        for table in (rawsrc.ITEMS, rawsrc.PAYMENTS, rawsrc.ORDERS, rawsrc.CUSTOMERS):
            if read_if_stored(spark, warehouse.rejects(table)) is not None:
                _rewrite(spark, table, warehouse.rejects(table), ids)
            erased, record["full"][table] = _rewrite(spark, table, warehouse.raw(table), ids)
            for delivery_id, known in record["deliveries"].get(table, {}).items():
                gone, known["rows"] = _rewrite(spark, table, warehouse.delivery(table, delivery_id), ids)
                erased += gone if known["state"] == loads.ADDED else 0
            changes["raw", table] = (erased, loads.raw_row_count(record, table))
        loads.write_record(spark, warehouse, record)
        merge.write_audit(spark, warehouse)
    return spark.createDataFrame([(*key, *counts) for key, counts in changes.items()],
                                 "layer string, table_name string, rows_erased long, rows_left long")
