"""Merging a later delivery of raw rows into an existing warehouse.

The result always equals a full refresh over every delivery so far:

* each delivery is stored under ``deliveries/<table>/delivery=<id>`` and known
  by its rows. The same rows under the same id are a no-op, also when a full
  load has taken them in since. Other rows under that id correct the delivery:
  its earlier rows leave every stored table;
* rows of a new delivery are cleaned and added; keys that more than one raw row
  has are cleaned again from *all* their rows (full load plus every delivery), so
  the survivor and the status rule behave exactly as in batch cleaning; other
  keys keep their stored rows. A correction cleans its tables anew;
* dense surrogate keys depend on every id, so both dimensions are
  renumbered over the merged tables, as a full refresh would;
* the published mart is built anew from the model tables: every row takes
  new surrogate keys, and looking these up for stored rows would move more
  data than the joins that build the mart.

A merge that was stopped is finished by merging the delivery again.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import cleaning, modeling
from salesmart.operators.dedupe import repeated_keys, with_keys_in
from salesmart.operators.keys import stage_folder, temporary_copies
from salesmart.plans import refresh
from salesmart.sources import loads
from salesmart.sources import raw as rawsrc
from salesmart.sources.storage import (BUCKET, CLEAN_FOR_RAW, Warehouse, copy_table, overwrite, overwrite_counted,
                                       read_if_stored, read_published, read_stored, replace_keys, replace_table)

# Key a delivery touches in each raw table; payments are re-cleaned per order.
TOUCH_KEYS = {
    rawsrc.ORDERS: ("order_id",),
    rawsrc.ITEMS: ("order_id", "order_item_id"),
    rawsrc.PAYMENTS: ("order_id",),
    rawsrc.CUSTOMERS: ("customer_id",),
}
MODEL_FOR_CLEAN = {"customers": "customer_dimension", "orders": "order_dimension",
                   "items": "item_fact", "payments": "payment_fact"}


class ContainedDelivery(RuntimeError):
    """A delivery changed after a full load took its rows in."""


def _check_id(delivery_id: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9_.-]+", delivery_id):
        raise ValueError(f"delivery id {delivery_id!r} must be letters, digits, '_', '.' or '-'")
    return delivery_id


def store_rejects(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Store the rejected rows of all deliveries, judged together, in place of earlier ones; returns their counts.

    From then on merges and refreshes keep them up to date.
    """
    with temporary_copies(spark):
        return refresh.store_rejects(spark, loads.all_raw_tables(spark, warehouse), warehouse)


def _keyed(keys: tuple[str, ...]) -> F.Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def _touched(delivery: DataFrame, table: str) -> DataFrame:
    keys = TOUCH_KEYS[table]
    return delivery.where(_keyed(keys)).select(*keys)


def _modelled(name: str, clean: DataFrame) -> DataFrame:
    """The model table of a clean table: dimensions are numbered, facts copied."""
    build = {"customers": modeling.customer_dimension, "orders": modeling.order_dimension}
    return build[name](clean) if name in build else clean


def _reclean(spark: SparkSession, warehouse: Warehouse, table: str, own: dict) -> None:
    """Bring a clean table and its model table up to date with all raw rows so far.

    Rows of a new delivery are added to it. Only keys that the delivery shares
    with earlier rows, or repeats itself, are cleaned again. After a correction
    or a stopped merge the clean table may hold rows that have to leave, so all
    of it is cleaned again.

    A model table holds every column of its clean table, so it is stored first
    and the clean table copied from it: one of both is whole at any time.
    """
    name = CLEAN_FOR_RAW[table]
    rules, path = cleaning.RULES[table], warehouse.clean(name)
    rows, stored = loads.all_raw_rows(spark, warehouse, table), read_if_stored(spark, path)
    if stored is not None and BUCKET in stored.columns:  # kept by a stream, which needs its folders
        touched, keys = spark.read.parquet(own["touched"]), list(TOUCH_KEYS[table])
        replace_keys(spark, path, keys, touched, cleaning.curate(rows.join(touched, keys, "left_semi"), rules))
        rebuild_model_tables(spark, warehouse, [name])
        return
    if stored is None or not own["new"]:
        clean = cleaning.curate_stored(rows, rules)
    else:
        clean = _with_arrived(stored, spark.read.schema(rawsrc.RAW_SCHEMAS[table]).parquet(own["rows"]), rows, rules)
    model = warehouse.model(MODEL_FOR_CLEAN[name])
    overwrite(_modelled(name, clean), model)
    copy_table(spark, model, path, clean.columns)


def _with_arrived(stored: DataFrame, arrived: DataFrame, rows: DataFrame, rules: cleaning.CleaningRules) -> DataFrame:
    """The stored clean rows and those of a new delivery; keys that repeat among all raw rows are cleaned again."""
    if not rules.key:
        return stored.unionByName(cleaning.curate(arrived, rules))
    repeated = repeated_keys(cleaning.row_filters(rows, rules), rules.key)
    if repeated is None:
        return cleaning.curate(rows, rules)
    kept, added = (with_keys_in(df, rules.key, repeated, "left_anti") for df in (stored, arrived))
    again = cleaning.curate(with_keys_in(rows, rules.key, repeated), rules)
    return kept.unionByName(cleaning.finish(cleaning.row_filters(added, rules), rules)).unionByName(again)


def _reject_again(spark: SparkSession, warehouse: Warehouse, table: str) -> None:
    """Judge all raw rows again: a late row can change why, and whether, an earlier one is rejected."""
    if read_if_stored(spark, warehouse.rejects(table)) is not None:
        rejected = cleaning.rejected_rows(loads.all_raw_rows(spark, warehouse, table), cleaning.RULES[table])
        replace_table(rejected.withColumn("table_name", F.lit(table)), warehouse.rejects(table))


def write_audit(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Cleaning audit over all deliveries: raw rows so far, as recorded, versus stored clean rows."""
    record = loads.read_record(spark, warehouse)

    def count(table: str) -> tuple[str, int, int]:
        clean = read_stored(spark, table, warehouse.clean(CLEAN_FOR_RAW[table]))
        return table, loads.raw_row_count(record, table), clean.count()

    return refresh.store_audit(spark, warehouse, refresh.run_together([lambda t=t: count(t) for t in rawsrc.RAW_TABLES]))


def rebuild_model_tables(spark: SparkSession, warehouse: Warehouse, clean_tables=()) -> None:
    """Bring the model tables of the given clean tables up to date: dimensions are renumbered, facts copied."""
    def rebuild(name: str) -> None:
        overwrite(_modelled(name, read_stored(spark, name, warehouse.clean(name))), warehouse.model(MODEL_FOR_CLEAN[name]))

    refresh.run_together([lambda n=name: rebuild(n) for name in clean_tables])


def update_mart(spark: SparkSession, warehouse: Warehouse, keep_previous: bool = True) -> None:
    """Bring the published mart up to date with the model tables."""
    refresh.publish_mart(spark, refresh.mart_from_model(spark, warehouse), warehouse.published_mart(), keep_previous)


def _take_delivery(spark: SparkSession, warehouse: Warehouse, record: dict, table: str, df: DataFrame,
                   delivery_id: str) -> dict | None:
    """Enter arriving rows in the record; returns what to merge, or None for a delivery that is merged already."""
    known = record["deliveries"].setdefault(table, {}).get(delivery_id)
    new = known is None or known["state"] == loads.DROPPED
    if not new and (known["done"] or known["state"] == loads.CONTAINED):
        # Most deliveries that come again are the same: they are compared before any row is stored.
        if loads.delivery_checksum(df, table) == known["checksum"]:
            return None
        if known["state"] == loads.CONTAINED:
            raise ContainedDelivery(f"delivery {delivery_id!r} of {table} is part of the last full load; "
                                    "correct the source and run a full refresh")
    # Until the record names a delivery, nothing reads its folder.
    folder, rows, checksum = loads.store_delivery(df, table, warehouse.delivery(table, delivery_id) if new else None)
    corrects, keys = False, [_touched(spark.read.schema(rawsrc.RAW_SCHEMAS[table]).parquet(folder), table)]
    if not new:
        earlier = read_if_stored(spark, warehouse.delivery(table, delivery_id))
        if earlier is not None:
            corrects = True
            keys.append(_touched(earlier, table))
        if known["keys"]:
            keys.append(spark.read.parquet(known["keys"]))
    clean = read_if_stored(spark, warehouse.clean(CLEAN_FOR_RAW[table]))
    in_buckets = clean is not None and BUCKET in clean.columns  # only such tables are merged by touched keys
    touched = stage_folder(reduce(DataFrame.unionByName, keys), "touched") if in_buckets else None
    # The keys stay on record until every layer is up to date, should the merge be stopped.
    record["deliveries"][table][delivery_id] = {
        "state": loads.ADDED, "rows": rows, "checksum": checksum, "done": False, "keys": touched}
    return {"rows": folder, "touched": touched, "new": new, "corrects": corrects}


def merge_delivery(spark: SparkSession, warehouse: Warehouse, delivery: Mapping[str, DataFrame],
                   delivery_id: str) -> None:
    """Merge raw rows of some or all of the four tables into ``warehouse``.

    Updates the clean layer, the audit, the model tables and, when they are
    stored, the rejected rows and the published mart. An id that was merged
    before with other rows is replaced in all of them.
    """
    delivery_id = _check_id(delivery_id)
    with temporary_copies(spark):
        record = loads.read_record(spark, warehouse)
        found = refresh.run_together([lambda t=table, d=df: _take_delivery(spark, warehouse, record, t, d, delivery_id)
                                      for table, df in delivery.items()])
        taken = {table: own for table, own in zip(delivery, found) if own}
        if not taken:
            return
        loads.write_record(spark, warehouse, record)

        def clean(table: str) -> None:
            if not taken[table]["new"]:
                arrived = spark.read.schema(rawsrc.RAW_SCHEMAS[table]).parquet(taken[table]["rows"])
                overwrite(arrived, warehouse.delivery(table, delivery_id))
            _reclean(spark, warehouse, table, taken[table])
            _reject_again(spark, warehouse, table)

        refresh.run_together([lambda t=table: clean(t) for table in taken])
        if all(read_if_stored(spark, warehouse.clean(CLEAN_FOR_RAW[t])) is not None for t in rawsrc.RAW_TABLES):
            write_audit(spark, warehouse)
        if read_published(spark, warehouse.published_mart()) is not None:
            update_mart(spark, warehouse, keep_previous=not any(own["corrects"] for own in taken.values()))
        for table in taken:
            record["deliveries"][table][delivery_id] |= {"done": True, "keys": None}
        loads.write_record(spark, warehouse, record)


def load_first_delivery(spark: SparkSession, warehouse: Warehouse,
                        raw_tables: Mapping[str, DataFrame]) -> None:
    """Store, clean and model the first delivery of some or all raw tables.

    With all four tables this is a full refresh, including the published mart.
    A warehouse that was used before starts anew: deliveries merged into it are
    no part of it any more, until they are merged again.
    """
    with temporary_copies(spark):
        with loads.full_load(spark, warehouse, list(raw_tables), holds_deliveries=False) as rows:
            for table, df in raw_tables.items():
                rows[table] = overwrite_counted(df, warehouse.raw(table))
        if set(raw_tables) == set(rawsrc.RAW_TABLES):
            refresh.silver_refresh(spark, warehouse)
            refresh.gold_refresh(spark, warehouse)
            return
        for table in raw_tables:
            rows = loads.all_raw_rows(spark, warehouse, table)
            overwrite(cleaning.curate_stored(rows, cleaning.RULES[table]), warehouse.clean(CLEAN_FOR_RAW[table]))
        rebuild_model_tables(spark, warehouse, [CLEAN_FOR_RAW[t] for t in raw_tables])
