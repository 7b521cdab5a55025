"""What the raw layer of a warehouse holds: the last full load and the deliveries since.

One small record says, for each raw table, how many rows the full load has and
what became of every delivery:

* ``added``: its rows stand beside the full load's and count with them;
* ``contained``: a later full load holds its rows already;
* ``dropped``: the warehouse was started anew without it.

The record also keeps the number of a delivery's rows and a checksum of them,
so a delivery that comes again is known by its content, and audits need not
count raw rows. It is replaced in one step after the rows it speaks of are
stored.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.keys import stage_folder
from salesmart.sources import raw as rawsrc
from salesmart.sources.storage import Warehouse, overwrite, read_note, write_note

ADDED, CONTAINED, DROPPED = "added", "contained", "dropped"


class UnfinishedLoad(RuntimeError):
    """The last full load was stopped, so the raw layer is incomplete."""


def read_record(spark: SparkSession, warehouse: Warehouse) -> dict:
    """``{"full": {table: rows}, "deliveries": {table: {id: {...}}}}``; an unfinished full load raises an error."""
    record = read_note(spark, warehouse.loads()) or {"full": {}, "deliveries": {}}
    if record.get("loading"):
        raise UnfinishedLoad(f"the full load of {', '.join(record['loading'])} did not finish; run it again")
    return record


def write_record(spark: SparkSession, warehouse: Warehouse, record: dict) -> None:
    write_note(spark, warehouse.loads(), record)


@contextmanager
def full_load(spark: SparkSession, warehouse: Warehouse, tables: Sequence[str],
              holds_deliveries: bool = True) -> Iterator[dict[str, int]]:
    """Replace raw tables within the block, which enters each table's number of rows into the given dict.

    With ``holds_deliveries`` the new rows include those of all earlier
    deliveries; otherwise the warehouse starts anew without these.
    """
    record = read_note(spark, warehouse.loads()) or {"full": {}, "deliveries": {}}
    write_record(spark, warehouse, record | {"loading": list(tables)})
    rows: dict[str, int] = {}
    yield rows
    for table in tables:
        record["full"][table] = rows[table]
        for known in record["deliveries"].get(table, {}).values():
            if known["state"] == ADDED or not holds_deliveries:
                known["state"] = CONTAINED if holds_deliveries else DROPPED
    record.pop("loading", None)
    write_record(spark, warehouse, record)


def added(record: dict, table: str) -> list[str]:
    """Ids of the deliveries whose rows stand beside the full load."""
    return [i for i, known in record["deliveries"].get(table, {}).items() if known["state"] == ADDED]


def all_raw_rows(spark: SparkSession, warehouse: Warehouse, table: str, record: dict | None = None) -> DataFrame:
    """Every raw row of a table so far, with the declared columns."""
    record = record or read_record(spark, warehouse)
    parts = [rawsrc.read_raw_table(spark, table, warehouse.raw(table))]
    later = added(record, table)
    if later:
        schema = rawsrc.RAW_SCHEMAS[table]
        parts.append(spark.read.schema(schema).parquet(*[warehouse.delivery(table, i) for i in later]))
    return reduce(DataFrame.unionByName, parts)


def all_raw_tables(spark: SparkSession, warehouse: Warehouse) -> dict[str, DataFrame]:
    record = read_record(spark, warehouse)
    return {table: all_raw_rows(spark, warehouse, table, record) for table in rawsrc.RAW_TABLES}


def raw_row_count(record: dict, table: str) -> int:
    """How many raw rows a table has so far, without reading it."""
    return record["full"][table] + sum(record["deliveries"][table][i]["rows"] for i in added(record, table))


def _content(table: str) -> list[Column]:
    """Number and checksum of rows, whatever their order; repeated rows change it."""
    hashed = [F.sum(F.xxhash64(F.lit(seed), *rawsrc.RAW_SCHEMAS[table].names).cast("decimal(38,0)")).cast("string") for seed in (1, 2)]
    return [F.count(F.lit(1)).alias("rows"), F.concat_ws("/", *hashed).alias("checksum")]


def delivery_checksum(df: DataFrame, table: str) -> str:
    """The checksum that :func:`store_delivery` gives these rows, without storing them."""
    found = rawsrc.with_declared_types(table, df).agg(*_content(table)).first()
    return f"{found['rows']}/{found['checksum']}"


def store_delivery(df: DataFrame, table: str, path: str | None = None) -> tuple[str, int, str]:
    """Store arriving rows with their declared types: (folder, rows, checksum).

    Without ``path`` they are staged in a folder of their own.
    """
    seen = Observation(f"delivery_{uuid.uuid4().hex}")
    typed = rawsrc.with_declared_types(table, df).observe(seen, *_content(table))
    if path is None:
        path = stage_folder(typed, "delivery")
    else:
        overwrite(typed, path)
    rows = int(seen.get["rows"])
    return path, rows, f"{rows}/{seen.get['checksum']}"


def add_delivery(spark: SparkSession, warehouse: Warehouse, delivery: Mapping[str, DataFrame], delivery_id: str) -> None:
    """Store raw rows beside those of the full load; the next cleaning of all raw rows takes them in.

    The same delivery again replaces its rows, and adds none that a full load has taken in since.
    """
    record = read_record(spark, warehouse)
    for table, df in delivery.items():
        known = record["deliveries"].setdefault(table, {})
        if delivery_id in known and known[delivery_id]["state"] == CONTAINED:
            continue
        _, rows, checksum = store_delivery(df, table, warehouse.delivery(table, delivery_id))
        known[delivery_id] = {"state": ADDED, "rows": rows, "checksum": checksum, "done": True, "keys": None}
    write_record(spark, warehouse, record)
