"""The four raw marketplace tables: declared schemas, reading and checking.

Raw tables arrive uncleaned: repeated rows, nulls, NaN money, case and
white-space variants. Readers here never change a row; cleaning is the job of
:mod:`salesmart.operators.cleaning`.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ORDERS = "shop_orders"
ITEMS = "order_items"
PAYMENTS = "order_payments"
CUSTOMERS = "shop_customers"
RAW_TABLES = (ORDERS, ITEMS, PAYMENTS, CUSTOMERS)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    ORDERS: _schema(
        ("order_id", T.StringType()),
        ("customer_id", T.StringType()),
        ("order_status", T.StringType()),
        ("order_purchase_timestamp", T.TimestampNTZType()),
        ("order_approved_at", T.TimestampNTZType()),
        ("order_delivered_carrier_date", T.TimestampNTZType()),
        ("order_delivered_customer_date", T.TimestampNTZType()),
        ("order_estimated_delivery_date", T.TimestampNTZType()),
    ),
    ITEMS: _schema(
        ("order_id", T.StringType()),
        ("order_item_id", T.IntegerType()),
        ("product_id", T.StringType()),
        ("seller_id", T.StringType()),
        ("shipping_limit_date", T.TimestampNTZType()),
        ("price", T.DoubleType()),
        ("freight_value", T.DoubleType()),
    ),
    PAYMENTS: _schema(
        ("order_id", T.StringType()),
        ("payment_sequential", T.IntegerType()),
        ("payment_type", T.StringType()),
        ("payment_installments", T.IntegerType()),
        ("payment_value", T.DoubleType()),
    ),
    CUSTOMERS: _schema(
        ("customer_id", T.StringType()),
        ("customer_unique_id", T.StringType()),
        ("customer_zip_code_prefix", T.StringType()),
        ("customer_city", T.StringType()),
        ("customer_state", T.StringType()),
    ),
}

# Natural key of each raw table (payments have none).
NATURAL_KEYS: dict[str, tuple[str, ...]] = {
    ORDERS: ("order_id",),
    ITEMS: ("order_id", "order_item_id"),
    CUSTOMERS: ("customer_id",),
}


class MissingTableError(RuntimeError):
    """A source or stored table could not be read; the message names it."""

    def __init__(self, table: str, path: str, cause: Exception | None = None):
        super().__init__(f"table {table!r} is missing or unreadable at {path}"
                         + (f": {cause}" if cause else ""))
        self.table = table
        self.path = path


def raw_paths(source_dir: str) -> dict[str, str]:
    """Default delivery layout: one Parquet file or folder per table."""
    root = source_dir.rstrip("/")
    return {name: f"{root}/{name}.parquet" for name in RAW_TABLES}


# Schemas found in the files of a path, by path and the time of its last change.
_found_schemas: dict[tuple[str, int, int], T.StructType] = {}


def read_parquet_table(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read one Parquet table; a missing or unreadable path names the table.

    Finding the schema in the files takes a Spark job, so it is done once for
    an unchanged path.
    """
    try:
        where = spark._jvm.org.apache.hadoop.fs.Path(path)
        status = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(where)
        # Object stores give folders no time of change.
        version = (path, status.getModificationTime(), status.getLen())
        if version in _found_schemas:
            return spark.read.schema(_found_schemas[version]).parquet(path)
        df = spark.read.parquet(path)
        if version[1]:
            _found_schemas[version] = df.schema
        return df
    except (PySparkException, Py4JJavaError) as exc:
        raise MissingTableError(table, path, exc) from exc


def read_raw_table(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read a raw table with its declared column names and types; a missing column raises an error naming it.

    Columns stored under another type (text deliveries with inferred types)
    are converted; a text that does not fit its declared type becomes null.
    """
    return with_declared_types(table, read_parquet_table(spark, table, path))


def with_declared_types(table: str, df: DataFrame) -> DataFrame:
    """The declared columns of a raw table, in order and in their declared types."""
    found = {f.name: f.dataType for f in df.schema.fields}
    require_columns({table: found})
    return df.selectExpr(*[f"`{f.name}`" if found[f.name] == f.dataType
                           else f"try_cast(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
                           for f in RAW_SCHEMAS[table].fields])


def read_raw_tables(spark: SparkSession, sources: Mapping[str, str] | str) -> dict[str, DataFrame]:
    """Read all four raw tables; every path is resolved before any is used."""
    paths = raw_paths(sources) if isinstance(sources, str) else dict(sources)
    for name in RAW_TABLES:
        if name not in paths:
            raise MissingTableError(name, "<not given>")
    return {name: read_raw_table(spark, name, paths[name]) for name in RAW_TABLES}


def schema_report(spark: SparkSession, sources: Mapping[str, str] | str) -> list[tuple[str, str, bool, bool]]:
    """(table, column, present, type_ok) for every declared column.

    Tables are read with the schema stored in their files, so a missing or
    retyped column shows up here instead of deep inside a cleaning job.
    Extra columns are allowed and not reported.
    """
    paths = raw_paths(sources) if isinstance(sources, str) else dict(sources)
    rows = []
    for table in RAW_TABLES:
        if table not in paths:
            raise MissingTableError(table, "<not given>")
        actual = {f.name: f.dataType for f in read_parquet_table(spark, table, paths[table]).schema.fields}
        for field in RAW_SCHEMAS[table].fields:
            found = field.name in actual
            rows.append((table, field.name, found, found and actual[field.name] == field.dataType))
    return rows


class SchemaMismatchError(RuntimeError):
    """A raw table lacks a column that cleaning needs."""


def require_raw_columns(spark: SparkSession, sources: Mapping[str, str] | str) -> None:
    """Stop before cleaning when a declared column is absent from a raw table."""
    paths = raw_paths(sources) if isinstance(sources, str) else sources
    require_columns({t: read_parquet_table(spark, t, paths[t]).columns for t in RAW_TABLES})


def require_columns(found: Mapping[str, Collection[str]]) -> None:
    """Stop when a raw table, given by its column names, lacks a declared column."""
    missing = [f"{t}.{f.name}" for t, names in found.items() for f in RAW_SCHEMAS[t].fields if f.name not in names]
    if missing:
        raise SchemaMismatchError("raw tables lack required columns: " + ", ".join(missing))
