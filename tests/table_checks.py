"""Comparing Spark results with DuckDB statements over the test tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

RAW_TABLES = ("shop_orders", "order_items", "order_payments", "shop_customers")


def data_dir(name: str) -> str:
    """A folder of test tables (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, Decimal):
        return Decimal(v).quantize(Decimal("0.01")) if v == v else v
    return v


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, con, sql: str) -> None:
    """The Spark result equals the DuckDB statement's rows, as a multiset, columns in order."""
    got = normalise(tuple(r) for r in spark_df.collect())
    rel = con.sql(sql)
    want = normalise(rel.fetchall())
    assert list(spark_df.columns) == list(rel.columns)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
