"""Keeping one row per natural key with a fixed, documented survivor.

Raw tables repeat keys (exact copies and later updates). Which copy survives
must not depend on file order or partitioning, so every dedup names the
columns that decide it: the survivor is the row smallest by those columns,
ascending, nulls last, NaN above every number, text by code point.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.expressions import nulls_last_key_sql, order_by_sql, quote
from salesmart.operators.keys import stage

# Up to this many repeated keys are sent to every task, 8 bytes each.
FEW_KEYS = 2_000_000

KEY_HASH = "__key_hash"


def keep_first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Rows with ``row_number() == 1`` per key under the survivor order.

    Spark plans this as a top-1 window group limit on both sides of the
    key shuffle, so a hot key is reduced to one row per map task before it
    is shuffled; no task ever holds all copies of a key.
    """
    rank = F.expr(f"row_number() OVER (PARTITION BY {', '.join(map(quote, keys))} "
                  f"ORDER BY {order_by_sql(order_by)})")
    return df.withColumn("__rank", rank).where("__rank = 1").drop("__rank")


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Hashes of the keys that more than one row has, staged; None when they are more than FEW_KEYS.

    Only hashes are shuffled for it. Two keys may share a hash: then both count as repeated.
    """
    hashes = df.select(F.xxhash64(*keys).alias(KEY_HASH)).groupBy(KEY_HASH).agg(F.count(F.lit(1)).alias("n"))
    repeated = stage(hashes.where("n > 1").select(KEY_HASH), "repeated")
    return repeated if repeated.count() <= FEW_KEYS else None


def with_keys_in(df: DataFrame, keys: Sequence[str], hashes: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows whose key is among the few ``hashes`` (``left_anti``: is not); no row is shuffled."""
    return df.withColumn(KEY_HASH, F.xxhash64(*keys)).join(F.broadcast(hashes), KEY_HASH, how).select(*df.columns)


def without_keys(df: DataFrame, keys: Sequence[str], gone: DataFrame) -> DataFrame:
    """Rows of ``df`` whose key is not in ``gone``; key columns have the same types in both.

    Hashes tell which keys both may have. When these are few, only their rows are shuffled and compared.
    """
    hashes = [side.select(F.xxhash64(*keys).alias(KEY_HASH)) for side in (gone, df)]
    shared = stage(hashes[0].join(hashes[1], KEY_HASH, "left_semi").distinct(), "shared")
    if shared.count() > FEW_KEYS:
        return df.join(gone, list(keys), "left_anti")
    left = with_keys_in(df, keys, shared).join(with_keys_in(gone, keys, shared), list(keys), "left_anti")
    return with_keys_in(df, keys, shared, "left_anti").unionByName(left)


def survivor_ids(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                 row_id: str) -> DataFrame:
    """(keys..., survivor row id) for each key, by aggregation.

    The id column breaks ties between identical rows. Being an aggregate with
    a map-side partial step, it stays balanced when one key holds a large
    share of the rows.
    """
    rank = nulls_last_key_sql([*order_by, row_id])
    return df.groupBy(*keys).agg(F.expr(f"min({rank}).{quote(row_id)} AS __survivor"))
