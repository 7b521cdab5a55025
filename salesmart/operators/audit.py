"""Data-quality profiles: repeated keys in raw tables and orders lost on the way to the mart."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.sources.raw import NATURAL_KEYS


def duplicate_key_profile(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per keyed raw table: repeated_keys, extra_rows and identical_extra_rows.

    Rows with a null key part are ignored. Whole rows compare exactly, with
    null equal to null and NaN equal to NaN (Spark's grouping semantics).
    Both counts are two-level aggregates, so a key or row repeated a great
    many times is combined map-side rather than gathered in one task.
    """
    profiles = None
    for table, keys in NATURAL_KEYS.items():
        df = raw_tables[table]
        keyed = df.where(reduce(operator.and_, [F.col(k).isNotNull() for k in keys]))
        per_key = (keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
                        .agg(F.count(F.when(F.col("n") >= 2, 1)).alias("repeated_keys"),
                             F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("extra_rows"),
                             F.lit(None).cast("bigint").alias("identical_extra_rows")))
        per_row = (keyed.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
                        .agg(F.lit(None).cast("bigint").alias("repeated_keys"),
                             F.lit(None).cast("bigint").alias("extra_rows"),
                             F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("identical_extra_rows")))
        # Two one-row aggregates side by side: union them and keep each column's value.
        profile = per_key.unionByName(per_row).agg(
            *[F.max(c).cast("bigint").alias(c) for c in ("repeated_keys", "extra_rows", "identical_extra_rows")]
        ).select(F.lit(table).alias("table_name"), "repeated_keys", "extra_rows", "identical_extra_rows")
        profiles = profile if profiles is None else profiles.unionByName(profile)
    return profiles


def join_losses(order_dim: DataFrame, customer_dim: DataFrame,
                item_tot: DataFrame, payment_tot: DataFrame) -> DataFrame:
    """Delivered clean orders that miss the mart, counted per missing link.

    Reasons: no_items, no_payment, no_customer (an order missing several
    links counts under each) and kept (orders that reach the mart). Every
    reason has a row, with 0 when no order has it.
    """
    flagged = (order_dim.select("order_id", "customer_id")
               .join(item_tot.select("order_id", F.lit(True).alias("has_items")), "order_id", "left")
               .join(payment_tot.select("order_id", F.lit(True).alias("has_payment")), "order_id", "left")
               .join(customer_dim.select("customer_id", F.lit(True).alias("has_customer")),
                     "customer_id", "left"))
    has_items = F.col("has_items").isNotNull()
    has_payment = F.col("has_payment").isNotNull()
    has_customer = F.col("has_customer").isNotNull()
    totals = flagged.agg(
        F.count(F.when(~has_items, 1)).alias("no_items"),
        F.count(F.when(~has_payment, 1)).alias("no_payment"),
        F.count(F.when(~has_customer, 1)).alias("no_customer"),
        F.count(F.when(has_items & has_payment & has_customer, 1)).alias("kept"),
    )
    return totals.select(F.expr(
        "stack(4, 'no_items', no_items, 'no_payment', no_payment, "
        "'no_customer', no_customer, 'kept', kept) AS (reason, order_count)"
    )).select("reason", F.col("order_count").cast("bigint"))
