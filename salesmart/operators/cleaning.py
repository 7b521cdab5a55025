"""Cleaning (the curated layer): one rule list per raw table, applied in order.

Step order changes results and is part of the definition:

* orders: required ids -> one row per order_id -> status must be exactly
  ``delivered`` (so an order whose surviving row has another status is gone,
  even if another of its rows says delivered) -> timestamps cut to dates;
* items: required ids, seller and price -> price > 0 -> one row per
  (order_id, order_item_id) -> date cut, money to decimal(10,2);
* payments: required order, sequence and value -> value > 0 -> money to
  decimal(10,2); payments are never deduplicated;
* customers: required id, person and zip prefix -> one row per customer_id.

NaN counts as missing for money: Spark orders NaN above every number, so
``NaN > 0`` would otherwise be true.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.expressions import calendar_date_sql, present_sql, quote, to_money_sql
from salesmart.operators.dedupe import keep_first_per_key, repeated_keys, survivor_ids, with_keys_in
from salesmart.operators.keys import stage
from salesmart.sources.raw import CUSTOMERS, ITEMS, ORDERS, PAYMENTS

# Reasons a raw row is removed, in the order the rules are applied.
MISSING_REQUIRED = "missing_required"
NOT_POSITIVE = "not_positive"
DUPLICATE_KEY = "duplicate_key"
NOT_DELIVERED = "not_delivered"

DELIVERED = "delivered"

ORDER_TIMESTAMPS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)


@dataclass(frozen=True)
class CleaningRules:
    """Declarative cleaning of one raw table."""

    table: str
    required: tuple[str, ...]
    nan_checked: tuple[str, ...] = ()
    positive: str | None = None
    key: tuple[str, ...] = ()
    survivor_order: tuple[str, ...] = ()
    status: tuple[str, str] | None = None
    shape: Callable[[DataFrame], DataFrame] = lambda df: df


def _shape_orders(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "order_id", "customer_id", "order_status",
        f"{calendar_date_sql('order_purchase_timestamp')} AS order_purchase_date",
        *[f"{calendar_date_sql(c)} AS {c}" for c in ORDER_TIMESTAMPS[1:]],
    )


def _shape_items(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "order_id", "order_item_id", "product_id", "seller_id",
        f"{calendar_date_sql('shipping_limit_date')} AS shipping_limit_date",
        f"{to_money_sql('price')} AS price",
        f"{to_money_sql('freight_value')} AS freight_value",
    )


def _shape_payments(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "order_id", "payment_sequential", "payment_type", "payment_installments",
        f"{to_money_sql('payment_value')} AS payment_value",
    )


def _shape_customers(df: DataFrame) -> DataFrame:
    return df.select("customer_id", "customer_unique_id", "customer_zip_code_prefix",
                     "customer_city", "customer_state")


ORDER_RULES = CleaningRules(
    table=ORDERS,
    required=("order_id", "customer_id"),
    key=("order_id",),
    survivor_order=("customer_id", "order_status", *ORDER_TIMESTAMPS),
    status=("order_status", DELIVERED),
    shape=_shape_orders,
)

ITEM_RULES = CleaningRules(
    table=ITEMS,
    required=("order_id", "order_item_id", "seller_id", "price"),
    nan_checked=("price",),
    positive="price",
    key=("order_id", "order_item_id"),
    survivor_order=("product_id", "seller_id", "shipping_limit_date", "price", "freight_value"),
    shape=_shape_items,
)

PAYMENT_RULES = CleaningRules(
    table=PAYMENTS,
    required=("order_id", "payment_sequential", "payment_value"),
    nan_checked=("payment_value",),
    positive="payment_value",
    shape=_shape_payments,
)

CUSTOMER_RULES = CleaningRules(
    table=CUSTOMERS,
    required=("customer_id", "customer_unique_id", "customer_zip_code_prefix"),
    key=("customer_id",),
    survivor_order=("customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"),
    shape=_shape_customers,
)

RULES: dict[str, CleaningRules] = {r.table: r for r in (ORDER_RULES, ITEM_RULES, PAYMENT_RULES, CUSTOMER_RULES)}


def _required_sql(rules: CleaningRules) -> str:
    return present_sql(rules.required, rules.nan_checked)


def row_filters(df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Rows that pass the per-row rules (required columns, positive money)."""
    cond = _required_sql(rules)
    if rules.positive:
        cond += f" AND {quote(rules.positive)} > 0"
    return df.where(cond)


def survivors(raw: DataFrame, rules: CleaningRules) -> DataFrame:
    """Raw rows that pass the row rules and win their key, before any status rule."""
    df = row_filters(raw, rules)
    if rules.key:
        df = keep_first_per_key(df, rules.key, rules.survivor_order)
    return df


def _status_sql(rules: CleaningRules) -> str:
    col, value = rules.status
    return f"{quote(col)} = '{value}'"


def finish(candidates: DataFrame, rules: CleaningRules) -> DataFrame:
    """Apply the status rule (if any) and the output shape to key survivors."""
    if rules.status:
        candidates = candidates.where(_status_sql(rules))
    return rules.shape(candidates)


def curate(raw: DataFrame, rules: CleaningRules) -> DataFrame:
    return finish(survivors(raw, rules), rules)


def curate_stored(raw: DataFrame, rules: CleaningRules) -> DataFrame:
    """The rows of :func:`curate`, for stored raw tables in which few keys repeat.

    A first pass finds the repeated keys. Then only their rows are shuffled; all others stay in their tasks.
    """
    passing = row_filters(raw, rules)
    repeated = repeated_keys(passing, rules.key) if rules.key else None
    if repeated is None:
        return curate(raw, rules)
    best = keep_first_per_key(with_keys_in(passing, rules.key, repeated), rules.key, rules.survivor_order)
    return finish(with_keys_in(passing, rules.key, repeated, "left_anti").unionByName(best), rules)


def curate_orders(raw: DataFrame) -> DataFrame:
    """One row per delivered order with its five timestamps as dates."""
    return curate(raw, ORDER_RULES)


def curate_items(raw: DataFrame) -> DataFrame:
    """One row per order line with a positive price; money as decimal(10,2)."""
    return curate(raw, ITEM_RULES)


def curate_payments(raw: DataFrame) -> DataFrame:
    """Every payment row with a positive value; money as decimal(10,2)."""
    return curate(raw, PAYMENT_RULES)


def curate_customers(raw: DataFrame) -> DataFrame:
    """One row per customer_id; all columns pass unchanged."""
    return curate(raw, CUSTOMER_RULES)


def rejected_rows(raw: DataFrame, rules: CleaningRules) -> DataFrame:
    """Every raw row that cleaning removes, with the first rule it failed.

    Output: the raw columns plus ``reason``. ``raw`` must be a stored table.
    Rows are compared with others only where their key repeats.
    """
    cols = raw.columns
    reason = f"CASE WHEN NOT ({_required_sql(rules)}) THEN '{MISSING_REQUIRED}'"
    if rules.positive:
        reason += f" WHEN NOT {quote(rules.positive)} > 0 THEN '{NOT_POSITIVE}'"
    df = raw.withColumn("reason", F.expr(reason + " END"))
    removed = df.where(F.col("reason").isNotNull())
    if not rules.key:
        return removed

    ok = df.where(F.col("reason").isNull()).select(*cols)
    repeated = repeated_keys(ok, rules.key)
    if repeated is None:
        return removed.unionByName(_judged(ok, rules))
    removed = removed.unionByName(_judged(with_keys_in(ok, rules.key, repeated), rules))
    if rules.status:
        single = with_keys_in(ok, rules.key, repeated, "left_anti")
        removed = removed.unionByName(single.where(_other_status_sql(rules)).withColumn("reason", F.lit(NOT_DELIVERED)))
    return removed


def _other_status_sql(rules: CleaningRules) -> str:
    return f"NOT coalesce({_status_sql(rules)}, false)"


def _judged(ok: DataFrame, rules: CleaningRules) -> DataFrame:
    """Rows that lose their key to another row, or win it with another status, with that reason.

    Duplicate losers are found by joining each row to its key's survivor id (an
    aggregate, so a hot key is combined map-side; it is staged because adaptive
    execution splits a hot key only in a join of stored tables) instead of
    numbering every row of a key in one task. Rows get their ids once and are
    staged in the checkpoint folder, so both sides of that join see the same ids.
    """
    cols = ok.columns
    ok = stage(ok.withColumn("__row_id", F.monotonically_increasing_id()), "rows")
    winners = stage(survivor_ids(ok, rules.key, rules.survivor_order, "__row_id"), "survivors")
    reason = F.when(F.col("__row_id") != F.col("__survivor"), F.lit(DUPLICATE_KEY))
    if rules.status:
        reason = reason.when(F.expr(_other_status_sql(rules)), F.lit(NOT_DELIVERED))
    judged = ok.join(winners, list(rules.key), "inner").withColumn("reason", reason)
    return judged.where(F.col("reason").isNotNull()).select(*cols, "reason")


def rejection_counts(rejects: DataFrame, table: str) -> DataFrame:
    """(table_name, reason, rejected_rows) for the reasons that occur."""
    return (rejects.groupBy("reason").agg(F.count(F.lit(1)).alias("rejected_rows"))
                   .select(F.lit(table).alias("table_name"), "reason", "rejected_rows"))
