"""Cleaning and per-order totals kept current while raw rows arrive on streams.

Rows may arrive in any order, late, and repeated. Each keyed table keeps,
in Spark's state store, the best row seen so far per key (the same survivor
order as batch cleaning; the minimum is order-independent, so the final
result equals batch cleaning over all rows). Every micro-batch emits only
the keys whose survivor changed (``update`` mode), and ``foreachBatch``
merges those keys into the stored table, rewriting only the key-hash
folders that hold them. A restart resumes from the
streaming checkpoint; a re-run micro-batch merges the same keys again and
leaves the same table, so no row is lost or counted twice.

Payments are never deduplicated: each cleaned row is appended once through
the file sink, whose commit log makes the append exactly-once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.functions.expressions import nulls_last_key
from salesmart.operators import cleaning, modeling
from salesmart.operators.cleaning import CleaningRules
from salesmart.sources.storage import read_stored, replace_keys

AVAILABLE_NOW = {"availableNow": True}
# Stored stream tables are kept in this many key-hash folders, so a micro-batch
# rewrites only the folders of the keys it changed; raise it with the table size.
STREAM_BUCKETS = 32


def best_rows(raw_stream: DataFrame, rules: CleaningRules) -> DataFrame:
    """Streaming survivors: per key, the row smallest by the survivor order.

    Row rules (required columns, positive money) are applied first, exactly
    as in batch cleaning; the status rule is applied when rows are stored.
    """
    passing = cleaning.row_filters(raw_stream, rules)
    best = passing.groupBy(*rules.key).agg(F.min(nulls_last_key(rules.survivor_order)).alias("__best"))
    return best.select(*rules.key, *[F.col("__best").getField(c).alias(c) for c in rules.survivor_order])


def _start(df: DataFrame, name: str, checkpoint_location: str, trigger: Mapping, sink) -> StreamingQuery:
    return (df.writeStream.queryName(name).outputMode("update")
              .option("checkpointLocation", checkpoint_location)
              .trigger(**trigger).foreachBatch(sink).start())


def start_curated_stream(raw_stream: DataFrame, rules: CleaningRules, table_path: str,
                         checkpoint_location: str, trigger: Mapping = AVAILABLE_NOW,
                         buckets: int = STREAM_BUCKETS) -> StreamingQuery:
    """Keep the cleaned table at ``table_path`` equal to batch cleaning of all rows so far.

    When a late row becomes its key's survivor it replaces the stored row;
    for orders, the key appears or disappears as the new survivor's status
    is or is not 'delivered'.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        changed = batch.checkpoint(eager=True)
        spark = changed.sparkSession
        replace_keys(spark, table_path, rules.key, changed, cleaning.finish(changed, rules), buckets)

    return _start(best_rows(raw_stream, rules), f"curated_{rules.table}", checkpoint_location, trigger, merge)


def start_item_totals_stream(raw_items: DataFrame, lines_path: str, totals_path: str,
                             checkpoint_location: str, trigger: Mapping = AVAILABLE_NOW,
                             buckets: int = STREAM_BUCKETS) -> StreamingQuery:
    """Keep cleaned order lines and per-order line totals current.

    A micro-batch merges its changed lines, then recomputes totals only for
    the orders those lines belong to, from the stored lines.
    """
    rules = cleaning.ITEM_RULES

    def merge(batch: DataFrame, batch_id: int) -> None:
        changed = batch.checkpoint(eager=True)
        spark = changed.sparkSession
        replace_keys(spark, lines_path, rules.key, changed, cleaning.finish(changed, rules), buckets)
        orders = changed.select("order_id").distinct()
        lines = read_stored(spark, "items", lines_path).join(orders, "order_id", "left_semi")
        replace_keys(spark, totals_path, ["order_id"], orders, modeling.item_totals(lines), buckets)

    return _start(best_rows(raw_items, rules), "item_totals", checkpoint_location, trigger, merge)


def start_curated_payments_stream(raw_payments: DataFrame, table_path: str, checkpoint_location: str,
                                  trigger: Mapping = AVAILABLE_NOW) -> StreamingQuery:
    """Append every cleaned payment row once (file sink, exactly-once)."""
    return (cleaning.curate_payments(raw_payments).writeStream.queryName("curated_payments")
            .format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint_location)
            .trigger(**trigger).start(table_path))


def payment_totals_updates(raw_payments: DataFrame) -> DataFrame:
    """Streaming per-order payment totals over cleaned payment rows.

    The principal type is a minimum over (sequence, type), so a lower
    sequence arriving late replaces it.
    """
    return modeling.payment_totals(cleaning.curate_payments(raw_payments))


def start_payment_totals_stream(raw_payments: DataFrame, totals_path: str, checkpoint_location: str,
                                trigger: Mapping = AVAILABLE_NOW, buckets: int = STREAM_BUCKETS) -> StreamingQuery:
    def merge(batch: DataFrame, batch_id: int) -> None:
        changed = batch.checkpoint(eager=True)
        replace_keys(changed.sparkSession, totals_path, ["order_id"], changed, changed, buckets)

    return _start(payment_totals_updates(raw_payments), "payment_totals", checkpoint_location, trigger, merge)


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait for streams started with an ``availableNow`` trigger to finish."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
