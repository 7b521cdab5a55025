"""Stored layers of the warehouse: where each table lives and how it is written.

Layout under a warehouse root (any path Spark can write: HDFS, object store,
shared file system)::

    raw/<raw table>            copies of the four raw tables
    clean/<table>              cleaned tables (orders, items, payments, customers)
    deliveries/<raw table>     later deliveries of raw rows, one folder per delivery id
    loads/record               which deliveries the raw layer holds, and how many rows
    audit/cleaning_audit       row counts of the last cleaning run
    rejects/<raw table>        removed raw rows with the rule they failed
    model/<table>              customer_dimension, order_dimension, item_fact, payment_fact
    published/sales_mart       the mart, partitioned by purchase year: two folders in turn, and a note of the current one
    state/<stream>             streaming checkpoints

Every write replaces its table (Spark ``overwrite``), so running a job again
leaves the same contents, never extra rows. Merges (:func:`replace_keys`)
rewrite a table with some keys replaced, which is equally repeatable.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart.operators.dedupe import without_keys
from salesmart.operators.keys import COMPRESSION, stage_folder
from salesmart.sources.raw import RAW_SCHEMAS, read_parquet_table

CLEAN_FOR_RAW = {"shop_orders": "orders", "order_items": "items",
                 "order_payments": "payments", "shop_customers": "customers"}


@dataclass(frozen=True)
class Warehouse:
    root: str

    def path(self, layer: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{table}"

    def raw(self, table: str) -> str:
        return self.path("raw", table)

    def clean(self, table: str) -> str:
        return self.path("clean", table)

    def model(self, table: str) -> str:
        return self.path("model", table)

    def published_mart(self) -> str:
        return self.path("published", "sales_mart")

    def audit(self) -> str:
        return self.path("audit", "cleaning_audit")

    def rejects(self, table: str) -> str:
        return self.path("rejects", table)

    def state(self, name: str) -> str:
        return self.path("state", name)

    def delivery(self, table: str, delivery_id: str) -> str:
        return f"{self.path('deliveries', table)}/delivery={delivery_id}"

    def deliveries(self, table: str) -> str:
        return self.path("deliveries", table)

    def loads(self) -> str:
        return self.path("loads", "record")

    def raw_paths(self) -> dict[str, str]:
        return {t: self.raw(t) for t in RAW_SCHEMAS}


def overwrite(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Store ``df`` as Parquet at ``path``, replacing what was there."""
    last = _last_replacement(df.sparkSession, path)
    if last is not None and not last["done"]:  # what a stopped merge left to do is void now
        _note(df.sparkSession, path, last | {"done": True})
    writer = df.write.mode("overwrite").option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def overwrite_counted(df: DataFrame, path: str, partition_by: str | None = None) -> int:
    """Store ``df`` like :func:`overwrite` and return the number of rows written.

    The count is observed in the write job itself (its final stage, whose
    task results Spark applies once each), so no second pass is needed and
    the number always describes the files just stored.
    """
    seen = Observation(f"rows_{uuid.uuid4().hex}")
    overwrite(df.observe(seen, F.count(F.lit(1)).alias("rows")), path, partition_by)
    return int(seen.get["rows"])


def write_note(spark: SparkSession, path: str, content: dict) -> None:
    """Replace a small JSON file in one step: readers find the old content or the new, never a part."""
    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark.sparkContext._jsc.hadoopConfiguration()
    target = hadoop.Path(path)
    files = target.getFileSystem(conf)
    target = files.makeQualified(target)
    draft = hadoop.Path(f"{target}.{uuid.uuid4().hex}")
    out = files.create(draft, False)
    out.write(bytearray(json.dumps(content), "utf-8"))
    out.close()
    rename = getattr(hadoop, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    hadoop.FileContext.getFileContext(target.toUri(), conf).rename(draft, target, options)


def read_note(spark: SparkSession, path: str) -> dict | None:
    """The content of :func:`write_note`'s file, or None where there is none."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(where):
        return None
    stream = files.open(where)
    content = bytes(stream.readAllBytes())
    stream.close()
    return json.loads(content)


def publish(df: DataFrame, path: str, partition_by: str | None = None, keep_previous: bool = True) -> DataFrame:
    """Store ``df`` beside the version that readers use, then switch them over to it in one step.

    A stop at any time leaves the earlier version whole and current. ``df`` may
    read that version. It stays on disk until the publication after the next,
    for readers that are still at it; without ``keep_previous`` it is emptied
    at once. One job may publish to a path at a time.
    """
    spark = df.sparkSession
    current = read_note(spark, f"{path}/current")
    folder = "b" if current and current["folder"] == "a" else "a"
    overwrite(df, f"{path}/{folder}", partition_by)
    write_note(spark, f"{path}/current", {"folder": folder, "schema": df.schema.jsonValue()})
    if current and not keep_previous:
        overwrite(df.limit(0), f"{path}/{current['folder']}", partition_by)
    return read_published(spark, path)


def read_published(spark: SparkSession, path: str) -> DataFrame | None:
    """The current version of a published table, or None if none was published."""
    current = read_note(spark, f"{path}/current")
    if current is None:
        return None
    # An empty table has no files to take the schema from.
    return spark.read.schema(StructType.fromJson(current["schema"])).parquet(f"{path}/{current['folder']}")


BUCKET = "__bucket"


def _exists(spark: SparkSession, path: str) -> bool:
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def _last_replacement(spark: SparkSession, path: str) -> dict | None:
    """What is noted beside the table about its last replacement, if anything is."""
    return read_note(spark, f"{path.rstrip('/')}.replacement")


def _note(spark: SparkSession, path: str, row: dict) -> None:
    write_note(spark, f"{path.rstrip('/')}.replacement", row)


def _replace(spark: SparkSession, path: str, staged: str, mode: str, partition: str | None = None,
             buckets: int | None = None, columns: Sequence[str] | None = None) -> None:
    row = {"staged": staged, "mode": mode, "partition": partition, "buckets": buckets, "columns": columns, "done": False}
    _note(spark, path, row)
    rows = spark.read.parquet(staged)
    writer = ((rows.select(*columns) if columns else rows).write.mode("overwrite").option("compression", COMPRESSION)
              .option("partitionOverwriteMode", mode))
    (writer.partitionBy(partition) if partition else writer).parquet(path)
    _note(spark, path, row | {"done": True})


def replace_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Store ``df`` at ``path`` like :func:`overwrite`, so that a stop while writing loses nothing.

    ``df`` may read the very table that it replaces.
    """
    _replace(df.sparkSession, path, stage_folder(df, "replacement"), "static", partition_by)


def copy_table(spark: SparkSession, source: str, path: str, columns: Sequence[str]) -> None:
    """Replace the table at ``path`` by columns of the one at ``source``.

    A stop while writing loses nothing: the next read of ``path`` finishes the copy, so read it before ``source`` changes.
    """
    _replace(spark, path, source, "static", columns=list(columns))


def finish_replacement(spark: SparkSession, path: str) -> None:
    """Complete a replacement that was stopped while it wrote, from its staged rows."""
    last = _last_replacement(spark, path)
    if last is not None and not last["done"]:
        _replace(spark, path, last["staged"], last["mode"], last["partition"], last["buckets"], last.get("columns"))


def read_stored(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read a stored table; a missing one raises an error naming it.

    The key-bucket folder column of merged tables is layout, not data, and
    is left out.
    """
    finish_replacement(spark, path)
    df = read_parquet_table(spark, table, path)
    return df.drop(BUCKET) if BUCKET in df.columns else df


def read_if_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored table at ``path``, or None when that path does not exist; other read errors are raised."""
    finish_replacement(spark, path)
    return spark.read.parquet(path) if _exists(spark, path) else None


def _bucket_of(keys: Sequence[str], buckets: int) -> str:
    return f"pmod(xxhash64({', '.join('`' + k + '`' for k in keys)}), {int(buckets)})"


def replace_keys(spark: SparkSession, path: str, keys: Sequence[str], touched: DataFrame,
                 rows: DataFrame, buckets: int | None = None) -> None:
    """Merge into a stored table: every stored row whose key is in ``touched``
    is replaced by the ``rows`` of that key (none, if the key left the table).

    The merged rows are staged in the checkpoint folder and noted beside the
    table before they overwrite it. A run that stops while it writes loses
    nothing: the next read or merge finishes from the staged rows. Merging
    the same change twice leaves the same table.

    With ``buckets``, a new table is stored in folders by a hash of its key
    and only the folders holding touched keys are read and rewritten (dynamic
    partition overwrite); the bucket numbers reaching the driver are at most
    ``buckets``. A stored table keeps the number of folders it began with,
    whatever later calls ask for. Without it, the whole table is rewritten.
    """
    stored = read_if_stored(spark, path)
    if stored is not None:
        if BUCKET in stored.columns:
            last = _last_replacement(spark, path)
            buckets = last["buckets"] if last is not None and last["buckets"] else buckets
        else:
            buckets = None
    touched_keys = touched.select(*keys).distinct()
    if buckets is None:
        merged = rows
        if stored is not None:
            merged = stored.join(touched_keys, list(keys), "left_anti").unionByName(rows.select(*stored.columns))
        replace_table(merged, path)
        return

    bucket = _bucket_of(keys, buckets)
    rows, mode = rows.withColumn(BUCKET, F.expr(bucket)), "dynamic"
    if stored is None:
        staged = stage_folder(rows, "merge")
    else:
        hit = sorted(r[0] for r in touched.select(F.expr(bucket).alias("b")).distinct().collect())
        if not hit:
            return
        affected = stored.where(F.col(BUCKET).isin(hit))
        staged = stage_folder(without_keys(affected, keys, touched_keys)
                              .unionByName(rows.select(*affected.columns)), "merge")
        kept = {r[0] for r in spark.read.parquet(staged).select(BUCKET).distinct().collect()}
        if set(hit) - kept:
            # A touched bucket lost all its rows; a dynamic overwrite would leave its old
            # folder behind, so this merge rewrites the whole table instead.
            mode = "static"
            staged = stage_folder(stored.join(touched_keys, list(keys), "left_anti")
                                  .unionByName(rows.select(*stored.columns)), "merge")
    _replace(spark, path, staged, mode, BUCKET, buckets)
