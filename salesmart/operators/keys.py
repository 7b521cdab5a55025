"""Dense surrogate keys and dense positions (1..N in a global order).

``row_number()`` over an un-partitioned window would pull the whole table
into a single task. Instead the table is range-partitioned and sorted by the
order columns (Spark samples the bounds, so skewed values still spread), each
row takes its position inside its partition, and a per-partition row count
turns those positions into global ones (the same scheme as RDD
``zipWithIndex``). Counts and final rows must see the same partitions, so the
sorted rows are computed once: jobs that store their result at once have the
executors keep them meanwhile, others write them as a Parquet table in the
session's checkpoint folder.

Only one count per partition reaches the driver, which is bounded by the
partition count, not by the data.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_PARTITION_SHIFT = 33  # monotonically_increasing_id(): partition index << 33 | row index
_ROW_MASK = (1 << _PARTITION_SHIFT) - 1


# Ids of random digits halve with zstd; the default codec leaves them as they are.
COMPRESSION = "zstd"

@dataclass
class _Copies:
    folders: list[str] = field(default_factory=list)
    kept: list[DataFrame] = field(default_factory=list)


# What the running job staged or had executors keep within temporary_copies(), if it asked for that.
_copies: ContextVar[_Copies | None] = ContextVar("copies", default=None)


class CheckpointDirMissing(RuntimeError):
    pass


@contextmanager
def temporary_copies(spark: SparkSession) -> Iterator[None]:
    """Delete, at its end, every folder that the block staged, and release what executors kept for it.

    For jobs that have stored all their results by then. A block that fails
    deletes no folder, as a restart may finish from its staged rows.
    """
    if _copies.get() is not None:  # the outer job deletes them
        yield
        return
    copies = _Copies()
    token = _copies.set(copies)
    try:
        yield
        for folder in copies.folders:
            where = spark._jvm.org.apache.hadoop.fs.Path(folder)
            where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(where, True)
    finally:
        _copies.reset(token)
        for df in copies.kept:
            df.unpersist()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` for this session.

    When a local session names none, a folder inside its warehouse directory
    is set as the checkpoint folder. On a cluster that directory may be a
    local disk, so there the setting is required.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if not path:
            warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
            if not warehouse or not spark.sparkContext.master.startswith("local"):
                raise CheckpointDirMissing(
                    "set spark.checkpoint.dir to a folder every executor can reach "
                    "(dense keys and stored jobs cut their lineage there)")
            path = warehouse.rstrip("/") + "/salesmart-checkpoints"
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir()
    return path


def stage_folder(df: DataFrame, label: str) -> str:
    """Write ``df`` as Parquet into a new folder of the checkpoint folder and return that folder."""
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/salesmart-{label}-{uuid.uuid4().hex}"
    if _copies.get() is not None:
        _copies.get().folders.append(path)
    df.write.option("compression", COMPRESSION).parquet(path)
    return path


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet in the checkpoint folder and read it back.

    Cuts the lineage: values computed once (positions, row ids) are read back
    unchanged by every later use, even when tasks are re-run.
    """
    return df.sparkSession.read.schema(df.schema).parquet(stage_folder(df, label))


def compute_once(df: DataFrame, label: str) -> DataFrame:
    """``df`` for several uses that must see the same partitions.

    Within :func:`temporary_copies` executors keep its rows, in memory as far
    as there is room, until the block ends. Elsewhere nobody could tell when
    they may go, so the rows are staged.
    """
    copies = _copies.get()
    if copies is None:
        return stage(df, label)
    copies.kept.append(df.persist())
    return df


def with_dense_position(df: DataFrame, order_by: Sequence[str | Column], name: str) -> DataFrame:
    """Add ``name`` = 1..N following ascending ``order_by`` (nulls first).

    Rows equal in every order column get distinct, arbitrary positions; when
    the order columns form a key, the numbering is fully determined.
    """
    cols = list(df.columns)
    ranked = compute_once(df.orderBy(*order_by)
                            .withColumn("__pos", F.monotonically_increasing_id()), "positions")
    part = F.shiftright(F.col("__pos"), _PARTITION_SHIFT)
    # One number per partition: bounded by the partition count, not the data.
    sizes = dict(ranked.groupBy(part.alias("p")).agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, running = [], 0
    for p in range(max(sizes, default=-1) + 1):
        offsets.append(running)
        running += sizes.get(p, 0)
    if not offsets:
        return ranked.select(*cols, F.lit(None).cast("bigint").alias(name))
    # One array literal, looked up by partition index: a single expression however many partitions.
    table = ", ".join(f"{o}L" for o in offsets)
    position = (f"element_at(array({table}), CAST(shiftright(__pos, {_PARTITION_SHIFT}) AS INT) + 1)"
                f" + (__pos & {_ROW_MASK}L) + 1")
    return ranked.selectExpr(*[f"`{c}`" for c in cols], f"{position} AS `{name}`")
