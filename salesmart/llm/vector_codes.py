"""Embeddings as short codes: a vector's parts, each replaced by the nearest entry of a small codebook.

Components become whole numbers once, and everything after that is exact:
means are floored, ties go to the lower entry, and so the codes do not depend
on how Spark cuts the table.

The nearest entry is found on Walsh-Hadamard transforms, which keep distances
(times the transform's length). Their coefficients are added up from the
slowest-changing one on. An entry leaves the search as soon as its sum so far
exceeds the full distance of a better one.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from salesmart.operators.keys import stage

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6

BROADCAST_LABELS = 100_000


def largest_component(width: int, parts: int = PARTS) -> float:
    """Up to it, all squared distances of vectors ``width`` long fit 64 bits, transformed ones included."""
    step = width // parts
    return math.isqrt((1 << 61) // (max(_padded(step), parts) * step)) / SCALE


def _padded(step: int) -> int:
    return 1 << max(0, step - 1).bit_length()


def walsh(rows: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row, padded with zeros to a power of two, in sequency order."""
    size = _padded(rows.shape[1])
    out = np.zeros((len(rows), size), np.int64)
    out[:, :rows.shape[1]] = rows
    return _transformed(out)[:, _sequency(size)]


def _transformed(rows: np.ndarray) -> np.ndarray:
    half, size = 1, rows.shape[1]
    while half < size:
        pairs = rows.reshape(len(rows), size // (2 * half), 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(rows), size)
        half *= 2
    return rows


def _sequency(size: int) -> np.ndarray:
    """Coefficients by the number of sign changes of their wave."""
    waves = _transformed(np.eye(size, dtype=np.int64))
    return np.argsort((waves[1:] != waves[:-1]).sum(0), kind="stable")


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry for each row, the lower one on ties, and its squared distance."""
    if not len(parts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    a, c = walsh(parts), walsh(entries)
    size = a.shape[1]
    first = (size + 1) // 2
    partial = np.zeros((len(a), len(c)), np.int64)
    for i in range(first):
        partial += (a[:, i, None] - c[None, :, i]) ** 2
    rows = np.arange(len(a))
    leader = partial.argmin(1)
    bound = partial[rows, leader] + ((a[:, first:] - c[leader, first:]) ** 2).sum(1)
    row, entry = np.nonzero(partial <= bound[:, None])
    total = partial[row, entry]
    for i in range(first, size):
        total = total + (a[row, i] - c[entry, i]) ** 2
        stays = total <= bound[row]
        row, entry, total = row[stays], entry[stays], total[stays]
    order = np.lexsort((entry, total, row))
    best = order[np.concatenate([[True], row[order][1:] != row[order][:-1]])]
    return entry[best], total[best] // size


def _whole_numbers(vectors: pa.Array, width: int) -> np.ndarray:
    """Components times SCALE, floored: rows x width."""
    components = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    return np.floor(components * SCALE).astype(np.int64).reshape(-1, width)


def _cut(vectors: np.ndarray, parts: int) -> Iterator[np.ndarray]:
    step = vectors.shape[1] // parts
    return (vectors[:, p * step:(p + 1) * step] for p in range(parts))


def _entry_sums(books: np.ndarray, width: int):
    """Vectors of a partition to the sums and counts of the parts assigned to each entry."""
    parts, entries, step = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, step + 1), np.int64)
        for b in batches:
            vectors = _whole_numbers(b["vector"], width)
            for p, own in enumerate(_cut(vectors, parts)):
                index, _ = nearest(own, books[p])
                order = np.argsort(index, kind="stable")
                used, start, count = np.unique(index[order], return_index=True, return_counts=True)
                if len(used):
                    sums[p, used, :step] += np.add.reduceat(own[order], start, axis=0)
                    sums[p, used, step] += count
        slots = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array(sums.ravel()[slots])], ["slot", "total"])
    return run


def fit_codebooks(vectors: DataFrame, width: int, parts: int = PARTS, entries: int = ENTRIES,
                  rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (parts x entries x components) fitted to all rows of (vec_id, vector), each vector ``width`` long.

    They start as the parts of the smallest vec_ids. One round assigns every
    part and moves each entry to the floored mean of its parts. The driver sees
    one number per codebook component and round, however many rows there are.
    """
    first = vectors.orderBy("vec_id").limit(entries).toArrow()
    start = _whole_numbers(first["vector"].combine_chunks(), width)
    books = np.stack(list(_cut(start, parts)))
    for _ in range(rounds):
        found = (vectors.select("vector").mapInArrow(_entry_sums(books, width), "slot int, total long")
                 .groupBy("slot").agg(F.sum("total")).collect())
        sums = np.zeros(books.size + books.shape[0] * books.shape[1], np.int64)
        for slot, total in found:
            sums[slot] = total
        sums = sums.reshape(*books.shape[:2], -1)
        count = sums[:, :, -1:]
        books = np.where(count > 0, sums[:, :, :-1] // np.maximum(count, 1), books)
    return books


def _coded(books: np.ndarray, width: int, kept: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            vectors = _whole_numbers(b["vector"], width)
            codes, error = np.zeros((len(vectors), len(books)), np.uint8), np.zeros(len(vectors), np.int64)
            for p, own in enumerate(_cut(vectors, len(books))):
                index, distance = nearest(own, books[p])
                codes[:, p] = index
                error += distance
            yield pa.RecordBatch.from_arrays(
                [*(b[c] for c in kept), pa.array([c.tobytes().hex() for c in codes], pa.string()),
                 pa.array(error)], [*kept, "code", "error"])
    return run


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """A code for every usable vector: vec_id, code, error, label_error, codebooks_sha256.

    ``vectors`` needs vec_id, embedding and label; other columns are ignored.
    Dropped are null and empty vectors, those with a null, NaN or infinite
    component or one above :func:`largest_component`, and those of another
    length than the one with the smallest vec_id. That length must be a
    multiple of ``parts``. ``error`` is the squared
    distance from the coded vector; ``label_error`` adds it up over a label's
    rows, with null labels as one. Repeated rows each count. With fewer usable
    vectors than ``entries``, the codebooks are that much smaller.
    """
    usable = vectors.selectExpr("vec_id", "label", "embedding AS vector").where(
        "size(vector) > 0 AND NOT exists(vector, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))")
    first = usable.orderBy("vec_id").select(F.size("vector")).first()
    if first is None:
        none = usable.selectExpr("vec_id", "'' AS code", "0L AS error", "0L AS label_error", "'' AS codebooks_sha256")
        return none.where("false")
    width = first[0]
    if width % parts:
        raise ValueError(f"vectors of {width} components cannot be cut into {parts} equal parts")
    usable = usable.where(f"size(vector) = {width} AND forall(vector, x -> abs(x) <= {largest_component(width, parts)}D)")
    books = fit_codebooks(usable.select("vec_id", "vector"), width, parts, entries, rounds)
    kept = ["vec_id", "label"]
    schema = StructType([*(usable.schema[c] for c in kept), StructField("code", StringType()), StructField("error", LongType())])
    coded = stage(usable.mapInArrow(_coded(books, width, kept), schema), "vector-codes")
    by_label = stage(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    if by_label.count() <= BROADCAST_LABELS:
        by_label = F.broadcast(by_label)
    by_label = by_label.withColumnRenamed("label", "of_label")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of a folder's embeddings."""
    return compress_vectors(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"))
