"""Text helpers shared by the corpus operators: byte blocks, word and shingle hashes.

Everything here works on whole Arrow batches with numpy, so a text is never
walked character by character in Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5

_BASE = 0x9E3779B97F4A7C13  # odd, and 3 modulo 8
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_CODES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_CODES[ord("A"):ord("Z") + 1] = _BYTE_CODES[ord("a"):ord("z") + 1]
_powers = {1: np.ones(1, np.uint64), -1: np.ones(1, np.uint64)}


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def text_key(text: str = "text") -> F.Column:
    """With the doc_id, names one document even where ids are null or repeated."""
    return F.xxhash64(F.coalesce(F.col(text).cast("string"), F.lit("")))


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``kept`` names by doc_id and text_key; a fully repeated row stays once."""
    named = kept.select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__text")).distinct()
    rows = docs.withColumn("__key", text_key()).join(
        named, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__key") == F.col("__text")))
    turn = F.row_number().over(Window.partitionBy("__id", "__text").orderBy("__text"))
    return rows.withColumn("__turn", turn).where("__turn = 1").select(*[F.col(f"`{c}`") for c in docs.columns])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int, sign: int = 1) -> np.ndarray:
    """BASE ** (sign * i) modulo 2**64 for i < n; kept for the next call."""
    if len(_powers[sign]) < n:
        factors = np.full(n, _BASE if sign > 0 else _INVERSE, np.uint64)
        factors[0] = 1
        _powers[sign] = np.multiply.accumulate(factors)
    return _powers[sign][:n]


def byte_block(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column end to end, and where each text starts (one entry more than texts)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def blocks(batches: Iterator[pa.RecordBatch], text: str, max_bytes: int, max_rows: int) -> Iterator[pa.Table]:
    """Regroup Arrow batches into tables of about ``max_bytes`` of text, and never more than ``max_rows`` rows."""
    held, size, rows = [], 0, 0
    for batch in batches:
        at = 0
        while at < len(batch):
            rest = batch.slice(at)
            lengths = np.cumsum(pc.fill_null(pc.binary_length(rest[text]), 0).to_numpy(zero_copy_only=False))
            take = min(max(1, int(np.searchsorted(lengths, max_bytes - size))), max_rows - rows, len(rest))
            held.append(rest.slice(0, take))
            size, rows, at = size + int(lengths[take - 1]), rows + take, at + take
            if size >= max_bytes or rows >= max_rows or at < len(batch):
                yield pa.Table.from_batches(held)
                held, size, rows = [], 0, 0
    if held:
        yield pa.Table.from_batches(held)


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and where each text's words start.

    Words are the longest runs without ASCII white space; A-Z count as a-z.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    space = _SPACE[data]
    edge = np.ones(len(data), bool)
    edge[1:] = space[:-1]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    edge[inner] = True
    starts = np.flatnonzero(edge & ~space)
    last = np.ones(len(data), bool)
    last[:-1] = space[1:]
    last[inner - 1] = True
    ends = np.flatnonzero(last & ~space) + 1
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers(len(data)), out=total[1:])
    hashes = (total[ends] - total[starts]) * powers(len(data), -1)[starts]
    return mix(hashes + (ends - starts).astype(np.uint64)), np.searchsorted(starts, bounds)


def shingle_sets(data: np.ndarray, bounds: np.ndarray, width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its ``width``-word shingles.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    words, at = word_hashes(data, bounds)
    factor = np.uint64(0xD6E8FEB86659FD93)
    rolled = words.copy()
    for i in range(1, width):
        rolled[:len(words) - i] = rolled[:len(words) - i] * factor + words[i:]
    rolled = mix(rolled)
    sets = []
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        if b - a >= width:
            sets.append(np.unique(rolled[a:b - width + 1]))
        elif b > a:
            whole = np.array([b - a], np.uint64)
            for i in range(a, b):
                whole = whole * factor + words[i]
            sets.append(mix(whole))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
