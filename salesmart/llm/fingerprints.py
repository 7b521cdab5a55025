"""Document fingerprints: one-permutation MinHash in packed low-order bits.

A text's five-word shingles are hashed once. The top bits of a hash choose one
of BINS bins, and every bin keeps its smallest hash. An empty bin takes over
the value of a filled one, chosen by a hash of both bins (optimal
densification), so short texts compare as well as long ones. Only the lowest
eight bits of every bin are stored; the likeness of two fingerprints is
corrected for bins that agree by chance.

All of it is built-in SQL functions on one row, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.texts import SHINGLE_WORDS, documents

BINS = 128
_TOP = 64 - (BINS.bit_length() - 1)  # a hash without its bin
_BITS = 8
_CHANCE = 2.0 ** -_BITS
BUCKET_ROWS = 3000
BUCKETS = 4096


def _let(value: F.Column, use: Callable[[F.Column], F.Column]) -> F.Column:
    """``use(value)`` with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _bins(text: F.Column) -> F.Column:
    """The smallest hash of every filled bin, in the order of bins. A text without words counts as one empty shingle."""
    words = F.array_remove(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), "")
    hashes = _let(words, lambda w: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(w) - (SHINGLE_WORDS - 1), F.lit(1))),
        lambda i: F.xxhash64(F.slice(w, i, SHINGLE_WORDS))))
    return _let(F.sort_array(hashes), lambda s: F.filter(s, lambda h, i: (i == 0) | (
        F.shiftright(h, _TOP) != F.shiftright(F.get(s, i - 1), _TOP))))


def fingerprint(text: F.Column) -> F.Column:
    """The fingerprint of a text as BINS numbers of eight bits."""
    def fill(least: F.Column) -> F.Column:
        bins = F.transform(least, lambda h: F.shiftright(h, _TOP).cast("int"))
        return _let(bins, lambda filled: F.transform(F.sequence(F.lit(-BINS // 2), F.lit(BINS // 2 - 1)), lambda b: _let(
            F.array_position(filled, b).cast("int"), lambda at: F.get(least, F.when(at > 0, at - 1).otherwise(
                F.array_min(F.transform(filled, lambda f, i: F.hash(b, f).cast("bigint") * BINS + i)).bitwiseAND(BINS - 1)
                .cast("int"))).bitwiseAND((1 << _BITS) - 1).cast("int"))))

    return _let(_bins(text), fill)


def packed(prints: F.Column) -> F.Column:
    """A fingerprint as text, two hexadecimal digits for each bin."""
    return F.lower(F.array_join(F.transform(prints, lambda x: F.lpad(F.hex(x), 2, "0")), ""))


def likeness(a: F.Column, b: F.Column) -> F.Column:
    """Estimated Jaccard similarity of the shingles behind two fingerprints, from 0 to 1."""
    same = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda x: x)) / BINS
    return F.greatest(F.lit(0.0), (same - _CHANCE) / (1 - _CHANCE))


def _in_order(docs: DataFrame) -> DataFrame:
    """doc_id and text in buckets of neighbouring ids; each bucket ends with a copy of the next one's first row.

    So every row finds its successor inside its bucket, and no task holds all
    rows. The last row is followed by the first of all; null ids come last.
    """
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    count = rows.count()
    parts = min(BUCKETS, count // BUCKET_ROWS + 1)
    bounds = rows.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)] or [0.5])).first()[0] or []
    bounds = sorted(set(bounds)) if parts > 1 else []
    place = F.size(F.filter(F.lit(bounds).cast("array<bigint>"), lambda x: x <= F.col("doc_id"))) if bounds else F.lit(0)
    rows = rows.withColumn("bucket", F.when(F.col("doc_id").isNull(), len(bounds)).otherwise(place))
    heads = rows.groupBy("bucket").agg(F.min("doc_id").alias("doc_id"))
    before = F.coalesce(F.lag("bucket").over(Window.orderBy("bucket")), F.max("bucket").over(Window.partitionBy()))
    # One row for each bucket, BUCKETS at most.
    heads = heads.select(F.col("bucket").alias("of"), F.col("doc_id").alias("head"), before.alias("into"))
    first = rows.join(F.broadcast(heads), (F.col("bucket") == F.col("of")) & F.col("doc_id").eqNullSafe(F.col("head")))
    first = first.groupBy("of", "into").agg(F.min(F.struct("doc_id", "text")).alias("r"))
    return rows.withColumn("copy", F.lit(False)).union(first.select("r.doc_id", "r.text", "into", F.lit(True)))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Every text beside an edited one, in which the next document's beginning replaces the second half.

    ``docs`` needs doc_id and text; other columns are ignored. A null text
    counts as empty. Rows follow each other by doc_id, then text. Returns
    doc_id, text, edited, their fingerprints (arrays) and that of the next document.
    """
    order = Window.partitionBy("bucket").orderBy("copy", F.col("doc_id").asc_nulls_last(), "text")
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.left("text", F.length("text") - half), F.left("next_text", half))
    rows = _in_order(docs).withColumn("next_text", F.lead("text").over(order)).withColumn("edited", edited)
    rows = rows.select("bucket", "copy", "doc_id", "text", "edited", fingerprint(F.col("text")).alias("print"),
                       fingerprint(F.coalesce("edited", F.lit(""))).alias("edited_print"))
    return rows.withColumn("next_print", F.lead("print").over(order)).where("NOT copy").drop("bucket", "copy")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and its edited text, and how alike they and the next document's are."""
    return edited_fingerprints(documents(spark, folder)).select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        packed(F.col("print")).alias("fingerprint"), packed(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next_print")).alias("near_next"))
