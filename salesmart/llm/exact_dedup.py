"""Exact duplicates: texts that are equal but for white space.

Each partition counts its texts' fingerprints in a counting quotient filter: a
fingerprint's high bits (the quotient) pick a run, its low bits (the
remainder) stand sorted inside the run beside a count. Filters of equal shape
merge without loss by merging those sorted runs, so the counts of all
partitions add up exactly. Filters are cut into slices by the highest bits;
a slice of every partition meets in one task, and slices grow in number with
the table. Only texts whose fingerprint is counted more than once go on to
the comparison by the SHA-256 of all their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.texts import documents, text_key
from salesmart.operators.keys import stage

SLICE_TEXTS = 100_000  # fingerprints that one slice holds, about
WHITE_SPACE = r"[\x20\x09-\x0D]+"


@dataclass
class QuotientFilter:
    """Sorted remainders in one run per quotient, each with a count."""

    runs: np.ndarray  # remainders in the run of each quotient
    remainders: np.ndarray
    counts: np.ndarray
    quotient_bits: int
    remainder_bits: int

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray, quotient_bits: int, remainder_bits: int) -> QuotientFilter:
        """Count ``keys``, unsigned numbers of quotient_bits + remainder_bits bits; equal keys add up."""
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
        counts = np.add.reduceat(counts, first) if len(keys) else counts
        keys = keys[first]
        runs = np.bincount((keys >> np.uint64(remainder_bits)).astype(np.int64), minlength=1 << quotient_bits)
        return cls(runs.astype("<u4"), keys & np.uint64((1 << remainder_bits) - 1), counts.astype("<i8"),
                   quotient_bits, remainder_bits)

    def keys(self) -> np.ndarray:
        quotients = np.repeat(np.arange(len(self.runs), dtype=np.uint64), self.runs)
        return quotients << np.uint64(self.remainder_bits) | self.remainders

    def merge(self, *others: QuotientFilter) -> QuotientFilter:
        """One filter with the counts of all; nothing is lost or estimated."""
        every = (self, *others)
        return QuotientFilter.build(np.concatenate([f.keys() for f in every]),
                                    np.concatenate([f.counts for f in every]),
                                    self.quotient_bits, self.remainder_bits)


def _shape(slice_bits: int) -> tuple[int, int]:
    return 12, 64 - slice_bits - 12


def _filters(slice_bits: int):
    """Fingerprints of a partition to the slices of its filter."""
    quotient_bits, remainder_bits = _shape(slice_bits)
    width = np.uint64(quotient_bits + remainder_bits)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        prints = [b["fingerprint"].to_numpy().view(np.uint64) for b in batches]
        keys, counts = np.unique(np.concatenate(prints or [np.zeros(0, np.uint64)]), return_counts=True)
        slices = keys >> width if slice_bits else np.zeros(len(keys), np.uint64)
        for s in np.unique(slices):
            own = slices == s
            low = keys[own] & np.uint64((1 << int(width)) - 1)
            f = QuotientFilter.build(low, counts[own], quotient_bits, remainder_bits)
            yield pd.DataFrame({"slice": [int(s)], "runs": [f.runs.tobytes()],
                                "remainders": [f.remainders.astype("<u8").tobytes()], "counts": [f.counts.tobytes()]})
    return run


def _repeated(slice_bits: int):
    """The slices of all partitions to the fingerprints counted more than once."""
    quotient_bits, remainder_bits = _shape(slice_bits)

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        parts = [QuotientFilter(np.frombuffer(r.runs, "<u4"), np.frombuffer(r.remainders, "<u8"),
                                np.frombuffer(r.counts, "<i8"), quotient_bits, remainder_bits)
                 for r in rows.itertuples()]
        whole = parts[0].merge(*parts[1:])
        high = int(rows["slice"].iloc[0]) << (64 - slice_bits)
        keys = whole.keys()[whole.counts > 1] | np.uint64(high)
        return pd.DataFrame({"fingerprint": keys.view(np.int64)})
    return run


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """For every row, which row of the equal texts stays.

    ``docs`` needs doc_id and text; other columns are ignored. Texts are
    equal when they match after every ASCII white-space character is removed;
    a null text counts as empty, so all null, empty and blank texts are equal.
    The row with the most characters stays, among those the smallest doc_id
    (a null id comes last), and one of fully repeated rows. Returns one row
    per input row: doc_id, keep_id, group_size, kept, text_sha256, text_key.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    bare = F.regexp_replace(text, WHITE_SPACE, "")
    rows = stage(docs.select("doc_id", text_key().alias("text_key"), F.length(text).alias("chars"), bare.alias("bare"))
                 .select("doc_id", "text_key", "chars", F.xxhash64("bare").alias("fingerprint"),
                         F.sha2("bare", 256).alias("text_sha256"), F.monotonically_increasing_id().alias("row")),
                 "text-hashes")
    slice_bits = (rows.count() // SLICE_TEXTS).bit_length()
    repeated = (rows.select("fingerprint")
                .mapInPandas(_filters(slice_bits), "slice long, runs binary, remainders binary, counts binary")
                .groupBy("slice").applyInPandas(_repeated(slice_bits), "fingerprint long"))
    best = F.min(F.struct(-F.col("chars"), F.col("doc_id").isNull(), F.col("doc_id").alias("keep_id"),
                          F.col("row").alias("keep_row")))
    groups = (rows.join(repeated, "fingerprint", "left_semi").groupBy("fingerprint", "text_sha256")
              .agg(best.alias("best"), F.count(F.lit(1)).alias("group_size"))
              .select("text_sha256", "best.keep_id", "best.keep_row", "group_size"))
    return (rows.join(groups, "text_sha256", "left")
            .select("doc_id", F.when(F.col("keep_row").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).alias("group_size"),
                    F.coalesce(F.col("row") == F.col("keep_row"), F.lit(True)).alias("kept"), "text_sha256", "text_key"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of its exact copies."""
    return exact_duplicates(documents(spark, folder)).drop("text_key")
