"""How far the sources of a language differ in the words they use.

Every word kept for a language has a smoothed share of each source's text and
of the whole language. Two sources are compared by the sum of their share
differences over all kept words; one source is described by the words that it
uses most beyond the language's own share.

The share difference of a word depends only on two counts, its count in the
source and in the language. So words are grouped into cells of equal counts,
the difference is evaluated once a cell, and cells are ranked by how many words
stand before them. Only cells that reach the report are opened into words.
All arithmetic is on whole numbers.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.texts import documents
from salesmart.operators.keys import stage

MIN_DOCUMENTS = 30  # a language keeps the words of at least so many of its documents
TOP_TERMS = 50
SMOOTHING = 5
SCALE = 1_000_000_000  # shares are counted in parts of it

HELD_WORDS = 300_000  # a task passes its counts on when it holds so many
BLOCK_TERMS = 4096  # words and
TILE_SOURCES = 256  # sources that one task compares at a time, about

# Bytes of a word as they are, A-Z as a-z, all others as a space. Every byte of a non-ASCII character is above 127.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language and source of a partition: how often each word occurs and in how many documents."""
    uses, holders = defaultdict(Counter), defaultdict(Counter)

    def passed_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), words in uses.items():
            own = holders[lang, source]
            terms = list(words)
            for at in range(0, len(terms), 50_000):
                part = terms[at:at + 50_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(part), pa.string()), pa.array([source] * len(part), pa.string()),
                     pa.array(part, pa.binary()).cast(pa.string()), pa.array([words[t] for t in part], pa.int64()),
                     pa.array([own[t] for t in part], pa.int64())], ["lang", "source", "term", "uses", "holders"])
        uses.clear()
        holders.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text"))):
            words = text.encode("utf-8", "replace").translate(_WORD_BYTES).split()
            uses[lang, source].update(words)
            holders[lang, source].update(set(words))
        if sum(map(len, uses.values())) > HELD_WORDS:
            yield from passed_on()
    yield from passed_on()


def _share(count: str, total: str, terms: str) -> str:
    """SQL: the smoothed share of ``count`` in ``total`` over ``terms`` kept words; 0 when none is kept."""
    return (f"CASE WHEN {terms} = 0 THEN 0L ELSE 1L + (CAST({count} + {SMOOTHING} AS DECIMAL(20, 0)) * {SCALE}) "
            f"DIV ({total} + {SMOOTHING} * {terms}) END")


def kept_terms(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Counts of the words that a language keeps: lang, source, term, uses, lang_uses, leads.

    ``leads`` is true in one row of each (lang, term).
    """
    rows = docs.selectExpr(*[f"coalesce(CAST({c} AS STRING), '') AS {c}" for c in ("lang", "source", "text")])
    counts = rows.mapInArrow(_count_words, "lang string, source string, term string, uses long, holders long")
    # One shuffle serves both groupings, as all rows of a word of a language meet.
    counts = counts.repartition("lang", "term").groupBy("lang", "source", "term").agg(
        F.sum("uses").alias("uses"), F.sum("holders").alias("holders"))
    of_term = Window.partitionBy("lang", "term")
    return (counts.withColumn("lang_uses", F.sum("uses").over(of_term))
            .withColumn("lang_holders", F.sum("holders").over(of_term))
            .withColumn("leads", F.col("source") == F.min("source").over(of_term))
            .where(F.col("lang_holders") >= min_documents)
            .select("lang", "source", "term", "uses", "lang_uses", "leads"))


def _group_sizes(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Every (lang, source) of the documents with its total, the language's total and number of kept words."""
    groups = docs.selectExpr("coalesce(CAST(lang AS STRING), '') AS lang",
                             "coalesce(CAST(source AS STRING), '') AS source").distinct()
    totals = kept.groupBy("lang", "source").agg(F.sum("uses").alias("total"), F.count_if("leads").alias("led"))
    of_lang = Window.partitionBy("lang")
    sizes = groups.join(totals, ["lang", "source"], "left").na.fill(0, ["total", "led"])
    return sizes.select("lang", "source", "total", F.sum("total").over(of_lang).alias("lang_total"),
                        F.sum("led").over(of_lang).alias("terms"), F.count(F.lit(1)).over(of_lang).alias("sources"))


def distinctive_terms(kept: DataFrame, sizes: DataFrame, top: int = TOP_TERMS) -> DataFrame:
    """Per source, the ``top`` words that it uses most beyond the language's share: lang, source, item, value, rank."""
    cell = ["lang", "source", "uses", "lang_uses"]
    cells = (kept.groupBy(*cell).agg(F.count(F.lit(1)).alias("words")).join(sizes, ["lang", "source"])
             .selectExpr(*cell, "words", f"{_share('uses', 'total', 'terms')} - {_share('lang_uses', 'lang_total', 'terms')} AS value")
             .where("value > 0"))
    best_first = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    # Every value has a word at least, so later values than the first ``top`` cannot reach the report.
    values = (cells.groupBy("lang", "source", "value").agg(F.sum("words").alias("words"))
              .withColumn("turn", F.row_number().over(best_first)).where(F.col("turn") <= top)
              .withColumn("before", F.sum("words").over(best_first) - F.col("words")).where(F.col("before") < top))
    opened = cells.join(values.select("lang", "source", "value", "before"), ["lang", "source", "value"]).drop("words")
    by_name = Window.partitionBy("lang", "source", "value").orderBy("term")
    return (kept.join(opened, cell).withColumn("turn", F.row_number().over(by_name)).where(F.col("turn") <= top)
            .selectExpr("lang", "source", "term AS item", "value", "CAST(before + turn AS INT) AS rank")
            .where(F.col("rank") <= top))


def _compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Share differences of all pairs of two tiles' sources, summed over the words of one block.

    A row without a term gives a source's share of a word that it never uses.
    """
    lang, _, left, right = key
    unused = rows[rows["term"].isna()].sort_values("source")
    used = rows[rows["term"].notna()]
    sources = pd.Index(unused["source"])
    codes, terms = pd.factorize(used["term"])
    base = unused["share"].to_numpy()
    shares = np.repeat(base[:, None], len(terms), 1)
    shares[sources.get_indexer(used["source"]), codes] = used["share"]
    tile = unused["tile"].to_numpy()
    found = []
    for i in np.flatnonzero(tile == left):
        others = np.flatnonzero(tile == right)
        if left == right:
            others = others[others > i]
        found.append(pd.DataFrame({"source": sources[i], "item": sources[others],
                                   "value": np.abs(shares[others] - shares[i]).sum(1),
                                   "unused_gap": np.abs(base[others] - base[i])}))
    out = pd.concat(found) if found else pd.DataFrame(columns=["source", "item", "value", "unused_gap"])
    return out.assign(lang=lang, seen=len(terms), terms=rows["terms"].iloc[0])[
        ["lang", "source", "item", "value", "unused_gap", "seen", "terms"]]


def source_distances(kept: DataFrame, sizes: DataFrame) -> DataFrame:
    """Each pair of a language's sources, both ways, with its summed share differences: lang, source, item, value, rank."""
    sizes = sizes.selectExpr("*", f"CAST(ceil(greatest(terms, 1) / {BLOCK_TERMS}) AS INT) AS blocks",
                             f"CAST(ceil(sources / {TILE_SOURCES}) AS INT) AS tiles")
    sizes = sizes.selectExpr("*", "CAST(pmod(xxhash64(source), tiles) AS INT) AS tile")
    used = kept.join(sizes, ["lang", "source"]).selectExpr(
        "lang", "source", "tile", "tiles", "terms", "term", f"{_share('uses', 'total', 'terms')} AS share",
        "CAST(pmod(xxhash64(term), blocks) AS INT) AS block")
    unused = sizes.selectExpr("lang", "source", "tile", "tiles", "terms", "CAST(NULL AS STRING) AS term",
                              f"{_share('0', 'total', 'terms')} AS share", "explode(sequence(0, blocks - 1)) AS block")
    met = used.unionByName(unused).selectExpr("*", "explode(sequence(0, tiles - 1)) AS other").selectExpr(
        "lang", "block", "least(tile, other) AS left", "greatest(tile, other) AS right",
        "source", "tile", "term", "share", "terms")
    parts = met.groupBy("lang", "block", "left", "right").applyInPandas(
        _compare, "lang string, source string, item string, value long, unused_gap long, seen long, terms long")
    # Words that neither source uses were not seen in every block; they all differ by the same.
    pairs = parts.groupBy("lang", "source", "item").agg(
        (F.sum("value") + (F.max("terms") - F.sum("seen")) * F.max("unused_gap")).alias("value"))
    both = pairs.unionByName(pairs.selectExpr("lang", "item AS source", "source AS item", "value"))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return both.withColumn("rank", F.row_number().over(by_value))


def divergence_audit(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """How sources of the same language differ: lang, source, part, item, value, rank.

    ``docs`` needs text, lang and source; a null in them counts as an empty
    text, and other columns are ignored. Words are runs of letters A-Z, a-z and
    non-ASCII characters; only A-Z are lower-cased. Part ``pair`` ranks the
    other sources of the language by distance; part ``term`` lists the source's
    most distinctive words. Repeated rows count each time. A source without
    kept words still has its pairs; an empty table gives no rows.
    """
    kept = stage(kept_terms(docs, min_documents), "kept-terms")
    sizes = stage(_group_sizes(docs, kept), "source-sizes")
    pairs = source_distances(kept, sizes).withColumn("part", F.lit("pair"))
    terms = distinctive_terms(kept, sizes, top).withColumn("part", F.lit("term"))
    return pairs.unionByName(terms).select("lang", "source", "part", "item", "value", "rank")


def document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The audit over every whole text of a folder's documents."""
    return divergence_audit(documents(spark, folder))
