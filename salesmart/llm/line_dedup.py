"""Remove lines that nearly repeat an earlier line of any document.

The tokens of a line are its distinct words. This is an exact set-similarity
join of all lines at a Jaccard similarity of 0.8:

1. Words are counted over all documents in a table of fixed size. It gives one
   order of rarity for all lines; words that share an entry only look more
   frequent, which changes the work but never a result.
2. Two similar lines share one of the rarest fifth of their words, so each line
   goes to the groups of those words alone (prefix filter). A group that would
   outgrow one task is cut into parts, and every pair of parts meets.
3. Inside a group the length filter, the positional filter (how many words can
   still follow the common one) and a 128-bit parity signature (lines cannot
   differ in fewer words than their signatures differ in bits) leave hardly
   any pair that does not match.
4. Each line is compared word by word with its most likely earlier match. Only
   lines for which that fails are compared with every candidate they have, so
   large groups of similar lines cost one comparison a line, not one a pair.

Of two similar lines the later one goes, by doc_id and line number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.ngram_join import prefix_length
from salesmart.llm.texts import blocks, byte_block, documents, mix, text_key, word_hashes
from salesmart.operators.keys import stage

BLOCK_BYTES = 1 << 21  # of text that is cut into lines at a time
BLOCK_LINES = 1 << 15
TABLE_BITS = 22  # entries of a count table, one byte each
SLICES = 16  # parts of a count table that are added up side by side
CELL = 1 << 14  # lines of a group that meet in one task, per side
REMEMBERED = 1 << 17  # lines of a partition that are known again when they repeat
LAST = np.iinfo(np.int64).max  # stands for a null doc_id

_POSTING = np.dtype([("cell", "<u4"), ("key", "<u8"), ("doc", "<i8"), ("line", "<u4"), ("size", "<u2"), ("rest", "<u2"),
                     ("low", "<u8"), ("high", "<u8")])


def lines_of(table: pa.Table) -> Iterator[tuple]:
    """The lines of a block of documents, with the row and the number of each."""
    data, bounds = byte_block(table["text"])
    starts = np.union1d(bounds[:-1], np.flatnonzero(data == 10) + 1)
    starts = starts[starts < len(data)]
    row = np.searchsorted(bounds, starts, side="right") - 1
    line = np.arange(len(starts)) - np.searchsorted(starts, bounds[row])
    ends = np.append(starts[1:], len(data))
    for at in range(0, len(starts), BLOCK_LINES):
        part = slice(at, at + BLOCK_LINES)
        first = starts[at]
        yield data[first:ends[part][-1]], np.append(starts[part], ends[part][-1]) - first, row[part], line[part]


class Lines:
    """The word sets of up to 32,768 lines: distinct word hashes line by line, and a name for each set.

    Line and word are sorted as one number, so a word is known by the upper 49 bits of its hash.
    """

    def __init__(self, words: np.ndarray, line: np.ndarray):
        both = line.astype(np.uint64) << np.uint64(49) | words >> np.uint64(15)
        both.sort()
        new = np.ones(len(both), bool)
        new[1:] = both[1:] != both[:-1]
        both = both[new]
        self.words, line = both << np.uint64(15), (both >> np.uint64(49)).astype(np.int64)
        self.starts = np.flatnonzero(np.diff(line, prepend=-1))
        self.index = line[self.starts]  # lines without words have no set
        self.sizes = np.diff(np.append(self.starts, len(line)))
        self.keys = self._fold(np.add, mix(self.words))

    def _fold(self, how: np.ufunc, values: np.ndarray) -> np.ndarray:
        return how.reduceat(values, self.starts) if len(self.starts) else np.zeros(0, np.uint64)

    def sums(self) -> np.ndarray:
        """A second name, for tables in which 64 bits may not tell all sets apart."""
        return self._fold(np.add, self.words)

    def signatures(self) -> tuple[np.ndarray, np.ndarray]:
        """Two times 64 bits: whether an odd number of words falls on each."""
        spread = mix(self.words ^ np.uint64(0x5851F42D4C957F2D))
        bits, upper = np.uint64(1) << (spread & np.uint64(63)), (spread >> np.uint64(6)) & np.uint64(1)
        return self._fold(np.bitwise_xor, bits * (np.uint64(1) - upper)), self._fold(np.bitwise_xor, bits * upper)

    def prefixes(self, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The rarest words of each set that a similar set must share one of: set, place in the order, word."""
        owner = np.repeat(np.arange(len(self.sizes)), self.sizes)
        order = owner.astype(np.uint64) << np.uint64(49) | rarity[entry(self.words)].astype(np.uint64) << np.uint64(41) | self.words >> np.uint64(23)
        order.sort()
        taken = prefix_length(self.sizes)
        owner = np.repeat(np.arange(len(taken)), taken)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(taken) - taken, taken)
        return owner, place, order[self.starts[owner] + place] << np.uint64(23)


def entry(hashes: np.ndarray) -> np.ndarray:
    """Where a hash is counted."""
    return (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def _encoded(counts: np.ndarray) -> np.ndarray:
    """Counts in one byte, six steps for each doubling, rounded up."""
    return np.minimum(np.ceil(6 * np.log2(counts + 1.0)), 255).astype(np.uint8)


def _decoded(codes: np.ndarray) -> np.ndarray:
    return np.exp2(codes / 6.0) - 1


def count_table(rows: DataFrame, hashes: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]):
    """A broadcast table of 4 MB, whatever the input: how many of the hashes fall on each entry, never too few."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << TABLE_BITS, np.int64)
        for found in hashes(batches):
            np.add.at(counts, entry(found), 1)
        parts = [x.tobytes() for x in _encoded(counts).reshape(SLICES, -1)]
        yield pa.record_batch([pa.array(range(SLICES), pa.int32()), pa.array(parts, pa.binary())], ["slice", "codes"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(_decoded(np.frombuffer(x.as_buffer(), np.uint8)) for x in table["codes"])
        return pa.table({"slice": table["slice"][:1], "codes": pa.array([_encoded(total - 1e-6 * (total > 0)).tobytes()], pa.binary())})

    parts = rows.mapInArrow(count, "slice int, codes binary").groupBy("slice").applyInArrow(add, "slice int, codes binary").collect()
    whole = b"".join(bytes(r.codes) for r in sorted(parts)) or bytes(1 << TABLE_BITS)
    return rows.sparkSession.sparkContext.broadcast(np.frombuffer(whole, np.uint8))


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        yield batch["set_key"].to_numpy().view(np.uint64)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Lines, np.ndarray, np.ndarray, np.ndarray]]:
    """The lines of a partition's documents, with doc_id, text_key and line number of each set."""
    for table in blocks(batches, "text", BLOCK_BYTES, BLOCK_LINES):
        docs, keys = table["doc_id"].cast(pa.int64()).fill_null(LAST).to_numpy(), table["text_key"].to_numpy()
        for data, bounds, row, line in lines_of(table):
            words, at = word_hashes(data, bounds)
            sets = Lines(words, np.repeat(np.arange(len(at) - 1), np.diff(at)))
            yield sets, docs[row[sets.index]], keys[row[sets.index]], line[sets.index]


def _new_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Lines, np.ndarray, np.ndarray, np.ndarray]]:
    """As ``_sets``, with a mark on those that the partition has not yet shown at an earlier place."""
    seen = {}
    for sets, docs, _, line in _sets(batches):
        new = np.zeros(len(docs), bool)
        for i, (key, *place) in enumerate(zip(sets.keys.tolist(), docs.tolist(), line.tolist())):
            place = place[0] << 32 | place[1]
            if seen.get(key, place + 1) > place:
                seen[key], new[i] = place, True
        if len(seen) > REMEMBERED:
            seen = {}
        yield sets, docs, line, new


def _new_words(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for sets, _, _, new in _new_sets(batches):
        yield sets.words[np.repeat(new, sets.sizes)]


def _deal(bits: int, rarity, only):
    """Documents to packed postings, one row for each range of groups: each line under its rarest words."""
    parts_of = np.ceil(_decoded(np.arange(256)) / CELL).astype(np.int64).clip(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sets, docs, line, new in _new_sets(batches):
            owner, place, word = sets.prefixes(rarity.value)
            use = (new & (sets.sizes > 3))[owner]  # smaller sets match equal ones alone
            if only is not None:
                use &= only.value[entry(word)] > 0
            owner, place, word = owner[use], place[use], word[use]
            parts = parts_of[rarity.value[entry(word)]]
            if len(parts) and parts.max() > 1:
                own = (mix(sets.keys[owner]) % parts.astype(np.uint64)).astype(np.int64)
                every = np.repeat(np.arange(len(owner)), parts)
                other = np.arange(len(every)) - np.repeat(np.cumsum(parts) - parts, parts)
                own, parts = own[every], parts[every]
                pair = np.minimum(own, other) * parts + np.maximum(own, other)
                owner, place = owner[every], place[every]
                word = word[every] + pair.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            cell = mix(word)
            rows = np.empty(len(cell), _POSTING)
            low, high = sets.signatures()
            # Sizes beyond two bytes are cut, which only lets more pairs through the filters.
            for name, values in {"cell": cell & np.uint64(0xFFFFFFFF), "key": sets.keys[owner], "doc": docs[owner], "line": line[owner],
                                 "size": np.minimum(sets.sizes[owner], 65535), "rest": np.minimum(sets.sizes[owner] - place, 65535),
                                 "low": low[owner], "high": high[owner]}.items():
                rows[name] = values
            part = (cell >> np.uint64(64 - bits)).astype(np.uint16 if bits <= 16 else np.int64)  # short numbers sort faster
            order = np.argsort(part, kind="stable")
            rows, part = rows[order], part[order].astype(np.int64)
            cuts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
            yield pa.record_batch([pa.array(part[cuts], pa.int64()),
                                   pa.array([rows[a:b].tobytes() for a, b in zip(cuts, [*cuts[1:], len(rows)])], pa.binary())],
                                  ["part", "postings"])
    return run


def likely_pairs(rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of a group that pass all filters (later line, earlier line, differing bits), from sorted postings."""
    cell, low, high = (np.ascontiguousarray(rows[c]) for c in ("cell", "low", "high"))
    size, rest = rows["size"].astype(np.int32), rows["rest"].astype(np.int32)
    turn = np.empty(len(rows), np.int64)
    turn[np.lexsort((rows["key"], rows["line"], rows["doc"]))] = np.arange(len(rows))
    a, step = np.arange(len(rows)), 0
    while len(a):
        step += 1
        a = a[:np.searchsorted(a, len(rows) - step)]
        b = a + step
        a = a[(cell[a] == cell[b]) & (4 * size[b] <= 5 * size[a])]  # sizes ascend, so a line that fails is done
        b = a + step
        both = size[a] + size[b]
        fits = 9 * np.minimum(rest[a], rest[b]) >= 4 * both
        x, y, both = a[fits], b[fits], both[fits]
        apart = np.bitwise_count(low[x] ^ low[y]).astype(np.int32) + np.bitwise_count(high[x] ^ high[y])
        near = 9 * apart <= both
        if near.any():
            x, y = x[near], y[near]
            yield np.where(turn[x] > turn[y], x, y), np.where(turn[x] > turn[y], y, x), apart[near]


def _closest(found: list[tuple]) -> list[tuple]:
    """For every later line the pair with the fewest differing bits."""
    later, earlier, apart = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((earlier, apart, later))
    order = order[np.flatnonzero(np.diff(later[order], prepend=-1))]
    return [(later[order], earlier[order], apart[order])]


def _meet(still_open):
    """A range of groups to the likeliest earlier match of each line, or to all of them for the lines still open."""
    def run(table: pa.Table) -> pa.Table:
        rows = np.concatenate([np.frombuffer(x.as_buffer(), _POSTING) for x in table["postings"]])
        rows = rows[np.lexsort((rows["line"], rows["doc"], rows["key"], rows["size"], rows["cell"]))]
        rows = rows[np.concatenate([[True], (rows["key"][1:] != rows["key"][:-1]) | (rows["cell"][1:] != rows["cell"][:-1])])]
        found, held = [(np.zeros(0, np.int64),) * 3], 0
        for later, earlier, apart in likely_pairs(rows):
            if still_open is not None:
                use = still_open.value[entry(rows["key"][later])] > 0
                later, earlier, apart = later[use], earlier[use], apart[use]
            found.append((later, earlier, apart))
            held += len(later)
            if still_open is None and held > 1 << 20:
                found, held = _closest(found), 0
        later, earlier, apart = (np.concatenate(x) for x in zip(*(found if still_open is not None else _closest(found))))
        return pa.table({"later": rows["key"][later].view(np.int64), "earlier": rows["key"][earlier].view(np.int64),
                         "apart": apart.astype(np.int32)})
    return run


def _words_of(wanted):
    """The words of every line whose set is wanted."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sets, _, _, new in _new_sets(batches):
            use = new & (wanted.value[entry(sets.keys)] > 0)
            words = pa.array(sets.words[np.repeat(use, sets.sizes)].view(np.int64))
            ends = np.concatenate([[0], np.cumsum(sets.sizes[use])]).astype(np.int32)
            yield pa.record_batch([pa.array(sets.keys[use].view(np.int64)), pa.ListArray.from_arrays(pa.array(ends), words)],
                                  ["set_key", "words"])
    return run


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where every line with words stands."""
    for sets, docs, keys, line in _sets(batches):
        yield pa.record_batch([pa.array(x) for x in (sets.keys.view(np.int64), sets.sums().view(np.int64), docs, keys, line.astype(np.int64))],
                              ["set_key", "set_sum", "doc", "text_key", "line"])


def _prefix_words(rarity):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for words in (batch["words"].slice(at, BLOCK_LINES) for batch in batches for at in range(0, len(batch), BLOCK_LINES)):
            line = np.repeat(np.arange(len(words)), words.value_lengths().to_numpy())
            yield Lines(words.flatten().to_numpy().view(np.uint64), line).prefixes(rarity.value)[2]
    return run


def _matching(docs: DataFrame, pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Of candidate pairs, the later sets that do match, and the words of all sets of the pairs."""
    wanted = count_table(pairs.selectExpr("explode(array(later, earlier)) set_key"), _keys)
    words = stage(docs.mapInArrow(_words_of(wanted), "set_key long, words array<long>")
                  .groupBy("set_key").agg(F.first("words").alias("words")), "line-words")
    for side in ("later", "earlier"):
        pairs = pairs.join(words.select(F.col("set_key").alias(side), F.col("words").alias(f"{side}_words")), side)
    common = F.size(F.array_intersect("later_words", "earlier_words"))
    return pairs.where(9 * common >= 4 * (F.size("later_words") + F.size("earlier_words"))).select("later").distinct(), words


def later_matches(docs: DataFrame) -> DataFrame:
    """The word sets (set_key) whose first line has an earlier line with a similar, but not equal, set."""
    rarity = count_table(docs, _new_words)
    bits = min(20, max(4, (4 * docs.rdd.getNumPartitions()).bit_length()))

    def candidates(only, still_open) -> DataFrame:
        return (docs.mapInArrow(_deal(bits, rarity, only), "part long, postings binary")
                .groupBy("part").applyInArrow(_meet(still_open), "later long, earlier long, apart int"))

    likeliest = stage(candidates(None, None).groupBy("later").agg(F.min(F.struct("apart", "earlier")).alias("best"))
                      .select("later", "best.earlier"), "likely-lines")
    matched, words = _matching(docs, likeliest)
    matched = stage(matched, "matched-lines")
    left = stage(likeliest.join(matched, "later", "left_anti").select(F.col("later").alias("set_key")), "open-lines")
    if left.isEmpty():
        return matched.toDF("set_key")
    only = count_table(words.join(left, "set_key", "left_semi"), _prefix_words(rarity))
    others = stage(candidates(only, count_table(left, _keys)).select("later", "earlier").distinct(), "other-lines")
    return matched.union(_matching(docs, others)[0]).distinct().toDF("set_key")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """doc_id, text_key and line (from 0) of every line that an earlier one matches.

    ``docs`` needs doc_id and text. Lines without words match nothing. A null
    doc_id is later than all others. Rows that repeat a doc_id follow each
    other by line number, and fully repeated rows count as one.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"), text_key().alias("text_key"))
    places = stage(docs.mapInArrow(_places, "set_key long, set_sum long, doc long, text_key long, line long"), "line-places")
    first = F.min(F.struct("doc", "line", "text_key"))
    near = later_matches(docs).withColumn("near", F.lit(True))
    sets = places.groupBy("set_key", "set_sum").agg(first.alias("first"), F.count(F.lit(1)).alias("rows"))
    sets = stage(sets.join(near, "set_key", "left").where("near or rows > 1"), "repeated-lines")
    lines = places.join(sets, ["set_key", "set_sum"])
    return (lines.where(F.col("near").isNotNull() | (F.struct("doc", "line", "text_key") != F.col("first")))
            .select(F.when(F.col("doc") != int(LAST), F.col("doc")).alias("doc_id"), "text_key", "line").distinct())


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """doc_id, kept (the text without its repeated lines), n_lines and n_removed of every row; a null text counts as empty."""
    found = repeated_lines(docs).groupBy(F.col("doc_id").alias("doc"), F.col("text_key").alias("key")).agg(
        F.collect_set("line").alias("gone"))
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).withColumn("k", text_key())
    rows = rows.join(found.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("doc")) & (F.col("k") == F.col("key")), "left")
    lines, gone = F.split("text", "\n", -1), F.coalesce("gone", F.array().cast("array<bigint>"))
    kept = F.when(F.col("gone").isNull(), F.col("text")).otherwise(
        F.array_join(F.filter(lines, lambda x, i: ~F.array_contains("gone", i.cast("bigint"))), "\n"))
    return rows.select("doc_id", kept.alias("kept"), F.size(lines).cast("long").alias("n_lines"),
                       F.size(gone).cast("long").alias("n_removed"))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of every document earlier ones repeat, and a digest of the text that is left."""
    return without_repeated_lines(documents(spark, folder)).select(
        "doc_id", "n_lines", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
