"""Remove long byte strings that an earlier document already holds.

Every string of LENGTH bytes that also starts in a document with a smaller
doc_id is removed, wherever it starts. The suffixes of all texts are never
sorted as a whole:

1. Each string is represented by its anchor, the k-gram of lowest hash inside
   it; equal strings have equal anchors at the same place. Anchors are counted
   by hash range, and those that occur once are done: their strings are unique.
   What is left is sent back as a bit map of fixed size. When the corpus
   outgrows the map, more windows travel than need to, and none is missed.
2. The text around every other anchor is one short window. Windows of an anchor
   range meet in one task and are sorted column by column, from the last to the
   first: each round inserts one symbol of every window in front of the suffixes
   sorted so far. Neighbours with a common prefix of LENGTH bytes hold the same
   string, and the smallest doc_id among them keeps it.
3. Each document's spans are merged and cut out of its text.

Equal windows of one block of documents travel once, so a passage that a third
of all documents share costs one row for each block. A document's further copies
of a window only name the first one and take over what is found for it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.texts import blocks, byte_block, documents, mix, powers, text_key

LENGTH = 50
GRAM = 16
LEFT = LENGTH - GRAM  # an anchor lies so many bytes behind a string's start, at most
WIDTH = LEFT + LENGTH
BLOCK_BYTES = 3 << 20
BLOCK_ROWS = 1 << 15
MAP_BITS = 27
LAST = (1 << 63) - 1  # stands for a null doc_id, which comes last

_CODES = np.random.default_rng(20240609).integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACE = np.uint64(28)  # low bits of a key: where the k-gram starts
_HEAD = np.dtype([("doc", "<i8"), ("text", "<i8"), ("at", "<i4"), ("low", "u1"), ("high", "u1")])
_TWIN = np.dtype([("text", "<i8"), ("at", "<i4"), ("of", "<i4")])  # of: the place of the equal window in its row


def anchors(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor positions, the first and last string start that each stands for, and anchor hashes."""
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none, none.astype(np.uint64)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * powers(len(data)), out=total[1:])
    grams = mix((total[GRAM:] - total[:-GRAM]) * powers(len(data), -1)[:len(data) - GRAM + 1])
    del total
    keys = grams >> _PLACE << _PLACE | np.arange(len(grams), dtype=np.uint64)
    # Minimum of every LEFT + 1 neighbours, from running minima of blocks of that size in both directions.
    size = LEFT + 1
    padded = np.full(-(-len(keys) // size) * size, np.iinfo(np.uint64).max)
    padded[:len(keys)] = keys
    ahead = np.minimum.accumulate(padded.reshape(-1, size), 1).ravel()
    behind = np.minimum.accumulate(padded.reshape(-1, size)[:, ::-1], 1)[:, ::-1].ravel()
    least = np.minimum(behind[:len(keys) - LEFT], ahead[LEFT:len(keys)])
    place = (least & np.uint64((1 << int(_PLACE)) - 1)).astype(np.int64)
    inside = np.zeros(len(data) + 1, np.int32)
    ends = np.maximum(bounds[:-1], bounds[1:] - LENGTH + 1)
    np.add.at(inside, bounds[:-1], 1)
    np.add.at(inside, ends, -1)
    starts = np.flatnonzero(np.cumsum(inside)[:len(place)] > 0)
    if not len(starts):
        return none, none, none, none.astype(np.uint64)
    place = place[starts]
    new = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (np.diff(starts) > 1)]))
    last = np.append(new[1:], len(starts)) - 1
    # The lowest hashes crowd the lowest ranges; mixed once more, they fill all ranges alike.
    return place[new], starts[new], starts[last], mix(grams[place[new]])


def _count_anchors(bits: int):
    """Blocks of texts to the distinct anchor hashes of each range; those met twice already are marked."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in blocks(batches, "text", BLOCK_BYTES, BLOCK_ROWS):
            found, counts = np.unique(anchors(*byte_block(table["text"]))[3] >> np.uint64(64 - 40), return_counts=True)
            cuts = np.searchsorted(found, np.arange((1 << bits) + 1, dtype=np.uint64) << np.uint64(40 - bits))
            rows = [(r, np.ascontiguousarray(found[a:b].astype("<u8")).view(np.uint8).reshape(-1, 8)[:, :5].tobytes(),
                     np.packbits(counts[a:b] > 1).tobytes()) for r, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(
                zip(*rows) if rows else ((), (), ()), (pa.int64(), pa.binary(), pa.binary()))], ["place", "hashes", "twice"])
    return run


def _mark_repeated(bits: int):
    """One range of anchor hashes to its part of the map of repeated anchors."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        parts, marked = [], []
        for hashes, twice in zip(rows["hashes"], rows["twice"]):
            wide = np.zeros((len(hashes) // 5, 8), np.uint8)
            wide[:, :5] = np.frombuffer(hashes, np.uint8).reshape(-1, 5)
            parts.append(wide.view("<u8").ravel())
            marked.append(parts[-1][np.unpackbits(np.frombuffer(twice, np.uint8), count=len(wide)).astype(bool)])
        every = np.sort(np.concatenate(parts))
        live = np.concatenate([every[1:][every[1:] == every[:-1]], *marked]) >> np.uint64(40 - MAP_BITS)
        flags = np.zeros(1 << (MAP_BITS - bits), bool)
        flags[(live & np.uint64(len(flags) - 1)).astype(np.int64)] = True
        return pd.DataFrame({"place": rows["place"].iloc[:1], "flags": [np.packbits(flags).tobytes()]})
    return run


def repeated_anchors(docs: DataFrame, bits: int) -> np.ndarray:
    """A map of 2**MAP_BITS bits: which anchor hashes occur more than once."""
    rows = (docs.select("text").mapInArrow(_count_anchors(bits), "place long, hashes binary, twice binary")
            .groupBy("place").applyInPandas(_mark_repeated(bits), "place long, flags binary"))
    found = np.zeros((1 << bits, 1 << (MAP_BITS - bits - 3)), np.uint8)
    for row in rows.toLocalIterator():
        found[row.place] = np.frombuffer(row.flags, np.uint8)
    return found.ravel()


def _packed(data: bytes) -> bytes:
    """Smaller than the shuffle's own compression makes it; the first 8 bytes hold the length."""
    return len(data).to_bytes(8, "little") + pa.Codec("zstd", 3).compress(data, asbytes=True)


def _unpacked(data: bytes) -> bytes:
    return pa.Codec("zstd").decompress(data[8:], int.from_bytes(data[:8], "little"), asbytes=True)


def _windows(repeated, bits: int):
    """Blocks of texts to the windows around repeated anchors, packed for each range."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        live = repeated.value
        for table in blocks(batches, "text", BLOCK_BYTES, BLOCK_ROWS):
            data, bounds = byte_block(table["text"])
            place, first, last, hashes = anchors(data, bounds)
            spot = hashes >> np.uint64(64 - MAP_BITS)
            own = (live[(spot >> np.uint64(3)).astype(np.int64)] >> (7 - (spot & np.uint64(7))).astype(np.uint8)) & 1 == 1
            place, first, last, hashes = place[own], first[own], last[own], hashes[own]
            doc = np.searchsorted(bounds, first, side="right") - 1
            head = np.zeros(len(place), _HEAD)
            head["doc"] = table["doc_id"].to_numpy()[doc]
            head["text"] = table["text_key"].to_numpy()[doc]
            head["at"] = place - LEFT - bounds[doc]
            head["low"], head["high"] = first - place + LEFT, last - place + LEFT
            columns, sent = np.arange(WIDTH), []
            padded = np.concatenate([np.zeros(LEFT, np.uint8), data, np.zeros(LENGTH, np.uint8)])
            for at in range(0, len(place), 1 << 15):
                part = slice(at, at + (1 << 15))
                window = padded[place[part, None] + columns]
                window[(columns < head["low"][part, None]) | (columns >= head["high"][part, None] + LENGTH)] = 0
                sent.append(window)
            window = np.concatenate(sent) if sent else np.zeros((0, WIDTH), np.uint8)
            # Of equal windows, the smallest document's first one speaks for the block. Those of larger documents
            # are repeats already; those of the same document share its fate.
            print_ = (window.astype(np.uint64) * powers(WIDTH + 1)[1:]).sum(1, dtype=np.uint64)
            print_ += head["low"] + (head["high"].astype(np.uint64) << np.uint64(8))
            order = np.lexsort((head["doc"], print_, hashes))
            new = np.ones(len(order), bool)
            new[1:] = (hashes[order[1:]] != hashes[order[:-1]]) | (print_[order[1:]] != print_[order[:-1]])
            leader = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
            later = head["doc"][order] > head["doc"][order[leader]]
            same = ~new & ~later
            twin = np.zeros(int(same.sum()), _TWIN)
            twin["text"], twin["at"] = head["text"][order[same]], head["at"][order[same]]
            of = np.cumsum(new)[same] - 1
            ready, order = order[later], order[new]
            # They need no comparison, so each block hands them to a range of its own.
            rows = [(int(head["text"][ready[0]]) & ((1 << bits) - 1), _packed(head[ready].tobytes()), None, None)] if len(ready) else []
            cuts = np.searchsorted(hashes[order] >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
            twin["of"] = of - cuts[np.searchsorted(cuts, of, side="right") - 1]
            twins = np.searchsorted(of, cuts)
            rows += [(r, *(_packed(x.tobytes()) for x in (head[order[a:b]], window[order[a:b]], twin[c:d])))
                     for r, (a, b, c, d) in enumerate(zip(cuts[:-1], cuts[1:], twins[:-1], twins[1:])) if b > a]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(
                zip(*rows) if rows else ((), (), (), ()), (pa.int64(), pa.binary(), pa.binary(), pa.binary()))],
                ["place", "heads", "windows", "twins"])
    return run


def repeated_starts(windows: np.ndarray, docs: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Windows x string starts: whether a smaller document holds the string that starts there.

    ``low`` and ``high`` are the first and last column at which a window's strings start.
    """
    found = np.zeros((len(windows), LEFT + 1), bool)
    order = np.arange(len(windows))
    for column in range(WIDTH - 1, -1, -1):
        order = order[np.argsort(windows[order, column], kind="stable")]
        if column > LEFT:
            continue
        valid = (low[order] <= column) & (column <= high[order])
        own = order[valid]
        if len(own) < 2:
            continue
        strings = windows[own, column:column + LENGTH]
        run = np.flatnonzero(np.concatenate([[True], (strings[1:] != strings[:-1]).any(1)]))
        least = np.minimum.reduceat(docs[own], run)
        found[own, column] = docs[own] > np.repeat(least, np.diff(np.append(run, len(own))))
    return found


def _spans(table: pa.Table) -> pa.Table:
    """The windows of one anchor range to the spans that smaller documents hold."""
    heads, windows, held = ([x and _unpacked(x) for x in table[c].to_pylist()] for c in ("heads", "windows", "twins"))
    ready = np.frombuffer(b"".join(h for h, w in zip(heads, windows) if w is None), _HEAD)
    asked = np.frombuffer(b"".join(h for h, w in zip(heads, windows) if w is not None), _HEAD)
    window = np.frombuffer(b"".join(w for w in windows if w is not None), np.uint8).reshape(-1, WIDTH)
    twins, before = [np.zeros(0, _TWIN)], 0
    for t, w in zip(held, windows):
        if w is not None:
            twins.append(np.frombuffer(t, _TWIN).copy())
            twins[-1]["of"] += before
            before += len(w) // WIDTH
    twin = np.concatenate(twins)
    found = repeated_starts(window, asked["doc"], asked["low"], asked["high"])
    copies = asked[twin["of"]]
    copies["text"], copies["at"] = twin["text"], twin["at"]
    own = found[twin["of"]].any(1)
    asked, found = np.concatenate([asked, copies[own]]), np.concatenate([found, found[twin["of"][own]]])
    edge = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, first = np.nonzero(edge == 1)
    last = np.nonzero(edge == -1)[1] - 1
    head = np.concatenate([ready, asked[row]])
    start = head["at"] + np.concatenate([ready["low"], first]).astype(np.int64)
    stop = head["at"] + np.concatenate([ready["high"], last]).astype(np.int64) + LENGTH
    return pa.table({"doc": head["doc"], "text_key": head["text"], "start": start, "stop": stop})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without their spans."""
    for b in batches:
        rows = []
        for text, spans in zip(b["text"], b["spans"]):
            raw = (text.as_py() or "").encode()
            if not spans.is_valid:
                rows.append((raw, len(raw), 0, 0))
                continue
            edges = np.frombuffer(spans.as_py(), ">i8").reshape(-1, 2)
            edges = edges[np.argsort(edges[:, 0], kind="stable")]
            reach = np.maximum.accumulate(edges[:, 1])
            new = np.flatnonzero(np.concatenate([[True], edges[1:, 0] > reach[:-1]]))
            starts, stops = edges[new, 0].tolist(), reach[np.append(new[1:], len(edges)) - 1].tolist()
            kept = b"".join(raw[x:y] for x, y in zip([0, *stops], [*starts, len(raw)]))
            rows.append((kept, len(raw), len(raw) - len(kept), len(starts)))
        columns = zip(*rows) if rows else ((), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [b["doc_id"], *(pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.int64(), pa.int64())))],
            ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every text without the strings of LENGTH bytes that start in a document with a smaller doc_id.

    ``docs`` needs doc_id and text; other columns are ignored. Strings are
    judged on the input and may overlap; they never cross documents. A null
    text counts as empty; a null doc_id is larger than all others; rows with
    one doc_id take nothing from each other. Returns one row per input row:
    doc_id, kept (the bytes that are left), n_bytes, n_removed, n_spans.
    """
    docs = docs.select("doc_id", "text", text_key().alias("text_key"))
    bits = min(16, max(4, (4 * docs.rdd.getNumPartitions()).bit_length()))
    live = docs.sparkSession.sparkContext.broadcast(repeated_anchors(docs, bits))
    keyed = docs.withColumn("doc_id", F.coalesce("doc_id", F.lit(LAST)))
    spans = (keyed.mapInArrow(_windows(live, bits), "place long, heads binary, windows binary, twins binary")
             .groupBy("place").applyInArrow(_spans, "doc long, text_key long, start long, stop long")
             .groupBy("doc", F.col("text_key").alias("key"))
             .agg(F.collect_list(F.struct("start", "stop")).alias("s")))
    pairs = F.unhex(F.array_join(F.transform("s", lambda x: F.concat(F.lpad(F.hex(x["start"]), 16, "0"),
                                                                      F.lpad(F.hex(x["stop"]), 16, "0"))), ""))
    spans = spans.select("doc", "key", pairs.alias("spans")).hint("shuffle_hash")
    rows = docs.join(spans, (F.coalesce("doc_id", F.lit(LAST)) == F.col("doc")) & (F.col("text_key") == F.col("key")), "left")
    return (rows.select("doc_id", "text", "spans")
            .mapInArrow(_cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document earlier ones hold, and a digest of the rest."""
    return without_repeats(documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
