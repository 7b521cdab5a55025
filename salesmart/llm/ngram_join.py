"""Near-duplicate documents: an exact Jaccard self-join on five-word shingles.

Two documents link when their shingle sets have a Jaccard similarity of at
least 0.8. The join runs in four steps, each a Spark shuffle:

1. Every document's shingle hashes are dealt out by hash range, packed per
   block of documents, and counted. Only shingles that several documents
   hold can make a link; they go back to their block with their counts.
2. Equal sets of the whole table collapse into one that stands for them.
   Documents that link share one of the rarest fifth of their shingles, so
   they meet in the group of such a shingle. Groups with the same members are
   compared once. Groups that outgrow one task are cut into cells, and
   every pair of cells meets. Long documents meet apart from short ones, in
   cells of fewer documents, so a cell's bytes are bounded too.
3. There each document is a point: its shared shingles are hashed into
   token groups and counted. An R-tree over those points bounds the overlap of two
   boxes by the summed minima of their upper corners; only documents of boxes
   that can reach the threshold are compared, shingle by shingle.
4. A group returns the links that connect its documents, not all pairs; the
   components over all groups are found by Spark joins.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.components import component_roots
from salesmart.llm.texts import blocks, byte_block, documents, mix, shingle_sets, text_key
from salesmart.operators.keys import stage

BLOCK_BYTES = 1 << 20  # of text that one block of documents holds
BLOCK_ROWS = 1 << 15
CELL = 2048  # documents of a group that meet in one task, per side,
LONG = 2048  # if they have up to so many shingles; of longer ones, fewer meet
TOKEN_GROUPS = 64  # dimensions of the R-tree
LEAF = 16
_LOW = np.uint64((1 << 40) - 1)  # bits of a hash that travel beside its range

_PACKED = "place long, block long, kind byte, payload binary"
_POINTS = "node long, doc_id long, text_key long, line long, n_shingles long, twin long, set_key long, set_sum long, shared binary, counts binary, cells array<long>"


def _narrow(hashes: np.ndarray) -> np.ndarray:
    """Five bytes for each 40-bit hash."""
    return np.ascontiguousarray(hashes.astype("<u8")).view(np.uint8).reshape(-1, 8)[:, :5]


def _wide(raw: np.ndarray) -> np.ndarray:
    out = np.zeros((len(raw), 8), np.uint8)
    out[:, :5] = raw
    return out.view("<u8").ravel()


def _pack(rows: list[tuple]) -> pa.RecordBatch:
    place, block, kind, payload = zip(*rows) if rows else ((), (), (), ())
    return pa.record_batch([pa.array(place, pa.int64()), pa.array(block, pa.int64()), pa.array(kind, pa.int8()),
                            pa.array(payload, pa.binary())], ["place", "block", "kind", "payload"])


def whole_texts(table: pa.Table) -> Iterator[tuple]:
    """The texts of a block, as bytes and bounds, with the text and line numbers that name each."""
    data, bounds = byte_block(table["text"])
    yield data, bounds, np.arange(len(table)), np.zeros(len(table), np.int64)


def _deal(bits: int, items, whole_sets: bool = True):
    """Blocks of documents to packed shingle hashes, one row for each hash range, and a row of names and sizes.

    ``whole_sets`` adds checksums that tell equal sets of different blocks.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 24
        for table in blocks(batches, "text", BLOCK_BYTES, BLOCK_ROWS):
            ids = table["doc_id"].cast(pa.int64())
            every = (ids.fill_null(0).to_numpy(), ids.is_valid().to_numpy().astype(np.int64), table["text_key"].to_numpy())
            for data, bounds, row, line in items(table):
                names, known, keys = (x[row] for x in every)
                yield _dealt(shingle_sets(data, bounds), names, known, keys, line, block, bits, whole_sets)
                block += 1
    return run


def _dealt(sets: list[np.ndarray], names: np.ndarray, known: np.ndarray, keys: np.ndarray, line: np.ndarray,
           block: int, bits: int, whole_sets: bool) -> pa.RecordBatch:
    # Equal sets inside a block travel once: the later ones name the first, their twin.
    sizes = np.array([len(s) for s in sets], np.int64)
    first, twin = {}, np.arange(len(sets))
    key, total = (np.array([int(f(s).sum()) for s in sets], np.uint64) for f in (mix, np.asarray))
    for i in np.lexsort((line, names, 1 - known)).tolist():
        if len(s := sets[i]):
            twin[i] = first.setdefault((len(s), int(total[i]), int(key[i])), i)
    own = np.flatnonzero(twin == np.arange(len(sets)))
    hashes = np.concatenate([sets[i] for i in own]) if len(own) else np.zeros(0, np.uint64)
    docs = np.repeat(own, sizes[own]).astype("<u2")
    order = np.argsort(hashes)
    hashes, docs = hashes[order], docs[order]
    cuts = np.searchsorted(hashes, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)).tolist()
    low = _narrow((hashes >> np.uint64(24 - bits)) & _LOW)
    head = np.concatenate([x.astype("<i8") for x in (names, known, keys, line, sizes, twin, key.view(np.int64) * whole_sets,
                                                total.view(np.int64) * whole_sets)])
    rows = [(block % (1 << bits), block, 0, head.tobytes())]
    for r, (a, b) in enumerate(zip(cuts, [*cuts[1:], len(hashes)])):
        if b > a:
            rows.append((r, block, 1, low[a:b].tobytes() + docs[a:b].tobytes()))
    return _pack(rows)


def _count(table: pa.Table) -> pa.Table:
    """One hash range: the hashes that several documents hold go back to their blocks, with their counts."""
    place, kinds = table["place"][0].as_py(), table["kind"].to_numpy()
    block, payload = table["block"].to_pylist(), table["payload"]
    rows = [(0, block[i], 0, payload[i].as_py()) for i in np.flatnonzero(kinds == 0).tolist()]
    parts = np.flatnonzero(kinds == 1).tolist()
    if parts:
        raw = [np.frombuffer(payload[i].as_buffer(), np.uint8) for i in parts]
        sizes = [len(x) // 7 for x in raw]
        hashes = np.concatenate([_wide(x[:5 * n].reshape(-1, 5)) for x, n in zip(raw, sizes)])
        docs = np.concatenate([x[5 * n:].view("<u2") for x, n in zip(raw, sizes)])
        order = np.argsort(hashes, kind="stable")
        ordered = hashes[order]
        starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        held = np.diff(np.append(starts, len(ordered)))
        counts = np.empty(len(hashes), "<u4")
        counts[order] = np.repeat(held, held)
        at = 0
        for i, n in zip(parts, sizes):
            live = np.flatnonzero(counts[at:at + n] > 1) + at
            if len(live):
                full = (np.uint64(place) << np.uint64(40) | hashes[live]).astype("<u8")
                rows.append((0, block[i], 1, full.tobytes() + counts[live].tobytes() + docs[live].tobytes()))
            at += n
    return pa.Table.from_batches([_pack(rows)])


def prefix_length(size: int) -> int:
    """Two sets with a Jaccard similarity of 0.8 share one of so many first elements, in any common order."""
    return size - (4 * size + 4) // 5 + 1


def size_classes(size: int) -> list[int]:
    """Where a set of this size meets others: any two that differ by a fifth at most have a class in common."""
    if 5 * size <= 4 * LONG:
        return [0]
    own = 0 if size <= LONG else 1 + int(math.log(size / LONG, 1.25))
    return [own, own + 1]


def _cells(shingle: int, count: int, node: int, size_class: int) -> list[int]:
    """Where a document meets the others of a size class that hold this shingle."""
    parts = -(-count // max(16, int(CELL / 1.25 ** size_class)))
    if size_class:
        shingle ^= int(mix(np.array([size_class], np.uint64))[0]) >> 1
    if parts == 1:
        return [shingle]
    own = int(mix(np.array([node], np.uint64))[0]) % parts
    pairs = np.array([min(own, j) * parts + max(own, j) + 1 for j in range(parts)], np.uint64)
    return mix(pairs * np.uint64(0x9E3779B97F4A7C15) + np.uint64(shingle % (1 << 64))).view(np.int64).tolist()


def _points(table: pa.Table) -> pa.Table:
    """One block: each document's shared shingles, and the groups in which it meets others."""
    block, kinds, payload = table["block"][0].as_py(), table["kind"].to_numpy(), table["payload"]
    head = np.frombuffer(payload[int(np.flatnonzero(kinds == 0)[0])].as_buffer(), "<i8").reshape(8, -1)
    names, known, keys, line, sizes, twin, set_key, set_sum = head
    parts = [np.frombuffer(payload[i].as_buffer(), np.uint8) for i in np.flatnonzero(kinds == 1).tolist()]
    lengths = [len(x) // 14 for x in parts]
    empty = [np.zeros(0, np.uint64)]
    full = np.concatenate([x[:8 * n].view("<u8") for x, n in zip(parts, lengths)] or empty)
    counts = np.concatenate([x[8 * n:12 * n].view("<u4") for x, n in zip(parts, lengths)] or empty)
    docs = np.concatenate([x[12 * n:].view("<u2") for x, n in zip(parts, lengths)] or empty)
    # Rarity in powers of two, then the hash: an order that all documents share.
    full = np.minimum(np.frexp(counts)[1], 15).astype(np.uint64) << np.uint64(60) | full
    order = np.lexsort((full, docs))
    full, counts, docs = full[order], counts[order], docs[order]
    bounds = np.searchsorted(docs, np.arange(len(names) + 1))
    shared, points, cells = ([None] * len(names) for _ in range(3))
    for i in range(len(names)):
        a, b = int(bounds[i]), int(bounds[i + 1])
        # Shingles that no other document holds are the rarest and come first.
        lead = prefix_length(int(sizes[i])) - (int(sizes[i]) - (b - a))
        if b > a and lead > 0:
            node = block << 16 | i
            shared[i] = full[a:b].tobytes()
            points[i] = count_vector(full[a:b]).tobytes()
            cells[i] = [c for k in size_classes(int(sizes[i]))
                        for s, n in zip(full[a:a + lead].view("<i8").tolist(), counts[a:a + lead].tolist())
                        for c in _cells(s, n, node, k)]
    base = block << 16
    return pa.table([pa.array(base + np.arange(len(names)), pa.int64()), pa.array(names, pa.int64(), mask=known == 0),
                     pa.array(keys, pa.int64()), pa.array(line, pa.int64()), pa.array(sizes, pa.int64()), pa.array(base + twin, pa.int64()), pa.array(set_key), pa.array(set_sum),
                     pa.array(shared, pa.binary()), pa.array(points, pa.binary()), pa.array(cells, pa.list_(pa.int64()))],
                    ["node", "doc_id", "text_key", "line", "n_shingles", "twin", "set_key", "set_sum", "shared", "counts", "cells"])


def count_vector(shingles: np.ndarray) -> np.ndarray:
    """A document as a point: how many of its shared shingles fall into each token group."""
    return np.bincount((mix(shingles) % np.uint64(TOKEN_GROUPS)).astype(np.int64), minlength=TOKEN_GROUPS).astype("<i4")


class CountTree:
    """An R-tree over count vectors, packed bottom-up from points in order of size."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.order = np.lexsort((points[:, 0], sizes))
        upper, least = points[self.order], sizes[self.order]
        self.levels = [(upper, least)]
        while len(upper) > 1:
            cuts = np.arange(0, len(upper), LEAF)
            upper, least = np.maximum.reduceat(upper, cuts), np.minimum.reduceat(least, cuts)
            self.levels.append((upper, least))

    def candidates(self) -> Iterator[tuple[int, np.ndarray]]:
        """Per point, the earlier points whose summed coordinate minima allow a link."""
        pairs = np.zeros((1, 2), np.int64)
        for level in range(len(self.levels) - 2, 0, -1):
            pairs = self._open(pairs, level)
        # The last step is taken leaf by leaf, so the pairs of a large group never stand in memory together.
        for a, b in pairs.tolist() if len(self.levels) > 1 else []:
            found = self._open(np.array([[a, b]]), 0)
            for i in np.unique(found[:, 1]).tolist():
                near = found[found[:, 1] == i, 0]
                if len(near := near[near != i]):
                    yield int(self.order[i]), self.order[near]

    def _open(self, pairs: np.ndarray, level: int) -> np.ndarray:
        upper, least = self.levels[level]
        steps = np.arange(LEAF)
        kept = [np.zeros((0, 2), np.int64)]
        for at in range(0, len(pairs), 256):
            part = pairs[at:at + 256] * LEAF
            a = np.repeat(part[:, :1] + steps, LEAF, 1).ravel()
            b = np.tile(part[:, 1:] + steps, LEAF).ravel()
            fits = (a <= b) & (b < len(upper))
            a, b = a[fits], b[fits]
            bound = np.minimum(upper[a], upper[b]).sum(1, dtype=np.int64)
            kept.append(np.stack([a, b], 1)[9 * bound >= 4 * (least[a] + least[b])])
        return np.concatenate(kept)


def similar(a: np.ndarray, b: np.ndarray, size_a: int, size_b: int) -> bool:
    """Whether two sets, given by the shingles that other documents share, have a Jaccard similarity of 0.8."""
    if 5 * min(size_a, size_b) < 4 * max(size_a, size_b):
        return False
    both = np.concatenate([a, b])
    both.sort()
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * common >= 80 * (size_a + size_b - common)


def group_links(nodes: list[int], sizes: list[int], shared: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect the documents of one group just as all its links would."""
    label, links = np.arange(len(nodes)), []
    for i, near in CountTree(np.stack([count_vector(s) for s in shared]), np.array(sizes)).candidates():
        for j in near.tolist():
            if label[i] != label[j] and similar(shared[i], shared[j], sizes[i], sizes[j]):
                label[label == label[j]] = label[i]
                links.append((nodes[i], nodes[j]))
    return links


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])


def _values(column: pa.Array):
    return (x.as_buffer() for x in column) if pa.types.is_binary(column.type) else column.to_pylist()


def grouped(batches: Iterator[pa.RecordBatch], columns: tuple[str, ...]) -> Iterator[list[tuple]]:
    """The columns of each group, from rows in order of the column meeting; binary ones as buffers of their batch."""
    group, rows = None, []
    for batch in batches:
        for g, *row in zip(*(_values(batch[c]) for c in ("meeting", *columns))):
            if g != group and rows:
                yield list(zip(*rows))
                rows = []
            group = g
            rows.append(row)
    if rows:
        yield list(zip(*rows))


def _link_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the documents of each group and return the links that connect them."""
    for nodes, sizes, shared in grouped(batches, ("node", "n_shingles", "shared")):
        yield _pairs(group_links(nodes, sizes, [np.frombuffer(s, "<u8") for s in shared]))


def _near_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of each group that may link, by their points alone, and are not yet connected."""
    for nodes, sizes, counts, roots in grouped(batches, ("node", "n_shingles", "counts", "root")):
        tree = CountTree(np.frombuffer(b"".join(counts), "<i4").reshape(-1, TOKEN_GROUPS), np.array(sizes))
        yield _pairs([(min(nodes[i], nodes[j]), max(nodes[i], nodes[j]))
                      for i, near in tree.candidates() for j in near.tolist() if roots[i] != roots[j]])


def _link_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(*(_values(batch[c]) for c in ("a", "b", "shared_a", "shared_b", "size_a", "size_b")))
        yield _pairs([(a, b) for a, b, x, y, n, m in rows
                      if similar(np.frombuffer(x, "<u8"), np.frombuffer(y, "<u8"), n, m)])


def meet(points: DataFrame, cells: F.Column, columns: tuple[str, ...]) -> DataFrame:
    """The documents of the groups that ``cells`` names, sorted by group; groups whose documents have one root are left out."""
    groups = (points.select("node", "root", F.explode(cells).alias("cell")).groupBy("cell")
              .agg(F.sort_array(F.collect_set("node")).alias("nodes"), F.min("root").alias("low"), F.max("root").alias("high"))
              .where("low <> high")
              .groupBy(F.xxhash64("nodes").alias("meeting"), F.size("nodes")).agg(F.first("nodes").alias("nodes")))
    return (groups.select("meeting", F.explode("nodes").alias("node")).join(points.select("node", *columns), "node")
            .repartition("meeting").sortWithinPartitions("meeting"))


def shared_shingles(docs: DataFrame, items=whole_texts, unused: tuple[str, ...] = ()) -> DataFrame:
    """Every item of the texts with the shingles that others hold too, and the groups (cells) in which it meets them.

    ``items`` cuts a block of documents into what is compared, whole texts or parts of them. Columns that the caller
    does without are not stored.
    """
    docs = docs.select("doc_id", "text", text_key().alias("text_key"))
    bits = min(20, max(4, (4 * docs.rdd.getNumPartitions()).bit_length()))
    return stage(docs.mapInArrow(_deal(bits, items, "set_key" not in unused), _PACKED)
                 .groupBy("place").applyInArrow(_count, _PACKED)
                 .groupBy("block").applyInArrow(_points, _POINTS).drop(*unused), "points")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """The component of near-duplicate links of every document.

    ``docs`` needs the columns doc_id and text; others are ignored. Returns
    one row per input row: doc_id, text_key, n_shingles, component_id (the
    smallest doc_id that links reach, its own included) and kept, which is true
    for one row of each component.
    Null or empty texts and texts without words have no shingles and link
    with nothing. Repeated rows and equal texts link. A null doc_id is never
    the smallest, unless its component has no other.
    """
    points = shared_shingles(docs)
    # A set that many rows have is compared once, by the first of them; the others hang on it.
    whole_set = ["set_key", "set_sum", "n_shingles"]
    repeated = stage(points.where("cells is not null").groupBy(*whole_set)
                     .agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("rows")).where("rows > 1"), "repeated-sets")
    copies = stage(points.where("cells is not null").select("node", *whole_set).join(repeated, whole_set)
                   .where("node <> first").select("node", "first"), "copies")
    # Most copies are connected through one or two groups, where their shingles meet at once. In all the other groups
    # only points meet, and only pairs that those leave open are compared.
    twins = points.where("twin <> node").select(F.col("node").alias("a"), F.col("twin").alias("b")).union(copies)
    single = points.where("cells is not null").join(copies, "node", "left_anti")
    alone = single.withColumn("root", F.col("node"))
    first = meet(alone, F.array(F.array_min("cells"), F.array_max("cells")), ("n_shingles", "shared"))
    joined = component_roots(twins.union(first.mapInArrow(_link_groups, "a long, b long")))
    partly = (single.join(joined, "node", "left")
              .withColumn("root", F.coalesce("root", "node")))
    pairs = meet(partly, F.col("cells"), ("n_shingles", "counts", "root")).mapInArrow(_near_pairs, "a long, b long").distinct()
    for side in "ab":
        pairs = pairs.join(points.select(F.col("node").alias(side), F.col("shared").alias(f"shared_{side}"),
                                         F.col("n_shingles").alias(f"size_{side}")), side)
    roots = component_roots(joined.toDF("a", "b").union(pairs.mapInArrow(_link_pairs, "a long, b long")))
    rows = points.select("node", "doc_id", "text_key", "n_shingles").join(roots, "node", "left")
    rows = rows.withColumn("root", F.coalesce("root", "node"))
    first = F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id").alias("component_id"), F.col("node").alias("keeper")))
    first = stage(rows.groupBy("root").agg(first.alias("f")).select("root", "f.component_id", "f.keeper"), "components")
    return rows.join(first, "root").select("doc_id", "text_key", "n_shingles", "component_id",
                                           (F.col("node") == F.col("keeper")).alias("kept"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its number of shingles and its component of near duplicates."""
    return near_duplicate_groups(documents(spark, folder)).select("doc_id", "n_shingles", "component_id")
