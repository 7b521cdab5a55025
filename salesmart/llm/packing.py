"""Pack tokenised documents into training sequences of one fixed length.

Harmonic packing: a document whose length lies in (capacity / (k + 1),
capacity / k] belongs to class k, and a sequence of that class takes k whole
documents. The room that is left is filled with a piece cut from the longest
document at hand, which would have to be cut anyway, so sequences are full and
most documents stay whole. Every task packs its own documents, block by block,
without talking to others.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.pieces import PATTERN, PieceEncoder, byte_vocabulary
from salesmart.llm.texts import blocks, documents

CAPACITY = 2048
END_OF_DOCUMENT = 1
BLOCK_BYTES = 1 << 20  # of text that is tokenised and packed together
BLOCK_ROWS = 20_000

_PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def pack(lengths: np.ndarray, capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Cut and place documents: (document, start, length, sequence, offset) of every piece.

    All sequences but the last of a call are full. What is left for the last
    is cut into sequences whose lengths are powers of two, so it needs no
    padding either.
    """
    order = np.argsort(lengths, kind="stable")
    rest, left = deque(order[lengths[order] > 0].tolist()), lengths.tolist()
    pieces, sequence = [], 0
    remaining = int(lengths.sum())
    while rest:
        if remaining >= capacity:
            size = capacity
        else:
            size = 1 << (remaining.bit_length() - 1)
        remaining, room = remaining - size, size
        per_sequence = capacity // left[rest[0]]
        for _ in range(per_sequence):
            if not rest or left[rest[0]] > room or capacity // left[rest[0]] != per_sequence:
                break
            d = rest.popleft()
            pieces.append((d, int(lengths[d]) - left[d], left[d], sequence, size - room))
            room -= left[d]
        while room:
            d = rest[-1]
            n = min(room, left[d])
            pieces.append((d, int(lengths[d]) - left[d], n, sequence, size - room))
            room, left[d] = room - n, left[d] - n
            if not left[d]:
                rest.pop()
        sequence += 1
    return pieces


def rank_encoder(vocabulary: dict[bytes, int]) -> PieceEncoder:
    """Encodes pieces by merge ranks, with the tiktoken library."""
    encoding = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=vocabulary, special_tokens={})

    def encode(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        found = [encoding.encode_ordinary(p.decode()) for p in pieces]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for ids in found for i in ids), np.uint32, int(sizes.sum())), sizes

    return PieceEncoder(encode)


def packed_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of all documents, placed in sequences of at most ``capacity`` tokens.

    ``docs`` needs doc_id and text; other columns are ignored. ``tokenizer``
    is the JSON file of a byte-level BPE tokenizer; the driver reads it and
    sends its vocabulary. Every text gets its ids and an end id, 1; a null or
    empty text has the end id alone. Rows with a null or repeated doc_id are
    packed like others. Returns one row per piece: doc_id, start, length, ids
    (little-endian unsigned 32-bit numbers), doc_tokens, sequence_id, offset.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(byte_vocabulary(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, sequences = rank_encoder(vocabulary.value), TaskContext.get().partitionId() << 36
        for table in blocks(batches, "text", BLOCK_BYTES, BLOCK_ROWS):
            ids, at = encode(table["text"])
            ids = np.insert(ids.astype("<u4"), at[1:], END_OF_DOCUMENT)
            at = at + np.arange(len(at))
            lengths = np.diff(at)
            doc, start, length, sequence, offset = np.array(pack(lengths, capacity), np.int64).reshape(-1, 5).T
            raw, a = memoryview(ids).cast("B"), at[doc] + start
            for i in range(0, len(doc), 4096):
                own = slice(i, i + 4096)
                yield pa.record_batch([
                    table["doc_id"].cast(pa.int64()).combine_chunks().take(pa.array(doc[own])),
                    pa.array(start[own]), pa.array(length[own]),
                    pa.array([raw[4 * x:4 * (x + n)] for x, n in zip(a[own].tolist(), length[own].tolist())], pa.binary()),
                    pa.array(lengths[doc[own]]), pa.array(sequence[own] + sequences), pa.array(offset[own])],
                    ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            sequences += int(sequence.max(initial=-1)) + 1

    return docs.select("doc_id", "text").mapInArrow(run, _PIECES)


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    return piece_checksums(packed_pieces(documents(spark, folder), tokenizer or default_tokenizer()))


def default_tokenizer() -> str:
    """The byte-level BPE tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def piece_checksums(pieces: DataFrame) -> DataFrame:
    """Pieces with the CRC-32 of their ids in place of the ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
