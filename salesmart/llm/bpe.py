"""Byte-level BPE written as a recursive SQL query.

Spark spreads the texts; in each task an in-memory DuckDB holds the merge table
and encodes the distinct pieces of a block of texts. A piece is a set of rows,
one for each token position. Every step joins neighbouring positions with the
merge table, finds each piece's pair of lowest rank and contracts it, until no
piece has a pair left. Decoding joins the positions with the vocabulary and
aggregates their bytes in order.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from salesmart.llm.pieces import PieceEncoder, byte_vocabulary
from salesmart.llm.texts import blocks, documents

BLOCK_BYTES = 8 << 20  # of text that is encoded together
BLOCK_ROWS = 20_000
KNOWN_PIECES = 300_000  # encoded pieces that a task remembers; it starts anew beyond them
LONG_PIECE = 64  # bytes

ENCODE_SQL = """
WITH RECURSIVE steps AS (
    SELECT piece, pos, token, false AS done FROM positions
    UNION ALL (
        WITH live AS MATERIALIZED (SELECT piece, pos, token FROM steps WHERE NOT done),
        lowest AS (  -- rank and place of each piece's leftmost pair of lowest rank
            SELECT a.piece, min(m.made::BIGINT << 20 | a.pos) AS pair
            FROM live a JOIN live b ON b.piece = a.piece AND b.pos = a.pos + 1
            JOIN merges m ON m.first = a.token AND m.second = b.token
            GROUP BY a.piece
        )
        SELECT piece, CASE WHEN pos > pair & 1048575 THEN pos - 1 ELSE pos END,
               CASE WHEN pos = pair & 1048575 THEN (pair >> 20)::INT ELSE token END, pair IS NULL
        FROM live LEFT JOIN lowest USING (piece)
        WHERE pair IS NULL OR pos <> (pair & 1048575) + 1
    )
)
SELECT piece, token FROM steps WHERE done ORDER BY piece, pos
"""

# For long pieces: one step contracts every occurrence of a piece's lowest pair, from the left, so a long run of one
# sign takes few steps. A token that a step makes has a higher rank than all pairs before it, so the result is the same.
LONG_ENCODE_SQL = """
WITH RECURSIVE steps AS (
    SELECT piece, pos, token, false AS done FROM positions
    UNION ALL
    SELECT piece, pos, CASE WHEN taken THEN made ELSE token END, lowest IS NULL
    FROM (
        SELECT *, coalesce(lag(taken) OVER along, false) AS gone
        FROM (
            SELECT *, coalesce(made = lowest, false) AND (pos - coalesce(max(CASE WHEN made = lowest THEN NULL ELSE pos END)
                OVER (PARTITION BY piece ORDER BY pos), -1)) % 2 = 1 AS taken
            FROM (
                SELECT p.piece, p.pos, p.token, m.made, min(m.made) OVER (PARTITION BY p.piece) AS lowest
                FROM (
                    SELECT piece, row_number() OVER along - 1 AS pos, token, lead(token) OVER along AS next
                    FROM steps WHERE NOT done WINDOW along AS (PARTITION BY piece ORDER BY pos)
                ) p LEFT JOIN merges m ON m.first = p.token AND m.second = p.next
            )
        ) WINDOW along AS (PARTITION BY piece ORDER BY pos)
    ) WHERE NOT gone
)
SELECT piece, token FROM steps WHERE done ORDER BY piece, pos
"""

DECODE_SQL = """
SELECT t.text, string_agg(v.bytes, '' ORDER BY t.pos) AS bytes
FROM tokens t JOIN vocabulary v ON v.token = t.token GROUP BY t.text
"""


def merge_table(vocabulary: dict[bytes, int]) -> pa.Table:
    """Every pair of tokens whose bytes make another token: first, second, made (its id is its rank)."""
    rows = [(vocabulary[t[:i]], vocabulary[t[i:]], made) for t, made in vocabulary.items() for i in range(1, len(t))
            if t[:i] in vocabulary and t[i:] in vocabulary]
    first, second, made = np.array(rows or np.zeros((0, 3)), np.int32).T
    return pa.table({"first": first, "second": second, "made": made})


class SqlTokenizer:
    """Encodes pieces and decodes ids with the queries above, in one in-memory database."""

    def __init__(self, vocabulary: dict[bytes, int], merges: pa.Table):
        self.vocabulary, self.known = vocabulary, {}
        self.single = np.array([vocabulary[bytes([b])] for b in range(256)], np.int32)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
        # A byte is held as the character of its number.
        tokens = pa.table({"token": pa.array(vocabulary.values(), pa.int32()),
                           "bytes": [t.decode("latin-1") for t in vocabulary]})
        for name, rows in (("merges", merges), ("vocabulary", tokens)):
            self.db.register("rows", rows)
            self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM rows")

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces end to end, and how many each has; pieces seen lately are looked up."""
        known = self.known
        if len(known) > KNOWN_PIECES:
            known.clear()
        new = []
        for p in pieces:
            if p not in known:
                whole = self.vocabulary.get(p)
                if whole is None:
                    new.append(p)
                else:
                    known[p] = np.array([whole], np.int32)
        new.sort(key=len)
        short = next((i for i, p in enumerate(new) if len(p) > LONG_PIECE), len(new))
        for query, a, b in ((ENCODE_SQL, 0, short), (LONG_ENCODE_SQL, short, len(new))):
            for at in range(a, b, 50_000):
                part = new[at:min(b, at + 50_000)]
                known.update(zip(part, self._contract(part, query)))
        found = [known[p] for p in pieces]
        return np.concatenate(found).astype(np.uint32), np.fromiter(map(len, found), np.int64, len(found))

    def _contract(self, pieces: list[bytes], query: str) -> list[np.ndarray]:
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        piece = np.repeat(np.arange(len(pieces), dtype=np.int32), lengths)
        first = np.cumsum(lengths) - lengths
        self.db.register("positions", pa.table({
            "piece": piece, "pos": (np.arange(len(piece)) - first[piece]).astype(np.int32),
            "token": self.single[np.frombuffer(b"".join(pieces), np.uint8)]}))
        out = self.db.execute(query).fetchnumpy()
        return np.split(np.asarray(out["token"], np.int32), np.searchsorted(out["piece"], np.arange(1, len(pieces))))

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        """The bytes of texts whose ids lie end to end between ``bounds``."""
        self.db.register("tokens", pa.table({
            "text": np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds)),
            "pos": np.arange(len(ids), dtype=np.int32), "token": ids.astype(np.int32)}))
        found = dict(self.db.execute(DECODE_SQL).fetchall())
        return [found.get(i, "").encode("latin-1") for i in range(len(bounds) - 1)]


def _encode(tokenizer: SqlTokenizer, texts: pa.ChunkedArray) -> list[bytes]:
    ids, at = PieceEncoder(tokenizer.encode)(texts)
    raw = memoryview(ids.astype("<u4")).cast("B")
    return [bytes(raw[4 * a:4 * b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]


def _decode(tokenizer: SqlTokenizer, ids: list[bytes | None]) -> list[bytes]:
    raw = [x or b"" for x in ids]
    return tokenizer.decode(np.frombuffer(b"".join(raw), "<u4"), np.cumsum([0, *map(len, raw)]) // 4)


def _per_block(rows: DataFrame, column: str, ranks: str, convert: Callable, added: tuple[str, ...]) -> DataFrame:
    """doc_id and the binary columns ``added``, which ``convert`` makes from ``column``, block by block."""
    vocabulary = byte_vocabulary(ranks)
    sent = rows.sparkSession.sparkContext.broadcast((vocabulary, merge_table(vocabulary)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = SqlTokenizer(*sent.value)
        for table in blocks(batches, column, BLOCK_BYTES, BLOCK_ROWS):
            made = [pa.array(x, pa.binary()) for x in convert(tokenizer, table[column])]
            yield pa.RecordBatch.from_arrays([table["doc_id"].combine_chunks(), *made], ["doc_id", *added])

    kept = rows.select("doc_id", column)
    return kept.mapInArrow(run, StructType([kept.schema["doc_id"], *(StructField(c, BinaryType()) for c in added)]))


def encode_texts(docs: DataFrame, ranks: str) -> DataFrame:
    """doc_id and ids (little-endian unsigned 32-bit numbers) of every row's whole text.

    ``docs`` needs doc_id and text; ``ranks`` is a .tiktoken file, read by the
    driver. A null or empty text has no ids. Repeated rows are kept.
    """
    return _per_block(docs, "text", ranks, lambda t, texts: [_encode(t, texts)], ("ids",))


def decode_ids(encoded: DataFrame, ranks: str) -> DataFrame:
    """doc_id and bytes of every row's ids; null ids have no bytes."""
    return _per_block(encoded, "ids", ranks, lambda t, ids: [_decode(t, ids.to_pylist())], ("bytes",))


def round_trip(docs: DataFrame, ranks: str) -> DataFrame:
    """doc_id, ids and the bytes that the ids decode to, in one pass over the texts."""
    def convert(tokenizer: SqlTokenizer, texts: pa.ChunkedArray) -> tuple[list[bytes], list[bytes]]:
        ids = _encode(tokenizer, texts)
        return ids, _decode(tokenizer, ids)

    return _per_block(docs, "text", ranks, convert, ("ids", "bytes"))


def document_tokens(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return round_trip(documents(spark, folder), ranks).select(
        "doc_id", F.expr("length(ids) DIV 4").cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))
