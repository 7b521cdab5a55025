"""Split texts into the pieces that byte-level BPE encodes one by one.

The split is that of the usual pattern for English-first vocabularies:
contractions, an optional space before a run of letters, numbers or other
signs, and white space. It is found for a whole block of texts at once from
the class of every character; a block's distinct pieces are then encoded once.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import regex

from salesmart.llm.texts import byte_block, mix, powers

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_LETTER, _NUMBER, _SPACE, _OTHER = 1, 2, 3, 0
_CODES = np.random.default_rng(20240608).integers(1, 1 << 63, 256, dtype=np.uint64)
_classes: list[np.ndarray] = []


def _class_table() -> np.ndarray:
    if not _classes:
        table = np.zeros(0x110000, np.uint8)
        for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\s+")):
            for first in (0, 0xE000):
                points = "".join(map(chr, range(first, 0xD800 if not first else 0x110000)))
                for m in regex.finditer(pattern, points):
                    table[first + m.start():first + m.end()] = kind
        _classes.append(table)
    return _classes[0]


def _characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte offset and code point of every character of valid UTF-8."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    lead = data[at]
    points = lead.astype(np.uint32)
    for least, most, mask, more in ((0xC0, 0xDF, 0x1F, 1), (0xE0, 0xEF, 0x0F, 2), (0xF0, 0xFF, 0x07, 3)):
        own = np.flatnonzero((lead >= least) & (lead <= most))
        value = points[own] & mask
        for i in range(1, more + 1):
            value = value << 6 | (data[at[own] + i] & 0x3F)
        points[own] = value
    return at, points


def piece_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Byte offsets where pieces start in texts that lie end to end between ``bounds``."""
    if not len(data):
        return np.zeros(0, np.int64)
    at, points = _characters(data)
    kind, n = _class_table()[points], len(at)
    first = np.zeros(n + 1, bool)  # of a text
    first[np.searchsorted(at, bounds)] = True
    first[n] = True
    start = first[:n].copy()
    start[1:] |= kind[1:] != kind[:-1]
    # The last white space before other characters stands alone, or goes with them if it is a plain space.
    tail = np.flatnonzero((kind[:-1] == _SPACE) & (kind[1:] != _SPACE) & ~first[1:n])
    start[tail] = True
    start[tail[points[tail] == 32] + 1] = False
    # A contraction starts at an apostrophe that no space or other sign precedes.
    quote = np.flatnonzero((points == 39) & start[:n])
    if len(quote):
        padded = np.concatenate([points, np.zeros(2, np.uint32)])
        ends = np.flatnonzero(first)
        room = ends[np.searchsorted(ends, quote, side="right")] - quote
        one, two = padded[quote + 1], padded[quote + 2]
        short = np.isin(one, [ord(c) for c in "stmd"]) & (room > 1)
        pairs = [(ord(a), ord(b)) for a, b in ("re", "ve", "ll")]
        long = np.logical_or.reduce([(one == a) & (two == b) for a, b in pairs]) & (room > 2)
        for found, size in ((short, 2), (long, 3)):
            q = quote[found]
            start[q + 1] = False
            start[(q + size)[q + size < n]] = True
    return at[start]


def byte_vocabulary(path: str) -> dict[bytes, int]:
    """Token bytes to ids, from a .tiktoken rank file or the JSON file of a byte-level BPE tokenizer."""
    if path.endswith(".tiktoken"):
        with open(path, "rb") as lines:
            return {base64.b64decode(a): int(b) for a, b in (line.split() for line in lines if line.strip())}
    # In the JSON file a byte is written as a printable character: itself, or one from 256 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in shown}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    special = {t["content"] for t in stored.get("added_tokens", ())}
    return {bytes(byte_of[c] for c in token): i for token, i in stored["model"]["vocab"].items() if token not in special}


class PieceEncoder:
    """Token ids of whole texts, encoding every distinct piece of a block once."""

    def __init__(self, encode: Callable[[Sequence[bytes]], tuple[np.ndarray, np.ndarray]]):
        """``encode`` takes pieces and returns all their ids end to end, and the number of each piece's ids."""
        self._encode = encode

    def __call__(self, texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and where each text's ids start (one entry more than texts)."""
        data, bounds = byte_block(texts)
        starts = piece_starts(data, bounds)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
        ends = np.append(starts[1:], len(data))
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * powers(len(data)), out=total[1:])
        hashes = mix((total[ends] - total[starts]) * powers(len(data), -1)[starts] + (ends - starts).astype(np.uint64))
        del total
        codes, distinct = pd.factorize(hashes)
        place = np.empty(len(distinct), np.int64)
        place[codes[::-1]] = np.arange(len(codes))[::-1]
        raw = data.tobytes()
        ids, sizes = self._encode([raw[a:b] for a, b in zip(starts[place].tolist(), ends[place].tolist())])
        lengths = sizes[codes]
        before = np.zeros(len(codes) + 1, np.int64)
        np.cumsum(lengths, out=before[1:])
        offsets = (np.cumsum(sizes) - sizes)[codes] - before[:-1]
        flat = ids[np.repeat(offsets, lengths) + np.arange(before[-1])]
        return flat, before[np.searchsorted(starts, bounds)]
