"""Vector codes against a search over all entries, in whole numbers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from salesmart.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, vector int"


def plain_codes(rows, parts, entries, rounds):
    """vec_id -> (code, error, label_error, digest) by comparing every part with every entry."""
    rows = sorted((i, v, label) for i, v, label in rows)
    step = len(rows[0][1]) // parts
    cut = [[[math.floor(4096 * float(np.float32(x))) for x in v[p * step:(p + 1) * step]] for p in range(parts)] for _, v, _ in rows]
    books = [[cut[i][p] for i in range(min(entries, len(rows)))] for p in range(parts)]

    def assign(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            mine = [assign(c[p], book)[1] for c in cut]
            for e in range(len(book)):
                own = [c[p] for c, m in zip(cut, mine) if m == e]
                if own:
                    book[e] = [sum(x) // len(own) for x in zip(*own)]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    found = [[assign(c[p], b) for p, b in enumerate(books)] for c in cut]
    errors = [sum(d for d, _ in f) for f in found]
    return {i: ("".join(f"{e:02x}" for _, e in f), error, sum(x for x, r in zip(errors, rows) if r[2] == label), digest)
            for (i, _, label), f, error in zip(rows, found, errors)}


def made_up_vectors(width, seed):
    rng = random.Random(seed)
    rows = [(i * 3, [rng.choice([rng.gauss(0, 1), 0.25, -0.25]) for _ in range(width)], rng.choice([0, 0, 1, None])) for i in range(70)]
    return [*rows, (1000, rows[3][1], 0), (1001, rows[3][1], None), (1002, [0.0] * width, 1), (1003, [-40.0] * width, 2)]


@pytest.mark.parametrize("width, parts, entries", [(24, 8, 16), (20, 4, 5), (8, 8, 3)])
def test_codes_equal_a_full_search(spark, width, parts, entries):
    rows = made_up_vectors(width, width)
    unusable = [(-1, None, 0), (-2, [], 0), (-3, [math.nan] * width, 0), (-4, [None, *[0.0] * (width - 1)], 0),
                (-5, [math.inf] * width, None), (2000, [0.5] * (width + parts), 1), (2001, [1e30] * width, 1)]
    table = spark.createDataFrame([(*r, "x", 1) for r in [*rows, *unusable]], SCHEMA).repartition(5)
    got = {r[0]: tuple(r[1:]) for r in vector_codes.compress_vectors(table, parts, entries).collect()}
    assert got == plain_codes(rows, parts, entries, 6)


def test_fewer_vectors_than_entries_and_none(spark):
    table = spark.createDataFrame([(1, [0.5] * 8, None, "x", 1), (2, [0.5] * 8, None, "x", 1)], SCHEMA)
    assert {(r.code, r.error, r.label_error) for r in vector_codes.compress_vectors(table).collect()} == {("00" * 8, 0, 0)}
    assert vector_codes.compress_vectors(table.where("false")).collect() == []
    with pytest.raises(ValueError, match="8 components"):
        vector_codes.compress_vectors(table, parts=3)


def test_transform_keeps_distances():
    rng = np.random.default_rng(5)
    a, b = rng.integers(-9000, 9000, (2, 40, 13))
    assert (((vector_codes.walsh(a) - vector_codes.walsh(b)) ** 2).sum(1) == 16 * ((a - b) ** 2).sum(1)).all()
    changes = (np.diff(np.sign(vector_codes.walsh(np.eye(16, dtype=np.int64))), axis=0) != 0).sum(0)
    assert changes.tolist() == list(range(16))
