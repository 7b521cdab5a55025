"""Made-up documents for the corpus operators, odd rows included."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def texts():
    rng = random.Random(7)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    base = [" ".join(rng.choice(words) for _ in range(80)) for _ in range(12)]
    near = [t.replace(t.split()[40], "changed", 1) for t in base[:4]]
    shared = [f"{rng.choice(words)} {base[5][:200]} {' '.join(rng.choice(words) for _ in range(60))}" for _ in range(3)]
    return [*base, *near, *shared, base[0], base[0] + "  \n", None, "", " \t", "one two", "é" * 300, "\n".join(base[6:8])]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """doc_id, text and a column whose name an operator uses itself."""
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, node string")
