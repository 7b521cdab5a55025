"""Quality scores on texts that the model has not seen."""

from __future__ import annotations

import random

import pytest

from salesmart.llm import compression_quality


def made_up_text(rng, good):
    """Prose-like text, or the same words as a shouted list. Both are made up for the test."""
    words = ["".join(rng.choice(["an", "to", "re", "il", "os"]) for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(5, 200))]
    return " ".join(words) + "." if good else "!! | ".join(w.upper() for w in words)


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(11)
    rows = [(i, made_up_text(rng, i % 4 > 0), i % 4 > 0) for i in range(400)]
    docs = spark.createDataFrame([(i, t, 0.25) for i, t, _ in rows], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, int(g)) for i, _, g in rows[:300]], "doc_id long, quality int")
    return docs, labels, {i: int(g) for i, _, g in rows[300:]}


def test_held_out_texts_are_told_apart(tables):
    docs, labels, unseen = tables
    model = compression_quality.fit_quality(docs.where("doc_id < 300"), labels)
    got = {r.doc_id: r for r in compression_quality.score_quality(docs, model).collect()}
    assert len(got) == 400 and all(0 <= r.score <= 1 for r in got.values())
    assert sum(got[i].predicted == good for i, good in unseen.items()) >= 0.97 * len(unseen)
    assert all(r.predicted == (r.score >= 0.7) for r in got.values())


def test_odd_texts_have_a_score(spark, tables):
    docs, labels, _ = tables
    model = compression_quality.fit_quality(docs, labels)
    long_bad = "!! | ".join(["TOANRE"] * 50_000)
    odd = [(None, "same text"), (1, None), (2, ""), (3, "same text"), (3, "same text"), (4, "é\x00\U0001F600"), (5, long_bad)]
    got = [tuple(r) for r in compression_quality.score_quality(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()]
    assert len(got) == len(odd) and all(0 <= score <= 1 for _, score, _ in got)
    assert got[0][1:] == got[3][1:] == got[4][1:] and got[1][1:] == got[2][1:] and got[6][2] == 0
    assert compression_quality.score_quality(docs.where("false"), model).collect() == []


def test_without_both_labels_every_score_is_half(tables):
    docs, labels, _ = tables
    for known in (labels.where("false"), labels.where("quality = 1"), labels.selectExpr("doc_id", "CAST(NULL AS INT) AS quality")):
        model = compression_quality.fit_quality(docs, known)
        assert {(r.score, r.predicted) for r in compression_quality.score_quality(docs, model).collect()} == {(0.5, 0)}
