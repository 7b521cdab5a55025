"""Operators beside plain versions of their rules, and rows that no operator may stumble over."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

import corpus_pipeline
from salesmart.llm import (
    exact_dedup,
    fingerprints,
    html_text,
    language_id,
    line_dedup,
    ngram_join,
    packing,
    repeated_bytes,
    secret_scan,
)

ROW_OPERATORS = {
    "exact copies": exact_dedup.exact_duplicates,
    "lines": line_dedup.without_repeated_lines,
    "near copies": ngram_join.near_duplicate_groups,
    "byte strings": repeated_bytes.without_repeats,
    "fingerprints": fingerprints.edited_fingerprints,
    "secrets": lambda docs: secret_scan.findings(docs, secret_scan.scan_new(docs)),
}


@pytest.fixture(scope="module")
def odd(spark):
    """Repeated rows, null and repeated ids, null, empty and very long texts, and columns named like results."""
    rows = [(1, "a b c d e f", "x", 0.25), (1, "a b c d e f", "x", 0.25), (1, "other words stand here now", "x", 0.25), (None, "a b c d e f", None, None),
            (None, None, None, None), (None, None, None, None), (2, None, "x", 1.0), (3, "", "x", 1.0), (4, "word " * 300_000, "x", 1.0)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, score double")


@pytest.mark.parametrize("name", sorted(ROW_OPERATORS))
def test_every_row_has_a_result_and_no_rows_have_none(odd, name):
    assert ROW_OPERATORS[name](odd).count() == 9
    assert ROW_OPERATORS[name](odd.where("false")).count() == 0


def base_spans(text):
    """The three base rules with Python's own matcher."""
    found = []
    for m in re.finditer(r"""((?:(?i:password|passwd|secret|token|api_?key)))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text):
        found += [(m.start(), 0, "assign", m.end())] * (len(m[2]) >= 6)
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(kind, a, b) for a, _, kind, b in sorted(found)]


def test_secret_spans_and_a_ledger_that_is_not_scanned_again(spark, tmp_path, monkeypatch):
    rng = random.Random(4)
    # Made-up credentials between letters and signs that nearly make one.
    parts = ["password: hunter22", "Token='short'", "api_key = abcdef/1", "AKIA" + "Q7" * 9, "AKIA123", "0f" * 13, "0f" * 9, "é\U0001F600", "=", " ", "secret", "\n"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    path = str(tmp_path / "ledger")
    ledger = secret_scan.update_ledger(docs.where("doc_id < 100"), path)
    held = ledger.count()
    ledger = secret_scan.update_ledger(docs, path)
    assert held < ledger.count() == len(set(texts)) * len(secret_scan.RULES)
    kinds = {r.kind for r in secret_scan.BASE_RULES}
    got = {r.doc_id: [(s.kind, s.start, s.stop) for s in r.found if s.kind in kinds] for r in secret_scan.findings(docs, ledger).collect()}
    assert got == {i: base_spans(t) for i, t in enumerate(texts)}
    assert secret_scan.scan_new(docs, ledger).count() == 0


def test_fingerprints_estimate_the_overlap_of_shingles(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(900)]
    texts = [" ".join(rng.choices(words, k=rng.choice([3, 40, 400]))) for _ in range(60)]
    texts[1::2] = [" ".join([*t.split()[:len(t.split()) * 3 // 4], "new"]) for t in texts[::2]]
    texts += [texts[0], None, ""]
    got = fingerprints.edited_fingerprints(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    rows = got.withColumn("near", fingerprints.likeness(got["print"], got["next_print"])).orderBy("doc_id").collect()

    def shingles(text):
        w = text.split()
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))}

    errors = []
    for i, r in enumerate(rows):
        text, after = texts[i] or "", texts[(i + 1) % len(texts)] or ""
        half = len(text) // 2
        assert r.edited == text[:len(text) - half] + after[:half]
        a, b = shingles(text), shingles(after)
        errors.append(r.near - len(a & b) / len(a | b))
    assert rows[0].print == rows[60].print and rows[61].print == rows[62].print
    assert (sum(e * e for e in errors) / len(errors)) ** 0.5 < 0.06


def test_unseen_texts_get_their_language(spark):
    rng = random.Random(2)
    syllables = {"aa": ["ka", "to", "mi", "ra"], "bb": ["sch", "ung", "ein", "ß"], "cc": ["ão", "que", "lh", "os"]}
    rows = [(i, " ".join("".join(rng.choices(syllables[x], k=3)) for _ in range(rng.randint(3, 60))), x)
            for i, x in enumerate(rng.choices(sorted(syllables), k=240))]
    rows += [(500, "123 !!", "aa"), (501, None, None), (502, "", "bb")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_languages(docs.where("doc_id < 120"))
    got = {r.doc_id: (r.lang_pred, r.score) for r in language_id.predict_languages(docs, model).collect()}
    assert all(got[i][0] == x for i, _, x in rows if 120 <= i < 500)
    assert {got[i] for i in (500, 501, 502)} == {("und", 0.0)} and all(0 <= s <= 1 for _, s in got.values())


def test_pipeline_stages_keep_columns_that_are_named_like_results(spark, odd):
    docs = odd.where("text <> ''").selectExpr("doc_id", "text", "'aa' lang", "kept", "score")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, "")
        assert after.columns == docs.columns, name
        assert {r.score for r in after.collect()} <= {0.25, 1.0, None}
        docs = after


@pytest.mark.parametrize("name", ["reader-comments", "user-comments", "comment-thread", "ad-slot", "share-this", "related-articles"])
def test_named_furniture_inside_an_article_goes(name):
    text = "A sentence of the article. " * 5
    assert html_text.main_text(f"<article><p>{text}</p><div class='{name}'><p>Not of it.</p></div><p>End.</p></article>") == f"{text.strip()}\nEnd."


def test_packing_places_every_id_once():
    rng = np.random.default_rng(3)
    for lengths in (np.array([1]), np.array([5000, 1, 1, 2048]), rng.integers(1, 4000, 300)):
        pieces = packing.pack(lengths)
        filled = {}
        for d, start, n, sequence, offset in pieces:
            filled.setdefault(sequence, []).append((offset, n))
        for d, total in enumerate(lengths):
            own = sorted((s, n) for x, s, n, _, _ in pieces if x == d)
            assert [s for s, _ in own] == [0, *np.cumsum([n for _, n in own])[:-1]] and sum(n for _, n in own) == total
        for parts in filled.values():
            parts.sort()
            size = sum(n for _, n in parts)
            assert [o for o, _ in parts] == [0, *np.cumsum([n for _, n in parts])[:-1]] and size & (size - 1) == 0 and size <= 2048
