"""Word use of sources against a plain count over all pairs and words."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from salesmart.llm import source_divergence

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def audit(rows, min_documents, top):
    used, holders = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = [w.translate(LOWER) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        used[lang or "", source or ""].update(words)
        holders[lang or ""].update(set(words))
    want = []
    for lang, held in holders.items():
        kept = [t for t, n in held.items() if n >= min_documents]
        counts = {s: c for (x, s), c in used.items() if x == lang}
        whole = Counter()
        for c in counts.values():
            whole.update(c)

        def shares(c, kept=kept):
            total = sum(c[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (c[t] + 5) // total for t in kept}

        of_lang, of = shares(whole), {s: shares(c) for s, c in counts.items()}
        for s in counts:
            pairs = sorted((-sum(abs(of[s][t] - of[o][t]) for t in kept), o.encode()) for o in counts if o != s)
            terms = sorted((of_lang[t] - of[s][t], t.encode()) for t in kept if counts[s][t] and of[s][t] > of_lang[t])
            for part, ranked in (("pair", pairs), ("term", terms[:top])):
                want += [(lang, s, part, item.decode(), -value, i) for i, (value, item) in enumerate(ranked, 1)]
    return sorted(want)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def made_up_rows():
    rng = random.Random(3)
    words = ["Ünder", "ABC", "abc", "naïve", "x", "日本", "don't", "a1b"] + [f"w{chr(97 + i)}" for i in range(20)]
    rows = [(" ".join(rng.choices(words, range(1, len(words) + 1), k=rng.randint(0, 30))), rng.choice(["en", "de", None]),
             rng.choice(["s1", "s1", "s1", "S2", "é", None])) for _ in range(150)]
    return [*rows, rows[0], rows[0], (None, "en", "s1"), ("", "fr", "alone"), (None, None, "empty"), ("123 \x00", "xx", "a"), (None, "xx", "b")]


def test_audit_equals_a_plain_count(spark, monkeypatch):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 7, "t") for r in rows], "text string, lang string, source string, uses long, term string")
    want = audit(rows, 5, 4)
    assert rows_of(source_divergence.divergence_audit(docs, 5, 4)) == want
    # The same when every block, tile and passed-on count is small.
    monkeypatch.setattr(source_divergence, "BLOCK_TERMS", 3)
    monkeypatch.setattr(source_divergence, "TILE_SOURCES", 2)
    assert rows_of(source_divergence.divergence_audit(docs, 5, 4)) == want


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "text string, lang string, source string")
    assert source_divergence.divergence_audit(docs).collect() == []


def test_a_very_long_text_counts_whole(spark):
    rows = [("word " * 200_000 + "last", "en", "a"), ("last word", "en", "b")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    assert rows_of(source_divergence.divergence_audit(docs, 1)) == audit(rows, 1, 50)
