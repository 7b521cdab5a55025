"""Every corpus operator against a plain version of the same rule, on small made-up rows."""

from __future__ import annotations

import os
import random
import re
import string

import numpy as np
import pytest
import tiktoken

import corpus_pipeline
from salesmart.llm import (
    bpe,
    exact_dedup,
    html_text,
    line_dedup,
    ngram_join,
    packing,
    repeated_bytes,
    secret_scan,
)
from salesmart.llm.pieces import PATTERN, byte_vocabulary


def shingles(text):
    w = (text or "").lower().split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_exact_copies_keep_the_longest_text(docs, texts):
    got = {r.doc_id: (r.keep_id, r.kept) for r in exact_dedup.exact_duplicates(docs).collect()}
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(re.sub(r"\s", "", t or ""), []).append((-len(t or ""), i))
    assert got == {i: (min(g)[1], min(g)[1] == i) for g in groups.values() for _, i in g}


def test_near_copies_form_the_components_of_all_links(docs, texts):
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                root = [root[j] if r == root[i] else r for r in root]
    want = {i: (len(s), min(k for k, r in enumerate(root) if r == root[i])) for i, s in enumerate(sets)}
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicate_groups(docs).collect()} == want


def without_seen_strings(texts):
    seen, want = {}, {}
    for i, t in enumerate(texts):
        raw = (t or "").encode()
        gone = bytearray(len(raw))
        for p in range(len(raw) - 49):
            if seen.setdefault(raw[p:p + 50], i) < i:
                gone[p:p + 50] = b"\1" * 50
        want[i] = bytes(b for b, g in zip(raw, gone) if not g)
    return want


def test_repeated_strings_are_cut(docs, texts):
    assert {r.doc_id: bytes(r.kept) for r in repeated_bytes.without_repeats(docs).collect()} == without_seen_strings(texts)


def test_every_copy_of_a_string_is_cut_when_the_first_holder_is_in_another_block(spark, texts):
    passage, other, third = texts[0][:300], texts[1], texts[2]
    rows = [f"{other} {passage}", f"{passage} {third[:90]} {passage} {third[90:200]} {passage}", f"{third[:150]}{passage}{passage}"]
    parts = [spark.createDataFrame([(i, t)], "doc_id long, text string").coalesce(1) for i, t in enumerate(rows)]
    docs = parts[0].union(parts[1]).union(parts[2])  # a partition has blocks of its own
    assert {r.doc_id: bytes(r.kept) for r in repeated_bytes.without_repeats(docs).collect()} == without_seen_strings(rows)


def without_matched_lines(texts):
    """Keeps each line unless an earlier one shares four fifths of all their distinct words."""
    seen, want = [], {}
    for i, t in enumerate(texts):
        kept = []
        for line in (t or "").split("\n"):
            s = set(re.findall(r"[^\x20\x09-\x0D]+", line.lower()))
            if not any(s and 5 * len(s & o) >= 4 * len(s | o) for o in seen):
                kept.append(line)
            seen.append(s)
        want[i] = "\n".join(kept)
    return want


def test_later_lines_that_match_are_removed(docs, texts):
    assert {r.doc_id: r.kept for r in line_dedup.without_repeated_lines(docs).collect()} == without_matched_lines(texts)


@pytest.mark.parametrize("least", [0, 100])
def test_lines_match_by_words_at_every_length_and_similarity(spark, monkeypatch, least):
    """A least count in every table makes all words look frequent, so that every group is cut into parts."""
    tables = line_dedup.count_table
    monkeypatch.setattr(line_dedup, "count_table", lambda rows, hashes: spark.sparkContext.broadcast(
        np.maximum(tables(rows, hashes).value, np.uint8(least))))
    rng = random.Random(11)
    words = [f"w{i}" for i in range(300)]
    # Made-up lines: families with one to a third of their words changed, and short lines of few frequent words.
    lines = [rng.choices(words[:9], k=rng.randint(0, 7)) for _ in range(150)]
    for size in (4, 5, 9, 10, 30, 31, 200):
        base = rng.sample(words, size)
        lines += [[rng.choice(words) if rng.random() < change else w for w in base] for change in (0, 0.04, 0.08, 0.1, 0.12, 0.2, 0.3) for _ in range(6)]
    rng.shuffle(lines)
    texts = ["\n".join(" ".join(x) for x in lines[i:i + 3]) for i in range(0, len(lines), 3)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    want = without_matched_lines(texts)
    assert {r.doc_id: r.kept for r in line_dedup.without_repeated_lines(docs).collect()} == want
    assert 100 < sum(len(t.split("\n")) for t in want.values()) < len(lines) - 100


def test_pieces_cover_every_document_once_and_fill_sequences(docs, texts):
    tokenizer = packing.default_tokenizer()
    rows = packing.packed_pieces(docs.coalesce(1), tokenizer, 256).collect()
    encoding = tiktoken.Encoding("t", pat_str=PATTERN, mergeable_ranks=byte_vocabulary(tokenizer), special_tokens={})
    for i, t in enumerate(texts):
        ids = b"".join(bytes(r.ids) for r in sorted(rows, key=lambda r: r.start) if r.doc_id == i)
        assert [int.from_bytes(ids[k:k + 4], "little") for k in range(0, len(ids), 4)] == [*encoding.encode_ordinary(t or ""), 1]
    sizes = {}
    for r in rows:
        sizes[r.sequence_id] = sizes.get(r.sequence_id, 0) + r.length
    assert all(n <= 256 and n & (n - 1) == 0 for n in sizes.values())


def test_bpe_equals_the_library_and_decodes(docs, texts):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoding = tiktoken.Encoding("t", pat_str=PATTERN, mergeable_ranks=byte_vocabulary(ranks), special_tokens={})
    for r in bpe.round_trip(docs, ranks).collect():
        want = encoding.encode_ordinary(texts[r.doc_id] or "")
        assert bytes(r.ids) == b"".join(i.to_bytes(4, "little") for i in want)
        assert bytes(r.bytes) == (texts[r.doc_id] or "").encode()


def test_secrets_are_scanned_once_and_redacted(spark):
    # Invented credentials.
    key = "AKIA" + "B7" * 8
    rows = spark.createDataFrame([(1, f"é token = abcdef12 {key}"), (2, f"é token = abcdef12 {key}"), (3, None)],
                                 "doc_id long, text string")
    ledger = secret_scan.scan_new(rows)
    assert ledger.select("blob").distinct().count() == 2
    assert secret_scan.scan_new(rows, ledger).count() == 0
    assert {r.doc_id: r.text for r in secret_scan.redact_secrets(rows, ledger).collect()} == {
        1: "é [secret] [secret]", 2: "é [secret] [secret]", 3: None}


def test_documents_without_labels_stay(spark):
    rows = spark.createDataFrame([(1, "Some words", None), (2, "été", None), (3, "12 !", None), (4, None, None)],
                                 "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.with_known_language(spark, rows, "").collect()} == {1, 2}


def test_private_keys_are_redacted_with_their_body(spark):
    # Invented keys: random letters in the shape of a PEM file.
    rng = random.Random(3)
    lines = ["".join(rng.choices(string.ascii_letters + string.digits + "+/", k=64)) for _ in range(400)] + ["Qx7/fA=="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    sealed = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n"
    keys = ["\n".join([begin, *lines, end]), "\\n".join([begin, *lines, end]), "\n".join([begin, sealed, *lines, end]),
            "\n".join([begin, *lines]), "\r\n".join([begin, sealed, *lines]), "\n".join([begin, *lines[:3], lines[3][:9]])]
    rows = spark.createDataFrame([(i, f"Before\n{k}\nText after it - all of it - stays.") for i, k in enumerate(keys)],
                                 "doc_id long, text string")
    clean = secret_scan.redact_secrets(rows, secret_scan.scan_new(rows))
    assert {r.text for r in clean.collect()} == {"Before\n[secret]\nText after it - all of it - stays."}


def test_article_text_without_page_furniture():
    page = ("<html><body><nav><a href='/'>Home</a></nav><div class='ad'>Buy now</div><article><h1>A &amp; B</h1><p>First\n part."
            "<p>Second.</article><div class='comments'><p>Nice!</p></div><footer>About</footer>")
    assert html_text.main_text(page) == "A & B\nFirst part.\nSecond."
    assert html_text.main_text(None) == html_text.main_text("<script>x</script>") == ""


def test_class_names_do_not_cost_an_article_its_text():
    text, end = "A sentence of the article. " * 5, "<div class='site-footer'>About</div><div id='comments'><p>Nice!</p></div>"
    for page in ("<article class='post comments-open'><p>{}</p></article>", "<div class='content has-sidebar'><p>{}</p></div>",
                 "<article><div class='no-ads'>{}</div></article>", "<div class='widget'><article><p>{}</p></article></div>",
                 "<form id='page'><div class='sidebar'><p>{}</p></div></form>", "<article class='comments'>{}</article>"):
        assert html_text.main_text(f"<body>{page.format(text)}{end}</body>") == text.strip(), page
    teasers = "<div class='related'><article>Other one</article><article>Other two</article></div>"
    assert html_text.main_text(f"<div>{text}</div>{teasers}") == text.strip()


def test_short_parts_of_a_marked_article_are_kept():
    text = "A sentence of the article. " * 5
    page = f"<p>Outside</p><main><h1>Short title</h1><article>{text}</article><p>Short end.</p></main><article>Brief.</article>"
    assert html_text.main_text(page) == f"Short title\n{text.strip()}\nShort end.\nBrief."


def test_size_classes_bring_all_possible_links_together():
    for a in [*range(1, 60), *range(1500, 12_000, 37)]:
        for b in (a, a + 1, (5 * a) // 4):
            if 4 * b <= 5 * a:
                assert set(ngram_join.size_classes(a)) & set(ngram_join.size_classes(b)), (a, b)


def test_long_near_copies_and_copies_in_every_block_link(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_BYTES", 20_000)
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(3000)]
    long = [" ".join(rng.choices(words, k=3000)) for _ in range(2)]
    texts = [*long, *(t.replace(t.split()[9], "other", 1) for t in long), *["one text that is in every block"] * 30,
             *(" ".join(rng.choices(words, k=400)) for _ in range(30))]
    rng.shuffle(texts)
    sets, want = [shingles(t) for t in texts], {}
    for i, a in enumerate(sets):
        want[i] = next((j for j, b in enumerate(sets[:i]) if 100 * len(a & b) >= 80 * len(a | b)), i)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    assert {r.doc_id: r.component_id for r in ngram_join.near_duplicate_groups(docs).collect()} == want
