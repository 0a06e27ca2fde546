"""Piecewise-hash fingerprints: likeness of edits, and the next document across ranges."""

import hashlib
import random

from tillroll.llm.fuzzy_hash import edit_report, fingerprint, likeness


def words(seed, count):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(count))


def test_likeness_follows_the_shared_part():
    for count in (60, 600, 6000):
        text = words(1, count)
        third = len(text) // 3
        assert likeness(fingerprint(text), fingerprint(text[:-third] + words(2, count)[:third])) > 0.5
        assert likeness(fingerprint(text), fingerprint("New start. " + text)) > 0.8
        assert likeness(fingerprint(text), fingerprint(words(3, count))) < 0.15
    assert fingerprint(None) == fingerprint("")
    assert likeness(fingerprint(""), fingerprint("some text")) == 0
    for text in ("a", "a" * 100_000, "ab" * 5000):
        assert likeness(fingerprint(text), fingerprint(text)) == 1
        assert len(fingerprint(text)) < 400


def test_every_document_is_edited_with_the_next_one(make_docs):
    texts = {i * 37 % 1009: words(i, i % 50) for i in range(200)} | {2000: None, 2001: "é" * 10}
    found = {r.doc_id: r for r in edit_report(make_docs(*texts.items())).collect()}
    order = sorted(texts, reverse=True)
    assert sorted(found) == sorted(order)
    for i, doc_id in enumerate(order):
        text, following = texts[doc_id] or "", texts[order[(i + 1) % len(order)]] or ""
        third = len(text) // 3
        edited = text[: len(text) - third] + following[:third]
        row = found[doc_id]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (row.fingerprint, row.edited_fingerprint) == (fingerprint(text), fingerprint(edited))
        assert row.near_next == likeness(fingerprint(text), fingerprint(following))


def test_one_row_repeated_rows_and_none(make_docs):
    assert edit_report(make_docs((1, "abc def"))).first().near_next == 1
    assert edit_report(make_docs((1, "a b"), (1, "a b"), (None, "c d"), (None, None))).count() == 4
    assert edit_report(make_docs((1, "a")).limit(0)).count() == 0
