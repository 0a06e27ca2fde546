"""Removal of repeated passages against a plain count of all windows."""

import random
from collections import Counter

import pytest

from tillroll.llm import repeated_text
from tillroll.llm.repeated_text import without_repeated_text


def expected(texts, length):
    """Removed bytes, spans and kept bytes per text, by counting every window."""
    texts = [(t or "").encode() for t in texts]
    windows = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if windows[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = len([part for part in bytes(gone).split(b"\0") if part])
        out.append((len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone, strict=True) if not g)))
    return out


def made_up_texts(seed, letters):
    """Invented texts that share passages, some with edits, some cut short, some of one letter."""
    rng = random.Random(seed)
    new = lambda n: "".join(rng.choices(letters, k=n))
    passages = [new(rng.randint(20, 160)) for _ in range(12)]
    texts = []
    for _ in range(120):
        text = ""
        for _ in range(rng.randint(0, 5)):
            passage = rng.choice(passages)
            start = rng.randint(0, 15) if rng.random() < 0.5 else 0
            passage = passage[start : len(passage) - rng.randint(0, 15)]
            if rng.random() < 0.4 and passage:
                at = rng.randrange(len(passage))
                passage = passage[:at] + rng.choice(letters) + passage[at + 1 :]
            text += new(rng.randint(0, 60)) + passage
        texts.append(text)
    return texts + [None, "", "a" * 300, "a" * 41, "ab" * 100, texts[5], texts[5], "b" * 40, "x" + "b" * 39]


def found(docs, length, gram):
    rows = without_repeated_text(docs, length, gram).collect()
    return sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows)


@pytest.mark.parametrize("letters", ["abcdefghijklmnopqrstuvwxyz ", "ab", "aé😀 "])
def test_equals_a_count_of_all_windows(make_docs, letters):
    texts = made_up_texts(3, letters)
    want = [(i, *row) for i, row in enumerate(expected(texts, 40))]
    assert found(make_docs(*enumerate(texts)), 40, 9) == want


def test_texts_longer_than_a_piece(make_docs, monkeypatch):
    monkeypatch.setattr(repeated_text, "PIECE", 256)
    texts = made_up_texts(4, "abcdefgh") + ["".join(made_up_texts(5, "abcdefgh")[:30])] * 2
    want = [(i, *row) for i, row in enumerate(expected(texts, 40))]
    assert found(make_docs(*enumerate(texts)), 40, 9) == want


def test_repeated_ids_missing_ids_and_no_rows(make_docs):
    one, two = "".join(map(str, range(60))), "".join(map(str, range(500, 560)))
    docs = make_docs((1, one), (1, one), (2, two), (2, one[:60] + two[:39]), (None, two[40:90]))
    want = expected([one, one, two, one[:60] + two[:39], two[40:90]], 40)
    rows = without_repeated_text(docs, 40, 9).collect()
    assert sorted(bytes(r.kept) for r in rows) == sorted(w[3] for w in want)
    assert found(docs.limit(0), 40, 9) == []
