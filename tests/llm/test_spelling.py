"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from tillroll.llm.spelling import spelling_variants


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)) :] == b[same + (len(b) >= len(a)) :]


def expected(texts, length=7, least=2, dominance=10):
    """Rows of every word, its near words found by comparing all pairs."""
    runs = Counter()
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            runs[run.encode("latin-1").lower().decode("latin-1")] += 1
    counts = {w: n for w, n in runs.items() if len(w) >= length and n >= least}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= dominance * counts[word] else None
    rows = []
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.append((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return sorted(rows)


def invented_texts():
    """Texts of made-up words, many of them misspelt, with chains of ever rarer forms."""
    rng = random.Random(2)
    parts = ["ab", "ba", "aab", "É", "é", "ciò", "n", "ss", "A", "ÿ×"]
    words = ["".join(rng.choices(parts, k=rng.randint(3, 7))) for _ in range(150)]
    words += ["abababab", "Abababa", "bababab", "aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "x" * 3000, "x" * 3001]
    texts = []
    for word in words:
        for times in (rng.choice([1, 2, 40]), 2):
            texts.append(f"{word}, " * times + "日本 12" + word)
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "é" + word[at]]) + word[at + 1 :]
    texts += ["plantations " * 4000, "plantation " * 300, "plantaton " * 20, "plamtaton " * 2]
    return [*texts, None, "", "short ones only", "--"]


@pytest.mark.parametrize("block_words", [40_000, 25])
def test_equals_all_pairs(make_docs, block_words):
    texts = invented_texts()
    rows = spelling_variants(make_docs(*enumerate(texts)), block_words=block_words).collect()
    found = sorted((r.word, r.form, r.root, r.n, r.n_near, r.form_n) for r in rows)
    assert found == expected(texts)
    assert any(r.form and r.root != r.form for r in rows)


def test_no_words_and_repeated_rows(make_docs):
    docs = make_docs((1, "Weather"), (1, "weather"), (None, "WEATHER weathr"))
    assert [tuple(r) for r in spelling_variants(docs).collect()] == [("weather", None, "weather", 3, 0, None)]
    assert spelling_variants(docs.limit(0)).count() == 0
