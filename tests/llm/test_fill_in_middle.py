"""Fill-in-the-middle texts against a plain Python version, and the exact way back."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from tillroll.llm.fill_in_middle import fill_in_middle, parts_of, restored


def expected(doc_id, text, changed=100):
    """Line count, form and output, cut with list slices."""
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= changed:
        return len(units), "plain", text
    if h[3] % 100 < 50:
        return len(units), "spm", f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", f"<P>{p}<S>{s}<M>{m}"


def odd_texts():
    rng = random.Random(5)
    pieces = ["a", "é", "\n", "\n\n", "\r\n", "😀", " ", "$1", "\\", " ", "\x85", "word"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 40))) for _ in range(300)]
    return texts + [
        None, "", "\n", "no end", "end\n", "a <P> b\nc", "<M>", "<p>\n<s>\nx",
        "😀a" * 20_000 + "\n" + "x" * 300_000, "line\n" * 50_000, "\n" * 50_000,
    ]


def test_equals_the_plain_version_and_goes_back(make_docs):
    texts = dict(enumerate(odd_texts())) | {10_000 + i: "line\n" * 30_000 + "last" for i in range(8)}
    for changed in (100, 60):
        made = fill_in_middle(make_docs(*texts.items()), changed_percent=changed)
        rows = made.withColumn("back", restored()).collect()
        assert len(rows) == len(texts)
        for r in rows:
            assert (r.n, r.form, r.output) == expected(r.doc_id, texts[r.doc_id], changed), r.doc_id
            assert r.back == (texts[r.doc_id] or "")
        assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_parts_and_repeated_rows_and_no_rows(make_docs):
    docs = make_docs((3, "a\nb\nc\n"), (3, "a\nb\nc\n"), (None, "x\ny"), (None, None))
    made = fill_in_middle(docs)
    assert made.count() == 4 and made.distinct().count() == 3
    whole = made.where("form != 'plain'").select(F.concat(*(parts_of()[p] for p in ("prefix", "middle", "suffix"))))
    assert {r[0] for r in whole.collect()} == {"a\nb\nc\n", "x\ny"}
    assert fill_in_middle(docs.limit(0)).count() == 0
