"""SimHash fingerprints and groups against brute force on small, built inputs."""

import random

import pytest
import xxhash

from tillroll.operators.graph import components
from tillroll.llm.simhash import close_pairs, fingerprint, near_duplicates, without_near_duplicates


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    for c in "\t\n\r\v\f":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    value = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    return value - (1 << 64) if value >> 63 else value


@pytest.mark.parametrize("text", ["", " \n", "One", "One two", "ÀB cd e F g", "a b c a b c a b c " * 50])
def test_fingerprint_is_the_bitwise_majority(text):
    assert fingerprint(text) == plain_fingerprint(text)


def groups_of(nodes, linked):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(group[a], group[b])
            if group[a] != low or group[b] != low:
                group[a] = group[b] = low
                changed = True
    return group


def test_close_pairs_and_components_match_brute_force(spark):
    rng = random.Random(3)
    values = set()
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(8):
            values.add(value - (1 << 64) if value >> 63 else value)
            for _ in range(rng.choice([1, 2, 3, 4])):
                value ^= 1 << rng.randrange(64)
    values |= {0, -1, 1, -(1 << 63)}
    links = {
        (a, b) for a in values for b in values if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3
    }
    found = close_pairs(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    assert {(min(r), max(r)) for r in found.collect()} == links
    roots = {r.node: r.root for r in components(found).collect()}
    assert {v: roots.get(v, v) for v in values} == groups_of(values, links)


def test_groups_with_odd_rows(make_docs):
    text = " ".join(f"word{i}" for i in range(400))
    docs = make_docs(
        (5, text), (3, text), (9, text + " "), (4, None), (7, ""), (8, "other words here"), (8, "other words here"), (None, text)
    )
    found = {(r.doc_id, r.component_id) for r in near_duplicates(docs).collect()}
    assert found == {(5, 3), (3, 3), (9, 3), (4, 4), (7, 4), (8, 8), (None, 3)}
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 3, 4, 8, 8]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_two_texts_under_one_id_are_judged_apart(make_docs):
    docs = make_docs((1, "a b c d e"), (2, "a b c d e"), (2, "quite another text"), (2, "quite another text"))
    kept = sorted((r.doc_id, r.text) for r in without_near_duplicates(docs).collect())
    assert kept == [(1, "a b c d e"), (2, "quite another text"), (2, "quite another text")]
