"""Targets by repeated resharing, and a mix that stays close to them."""

from tillroll.llm.mixing import document_sizes, mix, mixed_documents


def plain_targets(sizes):
    names = sorted([n for n in sizes if n is not None], key=str.encode) + [None] * (None in sizes)
    weight = {n: (3, 1, 2)[i % 3] for i, n in enumerate(names)}
    budget, full = 1.5 * sum(sizes.values()), set()
    while True:
        open_names = [n for n in names if n not in full]
        rest = budget - sum(2 * sizes[n] for n in full)
        share = {n: rest * weight[n] / sum(weight[m] for m in open_names) for n in open_names}
        over = {n for n in open_names if share[n] > 2 * sizes[n]}
        if not over:
            return {n: 2 * sizes[n] for n in full} | share
        full |= over


def test_sources_reach_their_targets(make_docs):
    rows = [(i, "w " * (i % 7 + 1), ["big", "big", "Small", "mid", None, "é"][i % 6]) for i in range(1200)]
    docs = make_docs(*rows, (5000, None, "mid"), (5001, " \n", "only empty"), (5002, "w w w", "é"))
    found = mix(document_sizes(docs)).toPandas()
    assert len(found) == 1203 and (found.taken % found["size"].clip(lower=1) == 0).all()
    assert (found.taken <= 2 * found["size"]).all()
    by_source = found.assign(source=found.source.fillna("<null>")).groupby("source")
    sizes = {None if k == "<null>" else k: int(v) for k, v in by_source["size"].sum().items()}
    targets = plain_targets(sizes)
    for name, rows in by_source:
        wanted = targets[None if name == "<null>" else name]
        assert abs(rows.target.iloc[0] - wanted) < 1e-6
        assert abs(rows.taken.sum() - wanted) <= 8
    assert found.set_index("doc_id")["size"][5002] == 2


def test_the_mix_does_not_depend_on_partitions_and_repeats_documents(make_docs):
    docs = make_docs(*((i, "a b c", "xyz"[i % 3]) for i in range(90)))
    first = sorted(mix(document_sizes(docs)).collect())
    assert first == sorted(mix(document_sizes(docs.repartition(7))).collect())
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() * 3 == sum(r.taken for r in first)
    odd = docs.selectExpr("*", "doc_id AS copies", "1 AS copy_number", "2 AS mixed_id", "3 AS document")
    assert mixed_documents(odd).where("copies = doc_id AND copy_number = 1 AND document = 3").count() == mixed.count()
    assert mix(document_sizes(docs.limit(0))).count() == 0
