"""Edit distances and leaked items against brute force."""

import random

from tillroll.llm.decontamination import EDIT_SHARE, best_match, leaked_items, letter_masks, without_leaks

ITEM = "Which of the seven rivers named above reaches the northern sea first, and through which town?"


def plain_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
        row = new
    return min(row)


def test_bit_parallel_distance():
    rng = random.Random(5)
    for _ in range(500):
        item = "".join(rng.choices("abc", k=rng.randint(1, 14)))
        text = "".join(rng.choices("abc", k=rng.randint(0, 25)))
        assert best_match(letter_masks(item), len(item), text)[0] == plain_distance(item, text)


def test_edited_items_are_found_up_to_the_budget(spark, make_docs):
    rng = random.Random(8)
    around, budget, rows = "plain words before and after the item ", int(len(ITEM) * EDIT_SHARE), []
    for doc_id in range(60):
        text = list(ITEM)
        for _ in range(doc_id % 12):
            at = rng.randrange(len(text))
            text[at : at + 1] = rng.choice([[], ["#"], [text[at], "#"]])
        rows.append((doc_id, around * rng.randint(0, 3) + "".join(text) + " " + around))
    rows += [(100, around * 40), (101, None), (102, ""), (103, "YES  "), (104, "yes it is"), (None, ITEM)]
    bench = spark.createDataFrame([(1, ITEM), (2, "Yes"), (3, None), (4, "")], "item_id long, text string")
    docs = make_docs(*rows)
    found = {(r.doc_id, r.item_id): r.distance for r in leaked_items(docs, bench).collect()}
    clean = " ".join(ITEM.lower().split())
    wanted = {(None, 1): 0, (103, 2): 0, (104, 2): 0}
    for doc_id, text in rows[:60]:
        if (distance := plain_distance(clean, " ".join(text.lower().split()))) <= budget:
            wanted[doc_id, 1] = distance
    assert found == wanted
    kept = {r.doc_id for r in without_leaks(docs, bench).collect()}
    assert kept == {r[0] for r in rows} - {k for k, _ in wanted} | {104}
    assert leaked_items(docs, bench.limit(0)).count() == 0


def test_each_row_is_judged_by_its_own_text(spark, make_docs):
    bench = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    docs = make_docs((None, ITEM), (None, "clean"), (7, f"a {ITEM}"), (7, "clean too"), (8, None))
    kept = without_leaks(docs, bench)
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(None, "clean"), (7, "clean too"), (8, None)}


def test_short_items_inside_longer_texts(spark, make_docs):
    bench = spark.createDataFrame([(1, "What is 7 times 8?"), (2, "Paris")], "item_id long, text string")
    docs = make_docs((1, "Quiz: what is 7  times 8? Say it."), (2, "In Paris."), (3, "paris"), (4, "comparison, parish"))
    found = sorted((r.doc_id, r.item_id, r.distance, r.may_be_prose) for r in leaked_items(docs, bench).collect())
    assert found == [(1, 1, 0, False), (2, 2, 0, True), (3, 2, 0, False)]
    assert sorted(r.doc_id for r in without_leaks(docs, bench).collect()) == [2, 4]
