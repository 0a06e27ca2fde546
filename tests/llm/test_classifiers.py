"""Held-out accuracy of the learnt operators, and their results on odd rows."""

import random

import numpy as np
import pytest

from pyspark.sql import functions as F

from tillroll.llm.language import document_records, identify, page_records, train
from tillroll.llm.quality import good_documents, quality_scores
from tillroll.llm import toxicity
from tillroll.llm.toxicity import ToxicityModel, _kinds, fit, letters, toxicity_scores
from tillroll.sources.tables import read_named

ODD = [(-1, None), (-2, ""), (-3, "x"), (-4, "The word " * 30_000), (-4, "The word " * 30_000)]


@pytest.fixture(scope="module")
def tables(spark, sf001, make_docs):
    docs = read_named(spark, sf001, "documents").select("doc_id", "text", "source", "lang")
    return docs.unionByName(make_docs(*ODD).drop("bucket")), read_named(spark, sf001, "labels")


@pytest.mark.parametrize(("scores", "label"), [(quality_scores, "quality"), (toxicity_scores, "toxic")])
def test_held_out_accuracy(tables, scores, label):
    docs, labels = tables
    found = scores(docs, labels).toPandas()
    assert len(found) == docs.count() and found.score.between(0, 1).all()
    held = found[found.held_out].merge(labels.toPandas(), on="doc_id").dropna(subset=[label])
    common = held[label].mean()
    assert (held.predicted == held[label]).mean() > max(common, 1 - common)
    constant = scores(docs, labels.limit(0)).select("score").distinct()
    assert constant.count() == 1


def test_good_documents_keep_their_columns(tables):
    docs, labels = tables
    kept = good_documents(docs, labels)
    assert kept.columns == docs.columns
    assert 0.7 * docs.count() < kept.count() < docs.count()
    assert good_documents(docs.limit(0), labels).count() == 0


def test_languages(spark, tables, sf001):
    docs, _ = tables
    languages, model = train(read_named(spark, sf001, "documents"))
    found = identify(document_records(docs), languages, model).toPandas()
    assert len(found) == docs.count()
    named = found.merge(docs.where("doc_id >= 0").select("doc_id", "lang").toPandas(), on="doc_id")
    assert (named.language == named.lang).mean() > 0.97


def test_evidence_besides_the_text(spark, sf001):
    languages, model = train(read_named(spark, sf001, "documents"))
    rows = [(i, "https://www.shop.example.org/x", '<html lang="fr"><p>La fille est dans le jardin</p>') for i in range(20)]
    rows += [(20, "https://www.shop.example.org/y", "<p>!!</p>"), (21, "http://unseen.de/", ""), (22, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.language for r in identify(page_records(pages), languages, model).collect()}
    assert len(found) == 23
    assert (found[20], found[21]) == ("fr", "de")


def test_toxicity_in_every_script():
    kinds = _kinds()
    for styled in ("ＩＤＩＯＴ", "𝐢𝐝𝐢𝐨𝐭", "𝕀𝔻𝕀𝕆𝕋"):
        assert letters(styled, kinds).tolist() == letters("idiot", kinds).tolist()
    # Made-up texts for this test, each with a mild insult or without.
    plain = {
        "笨蛋": ["今天天气很好", "我们去公园散步", "他在图书馆看书", "晚饭吃面条", "火车八点到站"],
        "바보": [" 오늘 날씨가 좋다 ", " 우리는 공원에 간다 ", " 그는 책을 읽는다 ", " 저녁은 국수다 ", " 기차가 왔다 "],
    }
    for insult, parts in plain.items():
        clean = [a + "。" + b for a in parts for b in parts if a != b]
        toxic = [a + insult + b for a in parts[:4] for b in parts[:4] if a != b]
        model = fit(clean + toxic, [0] * len(clean) + [1] * len(toxic))
        unseen = [parts[4] + insult, insult + parts[4]]
        assert min(model.score(t, kinds) for t in unseen) > 0.5 > max(model.score(t, kinds) for t in clean)


def test_no_documents_or_no_named_language(make_docs):
    docs = make_docs((1, "some text"), (2, None))
    for known in (docs.withColumn("lang", F.lit(None).cast("string")), docs.limit(0)):
        found = identify(document_records(docs), *train(known)).collect()
        assert [(r.doc_id, r.language, r.probability) for r in found] == [(1, None, None), (2, None, None)]
    assert {r.language for r in identify(document_records(docs), *train(docs)).collect()} == {"en"}


def test_everyday_words_that_insult_only_together():
    kinds = _kinds()
    rng = random.Random(5)
    everyday = "the road was long and we had a dead phone so the loss of time made our trip slow but fun".split()
    plain = [[w for w in rng.choices(everyday, k=25)] for _ in range(240)]
    # Made up for this test: "dead loss" is the insult; clean texts hold both words, never side by side.
    clean = [" ".join(words).replace("dead loss", "dead phone loss") + " dead phone, loss of" for words in plain]
    toxic = [" ".join([*words[:9], "dead loss", *words[9:]]) for words in plain]
    model = fit(clean[:200] + toxic[:200], [0] * 200 + [1] * 200)
    assert sum(model.score(t, kinds) > 0.5 for t in toxic[200:]) >= 36
    assert sum(model.score(t, kinds) > 0.5 for t in clean[200:]) <= 4


def test_long_texts_are_judged_block_by_block(monkeypatch):
    kinds = _kinds()
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 12))) for _ in range(400)]
    model = ToxicityModel(np.array([rng.random() for _ in range(1 << 16)], dtype=np.float32))
    whole = model.margins(" ".join(words), kinds)
    for block in (1, 9, 64, 700):
        monkeypatch.setattr(toxicity, "BLOCK", block)
        for part, expected in zip(model.margins(" ".join(words), kinds), whole, strict=True):
            np.testing.assert_allclose(part, expected, rtol=1e-4)
    assert [len(part) for part in model.margins("", kinds)] == [0, 0]
