"""The whole corpus pipeline on a small table: every stage keeps the columns, the last one writes sequences."""

from corpus_pipeline import STAGES, run


def test_pipeline_writes_sequences_of_known_documents(spark, sf0001):
    index = run(spark, sf0001)
    assert index.columns == ["slot", "shard", "offset", "tokens", "doc_ids"]
    assert index.count() > 0
    known = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id")
    written = index.selectExpr("explode(doc_ids) AS doc_id").distinct()
    assert written.join(known, "doc_id", "left_anti").count() == 0
    assert 0 < written.count() < known.count()
    assert len(STAGES) == 5
