"""From raw documents to token shards in training order, in five stages.

Every stage is a function of (spark, docs, folder of input tables) that returns a
DataFrame; ``run`` writes each result as Parquet to the session's shared folder
and reads it back as the next stage's documents.  All stages but the last return
the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.decontamination import without_leaks
from tillroll.llm.mixing import mixed_documents
from tillroll.llm.quality import good_documents
from tillroll.llm.simhash import without_near_duplicates
from tillroll.llm.training_order import training_sequences
from tillroll.sources.storage import materialize, run_dir
from tillroll.sources.tables import read_named


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return good_documents(docs, read_named(spark, sf_dir, "labels"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id of each group."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_leaks(docs, read_named(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source reaches its target weight."""
    return mixed_documents(docs)


def write_token_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the mix into shards in training order; returns the index of sequences."""
    return training_sequences(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_sources),
    ("token-ID / binary output", write_token_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the last stage's result."""
    folder, docs = run_dir(spark, "corpus_pipeline"), read_named(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
