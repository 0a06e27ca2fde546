"""Streaming loads of landing files.

``dedup_feed`` keeps each (file, line) once however often a file is delivered,
with Spark's streaming de-duplication state and the exactly-once Parquet file
sink.  ``ingest_feed`` additionally types and validates the rows and writes
loadable rows to the line table and failing rows to the quarantine; each
micro-batch is written into its own batch partition, so a batch replayed after
a restart replaces its own output instead of adding a copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.feed import TYPED_COLUMNS, checked_rows
from tillroll.streaming.state import state_on_disk
from tillroll.streaming.upsert import BATCH

FEED_KEY = ["file_name", "line_no"]


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name} failed")


def dedup_feed(feed: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Write each distinct (file_name, line_no) of the stream ``feed`` once to ``target``."""
    stream = (
        feed.dropDuplicates(FEED_KEY)
        .writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .queryName("feed_dedup")
    )
    with state_on_disk(feed.sparkSession):
        query = stream.start()
    _await(query)
    return feed.sparkSession.read.parquet(target)


def _ingest_batch(target: str, quarantine: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        checked = checked_rows(batch).withColumn(BATCH, F.lit(batch_id).cast("long")).persist()
        try:
            for rows, path in (
                (checked.where(F.col("reason").isNull()).select(*TYPED_COLUMNS, BATCH), target),
                (checked.where(F.col("reason").isNotNull()).select("source_file", "line_no", "reason", BATCH), quarantine),
            ):
                (
                    rows.write.mode("overwrite")
                    .option("partitionOverwriteMode", "dynamic")
                    .partitionBy(BATCH)
                    .parquet(path)
                )
        finally:
            checked.unpersist()

    return write


def ingest_feed(feed: DataFrame, target: str, quarantine: str, checkpoint: str) -> None:
    """Load the stream ``feed`` into the line table at ``target``, each (file, line) once."""
    stream = (
        feed.dropDuplicates(FEED_KEY)
        .writeStream.foreachBatch(_ingest_batch(target, quarantine))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .queryName("feed_ingest")
    )
    with state_on_disk(feed.sparkSession):
        query = stream.start()
    _await(query)


def loaded_lines(spark: SparkSession, target: str) -> DataFrame:
    """The line table written by ``ingest_feed``, without its batch column."""
    return spark.read.parquet(target).select(*TYPED_COLUMNS)
